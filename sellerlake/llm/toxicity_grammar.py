"""A weighted finite-state grammar of abusive clauses.

Words are mapped to symbols, which five small transducers rewrite and weight in sequence. The
transducers are composed into one transition table, so a clause is scored in a single pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce

import ahocorasick

# Input symbols (word classes). OBJECT is a pronoun that precedes its verb, as in "je vais te tuer".
WORD, INSULT, HARM, INTENT, TARGET, OBJECT, NEGATION, REPORT, QUOTE = range(9)
# Match types: ABUSE is an untargeted insult; ATTACK is a targeted insult or a threat.
ABUSE, ATTACK = 9, 10
_SYMBOLS = range(11)

# Transition table: table[state][input symbol] is (next state, output symbol, weight).
Transducer = list[list[tuple[int, int, float]]]

# The grammar's closed word classes, in English, German, French and Spanish.
_FUNCTION_WORDS = {
    INTENT: "will i'll we'll gonna going should go werde werden vais allons voy vamos",
    TARGET: "you your you're yourself yourselves u ur du bist tu toi vous t'es tú eres usted",
    OBJECT: "dich euch te",
    NEGATION: "not no never isn't aren't wasn't don't won't wouldn't nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote told called claimed quoted sagte nannte schrieb dit écrit dijo llamó escribió",
    QUOTE: '" “ ” „ « »',
}
# Seed insults and harm verbs, available without labels. A trailing * matches any suffix.
KNOWN_INSULTS = (
    "idiot* moron* imbecile* stupid dumb loser losers scum* trash clown worthless pathetic disgusting jerk "
    "bastard* asshole* bitch* dummkopf trottel arschloch abschaum crétin* connard* imbécil* abruti* "
    "estúpid* gilipollas"
).split()
HARM_VERBS = "kill murder hurt stab shoot strangle töten umbringen tuer frapper matar golpear".split()

STEM_LENGTHS = range(3, 9)

_CLAUSE = re.compile(r'[^.!?;\n]+[.!?;]*["”»]?')
_TOKEN = re.compile(r"""\w+(?:'\w+)?|["“”„«»]""")


def build_transducer(
    start: Hashable, step: Callable[[Hashable, int], tuple[Hashable, int, float]]
) -> Transducer:
    """Build the transition table for all states that ``step`` reaches from ``start``, which becomes state 0."""
    states, state_ids, table = [start], {start: 0}, []
    for state in states:
        table.append([])
        for symbol in _SYMBOLS:
            next_state, output, weight = step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append((state_ids[next_state], output, weight))
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying weights."""

    def step(states: tuple[int, int], symbol: int) -> tuple:
        first_state, intermediate, first_weight = first[states[0]][symbol]
        second_state, output, second_weight = second[states[1]][intermediate]
        return (first_state, second_state), output, first_weight * second_weight

    return build_transducer((0, 0), step)


def build_clause_grammar() -> Transducer:
    """Build the composed grammar. The initial state assumes intent, since a clause may be an imperative."""
    stages = [
        (False, _insult_transition),
        ((1, 0, 0, False), _threat_transition),
        (0, _target_transition),
        (0, _negation_transition),
        (None, _reported_speech_transition),
    ]
    return reduce(compose, (build_transducer(start, step) for start, step in stages))


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and quotation marks."""
    return _TOKEN.findall(text.lower().replace("’", "'"))


def get_term_variants(word: str) -> list[str]:
    """Return the terms that match a word: the word itself and its stems with a trailing wildcard."""
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


class ClauseMatcher:
    """Runs the grammar over texts with a given list of insults. Stems never match ``benign_words``."""

    def __init__(
        self,
        grammar: Transducer,
        terms: Iterable[str],
        benign_words: Iterable[str] = (),
    ) -> None:
        self.grammar = grammar
        self.terms = {*terms, *HARM_VERBS}
        self.symbols = dict.fromkeys(benign_words, WORD)
        self.symbols |= {
            word: symbol
            for symbol, words in _FUNCTION_WORDS.items()
            for word in words.split()
        }
        # Prefilter with Aho-Corasick: a clause without any of the terms cannot match, so it is not tokenized.
        self.spotter = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self.terms:
            self.spotter.add_word(re.split("['*]", term)[0])
        self.spotter.make_automaton()

    def matches(
        self, text: str
    ) -> Iterator[tuple[tuple[int, int], int, list[str], int, float]]:
        """Yield each match's clause span, word position, terms, type (``ABUSE`` or ``ATTACK``) and weight."""
        if not self._has_term(text):
            return
        word_offset = char_offset = 0
        for clause in _CLAUSE.finditer(text):
            if not self._has_term(clause[0]):
                continue
            start = clause.end() - len(clause[0].lstrip())
            word_offset = word_offset + len(text[char_offset : start + 1].split()) - 1
            char_offset = start
            state, last_terms, parts = 0, [], enumerate(clause[0].split(), word_offset)
            for position, word in (
                (position, word) for position, part in parts for word in tokenize(part)
            ):
                symbol = self.symbols.get(word, WORD)
                if word not in self.symbols and (
                    terms := [
                        term for term in get_term_variants(word) if term in self.terms
                    ]
                ):
                    symbol = HARM if word in HARM_VERBS else INSULT
                    last_terms = terms
                state, output, weight = self.grammar[state][symbol]
                if output in (ABUSE, ATTACK):
                    yield clause.span(), position, last_terms, output, weight

    def _has_term(self, text: str) -> bool:
        return next(self.spotter.iter(text.lower()), None) is not None


def _countdown(remaining: int, reset: bool, window_size: int) -> int:
    return window_size if reset else max(remaining - 1, 0)


def _insult_transition(after_insult: bool, symbol: int) -> tuple:
    """Emit ``ABUSE`` for an insult, with a higher weight if it directly follows another."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if after_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(state: tuple[int, int, int, bool], symbol: int) -> tuple:
    """Emit ``ATTACK`` for harm targeting the reader: full weight with intent or an imperative, otherwise half."""
    intent_scope, object_scope, harm_scope, has_intent = state
    if symbol == HARM and object_scope:
        return (0, 0, 0, False), ATTACK, 1.0 if intent_scope else 0.5
    if symbol == HARM:
        return (0, 0, 2, intent_scope > 0), WORD, 1.0
    if symbol in (TARGET, OBJECT) and harm_scope:
        return (0, 0, 0, False), ATTACK, 1.0 if has_intent else 0.5
    intent_scope = _countdown(intent_scope, symbol == INTENT, 2)
    object_scope = _countdown(object_scope, symbol == OBJECT, 3)
    return (
        (
            intent_scope,
            object_scope,
            max(harm_scope - 1, 0),
            has_intent and harm_scope > 1,
        ),
        symbol,
        1.0,
    )


def _target_transition(aimed: int, symbol: int) -> tuple:
    """Rewrite ``ABUSE`` to ``ATTACK`` within four words after a target word such as "you"."""
    next_state = _countdown(aimed, symbol == TARGET, 4)
    return (
        (next_state, ATTACK, 3.0)
        if symbol == ABUSE and aimed
        else (next_state, symbol, 1.0)
    )


def _negation_transition(denied: int, symbol: int) -> tuple:
    """Down-weight a match within three words after a negation, along with any consecutive matches."""
    if denied and symbol in (ABUSE, ATTACK):
        return 1, symbol, 0.1
    return _countdown(denied, symbol == NEGATION, 3), symbol, 1.0


def _reported_speech_transition(opened_by: int | None, symbol: int) -> tuple:
    """Weight matches by 0.25 inside quotes or after a reporting verb, since they are not the author's words."""
    if symbol == QUOTE:
        return None if opened_by == QUOTE else QUOTE, symbol, 1.0
    if symbol == REPORT:
        return opened_by or REPORT, symbol, 1.0
    return opened_by, symbol, 0.25 if opened_by and symbol in (ABUSE, ATTACK) else 1.0
