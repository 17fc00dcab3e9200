"""Licence detection using the Dice coefficient over word bigrams, in pure Spark SQL with no shuffle.

A licence can be a whole document, a paragraph, a line, a sentence or a contiguous span of these, so
each such segment is normalised and compared with the templates. Two exact bounds prune almost all
comparisons. For a Dice threshold ``t``:

* The smaller bigram set must be at least ``t / (2 - t)`` times the size of the larger. This filters
  templates by size and limits span length.
* A match must contain that same fraction of the template's bigrams, so only templates with enough
  overlap with the document are candidates. Each template also contributes a probe set just larger
  than the number of bigrams a match may lack (prefix filtering). Documents with no probe bigram
  skip segmentation entirely.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.llm import corpus
from sellerlake.llm.licence_templates import TEMPLATES, Template

THRESHOLD = 0.75

# British spellings are normalised to American spellings before matching.
_SPELLING_VARIANTS = {
    "licence": "license",
    "authorised": "authorized",
    "organisation": "organization",
}
_FRAGMENT_DELIMITERS = (r"\n", r"[.!?]\s++(?=\p{Lu})")
_SEGMENT_DELIMITERS = (r"\n[\h\r#*/;-]*+\n", *_FRAGMENT_DELIMITERS)
_COPYRIGHT_LINE = r"(?im)^[\h#*/;-]*+(?:copyright\h++(?:\(c\)|©|[0-9]{4})|©)[^\n.]*+"
_EPSILON = 1e-9


def licence_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the best-matching licence and all detected licences for each document."""
    matches_df = find_licences(corpus.read_table(spark, corpus_dir, "documents"))
    best_match = F.get("matches", 0)
    return matches_df.select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("licence", "family", "dice")),
        F.array_join(F.sort_array(F.array_distinct("matches.licence")), ",").alias(
            "licences"
        ),
    )


def find_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``matches`` array of ``(licence, family, dice)`` per input row.

    Each segment matches its closest template if the score is at least ``threshold``. Ties are broken
    by longest template, then licence id. Matches are sorted by amount of matched text, descending,
    so a full licence ranks above a short notice that precedes it. Case, punctuation, line wrapping
    and copyright statements are ignored. Null or empty text has no matches, rows with null or
    duplicate ids are preserved, and text is never truncated.

    When spans of lines or sentences overlap, only the best-matching span is kept. This prevents the
    first two clauses of a three-clause licence from being reported as a separate licence.
    """
    min_ratio = threshold / (2 - threshold) - _EPSILON
    prepared_templates, probe_bigrams = _prepare_templates(
        documents.sparkSession, templates, min_ratio
    )
    vocabulary = F.array_distinct(F.flatten(prepared_templates["bigrams"]))

    def select_candidates(bigrams: Column) -> Column:
        name_matches = F.filter(
            prepared_templates,
            lambda template: _contains_licence_name(template, bigrams),
        )
        return F.filter(
            name_matches,
            lambda template: F.size(F.array_intersect(bigrams, template.bigrams))
            >= template.n * min_ratio,
        )

    def meets_threshold(match: Column) -> Column:
        return -match.distance >= threshold - _EPSILON

    def with_sort_key(match: Column) -> Column:
        result = F.struct(match.licence, match.family, (-match.distance).alias("dice"))
        return F.struct(-match.distance * match.shortness, result.alias("match"))

    def match_segments(text: Column, candidates: Column) -> Column:
        segments = F.array_distinct(
            F.concat(
                F.array(text),
                *(F.split(text, pattern) for pattern in _SEGMENT_DELIMITERS),
            )
        )
        segment_matches = F.transform(
            segments,
            lambda segment: _match_closest_template(
                _extract_words(segment), candidates, min_ratio
            ),
        )
        fragments = F.filter(
            F.transform(F.split(text, "|".join(_FRAGMENT_DELIMITERS)), _extract_words),
            lambda words: F.size(words) > 0,
        )
        spans = bind_once(
            fragments,
            lambda fragments: _match_candidate_spans(fragments, candidates, min_ratio),
        )
        best_spans = _drop_overlapping_spans(
            F.filter(spans, lambda span: meets_threshold(span.match))
        )
        matches = F.concat(
            F.filter(segment_matches, meets_threshold), best_spans["match"]
        )
        return F.when(
            F.size(candidates) > 0,
            F.sort_array(F.array_distinct(F.transform(matches, with_sort_key)))[
                "match"
            ],
        )

    def match_document(text: Column) -> Column:
        def prefilter_and_match(bigrams: Column) -> Column:
            candidates = bind_once(
                F.array_intersect(bigrams, vocabulary), select_candidates
            )
            matches = bind_once(candidates, partial(match_segments, text))
            return F.when(
                F.exists(bigrams, lambda bigram: bigram.isin(probe_bigrams)), matches
            )

        return F.coalesce(
            bind_once(_bigrams(_extract_words(text)), prefilter_and_match), F.array()
        )

    without_copyright = F.regexp_replace("text", _COPYRIGHT_LINE, "")
    return corpus.select_texts(documents).select(
        *corpus.ROW_KEY, bind_once(without_copyright, match_document).alias("matches")
    )


def _match_closest_template(
    words: Column, templates: Column, min_ratio: float
) -> Column:
    """Return the closest template match for ``words``. ``misfit`` is the unshared minus the shared bigram count."""

    def select_best_match(bigrams: Column) -> Column:
        n_bigrams = F.size(bigrams)

        def score_template(template: Column) -> Column:
            return bind_once(
                F.size(F.array_intersect(bigrams, template.bigrams)),
                lambda n_shared: F.struct(
                    (-2 * n_shared / (n_bigrams + template.n)).alias("distance"),
                    (-template.n).alias("shortness"),
                    template.licence.alias("licence"),
                    template.family.alias("family"),
                    (n_bigrams + template.n - 3 * n_shared).alias("misfit"),
                ),
            )

        candidates = F.filter(
            templates,
            lambda template: template.n.between(
                n_bigrams * min_ratio, n_bigrams / min_ratio
            ),
        )
        return F.array_min(
            F.transform(
                F.filter(
                    candidates,
                    lambda template: _contains_licence_name(template, bigrams),
                ),
                score_template,
            )
        )

    return bind_once(F.array_distinct(_bigrams(words)), select_best_match)


def _contains_licence_name(template: Column, bigrams: Column) -> Column:
    return F.forall(template["name"], partial(F.array_contains, bigrams))


def _match_candidate_spans(
    fragments: Column, templates: Column, min_ratio: float
) -> Column:
    """Return ``(first, last, match)`` for each span of ``fragments`` that could match a template.

    A fragment is the array of words between two line or sentence breaks. A fragment that contributes
    to no template bigram can only lower the Dice score, so spans never start or end on one.
    """

    def get_span_words(first: Column, length: Column) -> Column:
        return F.flatten(F.slice(fragments, first + 1, length))

    def count_bigrams(first: Column, length: Column) -> Column:
        return F.size(F.array_distinct(_bigrams(get_span_words(first, length))))

    def find_endpoints(vocabulary: Column) -> Column:
        def index_if_overlapping(fragment: Column, index: Column) -> Column:
            prev_word = F.element_at(F.get(fragments, index - 1), -1)
            next_word = F.element_at(F.get(fragments, index + 1), 1)
            padded = F.array_compact(
                F.concat(F.array(prev_word), fragment, F.array(next_word))
            )
            return F.when(F.arrays_overlap(_bigrams(padded), vocabulary), index)

        return F.array_compact(F.transform(fragments, index_if_overlapping))

    def find_max_length(first: Column) -> Column:
        """Find a length at which the span is too large, or has the same bigrams without its first fragment."""

        def should_stop(length: Column) -> Column:
            max_size = F.array_max(templates["n"]) / min_ratio
            tail_size = count_bigrams(first + 1, length - 1)
            can_prune = bind_once(
                count_bigrams(first, length),
                lambda size: (size > max_size) | (size == tail_size),
            )
            return (length >= F.size(fragments) - first) | can_prune

        lengths = F.lit([2**power for power in range(1, 31)])
        null_length = F.lit(None).cast("int")
        return F.aggregate(
            lengths,
            null_length,
            lambda acc, length: F.coalesce(acc, F.when(should_stop(length), length)),
        )

    def enumerate_spans(endpoints: Column) -> Column:
        def match_spans_from(first: Column, index: Column) -> Column:
            def select_span_ends(max_length: Column) -> Column:
                return F.filter(
                    F.slice(endpoints, index + 1, max_length),
                    lambda last: last - first < max_length,
                )

            def match_span(last: Column) -> Column:
                match = _match_closest_template(
                    get_span_words(first, last - first + 1), templates, min_ratio
                )
                return F.struct(
                    first.alias("first"), last.alias("last"), match.alias("match")
                )

            return F.transform(
                bind_once(find_max_length(first), select_span_ends), match_span
            )

        return F.flatten(F.transform(endpoints, match_spans_from))

    return bind_once(
        bind_once(F.array_distinct(F.flatten(templates["bigrams"])), find_endpoints),
        enumerate_spans,
    )


def _drop_overlapping_spans(spans: Column) -> Column:
    """Greedily select non-overlapping spans, preferring the lowest ``misfit`` and then the shortest span."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span.match.misfit.alias("misfit"),
            (span.last - span.first).alias("length"),
            span.alias("run"),
        )

    def add_if_disjoint(selected: Column, span: Column) -> Column:
        has_overlap = F.exists(
            selected,
            lambda other: (other.last >= span.first) & (other.first <= span.last),
        )
        return F.when(has_overlap, selected).otherwise(
            F.concat(F.array(span), selected)
        )

    ranked = F.sort_array(F.transform(spans, with_sort_key))["run"]
    return bind_once(
        ranked,
        lambda ranked: F.aggregate(ranked, F.slice(ranked, 1, 0), add_if_disjoint),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template], min_ratio: float
) -> tuple[Column, list[str]]:
    """Return the template bigram sets as a constant column, and the probe bigrams for prefiltering.

    Every match contains at least one probe bigram. Templates are normalised in Spark so that they
    are processed exactly like the documents.
    """
    texts_json = json.dumps(
        [text for template in templates for text in (template.text, template.name)]
    )
    bigram_sets = F.transform(
        F.from_json(F.lit(texts_json), "array<string>"),
        lambda text: F.array_distinct(
            _bigrams(_extract_words(F.regexp_replace(text, _COPYRIGHT_LINE, "")))
        ),
    )
    [bigram_sets] = spark.range(1, numPartitions=1).select(bigram_sets).first()
    records, probe_bigrams = [], set()
    for (licence, family, *_), bigrams, name_bigrams in zip(
        templates, bigram_sets[::2], bigram_sets[1::2]
    ):
        if bigrams:
            records.append(
                {
                    "licence": licence,
                    "family": family,
                    "n": len(bigrams),
                    "bigrams": bigrams,
                    "name": name_bigrams,
                }
            )
            # Probe with the longest bigrams, which are the least likely to appear in unrelated text.
            probe_bigrams.update(
                sorted(bigrams, key=len)[math.ceil(min_ratio * len(bigrams)) - 1 :]
            )
    schema = "array<struct<licence: string, family: string, n: int, bigrams: array<string>, name: array<string>>>"
    return F.from_json(F.lit(json.dumps(records)), schema), sorted(probe_bigrams)


def _extract_words(text: Column) -> Column:
    """Normalise case and spelling, then split the text into words."""
    normalised = F.lower(text)
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalised = F.replace(normalised, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]++"), 0)


def _bigrams(words: Column) -> Column:
    """Return each pair of adjacent words as a space-separated string."""

    def concat_adjacent(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
        )

    return bind_once(words, concat_adjacent)
