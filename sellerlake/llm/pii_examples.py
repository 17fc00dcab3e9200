"""Synthetic labeled sentences for training the span classifier when the user provides no annotations.

All values are generated from format templates: ``#`` is a digit, ``^`` an uppercase letter, ``~`` a
lowercase letter, ``%`` a hexadecimal digit and ``*`` any letter or digit.
"""

from __future__ import annotations

import itertools
import json
import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}

# For each kind: formats that are PII in any context, ambiguous formats that are PII only after
# a keyword prefix, and those prefixes.
_PII_TEMPLATES = {
    "mailbox": (
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~~(at)~~~~~.org",
            "~~~~## at ~~~~~ dot net",
            "~~~~~~ @ ~~~~.co.uk",
        ),
        (),
        ("Email: ", "write to ", "contact me: "),
    ),
    "host": (
        (
            "2001:db8:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%%",
            "0%:%%:%%:%%:%%:%%",
        ),
        (),
        ("client IP ", "MAC address: ", "host="),
    ),
    "account": (
        (
            "DE##" + " ####" * 4 + " ##",
            "GB##^^^^" + "#" * 14,
            "FR##" + " ####" * 5 + " ###",
            "NL## ^^^^ #### #### ##",
        ),
        (
            "#### #### #### ####",
            "#" * 16,
            "3### ###### #####",
            "####-####-####-####",
            "#" * 10,
            "###-#####-#",
        ),
        (
            "my card is ",
            "Card number: ",
            "bank account ",
            "Konto ",
            "tarjeta ",
            "pay to account no. ",
        ),
    ),
    "telephone": (
        ("(###) ###-####", "(0##) #### ####", "###-###-####", "0# ## ## ## ##"),
        (
            "###.###.####",
            "#### ####",
            "0#########",
            "0###/#######",
            "### ### ###",
            "###-####",
            "0#### ######",
        ),
        (
            "call me on ",
            "Tel: ",
            "phone ",
            "my mobile number is ",
            "Telefon ",
            "teléfono: ",
            "Fax ",
        ),
    ),
    "identity": (
        ("###-##-####",),
        (
            "#########",
            "### ## ####",
            "^########",
            "S#######^",
            "^^######^",
            "########^",
        ),
        ("SSN: ", "passport no. ", "NRIC ", "social security number is ", "DNI "),
    ),
    "birthdate": (
        (),
        ("19##-0#-1#", "1#/0#/19##", "2#.0#.200#", "#/#/19##"),
        ("born on ", "Date of birth: ", "DOB ", "geboren am "),
    ),
    "secret": (
        (
            "AKIA^^^#^^^^^^#^^^^^",
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
            "xoxb-##########-" + "*" * 24,
        ),
        (
            "%" * 40,
            "%" * 32,
            "#" + "*" * 23,
            "#" + "*" * 42 + "=",
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "^#" * 20,
        ),
        (
            'token = "',
            "API_KEY=",
            "password: ",
            "Authorization: Bearer ",
            '"secret": "',
            "the access key is ",
        ),
    ),
}
_NON_PII_FORMATS = (
    "1#:3#:0#",
    "#:2#:4#",
    "19##-20##",
    "#.###.###",
    "###.######",
    "978-#-###-#####-#",
    "~~~~/~~~~~/20##/~~~~~-~~~~",
)
_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "see ",
    "it was ",
    "und ",
    "de la ",
    "value: ",
    "(",
)
_NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "commit ",
    "sha256: ",
    "published on ",
    "total $",
    "call about order ",
)
_SUFFIXES = ("", ".", " and more", '" was set', ", thanks", "\nNext")


def generate_example_sentences(spark: SparkSession) -> DataFrame:
    """Generate about two thousand examples with ``doc_id``, ``text`` and labeled PII ``spans``."""
    rng, rows = random.Random(0), []
    for (kind, prefix, template), _ in itertools.product(
        _iter_example_specs(), range(2)
    ):
        value = "".join(
            rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))
            for character in template
        )
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        rows.append(
            {
                "doc_id": len(rows),
                "text": prefix + value + rng.choice(_SUFFIXES),
                "spans": spans,
            }
        )
    schema = "array<struct<doc_id: long, text: string, spans: array<struct<kind: string, start: long, end: long>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )


def _iter_example_specs() -> Iterator[tuple[str | None, str, str]]:
    """Yield ``(kind, prefix, template)`` tuples, where ``kind`` is None for negative examples."""
    negative_prefixes = _NEUTRAL_PREFIXES + _NON_PII_PREFIXES
    for kind, (unambiguous, ambiguous, pii_prefixes) in _PII_TEMPLATES.items():
        yield from itertools.product([kind], pii_prefixes, unambiguous + ambiguous)
        yield from itertools.product([kind], _NEUTRAL_PREFIXES, unambiguous)
        yield from itertools.product([None], negative_prefixes, ambiguous)
    yield from itertools.product([None], negative_prefixes, _NON_PII_FORMATS)
