"""Candidate span generators for PII detection, and the features used to classify the candidates.

Every pattern is possessive or bounded, so that matching stays linear on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.llm.corpus import ROW_KEY
from sellerlake.session import estimate_partitions

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 12


@dataclass(frozen=True)
class CandidateGenerator:
    """Defines candidate spans as the leftmost non-overlapping matches of a regex.

    Attributes:
        kind: The PII type assigned to its spans.
        pattern: A Java regular expression.
        needs: A key of ``_PREFILTER_PATTERNS``. Texts that fail the prefilter cannot match and are skipped.
        is_valid: Validator that makes this a *base* generator: matches that pass are always PII.
        cues: For loose generators, a regex of context keywords that indicate this PII type.
    """

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column] | None = None
    cues: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def to_addend(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    addends = F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_addend)
    checksum = F.aggregate(addends, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(value)).between(min_digits, 19), checksum % 10 == 0
    ).otherwise(False)


_PREFILTER_PATTERNS = {
    "has_digit": "[0-9]",
    "has_at": r"@|[\[(](?i:at|dot)[\])]| (?i:dot) ",
}
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[(]at[\])] ?| @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"

BASE_GENERATORS = (
    # A match starts at the beginning of a run of local-part characters, or at the end of the previous match.
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "has_at",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "has_digit",
        lambda value: value.rlike(rf"^{_IPV4_OCTET}(\.{_IPV4_OCTET}){{3}}$"),
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        "has_digit",
        lambda value: _passes_luhn(value, 16),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "has_digit",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)
LOOSE_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT}{_DOMAIN_LABEL}(?:(?:{_DOT}|\.){_DOMAIN_LABEL}){{1,5}}"
        rf"|(?: at |@){_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,5}})",
        "has_at",
        cues="e?-?mail|write|contact|reach|correo|courriel",
    ),
    CandidateGenerator(
        "host",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        "has_digit",
        cues="ip|ipv6|mac|host|address|client|device",
    ),
    CandidateGenerator(
        "account",
        r"(?<!\w)(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ .-]?[0-9]){7,18})(?!\w)",
        "has_digit",
        cues="card|visa|amex|mastercard|iban|account|acct|konto|karte|carte|compte|cuenta|tarjeta",
    ),
    CandidateGenerator(
        "telephone",
        r"(?<![\w+(])\(?[0-9][ ().0-9/-]{5,16}[0-9](?!\w)",
        "has_digit",
        cues="phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|téléphone|teléfono|móvil",
    ),
    CandidateGenerator(
        "identity",
        r"(?<![\w-])(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?|[0-9]{8}[A-Z])(?![\w-])",
        "has_digit",
        cues="ssn|social security|passport|nric|national id|tax id|dni|ausweis|passeport|pasaporte",
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?!\w)",
        "has_digit",
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{16})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}",
        "has_digit",
        cues="token|secret|password|passwd|key|apikey|bearer|credentials?|passwort|contraseña",
    ),
)
GENERATORS = BASE_GENERATORS + LOOSE_GENERATORS

# Context keywords indicating that the following number or code is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|ean|sku|serial|tracking|version|build|commit|sha|sha1|sha256|md5|checksum|hash|uuid|"
    "total|price|population|published|released|updated|since|pages?|ticket|reference|file"
)
# Currency and unit suffixes that mark a number as an amount.
_UNITS = r"[$€£]|%(?!%)|(?:usd|eur|km|kg|bytes|people)\b"


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate span, plus one row with a null ``kind`` per text.

    Columns are the row key, ``copies`` (its row count in the input), ``kind``, ``value``, ``start``
    and ``end`` offsets in code points, and the ``before`` and ``after`` context. Candidates of
    different kinds may overlap. Only the candidates are shuffled, partitioned by document.
    """
    # Offsets are the running sum of the lengths of the matches and the gaps between them.
    offset_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
    candidate_array = F.concat(
        F.array(F.lit(None)), *map(_extract_candidates, GENERATORS)
    )
    prefilters = {
        name: F.col("text").rlike(pattern)
        for name, pattern in _PREFILTER_PATTERNS.items()
    }
    candidates = texts.withColumns(prefilters).select(
        *ROW_KEY, F.inline_outer(candidate_array)
    )
    return (
        candidates.groupBy(*candidates.columns)
        .agg(F.count("*").alias("copies"))
        .repartition(estimate_partitions(texts), *ROW_KEY)
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(offset_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("number", "gap")
    )


def is_base() -> Column:
    """Return whether a candidate is a valid match of a base generator."""
    checks = (
        F.when(F.col("kind") == gen.kind, gen.is_valid(F.col("value")))
        for gen in BASE_GENERATORS
    )
    return F.coalesce(*checks, F.lit(False))


def features() -> dict[str, Column]:
    """Return integer feature columns for a loose candidate's kind, format and context."""
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")

    def distance_to(keywords: str) -> Column:
        gap = F.regexp_extract(
            before, rf"(?s)\A.*(?<!\p{{L}})(?:{keywords})((?!\p{{L}}).+)", 1
        )
        return F.coalesce(F.nullifzero(F.length(gap)), F.lit(CONTEXT_BEFORE))

    cue_distance = F.coalesce(
        *(
            F.when(F.col("kind") == gen.kind, distance_to(gen.cues))
            for gen in LOOSE_GENERATORS
        )
    )
    feature_columns = {
        f"is_{gen.kind}": F.col("kind") == gen.kind for gen in LOOSE_GENERATORS
    } | {
        "length": F.length(value),
        "digits": F.length(_extract_digits(value)),
        "capitals": F.regexp_count(value, F.lit("[A-Z]")),
        "groups": F.regexp_count(value, F.lit("[A-Za-z0-9]++")),
        "first_group": F.length(F.regexp_extract(value, "[A-Za-z0-9]++", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), "[A-Za-z0-9]++", 0)),
        "has_brackets": value.rlike(r"\([0-9]{2,4}\)|[\[(](?i:at|dot)"),
        "is_hexadecimal": value.rlike(r"\A[0-9A-Fa-f]++\z"),
        "has_key_prefix": value.rlike(r"\A(?:AKIA|gh[ops]_|sk[-_]|xox[abp]-|AIza)"),
        "is_card_number": value.rlike(r"\A[3-6]") & _passes_luhn(value, 14),
        "own_cue": cue_distance,
        "harmless_cue": distance_to(_NON_PII_KEYWORDS),
        "is_assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "is_amount": before.rlike(r"[$€£#]\s?\z") | after.rlike(rf"\A\s?(?:{_UNITS})"),
    }
    return {name: column.cast("int") for name, column in feature_columns.items()}


def _extract_candidates(generator: CandidateGenerator) -> Column:
    def build_candidates(values: Column) -> Column:
        def with_context(gaps: Column) -> Column:
            return F.transform(
                values,
                lambda value, index: F.struct(
                    F.lit(generator.kind).alias("kind"),
                    index.alias("number"),
                    value.alias("value"),
                    F.length(gaps[index]).alias("gap"),
                    F.right(gaps[index], F.lit(CONTEXT_BEFORE)).alias("before"),
                    F.left(gaps[index + 1], F.lit(CONTEXT_AFTER)).alias("after"),
                ),
            )

        return F.when(
            F.size(values) > 0,
            bind_once(F.split("text", generator.pattern), with_context),
        )

    matches = F.regexp_extract_all("text", F.lit(generator.pattern), 0)
    return F.coalesce(
        F.when(F.col(generator.needs), bind_once(matches, build_candidates)), F.array()
    )
