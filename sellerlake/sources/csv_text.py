"""CSV (RFC 4180) reader that resolves columns from each file's own header.

Spark's CSV source aligns columns across files by position, which silently swaps values when a
marketplace reorders them. This reader splits each file into records in the scan task, then shuffles
the records in blocks before parsing their fields, so that a large file does not cause a straggler.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.file_names import file_period
from sellerlake.functions.quoting import quote_name
from sellerlake.session import estimate_partitions
from sellerlake.sources.headers import find_header_indices

RECORDS_PER_BLOCK = 2000

_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?!\A\ufeff)(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def parse_record_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"({_FIELD}),"))
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header_fields() -> Column:
    """Parse the first record of ``content`` into fields, skipping any byte-order mark."""
    return parse_record_fields(F.regexp_extract("content", _RECORD, 0))


def parse_csv_records(
    files_df: DataFrame, parse_header: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per data record, with its ``row_no`` (the header is row 0) and ``cells``.

    ``parse_header`` builds the ``header`` column from the header fields, once per file.
    """
    lineage_cols = [name for name in files_df.columns if name != "content"]
    records = F.posexplode(F.regexp_extract_all("content", F.lit(_RECORD), 0))
    return (
        files_df.withColumns(
            {"period": file_period(), "header": parse_header(parse_header_fields())}
        )
        .select(*lineage_cols, "period", "header", records.alias("row_no", "record"))
        .filter(F.col("row_no") > 0)
        .repartition(
            estimate_partitions(files_df),
            "file_name",
            F.floor(F.col("row_no") / RECORDS_PER_BLOCK),
        )
        .withColumns(
            {
                "row_no": F.col("row_no").cast("long"),
                "cells": parse_record_fields(F.col("record")),
            }
        )
        .drop("record")
    )


def extract_named_fields(
    files_df: DataFrame, headers: Sequence[str], keep_tabs: bool = False
) -> DataFrame:
    """Extract a string column for each of ``headers``, and flag records with extra fields as ``overlong``.

    TikTok pads IDs and timestamps with tabs to stop spreadsheets from reformatting them. Tabs are
    removed unless ``keep_tabs`` is set.
    """
    cleanup_template = "{}" if keep_tabs else "replace({}, '\\t')"

    def parse_header(fields: Column) -> Column:
        return F.struct(
            find_header_indices(fields, headers).alias("places"),
            F.size(fields).alias("width"),
        )

    return parse_csv_records(files_df, parse_header).selectExpr(
        "* EXCEPT (header, cells)",
        "size(cells) > header.width AS overlong",
        *(
            cleanup_template.format(f"get(cells, header.places[{index}])")
            + f" AS {quote_name(header)}"
            for index, header in enumerate(headers)
        ),
    )
