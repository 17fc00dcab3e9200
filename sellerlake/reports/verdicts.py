"""Split report rows into accepted and rejected sets, recording the reason for each rejection.

A *validated* DataFrame has ``reject_reason`` and ``reject_detail`` columns. Only rows rejected as
``BAD_ROW`` count toward a file's bad row threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.joins import Lookup

BAD_ROW = "bad_row"
FILE_REJECTED = "file_refused"
# Maximum number of bad rows a file can contain and still have its valid rows loaded.
MAX_BAD_ROWS = 10


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows, split into ``accepted`` rows and ``rejected`` rows with their reasons."""

    accepted: DataFrame
    rejected: DataFrame


def mark_rejected(
    df: DataFrame, condition: Column, reason: str, detail: Column | str = ""
) -> DataFrame:
    """Mark rows matching ``condition`` as rejected, overwriting any existing reason and detail."""
    return df.withColumns(
        {
            "reject_reason": F.when(condition, reason).otherwise(
                F.col("reject_reason")
            ),
            "reject_detail": F.when(condition, detail).otherwise(
                F.col("reject_detail")
            ),
        }
    )


def apply_bad_row_threshold(
    df: DataFrame, max_bad_rows: int | None = MAX_BAD_ROWS
) -> ValidationResult:
    """Split validated rows into accepted and rejected, enforcing a per-file bad row threshold.

    Files with more than ``max_bad_rows`` bad rows are rejected entirely; None disables the check.
    Only bad rows are shuffled. ``df`` is scanned more than once, so materialize it first.
    """
    reason = F.col("reject_reason")
    bad_row_count = F.col("bad_rows")
    if max_bad_rows is not None:
        counts_df = (
            df.filter(reason == BAD_ROW)
            .groupBy("file_name")
            .agg(F.count("*").alias("bad_rows"))
        )
        rejected_files = Lookup(
            counts_df.filter(bad_row_count > max_bad_rows), ["file_name"]
        )
        if rejected_files.count:
            detail = F.concat(F.lit("bad rows in the file: "), bad_row_count)
            should_reject = reason.isNull() & bad_row_count.isNotNull()
            df = mark_rejected(
                rejected_files.join(df, "left"), should_reject, FILE_REJECTED, detail
            ).drop("bad_rows")
    return ValidationResult(
        accepted=df.filter(reason.isNull()).drop("reject_reason", "reject_detail"),
        rejected=df.filter(reason.isNotNull()).select(
            "file_name",
            "row_no",
            "period",
            reason.alias("reason"),
            F.col("reject_detail").alias("detail"),
        ),
    )
