"""Declarative field definitions for report schemas, and the shared parser that applies them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.cells import MISSING_TOKENS, present, rate, text
from sellerlake.functions.dates import day
from sellerlake.functions.file_names import file_period
from sellerlake.functions.quoting import quote_name
from sellerlake.operators.rows import INPUT_ORDER, repartition_small_scan
from sellerlake.reports.verdicts import BAD_ROW
from sellerlake.sources.headers import number_flag_name
from sellerlake.sources.sheets import get_layouts, extract_named_cells

LINEAGE = ("report", "file_name", "row_no", "account_id", "period")


@dataclass(frozen=True)
class Field:
    """A typed column parsed from a single string column.

    Attributes:
        name: Output column name.
        read: Parser that returns the typed value, or null if the cell is malformed.
        source: Source column or header, if it does not match ``name``.
        is_required: Whether a missing value causes the row to be rejected.
        default: Value to use for a missing cell.
        dash: Value to use for a cell containing only ``-``.
        grouped: Whether to strip thousands separators (commas) before parsing.
        lenient: Whether a malformed value becomes null instead of rejecting the row.
        rejected_as: Reject reason to use when the value is malformed.
    """

    name: str
    read: Callable[..., Column] = text
    source: str | None = None
    is_required: bool = False
    default: str | int | None = None
    dash: int | None = None
    grouped: bool = False
    lenient: bool = False
    rejected_as: str = BAD_ROW

    @property
    def header(self) -> str:
        """The name of the field's source column."""
        return self.source or self.name

    def value(self, cell: Column) -> Column:
        """Parse ``cell`` into a typed value. Missing-value tokens must already be null."""
        cleaned = F.replace(cell, F.lit(",")) if self.grouped else cell
        if self.read is rate:
            value = rate(cleaned, F.col(quote_name(number_flag_name(self.header))))
        else:
            value = self.read(cleaned)
        if self.dash is not None:
            value = F.coalesce(value, F.when(cell == "-", self.dash))
        if self.default is not None:
            value = F.coalesce(value, F.when(cell.isNull(), self.default))
        return value


@dataclass(frozen=True)
class DerivedField:
    """A column computed from parsed fields or lineage columns. It never causes a rejection."""

    name: str
    compute: Callable[[], Column]


Fields = Sequence[Field | DerivedField]

required = partial(Field, is_required=True)
optional = partial(Field, is_required=False)

# Rows with a malformed date are rejected but do not count toward the file's bad row threshold.
REPORT_DAY = required("date", day, rejected_as="unreadable_date")
# Monthly snapshots are dated to the first day of the file's month.
SNAPSHOT_MONTH = DerivedField("date", lambda: F.col("period"))


def get_source_columns(fields: Fields) -> list[str]:
    """Return the distinct source column names used by ``fields``."""
    return list(
        dict.fromkeys(field.header for field in fields if isinstance(field, Field))
    )


def parse(
    df: DataFrame,
    fields: Fields,
    keep: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse ``fields`` from string columns and validate each row.

    Returns the lineage and ``keep`` columns, the typed columns, ``reject_reason`` (null for valid
    rows) and ``reject_detail``, which lists each invalid column with its raw value. Validation
    happens here because malformed and missing values are indistinguishable after parsing.
    """
    fields_by_raw_col = {
        f"_{field.name}": field for field in fields if isinstance(field, Field)
    }
    lineage_cols = [name for name in LINEAGE if name in df.columns]
    error_exprs = [
        _validation_error_sql(field, raw_col)
        for raw_col, field in fields_by_raw_col.items()
    ]
    reason_clauses = [
        f"WHEN {raw_col} IS NOT NULL AND {field.name} IS NULL THEN '{field.rejected_as}'"
        for raw_col, field in fields_by_raw_col.items()
        if field.rejected_as != BAD_ROW
    ]
    return (
        df.select(
            "*",
            *(
                present(field.header, missing_tokens).alias(raw_col)
                for raw_col, field in fields_by_raw_col.items()
            ),
        )
        .withColumns(
            {
                field.name: field.value(F.col(raw_col))
                for raw_col, field in fields_by_raw_col.items()
            }
        )
        .withColumns(
            {
                **{
                    field.name: field.compute()
                    for field in fields
                    if isinstance(field, DerivedField)
                },
                "reject_detail": F.concat_ws(
                    "; ", *map(F.expr, filter(None, error_exprs))
                ),
            }
        )
        .selectExpr(
            *lineage_cols,
            *keep,
            *(field.name for field in fields),
            f"CASE {' '.join(reason_clauses)} WHEN reject_detail != '' THEN '{BAD_ROW}' END AS reject_reason",
            "reject_detail",
        )
    )


def parse_export(df: DataFrame, fields: Fields, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``period`` to an export that already has named columns, then :func:`parse` it."""
    return parse(
        repartition_small_scan(
            df.withColumn("period", file_period()), "period", *INPUT_ORDER
        ),
        fields,
        keep,
    )


def parse_sheets(
    sheet_rows: DataFrame, reports: Sequence[str], fields: Fields
) -> DataFrame:
    """Extract the data rows of ``reports`` using their sheet layouts, then :func:`parse` them."""
    headers = [header for header in get_source_columns(fields) if header != "banner"]
    return parse(
        extract_named_cells(sheet_rows, get_layouts(*reports), headers), fields
    )


def _validation_error_sql(field: Field, raw_col: str) -> str | None:
    """Build the SQL for a field's validation error message, or return None if no checks apply."""
    message_exprs = []
    if field.read is not text and not field.lenient:
        message_exprs.append(f"'{field.name} is unreadable: ' || {raw_col}")
    if field.is_required:
        message_exprs.append(f"'{field.name} is missing'")
    if not message_exprs:
        return None
    return f"IF({field.name} IS NULL, coalesce({', '.join(message_exprs)}), NULL)"
