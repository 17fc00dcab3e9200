"""Parse worksheet rows into reports by locating each report's sheet, header row and banner."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.file_names import file_period, file_report, is_report
from sellerlake.functions.quoting import quote_name
from sellerlake.operators.joins import Lookup
from sellerlake.sources.headers import find_header_indices, number_flag_name

SHEET_KEY = ("file_name", "sheet_no")


@dataclass(frozen=True)
class Layout:
    """The location of a report's table in its workbook. Row and sheet indices are 0-based.

    ``sheet`` is a sheet index, an exact sheet name, or None for every sheet. ``skipped_rows`` are
    totals rows below the header. ``blank`` is the report's placeholder for an empty cell.
    """

    sheet: int | str | None = 0
    header_row: int = 0
    skipped_rows: tuple[int, ...] = ()
    blank: str | None = None

    def on_sheet(self) -> Column:
        """Return a predicate matching rows on the report's sheet."""
        if self.sheet is None:
            return F.lit(True)
        return (
            F.col("sheet_name" if isinstance(self.sheet, str) else "sheet_no")
            == self.sheet
        )

    def is_header(self) -> Column:
        """Return a predicate matching the header row by row number."""
        return F.col("row_no") == self.header_row

    def is_data(self) -> Column:
        """Return a predicate matching data rows by row number."""
        return (F.col("row_no") > self.header_row) & ~F.col("row_no").isin(
            list(self.skipped_rows)
        )


_LAZADA_KEY_METRICS = Layout(header_row=5, skipped_rows=(6, 7), blank="-")
_LAZADA_CHAT = Layout(header_row=5, skipped_rows=(6, 7))
_TIKTOK_WEEKLY = Layout(header_row=2, blank="--")

# Worksheet layout of each marketplace report.
LAYOUTS = {
    "Dim_Product": Layout(),
    "Shopee_Return_Refund": Layout(blank="-"),
    "Shopee_Chat": Layout(sheet="Metric Trends"),
    "Shopee_Key_Metrics": Layout(header_row=3),
    "Shopee_Sales_Overview": Layout(header_row=3),
    "Shopee_Traffic": Layout(sheet="All", header_row=3),
    "Shopee_Product": Layout(blank="-"),
    "Laz_Return_Refund": Layout(),
    "Laz_Mall_Return_Refund": Layout(),
    "Laz_Key_Metrics": _LAZADA_KEY_METRICS,
    "Laz_Mall_Key_Metrics": _LAZADA_KEY_METRICS,
    "Laz_Chat": _LAZADA_CHAT,
    "Laz_Mall_Chat": _LAZADA_CHAT,
    "Laz_Product": Layout(header_row=5),
    "Laz_Mall_Product": Layout(header_row=5),
    "TikTok_Key_Metrics": Layout(header_row=4),
    "TikTok_Linked_Account": _TIKTOK_WEEKLY,
    "TikTok_Affiliate_Account": _TIKTOK_WEEKLY,
    "TikTok_Product_Video": _TIKTOK_WEEKLY,
    "TikTok_Affiliate_Video": Layout(header_row=2),
}


def get_layouts(*reports: str) -> dict[str, Layout]:
    """Return the layouts of the given reports."""
    return {report: LAYOUTS[report] for report in reports}


def extract_header_rows(
    sheet_rows_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return each file's header row, if present, with the file's ``report`` and ``period``."""
    return sheet_rows_df.filter(_matches_layout(layouts, Layout.is_header)).withColumns(
        {"report": file_report(), "period": file_period()}
    )


def extract_data_rows(
    sheet_rows_df: DataFrame,
    layouts: Mapping[str, Layout],
    parse_header: Callable[[Column], Column],
    header_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return data rows with their file's ``report``, ``period``, ``banner``, ``blank`` and ``header``.

    ``parse_header`` converts the header cells into ``header`` once per file. Files are skipped if
    their header row is missing or their ``header`` fails ``header_filter``.
    """
    is_header = _matches_layout(layouts, Layout.is_header)
    blank_markers = [
        F.when(F.col("report") == report, layout.blank)
        for report, layout in layouts.items()
        if layout.blank
    ]
    top_rows_df = sheet_rows_df.filter(
        _matches_layout(
            layouts, lambda layout: F.col("row_no").isin(0, layout.header_row)
        )
    )
    sheets_df = (
        top_rows_df.groupBy(*SHEET_KEY)
        .agg(
            F.max(F.when(is_header, F.col("cells"))).alias("header"),
            F.max(F.when(F.col("row_no") == 0, F.get("cells", 0))).alias("banner"),
        )
        .filter(F.col("header").isNotNull())
        .withColumns(
            {
                "header": parse_header(F.col("header")),
                "report": file_report(),
                "period": file_period(),
            }
        )
        .withColumn("blank", F.coalesce(*blank_markers, F.lit("")))
    )
    sheet_lookup = Lookup(
        (
            sheets_df.filter(header_filter(F.col("header")))
            if header_filter
            else sheets_df
        ),
        SHEET_KEY,
    )
    return sheet_lookup.join(
        sheet_rows_df.filter(_matches_layout(layouts, Layout.is_data))
    )


def extract_named_cells(
    sheet_rows_df: DataFrame, layouts: Mapping[str, Layout], headers: Sequence[str]
) -> DataFrame:
    """Return data rows with a string column and a numeric-cell flag for each of ``headers``."""
    data_df = extract_data_rows(
        sheet_rows_df, layouts, lambda cells: find_header_indices(cells, headers)
    )
    return data_df.selectExpr(
        "file_name",
        "sheet_name",
        "row_no",
        "account_id",
        "exported_at",
        "report",
        "period",
        "banner",
        *(
            f"nullif(get(cells, header[{index}]), blank) AS {quote_name(header)}"
            for index, header in enumerate(headers)
        ),
        *(
            f"get(is_number, header[{index}]) AS {quote_name(number_flag_name(header))}"
            for index, header in enumerate(headers)
        ),
    )


def distinct_headers(header_cells: Column) -> Column:
    """Disambiguate duplicate headers by appending ``.1`` to the second occurrence, ``.2`` to the third, etc."""

    def add_suffix(header: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(header_cells, 1, index), lambda other: other == header)
        )
        suffix = F.when(prior_count > 0, F.concat(F.lit("."), prior_count)).otherwise(
            ""
        )
        return F.when(header != "", F.concat(header, suffix))

    return F.transform(header_cells, add_suffix)


def _matches_layout(
    layouts: Mapping[str, Layout], predicate: Callable[[Layout], Column]
) -> Column:
    """Match rows that are on their report's sheet and satisfy ``predicate`` for that report's layout."""
    reports_by_layout: dict[Layout, list[str]] = {}
    for report, layout in layouts.items():
        reports_by_layout.setdefault(layout, []).append(report)
    conditions = (
        predicate(layout) & layout.on_sheet() & is_report(reports)
        for layout, reports in reports_by_layout.items()
    )
    return reduce(operator.or_, conditions)
