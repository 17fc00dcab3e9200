"""Dry-run validation that reports what the loads would reject without writing to the warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.rows import create_small_df, union_by_name
from sellerlake.plans import dimensions, tiktok
from sellerlake.plans.loader import LoadSpec, group_by_source
from sellerlake.plans.monthly import MONTHLY_LOADS
from sellerlake.plans.new_files import FILE_LOADS
from sellerlake.reports.dimensions import BUNDLE_FIELDS, PRICE_FIELDS, product_rows
from sellerlake.reports.fields import parse
from sellerlake.reports.tiktok import key_metric_rows
from sellerlake.reports.verdicts import BAD_ROW
from sellerlake.session import WIDE_ROWS, run_concurrently, session_defaults
from sellerlake.sources.landing import Landing
from sellerlake.sources.workbooks import decode_workbooks
from sellerlake.staged.catalog import Catalog
from sellerlake.staged.loader import dry_run_uploads
from sellerlake.storage import checkpoint

# Some loads merge files or read only the latest. Override their checks to validate every file's rows.
_OWN_ROWS = {
    dimensions.PRODUCTS.check: product_rows,
    tiktok.KEY_METRICS.check: key_metric_rows,
    dimensions.PRICES.check: lambda df: parse(df, PRICE_FIELDS),
    dimensions.BUNDLES.check: lambda df: parse(df, BUNDLE_FIELDS),
}
LOADS = tuple(
    replace(spec, check=_OWN_ROWS.get(spec.check, spec.check))
    for spec in (*MONTHLY_LOADS, *FILE_LOADS, dimensions.PRICES, dimensions.BUNDLES)
)

_COUNTS = ["good_rows", "bad_rows", "set_aside_rows"]
_REPORT = (
    "table_name string, file_name string, upload_id bigint, good_rows bigint, bad_rows bigint, "
    "set_aside_rows bigint, is_refused boolean, first_problem string"
)


def load_dry_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count valid and invalid rows per landed file and upload, so that faulty files can be fetched again.

    ``set_aside_rows`` counts rows that would be excluded without counting toward the bad-row limit,
    and ``first_problem`` describes the first invalid row. An export with no data rows, such as an
    error page, is flagged ``is_failed_export``. ``table_name`` is null for files that match no load,
    and ``upload_id`` is set only for uploads.
    """
    landing = Landing(spark, landing_dir)
    with session_defaults(spark, WIDE_ROWS):
        reports = run_concurrently(
            spark,
            lambda specs: _list_source_files(specs, landing),
            group_by_source(LOADS),
        )
    if landing.has_table("staged_files"):
        catalog = (
            Catalog.read(landing.table("table_catalog"))
            if landing.has_table("table_catalog")
            else Catalog([])
        )
        reports.append(dry_run_uploads(landing.table("staged_files"), catalog))
    is_failed = F.expr(
        f"upload_id IS NULL AND table_name IS NOT NULL AND {' + '.join(_COUNTS)} = 0"
    )
    return union_by_name([create_small_df(spark, _REPORT), *reports]).withColumn(
        "is_failed_export", is_failed
    )


def _list_source_files(specs: list[LoadSpec], landing: Landing) -> DataFrame:
    """List the files in the specs' shared source with validation results. ``sheet_rows`` includes raw workbooks."""
    source_dfs = (
        [landing.table(specs[0].source)] if landing.has_table(specs[0].source) else []
    )
    file_name_dfs = list(source_dfs)
    if specs[0].source == "sheet_rows" and landing.has_table("workbook_files"):
        file_name_dfs.append(landing.table("workbook_files"))
        source_dfs.append(decode_workbooks(file_name_dfs[-1]).rows)
    if not source_dfs:
        return create_small_df(landing.spark, _REPORT)
    results = run_concurrently(
        landing.spark,
        lambda spec: _validate_files(spec, union_by_name(source_dfs)),
        specs,
    )
    return (
        union_by_name(df.select("file_name") for df in file_name_dfs)
        .distinct()
        .withColumn("table_name", F.coalesce(*(spec.table_name() for spec in specs)))
        .join(union_by_name(results), "file_name", "left")
        .fillna(dict.fromkeys(_COUNTS, 0) | {"is_refused": False})
    )


def _validate_files(spec: LoadSpec, source: DataFrame) -> DataFrame:
    reason = F.col("reject_reason")
    error_message = F.when(
        reason == BAD_ROW, F.format_string("row %d: %s", "row_no", "reject_detail")
    )
    file_stats = (
        spec.check(source)
        .groupBy("file_name")
        .agg(
            F.count_if(reason.isNull()).alias("good_rows"),
            F.count_if(reason == BAD_ROW).alias("bad_rows"),
            F.count_if(reason != BAD_ROW).alias("set_aside_rows"),
            (F.count_if(reason == BAD_ROW) > F.lit(spec.max_bad_rows)).alias(
                "is_refused"
            ),
            F.min_by(error_message, F.when(reason == BAD_ROW, F.col("row_no"))).alias(
                "first_problem"
            ),
        )
    )
    return checkpoint(file_stats)
