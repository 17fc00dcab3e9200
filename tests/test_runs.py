"""Tests for jobs that span multiple tables or runs: failure handling, restarts and merges."""

import datetime as dt
import gzip
import shutil
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from sellerlake import storage
from sellerlake.cli import main
from sellerlake.plans import merges, monthly, shopee, tiktok
from sellerlake.plans.backfill import PROGRESS_TABLE, Backfill, order_table_summary
from sellerlake.plans.dry_run import LOADS, load_dry_run
from sellerlake.plans.loader import prepare, quarantine_table_name
from sellerlake.plans.new_files import (
    PROCESSED_FILES_TABLE,
    load_new_files,
    read_processed_files,
)
from sellerlake.session import run_concurrently
from sellerlake.sinks import exports
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.staged.jobs import staged_file_load
from tests.support.compare import query_landing, collect_sorted_rows
from tests.support.landing import LANDING_TABLES

AUGUST, SEPTEMBER, OCTOBER, NOVEMBER = (
    dt.date(2024, month, 1) for month in (8, 9, 10, 11)
)


def get_table_path(warehouse, table):
    return Path(warehouse.folder.removeprefix("file:"), table)


def fail(*_):
    raise OSError("failure made up for the test")


def test_table_failure_is_isolated_and_loads_no_stale_data(
    spark, landing, warehouse, monkeypatch
):
    for month in ("Sep", "Oct"):
        landing.sheet(
            f"Dim_Product_{month}2024.xlsx",
            {0: ["SKU", "Product Name"], 1: ["a", "Tea"]},
        )
    landing.sheet(
        "Shopee_Traffic_Sep2024.xlsx",
        {3: ["Date"], 4: ["01-09-2024"]},
        name="All",
        tab=2,
    )
    landing.sheet("Laz_Product_Sep2024.xls", {0: ["Export failed"]})
    monthly.monthly_load_run(
        spark, landing.folder, warehouse.folder, ["Shopee_Traffic"]
    )
    Path(landing.folder, "tiktok_order_lines.parquet").write_text(
        "damage made up for the test"
    )
    loads = [
        replace(load, check=fail) if load is shopee.TRAFFIC else load
        for load in monthly.MONTHLY_LOADS
    ]
    monkeypatch.setattr(monthly, "MONTHLY_LOADS", loads)

    tables = ["Dim_Product", "Laz_Product", "Shopee_Traffic", "TikTok_Order"]
    result_df = monthly.monthly_load_run(
        spark, landing.folder, warehouse.folder, tables, [SEPTEMBER]
    )

    assert collect_sorted_rows(result_df) == [
        ("Dim_Product", SEPTEMBER, "loaded", 1),
        ("Laz_Product", SEPTEMBER, "empty", 0),
        ("Shopee_Traffic", SEPTEMBER, "failed", 0),
        ("TikTok_Order", None, "failed", 0),
    ]
    assert warehouse.read("Shopee_Traffic").count() == 1
    [staged_file] = get_table_path(warehouse, "exports").glob(
        "staging/Shopee_Traffic/*/*/verdict=good/part-*"
    )
    assert '"visitors":null' in staged_file.read_text()


def test_rerun_appends_duplicates_unless_replace_is_set(spark, landing, warehouse):
    for month in ("Sep", "Oct"):
        landing.sheet(
            f"Dim_Product_{month}2024.xlsx",
            {0: ["SKU", "Product Name"], 1: ["a", "Tea"]},
        )

    def run(**options):
        monthly.monthly_load_run(
            spark, landing.folder, warehouse.folder, ["Dim_Product"], **options
        )
        return collect_sorted_rows(
            warehouse.read("Dim_Product").groupBy("period").count()
        )

    run()
    assert run() == [(SEPTEMBER, 2), (OCTOBER, 2)]
    assert run(periods=[SEPTEMBER], replace=True) == [(SEPTEMBER, 1), (OCTOBER, 2)]


@pytest.mark.parametrize(("max_bad_rows", "status"), [(0, "empty"), (1, "loaded")])
def test_bad_row_threshold_is_configurable(spark, landing, max_bad_rows, status):
    landing.export(
        "tiktok_order_lines", "TikTok_Order_Sep2024.csv", [{}, {"taxes": "-"}]
    )
    result_df = monthly.monthly_load_run(
        spark, landing.folder, tables=["TikTok_Order"], max_bad_rows=max_bad_rows
    )
    assert collect_sorted_rows(result_df, "status") == [(status,)]


def test_dry_run_reports_validation_result_per_file(spark, landing):
    invalid_price = {"paid_price": "free"}
    missing_sku = {"seller_sku": ""}
    for suffix, bad_row_count in (("a", 10), ("b", 11)):
        units = [{}, {}, missing_sku] + [
            invalid_price | {"order_number": f"o{i}"} for i in range(bad_row_count)
        ]
        landing.export("lazada_order_units", f"Laz_Order_Sep2024_{suffix}.xlsx", units)

    sample_error = "row 4: paid_price is unreadable: free"
    assert collect_sorted_rows(load_dry_run(spark, landing.folder)) == [
        (
            "Laz_Order",
            "Laz_Order_Sep2024_a.xlsx",
            None,
            1,
            10,
            1,
            False,
            sample_error,
            False,
        ),
        (
            "Laz_Order",
            "Laz_Order_Sep2024_b.xlsx",
            None,
            1,
            11,
            1,
            True,
            sample_error,
            False,
        ),
    ]


def test_dry_run_lists_all_files_and_matches_actual_rejections(
    spark, data_dir, warehouse
):
    zone = Landing(spark, str(data_dir / "sf0.01"))
    report = load_dry_run(spark, zone.folder).collect()

    # The Shopee chat workbook populates two tables, so it has one report row per table.
    file_names_sql = " UNION ALL ".join(
        f"SELECT DISTINCT file_name FROM {table}" for table in LANDING_TABLES[:-2]
    )
    all_files = query_landing(
        zone.folder, f"({file_names_sql}) UNION ALL SELECT file_name FROM staged_files"
    ).fetchall()
    assert sorted((row.file_name,) for row in report) == sorted(all_files)
    assert "Combined_Laz_Chat" in {
        row.table_name for row in report if row.is_failed_export
    }

    def load_and_get_rejected_files(load):
        with prepare(load, zone, warehouse) as batch:
            batch.store()
        quarantined_rows = [
            row
            for table in load.tables
            for row in warehouse.read(quarantine_table_name(table)).collect()
        ]
        loaded_files = {
            name
            for table in load.tables
            for (name,) in collect_sorted_rows(warehouse.read(table), "file_name")
        }
        bad_row_counts = Counter(
            row.file_name for row in quarantined_rows if row.reason == "bad_row"
        )
        return {
            name
            for name, count in bad_row_counts.items()
            if count > 10 and name not in loaded_files
        }

    rejected_files = set().union(
        *run_concurrently(
            spark,
            load_and_get_rejected_files,
            [load for load in LOADS if load.max_bad_rows],
        )
    )
    workbook_names = {
        name
        for (name,) in collect_sorted_rows(zone.table("workbook_files"), "file_name")
    }
    assert (
        rejected_files
        and {
            row.file_name for row in report if row.is_refused and row.upload_id is None
        }
        - workbook_names
        == rejected_files
    )
    rejected_uploads = collect_sorted_rows(
        staged_file_load(spark, zone.folder).filter("status = 'refused'"), "upload_id"
    )
    predicted_rejections = sorted(
        (row.upload_id,)
        for row in report
        if row.is_refused and row.upload_id is not None
    )
    assert rejected_uploads and predicted_rejections == rejected_uploads


def test_export_failure_aborts_load_before_table_write(
    spark, data_dir, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr("sellerlake.cli.build_session", lambda: spark)
    monkeypatch.setattr(tiktok, "export_periods", fail)
    path_args = [
        "--landing",
        str(data_dir / "sf0.001"),
        "--warehouse",
        warehouse.folder,
    ]
    assert main(["monthly", *path_args, "--tables", "TikTok_Return_Refund"]) == 1
    assert "failed" in capsys.readouterr().out and not warehouse.has_table(
        "TikTok_Return_Refund"
    )


def test_rows_staged_by_previous_run_are_not_reloaded(
    spark, landing, warehouse, tmp_path
):
    landing.export("tiktok_order_lines", "TikTok_Order_Sep2024.csv", [{}])
    revised_landing = type(landing)(tmp_path / "corrected")
    revised_landing.export(
        "tiktok_order_lines", "TikTok_Order_Sep2024.csv", [{"taxes": "-"}]
    )
    for zone, expected in (
        (landing, (1, 0)),
        (revised_landing, (0, 1)),
        (landing, (1, 0)),
    ):
        monthly.monthly_load_run(
            spark, zone.folder, warehouse.folder, ["TikTok_Order"], replace=True
        )
        assert (
            warehouse.read("TikTok_Order").count(),
            warehouse.read("TikTok_Order_Quarantine").count(),
        ) == expected


def test_large_month_is_staged_as_gzip_and_can_be_replaced(spark, data_dir, warehouse):
    run = partial(
        monthly.monthly_load_run,
        spark,
        str(data_dir / "sf0.1"),
        warehouse.folder,
        ["TikTok_Order"],
    )
    [(*_, rows_loaded)] = first_result = collect_sorted_rows(run([SEPTEMBER]))
    assert collect_sorted_rows(run([SEPTEMBER], replace=True)) == first_result

    part_files = list(
        get_table_path(warehouse, "exports").glob(
            "staging/TikTok_Order/*/*/verdict=good/part-*"
        )
    )
    decompressed = b"".join(gzip.decompress(path.read_bytes()) for path in part_files)
    assert (
        decompressed.count(b"\n") >= rows_loaded > 0
        and b'"cancel_by":null' in decompressed
    )
    assert sum(path.stat().st_size for path in part_files) < len(decompressed) / 5


def test_load_filters_and_replaces_single_period(spark, landing, warehouse):
    for month in ("Sep", "Oct"):
        landing.export("shopee_order_lines", f"Shopee_Order_{month}2024.xlsx", [{}])
    september_files = set(
        shopee.shopee_order_load(
            spark, landing.folder, warehouse.folder, periods=[SEPTEMBER]
        ).inputFiles()
    )
    for _ in range(2):
        orders_df = shopee.shopee_order_load(
            spark, landing.folder, warehouse.folder, periods=[OCTOBER], replace=True
        )
    assert collect_sorted_rows(orders_df, "period") == [
        (SEPTEMBER,),
        (OCTOBER,),
    ] and september_files < set(orders_df.inputFiles())


def test_incremental_load_is_idempotent_and_preserves_existing_files(
    spark, landing, warehouse, monkeypatch
):
    def add_weekly_exports(week, month):
        video = {"ID": "1", "Product": "Tea"}
        landing.report(
            f"TikTok_Product_Video_Sep2024_w{week}.xlsx",
            2,
            [video],
            banner=f"start ~ 2024-09-{7 * week}",
        )
        landing.export(
            "outbound_lines", f"Outbound_{month}2024.xlsx", [{}, {"order_qty": "x"}]
        )

    zone = Landing(spark, landing.folder)
    original_append = warehouse.append
    add_weekly_exports(1, "Aug")
    landing.export(
        "outbound_lines",
        "Outbound_Aug2024_refused.xlsx",
        [{}] + [{"order_qty": "x"}] * 11,
    )
    load_new_files(zone, warehouse)
    initial_files = set(get_table_path(warehouse, "").rglob("part-*"))
    add_weekly_exports(2, "Sep")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            warehouse,
            "append",
            lambda table, df: (
                fail() if table == PROCESSED_FILES_TABLE else original_append(table, df)
            ),
        )
        load_new_files(zone, warehouse)

    assert [load_new_files(zone, warehouse).count() for _ in range(2)] == [2, 0]
    assert [
        row[-2:] for row in collect_sorted_rows(read_processed_files(warehouse))
    ] == [(1, 1), (1, 0), (2, 1), (1, 1), (2, 1)]
    assert warehouse.read("Outbound_Quarantine").count() == 14
    assert spark.read.json(warehouse.export_folder("Outbound")).count() == 2
    assert initial_files < set(get_table_path(warehouse, "").rglob("part-*"))


def test_backfill_resumes_after_failing_to_record_progress(
    spark, landing, warehouse, monkeypatch
):
    for month in ("Aug", "Sep", "Oct"):
        landing.export(
            "tiktok_order_lines",
            f"TikTok_Order_{month}2024.csv",
            [{}, {"quantity": "2"}],
        )

    def create_backfill():
        return Backfill(Landing(spark, landing.folder), warehouse, [tiktok.ORDERS])

    def list_august_files():
        return set(get_table_path(warehouse, "TikTok_Order").glob(f"period={AUGUST}/*"))

    create_backfill().run(max_periods=1)
    initial_files = list_august_files()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append", fail)
        create_backfill().run(months_per_step=1)
    assert create_backfill().periods == [SEPTEMBER, OCTOBER]
    create_backfill().run()

    expected = [
        ("TikTok_Order", month, 2, 1, 3) for month in (AUGUST, SEPTEMBER, OCTOBER)
    ]
    assert collect_sorted_rows(order_table_summary(warehouse)) == expected
    assert list_august_files() == initial_files
    assert warehouse.read(PROGRESS_TABLE).count() == 3


@pytest.mark.parametrize(
    "months", [[SEPTEMBER, OCTOBER, OCTOBER], [OCTOBER, SEPTEMBER]]
)
def test_order_merge_keeps_latest_export_regardless_of_batch_order(
    spark, landing, warehouse, months
):
    old_lines = [
        {"order_id": "a", "sku": "x"},
        {"order_id": "a", "sku": "gone"},
        {"order_id": "b", "sku": "x"},
    ]
    new_lines = [
        {"order_id": "a", "sku": "x"},
        {"order_id": "a", "sku": "x", "order_status": "Cancelled"},
        {"sku": ""},
    ]
    landing.export(
        "shopee_order_lines",
        "Shopee_Order_Sep2024.xlsx",
        old_lines,
        order_status="Open",
    )
    landing.export(
        "shopee_order_lines",
        "Shopee_Order_Oct2024.xlsx",
        new_lines,
        exported_at=dt.datetime(2024, 11, 2),
    )

    for month in months:
        batch_df = Landing(spark, landing.folder, [month]).table("shopee_order_lines")
        merges.merge_order_lines(warehouse, merges.prepare_merge_rows(batch_df))

    orders_df = warehouse.read(merges.CURRENT_ORDERS_TABLE).select(
        "order_id", "sku", "order_status", "units"
    )
    assert collect_sorted_rows(orders_df) == [
        ("a", "x", "Cancelled", 2),
        ("b", "x", "Open", 1),
    ]
    assert collect_sorted_rows(
        warehouse.read("Shopee_Order_Current_Quarantine"), "detail"
    ) == [("no usable sku",)]


def test_reverted_product_name_creates_new_scd2_version(spark, warehouse):
    name_by_month = {AUGUST: "Tea", SEPTEMBER: "Tea", OCTOBER: "Chai", NOVEMBER: "Tea"}
    for months in ([AUGUST, SEPTEMBER], [OCTOBER, NOVEMBER], [SEPTEMBER, OCTOBER]):
        rows = [(month, "a", name_by_month[month]) for month in months]
        products_df = spark.createDataFrame(
            rows, "period date, sku string, product_name string"
        )
        merges.merge_product_names(warehouse, products_df)
    assert collect_sorted_rows(warehouse.read(merges.NAME_HISTORY_TABLE)) == [
        ("a", AUGUST, "Tea", OCTOBER, False),
        ("a", OCTOBER, "Chai", NOVEMBER, False),
        ("a", NOVEMBER, "Tea", None, True),
    ]


def test_replace_periods_clears_partitions_with_no_new_rows(spark, warehouse):
    df = spark.createDataFrame(
        [(1, AUGUST), (2, SEPTEMBER), (3, None), (4, OCTOBER)], "id long, period date"
    )
    warehouse.append("Facts", df.union(df))
    warehouse.replace_periods("Facts", df.filter("id = 4"), [SEPTEMBER, OCTOBER, None])
    assert collect_sorted_rows(warehouse.read("Facts"), "id") == [(1,), (1,), (4,)]


def test_warehouse_recovers_tables_from_existing_files(spark, warehouse, tmp_path):
    warehouse.append(
        "Facts", spark.createDataFrame([(None, 1)], "period date, id long")
    )
    copy_path = shutil.copytree(get_table_path(warehouse, ""), tmp_path / "a copy")
    reopened = Warehouse(spark, str(copy_path))
    reopened.append(
        "Facts", spark.createDataFrame([(2, AUGUST)], "ID long, period date")
    )
    assert collect_sorted_rows(reopened.read("Facts")) == [(1, None), (2, AUGUST)]
    with pytest.raises(ValueError, match="colour"):
        reopened.append("Facts", spark.range(1).toDF("colour"))


def test_uncommitted_files_from_interrupted_append_do_not_create_duplicates(
    spark, warehouse
):
    df = spark.createDataFrame(
        [(1, AUGUST), (2, SEPTEMBER), (3, OCTOBER)], "id long, period date"
    )
    warehouse.append("Facts", df.filter("id = 1"))
    uncommitted_path = (
        get_table_path(warehouse, "Facts")
        / "_temporary"
        / "0"
        / "task_202410010000_0001_m_000000"
    )
    df.filter("id = 2").write.partitionBy("period").parquet(str(uncommitted_path))
    warehouse.append_missing("Facts", df, ["id"])
    assert collect_sorted_rows(warehouse.read("Facts")) == collect_sorted_rows(df)


def test_scratch_folder_is_under_shared_folder_and_removed_on_exit(spark):
    with storage.scratch_folder(spark, "trial") as folder:
        assert folder.startswith(storage.shared_folder(spark))
        assert (
            storage.materialize_to_parquet(spark.range(3), f"{folder}/rows").count()
            == 3
        )
    assert not storage.has_files(spark, folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(mock_spark)


def test_gzip_staging_limits_lines_per_file(spark, landing, warehouse, monkeypatch):
    monkeypatch.setattr(monthly, "PLAIN_STAGE_BYTES", 0)
    monkeypatch.setattr(exports, "LINES_PER_GZIP_FILE", 3)
    landing.export("tiktok_order_lines", "TikTok_Order_Sep2024.csv", [{}] * 50)
    result_df = monthly.monthly_load_run(
        spark, landing.folder, warehouse.folder, ["TikTok_Order"]
    )
    assert collect_sorted_rows(result_df, "rows_loaded") == [(50,)]
    part_files = get_table_path(warehouse, "exports").glob(
        "staging/TikTok_Order/*/*/*/part-*"
    )
    line_counts = [
        gzip.decompress(path.read_bytes()).count(b"\n") for path in part_files
    ]
    assert (sum(line_counts), max(line_counts)) == (50, 3)
