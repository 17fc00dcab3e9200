"""Tests for staged uploads against a record-by-record reference implementation. All uploaded data is synthetic."""

import datetime as dt
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from sellerlake.analytics.finance import ad_spend_return
from sellerlake.duckdb_terms import PERIOD, REPORT, SOLD_ROWS
from sellerlake.plans.shopee import shopee_traffic_load
from sellerlake.staged import jobs, loader
from sellerlake.streaming.arrivals import stream_staged_arrivals
from tests.support.compare import assert_rows, query_landing, collect_sorted_rows
from tests.support.dirt import write_dirty_copy
from tests.support.staged import validate_uploads, parse, parse_date

GOOD = '{"Date": "5-9-2024", "n": 1}'
BAD = '{"Date": "2024-09-05", "n": 1.5}'


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    target = tmp_path_factory.mktemp("uploads")
    write_dirty_copy(data_dir / "sf0.01", target, seed=11)
    return str(target)


@pytest.fixture(scope="module")
def uploads(folder):
    return validate_uploads(folder)


@pytest.fixture
def counts(landing):
    landing.catalog_table("Counts", "Date DATE REQUIRED", "N INTEGER NULLABLE")
    return landing


def get_loaded_records(uploads, table):
    return [
        (upload.row, record)
        for upload in uploads
        if upload.table == table
        for record in upload.loaded
    ]


def test_load_results_and_stored_values_match_reference(
    spark, folder, uploads, warehouse
):
    def summarize_upload(upload):
        records = upload.records
        dropped_count = sum(not rec.is_usable for rec in records)
        bad_count = sum(bool(rec.violations) for rec in records)
        return (
            upload.table,
            upload.status,
            len(records),
            dropped_count,
            bad_count,
            len(upload.loaded),
        )

    assert {upload.status for upload in uploads} == {
        "loaded",
        "refused",
        "skipped",
        "unrouted",
    }
    assert_rows(
        jobs.staged_file_load(spark, folder, warehouse.folder),
        [
            (
                upload.row["upload_id"],
                upload.row["file_name"],
                *summarize_upload(upload),
            )
            for upload in uploads
        ],
    )
    for table in {upload.table for upload in uploads} - {None, jobs.PARCEL_TABLE}:
        stored_df = warehouse.read(table).drop(
            "file_name", "row_no", "account_id", "upload_id", "period"
        )
        assert_rows(
            stored_df,
            [
                tuple(record.values.values())
                for _, record in get_loaded_records(uploads, table)
            ],
        )
    quarantined_count = sum(
        len(upload.records) - len(upload.loaded) for upload in uploads
    )
    assert warehouse.read(loader.QUARANTINE_TABLE).count() == quarantined_count


def test_replace_keeps_latest_valid_upload_per_file(spark, folder, uploads):
    uploads_by_name = defaultdict(list)
    for upload in sorted(
        uploads, key=lambda u: (u.row["uploaded_at"], u.row["upload_id"])
    ):
        if upload.status == "loaded":
            uploads_by_name[upload.row["file_name"]].append(upload)
    assert_rows(
        jobs.staged_file_replace(spark, folder),
        [
            (
                name,
                latest.table,
                latest.row["upload_id"],
                len(latest.loaded),
                len(superseded),
            )
            for name, (*superseded, latest) in uploads_by_name.items()
        ],
    )


def test_streaming_load_matches_reference(spark, folder, uploads):
    periods = dict(
        query_landing(
            folder, f"SELECT file_name, {PERIOD} FROM staged_files"
        ).fetchall()
    )
    groups = defaultdict(Counter)
    for upload in uploads:
        if upload.status in ("loaded", "refused"):
            period = periods[upload.row["file_name"]]
            groups[upload.table, period].update(
                {upload.status: 1, "rows": len(upload.loaded)}
            )
    expected = [
        (*key, totals["loaded"], totals["refused"], totals["rows"])
        for key, totals in groups.items()
    ]
    assert_rows(stream_staged_arrivals(spark, folder), expected)


def test_date_repair_changes_only_the_date(spark, folder, uploads, warehouse):
    assert_rows(
        jobs.staged_date_repair(spark, folder, warehouse.folder),
        [
            (upload.row["upload_id"], rec.line_no, rec.outcome, rec.date)
            for upload in uploads
            for rec in upload.records
        ],
    )
    sql = f"SELECT file_name, {REPORT} || strftime({PERIOD}, '_%b%Y') FROM staged_files"
    stems = dict(query_landing(folder, sql).fetchall())
    expected = defaultdict(list)
    actual = defaultdict(list)
    for upload in sorted(uploads, key=lambda u: u.row["upload_id"]):
        for record in filter(lambda rec: rec.is_usable, upload.records):
            date_override = {"Date": str(record.date)} if record.date else {}
            fields = [
                (name, date_override.get(name, value))
                for name, value in parse(record.line)
            ]
            stem = stems[upload.row["file_name"]] or "__HIVE_DEFAULT_PARTITION__"
            expected[f"file={stem}", f"upload_id={upload.row['upload_id']}"].append(
                fields
            )
    for part in sorted(
        Path(warehouse.export_folder("repaired").removeprefix("file:")).glob(
            "*/*/part-*"
        )
    ):
        actual[part.parts[-3:-1]] += map(
            parse, part.read_bytes().decode().split("\n")[:-1]
        )
    assert actual == expected


def test_quarantined_violations_match_reference(spark, folder, uploads):
    assert_rows(
        jobs.staged_record_quarantine(spark, folder),
        [
            (
                upload.row["upload_id"],
                record.line_no,
                column,
                upload.table,
                violation,
                record.line,
            )
            for upload in uploads
            for record in upload.records
            for column, violation in record.violations
        ],
    )


def test_ad_charges_match_reference(spark, folder, uploads):
    charges = get_loaded_records(uploads, jobs.ADS_TABLE)
    expected = [
        (row["upload_id"], rec.line_no, row["account_id"], *rec.values.values())
        for row, rec in charges
    ]
    assert_rows(jobs.shopee_ads_fee_load(spark, folder), expected)


def test_return_on_ad_spend_matches_reference(spark, folder, uploads):
    spend = defaultdict(float)
    for row, record in get_loaded_records(uploads, jobs.ADS_TABLE):
        if charge_date := parse_date(record.values["Date"], "Y-M-D", "D-M-Y"):
            spend[row["account_id"], charge_date.replace(day=1)] += record.values[
                "Amount"
            ]
    sql = f"""
        SELECT account_id, month, sum(amount), count(DISTINCT order_id) FROM {SOLD_ROWS}
        WHERE channel = 'Shopee' GROUP BY ALL"""
    sales = defaultdict(
        lambda: (0.0, 0),
        {row[:2]: row[2:] for row in query_landing(folder, sql).fetchall()},
    )
    assert_rows(
        ad_spend_return(spark, folder),
        [
            (
                *key,
                spend[key],
                *sales[key],
                sales[key][0] / spend[key] if spend[key] > 0 else None,
            )
            for key in {*spend, *sales}
        ],
    )


def test_nested_records_match_reference(spark, folder, uploads):
    leaf_fields = [
        "Scan_ID",
        "Date",
        "Parcel.Package_ID",
        "Parcel.Weight",
        "Parcel.Size.Length",
        "Parcel.Size.Width",
    ]
    scans = get_loaded_records(uploads, jobs.PARCEL_TABLE)
    expected = [
        (row["upload_id"], rec.line_no, *map(rec.values.get, leaf_fields))
        for row, rec in scans
    ]
    assert_rows(jobs.nested_record_load(spark, folder), expected)


def test_table_setup_preserves_existing_tables(spark, counts, warehouse):
    columns = ["Size RECORD NULLABLE", "Size.Width FLOAT REQUIRED", "At TIME NULLABLE"]
    counts.catalog_table("Box", *columns, file_format="CSV")
    counts.catalog_table("Unused", "A STRING NULLABLE")
    counts.upload("Box_Counts_Sep2024.json", [GOOD])
    jobs.staged_file_load(spark, counts.folder, warehouse.folder)
    for name in ("Box.json", "Box.json", "box.json"):
        counts.upload(name, [])

    assert collect_sorted_rows(
        jobs.warehouse_table_setup(spark, counts.folder, warehouse.folder)
    ) == [
        ("Box", 0, "Size", "struct", False, 2),
        ("Box", 1, "Size.Width", "double", True, 2),
        ("Box", 2, "At", "string", False, 2),
        ("Counts", 0, "Date", "date", True, 1),
        ("Counts", 1, "N", "bigint", False, 1),
    ]
    assert warehouse.read("Counts").count() == 1
    assert collect_sorted_rows(warehouse.read(jobs.UNROUTED_TABLE), "file_name") == [
        ("box.json",)
    ]


def test_rerun_replaces_only_files_with_newer_valid_upload(spark, counts, warehouse):
    for name in ("corrected", "refused", "outdated", "untouched"):
        counts.upload(f"Counts_Sep2024_{name}", [GOOD, GOOD], day=2)
    counts.upload("Counts_Oct2024_emptied", [GOOD], day=2)
    jobs.staged_file_replace(spark, counts.folder, warehouse.folder)
    counts.upload("Counts_Sep2024_corrected", [GOOD] + [BAD] * 10, day=3)
    counts.upload("Counts_Sep2024_refused", [GOOD] + [BAD] * 11, day=3)
    counts.upload("Counts_Sep2024_outdated", [GOOD], day=1)
    counts.upload("Counts_Oct2024_emptied", [], day=3)

    for _ in range(2):
        files_df = jobs.staged_file_replace(spark, counts.folder, warehouse.folder)
        assert collect_sorted_rows(
            files_df, "file_name", "row_count", "replaced_uploads"
        ) == [
            ("Counts_Oct2024_emptied", 0, 1),
            ("Counts_Sep2024_corrected", 1, 1),
            ("Counts_Sep2024_outdated", 2, 1),
            ("Counts_Sep2024_refused", 2, 0),
            ("Counts_Sep2024_untouched", 2, 0),
        ]


def test_retry_after_log_write_failure_is_idempotent(
    spark, counts, warehouse, monkeypatch
):
    counts.upload("Counts_Sep2024.json", [GOOD, GOOD, BAD])
    original_append = type(warehouse).append

    def fail_on_log_append(self, table, df):
        if table == loader.LOG_TABLE:
            raise OSError("failure made up for the test")
        original_append(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(type(warehouse), "append", fail_on_log_append)
        jobs.staged_file_load(spark, counts.folder, warehouse.folder)
    counts.upload("Counts_Sep2024.json", [GOOD])

    assert collect_sorted_rows(
        jobs.staged_file_load(spark, counts.folder, warehouse.folder), "loaded"
    ) == [(1,), (2,)]
    assert warehouse.read("Counts").count() == 3
    assert warehouse.read(loader.QUARANTINE_TABLE).count() == 1


def test_uploads_and_report_loads_write_to_same_table(
    spark, landing, warehouse, data_dir
):
    rows = {3: ["Date", "Avg. Time Spent"], 4: ["1-9-2024", "0:1:30"]}
    landing.sheet("Shopee_Traffic_Sep2024.xlsx", rows, name="All")
    landing.upload(
        "Shopee_Traffic_Sep2024.json",
        [json.dumps({"Date": "2-9-2024", "Avg_Time_Spent": 2.5})],
    )
    Path(landing.folder, "table_catalog.parquet").write_bytes(
        (data_dir / "sf0.001/table_catalog.parquet").read_bytes()
    )
    jobs.staged_file_load(spark, landing.folder, warehouse.folder)
    assert collect_sorted_rows(
        shopee_traffic_load(spark, landing.folder, warehouse.folder), "avg_time_spent"
    ) == [(1.5,), (2.5,)]


def test_arrays_booleans_and_timestamps_are_validated_recursively(
    spark, landing, warehouse
):
    box_fields = ["Box RECORD NULLABLE", "Box.Lines RECORD REPEATED"]
    box_fields += ["Box.Lines.N INTEGER REQUIRED", "Box.Lines.Ok BOOLEAN REPEATED"]
    landing.catalog_table(
        "Packs",
        "At TIMESTAMP REQUIRED",
        "Paid BOOLEAN NULLABLE",
        "Tags STRING REPEATED",
        *box_fields,
    )
    valid_row = {"At": "5 Sep 2024 7:03", "Paid": False, "Tags": ["a", 1.5]}
    valid_row |= {"Box": {"lines": [{"n": "2", "OK": [True]}, {"N": 3}]}}
    bad_fields = [{"At": 5}, {"Paid": "true"}, {"Tags": "[1]"}, {"Tags": [["a"]]}]
    bad_fields += [
        {"Box": {"Lines": [{"N": 1}, element]}}
        for element in ({}, 4, {"N": 1, "Ok": [True, 1]})
    ]
    landing.upload(
        "Packs.json",
        map(
            json.dumps,
            [
                valid_row,
                {"At": "2024-09-06", "Tags": []},
                *(valid_row | field for field in bad_fields),
            ],
        ),
    )
    jobs.staged_file_load(spark, landing.folder, warehouse.folder)

    assert collect_sorted_rows(
        warehouse.read("Packs"), "At", "Paid", "Tags", "Box.Lines"
    ) == [
        (
            dt.datetime(2024, 9, 5, 7, 3),
            False,
            ["a", "1.5"],
            [{"N": 2, "Ok": [True]}, {"N": 3, "Ok": None}],
        ),
        (dt.datetime(2024, 9, 6), None, [], None),
    ]
    violations = collect_sorted_rows(
        warehouse.read(loader.QUARANTINE_TABLE).selectExpr(
            "row_no", "inline(violations)"
        )
    )
    assert [column for _, column, _ in violations] == [
        "At",
        "Paid",
        "Tags",
        "Tags",
        "Box.Lines.N",
        "Box.Lines",
        "Box.Lines.Ok",
    ]


def test_unknown_type_fails_only_affected_table(spark, counts, caplog):
    counts.catalog_table("Maps", "Area GEOGRAPHY NULLABLE")
    for name in ("Counts.json", "Maps.json"):
        counts.upload(name, [GOOD])
    result_df = jobs.staged_file_load(spark, counts.folder)
    assert collect_sorted_rows(result_df, "table_name", "status") == [
        ("Counts", "loaded"),
        ("Maps", "failed"),
    ]
    assert "unknown type GEOGRAPHY" in caplog.text


def test_date_repair_writes_one_file_per_upload_and_overwrites_previous_output(
    spark, warehouse, tmp_path
):
    lines = [f'{{"n": {number}}}' for number in range(5000)]
    files = [
        (1, "a/b=100% é_Sep2024.json", "\n".join(lines)),
        (2, "no month.json", GOOD),
        (3, "x_Sep2024.json", BAD),
    ]
    input_df = spark.createDataFrame(
        files, "upload_id long, file_name string, content string"
    )
    input_df.write.parquet(str(tmp_path / "staged_files.parquet"))
    export_path = Path(warehouse.export_folder("repaired").removeprefix("file:"))
    for upload_id in (3, 4):
        (export_path / f"file=x_Sep2024/upload_id={upload_id}").mkdir(parents=True)
        (
            export_path / f"file=x_Sep2024/upload_id={upload_id}/part-00007.txt"
        ).write_text("{}\n")

    for _ in range(2):
        jobs.staged_date_repair(spark, str(tmp_path), warehouse.folder)

    [output_file] = export_path.glob("*/upload_id=1/*")
    assert output_file.read_text().splitlines() == lines
    expected = [(line, "a/b=100% é_Sep2024", 1) for line in lines]
    expected += [
        ('{"Date":"2024-09-05","n":1}', None, 2),
        (BAD, "x_Sep2024", 3),
        ("{}", "x_Sep2024", 4),
    ]
    assert_rows(spark.read.text(str(export_path)), expected)
