"""Tests for streaming jobs with late data, restarts and replayed batches. All chat data is synthetic."""

import datetime as dt
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sellerlake.operators.rows import create_small_df
from sellerlake.sinks import upserts
from sellerlake.sources.landing import Landing
from sellerlake.streaming import chats, duckdb_sql, orders
from tests.support.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def catch_up(spark, landing, warehouse):
    """Run a job on all available input. With ``crash``, it first fails just after writing the batch, then restarts."""

    def run(job, crash=False):
        def store_then_fail(*args):
            job.store(*args)
            raise OSError("failure made up for the test")

        source = Landing(spark, landing.folder)
        if crash:
            with pytest.raises(StreamingQueryException, match="made up"):
                replace(job, store=store_then_fail).start(
                    source, warehouse
                ).awaitTermination()
        job.start(source, warehouse).awaitTermination()

    return run


def export_chat_replies(landing, file_name, *times):
    rows = [{"responded_timestamp": f"10-03-2024 {time}"} for time in times]
    landing.export("chat_replies", file_name, rows)


def test_order_lines_are_deduplicated_across_files_and_retries(
    landing, warehouse, catch_up
):
    landing.export("tiktok_order_lines", "a.csv", [{}, {}])
    catch_up(orders.HOURLY_SALES)
    landing.export(
        "tiktok_order_lines",
        "b.csv",
        [{"quantity": "1.0"}, {"order_id": "2", "quantity": "5"}],
    )
    catch_up(orders.HOURLY_SALES, crash=True)
    assert collect_sorted_rows(orders.HOURS.read(warehouse)) == [
        (1, dt.datetime(2024, 9, 5, 14), 2, 6, 2.0)
    ]


def test_older_export_does_not_overwrite_order_status(landing, warehouse, catch_up):
    landing.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"order_status": "Done"}],
        exported_at=dt.datetime(2024, 11, 1),
    )
    catch_up(orders.ORDER_STATUS)
    landing.export(
        "shopee_order_lines",
        "b.xlsx",
        [{"order_status": "Open"}, {"order_status": "N/A"}],
    )
    catch_up(orders.ORDER_STATUS, crash=True)
    status_df = warehouse.spark.table(warehouse.sql_name("Shopee_Order_Status"))
    assert collect_sorted_rows(
        status_df, "order_status", "first_status", "rows_seen"
    ) == [("Done", "Open", 2)]


def test_late_chat_matches_orders_in_inclusive_one_day_window(
    landing, warehouse, catch_up
):
    times = [
        "2024-03-10 11:59",
        "2024-03-10 12:00",
        "2024-03-11 12:00",
        "2024-03-11 12:00:01",
    ]
    landing.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"order_creation_date": time} for time in times],
    )
    landing.export("chat_replies", "a.xlsx", [{"sender": "someone else"}])
    catch_up(chats.CHAT_ORDER_MATCH)
    export_chat_replies(landing, "b.xlsx", "12:00")
    catch_up(chats.CHAT_ORDER_MATCH, crash=True)
    assert collect_sorted_rows(warehouse.read(chats.MATCHES_TABLE), "order_row_no") == [
        (2,),
        (3,),
    ]


def test_late_reply_merges_two_sessions(landing, warehouse, catch_up):
    export_chat_replies(landing, "a.xlsx", "1:30", "2:30", "3:01")
    catch_up(chats.CHAT_SESSIONS)
    assert chats.SESSIONS.read(warehouse).count() == 3
    export_chat_replies(landing, "b.xlsx", "2:00", "1:30")
    catch_up(chats.CHAT_SESSIONS, crash=True)
    sessions = collect_sorted_rows(
        chats.SESSIONS.read(warehouse), "session_start", "session_end", "replies"
    )
    assert [
        (f"{start:%H:%M}", f"{end:%H:%M}", count) for start, end, count in sessions
    ] == [
        ("01:30", "02:30", 4),
        ("03:01", "03:01", 1),
    ]


def test_sessions_do_not_depend_on_arrival_order(landing, warehouse, catch_up):
    rng = random.Random(5)
    for batch_id, first_hour in enumerate([0, 12, 0, 6]):
        times = (
            f"{rng.randrange(first_hour, 24)}:{rng.randrange(6)}0" for _ in range(14)
        )
        export_chat_replies(landing, f"{batch_id}.xlsx", *times)
        catch_up(chats.CHAT_SESSIONS)
    assert_matches_sql(
        chats.SESSIONS.read(warehouse), landing.folder, duckdb_sql.STREAM_CHAT_SESSIONS
    )


def test_upsert_compaction_limits_partition_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upserts, "FOLD_BATCHES", 3)
    table, rng, expected = (
        upserts.UpsertTable("Stock", ["sku"], exists="units > 0"),
        random.Random(1),
        {},
    )
    for batch_id in range(28):
        changes = {
            sku: rng.randrange(3) for sku in rng.sample(range(30), rng.randrange(4))
        }
        changes_df = create_small_df(spark, "sku long, units long", changes.items())
        table.upsert(warehouse, changes_df, batch_id)
        if batch_id % 9 == 8:
            # A retried compaction batch must still see the state from before its first attempt.
            assert collect_sorted_rows(
                table.newest(table.versions_before(warehouse, batch_id))
            ) == sorted(expected.items())
            table.upsert(warehouse, changes_df, batch_id)
        expected = {sku: units for sku, units in (expected | changes).items() if units}
    assert collect_sorted_rows(table.read(warehouse)) == sorted(expected.items())
    assert warehouse.read(table.versions).select("slot").distinct().count() <= 7


def test_batch_prunes_non_adjacent_date_partitions(landing, warehouse, catch_up):
    times = ["2024-03-10 13:00", "2024-06-01", "2024-09-05 13:00"]
    landing.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"order_creation_date": time} for time in times],
    )
    landing.export("chat_replies", "a.xlsx", [{"sender": "someone else"}])
    catch_up(chats.CHAT_ORDER_MATCH)
    [june_file] = Path(warehouse.folder.removeprefix("file:"), chats.EVENTS_TABLE).glob(
        "*2024-06-01/part-*"
    )
    june_file.write_text("damage made up for the test")
    landing.export(
        "chat_replies", "b.xlsx", [{}, {"responded_timestamp": "10-03-2024 12:00"}]
    )
    catch_up(chats.CHAT_ORDER_MATCH)
    assert collect_sorted_rows(warehouse.read(chats.MATCHES_TABLE), "order_row_no") == [
        (1,),
        (3,),
    ]


def test_replay_is_idempotent(spark, dirty_dir, warehouse, monkeypatch):
    monkeypatch.setattr(upserts, "FOLD_BATCHES", 2)
    for _ in range(2):
        hourly_sales_df = orders.stream_hourly_sales(spark, dirty_dir, warehouse.folder)
        assert_matches_sql(hourly_sales_df, dirty_dir, duckdb_sql.STREAM_HOURLY_SALES)
