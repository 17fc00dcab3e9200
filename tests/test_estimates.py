"""Check that sketch estimates match exact results within their documented error bounds."""

import math

import pytest

from sellerlake.analytics import estimates
from sellerlake.duckdb_terms import CHATS, SOLD_ROWS
from tests.support.compare import query_landing, collect_sorted_rows


@pytest.fixture(params=["dirty", "large"])
def folder(request, dirty_dir, data_dir):
    return dirty_dir if request.param == "dirty" else str(data_dir / "sf0.1")


def test_distinct_buyers(spark, folder):
    exact_sql = f"""
        SELECT DISTINCT channel, month, count(*) OVER own, count(DISTINCT buyer) OVER own,
            count(DISTINCT buyer) OVER (PARTITION BY channel ORDER BY month)
        FROM {SOLD_ROWS} WHERE buyer IS NOT NULL WINDOW own AS (PARTITION BY channel, month) ORDER BY ALL"""
    assert collect_sorted_rows(estimates.approx_distinct_buyers(spark, folder)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in query_landing(folder, exact_sql).fetchall()
    ]


def test_duplicate_rows_do_not_change_distinct_buyer_estimate(spark, landing):
    sales = [{"customer_name": f"buyer {buyer_no}"} for buyer_no in range(20_000)]
    landing.export("shopee_order_lines", "a.xlsx", [{}])
    landing.export("tiktok_order_lines", "a.csv", [{}])
    landing.export("lazada_order_units", "a.xlsx", sales)
    baseline = collect_sorted_rows(
        estimates.approx_distinct_buyers(spark, landing.folder)
    )[0]
    landing.export("lazada_order_units", "b.xlsx", sales[::-1])
    with_duplicates = collect_sorted_rows(
        estimates.approx_distinct_buyers(spark, landing.folder)
    )[0]
    assert (baseline[2], with_duplicates[2]) == (20_000, 40_000)
    assert with_duplicates[3:] == baseline[3:]


def test_reply_percentiles(spark, folder):
    exact_sql = f"""
        SELECT account_id, period, list(reply_minutes ORDER BY reply_minutes) FROM {CHATS}
        WHERE period IS NOT NULL AND reply_minutes IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimated_rows = collect_sorted_rows(
        estimates.approx_reply_percentiles(spark, folder)
    )
    for row, (account_id, period, minutes) in zip(
        estimated_rows, query_landing(folder, exact_sql).fetchall(), strict=True
    ):
        assert row[:3] == (account_id, period, len(minutes))
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.005) * len(minutes))
            max_rank = math.ceil((quantile + 0.005) * len(minutes))
            assert value in minutes[max(min_rank - 1, 0) : max_rank]


def test_best_sellers(spark, folder):
    exact_sql = f"SELECT channel, sku, count(*), sum(count(*)) OVER (PARTITION BY channel) FROM {SOLD_ROWS} GROUP BY 1, 2"
    estimated_counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_best_sellers(spark, folder))
    }
    for channel, sku, row_count, channel_row_count in query_landing(
        folder, exact_sql
    ).fetchall():
        if (channel, sku) in estimated_counts:
            assert row_count >= 0.004 * channel_row_count
            assert estimated_counts.pop((channel, sku)) == (
                pytest.approx(row_count, abs=0.001 * channel_row_count),
                channel_row_count,
            )
        else:
            assert row_count < 0.005 * channel_row_count
    assert not estimated_counts
