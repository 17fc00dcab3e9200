"""Check that every job with a DuckDB reference query returns the same rows as that query on corrupted input."""

import pytest

from sellerlake.analytics import duckdb_sql as analytics_sql
from sellerlake.jobs import BATCH_JOBS
from sellerlake.plans import duckdb_sql as plans_sql
from sellerlake.streaming import duckdb_sql as streaming_sql
from tests.support.compare import assert_matches_sql

REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (plans_sql, analytics_sql, streaming_sql)
    for name in BATCH_JOBS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(spark, dirty_dir, data_dir, name):
    # Random cell corruption leaves no duplicate files, so the duplicate report uses the uncorrupted dataset.
    landing_dir = (
        str(data_dir / "sf0.01") if name == "duplicate_download_report" else dirty_dir
    )
    assert_matches_sql(
        BATCH_JOBS[name](spark, landing_dir), landing_dir, REFERENCE_QUERIES[name]
    )
