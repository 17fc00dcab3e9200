"""Check that small-file compaction preserves all rows, even when interrupted."""

import datetime as dt

import pytest

from sellerlake.sinks.compaction import compact
from tests.support.compare import collect_sorted_rows

AUGUST = dt.date(2024, 8, 1)
SEPTEMBER = dt.date(2024, 9, 1)


@pytest.fixture
def facts(spark, warehouse):
    """Write three period partitions, each with three files of identical rows, and return the table's rows."""
    df = spark.range(300, numPartitions=1).selectExpr(
        "id",
        "array(sha2(string(id), 256), NULL) AS tags",
        f"get(array(DATE '{AUGUST}', DATE '{SEPTEMBER}'), int(id % 3)) AS period",
    )
    for _ in range(3):
        warehouse.append("Facts", df)
    return collect_sorted_rows(warehouse.read("Facts"))


def test_compacting_selected_partitions_is_idempotent(warehouse, facts):
    assert compact(warehouse, ["Facts"], target_bytes=8000) == {"Facts": {}}
    assert compact(warehouse, ["Facts"], [AUGUST, None]) == {
        "Facts": {AUGUST: 1, None: 1}
    }
    files = set(warehouse.read("Facts").inputFiles())
    assert compact(warehouse, ["Facts"], [AUGUST, None]) == {"Facts": {}}
    assert set(warehouse.read("Facts").inputFiles()) == files and len(files) == 5
    assert collect_sorted_rows(warehouse.read("Facts")) == facts


def test_compaction_recovers_from_interrupted_overwrite(warehouse, facts, monkeypatch):
    def drop_partition_and_fail(table, df):
        monkeypatch.undo()
        warehouse.replace_periods(table, df.limit(0), [AUGUST])
        raise OSError("failure made up for the test")

    monkeypatch.setattr(warehouse, "overwrite", drop_partition_and_fail)
    with pytest.raises(OSError):
        compact(warehouse, ["Facts"])
    assert warehouse.read("Facts").count() == 600
    compact(warehouse, ["Facts"])
    assert collect_sorted_rows(warehouse.read("Facts")) == facts
