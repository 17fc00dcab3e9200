"""Excel files decoded on the executors. A workbook cannot be split, so scale comes from many."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sellerlake.session import estimate_partitions
from sellerlake.sources import excel
from sellerlake.storage import checkpoint

# The decoder travels with its tasks, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(excel)


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Decoded workbooks.

    ``rows`` has the shape of the ``sheet_rows`` table, plus each cell's type (``text``, ``number``
    or ``date``) in ``cell_types``. ``unreadable`` lists each broken file with the ``reason``.
    """

    rows: DataFrame
    unreadable: DataFrame


def decode_workbooks(
    files: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> DecodedWorkbooks:
    """Decode the binary ``content`` of ``files`` once, into ``store``. A broken file gives no rows at all."""
    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(excel.ROW_SCHEMA)]
    )
    # Zipped XML is far more work per byte than a scan assumes when it sizes its splits.
    tasks = max(files.rdd.getNumPartitions(), estimate_partitions(files))
    spread = files.repartition(tasks, "file_name")
    decoded = store(spread.mapInArrow(excel.decode_workbooks, schema))
    is_number = F.transform("cell_types", lambda kind: kind.eqNullSafe("number"))
    error = F.col("error")
    return DecodedWorkbooks(
        rows=decoded.where(error.isNull())
        .drop("error")
        .withColumn("is_number", is_number),
        unreadable=decoded.where(error.isNotNull()).select(
            "file_name", error.alias("reason")
        ),
    )
