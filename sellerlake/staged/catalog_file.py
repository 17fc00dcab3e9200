"""Publish a table catalog from a YAML file.

The file lists tables as ``{name, format, schema}``. A schema lists columns as
``{name, type, mode}``, and a ``RECORD`` column has nested columns under ``fields``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sellerlake.sources.landing import SCHEMAS, Landing
from sellerlake.staged.catalog import Catalog, CatalogTable, ColumnSpec

try:
    import yaml
except ImportError:
    yaml = None

logger = logging.getLogger(__name__)


def publish_catalog(
    spark: SparkSession, catalog_file: str, landing_dir: str
) -> DataFrame:
    """Add the tables in a YAML file to the landing zone's catalog and return the catalog.

    Published entries are never updated, and neither are the warehouse tables created from them.
    Entries with an unknown type are therefore logged and skipped, so they can be published once fixed.
    """
    if yaml is None:
        raise RuntimeError("Reading a catalog file needs PyYAML")
    landing = Landing(spark, landing_dir)
    published = (
        Catalog.read(landing.table("table_catalog")).tables
        if landing.has_table("table_catalog")
        else []
    )
    published_names = {table.name for table in published}
    entries = yaml.safe_load(Path(catalog_file).read_text(encoding="utf-8"))
    rows = []
    for entry in (item for item in entries if item["name"] not in published_names):
        table = CatalogTable(
            entry["name"], entry["format"], list(_flatten_columns(entry["schema"]))
        )
        if table.problem:
            logger.error("%s, so the table is not published", table.problem)
        else:
            rows.append(
                (
                    table.name,
                    len(published_names) + len(rows),
                    table.file_format,
                    list(map(astuple, table.columns)),
                )
            )
    new_entries_df = spark.createDataFrame(rows, SCHEMAS["table_catalog"])
    new_entries_df.write.mode("append").parquet(landing.location("table_catalog"))
    return landing.table("table_catalog")


def _flatten_columns(
    columns: Sequence[Mapping], prefix: str = ""
) -> Iterator[ColumnSpec]:
    for column in columns:
        name = prefix + column["name"]
        yield ColumnSpec(name, column["type"], column.get("mode", "NULLABLE"))
        yield from _flatten_columns(column.get("fields", ()), f"{name}.")
