"""The table catalog: table definitions, their schemas, and upload routing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sellerlake.functions.quoting import quote_text

LOADABLE_FORMAT = "NEWLINE_DELIMITED_JSON"
REQUIRED = "REQUIRED"
REPEATED = "REPEATED"
RECORD = "RECORD"
# Spark has no time-of-day type that Parquet tables accept, so times are stored as validated strings.
SCALAR_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIME": StringType(),
    "TIMESTAMP": TimestampNTZType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. The nested fields of a ``RECORD`` are listed after it with dotted names."""

    name: str
    type: str
    mode: str


@dataclass(frozen=True)
class CatalogTable:
    """A table definition in the catalog."""

    name: str
    file_format: str
    columns: Sequence[ColumnSpec]

    @property
    def problem(self) -> str | None:
        """The schema error that prevents creating or loading the table, or None if it is valid."""
        unknown = (
            spec
            for spec in self.columns
            if spec.type != RECORD and spec.type not in SCALAR_TYPES
        )
        return next(
            (
                f"Column {spec.name} of {self.name} has the unknown type {spec.type}"
                for spec in unknown
            ),
            None,
        )

    @property
    def is_loadable(self) -> bool:
        """Whether the table accepts uploads. Valid tables in other formats are created but not loaded."""
        return self.file_format == LOADABLE_FORMAT and not self.problem

    @property
    def plain_columns(self) -> list[ColumnSpec]:
        """The columns with one value per record, i.e. all except fields nested in an array."""
        array_prefixes = tuple(
            f"{spec.name}." for spec in self.columns if spec.mode == REPEATED
        )
        return [
            spec for spec in self.columns if not spec.name.startswith(array_prefixes)
        ]

    def fields_of(self, parent: str = "") -> Iterator[tuple[str, ColumnSpec]]:
        """Yield the unqualified name and spec of each field of ``parent`` (top-level columns by default)."""
        for spec in self.columns:
            parent_path, _, name = spec.name.rpartition(".")
            if parent_path == parent:
                yield name, spec

    def schema(self, parent: str = "") -> StructType:
        """Build the nested Spark schema. Parquet cannot enforce modes, so they are stored as column comments."""
        fields = self.fields_of(parent)
        return StructType(
            [
                StructField(name, self._type(spec), metadata={"comment": spec.mode})
                for name, spec in fields
            ]
        )

    def _type(self, spec: ColumnSpec) -> DataType:
        base_type = (
            self.schema(spec.name) if spec.type == RECORD else SCALAR_TYPES[spec.type]
        )
        return ArrayType(base_type) if spec.mode == REPEATED else base_type


@dataclass(frozen=True)
class Catalog:
    """All table definitions, in routing priority order."""

    tables: Sequence[CatalogTable]

    @classmethod
    def read(cls, catalog_df: DataFrame) -> Catalog:
        """Collect the catalog to the driver. It has one row per warehouse table and does not grow with the data."""
        rows = sorted(
            catalog_df.collect(), key=lambda row: (row.table_no, row.table_name)
        )
        return cls(
            [
                CatalogTable(
                    row.table_name,
                    row.file_format,
                    [ColumnSpec(*spec) for spec in row.column_specs],
                )
                for row in rows
            ]
        )

    def table(self, name: str) -> CatalogTable:
        """Look up a table by name."""
        return {table.name: table for table in self.tables}[name]

    def route(self, uploads_df: DataFrame) -> DataFrame:
        """Add ``table_name``: the first table whose name occurs in ``file_name``, or null if none does."""
        names = [quote_text(table.name) for table in self.tables]
        match_exprs = "".join(
            f"IF(contains(file_name, {name}), {name}, NULL), " for name in names
        )
        return uploads_df.withColumn(
            "table_name", F.expr(f"coalesce({match_exprs}string(NULL))")
        )

    def uploads_of(self, name: str, uploads_df: DataFrame) -> DataFrame:
        """Return the uploads routed to a table. The file name filter is pushed down to the Parquet scan."""
        return self.route(uploads_df.filter(F.col("file_name").contains(name))).filter(
            F.col("table_name") == name
        )

    def is_loadable(self) -> Column:
        """Return a predicate matching rows whose ``table_name`` accepts uploads."""
        return F.col("table_name").isin(
            [table.name for table in self.tables if table.is_loadable]
        )

    def is_faulty(self) -> Column:
        """Return a predicate matching rows whose ``table_name`` has an invalid catalog entry (see ``problem``)."""
        return F.col("table_name").isin(
            [table.name for table in self.tables if table.problem]
        )
