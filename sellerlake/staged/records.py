"""Date repair and schema validation for staged upload records.

The catalog is embedded in the query plan as data, so uploads for all tables are validated in one pass.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions import json_lines
from sellerlake.functions.arrays import bind_once
from sellerlake.functions.cells import integer, number_text
from sellerlake.functions.dates import validate_time_of_day, day, iso_date, timestamp
from sellerlake.functions.json_lines import (
    build_field_index,
    get_field_value,
    marked,
    scalar_text,
)
from sellerlake.session import TASK_BYTES, estimate_partitions, estimate_input_bytes
from sellerlake.staged.catalog import (
    RECORD,
    REPEATED,
    REQUIRED,
    SCALAR_TYPES,
    Catalog,
    CatalogTable,
    ColumnSpec,
)

DATE_FIELD = marked("Date")
LINES_PER_BLOCK = 2000
UNUSABLE_OUTCOMES = ("malformed", "bad_date")

# Sentinel for a field whose parent is missing or not an object. Marked values are never empty.
_UNREACHABLE_MARKER = ""
_RULES_TYPE = (
    "map<string, array<struct<"
    "name: string, type: string, required: boolean, top: string, below: array<string>>>>"
)


def split_records(uploads: DataFrame, *cluster_by: str) -> DataFrame:
    """Explode each upload's ``content`` into one row per non-empty ``line``, with a 0-based ``line_no``.

    Lines are repartitioned in blocks so that a large upload is parsed by many tasks. Uploads with
    the same ``cluster_by`` values span only as many partitions as the input size requires.
    """
    salt = F.pmod(
        F.xxhash64("upload_id"), F.lit(1 + estimate_input_bytes(uploads) // TASK_BYTES)
    )
    partition_keys = [*cluster_by, salt] if cluster_by else ["upload_id"]
    lineage_columns = [name for name in uploads.columns if name != "content"]
    return (
        uploads.select(
            *lineage_columns,
            F.posexplode(F.split("content", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line") != "")
        .withColumn("line_no", F.col("line_no").cast("long"))
        .repartition(
            estimate_partitions(uploads),
            *partition_keys,
            F.floor(F.col("line_no") / LINES_PER_BLOCK),
        )
    )


def repair_dates(records: DataFrame) -> DataFrame:
    """Parse each line and normalize its ``Date`` field to ISO format.

    Adds the marked ``names`` and ``values``, the parsed ``date``, and an ``outcome``: ``malformed``,
    ``no_date``, ``kept``, ``repaired`` (converted from day-first format) or ``bad_date``.
    """
    fields = F.col("fields")
    raw_date = F.col("written_date")
    date = F.col("date")
    field_index = build_field_index(F.map_keys(fields), F.map_values(fields))
    outcome = (
        F.when(fields.isNull(), "malformed")
        .when(raw_date.isNull() | (raw_date == marked("")), "no_date")
        .when(date.isNull(), "bad_date")
        .when(iso_date(scalar_text(raw_date)).isNull(), "repaired")
        .otherwise("kept")
    )

    def repair_field(field: Column) -> Column:
        iso_date = F.when(
            field["key"] == DATE_FIELD, json_lines.tag_string(date.cast("string"))
        )
        return F.coalesce(iso_date, field["value"])

    return (
        records.withColumn("fields", json_lines.parse_object_fields(F.col("line")))
        .withColumn("written_date", get_field_value(field_index, DATE_FIELD))
        .withColumn("date", bind_once(scalar_text(raw_date), day))
        .withColumns(
            {
                "outcome": outcome,
                "names": F.map_keys(fields),
                "values": F.transform(F.map_entries(fields), repair_field),
            }
        )
        .drop("fields")
    )


def is_usable() -> Column:
    """Return a predicate that excludes malformed records and records with an invalid date."""
    return ~F.col("outcome").isin(*UNUSABLE_OUTCOMES)


def repaired_line() -> Column:
    """Return a record's line after :func:`repair_dates`, reserializing it only if the date changed."""
    is_changed = F.col("written_date") != json_lines.tag_string(
        F.col("date").cast("string")
    )
    serialized = json_lines.serialize_object(F.col("names"), F.col("values"))
    return F.when(is_changed, serialized).otherwise(F.col("line"))


def validate_records(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate repaired records against the catalog schema for their ``table_name``.

    Adds ``cells``, the text of each plain column whose value matches its type, and ``violations``,
    an array of ``(column_name, problem)``. Both are null if the record is unusable or its table is
    not loadable. Arrays remain marked JSON in ``cells``, and every element is validated.
    """
    rules = F.when(
        is_usable(),
        F.try_element_at(_build_validation_rules(catalog), F.col("table_name")),
    )
    field_values = bind_once(
        build_field_index(
            F.transform("names", lambda name: F.lower(name)), F.col("values")
        ),
        lambda field_index: F.transform(
            rules, lambda rule: _get_value_by_path(field_index, rule)
        ),
    )

    def validate_value(rule: Column, value: Column) -> Column:
        return bind_once(
            _castable_text(rule["type"], value),
            lambda cell: F.struct(
                cell.alias("cell"),
                F.when(
                    value.isNull() & rule["required"], _build_violation(rule, "missing")
                )
                .when(
                    (value != _UNREACHABLE_MARKER) & cell.isNull(),
                    _build_violation(rule, "wrong_type"),
                )
                .alias("violation"),
            ),
        )

    array_violations = [
        F.when(
            F.col("table_name") == table.name,
            _nested_violations(table, spec, F.get("cells", position)),
        ).otherwise(F.array())
        for table in catalog.tables
        for position, spec in enumerate(table.plain_columns)
        if table.is_loadable and spec.mode == REPEATED
    ]
    violations = (
        F.array_distinct(F.concat("violations", *array_violations))
        if array_violations
        else F.col("violations")
    )
    return (
        records.withColumn("verdicts", F.zip_with(rules, field_values, validate_value))
        .withColumns(
            {"cells": F.col("verdicts.cell"), "violations": F.col("verdicts.violation")}
        )
        .withColumn("violations", F.array_compact(violations))
        .drop("verdicts", "names", "values", "written_date", "date")
    )


def typed_columns(table: CatalogTable, parent: str = "") -> list[Column]:
    """Build a table's typed columns from the ``cells`` of records that passed validation."""
    columns = []
    positions = {spec: position for position, spec in enumerate(table.plain_columns)}
    for name, spec in table.fields_of(parent):
        cell = F.col("cells")[positions[spec]]
        if spec.mode == REPEATED:
            value = _cast_nested_value(table, spec, cell)
        elif spec.type == RECORD:
            value = F.when(cell.isNotNull(), F.struct(*typed_columns(table, spec.name)))
        else:
            value = cell.cast(SCALAR_TYPES[spec.type])
        columns.append(value.alias(name))
    return columns


def _cast_nested_value(table: CatalogTable, spec: ColumnSpec, value: Column) -> Column:
    """Cast a marked array, or a value nested in one, to its catalog type."""
    if spec.mode == REPEATED:
        return F.transform(
            json_lines.parse_array_elements(value),
            lambda element: _cast_nested_value(table, _element_spec(spec), element),
        )
    if spec.type != RECORD:
        return _castable_text(F.lit(spec.type), value).cast(SCALAR_TYPES[spec.type])

    def build_struct(get_field: Callable[[str], Column]) -> Column:
        return F.struct(
            *(
                _cast_nested_value(table, child, get_field(name)).alias(name)
                for name, child in table.fields_of(spec.name)
            )
        )

    return _apply_to_object_fields(value, build_struct)


def _nested_violations(table: CatalogTable, spec: ColumnSpec, value: Column) -> Column:
    """Recursively collect a marked value's violations into an array, which may contain nulls."""
    rule = F.struct(F.lit(spec.name).alias("name"))
    violation = F.when(
        value.isNull(),
        _build_violation(rule, "missing") if spec.mode == REQUIRED else None,
    ).when(
        _castable_text(F.lit(_rule_type(spec)), value).isNull(),
        _build_violation(rule, "wrong_type"),
    )

    def validate_fields(get_field: Callable[[str], Column]) -> Column:
        return F.concat(
            *(
                _nested_violations(table, child, get_field(name))
                for name, child in table.fields_of(spec.name)
            )
        )

    if spec.mode == REPEATED:
        child_violations = F.flatten(
            F.transform(
                json_lines.parse_array_elements(value),
                lambda element: _nested_violations(table, _element_spec(spec), element),
            )
        )
    else:
        child_violations = (
            _apply_to_object_fields(value, validate_fields)
            if spec.type == RECORD
            else F.lit(None)
        )
    return F.coalesce(child_violations, F.array(violation))


def _apply_to_object_fields(
    value: Column, func: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """Call ``func`` with a case-insensitive field getter for a marked object. Non-objects yield null."""

    def build_lowercase_index(fields: Column) -> Column:
        return build_field_index(
            F.transform(F.map_keys(fields), lambda key: F.lower(key)),
            F.map_values(fields),
        )

    field_index = bind_once(
        json_lines.parse_nested_fields(value), build_lowercase_index
    )
    result = bind_once(
        field_index,
        lambda fields: func(lambda name: get_field_value(fields, marked(name.lower()))),
    )
    return F.when(json_lines.is_object(value), result)


def _element_spec(spec: ColumnSpec) -> ColumnSpec:
    return ColumnSpec(spec.name, spec.type, "NULLABLE")


def _rule_type(spec: ColumnSpec) -> str:
    return REPEATED if spec.mode == REPEATED else spec.type


def _build_validation_rules(catalog: Catalog) -> Column:
    """Map each loadable table to its column rules, with path segments as lowercase marked names."""

    def build_rule(spec: ColumnSpec) -> dict:
        root, *nested_path = map(marked, spec.name.lower().split("."))
        return dict(
            name=spec.name,
            type=_rule_type(spec),
            required=spec.mode == REQUIRED,
            top=root,
            below=nested_path,
        )

    rules = {
        table.name: [build_rule(spec) for spec in table.plain_columns]
        for table in catalog.tables
        if table.is_loadable
    }
    return F.from_json(F.lit(json.dumps(rules)), _RULES_TYPE)


def _get_value_by_path(field_index: Column, rule: Column) -> Column:
    """Look up a column's marked value by its nested path, ignoring case."""

    def get_child(value: Column, name: Column) -> Column:
        def lookup_field(fields: Column) -> Column:
            names = F.transform(F.map_keys(fields), lambda key: F.lower(key))
            child_value = get_field_value(
                build_field_index(names, F.map_values(fields)), name
            )
            return F.when(fields.isNull(), _UNREACHABLE_MARKER).otherwise(child_value)

        return bind_once(json_lines.parse_nested_fields(value), lookup_field)

    return F.aggregate(
        rule["below"], get_field_value(field_index, rule["top"]), get_child
    )


def _castable_text(column_type: Column, value: Column) -> Column:
    """Return a marked value as text castable to ``column_type``, or null on a type mismatch."""
    return bind_once(
        scalar_text(value),
        lambda text: F.when(column_type == "STRING", text)
        .when(column_type == "FLOAT", number_text(text))
        .when(column_type == "INTEGER", integer(text).cast("string"))
        .when(column_type == "DATE", iso_date(text).cast("string"))
        .when(column_type == "TIME", validate_time_of_day(text))
        .when(column_type == "TIMESTAMP", timestamp(text).cast("string"))
        .when((column_type == "BOOLEAN") & json_lines.is_boolean(value), text)
        .when((column_type == REPEATED) & value.startswith("["), value)
        .when((column_type == RECORD) & json_lines.is_object(value), "{}"),
    )


def _build_violation(rule: Column, problem: str) -> Column:
    return F.struct(rule["name"].alias("column_name"), F.lit(problem).alias("problem"))
