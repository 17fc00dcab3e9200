"""Strict parsing of JSON Lines records whose schema is unknown at planning time.

Parsing into a map of strings with ``from_json`` loses information needed for validation: it rewrites
``1.50`` as ``1.5``, cannot distinguish an object from a string that looks like one, and ignores
anything after the first value. To avoid this, every scalar is *tagged* before Spark parses the line.
The string ``"a"`` becomes ``"=a"``, and an unquoted ``1.50`` or ``true`` becomes ``"1.50="`` or
``"true="``. In the resulting map, only actual objects and arrays start with a bracket, and every
scalar keeps its original representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
_SCALAR = rf'(?s)"({_STRING_BODY})"?|({_UNQUOTED_LITERAL})(?=\s*+[,\]}}])'
_TAGGED_SCALAR = rf'(?s)(")=({_STRING_BODY}")|"([^"=]++)="'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object_fields(line: Column) -> Column:
    """Parse a line into an ordered map of tagged fields; null unless it is exactly one JSON object."""
    tagged_line = F.regexp_replace(line, _SCALAR, '"$2=$1"')
    # Append a sentinel with an untagged key, which no input can produce.
    # If the sentinel is the second element, the line contained exactly one value.
    parsed = F.from_json(
        F.concat(F.lit("["), tagged_line, F.lit(',{"end":null}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(
        parsed,
        lambda objects: F.when(
            F.map_contains_key(F.get(objects, 1), "end"), F.get(objects, 0)
        ),
    )


def parse_nested_fields(value: Column) -> Column:
    """Parse a nested object into its tagged fields; null if the value is not an object."""
    return F.from_json(F.when(is_object(value), value), "map<string,string>")


def parse_array_elements(value: Column) -> Column:
    """Parse an array into its tagged elements; null if the value is not an array."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def marked(text: str) -> str:
    """Tag a field name or string value to match its representation in the parsed maps."""
    return f"={text}"


def tag_string(text: Column) -> Column:
    """Convert a string column to a tagged value."""
    return F.concat(F.lit("="), text)


def is_object(value: Column) -> Column:
    """Check whether a tagged value is a JSON object."""
    return value.startswith("{")


def is_boolean(value: Column) -> Column:
    """Check whether a tagged value is an unquoted ``true`` or ``false``."""
    return value.isin("true=", "false=")


def scalar_text(value: Column) -> Column:
    """Return the original text of a tagged string, number or boolean; null for objects and arrays."""
    return F.when(value.startswith("="), F.substr(value, F.lit(2))).when(
        value.endswith("="), F.substring_index(value, "=", 1)
    )


def build_field_index(names: Column, values: Column) -> Column:
    """Index an object's fields for :func:`get_field_value`. Duplicate names resolve to the last value."""
    return F.struct(F.reverse(names).alias("names"), F.reverse(values).alias("values"))


def get_field_value(index: Column, name: Column | str) -> Column:
    """Return the tagged value for a tagged field name, or null if the field is absent."""
    return F.get(
        index["values"], F.array_position(index["names"], name).cast("int") - 1
    )


def serialize_object(names: Column, values: Column) -> Column:
    """Serialize tagged names and values to a standard JSON line, restoring each value's original type."""

    def quote_scalar(scalar: Column) -> Column:
        return F.btrim(F.to_json(F.array(scalar)), F.lit("[]"))

    def serialize_field(name: Column, value: Column) -> Column:
        is_nested = is_object(value) | value.startswith("[")
        return F.concat(
            quote_scalar(name),
            F.lit(":"),
            F.when(is_nested, value).otherwise(quote_scalar(value)),
        )

    fields_json = F.array_join(F.zip_with(names, values, serialize_field), ",")
    return F.concat(
        F.lit("{"), F.regexp_replace(fields_json, _TAGGED_SCALAR, "$1$2$3"), F.lit("}")
    )
