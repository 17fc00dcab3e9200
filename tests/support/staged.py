"""Pure-Python, record-by-record reference implementation of staged upload validation."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq


class Fields(list):
    """A JSON object represented as a list of ``(name, value)`` pairs."""


class Written(str):
    """A JSON number preserved as its source text."""


@dataclass
class Record:
    line_no: int
    line: str
    outcome: str = "malformed"
    date: dt.date | None = None
    values: dict = field(default_factory=dict)
    violations: list = field(default_factory=list)

    @property
    def is_usable(self) -> bool:
        return self.outcome not in ("malformed", "bad_date")


@dataclass
class Upload:
    row: dict
    table: str | None
    status: str
    records: list[Record]

    @property
    def loaded(self) -> list[Record]:
        return [
            record
            for record in self.records
            if self.status == "loaded" and record.is_usable and not record.violations
        ]


def parse(line: str):
    """Parse a line as JSON, returning None if it is invalid."""
    try:
        return json.loads(
            line,
            object_pairs_hook=Fields,
            parse_int=Written,
            parse_float=Written,
            parse_constant=int,
        )
    except ValueError:
        return None


def parse_date(text, *patterns: str) -> dt.date | None:
    """Parse a date using the given patterns (``Y-M-D`` or ``D-M-Y``), returning None if it is invalid."""
    for pattern in patterns:
        token_regexes = {
            "Y": r"(?P<year>[0-9]{4})",
            "M": r"(?P<month>[0-9]{1,2})",
            "D": r"(?P<day>[0-9]{1,2})",
        }
        match = isinstance(text, str) and re.fullmatch(
            "-".join(token_regexes[token] for token in pattern.split("-")), text
        )
        try:
            if match:
                return dt.date(
                    **{name: int(value) for name, value in match.groupdict().items()}
                )
        except ValueError:
            return None
    return None


def validate_uploads(landing_dir: str | Path) -> list[Upload]:
    """Validate every upload in a landing directory and return each with its load status."""
    catalog = pq.read_table(f"{landing_dir}/table_catalog.parquet").to_pylist()
    catalog.sort(key=lambda table: (table["table_no"], table["table_name"]))
    uploads = []
    for row in pq.read_table(f"{landing_dir}/staged_files.parquet").to_pylist():
        table = next(
            (entry for entry in catalog if entry["table_name"] in row["file_name"]),
            None,
        )
        is_loadable = table and table["file_format"] == "NEWLINE_DELIMITED_JSON"
        specs = table["column_specs"] if is_loadable else []
        records = [
            _parse_record(line_no, line, specs)
            for line_no, line in enumerate(row["content"].split("\n"))
            if line
        ]
        if is_loadable:
            status = (
                "refused"
                if sum(bool(record.violations) for record in records) > 10
                else "loaded"
            )
        else:
            status = "skipped" if table else "unrouted"
        uploads.append(Upload(row, table and table["table_name"], status, records))
    return uploads


def _parse_record(line_no: int, line: str, specs: list[dict]) -> Record:
    record, fields = Record(line_no, line), parse(line)
    if not isinstance(fields, Fields):
        return record
    raw_date = dict(fields).get("Date")
    record.date = parse_date(raw_date, "Y-M-D", "D-M-Y")
    if record.date:
        record.outcome = "kept" if parse_date(raw_date, "Y-M-D") else "repaired"
        fields = Fields(
            (name, str(record.date) if name == "Date" else value)
            for name, value in fields
        )
    else:
        record.outcome = "no_date" if raw_date in (None, "") else "bad_date"
    values_by_path = {"": fields}
    for spec in specs if record.is_usable else []:
        parent_path, _, name = spec["name"].rpartition(".")
        if values_by_path.get(parent_path) is None:
            continue
        value = {key.lower(): value for key, value in values_by_path[parent_path]}.get(
            name.lower()
        )
        values_by_path[spec["name"]] = record.values[spec["name"]] = typed_value = (
            _typed(value, spec["type"])
        )
        if value is None and spec["mode"] == "REQUIRED":
            record.violations.append((spec["name"], "missing"))
        elif value is not None and typed_value is None:
            record.violations.append((spec["name"], "wrong_type"))
    return record


def _typed(value, data_type: str):
    if data_type == "RECORD":
        return value if isinstance(value, Fields) else None
    if isinstance(value, bool):
        value = json.dumps(value)
    if not isinstance(value, str):
        return None
    if data_type == "STRING":
        return str(value)
    if data_type == "DATE":
        return parse_date(value, "Y-M-D")
    if data_type == "TIME":
        return (
            value if re.fullmatch("([01][0-9]|2[0-3])(:[0-5][0-9]){2}", value) else None
        )
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII):
        return None
    if data_type == "FLOAT":
        return float(value) if math.isfinite(float(value)) else None
    decimal_value = Decimal(value)
    return (
        int(decimal_value)
        if -(2**63) <= decimal_value < 2**63 and decimal_value == int(decimal_value)
        else None
    )
