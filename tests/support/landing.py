"""Builds small landing zones for tests. All names, messages and addresses are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sellerlake.sources.landing import RAW_COLUMNS

LANDING_TABLES = [
    *RAW_COLUMNS,
    "sheet_rows",
    "csv_exports",
    "workbook_files",
    "staged_files",
    "table_catalog",
]
EXPORTED_AT = dt.datetime(2024, 10, 2)

# All other columns of a row export default to "1", which is valid as both a string and a number.
_COLUMN_DEFAULTS = {
    "order_creation_date": "2024-09-05 14:03",
    "create_time": "05 Sep 2024 14:03",
    "created_time": "05/09/2024 14:03:09",
    "created_date": "2024-09-05",
    "responded_timestamp": "05-09-2024 12:00",
    "response_time": "00:01:00",
}
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["row_no", "sheet_no", "account_id", "upload_id", "table_no"], pa.int64()
    ),
    **dict.fromkeys(["exported_at", "uploaded_at"], pa.timestamp("us")),
    "cells": pa.list_(pa.string()),
    "is_number": pa.list_(pa.bool_()),
    "content": None,
    "column_specs": None,
}


class LandingBuilder:
    """Builds a test landing zone. Each call appends one Parquet file to a landing table."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._numbers = itertools.count(1)

    def export(
        self, table: str, file_name: str, rows: list[dict], **common_values
    ) -> None:
        """Add a row export. ``rows`` only need the columns relevant to the test; the rest use defaults."""
        defaults = (
            {column: _COLUMN_DEFAULTS.get(column, "1") for column in RAW_COLUMNS[table]}
            | _build_file_metadata(file_name)
            | common_values
        )
        self._write(
            table,
            [defaults | {"row_no": row_no} | row for row_no, row in enumerate(rows, 1)],
        )

    def sheet(
        self, file_name: str, rows: dict[int, list], name: str = "Sheet1", tab: int = 0
    ) -> None:
        """Add a worksheet from rows keyed by row number. Python numbers become numeric cells."""
        self._write(
            "sheet_rows",
            [
                _build_file_metadata(file_name)
                | {"sheet_no": tab, "sheet_name": name, "row_no": row_no}
                | {"cells": [None if cell is None else str(cell) for cell in cells]}
                | {"is_number": [isinstance(cell, int | float) for cell in cells]}
                for row_no, cells in rows.items()
            ],
        )

    def report(
        self,
        file_name: str,
        header_row: int,
        rows: list[dict],
        banner: str | None = None,
        **sheet_kwargs,
    ) -> None:
        """Add a worksheet with the first row's keys as the header, followed directly by the data rows."""
        sheet_rows = [
            list(rows[0]),
            *([row[header] for header in rows[0]] for row in rows),
        ]
        self.sheet(
            file_name,
            ({0: [banner]} if banner else {}) | dict(enumerate(sheet_rows, header_row)),
            **sheet_kwargs,
        )

    def file(self, file_name: str, content: str | bytes) -> None:
        """Add a raw CSV file (``str``) or workbook (``bytes``)."""
        table = "csv_exports" if isinstance(content, str) else "workbook_files"
        self._write(table, [_build_file_metadata(file_name) | {"content": content}])

    def upload(self, file_name: str, lines: list[str], day: int = 1) -> int:
        """Add a staged upload dated the given day of October 2024 and return its ID."""
        metadata = {
            "upload_id": next(self._numbers),
            "file_name": file_name,
            "account_id": 1,
        }
        payload = {
            "uploaded_at": dt.datetime(2024, 10, day),
            "content": "\n".join(lines),
        }
        self._write("staged_files", [metadata | payload])
        return metadata["upload_id"]

    def catalog_table(
        self, name: str, *columns: str, file_format: str = "NEWLINE_DELIMITED_JSON"
    ) -> None:
        """Add a catalog entry, with each column specified as ``"name TYPE MODE"``."""
        specs = [
            dict(zip(("name", "type", "mode"), column.split())) for column in columns
        ]
        entry = {
            "table_name": name,
            "table_no": next(self._numbers),
            "file_format": file_format,
        }
        self._write("table_catalog", [entry | {"column_specs": specs}])

    def _write(self, table: str, rows: list[dict]) -> None:
        table_dir = Path(self.folder, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        columns = {
            name: pa.array(
                [row[name] for row in rows], _COLUMN_TYPES.get(name, pa.string())
            )
            for name in rows[0]
        }
        pq.write_table(
            pa.table(columns), table_dir / f"part-{next(self._numbers)}.parquet"
        )


def _build_file_metadata(file_name: str) -> dict:
    return {"file_name": file_name, "account_id": 1, "exported_at": EXPORTED_AT}
