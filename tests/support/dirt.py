"""A deliberately corrupted copy of a landing folder. Every odd value here is made up for the tests."""

from __future__ import annotations

import csv
import io
import json
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sellerlake.sources.landing import RAW_COLUMNS
from tests.support.landing import LANDING_TABLES

DIRTY_VALUES = [
    None,
    "",
    "N/A",
    "null",
    "#N/A N/A",
    "-",
    "--",
    " ",
    "NAN",
    "ñ😀",
    "\uffee",
    "a/b\"c'",
]
DIRTY_NUMBERS = [
    " 7 ",
    "+3",
    "-2",
    "0",
    "4.",
    ".5",
    ".0",
    "2.0",
    "2.50",
    "1e2",
    "25E-1",
    "1e999",
    "1,234",
    "12d",
    "0x1p3",
    "inf",
    "5\n",
    "\t5",
    "١٢",
    "5%",
    "%5",
    "S$9",
    "SGD 8",
    "GDS  8",
]
DIRTY_TIMESTAMPS = [
    "2024-9-5",
    "2024-9-5 7:05",
    "2024/09/05 23:59:59",
    "5 sEP 2024 0:00",
    "5 Sep 2024",
    "9/5/2024",
    "5 Sep 2024 10:00:00",
    "5 Sap 2024 10:00",
    "2024-03-10 02:30",
    "2024-02-30",
    "2024-09-05 25:00",
    "2024-09-05 10:5",
    " 2024-09-05",
    "2024-09-05 ",
    "2024-09-05\n",
    "24-09-05",
    "2024-09-05T10:00",
    "5-9-2024",
    "5-9-2024 19:00",
    "31-04-2024 10:00",
    "10-03-2024 2:30",
    "2023-12-31 23:59",
    "10/03/2024 02:30:00 and more",
    "5/9/2024 10:00:00",
    "01:59:30",
    "2:0:0",
    "0:0:299",
    "1:-1:0",
]
DIRTY_JSON_LINES = [
    "",
    " ",
    "\r",
    "[]",
    "null",
    "7",
    "{}",
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1},{"end":null}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    "{1:2}",
    '{"a":"\t"}',
    '[{"a":1}]',
    '{"a":"b',
]
DIRTY_JSON_VALUES = [
    "null",
    '""',
    '"N/A"',
    "true",
    "1.50",
    "1e2",
    '" 7 "',
    '"7.0"',
    "7.5",
    "-0",
    "[]",
    '[1,"a"]',
    "{}",
    '{"Date":"x"}',
    '"{}"',
    '"=1="',
    '"a\\"b\\\\"',
    '"\\u00e9/"',
    '"2024-9-5"',
    '"5-9-2024"',
    '"31-02-2024"',
    '"24:00:00"',
    '"09:05:00"',
    "9223372036854775807",
    "9223372036854775808",
]


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int) -> None:
    """Copy the landing tables, corrupting some rows, altering some file names and shuffling the row order."""
    target_dir.mkdir(exist_ok=True)
    for table_name in LANDING_TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        rng = random.Random(f"{table_name}{seed}")
        if table_name != "table_catalog":
            _rename_files(rows, rng)
        for row in rows:
            if table_name in RAW_COLUMNS:
                _corrupt_row(row, rng.choice(rows), RAW_COLUMNS[table_name], rng)
            elif table_name in _CORRUPTORS_BY_TABLE:
                _CORRUPTORS_BY_TABLE[table_name](row, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _corrupt_cell(value: str | None, dice: random.Random) -> str | None:
    if dice.random() < 0.3 or not re.search(r"\d", value or ""):
        return dice.choice(DIRTY_VALUES)
    return dice.choice(
        DIRTY_TIMESTAMPS if re.search(r"2024|\d:\d", value) else DIRTY_NUMBERS
    )


def _rename_files(rows: list[dict], dice: random.Random) -> None:
    def maybe_rename(name: str) -> str:
        choices = [
            name.replace("2024", "24"),
            name.replace("2024", "2024_Jan2023"),
            f"Old_{name}",
        ]
        return dice.choice(choices) if dice.random() < 0.1 else name

    name_mapping = {
        name: maybe_rename(name) for name in sorted({row["file_name"] for row in rows})
    }
    for row in rows:
        row["file_name"] = name_mapping[row["file_name"]]


def _corrupt_row(
    row: dict, other_row: dict, columns: list[str], dice: random.Random
) -> None:
    key_columns = [
        column
        for column in columns
        if re.search(r"order_(id|number)|sku\d?$|username|sender", column)
    ]
    time_columns = [column for column in columns if re.search("time|date", column)]
    if dice.random() < 0.1:
        row.update({key: other_row[key] for key in key_columns if dice.random() < 0.7})
    for candidates, probability in ((columns, 0.15), (time_columns, 0.05)):
        if candidates and dice.random() < probability:
            column = dice.choice(candidates)
            row[column] = _corrupt_cell(row[column], dice)


def _corrupt_sheet_row(row: dict, dice: random.Random) -> None:
    index = dice.randrange(len(row["cells"]))
    random_value = dice.random()
    if random_value < 0.2:
        row["cells"][index], row["is_number"][index] = (
            _corrupt_cell(row["cells"][index], dice),
            False,
        )
    elif random_value < 0.22:
        del row["cells"][index:], row["is_number"][index:]


def _corrupt_csv(row: dict, dice: random.Random) -> None:
    records = list(csv.reader(io.StringIO(row["content"].lstrip("\ufeff"), newline="")))
    for record in filter(None, records[1:]):
        if dice.random() < 0.3:
            index = dice.randrange(len(record))
            record[index] = dice.choice(
                [_corrupt_cell(record[index], dice), 'a,"b"\r\n\nc', "N/\tA"]
            )
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=dice.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ).writerows(records)
    row["content"] = dice.choice(["", "\ufeff", "\ufeff\n"]) + buffer.getvalue()


def _corrupt_upload(row: dict, dice: random.Random) -> None:
    def maybe_corrupt_line(line: str) -> str:
        fields = list(re.finditer(r'"(\w+)": ?("[^"\\]*"|[\w.]+|\{[^{}]*\})', line))
        random_value = dice.random()
        if not fields or random_value > 0.4:
            return line
        field = dice.choice(fields)
        dirty_value = dice.choice(DIRTY_JSON_VALUES)
        if random_value < 0.1:
            return dice.choice(DIRTY_JSON_LINES)
        if random_value < 0.2:
            return f"{line[:-1]}, {json.dumps(field[1].upper())} : {dirty_value} }}\r"
        return line[: field.start(2)] + dirty_value + line[field.end(2) :]

    row["content"] = "\n".join(map(maybe_corrupt_line, row["content"].split("\n")))


_CORRUPTORS_BY_TABLE = {
    "sheet_rows": _corrupt_sheet_row,
    "csv_exports": _corrupt_csv,
    "staged_files": _corrupt_upload,
}
