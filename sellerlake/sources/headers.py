"""Resolve columns by header, since column order, spelling and presence vary between files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.functions.quoting import quote_text
from sellerlake.functions.text import header_key


def find_header_indices(header_cells: Column, headers: Sequence[str]) -> Column:
    """Return the 0-based index of each header's first match in ``header_cells``, or -1 if missing."""
    target_keys = F.transform(
        F.expr(f"array({', '.join(map(quote_text, headers))})"), header_key
    )
    return bind_once(
        F.transform(header_cells, header_key),
        lambda keys: F.transform(
            target_keys, lambda key: F.array_position(keys, key).cast("int") - 1
        ),
    )


def number_flag_name(header: str) -> str:
    """Return the name of the column that flags whether the cell under ``header`` is numeric."""
    return f"{header} is number"
