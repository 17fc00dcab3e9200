"""Helpers for higher-order array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference in a lambda, for every element.
    """
    return F.get(F.transform(F.array(value), func), 0)
