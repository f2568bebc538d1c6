"""Small helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression and evaluate it once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
