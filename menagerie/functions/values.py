"""Conditional and arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentinel_fallback(generation: Column, fallback: Column, sentinel: int = 0) -> Column:
    """Replace the sentinel generation (0: since the species appeared) by ``fallback``."""
    return F.when(generation == F.lit(sentinel), fallback).otherwise(generation)


def null_to_zero(value: Column) -> Column:
    """Zero-fill a count that an outer join or pivot left NULL."""
    return F.coalesce(value, F.lit(0).cast("bigint"))


def row_total(columns: list[str]) -> Column:
    """Sum of the columns as a 64-bit integer; any NULL makes the total NULL."""
    total = None
    for name in columns:
        term = F.col(name).cast("bigint")
        total = term if total is None else total + term
    return total


def positional_columns(array: Column, names: list[str]) -> list[Column]:
    """Elements 0..n-1 of ``array`` as named columns; positions past the end are NULL."""
    return [F.get(array, i).alias(name) for i, name in enumerate(names)]
