"""Pick one row per key by an ordering, as an aggregate.

``min_by``/``max_by`` aggregate with a map-side partial step, so a key that
holds a large share of all rows (a polled URL, a re-landed id) is reduced on
every mapper before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], columns: list[str], fn) -> DataFrame:
    payload = [c for c in columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    value = F.struct(*[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(fn(value, ordering).alias("_picked"))
    return picked.select(*keys, *[F.col("_picked")[c].alias(c) for c in payload])


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    return _pick(df, keys, order, columns or df.columns, F.max_by)


def first_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, columns or df.columns, F.min_by)
