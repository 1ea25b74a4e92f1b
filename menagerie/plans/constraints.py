"""The keys that storage tables declare, and the rows that break them.

Storage does not enforce keys. A primary key is checked by grouping, a foreign key by
an anti-join of its distinct values, so a value that fills a large share of a table
is counted before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_KEYS = {
    "species": ["species_id"],
    "moves": ["move_id"],
    "types": ["type_id"],
    "creatures": ["creature_id"],
    "stats": ["creature_id"],
    "type_history": ["type_id", "creature_id"],
    "creature_moves": ["move_id", "creature_id"],
}
# (table, column, referenced table); the column has the same name in both.
FOREIGN_KEYS = [
    ("creatures", "species_id", "species"),
    ("stats", "creature_id", "creatures"),
    ("type_history", "creature_id", "creatures"),
    ("creature_moves", "creature_id", "creatures"),
    ("type_history", "type_id", "types"),
    ("creature_moves", "move_id", "moves"),
]


def _report(groups: DataFrame, violations, table: str, kind: str, columns: list[str]) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return groups.agg(F.coalesce(F.sum("_rows"), zero).alias("row_count"), F.coalesce(F.sum(violations), zero).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(",".join(columns)).alias("key_columns"), "row_count", "violations")


def primary_key_report(table: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows with a NULL in the key, and all rows but one of every repeated value."""
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return _report(groups, F.when(complete, F.col("_rows") - 1).otherwise(F.col("_rows")), table, "primary", key)


def foreign_key_report(table: str, rows: DataFrame, column: str, referenced: DataFrame) -> DataFrame:
    """Rows whose non-null value the referenced table lacks."""
    groups = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    known = referenced.select(column).distinct().withColumn("_known", F.lit(True))
    missing = F.col("_known").isNull() & F.col(column).isNotNull()
    return _report(groups.join(known, column, "left"), F.when(missing, F.col("_rows")), table, "foreign", [column])


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared key: table_name, kind, key_columns, row_count and violations."""
    reports = [primary_key_report(t, tables[t], key) for t, key in PRIMARY_KEYS.items()]
    reports += [foreign_key_report(t, tables[t], c, tables[to]) for t, c, to in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, reports)
