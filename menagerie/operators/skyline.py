"""Rows that no other row beats across several columns.

One row beats another if none of its values is lower and at least one is higher.
Whoever beats a row has the higher total. Rows are therefore settled in blocks from
the highest total down: a block's unbeaten rows are final, and they remove what they
beat from all rows below. Only a block at a time passes through the driver, and the
number of passes follows the size of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2_000


def _beaten(points: np.ndarray, rival: np.ndarray) -> np.ndarray:
    return (points <= rival).all(axis=1) & (points < rival).any(axis=1)


def unbeaten_among(points: np.ndarray) -> np.ndarray:
    """Mask of the rows of ``points`` that no other row beats."""
    left = np.argsort(-points.sum(axis=1), kind="stable")
    kept = np.zeros(len(points), bool)
    while len(left):
        kept[left[0]] = True
        left = left[1:][~_beaten(points[left[1:]], points[left[0]])]
    return kept


def unbeaten_rows(rows: DataFrame, columns: list[str], folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``rows`` that none beats in ``columns``; equal rows stay or go together.

    Rows with a NULL in ``columns`` neither take part nor come back. ``columns`` must
    be whole numbers. Each pass is written to ``folder``, a new one on shared storage.
    """
    spark = rows.sparkSession
    values = rows.select(*[F.col(c).cast("long").alias(f"v{i}") for i, c in enumerate(columns)]).dropna()
    names = values.columns
    order = F.struct(reduce(add, [F.col(n) for n in names]).alias("total"), *names)

    def best_of_each_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[unbeaten_among(batch.to_numpy())]

    values.distinct().mapInPandas(best_of_each_batch, values.schema).withColumn("final", F.lit(False)).write.parquet(f"{folder}/pass=0")
    for number in range(1, 1 << 31):
        left = spark.read.parquet(f"{folder}/pass={number - 1}").where(~F.col("final")).drop("final")
        block = left.orderBy(order.desc()).limit(block_rows).collect()
        if not block:
            break
        points = np.array([tuple(r) for r in block], dtype=np.int64)
        rivals, last = points[unbeaten_among(points)], points[-1].tolist()

        def without_beaten(batches: Iterator[pd.DataFrame], rivals: np.ndarray = rivals) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for rival in rivals:
                    batch = batch[~_beaten(batch.to_numpy(), rival)]
                yield batch

        end = F.struct(F.lit(sum(last)).cast("long").alias("total"), *[F.lit(v).cast("long").alias(n) for v, n in zip(last, names)])
        left.mapInPandas(without_beaten, left.schema).withColumn("final", order >= end).write.parquet(f"{folder}/pass={number}")
    final = spark.read.option("basePath", folder).parquet(f"{folder}/pass=*").where("final").select(*names)
    same = reduce(lambda a, b: a & b, [rows[c] == final[n] for c, n in zip(columns, names)])
    return rows.join(final, same, "left_semi")
