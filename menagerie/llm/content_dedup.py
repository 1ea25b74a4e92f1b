"""Exact duplicates by sorting whole texts.

Normalised texts are range-partitioned on sampled splitters and sorted outside
memory, so equal texts lie next to each other and every row is compared in full
with the one before it. The order is by a text's first bytes, then its digest: the
splitters, which the session's driver samples, stay short however long texts are.
The id comes last in the key, so a text with very many copies spreads over several
partitions, and the runs that touch a partition's edge are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menagerie import config
from menagerie.llm.common import SPACE_CLASS, settled

BATCH_ROWS = 50_000
HEAD_BYTES = 24


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+", " ")


def _runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the runs of equal texts in one sorted partition.

    Emits every row with its run's first id and length; ``edge`` marks runs that
    may go on in a neighbouring partition. Only ids of the open run are held.
    """
    part = TaskContext.get().partitionId()
    names = ["id", "text_sha256", "keep_id", "group_size", "first", "edge", "part"]
    out: dict[str, list] = {n: [] for n in names}
    text, sha, ids, opening, id_type = None, None, [], True, None

    def close(edge: bool) -> None:
        n = len(ids)
        for name, values in zip(names, (ids, [sha] * n, ids[:1] * n, [n] * n, [True] + [False] * (n - 1), [edge] * n, [part] * n)):
            out[name] += values

    def flush() -> pa.RecordBatch:
        types = [id_type, pa.string(), id_type, pa.int64(), pa.bool_(), pa.bool_(), pa.int32()]
        batch = pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types)], names=names)
        for values in out.values():
            values.clear()
        return batch

    for batch in rows:
        id_type = batch.schema.field(0).type
        for row_id, row_text, row_sha in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            row_text = row_text.as_buffer()
            if text is not None and row_text == text:
                ids.append(row_id)
                continue
            if text is not None:
                close(edge=opening)
                opening = False
            text, sha, ids = row_text, row_sha, [row_id]
        if len(out["id"]) >= BATCH_ROWS:
            yield flush()
    if text is not None:
        close(edge=True)
        yield flush()


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Returns ``id_col``, ``keep_id`` (smallest id among the equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Texts are
    equal when they are identical after white-space normalisation; NULL counts as
    empty. Exactly one row of each group is kept, also when rows repeat with the
    same id; a NULL id sorts last, so it is kept only if the group has no other.
    Other columns of ``docs`` are ignored and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).cast("binary").alias("text"))
    rows = rows.withColumns({"head": F.substring("text", 1, HEAD_BYTES), "sha": F.sha2("text", 256)})
    last = F.col("id").asc_nulls_last()
    parts = config.shuffle_partitions(docs.sparkSession)
    ordered = rows.repartitionByRange(parts, "head", "sha", last).sortWithinPartitions("head", "sha", "text", last).select("id", "text", "sha")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, text_sha256 string, keep_id {kind}, group_size bigint, first boolean, edge boolean, part int"
    runs = settled(ordered.mapInArrow(_runs, schema))
    # At most two runs per partition touch an edge: those of one text are one group.
    whole = (
        runs.where("edge and first")
        .groupBy("text_sha256")
        .agg(
            F.min(F.struct(F.col("part"), F.col("keep_id"))).alias("start"),
            F.sum("group_size").alias("total"),
        )
    )
    joined = runs.join(F.broadcast(whole), "text_sha256", "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("start").isNull(), F.col("keep_id")).otherwise(F.col("start.keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("first") & (F.col("start").isNull() | (F.col("part") == F.col("start.part")))).alias("kept"),
        "text_sha256",
    )
