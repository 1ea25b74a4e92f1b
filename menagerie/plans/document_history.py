"""The versions that every creature document went through.

Documents are ordered by id and time in one distributed sort; a version begins where
a document's content differs from the row before. Each step looks only at the row
before or after, found by its number. So an id with a large share of all fetches is
spread over as many tasks as its rows need. Contents travel as digests until the
first document of each version is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menagerie.operators import global_row_numbers
from menagerie.plans.normalize import normalize_creature, valid_creature_documents

CONTENT = ["name", "species", "stats", "moves", "types_by_generation"]


def content_digest() -> Column:
    """Equal for documents whose fields agree; the order of map entries does not matter."""
    fields = [F.array_sort(F.map_entries(c)).alias(c) if c == "types_by_generation" else F.col(c) for c in CONTENT]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def _beside(rows: DataFrame, number: str, step: int, columns: dict[str, str]) -> DataFrame:
    """``rows`` with ``columns`` (source to new name) of the row whose number is ``step`` further."""
    other = rows.select((F.col(number) - step).alias(number), *[F.col(c).alias(name) for c, name in columns.items()])
    return rows.join(other, number, "left")


def document_history(log: DataFrame) -> DataFrame:
    """id, version, valid_from, valid_to, fetches and the content of every document version."""
    documents = normalize_creature(valid_creature_documents(log))
    digests = documents.select("id", "fetched_at", "fetch_id", content_digest().alias("_content"))
    rows = global_row_numbers(digests, [F.col("id"), F.col("fetched_at"), F.col("fetch_id")], "_n")
    compared = _beside(rows, "_n", -1, {"id": "_id_before", "_content": "_content_before"})
    unchanged = (F.col("id") == F.col("_id_before")) & (F.col("_content") == F.col("_content_before"))
    starts = compared.where(~F.coalesce(unchanged, F.lit(False))).select("id", "fetched_at", "fetch_id", "_n")
    numbered = global_row_numbers(starts, [F.col("_n")], "_v")
    # Every id begins with a start, so a version's rows end where the next start is, of whatever id.
    ended = _beside(numbered, "_v", 1, {"id": "_id_after", "fetched_at": "_next", "_n": "_n_after"})
    first = numbered.groupBy("id").agg(F.min("_v").alias("_v_first"))
    total = rows.count()
    versions = ended.join(first, "id").select(
        "fetch_id", (F.col("_v") - F.col("_v_first") + 1).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.when(F.col("id") == F.col("_id_after"), F.col("_next")).alias("valid_to"),
        (F.coalesce("_n_after", F.lit(total + 1)) - F.col("_n")).alias("fetches"),
    )
    begun = normalize_creature(valid_creature_documents(log.join(versions.select("fetch_id"), "fetch_id", "left_semi").select(log.columns)))
    return begun.join(versions, "fetch_id").select("id", "version", "valid_from", "valid_to", "fetches", *CONTENT)
