"""Turn the ``documents`` table into training data, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns the documents that it
keeps; the last returns token ids. A stage's result is written as Parquet and read
back as the next one's input, so a lost executor repeats one stage at most.

Ids may be NULL or repeated. The first stage therefore gives every row a key of its
own, ``row_key``, by which the later ones tell rows apart. Files do not keep the order
of rows either: the result's ``position`` is a document's place in training, and ``use``
tells a document's repeats apart. Columns of ``documents`` with these three names are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie import config
from menagerie.llm import content_dedup, curriculum, quality_rules, queries, segment_sampling, simhash
from menagerie.llm.common import fresh_name
from menagerie.sources.tables import read_table


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key`` that sorts by id, NULL last; fixed once it is written."""
    key = F.struct(F.col("doc_id").isNull().alias("blank"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("n"))
    return docs.withColumn("row_key", key)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped``."""
    numbers = dropped.select(F.col("row_key.n").alias("_dropped"))
    return docs.join(numbers, F.col("row_key.n") == F.col("_dropped"), "left_anti")


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects, and give the others their keys."""
    kept = fresh_name(docs, "_kept")
    return _with_keys(quality_rules.judge(docs, verdict_col=kept).where(F.col(kept)).drop(kept))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, the one with the smallest id."""
    return _without(docs, content_dedup.duplicate_groups(docs, id_col="row_key").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each SimHash class (3-word shingles, 2 bits), the one with the smallest id."""
    classes = simhash.near_duplicate_classes(docs, id_col="row_key", shingle_words=3, max_distance=2)
    return _without(docs, classes.where("row_key.n <> component_id.n"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their weights."""
    plan = curriculum.plan_mix(docs, queries.SOURCE_SCHEDULES, id_col="row_key", hash_cols=("doc_id", "text"))
    return curriculum.training_stream(docs, plan, id_col="row_key")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every use of a document, with two distinct sampled segmentations each.

    No two documents have the same text any more, so id, text and use number make a
    seed that is unique and does not depend on how the rows were spread.
    """
    return segment_sampling.encode_samples(
        docs, queries.piece_model_file(), k=2, seed_cols=("doc_id", "text", "use"), carried_cols=("row_key", "use", "position")
    )


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_sampling", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = config.run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
