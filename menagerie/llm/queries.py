"""The corpus operators applied to a folder's ``documents`` and ``pages`` tables.

Each function takes the session and the folder and returns the whole table's
result with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm import (
    content_dedup,
    curriculum,
    fill_in_middle,
    language_id,
    license_scan,
    main_text,
    quality_rules,
    secret_scan,
    segment_sampling,
    sharding,
    simhash,
    source_divergence,
    url_filter,
)
from menagerie.sources.tables import read_table

# Mean weights 3, 1 and 2: the heaviest sources fade out, the middle ones fade in.
SOURCE_SCHEDULES = [curriculum.Schedule(4.0, 2.0), curriculum.Schedule(1.0, 1.0), curriculum.Schedule(1.0, 3.0)]
URL_RULES = [
    url_filter.UrlRule("net/", "block"),
    url_filter.UrlRule("example.net/en/", "allow"),
    url_filter.UrlRule("example.com/de/", "block"),
    url_filter.UrlRule("org/fr/", "allow"),
]
SHARD_BYTES = 4 * 1024 * 1024
PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = language_id.held_out(F.col("doc_id"))
    found = language_id.detect_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), F.col("margin").alias("score"), "trusted")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is blocked: by the longest rule that fits, else by the classifier."""
    model = url_filter.train(url_filter.example_labels())
    return url_filter.judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), URL_RULES, model)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases in every document and the licences that its text blocks resemble.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of the exact
    phrases; ``labels`` adds the similar blocks', and ``score`` is the largest share of
    a notice that a block holds, 1 where a phrase was found.
    """
    found = license_scan.scan_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))
    first, by_phrase, by_block = F.col("places.first"), F.col("places.label"), F.col("blocks.label")
    best = F.coalesce(F.array_max("blocks.share"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(by_phrase)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(by_phrase, by_block)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, their digest, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents", ["doc_id", "text"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard of at most 4 MiB of text for every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return sharding.assign_shards(docs.select("doc_id", F.octet_length("text").alias("bytes")), "doc_id", "bytes", SHARD_BYTES)


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct sampled subword segmentations of every document, and the digest of the text that each decodes to."""
    return segment_sampling.encode_samples(read_table(spark, root, "documents", ["doc_id", "text"]), piece_model_file(), k=2, decoded=True)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document.

    ``base_failed`` marks texts under 10 words or with over 20 % of their words in
    repeated passages; the cascade rejects these and adds rules of its own.
    """
    docs = quality_rules.measures(read_table(spark, root, "documents", ["doc_id", "text"]))
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    judged = quality_rules.judge(docs.withColumn("base_failed", (words < 10) | (100 * repeats > 20 * words)), rules=quality_rules.STYLE_RULES)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("kept")).alias("kept")
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies."""
    found = content_dedup.duplicate_groups(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document (3-word shingles, 2 bits)."""
    return simhash.near_duplicate_classes(read_table(spark, root, "documents", ["doc_id", "text"]), shingle_words=3, max_distance=2)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes of every document, by source weights 3, 1, 2.

    ``places`` tells where each use of the document stands in the training order.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    plan = curriculum.plan_mix(docs, SOURCE_SCHEDULES, budget=1.5, max_repeats=2)
    return curriculum.training_places(plan).select("doc_id", "size", "source_size", "target", "taken", "uses", "places")


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by digests of the output and of the text restored from it."""
    found = fill_in_middle.move_middles(read_table(spark, root, "documents", ["doc_id", "text"]))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without menus, adverts and other parts around it."""
    found = main_text.extract_main_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the 50 terms that each source overuses most."""
    return source_divergence.audit_sources(read_table(spark, root, "documents", ["text", "lang", "source"]))
