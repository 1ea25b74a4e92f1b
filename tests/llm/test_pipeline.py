"""The corpus pipeline's stages, run on small invented documents."""

import os
import random
from collections import Counter

import corpus_pipeline
import pytest

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the tokenizer files")


@needs_model
def test_documents_get_two_distinct_segmentations(spark):
    text = "some words to cut into pieces, and many others that leave the sampler enough choice " * 3
    rows = [(1, text, 11, 1, 0.1), (1, text, 11, 2, 0.7), (2, "and others", 12, 1, 0.4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key long, use int, position double")
    found = corpus_pipeline.encode_pieces(spark, docs, "").collect()
    assert sorted((r.row_key, r.use, r.position, r.sample) for r in found) == [(r[2], r[3], r[4], k) for r in rows for k in (1, 2)]
    assert len({tuple(r.ids) for r in found}) == 6


def test_written_mix_keeps_the_training_order(spark, scratch):
    docs = spark.createDataFrame([(i, "word " * (5 + i % 7), "ab"[i % 2], "x") for i in range(60)], "doc_id long, text string, source string, Position string")
    keyed = corpus_pipeline._with_keys(docs)
    mixed = corpus_pipeline.mix_sources(spark, keyed, "")
    in_order = [(r.doc_id, r.use) for r in mixed.collect()]
    mixed.repartition(5).write.parquet(f"{scratch}/mix")
    back = spark.read.parquet(f"{scratch}/mix").collect()
    assert [(r.doc_id, r.use) for r in sorted(back, key=lambda r: (r.position, r.row_key))] == in_order
    assert len(in_order) == len(set(in_order)) > 60 and {r.use for r in back} == {1, 2}


def test_rows_with_null_and_repeated_ids_stay_apart(spark, scratch):
    rng = random.Random(4)
    # Made-up prose: every text has words of its own, so only planted copies are alike.
    prose = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(60)) + " the and of to."
    lone, copied, twins, near = [prose() for _ in range(3)], prose(), [prose() for _ in range(3)], prose()
    rows = [(None, t) for t in lone] + [(7, t) for t in twins]
    rows += [(None, copied), (None, copied), (9, copied), (9, copied), (3, near), (3, near.upper()), (9, prose())]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = Counter((r.doc_id, r.text.lower()) for r in docs.collect())
    assert sum(seen["quality_rules"].values()) == len(rows)
    once = Counter([(i, t) for i, t in rows[:6]] + [(9, copied), (3, near), rows[-1]])
    assert seen["exact_dedup"] == once + Counter([(3, near)])
    assert seen["simhash_near_dedup"] == once
    assert set(seen["source_mixing"]) == set(once) and set(seen["source_mixing"].values()) == {1, 2}
