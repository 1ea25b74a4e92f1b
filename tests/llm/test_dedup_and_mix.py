"""Duplicate detection, quality rules, sharding and mixing against brute-force versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from menagerie.llm import content_dedup, curriculum, quality_rules, queries, sharding, simhash
from menagerie.llm.components import connected_components
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, TEXT_SHA256 string, kept string"
PROSE = "one two three four five six seven eight nine ten eleven twelve"
# Invented rows: nulls, blanks, repeats, a long text and columns whose names clash with outputs.
ROWS = [
    (1, PROSE, "b", "x", "y"),
    (2, PROSE.replace(" ", " \t"), "a", None, None),
    (3, None, None, None, None),
    (4, "", "a", None, None),
    (5, " \n", "a", None, None),
    (6, "same " * 40, "b", None, None),
    (7, f"{PROSE}\n{PROSE}\nother words follow here", "b", None, None),
    (7, f"{PROSE}\n{PROSE}\nother words follow here", "b", None, None),
    (8, " ".join(f"longword{i}" for i in range(30000)), "c", None, None),
    (None, "no id but a text of its own", "c", None, None),
] + [(100 + i, "copied text with some words", "hot", None, None) for i in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts_keep_the_smallest_id(docs, nothing):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    sizes = Counter(norm(r[1]) for r in ROWS)
    found = content_dedup.duplicate_groups(docs.drop("TEXT_SHA256")).collect()
    texts = {r[0]: norm(r[1]) for r in ROWS}
    assert len(found) == len(ROWS)
    for row in found:
        text = texts[row.doc_id]
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.group_size == sizes[text]
        assert row.keep_id == min((i for i, t in texts.items() if t == text and i is not None), default=None)
    assert sum(r.kept for r in found) == len(sizes)
    assert content_dedup.duplicate_groups(nothing).count() == 0


def _brute_classes(prints, distance):
    values = sorted(set(prints))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if bin(a ^ b).count("1") <= distance:
                root[find(b)] = find(a)
    return {v: find(v) for v in values}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = np.random.default_rng(distance)
    values = [int(v) for v in rng.integers(0, 2**63, 60, dtype=np.uint64)]
    for _ in range(3 if distance == 3 else 6):
        values += [v ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))) for v in values[-40:]]
    signed = [simhash._signed(v) for v in set(values)]
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    probes = simhash.plan_probe(np.array(signed, np.int64).view(np.uint64), len(signed), distance)
    links = simhash._links(simhash._candidates(prints, probes), distance)
    roots = {r.node: r.root for r in connected_components(links, "fp", "hub").collect()}
    expected = _brute_classes([v % 2**64 for v in signed], distance)
    groups = lambda root_of: {frozenset(v for v in signed if root_of(v) == r) for r in map(root_of, signed)}
    assert groups(lambda v: roots.get(v, v)) == groups(lambda v: expected[v % 2**64])


def test_near_duplicate_classes_of_odd_rows(docs, nothing):
    found = {r.doc_id: r for r in simhash.near_duplicate_classes(docs).collect()}
    assert found[3].fingerprint == found[4].fingerprint == found[5].fingerprint == "0" * 16
    assert found[5].component_id == 3 and found[2].component_id == 1 and found[399].component_id == 100
    assert simhash.near_duplicate_classes(nothing).count() == 0


def _repeats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    return len({i + k for i, w in enumerate(windows) if w in twice for k in range(5)})


def test_quality_measures_and_verdicts(docs, nothing):
    texts = {r[0]: r[1] for r in ROWS}
    judged = quality_rules.judge(quality_rules.measures(docs)).collect()
    assert len(judged) == len(ROWS)
    for row in judged:
        assert row.n_repeat_words == _repeats(texts[row.doc_id])
        assert row.n_words == len((texts[row.doc_id] or "").split())
    verdict = {r.doc_id: r.kept for r in judged}
    assert verdict[1] and verdict[8] and not any(verdict[i] for i in (3, 4, 5, 6, 7))
    assert next(r.n_dup_lines for r in judged if r.doc_id == 7) == 1
    assert quality_rules.judge(nothing).count() == 0


def test_mix_meets_targets(docs, nothing):
    plan = curriculum.plan_mix(docs, [curriculum.Schedule(4, 2), curriculum.Schedule(1, 1), curriculum.Schedule(1, 3)])
    rows = plan.join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert plan.count() == len(ROWS)
    for source in ("a", "b", "hot"):
        mine = [r for r in rows if r.source == source]
        assert sum(r.taken for r in mine) <= mine[0].target + 1e-6 <= 2 * mine[0].source_size + 1e-6
    assert all(r.taken <= 2 * r.size and all(0 <= u.position <= 1 for u in r.uses) for r in rows)
    total = sum(len((r[1] or "").split()) for r in ROWS)
    assert abs(plan.agg(F.sum("taken")).first()[0] - 1.5 * total) <= 5
    assert curriculum.plan_mix(nothing, [curriculum.Schedule(1, 1)]).count() == 0


def test_mix_numbers_all_uses_in_training_order(spark, docs, scratch):
    docs.unionByName(docs.limit(5)).write.parquet(f"{scratch}/documents.parquet")
    rows = queries.source_mix(spark, scratch).collect()
    assert len(rows) == len(ROWS) + 5 and all(len(r.places) == len(r.uses) for r in rows)
    due = sorted((place, use.position) for r in rows for place, use in zip(r.places, r.uses))
    assert [place for place, _ in due] == list(range(1, len(due) + 1)) and len(due) > len(ROWS)
    assert [position for _, position in due] == sorted(position for _, position in due)


def test_shards_fit_their_limit(spark):
    rows = [(i, 10 + i % 7) for i in range(3000)] + [(5, 10)] * 2000 + [(None, None), (9999, 5000)]
    table = spark.createDataFrame(rows, "k long, n long")
    found = sharding.assign_shards(table, "k", "n", 1000)
    assert found.count() == len(rows)
    shards = found.groupBy("shard").agg(F.sum("size_bytes").alias("b"), F.count("*").alias("n")).collect()
    assert all(s.b <= 1000 or s.n == 1 for s in shards)
    assert len(shards) < 4 * sum(n or 0 for _, n in rows) / 1000
    assert sharding.assign_shards(table.limit(0), "k", "n", 1000).count() == 0
