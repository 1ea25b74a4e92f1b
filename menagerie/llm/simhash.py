"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit j is the majority vote of bit j over the
XXH64 hashes of the text's word shingles. Documents link when their
fingerprints differ in few bits, and a class is what links connect.

Links are searched by the generalised pigeonhole principle. Bits that vary
together are grouped into partitions, and each partition gets its own
difference threshold: with thresholds t_i that add up to
``max_distance - partitions + 1``, two fingerprints within ``max_distance``
must agree up to t_i bits in some partition i. A dynamic programme picks the
thresholds with the fewest expected candidates. The probe keeps fingerprints
with company in some partition. The verification then compares whole
fingerprints through shared neighbours: two fingerprints are within
``max_distance`` exactly if some 64-bit value lies within half the distance of
both. Such a value has a bounded number of neighbours, so no step handles all
pairs of a large group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menagerie.llm.common import fresh_name, settled
from menagerie.llm.components import connected_components

BITS = 64
HASH_SEED = 42
# Fingerprints that the bit grouping and the thresholds are estimated on.
SAMPLE_ROWS = 4000
# Two wide partitions: a chance meeting in one stays rare as the table grows.
PARTITIONS = 2


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased. A text of fewer words than a shingle counts as one
    shingle. Repeated shingles vote each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1 :])] or [digest(joined, HASH_SEED)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """One row per document: ``id_col`` and its fingerprint as a signed long ``fp``."""
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            fp = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp)], names=["id", "fp"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(batches, f"id {kind}, fp bigint")


def _bit_groups(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bit positions into equal groups of bits that vary together."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread**2).mean(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread / len(bits) / np.outer(scale, scale))
    free, found = list(range(BITS)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        group = [free.pop(0)]
        while len(group) < size:
            best = max(free, key=lambda b: (alike[b, group].mean(), -b))
            free.remove(best)
            group.append(best)
        found.append(sorted(group))
    return found


def _expected_partners(bits: np.ndarray, group: list[int], threshold: int) -> float:
    """Share of other fingerprints within ``threshold`` bits on one group, from the sample."""
    if threshold < 0:
        return 0.0
    part = bits[:, group].astype(np.float32)
    half = len(part) // 2
    left, right = part[:half], part[half : 2 * half]
    differing = left @ (1 - right.T) + (1 - left) @ right.T
    return float((differing <= threshold + 0.5).mean())


def choose_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Per-partition thresholds (-1 skips a partition) that add up to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of threshold t in partition i.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (sum_so_far, picked) in best.items():
            for t, c in enumerate(cost, -1):
                option = (sum_so_far + c, [*picked, t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total][1]


def plan_probe(sample: np.ndarray, total_rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds for probing, chosen on sampled fingerprints.

    The cost of a partition is the number of keys that a fingerprint emits for it,
    plus the keys that verifying emits for the share of fingerprints that meet another.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    parts = _bit_groups(bits, PARTITIONS)
    costs = []
    for part in parts:
        met = [min(1.0, total_rows * _expected_partners(bits, part, t)) for t in range(-1, max_distance + 1)]
        keys = [sum(comb(len(part), k) for k in range(t + 1)) for t in range(-1, max_distance + 1)]
        costs.append([k + m * BITS for k, m in zip(keys, met)])
    picked = choose_thresholds(costs, max_distance - PARTITIONS + 1)
    return [(p, t) for p, t in zip(parts, picked) if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flip_masks(bits: list[int], flips: int) -> list[int]:
    """Every value with up to ``flips`` of the given bits set."""
    return [_signed(sum(1 << b for b in some)) for k in range(flips + 1) for some in combinations(bits, k)]


def _near_values(value: Column, masks: list[int], inner: int) -> Column:
    """Rows (v, own): ``value`` with each mask applied; own marks the first ``inner`` masks."""
    table = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(k < inner).alias("own")) for k, m in enumerate(masks)])
    return F.transform(table, lambda x: F.struct(value.bitwiseXOR(x["mask"]).alias("v"), x["own"].alias("own")))


def _candidates(prints: DataFrame, probes: list[tuple[list[int], int]]) -> DataFrame:
    """Fingerprints that agree with another one, up to the threshold, in some bit group."""
    def keys(part: int, bits: list[int], flips: int) -> Column:
        value = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        near = _near_values(value, _flip_masks(bits, flips), 1)
        return F.transform(near, lambda x: F.struct(F.lit(part).alias("part"), x["v"].alias("v"), x["own"].alias("own")))

    every = F.concat(*[keys(part, bits, flips) for part, (bits, flips) in enumerate(probes)])
    rows = prints.select("fp", F.explode(every).alias("k")).select("fp", "k.*")
    shared = rows.groupBy("part", "v").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("met")).where("n > 1 and met").select("part", "v")
    return rows.join(shared, ["part", "v"], "left_semi").select("fp").distinct()


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect exactly what pairs within ``max_distance`` bits connect."""
    near, far = max_distance // 2, ceil(max_distance / 2)
    masks = _flip_masks(list(range(BITS)), far)
    inner = len(_flip_masks(list(range(BITS)), near))
    rows = prints.select("fp", F.explode(_near_values(F.col("fp"), masks, inner)).alias("k")).select("fp", "k.v", "k.own")
    first = Window.partitionBy("v").orderBy(F.desc("own"), "fp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hubs = rows.select("fp", F.first("fp").over(first).alias("hub"), F.first("own").over(first).alias("met"))
    return hubs.where("met and fp <> hub").select("fp", "hub").distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest
    id that links reach, the document's own included; linked documents differ in
    at most ``max_distance`` bits. NULL, empty and blank texts have fingerprint
    zero and link like any other. Repeated rows stay repeated and NULL ids are
    never the smallest unless a class has no other. Other columns of ``docs`` are
    ignored, and an empty table gives an empty result.
    """
    rows = settled(fingerprints(docs, id_col, text_col, shingle_words))
    prints = settled(rows.groupBy("fp").agg(F.min("id").alias("least")))
    total = prints.count()
    result_id = fresh_name(rows, "result_id")
    if total > 1 and max_distance > 0:
        share = min(1.0, 2 * SAMPLE_ROWS / total)
        picked = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) < int(share * (1 << 30))).select("fp").limit(SAMPLE_ROWS).collect()
        probes = plan_probe(np.array([r.fp for r in picked] or [0], np.int64).view(np.uint64), total, max_distance)
        close = _candidates(prints, probes)
        roots = connected_components(_links(close, max_distance), "fp", "hub")
        rooted = prints.join(roots, prints.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
        least = rooted.groupBy("root").agg(F.min("least").alias(result_id))
        classes = rooted.join(least, "root").select("fp", result_id)
    else:
        classes = prints.select("fp", F.col("least").alias(result_id))
    return rows.join(classes, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col(result_id).alias("component_id"),
    )
