"""Find secrets in texts: known patterns, and strings that look random.

Long strings go through tests of randomness for the encoding that their characters
suggest: a chi-squared test of even use of the alphabet, a runs test and a test of
serial correlation. The p-values of truly random strings are spread evenly, those
of words, paths and names pile up near 0. So a corpus-wide histogram of p-values
shows, for each encoding and length, how many strings are random and from which
p-value on the share of others stays within a limit. Short strings, whose tests
are weak, thereby get a stricter limit than long ones. Where a histogram has too few
strings to tell, a fixed limit by length holds, so a lone random string is found too.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import erfc, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# "=" belongs to a string only as padding at its end, so the value of NAME=value stands alone.
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
PART = re.compile(r"[^/]{20,}")
# A plain word between slashes, all but impossible in a random string, marks a path.
FOLDER = re.compile(r"(?:^|/)[A-Za-z]?[a-z]{4,}(?:/|$)")

HEX_LOWER = "0123456789abcdef"
HEX_UPPER = "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ALPHABETS = {"hex": HEX_LOWER, "HEX": HEX_UPPER, "base32": BASE32, "base64": BASE64}

# Lower edges of the p-value histogram.
EDGES = (0.0, 1e-6, 1e-5, 1e-4, 1e-3, 0.01, 0.05, *(k / 10 for k in range(1, 10)))
FALSE_SHARE = 0.1
# (length, p-value limit) where the corpus has under ``FEW`` strings above that limit. Of names
# joined from words, at most 8 % are above it at 20 characters, 3 % at 28 and 1 % from 36 on.
FIXED_LIMITS = ((48, 1e-4), (40, 1e-3), (32, 0.01), (24, 0.05), (0, 0.2))
FEW = 20

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """(kind, start, end) of every match of the fixed patterns, in code points."""
    found: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in LONG.finditer(text):
        found += [("hex", *m.span()) for m in HEX.finditer(text, *run.span())]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found


def encoding_of(token: str) -> str:
    """The smallest alphabet that has all characters of the token."""
    used = set(token)
    return next((name for name, letters in ALPHABETS.items() if used <= set(letters)), "base64")


def _chi_squared_tail(x: float, df: int) -> float:
    """Chance of a chi-squared value above ``x``, by the cube-root normal approximation."""
    spread = 2 / (9 * df)
    return erfc(((x / df) ** (1 / 3) - 1 + spread) / sqrt(2 * spread)) / 2


def randomness(token: str, encoding: str) -> float:
    """P-value for the token being random characters of its encoding's alphabet.

    Combines three tests; evenly spread on [0, 1] if the token is random.
    """
    letters = ALPHABETS[encoding]
    token = token.replace("-", "+").replace("_", "/").rstrip("=")
    codes = [letters.index(c) for c in token if c in letters]
    n, size = len(codes), len(letters)
    if n < 8:
        return 0.0
    even = _chi_squared_tail(size / n * sum(c * c for c in Counter(codes).values()) - n, size - 1)
    high = [c >= size // 2 for c in codes]
    up = sum(high)
    runs_p = 0.0
    if 0 < up < n:
        runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
        expected = 1 + 2 * up * (n - up) / n
        variance = (expected - 1) * (expected - 2) / (n - 1)
        runs_p = erfc(abs(runs - expected) / sqrt(2 * variance)) if variance > 0 else 0.0
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    link = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread if spread else 1.0
    serial = erfc(abs(link + 1 / n) * sqrt(n / 2))
    return 1 - (1 - min(even, runs_p, serial)) ** 3


def candidates(text: str) -> Iterator[tuple[int, int, str, float]]:
    """(start, end, stratum, p-value) of every long string; a stratum is encoding and length band.

    "/" is a character of base64 and also parts paths. Of a path only long parts count;
    of other strings with "/", the whole comes first and then its long parts.
    """
    for run in LONG.finditer(text):
        found = [run]
        if "/" in run[0]:
            found = [] if FOLDER.search(run[0]) else found
            found += PART.finditer(text, *run.span())
        for match in found:
            token = match[0]
            encoding = encoding_of(token.rstrip("="))
            yield *match.span(), f"{encoding}:{len(token) // 8}" if len(token) < 64 else f"{encoding}:64+", randomness(token, encoding)


def fixed_limit(stratum: str) -> float:
    """The p-value limit for a stratum whose histogram tells too little."""
    shortest = 8 * int(stratum.partition(":")[2]) if not stratum.endswith("+") else 64
    return next(limit for length, limit in FIXED_LIMITS if shortest >= length)


def limits_from_histogram(counts: dict[str, list[int]], false_share: float) -> dict[str, float]:
    """Per stratum, the lowest p-value limit that keeps the share of non-random strings in bounds.

    Strings with p of at least a half are taken as random; twice their number is the
    level at which random strings fill the histogram. Strata with under ``FEW``
    strings above their fixed limit get that one.
    """
    limits = {}
    half = EDGES.index(0.5)
    for stratum, bins in counts.items():
        fixed = fixed_limit(stratum)
        if sum(bins[EDGES.index(fixed) :]) < FEW:
            limits[stratum] = fixed
            continue
        level = 2 * sum(bins[half:])
        limits[stratum] = 2.0
        for k in range(half, -1, -1):
            above = sum(bins[k:])
            if not level or above - level * (1 - EDGES[k]) > false_share * above + sqrt(level) / 2:
                break
            limits[stratum] = EDGES[k]
    return limits


def randomness_limits(docs: DataFrame, text_col: str, false_share: float) -> dict[str, float]:
    """The limits for every stratum, from all long strings of the corpus."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int]] = Counter()
        for batch in source:
            for text in batch.column(0):
                counts.update((stratum, bisect_right(EDGES, p) - 1) for _, _, stratum, p in candidates(text.as_py() or ""))
        keys = list(counts)
        columns = [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["stratum", "bin", "n"])

    rows = docs.select(F.col(text_col)).mapInArrow(batches, "stratum string, bin int, n bigint").groupBy("stratum", "bin").agg(F.sum("n")).collect()
    counts: dict[str, list[int]] = {}
    for stratum, k, n in rows:
        counts.setdefault(stratum, [0] * len(EDGES))[k] = n
    return limits_from_histogram(counts, false_share)


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Spans are in code points, end exclusive, ordered by start and then by kind in the
    order of ``KINDS``. A random-looking string is listed only where no known pattern
    overlaps it, and a part of one only where the whole does not look random.
    NULL and empty texts have no spans; repeated rows get equal ones.
    """
    limits = randomness_limits(docs, text_col, false_share)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def spans(text: str) -> list[dict]:
        found = known_secrets(text)
        for start, end, stratum, p in candidates(text):
            if p >= limits.get(stratum, 2.0) and not any(s < end and start < e for _, s, e in found):
                found.append(("random", start, end))
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        return [{"kind": k, "start": s, "end": e} for k, s, e in found]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = pa.array([spans(t.as_py() or "") for t in batch.column(1)], span_type)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "spans"])

    return rows.mapInArrow(batches, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("id", id_col)
