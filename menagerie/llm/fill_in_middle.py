"""Fill-in-the-middle examples: documents cut in three, with the middle moved to the end.

Cuts are drawn per document from a hash of its id, so reruns agree. Texts stay
UTF-8 bytes. An index of the multibyte characters alone converts between places in
code points and in bytes; between two of them a difference in one is the same
difference in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 8 * 1024 * 1024

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class MultibyteIndex:
    """Places of the multibyte characters in UTF-8 ``data``, and the bytes that each has beyond one."""

    def __init__(self, data: np.ndarray) -> None:
        self.in_bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.in_bytes]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess_before = np.concatenate([[0], np.cumsum(excess)])
        self.in_chars = self.in_bytes - self.excess_before[:-1]

    def to_chars(self, place: np.ndarray) -> np.ndarray:
        """Code points before each byte place."""
        return place - self.excess_before[np.searchsorted(self.in_bytes, place)]

    def to_bytes(self, place: np.ndarray) -> np.ndarray:
        """Bytes before each code-point place."""
        return place + self.excess_before[np.searchsorted(self.in_chars, place)]


class WordUnits:
    """Units of white space with the word after it; white space at the end is a unit of its own."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, index: MultibyteIndex) -> None:
        solid = ~_IS_SPACE[data]
        goes_on = np.append(solid[1:], False)
        goes_on[ends[ends > starts] - 1] = False
        self.word_ends = np.flatnonzero(solid & ~goes_on) + 1
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(self.word_ends, starts, "right")
        self.words = np.searchsorted(self.word_ends, ends, "right") - self.first
        filled = ends > starts
        trailing = np.zeros(len(ends), bool)
        trailing[filled] = ~solid[ends[filled] - 1]
        self.count = self.words + trailing

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Byte place after so many units of each text."""
        word = np.minimum(self.first + units, len(self.word_ends)) - 1
        place = self.word_ends[word] if len(self.word_ends) else self.ends
        return np.where(units == 0, self.starts, np.where(units > self.words, self.ends, place))


class CharUnits:
    """Single code points as units."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, index: MultibyteIndex) -> None:
        self.index, self.begin = index, index.to_chars(starts)
        self.count = index.to_chars(ends) - self.begin

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Byte place after so many units of each text."""
        return self.index.to_bytes(self.begin + units)


UNITS = {"word": WordUnits, "char": CharUnits}


def _has_marker(texts: pa.Array) -> np.ndarray:
    found = [pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in (PREFIX, SUFFIX, MIDDLE)]
    return found[0] | found[1] | found[2]


def transform_block(texts: pa.Array, draws: np.ndarray, unit: str, rate: int, suffix_first: int) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text; ``draws`` has four integers a row."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    whole = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(whole, np.uint8)
    index = MultibyteIndex(data)
    units = UNITS[unit](data, starts, ends, index)
    n = units.count
    one, two = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
    low, high = units.cut(np.minimum(one, two)), units.cut(np.maximum(one, two))
    moved = (sizes > 0) & ~_has_marker(texts) & (draws[:, 2] % 100 < rate)
    spm = draws[:, 3] % 100 < suffix_first
    form = np.where(moved, np.where(spm, "spm", "psm"), "plain")
    chars = [index.to_chars(place) for place in (starts, low, high)]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    outputs = []
    for kind, a, b, c, d in zip(form.tolist(), starts.tolist(), low.tolist(), high.tolist(), ends.tolist()):
        if kind == "plain":
            outputs.append(whole[a:d])
        elif kind == "psm":
            outputs.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
        else:
            outputs.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
    return [
        pa.array(n, pa.int64()),
        pa.array(form.tolist(), pa.string()),
        pa.array(chars[1] - chars[0], pa.int64(), mask=~moved),
        pa.array(chars[2] - chars[1], pa.int64(), mask=~moved),
        pa.array(outputs, pa.binary()).cast(pa.string()),
    ]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``BLOCK_BYTES`` of text each, one row at least."""
    through = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        before = through[begin - 1] if begin else 0
        end = max(int(np.searchsorted(through, before + BLOCK_BYTES, "right")), begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end


def move_middles(
    docs: DataFrame,
    unit: str = "word",
    rate: int = 50,
    suffix_first: int = 80,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its text, in ``rate`` % of cases with the middle moved to the end.

    Returns ``id_col``, ``n`` (units of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, NULL for a plain text) and ``output``. Of the moved
    texts, ``suffix_first`` % have the form ``spm`` (suffix, prefix, middle), the others
    ``psm`` (prefix, suffix, middle), each part after its marker. ``unit`` is ``word`` or
    ``char``: cuts fall between units, and prefix, middle or suffix may be empty. Texts
    that are empty, NULL (taken as empty) or hold a marker stay ``plain``. Rows with one
    id get the same draws, a NULL id those of an empty one. Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *draws)
    kind = rows.schema["id"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for block in _blocks(batch):
                drawn = np.stack([block.column(f"h{i}").to_numpy() for i in range(4)], axis=1)
                columns = transform_block(block.column("text"), drawn, unit, rate, suffix_first)
                yield pa.RecordBatch.from_arrays([block.column("id"), *columns], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(batches, schema).withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, put together again from an output and its form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {kind: F.concat(*[F.get(part, i) for i in places]) for kind, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)
