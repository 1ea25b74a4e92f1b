"""Predict a text's language by how well each language's dictionary compresses it.

For every language, a Zstandard raw-content dictionary is filled with sample
text. A text is compressed with each dictionary in turn; the dictionary that
leaves the fewest bytes names the language. The text is compressed in blocks, so
that the dictionary and not the text's own repetitions decides, however long the
text is. A narrow margin between the best two means the prediction is not trusted.

More sample text compresses better in any language. So a language with little of it
is compared with the best of the others at its own size, for which the other's
dictionary is cut. As small dictionaries decide almost by chance, it must also save
more than it does on texts of other languages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import sqrt

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
# The classifier is fitted on at most this much of the labelled rows.
SAMPLE_TEXTS = 400
EXCERPT_CHARS = 1500
DICTIONARY_BYTES = 96 * 1024
MAX_LANGUAGES = 200
BLOCK_CHARS = 4096
LEVEL = 6
MIN_MARGIN = 0.02
# Compressors with cut dictionaries that a classifier keeps.
CUT_COMPRESSORS = 500
# Small dictionaries are tried on texts of other languages, of which all together may take a share.
TRIAL_TEXTS = 2_000
TRIAL_CHARS = (60, 300, EXCERPT_CHARS)
WRONG_SHARE = 0.01


def letters_only(text: str) -> str:
    """Lower-case letter runs joined by single spaces."""
    return " ".join(LETTERS.findall(text.lower()))


def sample_by_language(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, list[str]]:
    """Excerpts of about ``SAMPLE_TEXTS`` texts per language, most frequent language first.

    A hash of the id picks the texts. Excerpts come from the middle, which is less
    often boilerplate. Rows
    without a language or a text are left out.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = known.groupBy(lang_col).count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    picked = F.lit(False)
    for row in counts:
        picked = picked | ((F.col(lang_col) == row[0]) & (draw < SAMPLE_TEXTS / row["count"]))
    half = F.greatest(F.lit(1), F.floor((F.length(text_col) - EXCERPT_CHARS) / 2).cast("int"))
    rows = known.where(picked).select(F.col(lang_col), F.substring(F.col(text_col), half, F.lit(EXCERPT_CHARS)), draw.alias("d"))
    found: dict[str, list[str]] = {row[0]: [] for row in sorted(counts, key=lambda r: (-r["count"], r[0]))}
    for lang, excerpt, _ in sorted(rows.limit(2 * SAMPLE_TEXTS * len(counts)).collect(), key=lambda r: (r[0], r[2], r[1])):
        found[lang].append(letters_only(excerpt))
    return found


def build_dictionaries(samples: dict[str, list[str]]) -> dict[str, bytes]:
    """One raw-content dictionary per language, of up to ``DICTIONARY_BYTES`` of its sample."""
    joined = {lang: "\n".join(t for t in texts if t).encode() for lang, texts in samples.items()}
    return {lang: data[-DICTIONARY_BYTES:].rjust(8) for lang, data in joined.items() if data}


def blocks_of(data: str) -> list[bytes]:
    """The text in blocks that are compressed apart."""
    return [data[i : i + BLOCK_CHARS].encode() for i in range(0, len(data), BLOCK_CHARS)]


def lead(own: int, other: int) -> float:
    """Bytes saved over another dictionary, scaled so that chance leads are alike for short and long texts."""
    return (other - own) / sqrt(other)


def _compressor(data: bytes) -> Callable[[bytes], bytes]:
    content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False).compress


class Classifier:
    """Compressors with one dictionary each.

    ``needed`` has the lead that a language with a small dictionary must have.
    """

    def __init__(self, dictionaries: dict[str, bytes], needed: dict[str, float] | None = None) -> None:
        self.langs = list(dictionaries)
        self.dictionaries = list(dictionaries.values())
        self.needed = needed or {}
        largest = max(map(len, self.dictionaries), default=0)
        self.full = [(k, _compressor(data)) for k, data in enumerate(self.dictionaries) if len(data) == largest]
        self.small = sorted((k for k, data in enumerate(self.dictionaries) if len(data) < largest), key=lambda k: (-len(self.dictionaries[k]), k))
        self.cut = lru_cache(maxsize=CUT_COMPRESSORS)(lambda k, size: _compressor(self.dictionaries[k][-size:]))

    def at_size_of(self, small: int, other: int, blocks: list[bytes]) -> tuple[int, int]:
        """Bytes that the small dictionary leaves, and that the other one leaves when cut to its size."""
        size = len(self.dictionaries[small])
        own, cut = self.cut(small, size), self.cut(other, size)
        return sum(len(own(b)) for b in blocks), sum(len(cut(b)) for b in blocks)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its margin: how many bytes it saves over the second best.

        The margin is a share from 0 to 1. ``UNKNOWN`` with margin 0 if there is no
        letter or nothing was learned. Ties, common in very short texts, go to the
        language with the most training texts.
        """
        data = letters_only(text or "")
        if not data or not self.langs:
            return UNKNOWN, 0.0
        blocks = blocks_of(data)
        sizes = sorted((sum(len(compress(b)) for b in blocks), k) for k, compress in self.full)
        best, margin = sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]
        for k in self.small:
            own, other = self.at_size_of(k, best, blocks)
            if lead(own, other) > self.needed.get(self.langs[k], 0.0):
                best, margin = k, 1 - own / other
            elif margin == 1.0:
                margin = max(0.0, 1 - other / own)
        return self.langs[best], margin


def needed_leads(samples: dict[str, list[str]], dictionaries: dict[str, bytes]) -> dict[str, float]:
    """The lead that each language with a small dictionary needs, from texts of the other languages.

    Only texts outside the other language's cut dictionary count, as it knows its own.
    """
    classifier = Classifier(dictionaries)
    each = max(1, TRIAL_TEXTS // max(1, len(dictionaries)))
    needed = {}
    for k in classifier.small:
        leads = []
        for other, lang in enumerate(classifier.langs):
            texts = [t for t in samples[lang] if t]
            spare = sum(len(t.encode()) + 1 for t in texts) - len(classifier.dictionaries[k])
            for i, text in enumerate(texts[:each]):
                spare -= len(text.encode()) + 1
                if other == k or spare < 0:
                    break
                leads.append(lead(*classifier.at_size_of(k, other, blocks_of(text[: TRIAL_CHARS[i % len(TRIAL_CHARS)]]))))
        if leads:
            leads.sort(reverse=True)
            needed[classifier.langs[k]] = max(0.0, leads[int(len(leads) * WRONG_SHARE / len(classifier.small))])
    return needed


def detect_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``id_col``, ``lang``, ``margin`` and ``trusted``.

    ``lang`` is the best-fitting language of ``labelled``, or ``und`` for NULL texts
    and texts without letters; ``trusted`` is false where the margin is under
    ``MIN_MARGIN``. Only ids and texts of ``docs`` are read. Repeated rows get equal
    predictions, and an empty table gives an empty result.
    """
    samples = sample_by_language(labelled, id_col, text_col, lang_col)
    dictionaries = build_dictionaries(samples)
    needed = needed_leads(samples, dictionaries)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries, needed)
        for batch in source:
            found = [classifier.predict(t.as_py()) for t in batch.column(1)]
            langs, margins = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, margins], names=["id", "lang", "margin"])

    predicted = rows.mapInArrow(batches, f"id {kind}, lang string, margin double")
    return predicted.select(F.col("id").alias(id_col), "lang", "margin", (F.col("margin") >= MIN_MARGIN).alias("trusted"))


def held_out(id_col: Column) -> Column:
    """Rows kept from training: a quarter of all ids, by the CRC-32 of the id as text."""
    return F.crc32(id_col.cast("string").cast("binary")) % 4 == 2
