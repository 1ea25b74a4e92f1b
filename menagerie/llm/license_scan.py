"""Find licence notices in texts: exact phrases, and blocks similar to a notice.

The similar blocks come from an exact set-similarity join between blocks of words
and licence templates. Blocks are twice as long as the template that they are
compared with, so its words cannot lie scattered. Template words are ordered from
rare to frequent over the whole corpus. If a block holds enough of a template, it
shares one of the template's rarest words, so only blocks around those words are
looked at. Words that name the licence must all be there: often nothing else tells
one short notice from another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.8

# A-Z become a-z; ASCII characters other than letters and digits part words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Words that tell a licence from others, where a template has them.
NAMES = {
    "mit": "mit",
    "apache": "apache",
    "gpl": "gnu general public",
    "bsd": "bsd",
    "creative-commons": "cc creative commons",
}
# Usual licence notices and the paragraphs of licence texts.
TEMPLATES = {
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
        "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
        "fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or "
        "other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
        "other dealings in the software",
    ],
    "apache": [
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain "
        "a copy of the license at http www apache org licenses license 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without "
        "warranties or conditions of any kind either express or implied see the license for the specific language governing permissions and "
        "limitations under the license",
    ],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
        "merchantability or fitness for a particular purpose see the gnu general public license for more details",
    ],
    "bsd": [
        "released under the bsd license",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to "
        "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall the copyright holder or "
        "contributors be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
        "procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
        "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software "
        "even if advised of the possibility of such damage",
    ],
    "creative-commons": ["licensed under cc by nc 4 0", "licensed under a creative commons attribution noncommercial 4 0 international license"],
}


def fold_words(text: bytes | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of any other character beyond ASCII."""
    return (text or b"").translate(FOLD).split()


def phrase_places(words: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand in a row."""
    found = []
    for phrase, label in phrases.items():
        # The last word is the rarest in usual texts; without it there is no match.
        at = len(phrase) - 2
        try:
            while True:
                at = words.index(phrase[-1], at + 1)
                start = at - len(phrase) + 1
                if start >= 0 and tuple(words[start : at + 1]) == phrase:
                    found.append((start, label))
        except ValueError:
            pass
    return sorted(found)


class Template(NamedTuple):
    """A template's label, length and words; a match has ``needed`` of the words and all ``names``."""

    label: str
    length: int
    words: frozenset[bytes]
    needed: int
    names: frozenset[bytes]


class TemplateIndex:
    """Templates as word sets, indexed by the words of which a match must share one."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[bytes, int], containment: float, names: dict[str, str] = NAMES) -> None:
        self.templates: list[Template] = []
        self.prefixes: dict[bytes, list[int]] = {}
        for label, text in templates:
            every = fold_words(text.encode())
            words = sorted(set(every), key=lambda w: (counts.get(w, 0), w))
            needed = ceil(containment * len(words) - 1e-9)
            for word in words[: len(words) - needed + 1]:
                self.prefixes.setdefault(word, []).append(len(self.templates))
            own = frozenset(words) & frozenset(fold_words(names.get(label, "").encode()))
            self.templates.append(Template(label, len(every), frozenset(words), needed, own))

    def matches(self, words: list[bytes]) -> list[tuple[str, int, float]]:
        """(label, first word of the block, share of the template's words) of every matching block.

        Where several templates of one label match a block's place, the largest share counts.
        """
        prefixes = self.prefixes
        blocks = {}
        for i, word in enumerate(words):
            if word in prefixes:
                for number in prefixes[word]:
                    step = self.templates[number].length
                    last = i // step * step
                    blocks[number, max(last - step, 0)] = blocks[number, last] = True
        found: dict[tuple[str, int], float] = {}
        for number, start in blocks:
            template = self.templates[number]
            shared = template.words.intersection(words[start : start + 2 * template.length])
            if len(shared) >= template.needed and template.names <= shared:
                place = template.label, start
                found[place] = max(found.get(place, 0.0), len(shared) / len(template.words))
        return sorted((label, start, share) for (label, start), share in found.items())


def template_word_counts(docs: DataFrame, text_col: str, templates: list[tuple[str, str]]) -> dict[bytes, int]:
    """How often each template word occurs in the whole corpus."""
    wanted = frozenset(w for _, t in templates for w in fold_words(t.encode()))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in source:
            for text in batch.column(0):
                counts.update(w for w in fold_words(text.as_py()) if w in wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(batches, "word binary, n bigint")
    return {bytes(r[0]): r[1] for r in counted.groupBy("word").agg(F.sum("n")).collect()}


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, list[str]] = TEMPLATES,
    containment: float = CONTAINMENT,
    names: dict[str, str] = NAMES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with its licence phrases and notice-like blocks.

    Returns ``id_col``, ``n_words``, ``places`` (first word and label of each phrase)
    and ``blocks`` (label, first word and share of each matching block). Blocks are
    twice as long as the template and overlap by half, so a notice always lies within
    one. ``names`` has the words of each label that a match cannot lack.
    NULL and empty texts have no words. Repeated rows get equal results.
    """
    flat = [(label, text) for label, texts in sorted(templates.items()) for text in texts]
    index = TemplateIndex(flat, template_word_counts(docs, text_col, flat), containment, names)
    known = {tuple(fold_words(p.encode())): label for p, label in phrases.items()}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    place_type = pa.list_(pa.struct([("first", pa.int64()), ("label", pa.string())]))
    block_type = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("share", pa.float64())]))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes, places, blocks = [], [], []
            for text in batch.column(1):
                words = fold_words(text.as_py())
                sizes.append(len(words))
                places.append([{"first": i, "label": label} for i, label in phrase_places(words, known)])
                blocks.append([{"label": label, "first": i, "share": s} for label, i, s in index.matches(words)])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, place_type), pa.array(blocks, block_type)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "places", "blocks"])

    schema = f"id {kind}, n_words bigint, places array<struct<first:bigint,label:string>>, blocks array<struct<label:string,first:bigint,share:double>>"
    return rows.mapInArrow(batches, schema).withColumnRenamed("id", id_col)
