"""License notices in texts, by phrases and by similarity to templates.

An exact containment join of text blocks with license templates.  A block is a run of
words a little longer than the template, wherever its lines break.  It gets the
template's label when it has at least ``percent`` per cent of the template's distinct
words, and as large a part of the template's text in its order.  So notices may be
wrapped, quoted and changed a little, but scattered words are none.

Template words are ordered by how rare they are in the whole corpus.  A block that
contains enough of a template must have one of the rarest ``size - needed + 1``
words, and ``needed`` words of the template in all; running counts of both drop
nearly all blocks before they are compared.

Phrases are found too, wherever their words stand one after another.

Rules for odd rows: null text is empty text, which has no words, no labels and
null positions.  A line that is repeated counts each time.  Extra columns are
not read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import map_batches
from tidepool.llm.words import ALPHANUMERIC, hash_of, utf8_bytes, words

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: License texts and file headers of several sentences, without names and years.
FULL_TEXTS = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("apache-2", """you may not use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under
        the License."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version."""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version."""),
    ("unlicense", """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
]
#: Customary short license notices, and the texts above.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "This work is licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "Copyright. All rights reserved"),
    *FULL_TEXTS,
]
PERCENT = 90


class Template(NamedTuple):
    """A template's label and distinct words, the rarest in the corpus first."""

    label: str
    ordered: np.ndarray
    needed: int
    text: np.ndarray
    in_order: int

    @property
    def block(self) -> int:
        """Words of a block: a notice may have some words of its own, such as a name and a year."""
        return len(self.text) + max(3, len(self.text) // 4)

    @property
    def prefix(self) -> np.ndarray:
        """Words of which every block that contains enough has one or more."""
        return self.ordered[: len(self.ordered) - self.needed + 1]


def order_templates(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, percent: int = PERCENT) -> list[Template]:
    """Order every template's words by their frequency in all texts."""
    coded = [(label, np.array(hash_of(text, ALPHANUMERIC), np.uint64)) for label, text in templates]
    sets = [(label, np.unique(text), text) for label, text in coded]
    vocabulary = np.unique(np.concatenate([s for _, s, _ in sets]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts += np.bincount(_places(words(batch.column(0), ALPHANUMERIC).hashes, vocabulary), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(counts[:-1])], ["word", "n"])

    found = documents.select("text").transform(map_batches, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(vocabulary), np.int64)
    for row in found:
        counts[row["word"]] = row["n"]
    return [Template(label, s[np.lexsort((s, counts[np.searchsorted(vocabulary, s)]))], -(-percent * len(s) // 100), text, -(-percent * len(text) // 100))
            for label, s, text in sets]


def _places(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in a sorted vocabulary; its length for other words."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def words_in_order(block: list[int], places: dict[int, list[int]]) -> int:
    """The most words of ``block`` that stand in the same order in a template.

    ``places`` has each template word's places, the last one first.
    """
    ends: list[int] = []
    for word in block:
        for place in places.get(word, ()):
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
    return len(ends)


def trimmed(block: list[int], places: dict[int, list[int]]) -> tuple[int, int]:
    """The part of ``block`` that holds as many words in order as all of it."""
    full, low, high = words_in_order(block, places), 0, len(block)
    while words_in_order(block[low : high - 1], places) == full:
        high -= 1
    while words_in_order(block[low + 1 : high], places) == full:
        low += 1
    return low, high


def notices(hashes: np.ndarray, bounds: np.ndarray, templates: list[Template]) -> Iterator[tuple[int, int, float]]:
    """Blocks that contain enough of a template: first word, template number and share.

    Text ``i`` owns the words from ``bounds[i]`` to ``bounds[i + 1]``.  Blocks of one
    template that overlap are one notice; it begins at its first word in order.
    """
    if not len(hashes):
        return
    vocabulary = np.unique(np.concatenate([t.ordered for t in templates]))
    places = _places(hashes, vocabulary)
    known_anywhere = np.flatnonzero(places < len(vocabulary))
    text_ends = bounds[np.searchsorted(bounds, known_anywhere, "right")]
    for k, template in enumerate(templates):
        rare, known = np.zeros(len(vocabulary) + 1, bool), np.zeros(len(vocabulary) + 1, bool)
        rare[np.searchsorted(vocabulary, template.prefix)] = True
        known[np.searchsorted(vocabulary, template.ordered)] = True
        own = known[places[known_anywhere]]
        starts = known_anywhere[own]
        ends = np.minimum(starts + template.block, text_ends[own])
        n_rare, n_known = _running(rare[places]), _running(known[places])
        likely = (n_rare[ends] > n_rare[starts]) & (n_known[ends] - n_known[starts] >= template.needed)
        order: dict[int, list[int]] = {}
        for place, word in reversed(list(enumerate(np.searchsorted(vocabulary, template.text).tolist()))):
            order.setdefault(word, []).append(place)
        done = 0
        for low, high in zip(starts[likely].tolist(), ends[likely].tolist(), strict=True):
            if low < done:
                continue
            at = low + np.flatnonzero(known[places[low:high]])
            block = places[at].tolist()
            if len(set(block)) < template.needed or words_in_order(block, order) < template.in_order:
                continue
            first = int(at[trimmed(block, order)[0]])
            at = first + np.flatnonzero(known[places[first : min(first + template.block, int(bounds[np.searchsorted(bounds, first, "right")]))]])
            block = places[at].tolist()
            done = int(at[trimmed(block, order)[1] - 1]) + 1
            yield first, k, len(set(block)) / len(template.ordered)


def scan(documents: DataFrame, templates: list[Template], phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document: word count, phrase places, labels, and a score from 0 to 1.

    The score is 1 with a phrase, else the largest share of a template that a
    block has, else 0.  ``template_lines`` has the number (from 0) of each matching
    block's first line, and its label.
    """
    coded = [(np.array(hash_of(phrase, ALPHANUMERIC), np.uint64), label) for phrase, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _scan_batch(batch, coded, templates)

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").transform(map_batches,
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, template_lines array<struct<line: long, label: string>>")


def _scan_batch(batch: pa.RecordBatch, phrases: list[tuple[np.ndarray, str]], templates: list[Template]) -> pa.RecordBatch:
    found = words(batch.column(1), ALPHANUMERIC)
    rows = len(batch)
    text = np.repeat(np.arange(rows), np.diff(found.bounds))
    places, base = [np.zeros(0, np.int64)], [set() for _ in range(rows)]
    for phrase, label in phrases:
        count = max(len(found.hashes) - len(phrase) + 1, 0)
        hit = np.ones(count, bool)
        for k, word in enumerate(phrase):
            hit &= found.hashes[k : k + count] == word
        at = np.flatnonzero(hit)
        at = at[text[at] == text[at + len(phrase) - 1]]
        places.append(at)
        for k in text[at].tolist():
            base[k].add(label)
    places = np.sort(np.concatenate(places))
    n_base = np.bincount(text[places], minlength=rows)
    last = np.cumsum(n_base)
    has = n_base > 0
    first_word, last_word = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    first_word[has] = places[(last - n_base)[has]] - found.bounds[:-1][has]
    last_word[has] = places[last[has] - 1] - found.bounds[:-1][has]

    data, offsets = utf8_bytes(batch.column(1))
    breaks = np.flatnonzero(data == 10)
    lines = np.searchsorted(breaks, found.starts)
    more, score, hits = [set(b) for b in base], has.astype(np.float64), [[] for _ in range(rows)]
    for at, k, share in notices(found.hashes, found.bounds, templates):
        doc = int(text[at])
        more[doc].add(templates[k].label)
        score[doc] = max(score[doc], share)
        hits[doc].append({"line": int(lines[at] - np.searchsorted(breaks, offsets[doc])), "label": templates[k].label})
    return pa.RecordBatch.from_arrays([
        batch.column(0), pa.array(np.diff(found.bounds)), pa.array(n_base), pa.array(first_word, mask=~has), pa.array(last_word, mask=~has),
        pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b)) for b in more]), pa.array(score),
        pa.array(hits, pa.list_(pa.struct([("line", pa.int64()), ("label", pa.string())]))),
    ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "template_lines"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels and phrase places of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan(documents, order_templates(documents)).drop("template_lines")
