"""Language identification in two steps: the language family, then the language.

Linear support vector machines on hashed three-byte sequences of letters, one
for each pair of families and one for each pair of languages within a family.
Closely related languages are so told apart by what differs between them.

The duels always have a winner, also for texts in a language that was never learned
and for letter noise.  A filter therefore also asks how usual the text is for the
winner: its letter sequences may be ``STRANGE`` of the way from the language's own texts
to those in the most similar other learned language, not more.

Rules for odd rows: a text that is null or has no letter is ``und`` with score 0.
Without any labelled text all texts are ``und``.  Rows with a null id are held
out.  Repeated rows get the same answer.  Only the text decides a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.linear import blocks, collect_features, drawn, fit_svm, gram_features, logistic, share_for
from tidepool.llm.storage import map_batches

UNKNOWN = "und"
#: Texts to learn from, for each language.
TEXTS_PER_LANGUAGE = 1_000
#: ISO 639-1 codes by family.  Codes that are not listed form a family of their own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
}
#: Steepness of the logistic curve from a margin to a score.
SCORE_SLOPE = 3.0
#: A text's letter sequences are judged together with so many that are as usual.
BENEFIT = 20
STRANGE = 0.9

_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


class Duels(NamedTuple):
    """One weight vector for each pair of classes; the first wins if positive."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner of all duels for each row, and how sure that is (0 to 1)."""
        if len(self.classes) == 1:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        least = np.full((len(x), len(self.classes)), np.inf)
        wins = np.zeros((len(x), len(self.classes)))
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins.T, strict=True):
            for k, m in ((a, margin), (b, -margin)):
                wins[:, k] += m > 0
                least[:, k] = np.minimum(least[:, k], m)
        best = np.argmax(wins + logistic(least) / 2, 1)
        return best, logistic(SCORE_SLOPE * least[np.arange(len(x)), best])


class Usual(NamedTuple):
    """Log shares of letter sequences in each language, their usual mean in its texts, and the least one to accept."""

    names: list[str]
    shares: np.ndarray
    centre: np.ndarray
    least: np.ndarray

    def accepts(self, x: np.ndarray, sizes: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Whether each text is usual for the language ``names`` gives; short texts get the benefit of the doubt."""
        own = np.searchsorted(self.names, names)
        known = np.einsum("ij,ij->i", x**2, self.shares[own])
        return (sizes * known + BENEFIT * self.centre[own]) / (sizes + BENEFIT) >= self.least[own]


class Model(NamedTuple):
    """Duels between families, and between the languages of each; and what is usual in each language."""

    families: Duels
    languages: list[Duels]
    usual: Usual


def family_of(language: str) -> str:
    """The family of an ISO 639-1 code, or the code itself."""
    return next((family for family, codes in FAMILIES.items() if language in codes.split()), language)


def _features(texts: pa.Array) -> np.ndarray:
    return gram_features(pc.utf8_lower(texts), _LETTERS)


def _fit_duels(x: np.ndarray, labels: np.ndarray) -> Duels:
    classes = sorted(set(labels.tolist()))
    weights = [fit_svm(x[both], labels[both] == a) for a, b in combinations(classes, 2) for both in [(labels == a) | (labels == b)]]
    return Duels(classes, np.array(weights, np.float32))


def _fit_usual(x: np.ndarray, languages: np.ndarray) -> Usual:
    names = sorted(set(languages.tolist()))
    # One language at a time, to hold no second copy of all features.
    shares = np.log(np.stack([np.square(x[languages == name]).mean(0) for name in names]) + 1e-6)
    middle = np.stack([np.median(np.square(x[languages == name]) @ shares.T, 0) for name in names])
    centre = np.diag(middle).copy()
    # Without another language, texts of evenly spread sequences stand for the others.
    np.fill_diagonal(middle, shares.mean(1))
    return Usual(names, shares, centre, centre + STRANGE * (middle.max(0) - centre))


def fit(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """Learn from about ``texts_per_language`` texts of each value of ``lang``."""
    labelled = documents.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, share_for(n, texts_per_language))))
    x, languages = collect_features(labelled.where(drawn(F.col("doc_id"), share[F.col("lang")])), "lang", _features)
    if not len(x):
        return None
    families = np.array([family_of(lang) for lang in languages])
    duels = _fit_duels(x, families)
    return Model(duels, [_fit_duels(x[families == f], languages[families == f]) for f in duels.classes], _fit_usual(x, languages))


def predict(texts: pa.Array, model: Model | None) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if model is None:
        return names, scores
    x = _features(texts)
    family, sure = model.families.decide(x)
    for k, duels in enumerate(model.languages):
        own = np.flatnonzero(family == k)
        if len(own):
            best, inner = duels.decide(x[own])
            names[own] = np.array(duels.classes, object)[best]
            scores[own] = sure[own] * inner
    letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
    names[~letters], scores[~letters] = UNKNOWN, 0.0
    return names, scores


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, held_out, lang_pred and score for ``documents`` (doc_id, text, held_out)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                names, scores = predict(block.column(1), shared.value)
                yield pa.RecordBatch.from_arrays([block.column(0), block.column(2), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text", "held_out").transform(map_batches, run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def recognised(texts: pa.Array, model: Model | None) -> np.ndarray:
    """Whether each text is in a language of the model."""
    names, _ = predict(texts, model)
    known = names != UNKNOWN
    if known.any():
        some = texts.filter(pa.array(known))
        known[known] = model.usual.accepts(_features(some), pc.binary_length(some).to_numpy(zero_copy_only=False), names[known].astype(str))
    return known


def keep_identified(documents: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``documents`` whose language is recognised, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                yield block.filter(pa.array(recognised(block.column(text), shared.value)))

    return documents.transform(map_batches, run, documents.schema)


def held_out_fifth() -> F.Column:
    """True for the fifth of all ids that no model learns from (by id checksum)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out_fifth())
    return identify(documents, fit(documents.where("not held_out")))
