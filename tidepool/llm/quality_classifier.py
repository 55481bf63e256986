"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weight vector over hashed text features is shared
by all grades, and ordered thresholds cut its value into grades.  It gives the
expected grade and, for selection, the probability of a grade or better.

Rules for odd rows: null text is empty text, which has no features and gets the
score of its thresholds alone.  Ratings that are null are not used.  Without two
different grades to learn from, the expected grade and the probability are null
and every document is kept.  Repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.language_id import held_out_fifth
from tidepool.llm.linear import blocks, collect_features, descend, drawn, gram_features, logistic, share_for
from tidepool.llm.storage import map_batches
from tidepool.llm.words import words

#: Rated texts to learn from, for each grade.
TEXTS_PER_GRADE = 2_000
PENALTY = 1e-4
#: The tail: a document is selected for its chance of at least this grade.
LEAST_GRADE = 1

_BYTES = np.arange(256, dtype=np.uint8)


class Model(NamedTuple):
    """Shared weights, and one threshold between each grade and the next."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, x: np.ndarray) -> np.ndarray:
        """Probability of each grade but the lowest, or better."""
        return logistic((x @ self.weights)[:, None] - self.thresholds)


def _features(texts: pa.Array) -> np.ndarray:
    """Hashed byte sequences, and shares of repeated words and capital letters."""
    found = words(texts)
    same = np.zeros(len(found.hashes) + 1)
    same[2:] = np.cumsum(found.hashes[1:] == found.hashes[:-1]) if len(found.hashes) > 1 else 0
    count = np.diff(found.bounds)
    repeated = (same[found.bounds[1:]] - same[np.minimum(found.bounds[:-1] + 1, found.bounds[1:])]) / np.maximum(count, 1)
    texts = texts.fill_null("")
    capitals = pc.count_substring_regex(texts, r"\p{Lu}").to_numpy(zero_copy_only=False) / np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    return np.column_stack([gram_features(pc.utf8_lower(texts), _BYTES), np.sqrt(repeated), np.sqrt(capitals)]).astype(np.float32)


def fit_ordinal(x: np.ndarray, grades: np.ndarray) -> Model:
    """Maximum-likelihood weights and thresholds; all grades weigh the same."""
    classes = sorted(set(grades.tolist()))
    above = grades[:, None] > np.array(classes[:-1])
    balance = np.array([1 / (len(classes) * (grades == g).sum()) for g in classes])[np.searchsorted(classes, grades)]
    features = x.shape[1]
    level, cuts = np.searchsorted(classes, grades), len(classes) - 1

    def gradient(at: np.ndarray) -> np.ndarray:
        w, thresholds = at[:features].astype(np.float32), at[features:]
        tail = logistic((x @ w)[:, None] - thresholds)
        ends = np.column_stack([np.ones(len(x)), tail, np.zeros(len(x))])
        slopes = ends * (1 - ends)
        rows = np.arange(len(x))
        chance = np.maximum(ends[rows, level] - ends[rows, level + 1], 1e-9)
        by_cut = np.zeros((len(x), cuts + 2))
        by_cut[rows, level] += slopes[rows, level] / chance * balance
        by_cut[rows, level + 1] -= slopes[rows, level + 1] / chance * balance
        return np.concatenate([PENALTY * w - by_cut.sum(1).astype(np.float32) @ x, by_cut[:, 1:-1].sum(0)])

    start = np.concatenate([np.zeros(features), -np.log(above.mean(0) / (1 - above.mean(0)))])
    found = descend(gradient, start, 1.0, 300)
    return Model([int(g) for g in classes], found[:features].astype(np.float32), np.sort(found[features:]))


def fit(documents: DataFrame, ratings: DataFrame, texts_per_grade: int = TEXTS_PER_GRADE) -> Model | None:
    """Learn from about ``texts_per_grade`` texts of each ``grade`` in ``ratings`` (doc_id, grade)."""
    ratings = ratings.where("grade is not null and doc_id is not null")
    counts = {row["grade"]: row["count"] for row in ratings.groupBy("grade").count().collect()}
    if len(counts) < 2:
        return None
    share = F.create_map(*(F.lit(v) for grade, n in counts.items() for v in (grade, share_for(n, texts_per_grade))))
    chosen = ratings.where(drawn(F.col("doc_id"), share[F.col("grade")])).select("doc_id", "grade")
    x, grades = collect_features(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "grade", _features)
    return fit_ordinal(x, grades) if len(set(grades.tolist())) > 1 else None


def _tails(texts: pa.Array, model: Model, least_grade: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade, and the chance of ``least_grade`` or better, for each text."""
    tails = model.at_least(_features(texts))
    expected = model.grades[0] + tails @ np.diff(model.grades)
    cut = int(np.searchsorted(model.grades, least_grade)) - 1
    return expected, np.ones(len(tails)) if cut < 0 else np.zeros(len(tails)) if cut >= tails.shape[1] else tails[:, cut]


def grade(documents: DataFrame, model: Model | None, least_grade: int = LEAST_GRADE, least_chance: float = 0.5) -> DataFrame:
    """Per document: expected_grade, tail_probability of ``least_grade`` or better, and kept."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                if shared.value is None:
                    expected = tail = pa.nulls(len(block), pa.float64())
                    kept = pa.array([True] * len(block))
                else:
                    expected, tail = _tails(block.column(1), shared.value, least_grade)
                    kept = tail >= least_chance
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(expected), pa.array(tail), pa.array(kept)], ["doc_id", "expected_grade", "tail_probability", "kept"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").transform(map_batches, run, f"doc_id {kind}, expected_grade double, tail_probability double, kept boolean")


def keep_good(documents: DataFrame, model: Model | None, least_grade: int = LEAST_GRADE, least_chance: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that are likely of ``least_grade`` or better, with all their columns."""
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                yield block.filter(pa.array(_tails(block.column(text), shared.value, least_grade)[1] >= least_chance))

    return documents.transform(map_batches, run, documents.schema)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 bad text, 1 good but toxic text, 2 good text."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document, learnt from four fifths of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out_fifth())
    return grade(documents, fit(documents, graded_labels(labels)))
