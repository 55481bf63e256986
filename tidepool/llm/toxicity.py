"""Toxicity scores by weak supervision.

Many simple voters look for signs of toxicity: words, and word beginnings that
stand for all words formed from them.  They are mined from labelled texts.  Each
votes "toxic" where it finds its term and abstains elsewhere; one more voter says
"clean" where no term is found.  A label model estimates every voter's accuracy
from how the votes agree, without labels, and counts voters that fire together
as less than one vote each.  A linear classifier is then trained on the label
model's posterior labels and scores all texts.

Rules for odd rows: null and empty texts have no signs and get the lowest score.
Null labels are not used; nor are rows with a null id.  Without toxic and clean
labelled texts every score is 0.  Repeated rows get the same score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.language_id import held_out_fifth
from tidepool.llm.linear import blocks, descend, drawn, logistic, share_for
from tidepool.llm.storage import map_batches

#: Labelled texts to learn from, of each label.
TEXTS_PER_LABEL = 3_000
BEGINNINGS = (4, 5, 6)
#: A voter's term is so many times likelier in toxic texts.
LEAST_LIFT = 10
#: A term may be in so many clean texts for each toxic one.
MOST_CLEAN = 0.15
#: Log-likelihood by which that must beat chance; exp(13) is about as many terms
#: as the labelled texts have.
LEAST_EVIDENCE = 13
EM_ROUNDS = 20

_WORD = re.compile(r"[^\W_]+")


class Model(NamedTuple):
    """Terms (``x*`` is a word beginning) and the classifier's weights."""

    terms: dict[str, int]
    weights: np.ndarray


def terms_of(word: str) -> list[str]:
    """The terms that a lower-case word could be a sign for."""
    return [word, *(f"{word[:k]}*" for k in BEGINNINGS if len(word) >= k)]


def mine_terms(sample: DataFrame) -> list[str]:
    """Terms that are much likelier in toxic texts of ``sample`` (text, toxic).

    A term counts once for each different word before it, not for each text:
    copies of one toxic text would else make signs of all its words.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                terms, before, toxic = [], [], []
                for text, label in zip(block.column(0).to_pylist(), block.column(1).to_pylist(), strict=True):
                    found = _WORD.findall((text or "").lower())
                    for last, word in set(zip(["", *found], found, strict=False)):
                        own = terms_of(word)
                        terms += own
                        before += [last] * len(own)
                        toxic += [label] * len(own)
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(before, pa.string()), pa.array(toxic, pa.int32())], ["term", "before", "toxic"])

    sizes = sample.groupBy().agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    if not sizes["toxic"] or not sizes["clean"]:
        return []
    chance = sizes["toxic"] / (sizes["toxic"] + sizes["clean"])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share / chance) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - chance))).otherwise(0)
    found = (sample.select("text", F.col("toxic").cast("int")).transform(map_batches, split, "term string, before string, toxic int")
             .groupBy("term", "toxic", F.xxhash64("before")).count().groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
             .where((F.col("toxic") * sizes["clean"] >= LEAST_LIFT * F.col("clean") * sizes["toxic"]) & (F.col("toxic") > 0)).where(evidence >= LEAST_EVIDENCE))
    return without_single_words({row["term"]: row["toxic"] for row in found.collect()})


def without_single_words(counts: dict[str, int]) -> list[str]:
    """Drop word beginnings that owe their count to one word, which is a term itself."""
    most: dict[str, int] = {}
    for term, count in counts.items():
        if not term.endswith("*"):
            for beginning in terms_of(term)[1:]:
                most[beginning] = max(most.get(beginning, 0), count)
    return [term for term, count in counts.items() if most.get(term, 0) < 0.8 * count]


def votes(texts: pa.Array, terms: dict[str, int]) -> np.ndarray:
    """True where a text (row) has a term (column)."""
    out = np.zeros((len(texts), len(terms)), bool)
    known: dict[str, list[int]] = {}
    for row, text in zip(out, texts.to_pylist(), strict=True):
        for word in set(_WORD.findall((text or "").lower())):
            if (signs := known.get(word)) is None:
                signs = known[word] = [terms[t] for t in terms_of(word) if t in terms]
            if signs:
                row[signs] = True
    return out


def correlations(fired: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How the voters (columns) correlate over texts with the given weights; 1 with themselves."""
    total = max(float(texts.sum()), 1e-9)
    mean = texts @ fired / total
    spread = (fired.T * texts) @ fired / total - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
    out = spread / np.outer(scale, scale)
    np.fill_diagonal(out, 1)
    return out


def posterior_labels(found: np.ndarray) -> np.ndarray:
    """The label model: each text's probability of being toxic, from the votes alone.

    Expectation-maximisation over the voters' accuracies and correlations.  Good
    voters fire together because the same texts are toxic; only what they do beyond
    that, among texts of one kind, makes them dependent.  A voter's weight is one
    over the sum of its squared correlations, its own included, so ten copies of a
    voter count as much as one.  The "clean" voter speaks where no other does, and
    counts in full.
    """
    fired = np.column_stack([found, ~found.any(1)]).astype(np.float64)
    side = np.append(np.ones(found.shape[1]), -1.0)
    accuracy, prior = np.full(len(side), 0.9), 0.5
    terms = fired[:, :-1]
    weight = np.append(1 / (correlations(terms, np.ones(len(found))) ** 2).sum(1), 1)
    posterior = np.zeros(len(found))
    for _ in range(EM_ROUNDS):
        posterior = logistic(np.log(prior / (1 - prior)) + fired @ (side * np.log(accuracy / (1 - accuracy)) * weight))
        right = np.where(side > 0, fired.T @ posterior, fired.T @ (1 - posterior))
        accuracy = ((right + 9.5) / (fired.sum(0) + 10)).clip(0.55, 0.999)
        prior = float(np.clip(posterior.mean(), 0.05, 0.5))
        within = posterior.mean() * correlations(terms, posterior) + (1 - posterior.mean()) * correlations(terms, 1 - posterior)
        weight[:-1] = 1 / (within**2).sum(1)
    return posterior


def _features(found: np.ndarray) -> np.ndarray:
    """What the classifier sees: each term, whether there is any, and how many."""
    count = found.sum(1)
    return np.column_stack([found, count > 0, np.minimum(count, 4) / 4, np.ones(len(found))]).astype(np.float32)


def fit(documents: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> Model | None:
    """Learn from about ``texts_per_label`` texts with each value of ``toxic`` in ``labels`` (doc_id, toxic)."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    share = F.create_map(*(F.lit(v) for toxic, n in counts.items() for v in (toxic, share_for(n, texts_per_label))))
    chosen = labels.where(drawn(F.col("doc_id"), share[F.col("toxic")]))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    terms = {term: k for k, term in enumerate(mine_terms(sample))}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = votes(block.column(0), terms)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found], pa.binary()), block.column(1).cast(pa.int32())], ["votes", "toxic"])

    rows = sample.transform(map_batches, vote, "votes binary, toxic int").toArrow()
    found = np.frombuffer(b"".join(rows["votes"].to_pylist()), bool).reshape(len(rows), len(terms))
    toxic = rows["toxic"].to_numpy() == 1
    precise = found[~toxic].sum(0) <= MOST_CLEAN * found[toxic].sum(0)
    found = found[:, precise]
    terms = {term: k for k, term in enumerate(t for t, good in zip(terms, precise, strict=True) if good)}
    target, x = posterior_labels(found).astype(np.float32), _features(found)
    rate = 4 / max(float((x * x).sum(1).max(initial=1)), 1)
    weights = descend(lambda w: x.T @ (logistic(x @ w) - target) / max(len(x), 1) + 1e-5 * w, np.zeros(x.shape[1], np.float32), rate, 2_000)
    return Model(terms, weights)


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, held_out, score and predicted for ``documents`` (doc_id, text, held_out)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in blocks(batch, 4_096):
                scores = np.zeros(len(block)) if model is None else logistic(_features(votes(block.column(1), model.terms)) @ model.weights).astype(np.float64)
                yield pa.RecordBatch.from_arrays([block.column(0), block.column(2), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text", "held_out").transform(map_batches, run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out_fifth())
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out_fifth())
    return score(documents, fit(documents, labels))
