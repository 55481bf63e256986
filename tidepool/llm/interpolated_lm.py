"""A word-bigram language model with deleted interpolation, and its text scores.

A word's probability mixes three maximum-likelihood estimates: its share after
the previous word, its share in all training text, and a uniform share.  The
mixture weights depend on how frequent the previous word is.  They are learned by
expectation-maximisation on held-out counts: every training token is predicted
from the counts without that token.  After a word that training does not have,
only the last two estimates are mixed.

Counting: texts are dealt into groups.  A group adds up its own words and word
pairs and asks for the total of each once, so a frequent word or pair costs no
more than a rare one.  Ranges of words and pairs add up what all groups have, and
answer with the totals in the order of the questions.  A group addresses ``FAN_OUT``
ranges at most.  With more text than that many tasks can add up, tasks in between
merge the questions of some groups and pass them on to finer ranges, so the number
of messages grows in step with the text.  Words and pairs are 63-bit hashes.

Rules for odd rows: null text is empty and has only its end token.  A document
with a null id is held out.  Repeated rows are counted and returned each time.
An empty table gives an empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import map_batches, stored
from tidepool.llm.words import hash_of, windows, words

#: Bytes of text that a task counts together.
GROUP_BYTES = 6_000_000
#: Most ranges of keys that a task sends messages to.
FAN_OUT = 256
EM_ROUNDS = 50
SMOOTHING = 0.1

_PAIR = np.uint64(1)
_END = hash_of("\x00end of text\x00".replace(" ", "-"))[0]


class Model(NamedTuple):
    """What scoring needs besides the counts of each token."""

    tokens: int
    distinct: int
    weights: np.ndarray


def token_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key of every token's word, one of its pair with the word before, and where texts begin.

    Each text ends with an end token; the first word's pair is with that of an end.
    """
    found = words(column)
    bounds = found.bounds + np.arange(len(column) + 1)
    tokens = np.full(bounds[-1] + 1, _END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[bounds] = False
    tokens[inside] = found.hashes
    return tokens[1:] & ~_PAIR, windows(tokens, 2) | _PAIR, bounds


def _distinct(of_words: np.ndarray, of_pairs: np.ndarray) -> np.ndarray:
    return np.sort(np.concatenate([np.unique(of_words), np.unique(of_pairs)]))


def _messages(unit: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """Ascending keys and their counts, one row for each of ``ranges`` equal ranges of keys that has some."""
    place = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(place, prepend=place[:1] + np.uint64(1)))
    ends = np.r_[starts[1:], len(keys)]
    return pa.table({
        "unit": pa.array(np.full(len(starts), unit, np.int64)), "range": pa.array(place[starts].astype(np.int64)),
        "keys": pa.array([_packed(keys[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary()),
        "counts": pa.array([_packed(counts[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary()),
    })


def _ask(texts: pa.Table, ranges: int) -> pa.Table:
    """A group's distinct keys, and how often its training texts have them."""
    of_words, of_pairs, bounds = token_keys(texts["text"])
    keys = _distinct(of_words, of_pairs)
    trained = np.repeat(~texts["held_out"].to_numpy(), np.diff(bounds))
    counts = np.zeros(len(keys), np.int64)
    for some in (of_words, of_pairs):
        own, n = np.unique(some[trained], return_counts=True)
        counts[np.searchsorted(keys, own)] = n
    return _messages(texts["group"][0].as_py(), keys, counts, ranges)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on; ascending or small numbers compress well like this."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(part, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel() for part in column.to_pylist()]


def _add_up(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct keys, their summed counts, the place of each asked key among them, and where messages end."""
    parts = _unpacked(asked["keys"], np.uint64)
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    sums = np.bincount(place, np.concatenate(_unpacked(asked["counts"], np.int64))).astype(np.int64)
    return keys, sums, place, np.cumsum([len(part) for part in parts])[:-1].tolist()


def _reply(asked: pa.Table, totals: np.ndarray, cuts: list[int]) -> pa.Table:
    return pa.table({"unit": asked["unit"], "range": asked["range"], "totals": pa.array([_packed(part) for part in np.split(totals, cuts)], pa.binary())})


def _answer(asked: pa.Table) -> pa.Table:
    """The total count of every key that is asked of one range."""
    _, sums, place, cuts = _add_up(asked)
    return _reply(asked, sums[place], cuts)


def _pass_on(asked: pa.Table, ranges: int) -> pa.Table:
    """The questions of several tasks as one, to finer ranges."""
    keys, sums, _, _ = _add_up(asked)
    return _messages(asked["merged"][0].as_py(), keys, sums, ranges)


def _pass_back(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """The answers to a merged question, for each task that asked."""
    _, _, place, cuts = _add_up(asked)
    return _reply(asked, _totals(answers)[place], cuts)


def _totals(answers: pa.Table) -> np.ndarray:
    """The totals of one task's keys, in ascending order of keys."""
    return np.concatenate(_unpacked(answers.sort_by("range")["totals"], np.int64))


def total_counts(asked: DataFrame, ranges: int, wanted: int) -> DataFrame:
    """Answer messages that are addressed to ``ranges`` ranges, adding up in ``wanted`` ranges."""
    reply = "unit long, range long, totals binary"
    if ranges >= wanted:
        return asked.groupBy("range").applyInArrow(lambda table: _answer(table), reply)
    finer, merges = min(ranges * FAN_OUT, wanted), -(-wanted // ranges)
    merged = F.col("range") * merges + F.pmod(F.xxhash64("unit"), F.lit(merges))
    asked = stored(asked.withColumn("merged", merged), "count-messages")
    passed_on = asked.groupBy("merged").applyInArrow(lambda table: _pass_on(table, finer), "unit long, range long, keys binary, counts binary")
    answers = total_counts(passed_on, finer, wanted)
    return asked.groupBy("merged").cogroup(answers.groupBy("unit")).applyInArrow(lambda table, found: _pass_back(table, found), reply)


def _note(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Each text of a group with the training counts of its tokens."""
    of_words, of_pairs, bounds = token_keys(texts["text"])
    keys, totals = _distinct(of_words, of_pairs), _totals(answers)
    offsets = pa.array(bounds.astype(np.int32))
    return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"]} | {
        name: pa.ListArray.from_arrays(offsets, pa.array(totals[np.searchsorted(keys, some)])) for name, some in (("word_counts", of_words), ("pair_counts", of_pairs))})


def count_tokens(documents: DataFrame) -> DataFrame:
    """For each token of ``documents`` (doc_id, text, held_out), how often training has its word and its pair.

    Returns doc_id, held_out, word_counts and pair_counts.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    dealt = documents.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"))
    ranges = min(groups, FAN_OUT)
    asked = dealt.groupBy("group").applyInArrow(lambda texts: _ask(texts, ranges), "unit long, range long, keys binary, counts binary")
    answers = total_counts(asked, ranges, groups)
    kind = dict(documents.dtypes)["doc_id"]
    return dealt.groupBy("group").cogroup(answers.groupBy("unit")).applyInArrow(
        lambda texts, found: _note(texts, found), f"doc_id {kind}, held_out boolean, word_counts array<long>, pair_counts array<long>")


def _counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of every token's previous word, pair and word, and each text's number of tokens."""
    word, pair = (batch.column(name).flatten().to_numpy() for name in ("word_counts", "pair_counts"))
    return np.concatenate([word[-1:], word[:-1]]), pair, word, pc.list_value_length(batch.column("word_counts")).to_numpy()


def _code(counts: np.ndarray) -> np.ndarray:
    """Counts to three binary digits, as numbers below 512; up to 7 they are exact."""
    shift = np.maximum(np.frexp(counts)[1] - 3, 0)
    return shift * 8 + (counts >> shift)


def _decode(codes: np.ndarray) -> np.ndarray:
    """The middle of the counts that have each code."""
    shift = codes >> 3
    return ((codes & 7) * 2.0**shift) + (2.0**shift - 1) / 2


def size_class(contexts: np.ndarray) -> np.ndarray:
    """Contexts by frequency: 0 for unseen ones, then one class for each power of two."""
    return np.frexp(contexts)[1]


def mixture_weights(context: np.ndarray, pair: np.ndarray, word: np.ndarray, n: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """Weights (bigram, unigram, uniform) for each size class of contexts.

    Row ``i`` stands for ``n[i]`` training tokens, with the counts of their context,
    pair and word in the rest of the training text.
    """
    group = size_class(context)
    estimates = np.stack([pair / np.maximum(context, 1), word / max(tokens - 1, 1), np.full(len(n), 1 / (distinct + 1))], 1)
    # One token more for each estimate keeps small classes from ruling out new words.
    extra = np.ones((64, 3))
    extra[0, 0] = 0
    weights = extra / extra.sum(1, keepdims=True)
    for _ in range(EM_ROUNDS):
        shares = weights[group] * estimates
        shares *= (n / shares.sum(1))[:, None]
        sums = extra + np.stack([np.bincount(group, shares[:, k], len(extra)) for k in range(3)], 1)
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def train(counted: DataFrame) -> Model:
    """Learn the mixture weights from all training tokens of ``count_tokens``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, distinct = np.zeros(0), np.zeros(0)
        keys = np.zeros(0, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            context, pair, word, _ = _counts(batch)
            found = _code(context - 1) << 18 | _code(pair - 1) << 9 | _code(word - 1)
            keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n, np.ones(len(found))]))
            # Every word's tokens add up to 1, so this counts distinct words.
            distinct = np.bincount(place, np.concatenate([distinct, 1 / word]))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.float64()), pa.array(distinct, pa.float64())], ["key", "n", "distinct"])

    sums = (counted.where("not held_out").select("word_counts", "pair_counts").transform(map_batches, add_up, "key long, n double, distinct double")
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).toPandas())
    key, n = sums["key"].to_numpy(np.int64), sums["n"].to_numpy(np.float64)
    tokens, distinct = round(n.sum()), round(sums["distinct"].sum())
    return Model(tokens, distinct, mixture_weights(_decode(key >> 18), _decode(key >> 9 & 511), _decode(key & 511), n, tokens, distinct))


def score(counted: DataFrame, model: Model) -> DataFrame:
    """Score the texts of ``count_tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            context, pair, word, lengths = _counts(batch)
            weights = model.weights[size_class(context)]
            mixed = weights[:, 0] * pair / np.maximum(context, 1) + weights[:, 1] * word / max(model.tokens, 1) + weights[:, 2] / (model.distinct + 1)
            base = (word + SMOOTHING) / (model.tokens + SMOOTHING * (model.distinct + 1))
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(lengths, pa.int64()), pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                pa.array(np.full(len(batch), model.tokens)), pa.array(np.add.reduceat(np.log10(base), starts)), pa.array(np.add.reduceat(np.log10(np.maximum(mixed, 1e-300)), starts)),
            ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = dict(counted.dtypes)["doc_id"]
    return counted.transform(map_batches, run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_corpus(documents: DataFrame, held_out: F.Column) -> DataFrame:
    """Train on the documents where ``held_out`` is false and score all of them.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training has),
    train_tokens, base_score (smoothed unigrams) and score (this model), both as
    log10 of the whole text's probability.
    """
    counted = stored(count_tokens(documents.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))), "token-counts")
    return score(counted, train(counted))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model of nine tenths of them (by id checksum)."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_corpus(documents, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0)
