"""Text quality by weak supervision: rules vote, a label model weighs the votes.

Each rule votes "good" (1), "bad" (-1) or abstains (0).  Expectation-maximisation
estimates how accurate every rule is, on good and on bad documents, from how
their votes agree over all documents; no labels are needed.  Documents that fail a base rule are settled
and have no say in this.  A document is kept if its posterior
probability of being good is high enough, so one odd trait does not reject it.

Everything runs as column expressions and aggregations.  The label model works
on the table of distinct vote patterns, which has at most 3 ^ (number of rules)
rows however many documents there are.

Rules for odd rows: null text has no words and fails the base rule for length.
Repeated rows are counted and returned each time.  Only ``doc_id`` and ``text``
are read.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

#: Words are separated by spaces and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
EM_ROUNDS = 25
LEAST_PROBABILITY = 0.5


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The rules, over the columns of ``text_statistics``."""
    words = F.greatest("n_words", F.lit(1))
    share = {c: F.col(c) / words for c in ("n_symbols", "n_repeat_words", "n_distinct", "n_short", "n_marks", "n_shouts", "n_stutters")}
    chars = F.col("word_chars") / words
    capitals = F.col("n_capitals") / F.greatest("word_chars", F.lit(1))
    enough = F.col("n_words") >= LEAST_WORDS
    return {
        "few_symbols": _vote(share["n_symbols"] < 0.02, share["n_symbols"] > 0.15),
        "lines_differ": _vote(F.lit(False), F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "little_repetition": _vote(share["n_repeat_words"] < 0.1, share["n_repeat_words"] > 0.3),
        "no_stutter": _vote(share["n_stutters"] < 0.1, share["n_stutters"] > 0.3),
        "rich_vocabulary": _vote(share["n_distinct"] > 0.4, enough & (share["n_distinct"] < 0.2) & (F.col("n_words") < 5_000)),
        "usual_word_length": _vote((chars > 3) & (chars < 8), (chars < 2) | (chars > 12)),
        "short_words": _vote(share["n_short"] > 0.2, enough & (share["n_short"] < 0.08)),
        "sentences": _vote((share["n_marks"] > 0.01) & (share["n_marks"] < 0.4), enough & (share["n_marks"] == 0)),
        "few_capitals": _vote(capitals < 0.15, capitals > 0.5),
        "no_shouting": _vote(F.lit(False), share["n_shouts"] > 0.1),
    }


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of every document; null text counts as empty.

    ``n_repeat_words`` counts the words in 8-word windows that the text has more
    than once.  Windows are compared by hash.  Only where two are equal are they
    sorted to find which.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select("doc_id", text.alias("text"), F.btrim(text, F.lit(SPACES)).alias("trimmed"))
    found = found.select("doc_id", "text", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", "[ \\t-\\r]+")).alias("words"),
                         F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"))
    found = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("\\p{Lu}")).alias("n_capitals"), F.regexp_count("text", F.lit("[.?!](?=\\s|$)")).alias("n_marks"), F.regexp_count("text", F.lit("!!")).alias("n_shouts"),
        F.size(F.filter("words", lambda w: (F.length(w) <= 3) & (F.upper(w) != F.lower(w)))).alias("n_short"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    base = [c for c in found.columns if c != "hashes"]
    at = F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW)
    stutters = F.size(F.filter("hashes", lambda word, i: (i > 0) & (word == F.get("hashes", i - 1))))
    found = found.select(*base, F.size(F.array_distinct("hashes")).alias("n_distinct"), stutters.alias("n_stutters"), F.when(
        F.col("n_words") > WINDOW, F.transform(at, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))))).alias("windows"))
    base += ["n_distinct", "n_stutters"]
    found = found.select(*base, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))).alias("ordered"))
    repeated = F.filter("ordered", lambda x, i: (x["window"] == F.get("ordered", i - 1)["window"]) | (x["window"] == F.get("ordered", i + 1)["window"]))
    found = found.select(*base, F.sort_array(F.transform(repeated, lambda x: x["at"])).alias("places"))
    covered = F.transform("places", lambda place, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - place, F.lit(WINDOW))))
    return found.select(*base, F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"))


class Accuracy(NamedTuple):
    """How often a rule that votes is right about good and about bad documents."""

    good: float = 0.98
    bad: float = 0.3


def posterior(accuracies: dict[str, Accuracy], prior: float) -> Column:
    """A document's probability of being good, given its votes."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, of in accuracies.items():
        odds += F.when(F.col(rule) == 1, math.log(of.good / (1 - of.bad))).when(F.col(rule) == -1, math.log((1 - of.good) / of.bad)).otherwise(0)
    return 1 / (1 + F.exp(-odds))


def learn_accuracies(patterns: DataFrame, names: list[str]) -> tuple[dict[str, Accuracy], float]:
    """Accuracies of all rules and the share of good documents, from vote patterns (rules, n)."""
    accuracies, prior = {r: Accuracy() for r in names}, 0.9
    for _ in range(EM_ROUNDS):
        good = posterior(accuracies, prior)
        weighed = patterns.select(*names, (F.col("n") * good).alias("good"), (F.col("n") * (1 - good)).alias("bad"))
        sums = weighed.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), *(
            F.sum(F.when(F.col(r) == vote, F.col(kind))).alias(f"{r}_{kind}_{vote}") for r in names for kind in ("good", "bad") for vote in (1, -1))).first()
        if sums["good"] is None:
            break

        def share(rule: str, kind: str, right: int, expected: float, low: float, high: float) -> float:
            hits, misses = (sums[f"{rule}_{kind}_{vote}"] or 0 for vote in (right, -right))
            return min(high, max(low, (hits + expected) / (hits + misses + 1)))

        before = accuracies
        accuracies = {r: Accuracy(share(r, "good", 1, 0.98, 0.5, 0.9999), share(r, "bad", -1, 0.3, 0.01, 0.99)) for r in names}
        prior = min(0.99, max(0.01, sums["good"] / (sums["good"] + sums["bad"])))
        if max(abs(x - y) for r in names for x, y in zip(accuracies[r], before[r], strict=True)) < 1e-3:
            break
    return accuracies, prior


def judge(documents: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Statistics, base verdict, probability of being good, and verdict of every document."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    votes = rules()
    found = stored(text_statistics(documents).select("*", *(vote.alias(rule) for rule, vote in votes.items())), "text-statistics")
    patterns = stored(found.where(~failed).groupBy(*votes).agg(F.count("*").alias("n")), "vote-patterns")
    probability = posterior(*learn_accuracies(patterns, list(votes)))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (probability >= least_probability)).alias("kept"), probability.alias("good_probability"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
