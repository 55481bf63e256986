"""How far the vocabularies of text sources lie apart, within each language.

Each (language, source) group has a smoothed share of every term that the language
keeps; the divergence of a group from another source is the sum over all kept
terms of (p - q)^2 / q, in whole parts per billion.  Each group also gets the terms
that set it apart most from its language as a whole.

The sums come from a sparse matrix product by rows.  Terms are dealt into blocks,
and a block holds its terms' index: which sources have the term, and how often.  A
group runs through its own terms, looks each up in the index, and adds what it
finds to one running sum for each other source.  No pair of entries is ever written
out.  Terms that one of the two sources lacks, or both, still have a share by the
smoothing; they are added from counts of equal shares, not term by term.

All arithmetic is in whole numbers and exact.  Rules for odd rows: null text,
language and source are empty.  Repeated rows are documents of their own.  A group
without terms has its place in every comparison; a language that keeps no term
gives divergences of 0.  An empty table gives an empty result.  Other columns are
not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.storage import map_batches, stored

#: Shares are whole parts of this.
UNIT = 1_000_000_000
#: Distinct terms that a task collects before it hands them on.
COLLECTED = 500_000
#: Index entries in a block of terms, on average.
BLOCK_ENTRIES = 500_000
#: Entry pairs that a group's lookup holds in memory together.
PAIRS_TOGETHER = 1_000_000

#: Terms are runs of ASCII letters, in lower case, and of all other characters above ASCII.
_TERM_BYTES = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(256))


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, as far as a task sees them."""
    times: defaultdict[tuple, Counter[bytes]] = defaultdict(Counter)
    documents: defaultdict[tuple, Counter[bytes]] = defaultdict(Counter)

    def collected() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in documents.items():
            size = len(terms)
            counts = times[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, size), "source": pa.repeat(source, size), "term": pa.array(terms, pa.binary()).cast(pa.string()),
                "times": pa.array([counts[term] for term in terms], pa.int64()), "documents": pa.array(terms.values(), pa.int64())})
        times.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch.column("lang"), batch.column("source"), batch.column("text").cast(pa.binary()), strict=True):
            group = lang.as_py(), source.as_py()
            terms = text.as_py().translate(_TERM_BYTES).split()
            held -= len(documents[group])
            times[group].update(terms)
            documents[group].update(set(terms))
            held += len(documents[group])
            if held >= COLLECTED:
                yield from collected()
                held = 0
    yield from collected()


def term_index(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """Each language's terms in ``least_documents`` documents or more: (lang, term, times, entries).

    ``entries`` lists the sources that have the term, and how often.
    """
    texts = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    found = map_batches(texts, _collect, "lang string, source string, term string, times long, documents long")
    by_source = found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "times")).alias("entries"))
            .where(F.col("documents") >= least_documents).drop("documents"))


def group_sizes(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Each group's occurrences of kept terms, and its language's: (lang, source, size, lang_size, terms)."""
    groups = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    by_source = index.select("lang", F.explode("entries").alias("entry")).groupBy("lang", "entry.source").agg(F.sum("entry.times").alias("size"))
    by_lang = index.groupBy("lang").agg(F.sum("times").alias("lang_size"), F.count("*").alias("terms"))
    return groups.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0)


def share(times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (times + 1) / total), exact for up to 9e13 occurrences."""
    whole, rest = np.divmod((times + 1) * 100_000, total)
    return 1 + whole * 10_000 + rest * 10_000 // total


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q) for shares of at most UNIT + 1."""
    return (p - q) ** 2 // q


def _equal_shares(groups: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, share), in order of groups, and how often each occurs."""
    order = np.lexsort((shares, groups))
    groups, shares = groups[order], shares[order]
    first = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (shares[1:] != shares[:-1])][: len(groups)])
    return groups[first], shares[first], np.diff(np.r_[first, len(groups)])


def block_divergences(bounds: np.ndarray, sources: np.ndarray, shares: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Divergence of every source (row) from every other (column) over a block of terms.

    Term ``t`` has the entries ``bounds[t]:bounds[t + 1]`` of ``sources`` and
    ``shares``; ``absent`` holds each source's share of a term that it lacks.
    """
    lengths = np.diff(bounds)
    term_of = np.repeat(np.arange(len(lengths)), lengths)
    own = np.argsort(sources, kind="stable")
    own_bounds = np.searchsorted(sources[own], np.arange(len(absent) + 1))
    known = np.diff(own_bounds)
    peers, peer_shares, peer_times = _equal_shares(sources, shares)
    peer_bounds = np.searchsorted(peers, np.arange(len(absent) + 1))
    out = np.zeros((len(absent), len(absent)), np.int64)
    for row, p0 in enumerate(absent):
        total = out[row]
        # Every term as if at most one of the two sources had it.
        total += (len(lengths) - known[row] - known) * divergence(p0, absent)
        for at in range(peer_bounds[row], peer_bounds[row + 1]):
            total += peer_times[at] * divergence(peer_shares[at], absent)
        np.add.at(total, peers, peer_times * divergence(p0, peer_shares))
        # The terms that both have, found through the index, replace what was assumed of them.
        mine = own[own_bounds[row] : own_bounds[row + 1]]
        upto = np.cumsum(lengths[term_of[mine]])
        start = 0
        while start < len(mine):
            before = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + PAIRS_TOGETHER, "right")))
            some = mine[start:end]
            each = lengths[term_of[some]]
            entry = np.arange(each.sum()) + np.repeat(bounds[term_of[some]] - (np.cumsum(each) - each), each)
            p, q, peer = np.repeat(shares[some], each), shares[entry], sources[entry]
            np.add.at(total, peer, divergence(p, q) - divergence(p, absent[peer]) - divergence(p0, q) + divergence(p0, absent[peer]))
            start = end
    return out


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """All divergences in one block of one language's terms."""
    names = groups.column("source").combine_chunks()
    total = groups.column("size").to_numpy() + groups.column("terms").to_numpy()
    entries = terms.column("entries").combine_chunks()
    flat = entries.flatten()
    sources = pa.compute.index_in(flat.field("source"), names).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.r_[0, np.cumsum(pa.compute.list_value_length(entries).to_numpy(zero_copy_only=False))].astype(np.int64)
    total = np.maximum(total, 1)
    shares = share(flat.field("times").to_numpy(), total[sources])
    sums = block_divergences(bounds, sources, shares, share(np.zeros_like(total), total))
    row, column = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = groups.column("lang").combine_chunks().take(pa.array(row))
    return pa.table({"lang": lang, "source": names.take(pa.array(row)), "item": names.take(pa.array(column)), "value": sums[row, column]})


def source_divergences(index: DataFrame, sizes: DataFrame) -> DataFrame:
    """Divergence of each group from every other source of its language: (lang, source, item, value)."""
    entries = index.agg(F.sum(F.size("entries"))).first()[0] or 0
    blocks = 1 + entries // BLOCK_ENTRIES
    dealt = index.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "entries")
    peers = sizes.select("lang", "source", "size", "terms", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    parts = dealt.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInArrow(_compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(times: Column, total: Column) -> Column:
    return F.lit(1) + F.call_function("div", (times + 1).cast("decimal(20,0)") * F.lit(UNIT), total.cast("decimal(20,0)"))


def outstanding_terms(index: DataFrame, sizes: DataFrame) -> DataFrame:
    """Terms that a group has more often than its language: (lang, source, item, value)."""
    entries = index.select("lang", "term", F.col("times").alias("lang_times"), F.explode("entries").alias("entry"))
    own = entries.select("lang", "term", "lang_times", "entry.source", "entry.times").join(sizes, ["lang", "source"])
    shares = own.select("lang", "source", F.col("term").alias("item"), _share(F.col("times"), F.col("size") + F.col("terms")).alias("p"),
                        _share(F.col("lang_times"), F.col("lang_size") + F.col("terms")).alias("q"))
    return shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def source_audit(documents: DataFrame, most_terms: int = 200) -> DataFrame:
    """Ranked divergences (part pair) and outstanding terms (part term) of every group."""
    index = stored(term_index(documents), "term-index")
    sizes = stored(group_sizes(documents, index), "group-sizes")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = source_divergences(index, sizes).withColumns({"part": F.lit("pair"), "rank": rank})
    terms = outstanding_terms(index, sizes).withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= most_terms)
    return pairs.select(columns).union(terms.select(columns))


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents in ``data_dir``."""
    return source_audit(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "source", "text"))
