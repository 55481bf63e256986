"""Near-duplicate documents: an exact Jaccard join on sets of word shingles.

Two documents are linked when their shingle sets have at least ``percent`` per
cent of their union in common.  The join finds candidates with adaptive
multi-match prefixes: shingles have one global order, rare ones first.  If two
sets are similar enough, their prefixes of ``size - overlap + m`` shingles have
``m`` or more in common, for every ``m``.  Each document picks its own ``m`` by
the estimated cost of its candidates: a slightly longer prefix costs a few more
index rows but asks for more shared shingles before two sets are compared.

Copies cost no pairs.  Documents with equal sets are one node.  Nodes that
share prefix shingles are first compared with a few hubs of their groups only:
the nodes with the fewest shingles of their own, which are the likeliest to be
similar to all the rest.  Only pairs that are still in different components
after that are listed and compared.  Links inside a component that is already
known to be connected cannot change it.

All links lie inside components.  Where they are asked for, each component's sets
are compared with each other, block by block.

Rules for odd rows: null text and text without words have an empty set, which
links with nothing; such a document is its own component.  A text of fewer words
than a shingle is one shingle of all its words.  Documents with a null id take
part in links but never name a component; alone, their component is null.
Repeated rows are returned each time.  Only ``doc_id`` and ``text`` are read, so
other columns can have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.storage import map_batches, stored
from tidepool.llm.words import mix, windows, words

#: So many of the most frequent shingles are put last in the global order.  Any
#: order gives the same links; a good one gives few candidates.
COMMON_SHINGLES = 1 << 16
#: A task counts so many shingles together, and reports those that so many documents have.
SHINGLES_PER_COUNT = 1_000_000
COMMON_TOGETHER = 2
MAX_MATCHES = 16
#: Comparing two sets costs about as much as so many index rows.
COMPARE_COST = 250
#: A rare prefix shingle has so many other documents by chance.
RARE_PARTNERS = 0.05
#: The chance that a document that shares a prefix shingle by chance shares another.
SHARES_ANOTHER = 0.25
#: Each hub of a shingle is the first of its nodes by keys that are mixed with one of these numbers.
HUB_ORDERS = (0, 0x5DEECE66D1234567)
#: A task remembers so many sets, to give the prefix of copies once.
SETS_REMEMBERED = 1 << 16
#: Shared shingles that a pair of nodes from different components must have to be compared.
MATCHES_ACROSS = 2
#: Sets of one block, and shingles that are compared at a time.
SETS_TOGETHER = 256
SHINGLES_TOGETHER = 4096
#: Words of 64 bits in the filter that says which sets must be fetched.
FILTER_WORDS = 1 << 18
#: The filter of dropped ids has at most 2 to this power words of 64 bits.
DROP_FILTER_BITS = 20


class CommonShingles(NamedTuple):
    """Frequent shingles in ascending order, with their document counts."""

    shingles: np.ndarray
    counts: np.ndarray


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes."""
    found = words(column)
    all_windows = windows(found.hashes, size)
    sets = []
    for low, high in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        if high - low >= size:
            sets.append(np.unique(all_windows[low : high - size + 1]))
        else:
            sets.append(windows(found.hashes[low:high], max(1, high - low)))
    return sets


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each set's content; equal sets have equal keys."""
    mixed = [mix(s) for s in sets]
    sums = np.array([m.sum(dtype=np.uint64) for m in mixed], np.uint64)
    parities = np.array([np.bitwise_xor.reduce(m) for m in mixed], np.uint64)
    return mix(mix(sums) + parities + np.array([len(s) for s in sets], np.uint64))


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` has in common with any set linked to it."""
    return -(-percent * size // 100)


def prefix(shingles: np.ndarray, common: CommonShingles, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A set's prefix, as long as its candidates' cost suggests, and the shingles' counts.

    In the global order, rare shingles come first, by hash, then common ones by count.
    """
    counts = np.zeros(len(shingles), np.int64)
    if not len(shingles):
        return shingles, counts
    if len(common.shingles):
        at = np.minimum(np.searchsorted(common.shingles, shingles), len(common.shingles) - 1)
        counts = np.where(common.shingles[at] == shingles, common.counts[at], 0)
    overlap = least_overlap(len(shingles), percent)
    base = len(shingles) - overlap
    matches = np.arange(1, min(MAX_MATCHES, overlap) + 1)
    order = np.argsort(counts, kind="stable")[: base + matches[-1]]
    partners = np.cumsum(np.maximum(counts[order], RARE_PARTNERS))[base + matches - 1]
    cost = base + matches + COMPARE_COST * partners * SHARES_ANOTHER ** (matches - 1)
    best = int(matches[np.argmin(cost)])
    chosen = order[: base + best]
    return shingles[chosen], counts[chosen]


def common_shingles(documents: DataFrame, shingle_size: int) -> CommonShingles:
    """The shingles that most documents have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held += shingle_sets(batch.column(0), shingle_size)
            if sum(map(len, held)) >= SHINGLES_PER_COUNT:
                yield often(held)
                held = []
        if held:
            yield often(held)

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(held), return_counts=True)
        chosen = counts >= COMMON_TOGETHER
        return pa.RecordBatch.from_arrays([pa.array(shingles[chosen].view(np.int64)), pa.array(counts[chosen])], ["shingle", "n"])

    top = (documents.select("text").transform(map_batches, count, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas())
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return CommonShingles(shingles[order], top["n"].to_numpy(np.int64)[order])


def _lists(parts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists of the lengths of ``parts``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)), values)


def _index(documents: DataFrame, common: CommonShingles, shingle_size: int, percent: int) -> DataFrame:
    """Per document: set size, set key and prefix, in rare and common shingles.

    A task leaves out the prefix of a set that it has given before, so a large
    group of copies sends few rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            sets = shingle_sets(batch.column(1), shingle_size)
            keys = set_keys(sets).view(np.int64)
            prefixes = []
            for key, shingles in zip(keys.tolist(), sets, strict=True):
                prefixes.append(nothing if key in given else prefix(shingles, shared.value, percent))
                if len(given) >= SETS_REMEMBERED:
                    given.clear()
                given.add(key)
            rare = [p[counts == 0] for p, counts in prefixes]
            often = [p[counts > 0] for p, counts in prefixes]
            documents_with = np.concatenate([nothing[1], *(counts[counts > 0] for _, counts in prefixes)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys),
                pa.array([len(p) for p, _ in prefixes], pa.int64()),
                _lists(rare, pa.array(np.concatenate([nothing[0], *rare]).view(np.int64))),
                _lists(often, pa.StructArray.from_arrays([pa.array(np.concatenate([nothing[0], *often]).view(np.int64)), pa.array(documents_with)], ["shingle", "documents"])),
            ], ["doc_id", "n_shingles", "set_key", "length", "rare", "common"])

    return documents.select("doc_id", "text").transform(
        map_batches, index, "doc_id long, n_shingles long, set_key long, length long, rare array<long>, common array<struct<shingle: long, documents: long>>")


def _sets_of(documents: DataFrame, keys: DataFrame, shingle_size: int) -> DataFrame:
    """The shingle sets of the nodes in ``keys``, and those of a few others.

    The keys reach the tasks as a bit filter of fixed size.  With very many keys
    it lets more sets through than asked for; the joins that follow drop them.
    """
    bits = (keys.groupBy(F.shiftrightunsigned("set_key", 46).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(set_key & 63 as int)))").alias("bits")).toPandas())
    wanted = np.zeros(FILTER_WORDS, np.uint64)
    wanted[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0), shingle_size)
            found = set_keys(sets)
            _, first = np.unique(found, return_index=True)
            hit = (shared.value[found[first] >> np.uint64(46)] >> (found[first] & np.uint64(63))) & np.uint64(1)
            chosen = first[hit == 1]
            offsets = np.concatenate([[0], np.cumsum([len(sets[k]) for k in chosen])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *(sets[k] for k in chosen)])
            yield pa.RecordBatch.from_arrays([pa.array(found[chosen].view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))], ["set_key", "shingles"])

    return documents.select("text").transform(map_batches, fetch, "set_key long, shingles array<long>").groupBy("set_key").agg(F.first("shingles").alias("shingles"))


def _sets_for(documents: DataFrame, pairs: DataFrame, shingle_size: int, known: DataFrame | None = None) -> DataFrame:
    """The shingle sets of the nodes in ``pairs``, and those in ``known``, which are not fetched again."""
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    if known is None:
        return stored(_sets_of(documents, keys, shingle_size), "shingle-sets")
    keys = stored(keys.join(known.select("set_key"), "set_key", "left_anti"), "new-keys")
    new = _sets_of(documents, keys, shingle_size).join(keys, "set_key", "left_semi")
    return known.union(stored(new, "shingle-sets"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b"))


_NODE = ("set_key", "n", "length")


def _sizes_fit(percent: int) -> Column:
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _must_share(percent: int) -> Column:
    """How many prefix shingles two linked sets have in common at least.

    Linked sets of sizes n_a and n_b have an overlap of percent / (100 + percent)
    of n_a + n_b or more; what a prefix leaves out can hide some of it.
    """
    overlap = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-9)
    return overlap - F.greatest(F.col("n_a") - F.col("length_a"), F.col("n_b") - F.col("length_b"))


def _candidates(sharing: DataFrame, needed: Column) -> DataFrame:
    """Pairs (a, b) with ``needed`` rows or more; there is one for each prefix shingle that two nodes share."""
    pairs = sharing.select("set_key_a", "set_key_b", needed.alias("needed")).groupBy("set_key_a", "set_key_b").agg(F.count("*").alias("shared"), F.first("needed").alias("needed"))
    return stored(pairs.where("shared >= needed").select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")), "candidate-pairs")


def _placed_shingles(index: DataFrame, nodes: DataFrame) -> DataFrame:
    """The prefix shingles that several nodes may have, each with its place in its node's prefix.

    Rare shingles are counted in one shuffle.  Common ones, which could be in very
    many prefixes, need no count.  Shingles that no other node has come first in a
    prefix; ``alone`` is their number, and they get no rows.
    """
    holders = Window.partitionBy("shingle")
    rare = (index.select("set_key", F.explode("rare").alias("shingle"))
            .select("set_key", "shingle", F.lit(0).cast("long").alias("documents"), F.min("set_key").over(holders).alias("low"), F.max("set_key").over(holders).alias("high"))
            .where("low < high").drop("low", "high"))
    shared = rare.union(index.select("set_key", F.inline("common"))).repartition("set_key").distinct()
    node = Window.partitionBy("set_key")
    return (shared.select("set_key", "shingle", F.row_number().over(node.orderBy("documents", "shingle")).alias("place"), F.count("*").over(node).alias("found"))
            .join(nodes.select(*_NODE), "set_key")
            .select(*_NODE, "shingle", (F.col("length") - F.col("found")).alias("alone"), (F.col("length") - F.col("found") + F.col("place")).alias("at")))


def _near_hubs(placed: DataFrame, percent: int) -> DataFrame:
    """A row for each prefix shingle that a node shares with a hub of that shingle."""
    def mixed(key: str, order: int) -> Column:
        return F.col(key).bitwiseXOR(F.lit(order))

    hubs = placed.groupBy("shingle").agg(*(
        F.min(F.struct("alone", mixed("set_key", order).alias("key"), "n", "length")).alias(f"hub{k}") for k, order in enumerate(HUB_ORDERS)))
    found = F.array_distinct(F.array(*(
        F.struct(mixed(f"hub{k}.key", order).alias("set_key"), F.col(f"hub{k}.n").alias("n"), F.col(f"hub{k}.length").alias("length")) for k, order in enumerate(HUB_ORDERS))))
    return (placed.select("shingle", *(F.col(c).alias(f"{c}_a") for c in _NODE)).join(hubs, "shingle")
            .select(*(f"{c}_a" for c in _NODE), F.explode(found).alias("hub"))
            .select("*", *(F.col(f"hub.{c}").alias(f"{c}_b") for c in _NODE)).where((F.col("set_key_a") != F.col("set_key_b")) & _sizes_fit(percent)))


def _named_nodes(documents: DataFrame, shingle_size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The index of all documents, and each node's smallest id, component and component's smallest id."""
    index = stored(_index(documents, common_shingles(documents, shingle_size), shingle_size, percent), "shingle-index")
    nodes = stored(index.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.max("length").alias("length")), "nodes")
    placed = stored(_placed_shingles(index, nodes), "placed-shingles")

    pairs = _candidates(_near_hubs(placed, percent), _must_share(percent))
    sets = _sets_for(documents, pairs, shingle_size)
    links = stored(_linked(pairs, sets, percent), "hub-links")
    known = connected_components(links)

    # The prefixes of linked sets share so many shingles that it is enough to join the first few of each.
    grouped = placed.join(known.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    open_shingles = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    rest = stored(grouped.join(open_shingles, "shingle"), "open-shingles")
    a, b = (rest.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in (*_NODE, "at", "component"))) for side in "ab")
    must = _must_share(percent)
    matches = F.least(must, F.lit(MATCHES_ACROSS))
    early = (F.col("at_a") <= F.col("length_a") - must + matches) & (F.col("at_b") <= F.col("length_b") - must + matches)
    across = _candidates(a.join(b, (a.shingle == b.shingle) & (a.component_a < b.component_b) & _sizes_fit(percent) & early), matches)
    more = _linked(across, _sets_for(documents, across, shingle_size, sets), percent)
    components = stored(connected_components(links.union(more)), "components")

    named = nodes.select("set_key", "first_id").join(components.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return index, named.join(lowest, "component").select("set_key", "first_id", "component", "component_id")


def _with_components(index: DataFrame, names: DataFrame) -> DataFrame:
    return (index.select("doc_id", "n_shingles", "set_key").join(names.select("set_key", "component_id"), "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))))


def near_duplicates(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: set size and the smallest id that links lead to.

    Returns (doc_id, n_shingles, component_id), one row for each input row.
    """
    return _with_components(*_named_nodes(documents, shingle_size, percent)).select("doc_id", "n_shingles", "component_id")


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """The links between two blocks of sets, or inside one."""
    sets, block = table["shingles"].combine_chunks(), table["block"].to_numpy()
    sizes = np.diff(sets.offsets.to_numpy())
    row = np.repeat(np.arange(len(sets)), sizes)
    distinct, place = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    both = np.zeros((len(sets), len(sets)))
    for low in range(0, len(distinct), SHINGLES_TOGETHER):
        some = (place >= low) & (place < low + SHINGLES_TOGETHER)
        has = np.zeros((len(sets), min(SHINGLES_TOGETHER, len(distinct) - low)), np.float32)
        has[row[some], place[some] - low] = 1
        both += has @ has.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, False)
    if table["low"][0] != table["high"][0]:
        linked &= block[:, None] != block
    offsets = np.concatenate([[0], np.cumsum(linked.sum(1))]).astype(np.int32)
    others = table["first_id"].combine_chunks().take(pa.array(np.nonzero(linked)[1]))
    return pa.table({"set_key": table["set_key"], "first_id": table["first_id"], "linked": pa.ListArray.from_arrays(pa.array(offsets), others)})


def _links(documents: DataFrame, names: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Rows (set_key, first_id, linked); a node's rows together have the first ids of all nodes linked to it."""
    groups = names.groupBy("component").agg(F.count("*").alias("nodes")).where("nodes > 1")
    members = stored(names.join(groups, "component").select("set_key", "first_id", "component", F.ceil(F.col("nodes") / SETS_TOGETHER).alias("blocks")), "grouped-nodes")
    placed = (members.join(_sets_of(documents, members.select("set_key"), shingle_size), "set_key")
              .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return placed.select("set_key", "first_id", "shingles", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).groupBy(
        "component", "low", "high").applyInArrow(lambda table: _compare(table, percent), "set_key long, first_id long, linked array<long>")


def links(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """All links between different shingle sets, as (doc_id, linked_id) in both directions.

    Documents with equal sets are one node, named by their smallest id.
    """
    _, names = _named_nodes(documents, shingle_size, percent)
    return _links(documents, stored(names, "named-nodes"), shingle_size, percent).select(F.col("first_id").alias("doc_id"), F.explode("linked").alias("linked_id"))


def near_duplicates_with_links(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """``near_duplicates``, and n_links: how many other shingle sets each document's set is linked to."""
    index, names = _named_nodes(documents, shingle_size, percent)
    names = stored(names, "named-nodes")
    counts = _links(documents, names, shingle_size, percent).groupBy("set_key").agg(F.sum(F.size("linked")).alias("n_links"))
    return _with_components(index, names).join(counts, "set_key", "left").select("doc_id", "n_shingles", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _without_ids(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` less the rows whose id is a ``dropped_id``, without a shuffle of most texts.

    A bit filter of at most 2 ** DROP_FILTER_BITS words goes to all tasks.  Rows that it
    clears stay where they are; only the others are joined with the ids.  With very
    many ids the filter clears fewer rows, and more take the join.
    """
    hashed = F.xxhash64("dropped_id")
    bits = dropped.groupBy(F.shiftrightunsigned(hashed, 64 - DROP_FILTER_BITS).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(xxhash64(dropped_id) & 63 as int))")).alias("bits"))
    key = F.xxhash64(documents["doc_id"].cast("long"))
    maybe = ((F.shiftrightunsigned(key, 64 - DROP_FILTER_BITS) == bits["word"])
             & (F.getbit(bits["bits"], key.bitwiseAND(F.lit(63)).cast("int")) == 1))
    unsure = documents.join(F.broadcast(bits), maybe, "left_semi")
    return documents.join(F.broadcast(bits), maybe, "left_anti").union(unsure.join(dropped, unsure["doc_id"] == dropped["dropped_id"], "left_anti"))


def keep_one_of_each(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` less all near duplicates but the one with the smallest id of each group.

    All columns are kept.  Of repeated rows with the same id and text one stays.
    Rows with a null id all stay.
    """
    found = stored(near_duplicates(documents, shingle_size, percent), "near-duplicates")
    dropped = stored(found.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped-ids")
    kept = _without_ids(documents, dropped)
    repeated = stored(found.where("doc_id is not null").groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1").select("repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = kept["doc_id"] == repeated["repeated_id"]
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def three_word_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components and links of documents whose three-word shingles agree to 90 per cent or more."""
    return near_duplicates_with_links(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_size=3, percent=90)
