"""Benchmark items inside documents: MinHash containment search, then an exact check.

Texts are compared by their five-word shingles, in lower case and without
punctuation.  An item's signature is its ``SIGNATURE`` smallest shingle hashes, a
uniform sample of its shingles.  A document that contains most of an item has
most of that sample, however long the document is.  Documents are partitioned by
size: the longer they are, the more of a signature they must have before they
are a candidate, because long texts share single shingles with many items by
chance.  For candidates, all of the item's shingles are then looked up in the
document; ``containment`` is the exact share found.

Everything runs as column expressions and joins.  Spark broadcasts the item
tables while they are small enough for it, and shuffles by shingle beyond that.

An item of fewer words than a shingle is one shingle of all its words, and is found
where these stand one after another.

Rules for odd rows: null text is empty text.  Items without words match nothing.
Repeated items are one item.  Repeated documents are reported once.  Rows with a null
id are not reported, but the filter drops those that contain an item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

SHINGLE = 5
SIGNATURE = 16
CONTAINMENT = 0.8
#: Documents of up to so many shingles need so many matches with a signature.
MATCHES_BY_SIZE = {1_000: 2, 16_000: 3}
MOST_MATCHES = 4


def plain_words(text: str = "text") -> Column:
    """The words of a text in lower case, without punctuation; one empty word if it has none."""
    return F.split(F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+", " ")), " ")


def with_shingles(frame: DataFrame, *keys: str, size: int = SHINGLE) -> DataFrame:
    """The keys, and the hashes of all shingles of ``size`` words of ``text`` in order."""
    words = plain_words()

    def windows(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashes) - size)
        return F.when(F.size(hashes) >= size, F.transform(at, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size)))))

    # The array of one array gives the hashes a name inside the expression, so they are computed once for each text.
    return frame.select(*keys, F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), windows)[0].alias("shingles"))


def _needed(size: Column) -> Column:
    """Matches with a signature that a document of ``size`` shingles must have."""
    needed = F.lit(MOST_MATCHES)
    for most, matches in sorted(MATCHES_BY_SIZE.items(), reverse=True):
        needed = F.when(size <= most, matches).otherwise(needed)
    return needed


def find_short_items(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """Items of fewer words than a shingle in documents, as ``find_items`` gives them; None if there are no such items."""
    short = items.where("item_id is not null").select("item_id", "text", F.size(plain_words()).alias("words")).where(F.col("words") < SHINGLE).where(plain_words()[0] != "")
    found = []
    for row in short.select("words").distinct().collect():
        own = with_shingles(short.where(F.col("words") == row["words"]), "item_id", size=row["words"]).select("item_id", F.explode("shingles").alias("shingle"))
        found.append(with_shingles(documents, "doc_id", size=row["words"]).select("doc_id", F.explode_outer("shingles").alias("shingle")).join(own, "shingle").select("doc_id", "item_id").distinct())
    if not found:
        return None
    one = F.lit(1).cast("long")
    return reduce(DataFrame.union, found).select("doc_id", "item_id", one.alias("item_shingles"), one.alias("shared_shingles"), F.lit(1.0).alias("containment"))


def find_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Items (item_id, text) that documents (doc_id, text) contain.

    Returns (doc_id, item_id, item_shingles, shared_shingles, containment).
    """
    documents = documents.where("doc_id is not null")
    found, short = _find_long_items(documents, items, containment), find_short_items(documents, items)
    return found if short is None else found.union(short)


def _find_long_items(documents: DataFrame, items: DataFrame, containment: float) -> DataFrame:
    items = stored(with_shingles(items.where("item_id is not null"), "item_id")
                   .select("item_id", F.explode_outer("shingles").alias("shingle")).where("shingle is not null").distinct()
                   .groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("shingles")), "items")
    signatures = stored(items.select("item_id", F.size("shingles").alias("item_shingles"), F.explode(F.slice("shingles", 1, SIGNATURE)).alias("shingle")), "signatures")
    parts = stored(items.select("item_id", F.size("shingles").cast("long").alias("item_shingles"), F.explode("shingles").alias("shingle")), "item-shingles")

    hits = with_shingles(documents, "doc_id").select("doc_id", F.size("shingles").alias("size"), F.explode_outer("shingles").alias("shingle")).join(signatures, "shingle")
    candidates = stored(hits.groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("matches"), F.max("size").alias("size"), F.first("item_shingles").alias("item_shingles"))
                        .where((F.col("size") >= containment * F.col("item_shingles")) & (F.col("matches") >= F.least(_needed(F.col("size")), F.ceil(containment * F.col("item_shingles")))))
                        .select("doc_id", "item_id"), "candidates")

    chosen = documents.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = with_shingles(chosen, "doc_id").select("doc_id", F.explode_outer("shingles").alias("shingle")).join(parts, "shingle")
    return (shared.groupBy("doc_id", "item_id").agg(F.first("item_shingles").alias("item_shingles"), F.count_distinct("shingle").alias("shared_shingles"))
            .where(F.col("shared_shingles") >= containment * F.col("item_shingles"))
            .join(candidates, ["doc_id", "item_id"], "left_semi")
            .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")))


def without_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``documents`` less those that contain an item, with all their columns."""
    found = stored(find_items(documents, items, containment).select(F.col("doc_id").alias("contaminated_id")).distinct(), "contaminated")
    kept = documents.join(found, documents["doc_id"] == found["contaminated_id"], "left_anti")
    nameless = documents.where("doc_id is null")
    if nameless.isEmpty():
        return kept
    # Rows without an id are told apart by their text.
    by_text = find_items(nameless.select(F.sha2("text", 256).alias("doc_id"), "text"), items, containment)
    found = stored(by_text.select(F.col("doc_id").alias("contaminated_text")).distinct(), "contaminated-texts")
    return kept.join(found, kept["doc_id"].isNull() & (F.sha2(kept["text"], 256) == found["contaminated_text"]), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
