"""Generated inputs: sequences, random ids, a product catalog and a sampled product stream.

Random values come from hashes of ``(seed, row index, field)``, so a seed
gives the same rows under any partitioning or re-execution (a task retried
after an executor loss regenerates identical rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.running import with_position

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Reference catalog settings: 100,000 products, ids 0..99, seed 1, and an
# information text of a fixed prefix followed by 64 random letters.
CATALOG_SIZE = 100_000
PRODUCT_IDS = 100
CATALOG_SEED = 1
INFO_PREFIX = "More info: "
INFO_LETTERS = 64
_UNIT = float(1 << 53)
NAME_CHUNK = 1 << 16


def _bits(seed: int, idx: Column, field: str) -> Column:
    """A non-negative 53-bit pseudo-random integer of (seed, idx, field)."""
    return F.pmod(F.xxhash64(F.lit(seed), idx, F.lit(field)), F.lit(1 << 53))


def uniform_int(seed: int, idx: Column, field: str, bound: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), idx, F.lit(field)), F.lit(bound)).cast("int")


def uniform_double(seed: int, idx: Column, field: str, scale: float = 1.0) -> Column:
    """Uniform in [0, scale)."""
    return (_bits(seed, idx, field).cast("double") / F.lit(_UNIT)) * F.lit(scale)


def sequence_source(spark: SparkSession, n: int) -> DataFrame:
    """``value`` = 0, 1, ..., n - 1."""
    return spark.range(n).withColumnRenamed("id", "value")


def random_ids(seq: DataFrame, bounds: tuple[int, int, int] = (10, 100, 1000), seed: int = 0,
               seq_col: str = "value") -> DataFrame:
    """Three uniform integers below ``bounds`` per sequence number, as compact JSON text."""
    idx = F.col(seq_col)
    ids = [uniform_int(seed, idx, f"id{i + 1}", b).alias(f"id{i + 1}") for i, b in enumerate(bounds)]
    return seq.select(idx.alias("seq"), F.to_json(F.struct(*ids)).alias("value"))


def product_catalog(spark: SparkSession, names: DataFrame, n: int = CATALOG_SIZE,
                    ids: int = PRODUCT_IDS, seed: int = CATALOG_SEED) -> DataFrame:
    """``n`` products: productId uniform below ``ids``, price uniform in [0, 1000),
    product_name drawn uniformly from the rows of ``names``, and an information
    text of random letters.  Adds ``catalog_index`` (0..n-1).

    Names are numbered in ``name_id`` order by a chunked prefix count (no
    single-task window).
    """
    numbered = with_position(names.withColumn("_all", F.lit(0)), ["_all"], [F.col("name_id")],
                             F.floor(F.col("name_id") / F.lit(NAME_CHUNK)), "_name_idx")
    numbered = numbered.select("_name_idx", "product_name")
    n_names = names.count()
    idx = F.col("id")
    letters = F.transform(
        F.sequence(F.lit(0), F.lit(INFO_LETTERS - 1)),
        lambda j: F.substring(F.lit(LETTERS),
                              (F.pmod(F.xxhash64(F.lit(seed), idx, F.lit("info"), j),
                                      F.lit(len(LETTERS))) + 1).cast("int"), 1))
    base = spark.range(n).select(
        idx.alias("catalog_index"),
        uniform_int(seed, idx, "productId", ids).alias("productId"),
        uniform_double(seed, idx, "price", 1000.0).alias("price"),
        (uniform_int(seed, idx, "name", n_names) + 1).alias("_name_idx"),
        F.concat(F.lit(INFO_PREFIX), F.array_join(letters, "")).alias("productInformation"))
    return (base.join(numbered, "_name_idx", "left")
            .select("catalog_index", "productId", "price", "product_name", "productInformation"))


def sample_stream(seq: DataFrame, catalog: DataFrame, catalog_size: int, seed: int = CATALOG_SEED,
                  seq_col: str = "value") -> DataFrame:
    """One catalog product per sequence number, drawn uniformly with replacement."""
    draws = seq.select(F.col(seq_col).alias("seq"),
                       F.pmod(F.xxhash64(F.lit(seed), F.col(seq_col), F.lit("draw")),
                              F.lit(catalog_size)).alias("catalog_index"))
    return draws.join(catalog, "catalog_index", "inner").drop("catalog_index")
