"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

Texts are cut only between tokens: a run of ASCII letters, or any other single
character.  The places between tokens form a compressed set of positions, kept in
containers of 65,536 positions each, as an array, a bitmap or runs, whichever is
smallest.  A cut is the k-th place: a search over the containers' running sizes
finds the container, and a search inside it finds the place.

The draws behind the cuts and the form come from a hash of the document's id, so
a job that is repeated gives the same texts.

Rules for odd rows: null text is empty; empty text and text that holds a marker
stays plain.  Rows with the same id and text give the same result, each its own
row.  A null id draws like an empty one.  An empty table gives an empty result.
Other columns pass through, but new columns replace those of the same name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.storage import bound_batches
from tidepool.llm.words import utf8_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

NEW_COLUMNS = {"n_tokens", "form", "prefix_chars", "middle_chars", "output", "cuts"}

CONTAINER = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class ArrayContainer:
    """Few positions: each as 16 bits."""

    def __init__(self, inside: np.ndarray):
        self.positions = np.flatnonzero(inside).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.positions[rank])


class BitmapContainer:
    """Many scattered positions: a bit for each, and the running count before each 64 bytes."""

    def __init__(self, inside: np.ndarray):
        self.bits = np.packbits(np.pad(inside, (0, -len(inside) % 512)))
        self.before = np.cumsum(np.bitwise_count(self.bits).reshape(-1, 64).sum(1, dtype=np.int64))

    def select(self, rank: int) -> int:
        block = int(np.searchsorted(self.before, rank, "right"))
        rank -= int(self.before[block - 1]) if block else 0
        return block * 512 + int(np.flatnonzero(np.unpackbits(self.bits[block * 64 : block * 64 + 64]))[rank])


class RunContainer:
    """Long runs of neighbouring positions: the start of each and the running count up to its end."""

    def __init__(self, inside: np.ndarray):
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.starts = edges[::2].astype(np.uint16)
        self.upto = np.cumsum(edges[1::2] - edges[::2])

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.upto, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.upto[run - 1]) if run else 0)


def container(inside: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the positions where ``inside`` is true."""
    runs = int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[0])
    array_bytes, run_bytes, bitmap_bytes = 2 * int(np.count_nonzero(inside)), 4 * runs, CONTAINER // 8
    if run_bytes < min(array_bytes, bitmap_bytes):
        return RunContainer(inside)
    return ArrayContainer(inside) if array_bytes <= bitmap_bytes else BitmapContainer(inside)


class PositionSet:
    """A compressed, sorted set of positions that gives its k-th member."""

    def __init__(self, inside: np.ndarray):
        self.containers = [container(inside[at : at + CONTAINER]) for at in range(0, len(inside), CONTAINER)]
        self.upto = np.cumsum([np.count_nonzero(inside[at : at + CONTAINER]) for at in range(0, len(inside), CONTAINER)])

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.upto, rank, "right"))
        return at * CONTAINER + self.containers[at].select(rank - (int(self.upto[at - 1]) if at else 0))


def cut_places(text: np.ndarray) -> PositionSet:
    """Where a text, given as UTF-8 bytes, may be cut: offsets in characters, both ends included."""
    letter = _LETTER[text[(text & 0xC0) != 0x80]]
    inside = np.ones(len(letter) + 1, bool)
    inside[1:-1] = ~(letter[:-1] & letter[1:])
    return PositionSet(inside)


CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n_tokens", "first_cut", "second_cut")])


@F.arrow_udf(CUTS)
def find_cuts(texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array) -> pa.Array:
    """Number of tokens, and where the two draws cut, in characters."""
    data, offsets = utf8_bytes(texts)
    found = np.zeros((len(texts), 3), np.int64)
    for i, draws in enumerate(zip(first_draws.to_pylist(), second_draws.to_pylist(), strict=True)):
        places = cut_places(data[offsets[i] : offsets[i + 1]])
        first, second = sorted(draw % len(places) for draw in draws)
        found[i] = len(places) - 1, places.select(first), places.select(second)
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T.copy()], CUTS.names)


def _draw(digest: Column, number: int) -> Column:
    """The ``number``-th group of eight hexadecimal digits, as an integer."""
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def rearranged(frame: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Add the fill-in-the-middle form of ``text`` for each ``doc_id``.

    New columns: ``n_tokens``, ``form`` (plain, psm: prefix, suffix, middle; spm:
    suffix, prefix, middle), ``prefix_chars`` and ``middle_chars`` (null if plain)
    and ``output``.  ``suffix_first_percent`` is the share of spm among the texts
    that are cut.
    """
    bound_batches(frame.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(digest, 3) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(digest, 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = find_cuts(text, _draw(digest, 1), _draw(digest, 2))
    cut = frame.select(*(name for name in frame.columns if name not in NEW_COLUMNS), form.alias("form"), cuts.alias("cuts"))
    first, second = F.col("cuts.first_cut"), F.col("cuts.second_cut")
    prefix, middle, suffix = (F.substring(text, (start + 1).cast("int"), length.cast("int"))
                              for start, length in [(F.lit(0), first), (first, second - first), (second, F.length(text))])
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    is_cut = F.col("form") != "plain"
    return cut.withColumns({
        "n_tokens": F.col("cuts.n_tokens"),
        "prefix_chars": F.when(is_cut, first),
        "middle_chars": F.when(is_cut, second - first),
        "output": F.when(~is_cut, text).when(F.col("form") == "psm", psm).otherwise(spm),
    }).drop("cuts")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, from ``output`` and ``form`` alone."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def rearranged_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens, form, cut sizes, and digests of the rearranged and of the restored text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return rearranged(documents).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
