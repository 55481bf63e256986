"""Dropping redelivered copies from a stream, with about one bit of state per message.

A partition's offsets are divided into blocks.  For each block the state holds a
bitmap of the offsets that were read, as long as the highest of them needs, and
for a block that was read in full only a flag.  Copies are recognised however
late they come, and no message is dropped for being late.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Offsets in a block; its bitmap takes 4 KB at most.
BLOCK_OFFSETS = 1 << 15
SEEN_STATE = "seen"


class SeenMessages(StatefulProcessor):
    """Emits each offset of a block once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState(SEEN_STATE, "bitmap binary, full boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bitmap, full = self.seen.get() if self.seen.exists() else (b"", False)
        if full:
            return
        read = np.zeros(BLOCK_OFFSETS, bool)
        known = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        read[: len(known)] = known
        for batch in rows:
            at = batch["offset"].to_numpy() % BLOCK_OFFSETS
            new = ~read[at] & ~pd.Series(at).duplicated().to_numpy()
            read[at] = True
            yield batch[new]
        if read.all():
            self.seen.update((b"", True))
        else:
            self.seen.update((np.packbits(read[: np.flatnonzero(read)[-1] + 1]).tobytes(), False))

    def close(self) -> None:
        pass


def drop_copies(messages: DataFrame) -> DataFrame:
    """The stream ``messages`` with each (topic, partition, offset) once; its columns stay the same.

    Stateful processors need the RocksDB state store.
    """
    # Times cross to Python as whole microseconds, free of time zones.
    times = [field.name for field in messages.schema if isinstance(field.dataType, T.TimestampType)]
    plain = messages.withColumns({name: F.unix_micros(name) for name in times})
    blocks = plain.withColumn("block", F.expr(f"`offset` div {BLOCK_OFFSETS}")).groupBy("topic", "partition", "block")
    kept = blocks.transformWithStateInPandas(
        statefulProcessor=SeenMessages(), outputStructType=plain.schema, outputMode="Append", timeMode="None")
    return kept.withColumns({name: F.timestamp_micros(name) for name in times})
