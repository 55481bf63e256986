"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Rows, and bytes, that a task hands over to Python at a time; texts are long rows.
ROWS_PER_BATCH = 1_000
BYTES_PER_BATCH = 1 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else the warehouse folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and read it back.

    Later reads start from the files, so a lost executor never causes the work
    before this point to run again, and a table used twice is computed once.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/corpus-work/{label}-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Bound what Python functions get at a time, and so the memory of tasks.

    Spark reads these settings when a job starts, after the library has returned
    its DataFrame, so they stay set in the session.  Smaller values are kept.
    """
    for name, most in (("maxRecordsPerBatch", ROWS_PER_BATCH), ("maxBytesPerBatch", BYTES_PER_BATCH)):
        setting = f"spark.sql.execution.arrow.{name}"
        now = int(spark.conf.get(setting).removesuffix("b"))
        if not 0 < now <= most:
            spark.conf.set(setting, str(most))


def map_batches(frame: DataFrame, function: Callable, schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` with batches of bounded size."""
    bound_batches(frame.sparkSession)
    return frame.mapInArrow(function, schema)
