"""Loading the Parquet tables that the jobs read.

Every job takes the folder holding its tables as an argument; a table named
``name`` is the file or folder ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; columns are pruned later by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
