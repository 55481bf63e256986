"""Reading CSV exports as all-text rows, the way the viewing-history loader does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name Spark gives a header cell that is empty (the export's unnamed index column).
UNNAMED_INDEX = "_c0"


def csv_scan(spark: SparkSession, path: str, keep_index: bool = False) -> DataFrame:
    """All fields of a UTF-8 CSV export with a header, as text.

    Quoted fields may hold commas, quotes and line breaks.  The unnamed index
    column is dropped unless ``keep_index``; it is returned as ``row_index``
    otherwise.  An empty field reads as an empty string, not null.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("encoding", "UTF-8").option("inferSchema", False).csv(path))
    text_cols = [c for c in df.columns if c != UNNAMED_INDEX]
    out = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_cols],
                    *([F.col(UNNAMED_INDEX).alias("row_index")]
                      if keep_index and UNNAMED_INDEX in df.columns else []))
    return out
