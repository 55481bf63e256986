"""Formatting result rows as labelled text lines for console or text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def render_lines(df: DataFrame, template: str, cols: list[str], null_text: str = "null") -> DataFrame:
    """One ``value`` line per row: ``template`` (``%s`` placeholders) filled with ``cols`` as text."""
    args = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in cols]
    return df.select(F.format_string(template, *args).alias("value"))
