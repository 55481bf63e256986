"""Raw topic archives and landing sinks.

* :func:`run_hourly_archive` stamps each message with its ingestion time and
  writes raw values as text, one folder per ingestion hour.  A file ends at
  about ``file_bytes``, or with its micro-batch: the trigger interval is the
  longest age of an open file, and no file stays open without input.
* :func:`run_checkpoint_archive` writes raw values unchanged; each
  micro-batch commits one set of files with the checkpoint, so a restarted
  job neither loses nor repeats messages.
* :func:`read_text_archive` gives the archived values back, one row for each
  message.  It reads the committed files only, which the file sink's
  ``_spark_metadata`` log lists.
* :func:`land_json_lines` writes rows as JSON lines with null fields written
  explicitly.
* :func:`publish_avro` writes records as an Avro key and value.

A message ends with a record separator and a line break, so values that hold
line breaks stay whole.  Redelivered copies are removed by the archive stream itself (see
:func:`tidepool.streaming.running_state.archive_stream`).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.archive import utf8_text
from tidepool.streaming.running_state import archive_stream, use_stateful_provider

ARCHIVE_RECORDS_PER_FILE = 1_000
ARCHIVE_FILE_BYTES = 128 << 20
# The ASCII record separator, then a line break for readers of plain lines.
RECORD_END = "\x1e\n"
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _stream_values(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("value").isNotNull()).select(utf8_text("value").alias("value"))


def run_hourly_archive(spark: SparkSession, source_folder: str, checkpoint: str, out_folder: str,
                       file_bytes: int = ARCHIVE_FILE_BYTES, record_bytes: int = 200,
                       available_now: bool = True, interval: str = "1 second"):
    """Archive raw values as text under ``ingest_hour=<yyyy-MM-dd-HH>`` folders.

    ``record_bytes`` is the usual size of a value; with it, ``file_bytes``
    sets how many messages a file takes.
    """
    use_stateful_provider(spark)
    values = _stream_values(archive_stream(spark, source_folder)).withColumn(
        "ingest_hour", F.date_format(F.current_timestamp(), "yyyy-MM-dd-HH"))
    writer = (values.writeStream.format("text").partitionBy("ingest_hour").option("lineSep", RECORD_END)
              .option("path", out_folder).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max(1, file_bytes // max(1, record_bytes))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_checkpoint_archive(spark: SparkSession, source_folder: str, checkpoint: str, out_folder: str):
    """Archive raw values unchanged, one committed set of files per micro-batch."""
    use_stateful_provider(spark)
    values = _stream_values(archive_stream(spark, source_folder))
    query = (values.writeStream.format("text").option("path", out_folder).option("lineSep", RECORD_END)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_text_archive(spark: SparkSession, out_folder: str) -> DataFrame:
    """The value of every archived message, from committed files only."""
    return spark.read.option("lineSep", RECORD_END).text(out_folder).select("value")


def land_json_lines(df: DataFrame, path: str, checkpoint: str | None = None,
                    records_per_file: int = ARCHIVE_RECORDS_PER_FILE):
    """Write rows as JSON lines, nulls written explicitly; a stream needs a checkpoint."""
    if df.isStreaming:
        query = (df.writeStream.format("json").option("path", path)
                 .option("checkpointLocation", checkpoint).option("ignoreNullFields", "false")
                 .option("maxRecordsPerFile", records_per_file).trigger(availableNow=True).start())
        query.awaitTermination()
        return query
    (df.write.mode("append").option("ignoreNullFields", "false")
     .option("maxRecordsPerFile", records_per_file).json(path))
    return None


def _avro_type(field: str, spark_type: str, nullable: bool) -> dict | list | str:
    base = {"timestamp": {"type": "long", "logicalType": "timestamp-millis"},
            "date": {"type": "int", "logicalType": "date"},
            "float": "float", "double": "double", "string": "string", "int": "int",
            "bigint": "long"}[spark_type]
    return ["null", base] if nullable else base


def avro_schema(name: str, fields: list[tuple[str, str, bool]]) -> str:
    return json.dumps({"type": "record", "name": name, "fields": [
        {"name": f, "type": _avro_type(f, t, n)} for f, t, n in fields]})


def publish_avro(df: DataFrame, path: str, key_cols: list[str], record_name: str = "record") -> None:
    """Write each row as an Avro ``key`` record (``key_cols``) and ``value`` record (all columns).

    Timestamps are written as ``timestamp-millis`` and dates as ``date``;
    a column is nullable in the schema only when it can be null.
    """
    fields = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    key_fields = [f for f in fields if f[0] in key_cols]
    schema = json.dumps({"type": "record", "name": f"{record_name}_message", "fields": [
        {"name": "key", "type": json.loads(avro_schema(f"{record_name}_key", key_fields))},
        {"name": "value", "type": json.loads(avro_schema(f"{record_name}_value", fields))}]})
    out = df.select(F.struct(*key_cols).alias("key"), F.struct(*df.columns).alias("value"))
    out.write.mode("append").format(AVRO_FORMAT).option("avroSchema", schema).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
