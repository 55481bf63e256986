"""Archive sinks, landing and publishing, generation, replay and service lookups.

Message rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tidepool.plans import products as P
from tidepool.plans import topics as T
from tidepool.plans import views as V
from tidepool.operators.enrich import enrich_with_service
from tidepool.sources.generate import product_catalog, random_ids, sample_stream, sequence_source
from tidepool.streaming import archive as A
from tidepool.streaming.running_state import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    data = [("t", p, o, T0 + dt.timedelta(seconds=o), None, v) for p, o, v in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_checkpoint_archive_survives_a_restart(spark, scratch_dir):
    src, ckpt, out = (os.path.join(scratch_dir, p) for p in ("src", "ckpt", "out"))
    _append(_messages(spark, [(0, 1, b'{"a":1}'), (0, 2, None), (0, 2, None), (1, 3, b"\xffx")]), src)
    A.run_checkpoint_archive(spark, src, ckpt, out)
    # a redelivered copy of offset 1 and a new message arrive after the stop
    _append(_messages(spark, [(0, 1, b'{"a":1}'), (1, 4, b""), (1, 5, b"two\nlines\r\n")]), src)
    A.run_checkpoint_archive(spark, src, ckpt, out)
    lines = sorted(r.value for r in A.read_text_archive(spark, out).collect())
    assert lines == sorted(['{"a":1}', "�x", "", "two\nlines\r\n"])


def test_hourly_archive_folders_by_ingestion_hour(spark, scratch_dir):
    src, ckpt, out = (os.path.join(scratch_dir, p) for p in ("src", "ckpt", "out"))
    _append(_messages(spark, [(0, o, f"v{o}".encode()) for o in range(5)]), src)
    A.run_hourly_archive(spark, src, ckpt, out, file_bytes=4, record_bytes=2)
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(out, "ingest_hour=*"))}
    assert folders and all(len(f) == len("ingest_hour=2024-01-01-00") for f in folders)
    got = sorted(r.value for r in A.read_text_archive(spark, out).collect())
    assert got == [f"v{o}" for o in range(5)]
    assert len(glob.glob(os.path.join(out, "ingest_hour=*", "part-*"))) >= 3


def test_json_lines_write_nulls(spark, scratch_dir):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    A.land_json_lines(df, os.path.join(scratch_dir, "j"))
    text = sorted(line for f in glob.glob(os.path.join(scratch_dir, "j", "*.json")) for line in open(f))
    assert [json.loads(t) for t in text] == [{"a": 1, "b": None}, {"a": 2, "b": "x"}]


def test_views_publish_as_avro_key_and_value(spark, sf001, scratch_dir):
    views = V.views(spark, sf001)
    path = os.path.join(scratch_dir, "avro")
    A.publish_avro(views, path, ["user_id"], "view")
    back = A.read_avro(spark, path)
    assert back.count() == views.count()
    row = back.select("key.user_id", "value.*").limit(1).collect()[0]
    assert set(row.asDict()) == {"user_id", *views.columns}
    assert isinstance(row.datetime, dt.datetime)


def test_generated_catalog_and_stream(spark, sf001):
    names = spark.read.parquet(os.path.join(sf001, "product_names.parquet"))
    cat = product_catalog(spark, names, n=2000)
    stats = cat.agg(F.min("productId"), F.max("productId"), F.min("price"), F.max("price"),
                    F.count_if(F.col("product_name").isNull()),
                    F.min(F.length("productInformation")), F.max(F.length("productInformation"))).first()
    assert 0 <= stats[0] and stats[1] < 100 and 0.0 <= stats[2] and stats[3] < 1000.0 and stats[4] == 0
    assert stats[5] == stats[6] == len("More info: ") + 64
    stream = P.event_generator(spark, sf001, n=500)
    rows = stream.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(500))
    first = json.loads(rows[0].value)
    assert list(first) == ["productId", "price", "product_name", "productInformation"]
    assert P.event_generator(spark, sf001, n=500).orderBy("seq").collect() == rows
    ids = random_ids(sequence_source(spark, 300)).collect()
    for r in ids:
        v = json.loads(r.value)
        assert 0 <= v["id1"] < 10 and 0 <= v["id2"] < 100 and 0 <= v["id3"] < 1000
    assert sample_stream(sequence_source(spark, 50), cat, 2000).count() == 50


def test_replay_from_offsets(spark, sf001):
    full = T.replay_from_offsets(spark, sf001)
    firsts = {r.partition: r.o for r in full.groupBy("partition").agg(F.min("offset").alias("o")).collect()}
    start = {0: firsts[0] + 10}
    got = T.replay_from_offsets(spark, sf001, start)
    assert got.count() == full.count() - 10
    assert got.filter((F.col("partition") == 0) & (F.col("offset") < start[0])).count() == 0


def test_service_enrichment_uses_cache(spark):
    df = spark.createDataFrame([(i, f"n{i % 3}") for i in range(30)], "i int, name string")
    out = enrich_with_service(df, "name", lambda n: n.upper(), "info", ttl_ms=60_000, max_in_flight=4)
    rows = out.collect()
    assert all(r.info == r.name.upper() for r in rows)
    assert sum(r.cache_hit for r in rows) >= 30 - 3 * out.rdd.getNumPartitions()


def _product(off, ms, pid, price, name="lamp", part=0):
    body = json.dumps({"productId": pid, "price": price, "product_name": name}).encode()
    return ("p", part, off, T0 + dt.timedelta(milliseconds=ms), None, body)


def _run_stream(spark, batches, build, scratch_dir, name):
    from tidepool.streaming.running_state import archive_stream, use_stateful_provider

    src = os.path.join(scratch_dir, f"{name}-src")
    for b in batches:
        _append(spark.createDataFrame(b, ENVELOPE_SCHEMA), src)
    use_stateful_provider(spark)
    out = build(archive_stream(spark, src, 1, drop_copies=False))
    sink = os.path.join(scratch_dir, f"{name}-out")
    q = (out.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", sink + "-ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink)


def test_stream_sort_and_smooth_drops_late_rows_and_releases_in_order(spark, scratch_dir):
    from tidepool.streaming import products as SP

    # Batch 1 at 1000, 1200, 1100 ms; batch 2 at 949 (late) and 950; batch 3 moves time on.
    batches = [[_product(1, 1000, 1, 10), _product(2, 1200, 1, 30), _product(3, 1100, 1, 20)],
               [_product(4, 949, 1, 99), _product(5, 950, 1, 40), _product(5, 950, 1, 40)],
               [_product(6, 10_000_000, 2, 1)]]
    base = int(T0.timestamp() * 1000)
    for bucket, release in ((None, {950: 950, 1000: 1000, 1100: 1100, 1200: 1200}),
                            (100, {950: 1000, 1000: 1100, 1100: 1200, 1200: 1300})):
        out = _run_stream(spark, batches, lambda raw: SP.sort_and_smooth_stream(raw, bucket_ms=bucket),
                          scratch_dir, f"smooth{bucket}")
        rows = [(r.seq, r.event_ts - base, r.ts - base) for r in out.filter("kind = 'row'").orderBy("seq").collect()]
        assert rows == [(i + 1, t, release[t]) for i, t in enumerate([950, 1000, 1100, 1200])]
        avgs = [(r.seq, r.ema) for r in out.filter("kind = 'avg'").orderBy("seq").collect()]
        assert avgs == [(2, 25.0), (3, 22.5), (4, 26.25)]


def test_stream_sliding_windows(spark, scratch_dir):
    from tidepool.streaming import products as SP

    batches = [[_product(1, 5_000, 1, 10)], [_product(2, 15_000, 1, 20)], [_product(3, 500_000, 1, 1)]]
    out = _run_stream(spark, batches, SP.sliding_totals_stream, scratch_dir, "windows")
    base = int(T0.timestamp() * 1000)
    got = {(r.windowStart - base) // 1000: (r.eventsPerWindow, r.sumPerWindow)
           for r in out.filter(F.col("windowStart") < base + 100_000).collect()}
    assert got == {-50: (1, 10.0), -40: (2, 30.0), -30: (2, 30.0), -20: (2, 30.0), -10: (2, 30.0),
                   0: (2, 30.0), 10: (1, 20.0)}


def _stream_of(spark, df, folder, pieces=3):
    """Append ``df`` to ``folder`` in ``pieces`` files, one after another (by time when it has one)."""
    if "timestamp" in df.columns:
        t = F.unix_millis("timestamp")
        lo, hi = df.agg(F.min(t), F.max(t)).first()
        piece = F.floor((t - F.lit(lo)) * F.lit(pieces) / F.lit(hi - lo + 1))
    else:
        piece = F.pmod(F.xxhash64(*df.columns), F.lit(pieces))
    tagged = df.withColumn("_piece", piece)
    for i in range(pieces):
        tagged.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def _drain(query_df, scratch_dir, name, mode="append", fmt="memory"):
    q = (query_df.writeStream.format("memory").queryName(name).outputMode(mode)
         .option("checkpointLocation", os.path.join(scratch_dir, name + "-ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def test_stream_title_average_equals_batch(spark, sf001, scratch_dir):
    from tidepool.streaming.aggregates import avg_by_key_stream

    rows = spark.read.parquet(os.path.join(sf001, "view_rows.parquet"))
    folder = os.path.join(scratch_dir, "views")
    _stream_of(spark, rows, folder)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    _drain(avg_by_key_stream(V.typed_views(stream), "title", "duration", "avg_watch_duration"),
           scratch_dir, "title_avg", mode="complete")
    got = {r.title: r.avg_watch_duration for r in spark.table("title_avg").collect()}
    want = {r.title: r.avg_watch_duration for r in V.avg_watch_duration(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 * max(1.0, abs(want[k])) for k in want)


def test_stream_processing_time_sums_add_up_to_lenient_totals(spark, sf001, scratch_dir):
    from tidepool.plans import readings as R
    from tidepool.streaming.aggregates import processing_time_sums_stream
    from tidepool.streaming.running_state import archive_stream

    folder = os.path.join(scratch_dir, "readings")
    _stream_of(spark, spark.read.parquet(os.path.join(sf001, "reading_log.parquet")), folder)
    _drain(processing_time_sums_stream(archive_stream(spark, folder, 1, drop_copies=False)), scratch_dir, "ptime",
           mode="update")
    got = {}
    for r in spark.table("ptime").groupBy("window_start", "id").agg(F.last("sum").alias("s")).collect():
        got[r.id] = got.get(r.id, 0.0) + r.s
    want = {r.id: r.total for r in R.lenient_totals(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 * max(1.0, abs(want[k])) for k in want)


def test_stream_cdc_landing_equals_batch(spark, sf001, scratch_dir):
    from tidepool.plans import customers as C
    from tidepool.streaming.aggregates import cdc_landing_stream
    from tidepool.streaming.running_state import archive_stream

    folder = os.path.join(scratch_dir, "cdc")
    _stream_of(spark, spark.read.parquet(os.path.join(sf001, "cdc_log.parquet")), folder)
    _drain(cdc_landing_stream(spark, archive_stream(spark, folder)), scratch_dir, "landing")
    got = sorted(map(tuple, spark.table("landing").collect()), key=repr)
    want = sorted(map(tuple, C.landing_rows(spark, sf001).collect()), key=repr)
    assert got == want


def test_csv_export_reading_drops_the_index_column(spark, scratch_dir):
    from tidepool.sources.csv_export import csv_scan

    # A made-up export: unnamed index column, a quoted genre list with commas, an empty field.
    path = os.path.join(scratch_dir, "views.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(',datetime,duration,title,genres\n0,2024-01-01 00:00:00,1.5,Été,"Drama, Thriller"\n'
                '1,2024-01-02 23:59:59,,"Say ""hi""",\n')
    rows = csv_scan(spark, path).collect()
    assert [r.asDict() for r in rows] == [
        {"datetime": "2024-01-01 00:00:00", "duration": "1.5", "title": "Été", "genres": "Drama, Thriller"},
        {"datetime": "2024-01-02 23:59:59", "duration": "", "title": 'Say "hi"', "genres": ""}]


def test_render_lines_and_lookup_stats(spark):
    from tidepool.functions.render import render_lines
    from tidepool.operators.enrich import lookup_stats

    df = spark.createDataFrame([("a", 2, 3.5, True), (None, 1, 4.0, False), ("a", 3, 1.0, True)],
                               "id string, count long, sum double, cache_hit boolean")
    lines = [r.value for r in render_lines(df, "Key: %s | Count: %s | Sum: %s", ["id", "count", "sum"]).collect()]
    assert lines[:2] == ["Key: a | Count: 2 | Sum: 3.5", "Key: null | Count: 1 | Sum: 4.0"]
    stats = lookup_stats(df, "id").collect()[0]
    assert (stats.served_from_cache, stats.cache_size) == (2, 1)


def test_stream_buffered_windows_equal_incremental(spark, scratch_dir):
    from tidepool.streaming import aggregates as AG
    from tidepool.streaming import products as SP

    batches = [[_product(1, 5_000, 1, 10.5, "a"), _product(2, 7_000, 2, 1.0, "b")],
               [_product(3, 15_000, 1, 20.25, "a"), _product(4, 16_000, 1, 3.0, "a", part=1)],
               [_product(5, 500_000, 1, 1, "z")]]
    a = _run_stream(spark, batches, SP.sliding_totals_stream, scratch_dir, "incr")
    b = _run_stream(spark, batches, AG.sliding_buffered_stream, scratch_dir, "buff")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() > 0


def test_fan_out_writes_each_branch_once_per_batch(spark, scratch_dir):
    from tidepool.streaming import products as SP
    from tidepool.streaming.running_state import archive_stream, use_stateful_provider

    src = os.path.join(scratch_dir, "fan-src")
    for b in [[_product(1, 1000, 1, 10), _product(2, 1100, 1, 20)], [_product(3, 9_000, 1, 30)],
              [_product(4, 90_000, 2, 1)]]:
        _append(spark.createDataFrame(b, ENVELOPE_SCHEMA), src)
    use_stateful_provider(spark)
    out = SP.sort_and_smooth_stream(archive_stream(spark, src, 1, drop_copies=False))
    rows_dir, avg_dir = os.path.join(scratch_dir, "rows"), os.path.join(scratch_dir, "avgs")

    def branch(folder, kind):
        def write(batch, batch_id):
            (batch.filter(F.col("kind") == kind).write.mode("overwrite")
             .parquet(os.path.join(folder, f"batch={batch_id}")))
        return write

    SP.fan_out(out, {"rows": branch(rows_dir, "row"), "averages": branch(avg_dir, "avg")},
               os.path.join(scratch_dir, "fan-ckpt"))
    rows = spark.read.parquet(rows_dir).orderBy("seq").collect()
    avgs = spark.read.parquet(avg_dir).orderBy("seq").collect()
    assert [r.price for r in rows] == [10.0, 20.0, 30.0]
    assert [(r.seq, r.ema) for r in avgs] == [(2, 15.0), (3, 22.5)]


def test_cdc_stream_merge_with_restart_equals_batch_merge(spark, sf001, scratch_dir):
    from tidepool.plans import customers as C
    from tidepool.streaming import cdc_merge as M

    log = spark.read.parquet(os.path.join(sf001, "cdc_log.parquet"))
    t = F.unix_millis("timestamp")
    lo, hi = log.agg(F.min(t), F.max(t)).first()
    piece = F.floor((t - F.lit(lo)) * 3 / F.lit(hi - lo + 1))
    src, ckpt, table = (os.path.join(scratch_dir, p) for p in ("cdc-src", "cdc-ckpt", "customers"))
    for i in range(3):
        log.filter(piece == i).coalesce(1).write.mode("append").parquet(src)
        if i == 1:
            M.run_merge(spark, src, ckpt, table)  # stop after two pieces, then resume
    M.run_merge(spark, src, ckpt, table)
    got = sorted(map(tuple, M.current_table(spark, table).collect()), key=repr)
    want = sorted(map(tuple, C.current_customers(spark, sf001).collect()), key=repr)
    assert got == want


def test_append_new_messages_is_rerun_safe(spark, sf001, scratch_dir):
    from tidepool.sources.archive import append_new_messages

    table = os.path.join(scratch_dir, "dedup")
    archive = spark.read.parquet(os.path.join(sf001, "cdc_log.parquet"))
    append_new_messages(spark, archive.limit(100), table)
    append_new_messages(spark, archive, table)
    append_new_messages(spark, archive, table)
    stored = spark.read.parquet(table)
    distinct = archive.select("topic", "partition", "offset").distinct().count()
    assert stored.count() == distinct
    assert stored.select("topic", "partition", "offset").distinct().count() == distinct


def test_cleanse_stream_with_restart_equals_batch(spark, sf001, scratch_dir):
    from tidepool.streaming.products import cleanse_stream
    from tidepool.streaming.running_state import archive_stream

    log = spark.read.parquet(os.path.join(sf001, "product_log.parquet"))
    t = F.unix_millis("timestamp")
    lo, hi = log.agg(F.min(t), F.max(t)).first()
    piece = F.floor((t - F.lit(lo)) * 2 / F.lit(hi - lo + 1))
    src, out = os.path.join(scratch_dir, "p-src"), os.path.join(scratch_dir, "p-out")
    for i in range(2):
        log.filter(piece == i).coalesce(1).write.mode("append").parquet(src)
        q = (cleanse_stream(archive_stream(spark, src, 1, drop_copies=False)).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", out + "-ckpt")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, P.topic_cleanse(spark, sf001).collect()))
    assert got == want


def test_kafka_offsets_log_positions(spark, scratch_dir):
    from tidepool.streaming.checkpoints import kafka_positions, source_positions

    # A made-up checkpoint in the layout Spark's Kafka source writes: batch 2 is planned, not committed.
    ckpt = os.path.join(scratch_dir, "kafka-ckpt")
    os.makedirs(os.path.join(ckpt, "offsets"))
    os.makedirs(os.path.join(ckpt, "commits"))
    logs = {0: {"t": {"0": 5, "1": 7}}, 1: {"t": {"0": 9, "1": 7}}, 2: {"t": {"0": 12, "1": 8}}}
    for batch, offsets in logs.items():
        with open(os.path.join(ckpt, "offsets", str(batch)), "w") as f:
            f.write('v1\n{"batchWatermarkMs":0,"batchTimestampMs":0,"conf":{}}\n' + json.dumps(offsets) + "\n")
        if batch < 2:
            with open(os.path.join(ckpt, "commits", str(batch)), "w") as f:
                f.write('v1\n{"nextBatchWatermarkMs":0}\n')
    got = {(r.topic, r.partition): r.offset for r in kafka_positions(spark, ckpt).collect()}
    assert got == {("t", 0): 9, ("t", 1): 7}
    rows = source_positions(spark, [ckpt], kinds={ckpt: "kafka"}, stop_offsets={("t", 0): 20}).collect()
    assert {(r.partition, r.stop_offset) for r in rows} == {(0, 20), (1, None)}


@pytest.mark.parametrize("key", ["a", None])
def test_running_totals_read_and_write_a_keys_state_once(key):
    import pandas as pd

    from tidepool.streaming.running_state import RunningTotals

    calls = []

    class State:
        saved = None

        def get(self):
            calls.append("get")
            return self.saved

        def update(self, totals):
            calls.append("update")
            self.saved = totals

    def rows(*found):
        return pd.DataFrame([(key, *r) for r in found], columns=["id", "partition", "offset", "ts_ms", "value"])

    job = RunningTotals()
    job.totals = State()
    # Two pieces of one micro-batch; equal times go by partition, then offset.
    out = pd.concat(job.handleInputRows((key,), iter([rows((1, 5, 20, 0.1), (0, 9, 20, 0.2)), rows((0, 10, 20, 0.3), (3, 1, 7, 1e17))]), None))
    want, total = [], 0.0
    for count, (partition, offset, value) in enumerate([(3, 1, 1e17), (0, 9, 0.2), (0, 10, 0.3), (1, 5, 0.1)], 1):
        total += value
        want.append((partition, offset, key, count, total))
    assert [tuple(r) for r in out.itertuples(index=False)] == want
    (later,) = job.handleInputRows((key,), iter([rows((0, 11, 5, -1e17))]), None)
    assert tuple(later.iloc[0]) == (0, 11, key, 5, total - 1e17)
    assert job.totals.saved == (5, total - 1e17) and calls == ["get", "update"] * 2


def test_running_totals_stream_starts_at_group_positions(spark, sf001, scratch_dir):
    from tidepool.plans import commits as K
    from tidepool.streaming import running_state as S

    events = (spark.read.parquet(os.path.join(sf001, "reading_log.parquet"))
              .filter(F.col("topic") == "agg-events"))
    src, ckpt, sink = (os.path.join(scratch_dir, p) for p in ("g-src", "g-ckpt", "g-sink"))
    events.coalesce(1).write.parquet(src)
    start = K.group_start_positions(spark, sf001, "agg-consumer")
    S.run_running_totals(spark, src, ckpt, sink, positions=start)
    got = {r.key: r["count"] for r in S.keyed_state(spark, ckpt).collect()}
    pos = {(r.topic, r.partition): r.committed_offset for r in start.collect()}
    want = {}
    seen = set()
    for m in events.collect():
        if (m.partition, m.offset) in seen or m.offset < pos.get((m.topic, m.partition), -1):
            continue
        seen.add((m.partition, m.offset))
        ident = json.loads(bytes(m.value)).get("id")
        ident = None if ident is None else str(ident)
        want[ident] = want.get(ident, 0) + 1
    assert pos and got == want


def test_printed_line_formats(spark):
    from tidepool.plans.readings import render_running_totals
    from tidepool.streaming.checkpoints import render_positions
    from tidepool.streaming.running_state import render_keyed_state

    totals = spark.createDataFrame([("device-1", 2, 3.5), (None, 1, 0.0)], "id string, count long, sum double")
    assert [r.value for r in render_running_totals(totals).collect()] == [
        "Key: device-1 | Count: 2 | Sum: 3.5", "Key: null | Count: 1 | Sum: 0.0"]
    state = totals.withColumnRenamed("id", "key")
    assert render_keyed_state(state).first().value == "Keyed State - Key: device-1, Count: 2, Sum: 3.5"
    pos = spark.createDataFrame([("t", 0, 42)], "topic string, partition int, offset long")
    assert render_positions(pos).first().value == "Topic: t, Partition: 0, Offset: 42"


def test_stream_keeps_lagging_partitions_and_drops_late_copies(spark, scratch_dir):
    """Made-up messages: partition 1 runs three hours behind; a copy of the first message comes last."""
    from tidepool.streaming.running_state import ENVELOPE_SCHEMA, archive_stream, use_stateful_provider

    def message(partition, offset, hour):
        return ("agg-events", partition, offset, dt.datetime(2024, 1, 1, hour), b"a", b"{}")

    src, out = os.path.join(scratch_dir, "lagging"), os.path.join(scratch_dir, "lagging-out")
    for batch in ([message(0, 1, 8)], [message(0, 2, 12)], [message(1, 1, 9), message(1, 2, 9)], [message(0, 1, 8)]):
        spark.createDataFrame(batch, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    use_stateful_provider(spark)
    query = (archive_stream(spark, src).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", out + "-checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_older_change_does_not_overwrite_newer_one(spark, scratch_dir):
    """Made-up changes: an update and a delete, each followed by an older update in a later batch."""
    from tidepool.operators import cdc
    from tidepool.streaming import cdc_merge as M

    customer = "struct<" + ", ".join(f"{n}: {t}" for n, t in cdc.CUSTOMER_FIELDS) + ">"

    def changes(*rows):
        df = spark.createDataFrame(rows, "customer_key long, offset long, op string, ts_ms long")
        after = F.from_json(F.format_string('{"customerId": %d, "customerFName": "%d"}', "customer_key", "offset"), customer)
        return df.withColumn("after", F.when(F.col("op") != "d", after))

    table = os.path.join(scratch_dir, "merged-customers")
    M.merge_batch(spark, changes((1, 20, "u", 2), (2, 21, "d", 2)), table, 0)
    M.merge_batch(spark, changes((1, 10, "u", 1), (2, 11, "u", 1)), table, 1)
    assert [(r.customerId, r.customerFName) for r in M.current_table(spark, table).collect()] == [(1, "20")]


def test_positions_leave_out_a_planned_but_uncommitted_batch(spark, scratch_dir):
    """Made-up messages, one file and batch each; the last batch's commit is missing from the copy."""
    import shutil

    from tidepool.streaming.checkpoints import source_positions
    from tidepool.streaming.running_state import archive_stream

    src, ckpt = os.path.join(scratch_dir, "planned"), os.path.join(scratch_dir, "planned-checkpoint")
    for offset in (1, 2, 3):
        _messages(spark, [(0, offset, b"x")]).coalesce(1).write.mode("append").parquet(src)
    query = (archive_stream(spark, src, 1, drop_copies=False).writeStream.format("parquet")
             .option("path", os.path.join(scratch_dir, "planned-out"))
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    query.awaitTermination()
    stopped = ckpt + "-stopped"
    shutil.copytree(ckpt, stopped, ignore=lambda folder, names: [
        n for n in names if folder.endswith("commits") and n in ("2", ".2.crc")])
    got = {r.checkpoint: r.offset for r in source_positions(spark, [ckpt, stopped]).collect()}
    assert got == {ckpt: 4, stopped: 3}


def test_seen_messages_need_a_bit_each_and_a_flag_for_full_blocks():
    import pandas as pd

    from tidepool.streaming import seen_messages as S

    class Value:
        """Stands in for a state variable."""

        saved = None

        def exists(self):
            return self.saved is not None

        def get(self):
            return self.saved

        def update(self, value):
            self.saved = value

    processor = S.SeenMessages()
    processor.seen = Value()

    def new(offsets):
        frames = processor.handleInputRows((), iter([pd.DataFrame({"offset": part}) for part in offsets]), None)
        return [int(offset) for frame in frames for offset in frame["offset"]]

    base = 5 * S.BLOCK_OFFSETS
    assert new([[base + 3, base + 3, base + 9], [base + 9, base]]) == [base + 3, base + 9, base]
    assert len(processor.seen.saved[0]) == 2
    assert new([[base + 9, base + 1]]) == [base + 1]
    assert len(new([range(base, base + S.BLOCK_OFFSETS)])) == S.BLOCK_OFFSETS - 4
    assert processor.seen.saved == (b"", True)
    assert new([[base + 7]]) == []
