"""Inputs that lenient JSON and text rules must reject (all made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions.cleaning import DATE_TEXT, DATETIME_TEXT
from tidepool.functions.json_decode import decode_reading_lenient
from tidepool.operators.cdc import decode_change


@pytest.mark.parametrize("number", ["NaN", "Infinity", "-Infinity"])
def test_lenient_readings_reject_non_numbers(spark, number):
    body = bytearray(f'{{"id":"a","value":{number}}}', "utf-8")
    row = decode_reading_lenient(spark.createDataFrame([(body,)], "value binary")).select("id", "reading").first()
    assert tuple(row) == ("unknown", 0.0)


def test_change_events_reject_single_quotes(spark):
    frame = spark.createDataFrame([(bytearray(b"{'payload': {'op': 'c'}}"),)], "value binary")
    with pytest.raises(Exception):
        frame.select(decode_change(F.col("value"))).collect()


def test_dates_reject_a_trailing_line_break(spark):
    frame = spark.createDataFrame([("2024-01-02", "2024-01-02 03:04:05"), ("2024-01-02\n", "2024-01-02 03:04:05\n")], "day string, time string")
    found = frame.select(F.col("day").rlike(DATE_TEXT), F.col("time").rlike(DATETIME_TEXT)).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_boolean_is_no_product_text(spark):
    from tidepool.functions.json_decode import decode_product_strict

    df = spark.createDataFrame([(b'{"product_name":true}',), (b'{"product_name":"true"}',)], "value binary")
    got = {bytes(r.value): r.reason for r in decode_product_strict(df).collect()}
    assert got == {b'{"product_name":true}': "bad product_name", b'{"product_name":"true"}': None}
