"""Column functions on small hand-made rows, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions import cleaning as C
from tidepool.functions.json_decode import (decode_product_strict, decode_reading_lenient,
                                            decode_reading_strict)
from tidepool.functions.json_normalize import format_double, normalize_text

# Message bodies made up for the test, covering each decoding rule.
READINGS = [
    (b'{"id":"a","value":1.5}', ("a", 1.5), ("a", 1.5)),
    (b'{"id":"a","value":"2.5"}', ("a", 2.5), ("a", 2.5)),
    (b'{"id":7,"value":1}', ("7", 1.0), ("7", 1.0)),
    (b'{"id":"a"}', ("a", 0.0), ("unknown", 0.0)),
    (b'{"value":3}', (None, 3.0), ("unknown", 0.0)),
    (b'{"id":null,"value":null}', (None, 0.0), ("null", 0.0)),
    (b'{"id":"a","value":1,"x":2}', None, ("a", 1.0)),
    (b'{"id":"a","value":"abc"}', None, ("a", 0.0)),
    (b'{"id":"a","value":true}', None, ("a", 1.0)),
    (b"{'id':'a','value':1}", None, ("unknown", 0.0)),
    (b"{bad", None, ("unknown", 0.0)),
    (b'{"id":"d-5","value":1.05,"id":"d-x"}', None, ("d-x", 1.05)),
    (b'{"id":"a","value":1} trailing', None, ("a", 1.0)),
    (b'{"id":["x"],"value":2}', None, ("", 2.0)),
    (b'\n{ "id" : "a" ,\n "value" : 2 }\n', ("a", 2.0), ("a", 2.0)),
    (b"", None, ("unknown", 0.0)),
    (None, None, ("unknown", 0.0)),
    (b"\xff\xfe{}", None, ("unknown", 0.0)),
    (b"[1]", None, ("unknown", 0.0)),
]


def test_reading_decoders(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(READINGS)], "i int, value binary")
    strict = {r.i: r for r in decode_reading_strict(df).collect()}
    lenient = {r.i: r for r in decode_reading_lenient(df).collect()}
    for i, (_, s, l_) in enumerate(READINGS):
        if s is None:
            assert strict[i].reason is not None, READINGS[i]
        else:
            assert strict[i].reason is None and (strict[i].id, strict[i].reading) == s, READINGS[i]
        assert (lenient[i].id, lenient[i].reading) == l_, READINGS[i]


PRODUCTS = [
    (b'{"productId":1,"price":2.5,"product_name":"a","productInformation":"x"}', (1, 2.5, "a", "x")),
    (b' {"productId":"7","price":"2.5"} ', (7, 2.5, None, None)),
    (b'{"product_name":null,"price":null}', (0, 0.0, None, None)),
    (b'{\n  "price" : 1e2\n}', (0, 100.0, None, None)),
    (b'{"productId":1} x', None),
    (b'{"productId":1,"productId":2}', None),
    (b"null", None),
    (b"[{}]", None),
    (b'{"productId":1,"price":true}', None),
    (b'{"productId":1,"price":"n/a"}', None),
    (b'{"productId":12345678901}', None),
    (b'{"productId":1,"discount":2}', None),
    (b'{"productId":{"a":1}}', None),
    (b'{"product_name":"caf\xc3\xa9 \\"x\\", y"}', (0, 0.0, 'café "x", y', None)),
]


def test_product_decoder(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PRODUCTS)], "i int, value binary")
    got = {r.i: r for r in decode_product_strict(df).collect()}
    for i, (_, want) in enumerate(PRODUCTS):
        if want is None:
            assert got[i].reason is not None, PRODUCTS[i]
        else:
            r = got[i]
            assert r.reason is None and (r.productId, r.price, r.product_name, r.productInformation) == want


@pytest.mark.parametrize("text,want", [
    ('{"b": 1.50, "a": 1e2, "c":1.0}', '{"b":1.5,"a":100.0,"c":1.0}'),
    ('[1, {"a": null}]', '[1,{"a":null}]'),
    ('"s"', '"s"'), ("null", "null"), ('{"a":1} x', '{"a":1}'), ("", ""),
    ("{bad", None), ("{'a':1}", None), (None, None),
    ('{"a":1,"b":0,"a":2}', '{"a":2,"b":0}'),
    ('{"x":12345678.5,"y":0.0001,"z":-0.0}', '{"x":1.23456785E7,"y":1.0E-4,"z":-0.0}'),
])
def test_normalize_text(text, want):
    assert normalize_text(text) == want


def test_format_double_switches_to_exponent_form():
    assert format_double(9999999.0) == "9999999.0"
    assert format_double(1e7) == "1.0E7"
    assert format_double(0.001) == "0.001"
    assert format_double(0.00099) == "9.9E-4"


def test_view_cleaning(spark):
    rows = [("12.5", "2019-01-05", "2019-01-05 00:00:01"), ("", "2019-1-5", "2024-1-4 19:42:8"),
            ("n/a", "not available", "2024-03-31 23:59:59"), ("1d", " NOT AVAILABLE ", "2024-01-01 00:00:00"),
            (" 1836.9 ", "2019-02-30", "2024-01-01 00:00:00"), ("1e3", "2019", "2024-01-01 00:00:00"),
            ("-2.5", " 2021-06-06", "2024-01-01 00:00:00"), ("inf", None, "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "d string, r string, t string")
    out = df.select(C.parse_duration(F.col("d")).alias("dur"), C.duration_class(F.col("d")).alias("dc"),
                    F.unix_date(C.parse_release_date(F.col("r"))).alias("days"),
                    C.release_date_class(F.col("r")).alias("rc"),
                    F.unix_millis(C.parse_datetime(F.col("t"))).alias("ms")).collect()
    assert out[0].ms == 1546646401000 and out[0].days == 17901 and out[0].dur == 12.5
    assert out[1].days == 17901 and out[1].dur == 0.0 and out[1].dc == "blank"
    assert [r.rc for r in out] == ["date", "date", "not_available", "not_available", "invalid",
                                   "invalid", "invalid", "blank"]
    assert [r.dc for r in out] == ["number", "blank", "invalid", "invalid", "number", "number",
                                   "number", "number"]
    assert out[4].dur == pytest.approx(1836.9, rel=1e-6) and out[5].dur == 1000.0


def test_unparseable_datetime_fails_the_job(spark):
    df = spark.createDataFrame([("soon",)], "t string")
    with pytest.raises(Exception, match="unparseable datetime"):
        df.select(C.parse_datetime(F.col("t"))).collect()


def test_signed_nan_and_infinity_are_numbers(spark):
    import math

    from pyspark.sql import functions as F

    from tidepool.functions.cleaning import parse_duration

    texts = ["+nan", "-NaN", "nan", "-inf", "+Infinity", "x", "12.5"]
    frame = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string")
    got = [r.value for r in frame.select("k", parse_duration(F.col("text")).alias("value")).orderBy("k").collect()]
    assert all(math.isnan(value) for value in got[:3])
    assert got[3:] == [-math.inf, math.inf, 0.0, 12.5]
