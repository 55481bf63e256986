"""Decoding JSON message bodies into typed columns, as Spark expressions.

Three policies are supported, all evaluated inside the JVM:

* **strict** (:func:`decode_product_strict`, :func:`decode_reading_strict`): the body must be UTF-8 holding exactly
  one flat JSON object (white space around it allowed, nothing after it),
  without repeated keys and with keys only from a declared set.  Numbers may
  be quoted; absent or null numbers become 0; absent or null texts stay null.
  A shape regular expression rejects trailing text and nested values,
  ``try_parse_json`` rejects repeated keys, and the variant type of every
  field decides whether it converts.
* **lenient** (:func:`decode_reading_lenient`): text after the first value is
  ignored, the last of repeated keys wins, and anything unreadable becomes a
  fallback row.  ``from_json`` into ``variant`` fields gives exactly these
  rules, and tells an absent field (SQL null) from a JSON null (a variant
  null).

Each decoder takes a DataFrame and adds the decoded columns.  The steps are
separate projections so that the body is parsed once per row, however many
fields read the parsed value.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON grammar pieces (Java regular-expression syntax, possessive quantifiers
# so long texts never backtrack).
_WS = r"[ \t\n\r]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null)"
_MEMBER = f"{_STRING}{_WS}:{_WS}{_SCALAR}"
# One JSON object whose values are all scalars, with nothing around it but
# white space.
FLAT_OBJECT = f"^{_WS}\\{{{_WS}(?:{_MEMBER}{_WS}(?:,{_WS}{_MEMBER}{_WS})*+)?\\}}{_WS}\\z"

# Text accepted where a quoted number stands for a number.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

PRODUCT_FIELDS = ("productId", "price", "product_name", "productInformation")
READING_FIELDS = ("id", "value")


def _is_integer_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def _is_number_type(t: Column) -> Column:
    return _is_integer_type(t) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type_of(x: Column) -> Column:
    """Variant type name of a field; SQL null when the field is absent."""
    return F.when(x.isNotNull(), F.schema_of_variant(x))


def _int_field(x: Column, t: Column) -> tuple[Column, Column]:
    """(value, ok) of a field that must be a 32-bit integer or its text; absent/null is 0."""
    text = F.try_variant_get(x, "$", "string")
    from_text = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    value = (F.when(x.isNull() | (t == "VOID"), F.lit(0))
             .when(_is_integer_type(t), F.try_variant_get(x, "$", "int"))
             .when(t == "STRING", from_text))
    return value, value.isNotNull()


def _double_field(x: Column, t: Column, default: float | None = 0.0) -> tuple[Column, Column]:
    """(value, ok) of a field that must be a number or a decimal text; absent/null gives ``default``."""
    text = F.try_variant_get(x, "$", "string")
    value = (F.when(x.isNull() | (t == "VOID"), F.lit(default).cast("double"))
             .when(_is_number_type(t), F.try_variant_get(x, "$", "double"))
             .when((t == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double")))
    ok = (x.isNull() | (t == "VOID") | _is_number_type(t)
          | ((t == "STRING") & text.rlike(DECIMAL_TEXT) & value.isNotNull()))
    return value, ok


def _text_field(x: Column, t: Column) -> tuple[Column, Column]:
    """(value, ok) of a text field: a string kept exactly, a number as its text, absent/null gives null."""
    value = F.when(x.isNull() | (t == "VOID"), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(x, "$", "string"))
    ok = x.isNull() | (t == "VOID") | (t == "STRING") | _is_number_type(t)
    return value, ok


def _allowed_object_schema(allowed: tuple[str, ...]) -> str:
    """Pattern of ``schema_of_variant`` text for an object whose keys are all in ``allowed``."""
    names = "|".join(allowed)
    return f"^OBJECT<((?:{names}): [A-Z0-9(),]+(?:, (?:{names}): [A-Z0-9(),]+)*)?>$"


def _object_stage(df: DataFrame, raw: str, allowed: tuple[str, ...]) -> DataFrame:
    """Shared envelope of the strict policy, as staged projections.

    Adds ``_jd_reason`` (null when the body is one flat JSON object with
    allowed, unrepeated keys) and ``_jd_var`` (the parsed variant, or null).
    Each stage is a separate projection, so the text is parsed once per row;
    the object's keys are read from the variant's schema, not parsed again.
    """
    rawc = F.col(raw)
    df = df.withColumn("_jd_text", F.when(F.is_valid_utf8(rawc), rawc.cast("string")))
    df = df.withColumns({"_jd_shape_ok": F.coalesce(F.col("_jd_text").rlike(FLAT_OBJECT), F.lit(False)),
                         "_jd_parsed": F.try_parse_json(F.col("_jd_text"))})
    df = df.withColumn("_jd_top", F.when(F.col("_jd_parsed").isNotNull(),
                                         F.schema_of_variant(F.col("_jd_parsed"))))
    known = F.col("_jd_top").rlike(_allowed_object_schema(allowed))
    reason = (F.when(rawc.isNull(), F.lit("null value"))
              .when(F.length(rawc) == 0, F.lit("empty value"))
              .when(~F.is_valid_utf8(rawc), F.lit("not utf-8"))
              .when(F.col("_jd_parsed").isNull(), F.lit("malformed json or repeated key"))
              .when(~F.col("_jd_top").startswith("OBJECT"), F.lit("not a json object"))
              .when(~F.col("_jd_shape_ok"), F.lit("nested value or trailing text"))
              .when(~known, F.lit("unknown key")))
    df = df.withColumns({"_jd_reason": reason,
                         "_jd_var": F.when(F.col("_jd_shape_ok"), F.col("_jd_parsed"))})
    return df.drop("_jd_text", "_jd_shape_ok", "_jd_parsed", "_jd_top")


def _field_stage(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Adds ``_x_<name>`` (the field as a variant, null when absent) and ``_t_<name>`` (its type)."""
    df = df.withColumns({f"_jd_x_{n}": _field(F.col("_jd_var"), n) for n in names})
    return df.withColumns({f"_jd_t_{n}": _type_of(F.col(f"_jd_x_{n}")) for n in names})


def decode_product_strict(df: DataFrame, raw: str = "value") -> DataFrame:
    """Strictly decode the product message body in column ``raw``.

    Adds ``reason`` (null for a valid record, else the first problem found)
    and the typed fields ``productId``, ``price``, ``product_name`` and
    ``productInformation`` (null for invalid records).
    """
    df = _field_stage(_object_stage(df, raw, PRODUCT_FIELDS), PRODUCT_FIELDS)
    x = {n: F.col(f"_jd_x_{n}") for n in PRODUCT_FIELDS}
    t = {n: F.col(f"_jd_t_{n}") for n in PRODUCT_FIELDS}
    pid, pid_ok = _int_field(x["productId"], t["productId"])
    price, price_ok = _double_field(x["price"], t["price"])
    name, name_ok = _text_field(x["product_name"], t["product_name"])
    info, info_ok = _text_field(x["productInformation"], t["productInformation"])
    df = df.withColumns({"_jd_pid": pid, "_jd_pid_ok": pid_ok, "_jd_price": price, "_jd_price_ok": price_ok,
                         "_jd_name": name, "_jd_name_ok": name_ok, "_jd_info": info, "_jd_info_ok": info_ok})
    reason = (F.when(F.col("_jd_reason").isNotNull(), F.col("_jd_reason"))
              .when(~F.col("_jd_pid_ok"), F.lit("bad productId"))
              .when(~F.col("_jd_price_ok"), F.lit("bad price"))
              .when(~F.col("_jd_name_ok"), F.lit("bad product_name"))
              .when(~F.col("_jd_info_ok"), F.lit("bad productInformation")))
    df = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    df = df.withColumns({
        "productId": F.when(valid, F.col("_jd_pid")).cast("int"),
        "price": F.when(valid, F.col("_jd_price")).cast("double"),
        "product_name": F.when(valid, F.col("_jd_name")),
        "productInformation": F.when(valid, F.col("_jd_info")),
    })
    return observe_rejects(_drop_temps(df), F.col("reason").isNotNull(), "product_decode")


def _drop_temps(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_jd_")])


_OBSERVATIONS = itertools.count()


def observe_rejects(df: DataFrame, flag: Column, label: str) -> DataFrame:
    """Publish the number of rows where ``flag`` holds as observed metric ``<label>_<n>.rejected``.

    Besides counting dropped or fallback records per batch, the observation
    node ends the decoding plan: later filters on decoded columns are not
    rewritten into copies of the decoding expressions, so each message is
    parsed once.
    """
    return df.observe(f"{label}_{next(_OBSERVATIONS)}", F.count_if(flag).alias("rejected"))


def _reading_id_strict(x: Column, t: Column) -> tuple[Column, Column]:
    value = (F.when(x.isNull() | (t == "VOID"), F.lit(None).cast("string"))
             .when((t == "STRING") | _is_number_type(t), F.try_variant_get(x, "$", "string")))
    ok = x.isNull() | (t == "VOID") | (t == "STRING") | _is_number_type(t)
    return value, ok


def decode_reading_strict(df: DataFrame, raw: str = "value", value_out: str = "reading") -> DataFrame:
    """Strictly decode the aggregation-event body in column ``raw``.

    Adds ``reason`` (null when valid), ``id`` (a string kept exactly, a
    number as its decimal text, null or absent gives null) and ``value_out``
    (a number or decimal text as a double, null or absent gives 0.0).
    """
    df = _field_stage(_object_stage(df, raw, READING_FIELDS), READING_FIELDS)
    rid, id_ok = _reading_id_strict(F.col("_jd_x_id"), F.col("_jd_t_id"))
    rval, val_ok = _double_field(F.col("_jd_x_value"), F.col("_jd_t_value"))
    df = df.withColumns({"_jd_rid": rid, "_jd_id_ok": id_ok, "_jd_rval": rval, "_jd_val_ok": val_ok})
    reason = (F.when(F.col("_jd_reason").isNotNull(), F.col("_jd_reason"))
              .when(~F.col("_jd_id_ok"), F.lit("bad id"))
              .when(~F.col("_jd_val_ok"), F.lit("bad value")))
    df = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    df = df.withColumns({"id": F.when(valid, F.col("_jd_rid")),
                         value_out: F.when(valid, F.col("_jd_rval")).cast("double")})
    return observe_rejects(_drop_temps(df), F.col("reason").isNotNull(), "reading_decode")


# Options that make from_json reject single quotes, NaN and infinities, and
# report malformed text.
_LENIENT_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                    "allowNonNumericNumbers": "false",
                    "columnNameOfCorruptRecord": "_corrupt"}
FALLBACK_ID = "unknown"


def decode_reading_lenient(df: DataFrame, raw: str = "value", value_out: str = "reading") -> DataFrame:
    """Leniently extract ``id`` and ``value_out`` from the device-reading body in ``raw``.

    Also adds ``fallback``.  A body that is null, empty, malformed, not an
    object, or lacks ``id`` or ``value`` gives ``('unknown', 0.0)`` with
    ``fallback`` true.  Otherwise ``id`` is a string as is, a scalar as its
    text, null as the text ``null``, an object or array as the empty string;
    the value is a number, a decimal text, ``true`` as 1.0 and anything else
    0.0.
    """
    df = df.withColumn("_jd_text", F.make_valid_utf8(F.col(raw)))
    df = df.withColumn("_jd_parsed", F.from_json(F.col("_jd_text"),
                                                 "id variant, value variant, _corrupt string",
                                                 _LENIENT_OPTIONS))
    readable = (F.col("_jd_text").isNotNull() & (F.length(F.trim(F.col("_jd_text"))) > 0)
                & F.col("_jd_parsed").isNotNull() & F.col("_jd_parsed._corrupt").isNull())
    # An absent field is SQL null; a JSON null is a variant null, so presence needs no key list.
    has_both = F.col("_jd_parsed.id").isNotNull() & F.col("_jd_parsed.value").isNotNull()
    df = df.withColumns({"fallback": ~(readable & has_both),
                         "_jd_idx": F.col("_jd_parsed.id"), "_jd_valx": F.col("_jd_parsed.value")})
    df = df.withColumns({"_jd_id_t": _type_of(F.col("_jd_idx")), "_jd_val_t": _type_of(F.col("_jd_valx")),
                         "_jd_vtext": F.try_variant_get(F.col("_jd_valx"), "$", "string")})
    idx, valx, id_t, val_t, vtext = (F.col("_jd_idx"), F.col("_jd_valx"), F.col("_jd_id_t"),
                                     F.col("_jd_val_t"), F.col("_jd_vtext"))
    rid = (F.when(idx.isNull() | (id_t == "VOID"), F.lit("null"))
           .when(id_t.startswith("OBJECT") | id_t.startswith("ARRAY"), F.lit(""))
           .otherwise(F.try_variant_get(idx, "$", "string")))
    rval = (F.when(_is_number_type(val_t), F.try_variant_get(valx, "$", "double"))
            .when((val_t == "STRING") & vtext.rlike(DECIMAL_TEXT), vtext.try_cast("double"))
            .when(val_t == "BOOLEAN", F.when(F.try_variant_get(valx, "$", "boolean"), F.lit(1.0))
                  .otherwise(F.lit(0.0))))
    fb = F.col("fallback")
    df = df.withColumns({
        "id": F.when(fb, F.lit(FALLBACK_ID)).otherwise(rid),
        value_out: F.when(fb, F.lit(0.0)).otherwise(F.coalesce(rval, F.lit(0.0))).cast("double"),
    })
    return observe_rejects(_drop_temps(df), F.col("fallback"), "reading_fallback")
