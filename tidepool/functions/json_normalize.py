"""Re-print message JSON compactly and canonically.

The rules are those of a tree-model JSON mapper that parses and prints again:

* the first JSON value of the text is printed without white space; text
  after it is ignored;
* object keys keep their first-appearance order; a repeated key keeps its
  first position and its last value;
* integers print as integers; other numbers as doubles in shortest
  round-trip form with at least one decimal, switching to exponent form
  (``1.0E7``) at 10 million and above or below 0.001;
* strings escape quote, backslash and control characters; other characters
  are kept as they are;
* empty (or blank) text gives the empty string; malformed text, single
  quotes and null give null.

Spark's JSON printers either sort keys (``to_json`` of a variant) or keep
duplicate keys and single quotes (``get_json_object``), so the printer is a
small Arrow-batched pandas UDF; the parse itself is Python's C JSON scanner.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def new_decoder() -> json.JSONDecoder:
    """A JSON parser that rejects NaN and Infinity, which are not JSON."""
    return json.JSONDecoder(object_pairs_hook=dict, parse_constant=_reject_constant)


_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\t": "\\t", "\n": "\\n",
                  "\f": "\\f", "\r": "\\r"}


def _escape_char(ch: str) -> str:
    if ch in _SHORT_ESCAPES:
        return _SHORT_ESCAPES[ch]
    code = ord(ch)
    if code < 0x20 or 0xD800 <= code <= 0xDFFF:
        return "\\u%04X" % code
    return ch


def quote_json(s: str) -> str:
    if s.isprintable() and '"' not in s and "\\" not in s:
        return '"' + s + '"'
    return '"' + "".join(_escape_char(c) for c in s) + '"'


def format_double(x: float) -> str:
    """A double as text: shortest round-trip digits, at least one decimal, exponent outside [1e-3, 1e7)."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign = "-" if x < 0 else ""
    ax = abs(x)
    parts = Decimal(repr(ax)).normalize().as_tuple()
    digits = "".join(map(str, parts.digits))
    exp10 = len(digits) + parts.exponent - 1  # value = d.ddd * 10**exp10
    if 1e-3 <= ax < 1e7:
        if exp10 < 0:
            return f"{sign}0.{'0' * (-exp10 - 1)}{digits}"
        whole = digits[:exp10 + 1].ljust(exp10 + 1, "0")
        return f"{sign}{whole}.{digits[exp10 + 1:] or '0'}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def print_json(node) -> str:
    if node is None:
        return "null"
    if node is True:
        return "true"
    if node is False:
        return "false"
    if isinstance(node, int):
        return str(node)
    if isinstance(node, float):
        return format_double(node)
    if isinstance(node, str):
        return quote_json(node)
    if isinstance(node, list):
        return "[" + ",".join(print_json(v) for v in node) + "]"
    return "{" + ",".join(quote_json(k) + ":" + print_json(v) for k, v in node.items()) + "}"


_JSON_WS = " \t\n\r"


def normalize_text(text: str | None, decoder: json.JSONDecoder | None = None) -> str | None:
    """Canonical compact form of the first JSON value in ``text``."""
    if text is None:
        return None
    body = text.lstrip(_JSON_WS)
    if not body:
        return ""
    try:
        node, _ = (decoder or new_decoder()).raw_decode(body)
    except (ValueError, RecursionError):
        return None
    return print_json(node)


@F.pandas_udf(StringType())
def _normalize_udf(texts: pd.Series) -> pd.Series:
    decoder = new_decoder()
    return texts.map(lambda t: normalize_text(t, decoder), na_action="ignore").astype(object)


def normalize_json(text: Column) -> Column:
    """Column expression: canonical JSON of a text column (see module doc)."""
    return _normalize_udf(text)
