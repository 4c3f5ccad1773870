"""Strict JSON decoding helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A text is parsed as the first element of an array that ends in this one. Only
# a text that is a single JSON value leaves exactly these two elements.
_END = "_end"
_STRICT = {"allowSingleQuotes": "false"}
_NUMBER = r"-?(?:(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?|Infinity)|NaN"


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f', {{"{_END}": "1"}}]'))


def quote_numbers(text: Column, fields: list[str]) -> Column:
    """Put quotes around bare numbers of ``fields``, which the parser would rewrite (12.50 as 12.5).

    Few texts hold any, so a cheap search for a number after a colon comes first.
    """
    names = "|".join(re.escape(f).replace(r"\ ", " ") for f in fields)
    quoted = F.regexp_replace(text, rf'("(?:{names})"\s*:\s*)({_NUMBER})(?=\s*[,}}])', '$1"$2"')
    return F.when(text.rlike(r'"[ \t\r\n]*+:[ \t\r\n]*+[-0-9NI]'), quoted).otherwise(text)


def parse_object(text: Column, fields: list[str]) -> Column:
    """Parse ``text`` as one JSON object and return a struct of its ``fields``; null when it is none.

    Every field is read as text: a JSON string gives its value, a number or
    boolean its literal as written.  Trailing text, a second object and single
    quotes make the text no object.
    """
    if fields:
        text = quote_numbers(text, fields)
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*fields, _END]]))
    parsed = F.from_json(_wrapped(text), schema, _STRICT)
    # Inside a one-element array the parsed value is used three times but computed once.
    only = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & F.get(p, 1)[_END].isNotNull(), F.get(p, 0)))
    return F.get(only, 0)


def is_json(text: Column) -> Column:
    """True when the text is one JSON value of any kind."""
    parsed = F.from_json(_wrapped(text), T.ArrayType(T.StringType()), _STRICT)
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, 1).contains(_END), F.lit(False))


def json_kind(text: Column) -> Column:
    """'empty', 'not_json', 'not_object' or null (an object) for a text value."""
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_json"))
        .when(parse_object(text, []).isNotNull(), F.lit(None).cast("string"))
        .when(is_json(text), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
