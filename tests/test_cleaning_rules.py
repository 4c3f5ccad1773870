"""Cleaning and decoding rules on small hand-built messages, odd ones included.

All messages below are made up for the test.
"""

import datetime
import json

import pytest

from ledgerline.plans.cleaning import clean_lines, clean_messages, decode_messages, quarantine_rows
from ledgerline.schemas import MESSAGE_SCHEMA, SALES_HEADERS

BASE = {h: "" for h, _ in SALES_HEADERS} | {
    "Row ID": "7", "Order ID": "O-1", "Order Date": "5-3-2020", "Ship Date": "7/3/2020",
    "Customer ID": "C-1", "Product ID": "P-1", "Sales": "10.50", "Quantity": "2",
    "Discount": "0.1", "Profit": "-3.25", "Shipping Cost": "1.5",
}


def _messages(spark, values):
    ts = datetime.datetime(2026, 3, 2, 0, 0, 0)
    rows = [("t", 0, i, ts, None, v if v is None or isinstance(v, bytes) else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _line(**changes):
    return json.dumps(BASE | changes)


def _clean_one(spark, text):
    return clean_messages(_messages(spark, [text])).collect()[0]


def test_typical_line(spark):
    r = _clean_one(spark, _line())
    assert r.row_id == 7 and r.quantity == 2
    assert r.order_date == datetime.date(2020, 3, 5) and r.ship_date == datetime.date(2020, 3, 7)
    assert r.sales == 10.5 and r.profit == 3.25 and r.discount == 0.1
    assert r.segment == "NULL" and r.city == "NULL"


@pytest.mark.parametrize("raw,expected", [
    ("", 0.0), ("n/a", 0.0), ("NaN", 0.0), ("1,200.5", 0.0), (" 12.5 ", 12.5), ("1e2", 100.0), ("-5", 0.0),
])
def test_sales_rule(spark, raw, expected):
    assert _clean_one(spark, _line(Sales=raw)).sales == expected


@pytest.mark.parametrize("raw,expected", [(" 7 ", 7), ("-2", -2), ("3.7", 0), ("3.0", 0), ("n/a", 0), ("", 0)])
def test_quantity_rule(spark, raw, expected):
    assert _clean_one(spark, _line(Quantity=raw)).quantity == expected


@pytest.mark.parametrize("raw,expected", [
    ("5-3-2020", datetime.date(2020, 3, 5)), ("05-03-2020", datetime.date(2020, 3, 5)),
    ("5/3/2020", None), ("31-2-2020", None), ("5-3-20", None), (" 5-3-2020", None), ("unknown", None),
])
def test_order_date_rule(spark, raw, expected):
    assert _clean_one(spark, _line(**{"Order Date": raw})).order_date == expected


@pytest.mark.parametrize("raw,expected", [(None, "NULL"), ("", "NULL"), ("   ", "NULL"), ("\t", "\t"), (" x ", " x ")])
def test_text_sentinel(spark, raw, expected):
    assert _clean_one(spark, _line(Segment=raw)).segment == expected


def test_numbers_keep_their_literal_text(spark):
    # A hand-written object with bare numbers, NaN and an extra key.
    text = '{"Row ID": 261, "Sales": 261.96, "Quantity": 7, "Profit": NaN, "Extra": "x"}'
    d = decode_messages(_messages(spark, [text])).collect()[0]
    assert (d.row_id, d.sales, d.quantity, d.profit) == ("261", "261.96", "7", "NaN")
    assert d.order_id is None


@pytest.mark.parametrize("text,reason", [
    (None, "empty"), ("", "empty"), ("ping", "not_json"), ('{"Row ID": "5", "Order', "not_json"),
    ("[1,2,3]", "not_object"), ("null", "not_object"), ('"text"', "not_object"), ("{}", None),
])
def test_malformed_messages(spark, text, reason):
    msgs = _messages(spark, [text])
    decoded = decode_messages(msgs).collect()[0]
    if reason is not None:
        assert all(decoded[name] is None for _, name in SALES_HEADERS)
    clean = clean_messages(msgs).collect()[0]
    assert clean.sales == 0.0 and clean.order_id == "NULL" and clean.row_id is None
    got = [r.reason for r in quarantine_rows(msgs).collect()]
    assert got == ([] if reason is None else [reason])


def test_invalid_utf8_is_quarantined_with_replacement(spark):
    msgs = _messages(spark, [b'{"Row ID": "\xff"}'])
    rows = quarantine_rows(msgs).collect()
    assert [r.reason for r in rows] == ["not_json"]
    assert "�" in rows[0].value_text


def test_cleaning_keeps_every_row(spark):
    texts = [_line(), "ping", None, _line(Sales="-1"), _line()]
    assert clean_messages(_messages(spark, texts)).count() == len(texts)


def test_extra_date_forms_are_opt_in(spark):
    msgs = _messages(spark, [_line(**{"Order Date": "2021-03-05"}), _line(**{"Order Date": "5/3/2021"})])
    default = [r.order_date for r in clean_messages(msgs).collect()]
    assert default == [None, None]
    wider = clean_lines(decode_messages(msgs), date_forms={"order_date": [("ymd", "-"), ("dmy", "/")]})
    assert [r.order_date for r in wider.collect()] == [datetime.date(2021, 3, 5), datetime.date(2021, 3, 5)]
