"""Hand-written inputs and outputs for values that ordinary data rarely holds. All messages are made up."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.keys import distinct_ids, stable_id
from ledgerline.functions.numbers import parse_integer
from ledgerline.jobs.normalized import load_store
from ledgerline.jobs.warehouse import summary_of
from ledgerline.plans import reports
from ledgerline.plans.cleaning import clean_messages, decode_messages, quarantine_rows
from ledgerline.schemas import SALES_COLUMNS
from ledgerline.session import fresh_name
from ledgerline.sources.files import read_csv_text

MESSAGE = "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, msg_value binary"
DAY = datetime.datetime(2026, 3, 2)


def messages(spark, *texts):
    rows = [("t", 0, i, DAY, t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE)


@pytest.mark.parametrize("text, reason", [
    ('{"Row ID": "1"} trailing', "not_json"),
    ('{"Row ID": "1"} {"Row ID": "2"}', "not_json"),
    ('{"Row ID": "1"}, {"Row ID": "2"}', "not_json"),
    ('{"Row ID": "1"}] x', "not_json"),
    ("{'Row ID': '1'}", "not_json"),
    ('[{"Row ID": "1"}]', "not_object"),
    ("null", "not_object"),
    ("12", "not_object"),
    ("", "empty"),
])
def test_only_one_whole_object_decodes(spark, text, reason):
    given = messages(spark, text)
    assert decode_messages(given).first().row_id is None
    assert [r.reason for r in quarantine_rows(given).collect()] == [reason]


def test_numbers_keep_their_text(spark):
    given = messages(spark, '{"Sales": 12.50, "Profit": 1e2, "Discount": 0.10, "Quantity": 7, "Row ID": NaN, '
                            '"City": "\\"NaN\\"", "State": "x \\"Sales\\": 5, y", "extra": 1.0}')
    row = decode_messages(given).first()
    assert (row.sales, row.profit, row.discount, row.quantity, row.row_id) == ("12.50", "1e2", "0.10", "7", "NaN")
    assert (row.city, row.state) == ('"NaN"', 'x "Sales": 5, y')
    assert quarantine_rows(given).count() == 0


def test_a_final_line_feed_is_no_digit(spark):
    values = spark.createDataFrame([("7\n",), (" 7 ",)], "v string").select(parse_integer(F.col("v")).alias("v"))
    assert [r.v for r in values.collect()] == [None, 7]


def test_a_huge_value_shows_in_the_sum(spark):
    line = {"Order ID": "O", "Order Date": "1-2-2023", "Customer ID": "C", "Product ID": "P", "Market": "M", "Region": "R"}
    clean = clean_messages(messages(spark, *[json.dumps({**line, "Sales": s}) for s in ("1e30", "2.5", "0.1")]))
    assert summary_of(clean).first().sales == 1e30
    assert reports.market_region_sales(clean).first().sales == 1e30
    assert reports.customer_lifetime_totals(clean).first().sales == 1e30
    endless = clean_messages(messages(spark, json.dumps({**line, "Sales": "1e999"})))
    assert summary_of(endless).first().sales == float("inf")


def test_rows_that_share_an_id_get_their_own(spark):
    rows = spark.createDataFrame([(5, "a"), (5, "b"), (6, "c")], "id bigint, k string")
    ids = {r.k: r.id for r in distinct_ids(rows, "id", ["k"]).collect()}
    assert ids["a"] == 5 and ids["c"] == 6 and len(set(ids.values())) == 3
    many = spark.range(20_000).select(stable_id(F.col("id")).alias("i")).agg(F.min("i"), F.max("i"), F.countDistinct("i")).first()
    assert many[0] < -(1 << 62) and many[1] > 1 << 62 and many[2] == 20_000


def test_csv_fields_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n"1\n2",x\n3,y\n')
    assert sorted(map(tuple, read_csv_text(spark, str(tmp_path)).collect())) == [("1\n2", "x"), ("3", "y")]


def test_an_export_without_rows_loads_as_zeros(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in SALES_COLUMNS))
    assert {r.rows_written for r in load_store(spark, empty, fresh_name("empty_store")).collect()} == {0}


def test_sales_by_segment_at_the_time(spark):
    rows = [("C", "Consumer", datetime.date(2022, 1, 1), 1.5, 1.0), ("C", "Corporate", datetime.date(2022, 5, 1), 2.0, 0.5),
            ("D", "Corporate", datetime.date(2022, 6, 1), 3.0, 0.0), ("D", "Corporate", None, 9.0, 9.0)]
    clean = spark.createDataFrame(rows, "customer_id string, segment string, order_date date, sales double, profit double")
    assert sorted(map(tuple, reports.sales_by_segment_year(clean).collect())) == [
        (2022, "Consumer", 1.5, 1.0, 1), (2022, "Corporate", 5.0, 0.5, 2)]


@pytest.mark.parametrize("block", [1, 2, 100])
def test_late_messages_across_blocks(spark, block):
    seconds = {0: [10, 5, 10, 12, 11, 3], 1: [1, 2]}
    rows = [("t", p, i, DAY + datetime.timedelta(seconds=s)) for p, stamps in seconds.items() for i, s in enumerate(stamps)]
    given = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp")
    late = {(r.msg_partition, r.msg_offset): r.late_us // 1_000_000 for r in reports.late_messages(given, block).collect()}
    assert late == {(0, 1): 5, (0, 4): 1, (0, 5): 9}
