"""Customer history, baskets, cohorts, delivery checks and sector trading: SQL over the raw tables and built rows.

Customers, products and messages below are made up for the test.
"""

import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from ledgerline.jobs import reports, warehouse
from ledgerline.operators.ranks import rank_bounds, rank_score
from ledgerline.plans import baskets, customers, delivery
from ledgerline.plans.cleaning import decode_messages
from ledgerline.schemas import MESSAGE_SCHEMA, RAW_SALES_SCHEMA, SALES_COLUMNS
from ledgerline.sinks.topic import sales_messages_of
from tests.conftest import data_dir


@pytest.mark.parametrize("values", [[], [3], [1, 2], [5] * 9, [1, 1, 1, 1, 1, 1, 2], [7, 7, 8, None, 9, 9, 9, 12], list(range(103))])
def test_scores_by_rank(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(4)
    score = rank_score("v", rank_bounds(rows, "v", 5))
    known = [v for v in values if v is not None]
    want = {v: 1 + 5 * sum(o < v for o in known) // len(known) for v in known}
    assert {r.v: r.s for r in rows.where("v is not null").select("v", score.alias("s")).collect()} == want


def test_ledger_entries_add_up_to_the_lines_as_last_sent(spark):
    totals = lambda rows: {tuple(r)[:3]: tuple(r)[3:] for r in rows.groupBy("order_date", "customer_id", "product_id").agg(
        F.sum("quantity"), F.sum(F.col("sales").cast("decimal(30,4)")), F.sum(F.col("profit").cast("decimal(30,4)"))).collect()}
    entries = totals(reports.sales_ledger(spark, data_dir("sf0.01")))
    lines = totals(reports.dedupe_resent_lines(spark, data_dir("sf0.01")))
    assert {k: v for k, v in entries.items() if any(v)} == {k: v for k, v in lines.items() if any(v)}


def _day(n):
    return datetime.date(2024, 1, 1) + datetime.timedelta(n)


def _history(spark, lines):
    rows = spark.createDataFrame(lines, "customer_id string, segment string, order_date date, row_id bigint")
    return {(r.customer_id, r.valid_from): (r.segment, r.valid_to) for r in customers.customer_history(rows).collect()}


def test_a_customer_who_returns_to_a_segment_gets_a_new_period(spark):
    lines = [("c", "Consumer", _day(0), 1), ("c", " consumer", _day(3), 2), ("c", "Corporate", _day(5), 3),
             ("c", "Consumer", _day(5), 2), ("c", "Consumer", _day(9), 4), ("c", "NULL", _day(7), 9),
             ("C", "Home Office", _day(1), None), ("C", "Corporate", _day(1), None), (" ", "Consumer", _day(1), 1),
             ("c", "Home Office", None, 8)]
    want = {("c", _day(0)): ("Consumer", _day(4)), ("c", _day(5)): ("Corporate", _day(8)), ("c", _day(9)): ("Consumer", None),
            ("C", _day(1)): ("Home Office", None)}
    assert _history(spark, lines) == want
    assert _history(spark, lines[::-1] * 2) == want


def test_periods_of_a_customer_meet_without_gap_or_overlap(spark):
    rows = warehouse.build_customer_history(spark, data_dir("sf0.01")).orderBy("customer_id", "valid_from").collect()
    assert len({r.customer_id for r in rows}) < len(rows)
    for a, b in zip(rows, rows[1:]):
        if a.customer_id == b.customer_id:
            assert b.valid_from - a.valid_to == datetime.timedelta(1) and a.segment.strip().lower() != b.segment.strip().lower()
        else:
            assert a.valid_to is None
    assert rows[-1].valid_to is None


@pytest.mark.parametrize("block", [1, 3, 500])
def test_a_large_order_is_paired_in_blocks_without_losing_a_pair(spark, block):
    orders = {"large": [f"p{i}" for i in range(40)], "small": ["p1", "p2", "other"], "single": ["p1"]}
    rows = [(o, p) for o, ps in orders.items() for p in ps]
    got = baskets.products_together(spark.createDataFrame(rows, "order_id string, product_id string"), block).collect()
    want = {}
    for ps in orders.values():
        for pair in combinations(sorted(ps), 2):
            want[pair] = want.get(pair, 0) + 1
    alone = {p: sum(p in ps for ps in orders.values()) for _, p in rows}
    assert len(got) == len(want)
    assert {(r.product_a, r.product_b): (r.orders, r.orders_a, r.orders_b) for r in got} == {
        (a, b): (n, alone[a], alone[b]) for (a, b), n in want.items()}


def _line(row_id, **texts):
    return tuple(row_id if c == "row_id" else texts.get(c, "") for c in SALES_COLUMNS)


def _as_topic(spark, export):
    return decode_messages(sales_messages_of(export).select(
        F.lit("t").alias("topic"), F.lit(0).alias("msg_partition"), F.lit(0).alias("msg_offset"), "msg_value"))


def test_an_export_that_arrived_whole_has_no_differences(spark):
    export = spark.createDataFrame([_line("1", sales="261.9"), _line("1", sales="5"), _line("2", city="Jöss"), _line(None)],
                                   RAW_SALES_SCHEMA)
    assert delivery.delivery_differences(export, _as_topic(spark, export.union(export))).count() == 0


def test_differences_in_digits_and_undecodable_messages_show(spark):
    export = spark.createDataFrame([_line("1", sales="261.9"), _line("1", sales="5"), _line("3", city="ab", state="c")],
                                   RAW_SALES_SCHEMA)
    sent = spark.createDataFrame([_line("1", sales="261.90"), _line("1", sales="5"), _line("3", city="a", state="bc")],
                                 RAW_SALES_SCHEMA)
    broken = decode_messages(spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate([b"ping", None, b"[]"])],
                                                   MESSAGE_SCHEMA))
    found = delivery.delivery_differences(export, _as_topic(spark, sent).unionByName(broken)).collect()
    assert {tuple(r) for r in found} == {("1", 2, 1, 1), ("3", 1, 1, 1), ("", 0, 0, 1)}


def test_first_month_counts_the_whole_cohort(spark):
    rows = reports.customer_cohort_retention(spark, data_dir("sf0.01")).collect()
    assert {r.customers == r.cohort_size for r in rows if r.months_later == 0} == {True}
    lines = [("a", _day(0)), ("a", _day(0)), ("a", _day(400)), ("b", _day(30)), (None, _day(31)), ("NULL", None)]
    clean = spark.createDataFrame(lines, "customer_id string, order_date date")
    assert {tuple(r) for r in customers.cohort_retention(clean).collect()} == {
        (_day(0), 0, 2, 2), (_day(0), 13, 2, 1), (_day(31), 0, 1, 1)}
