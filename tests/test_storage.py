"""Range reads, the raw zone, compaction of upsert logs and partition-wise upserts on built rows.

Messages and quotes below are made up for the test.
"""

import datetime
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerline.jobs.streams import run_archive
from ledgerline.jobs.warehouse import MART_DB, build_warehouse, declare_mart, refresh_mart
from ledgerline.plans.cleaning import clean_messages
from ledgerline.schemas import MESSAGE_SCHEMA
from ledgerline.session import fresh_name
from ledgerline.sinks.tables import ensure_database
from ledgerline.sources.messages import message_files
from ledgerline.sources.ranges import range_conditions, read_table_by_ranges, replace_clustered_table
from ledgerline.streaming.raw_zone import read_raw_zone, start_archive_stream
from ledgerline.streaming.upsert_log import batch_writer, read_current
from tests.conftest import data_dir


@pytest.mark.parametrize("low,high,count", [(0, 10, 1), (0, 10, 3), (3, 7, 50), (5, 5, 4), (-9, -2, 2), (0.5, 7.25, 3)])
def test_any_bounds_read_every_row_once(spark, low, high, count):
    ensure_database(spark, "ranges_test")
    table = f"ranges_test.{fresh_name('t')}"
    rows = [(k, v) for k in [None, -5, 0, 3, 5, 5, 7, 10, 99] for v in ["a", "a", None]]
    replace_clustered_table(spark.createDataFrame(rows, "k bigint, v string"), table, "k")
    got = read_table_by_ranges(spark, table, "k", low, high, count)
    assert got.schema == spark.table(table).schema
    assert Counter(map(tuple, got.collect())) == Counter(rows)


def test_ranges_need_a_count_and_ordered_finite_bounds(spark):
    for bad in [(0, 1, 0), (2, 1, 3), (0, float("nan"), 2)]:
        with pytest.raises(ValueError):
            range_conditions("k", *bad)
    assert len(range_conditions("k", 0, 1000, 7)) == 7


ODD_VALUES = [b'{"Row ID": "1"}', b"\xff\xfe not text", b"", None, b"ping", b'{"Row ID": "1"}']


def _messages(spark, folder, start):
    ts = datetime.datetime(2026, 3, 2, 23, 59, 59, 123456)
    rows = [("t", 0, start + i, ts + datetime.timedelta(hours=i), b"k" if i else None, v) for i, v in enumerate(ODD_VALUES)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return rows


def _plain(rows):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows), key=lambda r: r[2])


def test_raw_zone_survives_a_stop_in_mid_batch(spark):
    base = tempfile.mkdtemp(prefix="raw-")
    topic, zone, ck = f"{base}/topic", f"{base}/raw", f"{base}/ck"
    sent = _messages(spark, topic, 0)
    assert _plain(run_archive(spark, message_files(spark, topic), zone, ck).collect()) == _plain(sent)
    sent += _messages(spark, topic, 10)
    # The second batch writes some of its messages, then fails.
    failing = message_files(spark, topic).withColumn("msg_offset", F.when(
        F.col("msg_offset") == 15, F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(F.col("msg_offset")))
    with pytest.raises(Exception, match="stopped"):
        start_archive_stream(failing, zone, ck, bounded=True).awaitTermination()
    assert len(read_raw_zone(spark, zone).collect()) == 6
    assert _plain(run_archive(spark, message_files(spark, topic), zone, ck).collect()) == _plain(sent)
    days = read_raw_zone(spark, zone, datetime.date(2026, 3, 3), datetime.date(2026, 3, 3))
    assert {r.msg_offset for r in days.collect()} == {1, 2, 3, 4, 5, 11, 12, 13, 14, 15}


def test_cleaning_the_raw_zone_equals_cleaning_the_topic(spark):
    base = tempfile.mkdtemp(prefix="raw-clean-")
    topic = spark.read.parquet(f"{data_dir('odd')}/sales_messages.parquet")
    raw = run_archive(spark, message_files(spark, f"{data_dir('odd')}/sales_messages.parquet*"), f"{base}/raw", f"{base}/ck")
    assert Counter(map(tuple, clean_messages(raw).collect())) == Counter(map(tuple, clean_messages(topic).collect()))


def test_compaction_keeps_the_latest_rows_and_a_short_tail(spark):
    target = tempfile.mkdtemp(prefix="log-") + "/log"
    schema = "k string, n bigint"
    empty = spark.createDataFrame([], schema)
    write = batch_writer(target, ["k"], tail_batches=3)
    want = {}
    for batch in range(8):
        rows = {f"k{batch % 5}": batch, "all": batch}
        want |= rows
        df = spark.createDataFrame(list(rows.items()), schema)
        write(df, batch)
        if batch in (3, 5):
            write(df, batch)  # a rerun after a failure
        current = read_current(spark, target, ["k"], empty.schema)
        assert {r.k: r.n for r in current.collect()} == want
    assert len(current.inputFiles()) < 8


def test_a_compaction_that_stops_halfway_loses_nothing(spark):
    target = tempfile.mkdtemp(prefix="log-stop-") + "/log"
    row = spark.createDataFrame([("a", 1)], "k string, n bigint")
    write = batch_writer(target, ["k"], tail_batches=2)
    write(row, 0)
    write(row, 1)
    # Files of a snapshot whose writer stopped before it ended.
    spark.createDataFrame([("half", 0)], "k string, n bigint").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/snapshots/before=2")
    assert [tuple(r) for r in read_current(spark, target, ["k"], row.schema).collect()] == [("a", 1)]
    write(spark.createDataFrame([("b", 2)], "k string, n bigint"), 2)
    assert {tuple(r) for r in read_current(spark, target, ["k"], row.schema).collect()} == {("a", 1), ("b", 2)}


def test_long_categories_reach_the_mart(spark):
    topic = spark.createDataFrame(
        [("t", 0, 0, None, None, ('{"Row ID": "1", "Order ID": "o", "Order Date": "1-2-2024", "Category": "' + "x" * 51 + '"}').encode())],
        MESSAGE_SCHEMA)
    star = build_warehouse(spark, clean_messages(topic), "mart_test")
    assert refresh_mart(spark, star, f"{MART_DB}.{fresh_name('wide')}").first().category == "x" * 51
    narrow = declare_mart(spark, f"{MART_DB}.{fresh_name('narrow')}", text_width=50)
    with pytest.raises(Exception, match="length limitation: 50"):
        refresh_mart(spark, star, narrow)
