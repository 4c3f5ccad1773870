"""Round trips through the sinks, atomic refresh, and stream restarts on built rows.

Text values and messages below are made up for the test.
"""

import datetime
import json
import tempfile
import time

import pytest

from ledgerline.jobs.streams import (
    declare_customer_store, quarantine_zone, run_clean_stream, run_customer_upserts, sales_stream,
)
from ledgerline.schemas import MESSAGE_SCHEMA, SALES_HEADERS
from ledgerline.session import fresh_name
from ledgerline.sinks.tables import declare_table, ensure_database, refresh_table, replace_table
from ledgerline.sources.files import read_sales_export
from ledgerline.sources.messages import message_files
from ledgerline.streaming.sales import (
    read_hourly_sales, read_processed, read_sales_summary, start_clean_stream, start_dedupe_stream,
    start_hourly_sales, start_quarantine_stream, start_sales_summary,
)
from tests.conftest import data_dir

ODD_TEXT = ['x "y", z', "  padded  ", "\ttab", "Jöss Váscroft", "00501", "a,b", '""', "NULL"]


def test_sales_export_reads_quoted_fields(spark):
    path = tempfile.mkdtemp(prefix="export-") + "/export.csv"
    headers = [h for h, _ in SALES_HEADERS]
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(f'"{h}"' for h in headers) + "\n")
        f.write(",".join(['"1"', '"x ""y"", z"'] + ['""'] * 22) + "\n")
    row = read_sales_export(spark, path).collect()[0]
    assert row.row_id == "1" and row.order_id == 'x "y", z' and row.order_date == ""


def test_refresh_keeps_old_rows_when_a_value_is_too_wide(spark):
    ensure_database(spark, "refresh_test")
    table = f"refresh_test.{fresh_name('t')}"
    declare_table(spark, table, [("k", "BIGINT"), ("v", "VARCHAR(5)")])
    refresh_table(spark.createDataFrame([(1, "old")], "k bigint, v string"), table)
    with pytest.raises(Exception):
        refresh_table(spark.createDataFrame([(2, "much too wide")], "k bigint, v string"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "old")]
    refresh_table(spark.createDataFrame([(3, "new")], "k bigint, v string"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(3, "new")]
    # The declared width is still in force.
    with pytest.raises(Exception, match="length limitation: 5"):
        spark.createDataFrame([(4, "much too wide")], "k bigint, v string").write.insertInto(table)


def _write_messages(spark, folder, offsets):
    ts = datetime.datetime(2026, 3, 2)
    rows = [("t", 0, o, ts, None, json.dumps({"Row ID": str(o), "Sales": "1.5"}).encode()) for o in offsets]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def test_clean_stream_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="resume-")
    topic, zone, ck = f"{base}/topic", f"{base}/zone", f"{base}/ck"
    _write_messages(spark, topic, range(0, 10))
    assert run_clean_stream(spark, message_files(spark, topic), zone, ck).count() == 10
    _write_messages(spark, topic, range(10, 25))
    out = run_clean_stream(spark, message_files(spark, topic), zone, ck)
    assert out.count() == 25
    assert out.select("msg_offset").distinct().count() == 25
    again = run_clean_stream(spark, message_files(spark, topic), zone, ck)
    assert again.count() == 25
    assert sorted(r.row_id for r in again.collect()) == list(range(25))


def test_quarantine_and_zone_cover_every_message_once(spark):
    base = tempfile.mkdtemp(prefix="quarantine-")
    topic = f"{base}/topic"
    _write_messages(spark, topic, range(0, 6))
    ts = datetime.datetime(2026, 3, 2)
    # Made-up malformed payloads: plain text, an array, a truncated object, nothing.
    bad = [("t", 0, 100 + i, ts, None, v) for i, v in enumerate([b"ping", b"[1]", b'{"Row ID": "1', None])]
    spark.createDataFrame(bad, MESSAGE_SCHEMA).write.mode("append").parquet(topic)
    start_quarantine_stream(message_files(spark, topic), f"{base}/zone", f"{base}/q", f"{base}/ck", True).awaitTermination()
    good = {r.msg_offset for r in quarantine_zone(spark, f"{base}/zone").collect()}
    quarantined = {r.msg_offset: r.reason for r in spark.read.parquet(f"{base}/q").collect()}
    assert good == set(range(6))
    assert quarantined == {100: "not_json", 101: "not_object", 102: "not_json", 103: "empty"}


def test_stream_stopped_at_any_point_then_resumed_has_each_message_once(spark):
    base = tempfile.mkdtemp(prefix="stop-")
    topic, zone, ck = f"{base}/topic", f"{base}/zone", f"{base}/ck"
    for start in range(0, 40, 5):
        _write_messages(spark, topic, range(start, start + 5))
    running = start_clean_stream(message_files(spark, topic, max_files_per_trigger=1), zone, ck)
    time.sleep(3)
    running.stop()
    start_clean_stream(message_files(spark, topic), zone, ck, bounded=True).awaitTermination()
    offsets = [r.msg_offset for r in read_processed(spark, zone).collect()]
    assert sorted(offsets) == list(range(40))


def test_dedupe_within_a_wide_window_equals_exact_dedupe(spark):
    results = []
    for within in [None, "30 days"]:
        base = tempfile.mkdtemp(prefix="dedupe-")
        start_dedupe_stream(sales_stream(spark, data_dir("odd")), f"{base}/zone", f"{base}/ck", True, within).awaitTermination()
        results.append(sorted(map(tuple, read_processed(spark, f"{base}/zone").drop("topic", "msg_partition", "msg_offset").collect()),
                              key=repr))
    assert results[0] == results[1]


def test_customer_store_is_current_after_every_run(spark):
    base = tempfile.mkdtemp()
    table = declare_customer_store(spark, f"dwh.{fresh_name('customers')}")
    for n in range(1, 4):
        line = json.dumps({"Row ID": str(n), "Customer ID": f"C{n}", "Customer Name": "Made Up", "Segment": "Consumer"})
        rows = [("sales", 0, n, datetime.datetime(2024, 1, 1), None, line.encode())]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{base}/topic")
        stored = run_customer_upserts(spark, message_files(spark, f"{base}/topic"), table, f"{base}/checkpoint")
        assert sorted(r.customer_id for r in stored.collect()) == [f"C{i}" for i in range(1, n + 1)]


def test_earlier_results_stay_readable_after_refresh_and_replace(spark):
    ensure_database(spark, "refresh_test")
    table = f"refresh_test.{fresh_name('t')}"
    declare_table(spark, table, [("k", "VARCHAR(3)")])
    for change in (refresh_table, replace_table):
        change(spark.createDataFrame([("a",)], "k string"), table)
        before = spark.table(table)
        change(spark.createDataFrame([("b",)], "k string"), table)
        assert [r.k for r in before.collect()] == ["a"]
        assert [r.k for r in spark.table(table).collect()] == ["b"]
    with pytest.raises(Exception):
        refresh_table(spark.createDataFrame([("too long",)], "k string"), table)
    assert [r.k for r in spark.table(table).collect()] == ["b"]


def test_parquet_zone_holds_the_same_rows_as_the_json_zone(spark):
    rows = {}
    for fmt in ["json", "parquet"]:
        base = tempfile.mkdtemp(prefix=f"zone-{fmt}-")
        start_clean_stream(sales_stream(spark, data_dir("odd")), f"{base}/zone", f"{base}/ck", True, fmt).awaitTermination()
        rows[fmt] = sorted(map(tuple, read_processed(spark, f"{base}/zone", fmt).collect()), key=repr)
    assert rows["json"] == rows["parquet"]


def test_streams_over_an_empty_topic_return_no_rows(spark):
    base = tempfile.mkdtemp(prefix="empty-")
    topic = f"{base}/topic"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(topic)
    start_hourly_sales(message_files(spark, topic), f"{base}/h", f"{base}/ck1", True).awaitTermination()
    start_sales_summary(message_files(spark, topic), f"{base}/s", f"{base}/ck2", True).awaitTermination()
    assert read_hourly_sales(spark, f"{base}/h").count() == 0
    assert read_sales_summary(spark, f"{base}/s").count() == 0


def test_files_outside_the_commit_log_are_not_read(spark):
    base = tempfile.mkdtemp(prefix="uncommitted-")
    topic, zone, ck = f"{base}/topic", f"{base}/zone", f"{base}/ck"
    _write_messages(spark, topic, range(0, 4))
    run_clean_stream(spark, message_files(spark, topic), zone, ck)
    # A made-up stray file, as an uncommitted batch would leave behind.
    with open(f"{zone}/part-stray.json", "w", encoding="utf-8") as f:
        f.write(json.dumps({"topic": "t", "msg_partition": 0, "msg_offset": 999}) + "\n")
    assert sorted(r.msg_offset for r in read_processed(spark, zone).collect()) == [0, 1, 2, 3]
