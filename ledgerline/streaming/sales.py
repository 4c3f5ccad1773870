"""Streaming jobs over the sales topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.json import json_kind
from ledgerline.functions.money import money_sum
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.cleaning import clean_messages, message_text, quarantine_rows
from ledgerline.plans.warehouse import fact_sales
from ledgerline.schemas import MESSAGE_ID_COLUMNS, PROCESSED_SCHEMA
from ledgerline.sinks.tables import refresh_table
from ledgerline.sources.files import read_json_typed
from ledgerline.streaming.upsert_log import batch_writer, read_current


def _trigger(writer, bounded: bool):
    # A bounded run consumes what is available now and stops; otherwise the
    # query runs until stopped, starting a batch as soon as data arrives.
    return writer.trigger(availableNow=True) if bounded else writer


def start_clean_stream(stream: DataFrame, zone: str, checkpoint: str, bounded: bool = False,
                       fmt: str = "json") -> StreamingQuery:
    """Clean every message and append it to the processed zone, as JSON lines by default.

    Stateless: each row depends on one message only, so batch boundaries,
    arrival order and late timestamps do not change the result.  The file
    sink's commit log and the checkpoint's offsets make it exactly-once
    across restarts.  ``fmt="parquet"`` writes a columnar zone, cheaper for
    downstream jobs that read a few columns.
    """
    writer = (
        clean_messages(stream).writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", zone)
    )
    return _trigger(writer, bounded).start()


def read_processed(spark: SparkSession, zone: str, fmt: str = "json") -> DataFrame:
    """The processed zone through its commit log."""
    if fmt == "json":
        return read_json_typed(spark, zone, PROCESSED_SCHEMA)
    return spark.read.schema(PROCESSED_SCHEMA).format(fmt).load(zone)


def start_dedupe_stream(stream: DataFrame, zone: str, checkpoint: str, bounded: bool = False,
                        within: str | None = None) -> StreamingQuery:
    """Clean the stream, admitting each distinct message value once.

    Repeats are found by the SHA-256 of the value bytes, so the state holds
    32 bytes per distinct message.  The state lives in the checkpoint, so
    no repeat is admitted after a restart either.  Without ``within`` the
    state keeps every value ever seen; with a delay such as ``"2 days"`` it
    only catches repeats sent within that time of each other and drops
    older state.
    """
    keyed = stream.withColumn("_value_hash", F.sha2(F.col("msg_value"), 256))
    if within:
        unique = keyed.withWatermark("msg_ts", within).dropDuplicatesWithinWatermark(["_value_hash"])
    else:
        unique = keyed.dropDuplicates(["_value_hash"])
    unique = unique.drop("_value_hash")
    writer = (
        clean_messages(unique).writeStream.format("json").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", zone)
    )
    return _trigger(writer, bounded).start()


def start_hourly_sales(stream: DataFrame, target: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Messages, quantity and sales per UTC hour of the message time.

    No watermark: a late message still updates its own hour.  The state is
    one row per hour.
    """
    clean = clean_messages(stream, keep=[*MESSAGE_ID_COLUMNS, "msg_ts"])
    hourly = clean.groupBy(F.window("msg_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("sales").alias("sales"),
    )
    out = hourly.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "messages", "quantity", "sales",
    )
    writer = (
        out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(target, ["window_start"]))
    )
    return _trigger(writer, bounded).start()


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("messages", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("sales", T.DoubleType()),
])


def read_hourly_sales(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ["window_start"], HOURLY_SCHEMA).select(*HOURLY_SCHEMA.fieldNames())


SUMMARY_KEYS = ["order_date", "customer_id", "product_id"]


def start_sales_summary(stream: DataFrame, target: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Running totals per (order date, customer, product) over dated lines."""
    clean = clean_messages(stream).where(F.col("order_date").isNotNull())
    totals = clean.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("sales").alias("sales"),
        money_sum("profit").alias("profit"),
    )
    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(target, SUMMARY_KEYS))
    )
    return _trigger(writer, bounded).start()


SUMMARY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("sales", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
])


def read_sales_summary(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, SUMMARY_KEYS, SUMMARY_SCHEMA).select(*SUMMARY_SCHEMA.fieldNames())


def start_quarantine_stream(stream: DataFrame, zone: str, quarantine: str, checkpoint: str,
                            bounded: bool = False) -> StreamingQuery:
    """Clean decodable messages into the zone and quarantine the rest.

    The batch is read for each output rather than kept; both go to folders named by the
    batch id, so a batch that runs again replaces its own files.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(json_kind(message_text(F.col("msg_value"))).isNull())
        clean_messages(good).write.mode("overwrite").json(f"{zone}/batch={batch_id}")
        quarantine_rows(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    return _trigger(writer, bounded).start()


def start_fact_append(stream: DataFrame, fact_path: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Append each batch's fact rows; processed offsets are kept in the checkpoint."""
    writer = (
        fact_sales(clean_messages(stream)).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", fact_path)
    )
    return _trigger(writer, bounded).start()


CUSTOMER_STORE_COLUMNS = [
    ("customer_id", "STRING"), ("customer_name", "STRING"), ("segment", "STRING"),
    ("order_date", "DATE"), ("row_id", "BIGINT"),
]


def merge_customer_batch(current: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Merge a batch of clean lines into the stored customer rows.

    The stored rows keep the order date and row id of the line they came
    from, so a later batch can tell whether it holds a later line.  Taking
    the greatest line per customer is associative and idempotent: any split
    of the lines into batches, in any order, gives the same dimension.
    """
    lines = batch_clean.select(*[c for c, _ in CUSTOMER_STORE_COLUMNS])
    merged = latest_per_key(
        current.select(*[c for c, _ in CUSTOMER_STORE_COLUMNS]).unionByName(lines),
        "customer_id", ["order_date", "row_id"], ["customer_name", "segment", "order_date", "row_id"],
    )
    return merged.select(*[c for c, _ in CUSTOMER_STORE_COLUMNS])


def start_customer_upserts(stream: DataFrame, table: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Merge each micro-batch into the declared customer table by key.

    The merged table is written to a new location and swapped in, so a
    failed batch leaves the previous version; re-running a batch merges the
    same lines again, which changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # An earlier run may have moved the table since this session last read it.
        spark.catalog.refreshTable(table)
        refresh_table(merge_customer_batch(spark.table(table), clean_messages(batch)), table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, bounded).start()
