"""Publishing rows as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import SALES_HEADERS


def sales_messages_of(export: DataFrame) -> DataFrame:
    """One unkeyed JSON message per export row, keyed by the source headers.

    Null fields become empty strings; values are copied unchanged.
    """
    body = F.to_json(F.struct(*[F.coalesce(F.col(n), F.lit("")).alias(h) for h, n in SALES_HEADERS]))
    return export.select(F.lit(None).cast("binary").alias("msg_key"), body.alias("msg_value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Send every row to ``topic``; the write returns after the producer has flushed."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .options(**(options or {}))
        .save()
    )


def publish_files(messages: DataFrame, folder: str) -> None:
    """Append messages to a folder that stands in for a topic."""
    messages.write.mode("append").parquet(folder)
