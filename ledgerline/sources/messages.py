"""Message streams.

A topic is read with Spark's Kafka source; its columns are renamed to the
library's message columns.  A folder of message files with the same columns
serves as a topic where no broker is available; the file source remembers
which files it has processed in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ledgerline.schemas import MESSAGE_SCHEMA


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                   max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                   options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic``, from the earliest offset by default.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a large backlog
    is consumed in steady batches; ``min_partitions`` splits topic
    partitions into more Spark tasks than the topic has partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.options(**(options or {})).load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
    )


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def table_files(tables_dir: str, name: str) -> str:
    """A glob for table ``name`` stored as ``{name}.parquet``, whether that is one file or a folder.

    The file stream source accepts a folder or a glob, not a bare file.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet files with the library's message columns."""
    return file_stream(spark, path, MESSAGE_SCHEMA, "parquet", max_files_per_trigger)
