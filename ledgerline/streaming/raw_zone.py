"""The raw zone: every message as it came, before any cleaning.

Later zones can be rebuilt from it when a rule changes, long after the topic
has dropped the messages.  It is stored by day of the message time, so a
rebuild of some days reads those only.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.schemas import MESSAGE_SCHEMA
from ledgerline.session import read_parquet_or_empty

_DAY = "utc_day"
_ZONE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(_DAY, T.DateType())])


def start_archive_stream(stream: DataFrame, zone: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Append each message of ``stream`` to the raw zone, byte for byte.

    Keys and values are stored as binary and never decoded, so null, empty
    and invalid ones survive.  The checkpoint keeps the offsets read, and the
    zone's commit log names the files of finished batches: what a stopped
    batch left behind is never read, and its messages are written again.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("msg_ts") / 86400).cast("int"))
    writer = (
        stream.select(*MESSAGE_SCHEMA.fieldNames(), day.alias(_DAY)).writeStream.format("parquet").outputMode("append")
        .partitionBy(_DAY).option("checkpointLocation", checkpoint).option("path", zone)
    )
    if bounded:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_raw_zone(spark: SparkSession, zone: str, first_day: datetime.date | None = None,
                  last_day: datetime.date | None = None) -> DataFrame:
    """The archived messages, optionally only those stamped between two UTC days, both included."""
    rows = read_parquet_or_empty(spark, zone, _ZONE_SCHEMA)
    if first_day:
        rows = rows.where(F.col(_DAY) >= F.lit(first_day))
    if last_day:
        rows = rows.where(F.col(_DAY) <= F.lit(last_day))
    return rows.select(*MESSAGE_SCHEMA.fieldNames())
