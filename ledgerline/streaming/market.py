"""Streaming flattening of quote payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.market import flatten_bars


def start_bar_stream(payloads: DataFrame, folder: str, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Flatten each new payload into bars and append them to the bar folder."""
    writer = (
        flatten_bars(payloads).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", folder)
    )
    if bounded:
        writer = writer.trigger(availableNow=True)
    return writer.start()
