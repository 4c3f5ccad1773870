"""Sales as a ledger: later corrections reverse what was booked before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import CLEAN_LINES_CTE

MESSAGE = ["topic", "msg_partition", "msg_offset", "msg_ts"]
BOOKED = ["order_date", "customer_id", "product_id", "quantity", "sales", "profit"]
_AMOUNTS = ["quantity", "sales", "profit"]


def ledger_entries(clean: DataFrame) -> DataFrame:
    """A ``posting`` for each message that changes its row's figures, and a ``reversal`` of those it replaces.

    ``clean`` holds clean lines with ``MESSAGE``.  Messages of a row follow
    each other by time, then place.  One that repeats the figures before it
    books nothing, so summed entries equal the lines as last sent.
    """
    lines = clean.where(F.col("row_id").isNotNull()).select(
        *MESSAGE, "row_id", F.struct(*[F.col(c).cast("bigint").alias(c) if c == "quantity" else F.col(c) for c in BOOKED]).alias("new"))
    sent = Window.partitionBy("row_id").orderBy("msg_ts", "topic", "msg_partition", "msg_offset")
    changes = lines.withColumn("old", F.lag("new").over(sent)).where(~F.col("new").eqNullSafe(F.col("old")))
    # Taken from zero, so that no amount becomes a negative zero.
    reversed_ = F.struct(*[(F.lit(0) - F.col("old")[c] if c in _AMOUNTS else F.col("old")[c]).alias(c) for c in BOOKED])
    entries = F.array(F.struct(F.lit("posting").alias("entry"), F.col("new").alias("booked")),
                      F.when(F.col("old").isNotNull(), F.struct(F.lit("reversal").alias("entry"), reversed_.alias("booked"))))
    booked = changes.select(*MESSAGE, "row_id", F.explode(F.array_compact(entries)).alias("e"))
    return booked.select("topic", "msg_partition", "msg_offset", "e.entry", "msg_ts", "row_id", "e.booked.*")


_BOOKED_SQL = ", ".join(BOOKED)
SALES_LEDGER_SQL = CLEAN_LINES_CTE + (
    ", sent AS (SELECT *, row_number() OVER w AS place, "
    + ", ".join(f"lag({c}) OVER w AS old_{c}" for c in BOOKED)
    + " FROM clean WHERE row_id IS NOT NULL WINDOW w AS (PARTITION BY row_id ORDER BY msg_ts, topic, msg_partition, msg_offset)),\n"
    "changes AS (SELECT * FROM sent WHERE place = 1 OR "
    + " OR ".join(f"{c} IS DISTINCT FROM old_{c}" for c in BOOKED) + ")\n"
    "SELECT topic, msg_partition, msg_offset, 'posting' AS entry, msg_ts, row_id, " + _BOOKED_SQL + " FROM changes UNION ALL "
    "SELECT topic, msg_partition, msg_offset, 'reversal', msg_ts, row_id, "
    + ", ".join(f"0 - old_{c}" if c in _AMOUNTS else f"old_{c}" for c in BOOKED) + " FROM changes WHERE place > 1"
)
