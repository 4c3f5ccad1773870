"""Whether what was exported arrived on the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import CLEAN_LINES_CTE
from ledgerline.schemas import SALES_COLUMNS


def line_digest(columns: list[str]) -> Column:
    """SHA-256 of several texts together; null counts as empty.

    Lengths go before the texts, so moving a character from one to the next changes it.
    """
    texts = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    return F.unhex(F.sha2(F.concat(*[part for t in texts for part in (F.length(t).cast("string"), F.lit(":"), t)]), 256))


def delivery_differences(export: DataFrame, decoded: DataFrame) -> DataFrame:
    """Row ids whose exported lines and decoded messages differ.

    Lines are equal when all 24 texts are; copies count once on each side.  A
    message that did not decode is a line of empty texts.

    Both sides meet in one grouping by row id and digest, so the long texts
    stay where they are read and re-sent lines are combined before the shuffle.
    """
    def side(df: DataFrame, exported: bool) -> DataFrame:
        return df.select(F.coalesce(F.col("row_id"), F.lit("")).alias("row_id"), line_digest(SALES_COLUMNS).alias("line"),
                         F.lit(exported).alias("sent"), F.lit(not exported).alias("arrived"))

    lines = side(export, True).unionByName(side(decoded, False)).groupBy("row_id", "line").agg(
        F.max("sent").alias("sent"), F.max("arrived").alias("arrived"))
    counts = lines.groupBy("row_id").agg(
        F.count_if("sent").alias("exported"),
        F.count_if(F.col("sent") & ~F.col("arrived")).alias("undelivered"),
        F.count_if(F.col("arrived") & ~F.col("sent")).alias("unexpected"),
    )
    return counts.where((F.col("undelivered") > 0) | (F.col("unexpected") > 0))


_TEXTS = ", ".join(f"coalesce({c}, '') AS {c}" for c in SALES_COLUMNS)

RECONCILE_EXPORT_WITH_TOPIC_SQL = CLEAN_LINES_CTE + (
    ", sent AS (SELECT DISTINCT " + _TEXTS + " FROM order_lines),\n"
    "arrived AS (SELECT DISTINCT " + _TEXTS + " FROM decoded),\n"
    "lost AS (SELECT * FROM sent EXCEPT SELECT * FROM arrived),\n"
    "extra AS (SELECT * FROM arrived EXCEPT SELECT * FROM sent),\n"
    "counted AS (SELECT row_id, count(*) AS exported, 0 AS undelivered, 0 AS unexpected FROM sent GROUP BY 1 "
    "UNION ALL SELECT row_id, 0, count(*), 0 FROM lost GROUP BY 1 UNION ALL SELECT row_id, 0, 0, count(*) FROM extra GROUP BY 1)\n"
    "SELECT row_id, CAST(sum(exported) AS BIGINT) AS exported, CAST(sum(undelivered) AS BIGINT) AS undelivered, "
    "CAST(sum(unexpected) AS BIGINT) AS unexpected FROM counted GROUP BY 1 HAVING sum(undelivered) + sum(unexpected) > 0"
)
