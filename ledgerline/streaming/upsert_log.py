"""An upsert target for streaming aggregates.

Every micro-batch writes the rows it changed to a folder named by its id,
replacing that folder if the batch runs again after a failure.  After a
number of batches the latest row of each key goes to a snapshot, and the
batches that follow start a new tail.  Readers merge the newest snapshot with
its tail, so neither writing nor reading slows down as batches add up::

    {target}/snapshots/before=200/     all keys as of batch 199
    {target}/after=200/batch=200/      rows changed since
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.latest import latest_per_key
from ledgerline.session import read_parquet_or_empty

TAIL_BATCHES = 100


def _newest_snapshot(spark: SparkSession, target: str) -> int:
    # A snapshot counts once its write has ended, which the marker file tells.
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/snapshots/before=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found), default=0)


def batch_writer(target: str, keys: list[str], tail_batches: int = TAIL_BATCHES) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows idempotently.

    A batch that finds ``tail_batches`` others since the newest snapshot first
    writes the next one.  If that stops halfway, the old snapshot and its tail
    are still whole, and the batch writes the new one again when it is rerun.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = _newest_snapshot(spark, target)
        if batch_id - start >= tail_batches:
            schema = T.StructType(batch.schema.fields)
            merged = read_current(spark, target, keys, schema)
            merged.write.mode("overwrite").parquet(f"{target}/snapshots/before={batch_id}")
            start = batch_id
        batch.write.mode("overwrite").parquet(f"{target}/after={start}/batch={batch_id}")

    return write


def read_current(spark: SparkSession, target: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The latest version of each key across all batches written so far.

    ``schema`` describes the rows (without the batch id); with no batch
    written yet the result is empty.
    """
    start = _newest_snapshot(spark, target)
    log_schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    log = read_parquet_or_empty(spark, f"{target}/after={start}", log_schema)
    if start:
        snapshot = spark.read.schema(schema).parquet(f"{target}/snapshots/before={start}")
        log = log.unionByName(snapshot.withColumn("batch", F.lit(-1).cast("long")))
    values = [c for c in schema.fieldNames() if c not in keys]
    return latest_per_key(log, keys, ["batch"], values).select(*keys, *values)
