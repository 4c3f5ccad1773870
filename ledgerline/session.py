"""Where jobs keep their working data.

Zones, checkpoints and warehouse tables live under one shared root: the
folder the cluster names in ``spark.checkpoint.dir``.  When that is unset the
session's warehouse folder is used instead, which is shared storage on a
cluster as well.  Every run takes a fresh sub-folder, so concurrent or
repeated runs never clean up after each other.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose the
        # setting through the configuration only.
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (adaptive execution then coalesces small ones and splits skewed ones),
    scans read ``partition_bytes`` splits, and broadcasts stay limited to
    sides Spark has measured below the threshold.  Streaming state is kept in
    RocksDB at every size, since a stream that starts small can outgrow memory.
    """
    partitions = max(8, input_bytes // partition_bytes + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def object_store_conf(endpoint: str, access_key: str | None = None, secret_key: str | None = None,
                      path_style: bool = True, ssl: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible object store reached through ``s3a://`` paths.

    Credentials are the caller's; pass none to use the cluster's provider chain.
    """
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }
    if access_key and secret_key:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return conf


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root (not created yet)."""
    return f"{work_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new table or query name starting with ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet under ``path``, or no rows of ``schema`` when nothing was written there yet.

    A stream that has had no input yet has written no batch folder.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Materialise ``df`` as Parquet under the shared work root and read it back.

    Later stages read the written columns (pruned and compressed) instead of
    recomputing the plan, and a lost executor costs a re-read, not a
    recomputation from the source.  One write, no second pass: unlike a
    reliable RDD checkpoint, nothing is computed twice.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
