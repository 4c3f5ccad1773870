"""File sources: CSV, JSON and Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import SALES_HEADERS
from ledgerline.sinks.files import CSV_OPTIONS

_READ_CSV = {k: v for k, v in CSV_OPTIONS.items() if k != "ignoreLeadingWhiteSpace" and k != "ignoreTrailingWhiteSpace"}


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None,
                  multiline: bool = True) -> DataFrame:
    """A headered CSV file or folder with every field as text.

    Fields are taken by position under ``columns`` when given, else under
    the header names.  Quotes doubled inside quoted fields are unescaped and
    no whitespace is trimmed; empty fields read as null.  Quoted fields may
    hold line breaks, which makes each file one task's work, so a large export
    should come as many files.  Pass ``multiline=False`` to split the files of
    an export known to have no line breaks.
    """
    reader = spark.read.options(**_READ_CSV).option("multiLine", str(multiline).lower())
    if columns is None:
        return reader.option("inferSchema", "false").csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return reader.schema(schema).option("enforceSchema", "true").csv(path)


def read_sales_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The headered sales export as 24 snake-case text columns; empty fields are ''."""
    raw = read_csv_text(spark, path, [h for h, _ in SALES_HEADERS], multiline)
    return raw.select(*[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(n) for h, n in SALES_HEADERS])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file or folder with column types inferred from the values.

    Inference scans the data once before the read; declare a schema with
    :func:`read_csv_text` where the layout is known.
    """
    return spark.read.options(**_READ_CSV).option("inferSchema", "true").csv(path)


def read_json_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines under a declared schema; a value of the wrong JSON kind reads as null.

    A folder written by a streaming file sink is read through its commit
    log, so files of uncommitted batches are not seen.
    """
    return spark.read.schema(schema).json(path)


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Whole-file JSON arrays, one row per element, schema inferred.

    Each file is parsed by one task; many files read in parallel.
    """
    return spark.read.option("multiLine", "true").json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
