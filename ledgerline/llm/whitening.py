"""Whitening of embeddings by their leading principal components.

Entries are turned into whole numbers first, so their sums, means and
deviations are exact at any table size.  The covariance matrix is never
formed: its largest eigenpairs come from distributed products of the centred
rows with a few vectors (see ``jacobi_davidson``).  What reaches the driver is
bounded by the length of the vectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.jacobi_davidson import largest_eigenpairs
from ledgerline.session import cut_lineage

COMPONENTS = 8
STEP = 1024
SHIFT = 100_000
# Entries beyond this have no exact sum in 64 bits.
LARGEST = 2.0**30
BLOCK_ENTRIES = 1 << 20

_BLOCKS = "size int, ids array<long>, data binary"
_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole numbers, many to a block, apart by vector length."""
    for batch in batches:
        by_size = defaultdict(list)
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
            if values and None not in values and np.abs(values).max() <= LARGEST:
                by_size[len(values)].append((vec_id, values))
        for size, rows in by_size.items():
            most = max(1, BLOCK_ENTRIES // size)
            for at in range(0, len(rows), most):
                ids, vectors = zip(*rows[at : at + most])
                data = np.floor(STEP * np.array(vectors, float)).astype(np.int64) + SHIFT
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([data.tobytes()], pa.binary())],
                    ["size", "ids", "data"])


def _summed(blocks: DataFrame, size: int, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all blocks of the array that ``partial`` gives for each, as a flat list."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("data"):
                part = partial(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    # One row an entry from each task; whole numbers are added as decimals, which do not overflow.
    parts = blocks.select("data").mapInArrow(add, f"entry long, value {kind}")
    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return [value for _, value in sorted(parts.groupBy("entry").agg(F.sum(value)).collect())]


def _centring(n: int, sums: list[int]) -> tuple[Callable, Callable]:
    """Functions of a block: its rows minus the mean, and each row's sum of ``(n * x - sum)`` squared."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def deviation(x: np.ndarray) -> list[int | None]:
        apart = x - whole
        if len(sums) * (n * (float(np.abs(apart).max()) + 1)) ** 2 < 2.0**62:
            return ((apart * n - rest) ** 2).sum(axis=1).tolist()
        exact = ((apart.astype(object) * n - rest.astype(object)) ** 2).sum(axis=1)
        return [d if d < 1 << 63 else None for d in exact]

    return centred, deviation


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector of ``vectors`` (``vec_id, embedding``) and each of the leading components.

    ``whitened`` is the vector's place on the component in standard deviations,
    ``explained`` the component's share of all variance, ``n`` the number of
    vectors, ``deviation`` the exact sum over dimensions of ``(n * x - S)``
    squared for whole numbers ``x`` with sums ``S`` (null beyond 64 bits), and
    ``identity_error`` how far the covariance of the whitened vectors is from
    the identity at most.

    Vectors that are null, empty, or hold a null, a non-finite entry or one
    beyond ``LARGEST`` are left out, and so are those of another length than most
    have.  Components without variance are left out: equal vectors have none,
    and neither has a table without vectors.  Repeated rows each count.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    stored = cut_lineage(rows.mapInArrow(_blocks, _BLOCKS), "vector-blocks")
    sizes = stored.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], _WHITENED)
    size, n = sizes
    blocks = stored.filter(F.col("size") == size)
    sums = [int(s) for s in _summed(blocks, size, lambda x: x.sum(axis=0), "long")]
    centred, deviation = _centring(n, sums)

    def product(many: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ many)
        return np.array(_summed(blocks, size, partial, "double")).reshape(many.shape) / n

    trace = _summed(blocks, size, lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0] / n
    if not trace:
        return spark.createDataFrame([], _WHITENED)
    values, directions = largest_eigenpairs(product, size, components)
    varied = values > size * np.finfo(float).eps * values[0]
    scaled = directions[:, varied] / np.sqrt(values[varied])
    explained = values[varied] / trace
    found = len(explained)
    identity_error = float(np.abs(scaled.T @ product(scaled) - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("data")):
                x = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size)
                each = np.repeat(np.arange(len(x)), found)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)), pa.array(deviation(x), pa.int64()).take(pa.array(each)),
                    pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), identity_error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "data").mapInArrow(project, _WHITENED)
