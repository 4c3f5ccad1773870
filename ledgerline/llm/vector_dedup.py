"""Near-duplicate vectors with the same label, met through spherical-cap filters.

Equal vectors collapse into one first.  The others are listed under every
filter they pass (see ``cap_filters``) and compared with the vectors of the
same label and filter, in blocks.  A pair is counted only under the first
filter that both pass, so no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.cap_filters import CapFilters
from ledgerline.llm.components import components
from ledgerline.session import cut_lineage

COSINE = 0.98
PASSED = 24
BLOCK = 1024
TASK_ROWS = 20_000
# Numbers that a step holds at a time, so that neither long vectors nor many filters fill a task's memory.
STEP_NUMBERS = 1_000_000

_PASSED = "vec_id long, copies long, label int, size int, filter long, vector binary, filters binary"


def _vector(values: list | None) -> np.ndarray | None:
    """The vector in double precision, or None when it cannot be compared."""
    if not values or None in values:
        return None
    vector = np.array(values, float)
    return vector if np.isfinite(vector).all() and vector.any() else None


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = map(_vector, batch.column("embedding").to_pylist())
        keys = [None if v is None else xxhash.xxh3_128_digest(v.tobytes()) for v in vectors]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(keys, pa.binary())], ["vec_id", "label", "vector_key"])


def near_vectors(vectors: DataFrame, cosine: float = COSINE, passed: int = PASSED) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Vectors link when their labels are equal and their cosine is ``cosine`` or
    more.  Vectors that are null, zero, or hold a null or non-finite
    component, and those without a label or an id, link with nothing and are
    kept.  Vectors of different length do not link.  Repeated rows link with
    each other.

    A vector passes ``passed`` filters at any table size.  Of pairs at the
    least cosine, in 64 dimensions, none of 20,000 failed to meet with 24.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType)
    precision = np.float32 if single else np.float64
    data = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
        F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    rows = cut_lineage(data.mapInArrow(_key_rows, "vec_id long, label int, vector_key binary"), "vectors")
    usable = rows.filter("vec_id is not null and label is not null and vector_key is not null")
    classes = cut_lineage(
        usable.groupBy("label", "vector_key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "classes")

    singles = data.join(
        classes.select(F.col("first_id").alias("vec_id"), "label", "copies"), ["vec_id", "label"]).dropDuplicates(["vec_id", "label"])
    # Filters grow with the number of vectors, so what meets in one by chance does not.
    words = max(16, round(classes.count() ** 0.5))
    listed = cut_lineage(singles.mapInArrow(_lister(words, passed), _PASSED), "passed")
    met = cut_lineage(_met(listed, cosine, precision), "met")

    counts = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = components(met.select("vec_id", "root"))
    classed = classes.join(counts, classes.first_id == counts.vec_id, "left").drop("vec_id").join(
        found, F.col("first_id") == found.node, "left").select(
        "label", "vector_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "first_id").alias("component"))
    in_class = F.col("vec_id").isNotNull() & F.col("component").isNotNull()
    return rows.join(classed, ["label", "vector_key"], "left").select(
        "vec_id", F.when(in_class, F.col("links")).otherwise(0).cast("long").alias("n_links"),
        F.when(in_class, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _lister(words: int, passed: int):
    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = pc.max(pc.list_value_length(batch.column("embedding"))).as_py() or 1
            step = max(1, STEP_NUMBERS // max(words, passed * longest))
            for start in range(0, len(batch), step):
                yield from _listed(batch.slice(start, step), words, passed)

    return list_filters


def _listed(batch: pa.RecordBatch, words: int, passed: int) -> Iterator[pa.RecordBatch]:
    """Each vector, in the precision it came in, once for every filter it passes."""
    precision = batch.column("embedding").type.value_type.to_pandas_dtype()
    vectors = [_vector(v) for v in batch.column("embedding").to_pylist()]
    sizes = np.array([0 if v is None else len(v) for v in vectors])
    for size in set(sizes.tolist()) - {0}:
        at = np.flatnonzero(sizes == size)
        held = np.array([vectors[i] for i in at])
        filters = CapFilters(size, words, min(2, size), passed).passing(_unit(held))
        row = np.repeat(np.arange(len(at)), filters.shape[1])
        yield pa.RecordBatch.from_arrays([
            *(batch.column(c).take(pa.array(at[row])) for c in ("vec_id", "copies", "label")),
            pa.array(np.full(len(row), size), pa.int32()), pa.array(filters.ravel()),
            pa.array([v.tobytes() for v in held.astype(precision)], pa.binary()).take(pa.array(row)),
            pa.array([f.tobytes() for f in filters], pa.binary()).take(pa.array(row)),
        ], ["vec_id", "copies", "label", "size", "filter", "vector", "filters"])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _met(passed: DataFrame, cosine: float, precision: type) -> DataFrame:
    """``vec_id, links, root``: what each vector links with in one block, and the smallest id it reaches there."""
    bucket = ["label", "size", "filter"]
    # Few filters hold more than a block, so only the short list of those is sent around.
    crowds = passed.groupBy(*bucket).count().filter(F.col("count") > BLOCK).select(
        *bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    rows = passed.join(F.broadcast(crowds), bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    cells = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "low": F.least("own", "other"), "high": F.greatest("own", "other")})
    # Most filters hold few vectors, so many of them share a task.
    tasks = rows.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0] // TASK_ROWS + 1
    cells = cells.withColumn("task", F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(tasks)))
    return cells.select("task", *bucket, "low", "high", "own", "vec_id", "copies", "vector", "filters").groupBy("task").applyInPandas(
        _comparer(cosine, precision), "vec_id long, links long, root long")


def _comparer(cosine: float, precision: type):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["label", "size", "filter", "low", "high"], ignore_index=True)
        keys = frame[["label", "size", "filter", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        ids, copies, own, vectors, filters = (frame[c].to_numpy() for c in ("vec_id", "copies", "own", "vector", "filters"))
        found: list[tuple[np.ndarray, ...]] = []
        for start, end in zip(starts, np.r_[starts[1:], len(frame)]):
            if end - start < 2:
                continue
            unit = _unit(np.frombuffer(b"".join(vectors[start:end]), precision).reshape(end - start, -1).astype(float))
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            _, _, here, low, high = keys[start]
            if low != high:
                linked &= own[start:end, None] != own[None, start:end]
            rows = np.flatnonzero(linked.any(axis=1))
            if len(rows):
                linked = linked[np.ix_(rows, rows)]
                first = linked & ~_met_before(filters[start + rows], here)
                at = start + rows
                found.append((ids[at], first @ copies[at], _roots(linked, ids[at])))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(["vec_id", "links", "root"], columns)))

    return compare


def _met_before(filters: np.ndarray, here: int) -> np.ndarray:
    """For each two vectors, whether both also pass a filter before this one."""
    earlier = [f[f < here] for f in (np.frombuffer(b, np.int64) for b in filters)]
    names, place = np.unique(np.concatenate(earlier), return_inverse=True)
    passes = np.zeros((len(earlier), len(names)), np.float32)
    passes[np.repeat(np.arange(len(earlier)), [len(e) for e in earlier]), place] = 1
    return passes @ passes.T > 0


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches over links."""
    roots = ids.copy()
    while True:
        least = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == roots).all():
            return roots
        roots = least
