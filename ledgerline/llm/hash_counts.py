"""Counts of hashed keys over a whole corpus, given back to the blocks that hold them.

A block is a row with a part of the corpus.  It names each of its keys once,
with how often it holds it.  The keys travel as sorted lists, cut by range
into parts of bounded size, which takes a few bytes a key where rows of their
own would take twenty or more.  Each part adds up the counts of equal keys and
sends every block the totals of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BITS = 48
PART_KEYS = 2_000_000

_LISTS = "part int, block long, keys binary, counts binary"


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences, byte plane by byte plane, which compresses well."""
    gaps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return gaps.view(np.uint8).reshape(-1, 8).T[: KEY_BITS // 8].tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(KEY_BITS // 8, -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, : KEY_BITS // 8] = planes.T
    return np.cumsum(wide.view("<u8").ravel(), dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    return np.ascontiguousarray(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack_counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def total_counts(blocks: DataFrame, keys_of: Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]],
                 total_keys: int, answer: Callable[[np.ndarray], bytes], part_keys: int = PART_KEYS) -> DataFrame:
    """``block, answers``: for each block the answers to its keys, by part in order.

    ``blocks`` has a column ``block``, which numbers its rows.  ``keys_of(batch,
    row)`` gives a row's distinct keys below ``2 ** KEY_BITS``, sorted, and their
    counts.  ``total_keys`` is about how many keys all blocks name.  ``answer``
    turns the totals of a list of keys into bytes.
    """
    parts = max(1, -(-total_keys // part_keys))
    edges = np.array([(i << KEY_BITS) // parts for i in range(1, parts)], np.uint64)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                keys, counts = keys_of(batch, row)
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                rows = [(part, block, pack_sorted(keys[a:b]), _pack_counts(counts[a:b]))
                        for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.binary(), pa.binary()])],
                        ["part", "block", "keys", "counts"])

    def add_up(lists: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_sorted(k) for k in lists["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(place.max() + 1, np.int64)
        np.add.at(totals, place, np.concatenate([_unpack_counts(c) for c in lists["counts"]]))
        answers = [answer(totals[place[e - len(k) : e]]) for k, e in zip(keys, ends)]
        return pd.DataFrame({"part": lists["part"], "block": lists["block"], "answer": answers})

    found = blocks.mapInArrow(listed, _LISTS).groupBy("part").applyInPandas(add_up, "part int, block long, answer binary")
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "answer")))["answer"].alias("answers"))
