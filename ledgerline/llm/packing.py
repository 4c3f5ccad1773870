"""Pack tokenised documents into as few fixed-size training sequences as possible.

Every text is tokenised and closed with an end token; only texts longer than a
sequence are cut.  The pieces are dealt into blocks of bounded size.  Several
islands search each block with a grouping genetic algorithm and pass their
elites on between epochs.  The emptiest sequence of each block is then opened
again and these leftovers are packed together, level by level, until a single
block holds them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.grouping_genetic import Packing, cost, evolve
from ledgerline.llm.word_encoder import bounded_groups, shared_encoder
from ledgerline.session import cut_lineage

CAPACITY = 4096
END_TOKEN = 1
BLOCK_ITEMS = 8_000
ISLANDS = 3
EPOCHS = 2

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_ISLAND = "block long, island int, items array<long>, lengths array<int>, elites array<array<int>>"
_PLACES = "block long, item long, length int, sequence_id long, offset long, filled long"


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A null text counts as empty and is one piece that holds the end token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            rows = []
            encoded = chain.from_iterable(map(encoder.encode_all, bounded_groups(batch.column("text").to_pylist())))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all rows of ``docs`` with their ``sequence_id`` and ``offset`` there.

    Pieces of a sequence follow each other without gaps from offset 0.  Every
    row is packed, also when it repeats another or has no id.
    """
    cut = pieces(docs, tokenizer_path, capacity).withColumn("item", F.monotonically_increasing_id())
    # The written numbers stay as they are when later steps are repeated.
    items = cut_lineage(cut, "pieces")
    loose, levels = items.filter(F.col("length") < capacity).select("item", F.col("length").cast("int").alias("length")), []
    while True:
        blocks = -(-loose.count() // BLOCK_ITEMS)
        if not blocks:
            break
        placed = cut_lineage(_pack_blocks(loose, blocks, capacity, len(levels)), "packed")
        if blocks == 1:
            levels.append(placed)
            break
        emptiest = placed.groupBy("block").agg(F.min_by("sequence_id", "filled").alias("sequence_id")).select("sequence_id")
        levels.append(placed.join(emptiest, "sequence_id", "left_anti"))
        loose = placed.join(emptiest, "sequence_id", "left_semi").select("item", "length")
    # A full piece is a sequence of its own.
    result = items.filter(F.col("length") >= capacity).withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    if levels:
        places = reduce(DataFrame.unionByName, (level.select("item", "sequence_id", "offset") for level in levels))
        result = result.unionByName(items.join(places, "item"))
    return result.drop("item")


def _pack_blocks(loose: DataFrame, blocks: int, capacity: int, level: int) -> DataFrame:
    """Place the items of each block; a sequence takes the smallest number among its items."""
    tasks = int(loose.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hashing spreads the items evenly, so no block is much larger than BLOCK_ITEMS.
    dealt = loose.withColumn("block", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(blocks)))
    listed = dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("_i"))
    islands = listed.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("_i.item").alias("items"), F.col("_i.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("elites"),
    )
    ring = Window.partitionBy("block").orderBy("island")
    for epoch in range(EPOCHS):
        if epoch:
            # Each island receives the best packing of the one before it in a ring.
            best = F.get("elites", 0)
            sent = F.coalesce(F.lag(best).over(ring), F.last(best).over(ring.rowsBetween(0, Window.unboundedFollowing)))
            islands = islands.withColumn("elites", F.concat(F.array(sent), "elites"))
        islands = islands.repartition(tasks, "block", "island").mapInPandas(_searcher(capacity, epoch), _ISLAND)
    return islands.groupBy("block").applyInPandas(_chooser(capacity), _PLACES)


def _bins(assigned: np.ndarray) -> Packing:
    bins = defaultdict(list)
    for item, b in enumerate(assigned):
        bins[b].append(item)
    return list(bins.values())


def _assigned(bins: Packing, n: int) -> list[int]:
    of = [0] * n
    for b, held in enumerate(bins):
        for item in held:
            of[item] = b
    return of


def _searcher(capacity: int, epoch: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["elites"] = [
                [_assigned(p, len(row.lengths)) for p in evolve(
                    [int(n) for n in row.lengths], capacity, [_bins(e) for e in row.elites],
                    seed=hash((int(row.block), int(row.island), epoch)))]
                for row in frame.itertuples()
            ]
            yield frame

    return search


def _chooser(capacity: int):
    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame.sort_values("island").iloc[0]
        lengths = [int(n) for n in first.lengths]
        found = [_bins(e) for _, row in frame.sort_values("island").iterrows() for e in row.elites]
        rows = []
        for held in min(found, key=lambda p: cost(p, lengths)):
            offset, filled = 0, sum(lengths[i] for i in held)
            name = min(first["items"][i] for i in held)
            for i in held:
                rows.append((first.block, first["items"][i], lengths[i], name, offset, filled))
                offset += lengths[i]
        return pd.DataFrame(rows, columns=["block", "item", "length", "sequence_id", "offset", "filled"])

    return choose
