"""Stupid-backoff scores of documents under the counts of a whole corpus.

A token scores the relative frequency with which the corpus has it after the
one before it.  Where the corpus does not hold that pair, it scores 0.4 times
its own relative frequency instead.

Texts are tokenised once.  Their pairs are joined with the corpus's pair counts
by range (see ``hash_counts``), and each text's scores are summed where its
tokens are.  Counts of single tokens are broadcast, of which there are no more
than the tokenizer has entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hash_counts import KEY_BITS, total_counts
from ledgerline.llm.word_encoder import bounded_groups, shared_encoder
from ledgerline.session import cut_lineage

BACKOFF = 0.4
BLOCK_TOKENS = 1_000_000
# Blocks that a task takes at a time.
TASK_BLOCKS = 4

_HALF = np.uint64(KEY_BITS // 2)
_SPREAD = np.uint64(0x9E3779B97F4B)
_BLOCKS = "scored boolean, known boolean, ids array<long>, ends array<long>, tokens binary"


def _encoded_blocks(definition, scored: bool, known: bool):
    """Texts as tokens, many to a row; ``known`` ones belong to the corpus, ``scored`` ones want a score.

    A last row of each task, with neither flag, has the counts of its single tokens in place of text ends.
    """
    def block(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(t) // 4 for t in texts])
        # Byte plane by byte plane; two bytes hold most tokenizers' ids.
        planes = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, 4).T
        planes = planes[: 4 if planes[2:].any() else 2].tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([scored]), pa.array([known]), pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
             pa.array([planes], pa.binary())], ["scored", "known", "ids", "ends", "tokens"])

    def counted(totals: np.ndarray, texts: list[bytes]) -> np.ndarray:
        own = np.bincount(np.frombuffer(b"".join(texts) if known else b"", "<u4"), minlength=len(totals))
        own[: len(totals)] += totals
        return own

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        ids, texts, size = [], [], 0
        singles = np.zeros(0, np.int64)
        for batch in batches:
            encoded = chain.from_iterable(map(encoder.encode_all, bounded_groups(batch.column("text").to_pylist())))
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), encoded):
                ids.append(doc_id)
                texts.append(tokens)
                size += len(tokens) // 4
                if size >= BLOCK_TOKENS:
                    singles = counted(singles, texts)
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            singles = counted(singles, texts)
            yield block(ids, texts)
        seen = np.flatnonzero(singles)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.bool_()), pa.array([None], pa.bool_()), pa.array([seen], pa.list_(pa.int64())),
             pa.array([singles[seen]], pa.list_(pa.int64())), pa.array([None], pa.binary())], ["scored", "known", "ids", "ends", "tokens"])

    return encode


def _tokens(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's tokens, where its texts end, and the places of tokens that follow another."""
    planes = np.frombuffer(batch.column("tokens")[row].as_buffer(), np.uint8)
    ends = np.array(batch.column("ends")[row].as_py(), np.int64)
    tokens = np.zeros(int(ends[-1]), np.uint64)
    for place, plane in enumerate(planes.reshape(-1, max(len(tokens), 1))):
        tokens |= plane.astype(np.uint64) << np.uint64(8 * place)
    follows = np.ones(len(tokens) + 1, bool)
    follows[np.r_[0, ends]] = False
    return tokens, ends, np.flatnonzero(follows[:-1])


def _pair_keys(tokens: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """A number for each pair, its own and spread evenly over all keys."""
    with np.errstate(over="ignore"):
        return (tokens[follows - 1] << _HALF | tokens[follows]) * _SPREAD & np.uint64((1 << KEY_BITS) - 1)


def _pair_totals(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(_pair_keys(*_tokens(batch, row)[::2]), return_counts=True)
    return keys, counts * batch.column("known")[row].as_py()


def scored(docs: DataFrame, tokenizer_path: str, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id, n_tokens, log_score, mean_log_score`` for each row of ``docs``.

    Counts come from ``corpus``, or from ``docs`` themselves without one.
    ``log_score`` is the sum of the natural logarithms of the tokens' scores,
    0 for a text without tokens, whose mean is null.  A text's first token has
    its relative frequency, and a token that the corpus lacks counts as one.
    A null text is empty; repeated rows are each scored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encoded(texts: DataFrame, scored: bool, known: bool) -> DataFrame:
        rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        return rows.mapInArrow(_encoded_blocks(definition, scored, known), _BLOCKS)

    rows = encoded(docs, True, corpus is None)
    if corpus is not None:
        rows = rows.unionAll(encoded(corpus, False, True))
    stored = cut_lineage(rows.withColumn("block", F.monotonically_increasing_id()), "token-blocks")
    blocks = stored.filter("known is not null")

    # No more rows than the tokenizer has entries.
    each = stored.filter("known is null").select(F.explode(F.arrays_zip("ids", "ends")).alias("t"))
    single = each.groupBy("t.ids").agg(F.sum("t.ends")).collect()
    table = np.zeros(max((token for token, _ in single), default=0) + 1)
    for token, count in single:
        table[token] = count
    singles = spark.sparkContext.broadcast(table)

    size, count = blocks.agg(F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0)), F.count("*")).first()
    pairs = total_counts(blocks.select("block", "known", "ends", "tokens"), _pair_totals, int(size), lambda totals: totals.astype("<i8").tobytes())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = max(singles.value.sum(), 1)
        for batch in batches:
            for row in range(len(batch)):
                tokens, ends, follows = _tokens(batch, row)
                known = np.zeros(max(len(singles.value), int(tokens.max(initial=0)) + 1))
                known[: len(singles.value)] = singles.value
                alone = np.maximum(known[tokens], 1) / total
                scores = np.log(alone)
                if len(follows):
                    answers = np.frombuffer(b"".join(batch.column("answers")[row].as_py()), "<i8")
                    both = answers[np.unique(_pair_keys(tokens, follows), return_inverse=True)[1]]
                    before = np.maximum(known[tokens[follows - 1]], 1)
                    scores[follows] = np.log(np.where(both > 0, both / before, BACKOFF * alone[follows]))
                sums = np.diff(np.r_[0, np.cumsum(scores)][np.r_[0, ends]])
                lengths = np.diff(ends, prepend=0)
                sums[lengths == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column("ids")[row].as_py(), pa.int64()), pa.array(lengths), pa.array(sums),
                     pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)],
                    ["doc_id", "n_tokens", "log_score", "mean_log_score"])

    wanted = blocks.filter("scored").repartition(-(-count // TASK_BLOCKS) or 1, "block").join(pairs, "block", "left")
    return wanted.mapInArrow(score, "doc_id long, n_tokens long, log_score double, mean_log_score double")
