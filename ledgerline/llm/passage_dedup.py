"""Passages that an earlier document holds, found word for word.

A word is repeated when ``MIN_WORDS`` neighbouring words around it stand in
the same order in an earlier document, or earlier in its own.  Case and
spacing do not count, nor does where a line or sentence ends.

Comparing every window of that many words would deal the whole corpus by hash.
So each window is first marked by the lowest hash among the shorter windows in
it.  Equal windows have equal marks, and neighbours mostly share one, so few
marks need counting.  Only windows whose mark occurs again are compared, and
those that share a mark are compared as one span where every place of the mark
has the same span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import mix
from ledgerline.session import cut_lineage

MIN_WORDS = 30

# Marks that occur again are kept as bits, 64 to a slot.  When more marks than
# bits are in use, more windows are compared than needed and none is missed.
SLOTS = 1 << 21
# The lower bits of a marked hash hold its place, so that of equal ones the first counts.
_PLACE_BITS = np.uint64(24)

_LETTER, _SPACE, _SIGN, _UNSPACED = range(4)
_KINDS = np.zeros(0x110000, np.uint8)
_KINDS[[c for c in range(0x3001) if chr(c).isspace()]] = _SPACE
# Chinese characters and kana count as a word each.
for _first, _last in [(0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]:
    _KINDS[_first : _last + 1] = _SIGN
# Thai, Lao, Tibetan, Burmese and Khmer: about four letters count as a word.
for _first, _last in [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF)]:
    _KINDS[_first : _last + 1] = _UNSPACED

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

SPANS = "doc_id long, text_key long, word int, last int, start int, end int, mark long, digest long, again boolean"


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``_between`` hashes any stretch of ``values``."""
    global _powers
    if len(_powers[0]) <= len(values):
        bases = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(2 * len(values), b, np.uint64)], dtype=np.uint64) for b in bases)
    return np.r_[np.uint64(0), np.cumsum(values * _powers[0][: len(values)], dtype=np.uint64)]


def _between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _powers[1][start])


def words_in(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (code points, exclusive) and hash of each word."""
    # This is the one letter whose lower case is longer.
    codes = np.frombuffer((text or "").replace("İ", "I").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    kinds = _KINDS[codes]
    before = np.r_[np.uint8(_SPACE), kinds[:-1]] if len(kinds) else kinds
    starts = kinds != before
    if kinds.max(initial=0) > _SPACE:
        pairs = mix(codes + (np.r_[np.uint64(0), codes[:-1]] << np.uint64(32)))
        starts |= (kinds == _SIGN) | (kinds == _UNSPACED) & (pairs % np.uint64(4) == 0)
    bounds = np.r_[np.flatnonzero(starts), len(codes)]
    start, end = bounds[:-1], bounds[1:]
    held = kinds[start] != _SPACE
    start, end = start[held], end[held]
    return start, end, _between(_sums(codes), start, end)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _marked(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Running sums of the words, then mark, first and last window (exclusive) of each run of windows that share one."""
    sums = _sums(hashes)
    short = (min_words + 1) // 2
    at = np.arange(len(hashes) - short + 1)
    places = at.astype(np.uint64) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    lowest = _lowest(_between(sums, at, at + short) >> _PLACE_BITS << _PLACE_BITS | places, min_words - short + 1)
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    return sums, (lowest[first] >> _PLACE_BITS).view(np.int64), first, np.r_[first[1:], len(lowest)]


def _batches(columns: list[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    if columns:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], names)


def _marks(texts: DataFrame, min_words: int) -> DataFrame:
    """``mark, span``: the mark of each run of windows and the hash of all words in the run."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                hashes = words_in(text.as_py())[2]
                if len(hashes) >= min_words:
                    sums, mark, first, last = _marked(hashes, min_words)
                    found.append((mark, _between(sums, first, last + min_words - 1).view(np.int64)))
            yield from _batches(found, ["mark", "span"])

    return texts.select("text").mapInArrow(rows, "mark long, span long")


def _marks_met_again(marks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the marks that occur again, and of those whose places have different spans."""
    again = marks.groupBy("mark").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high")).filter("n > 1")
    bit = F.expr("shiftleft(1L, cast(mark & 63 as int))")
    slots = again.groupBy(F.expr(f"shiftright(mark, 6) & {SLOTS - 1}").alias("slot")).agg(
        F.bit_or(bit).alias("again"), F.bit_or(F.when(F.col("low") < F.col("high"), bit).otherwise(F.lit(0))).alias("differ")).toArrow()
    bits = np.zeros((2, SLOTS), np.int64)
    bits[:, slots["slot"].to_numpy()] = slots["again"].to_numpy(), slots["differ"].to_numpy()
    return bits[0], bits[1]


def _spans(texts: DataFrame, min_words: int) -> DataFrame:
    """The windows and spans to compare, each with its words, its place in the text and whether the text held it before."""
    bits = texts.sparkSession.sparkContext.broadcast(_marks_met_again(_marks(texts, min_words)))

    def spans_of(text: str | None) -> tuple[np.ndarray, ...] | None:
        start, end, hashes = words_in(text)
        if len(hashes) < min_words:
            return None
        sums, mark, first, last = _marked(hashes, min_words)
        again, differ = ((b[mark >> 6 & SLOTS - 1] >> (mark & 63) & 1).astype(bool) for b in bits.value)
        mark, first, last, differ = mark[again], first[again], last[again], differ[again]
        n = np.where(differ, last - first, 1)
        word = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        till = np.where(np.repeat(differ, n), word + 1, np.repeat(last, n)) + min_words - 1
        digest = _between(sums, word, till).view(np.int64)
        held = np.ones(len(word), bool)
        held[np.unique(digest, return_index=True)[1]] = False
        return (*(c.astype(np.int32) for c in (word, till, start[word], end[till - 1])), np.repeat(mark, n), digest, held)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in SPANS.split(", ")]
        for batch in batches:
            found, size = [], 0
            for doc_id, key, text in zip(*(batch.column(c) for c in ("doc_id", "text_key", "text"))):
                spans = spans_of(text.as_py())
                if spans is not None:
                    found.append((*(np.full(len(spans[0]), v.as_py(), np.int64) for v in (doc_id, key)), *spans))
                    size += len(spans[0])
                if size >= 50_000:
                    yield from _batches(found, names)
                    found, size = [], 0
            yield from _batches(found, names)

    return texts.mapInArrow(rows, SPANS)


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``repeated_passages`` with ``text_key``, which tells apart texts that share an id."""
    texts = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    spans = cut_lineage(_spans(texts, min_words), "spans")
    firsts = (
        spans.groupBy("mark", "digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.max("again").alias("any_again"))
        .filter("first_doc_id < last_doc_id or any_again").drop("last_doc_id", "any_again")
    )
    repeated = spans.join(firsts, ["mark", "digest"]).filter("again or first_doc_id < doc_id").drop("mark", "digest", "again")
    # Spans that overlap or touch are one passage.
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("word", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeated.withColumn("apart", F.coalesce(F.col("word") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"),
             (F.max("last") - F.min("word")).cast("long").alias("n_words"), F.min("first_doc_id").alias("first_doc_id"))
        .drop("passage")
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, end, n_words, first_doc_id``: one row for each passage to remove.

    Offsets are code points of the original text, the end exclusive;
    ``first_doc_id`` is the smallest id that holds some ``min_words`` words of
    the passage.  Null and empty texts have no passages.  Rows without an id
    are not compared.  Rows that repeat an id count as one document, so none
    of them loses what the others hold.
    """
    return _passages(docs, min_words).drop("text_key")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without their repeated passages, all columns kept.

    ``n_chars``, where there is such a column, follows the shorter text.  A
    document of which no word remains goes; one that had none before stays.
    """
    cuts = _passages(docs, min_words).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    joined = docs.join(cuts, (docs.doc_id == cuts._id) & (F.xxhash64(docs.text) == cuts._key), "left")
    # What stays lies between the end of one passage and the start of the next.
    rest = F.expr("""array_join(transform(sequence(0, size(_cuts)), i ->
        substring(text, if(i = 0, 0, _cuts[i - 1].end) + 1,
                  if(i = size(_cuts), length(text), _cuts[i].start) - if(i = 0, 0, _cuts[i - 1].end))), '')""")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(rest)
    changed = joined.withColumn("text", text).filter(F.col("_cuts").isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn(
            "n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)
