"""Phrases whose words stand together far more often than their parts alone.

Texts are cut into chunks where a hash of two neighbouring words says so, so a
passage that repeats gives the same chunks wherever it stands.  Chunks overlap
by the words that the longest phrase needs.  Equal chunks are kept once, in a
dictionary, with how often they occur; phrases are counted inside it, times
that number, and a phrase belongs to the chunk in which it starts.

Only phrases that are frequent over the whole corpus are ever written out:
their hashes are counted first (see ``hash_counts``), then the phrases behind
frequent hashes exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hash_counts import KEY_BITS, total_counts
from ledgerline.llm.word_encoder import bounded_groups
from ledgerline.llm.words import mix, stable_hashes, windows
from ledgerline.session import cut_lineage

MOST_WORDS = 3
LEAST_COUNT = 10
TOP = 2000
# A chunk starts at one in so many places.
CHUNK_WORDS = 16
BLOCK_BYTES = 4_000_000
# Blocks that a task takes at a time.
TASK_BLOCKS = 4

# Phrases do not reach over these; the byte that stands for them is in no UTF-8 text.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(_ENDS + b"\t", _BREAK * len(_ENDS) + b" ")


def _chunks(texts: list[str | None], overlap: int) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Chunks: in which text they stand, their words, and how many units (words and breaks) and words start in each."""
    parts = [(t or "").encode().lower().translate(_PLAIN).replace(_BREAK, b" " + _BREAK + b" ").split() for t in texts]
    units = list(chain.from_iterable(parts))
    ends = np.cumsum([len(p) for p in parts])
    hashes = stable_hashes(units)
    cut = np.zeros(len(units) + 1, bool)
    cut[:-2] = windows(hashes, 2) % np.uint64(CHUNK_WORDS) == 0
    # The last unit of a text has no neighbour; each text starts a chunk.
    cut[ends - 1] = False
    cut[0] = cut[ends] = True
    starts = np.flatnonzero(cut)
    first, last = starts[:-1], starts[1:]
    text = np.searchsorted(ends, first, side="right")
    joined = b" ".join(units)
    places = np.r_[0, np.cumsum(np.fromiter(map(len, units), np.int64, len(units)) + 1)]
    reach = places[np.minimum(last + overlap, ends[text])] - 1
    words = np.r_[0, np.cumsum(hashes != stable_hashes([_BREAK])[0])]
    return text, [joined[a:b] for a, b in zip(places[first].tolist(), reach.tolist())], last - first, words[last] - words[first]


def _chunk_rows(overlap: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in bounded_groups(batch.column("text").to_pylist()):
                text, chunks, units, words = _chunks(texts, overlap)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(at + text)), pa.array(chunks, pa.binary()),
                     pa.array(units, pa.int32()), pa.array(words, pa.int32())], ["lang", "chunk", "units", "words"])
                at += len(texts)
    return parse


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many dictionary entries of one language to a row."""
    waiting: dict[str, list] = {}
    sizes: dict[str, int] = {}

    def block(lang: str) -> pa.RecordBatch:
        chunks, units, words, counts = zip(*waiting.pop(lang))
        sizes.pop(lang)
        # Units are numbered here, once, as the block is read more than once.
        found = b" \n ".join(chunks).split(b" ")
        numbers = defaultdict(count(2).__next__, {b"\n": 0, _BREAK: 1})
        ids = np.fromiter(map(numbers.__getitem__, found), "<i4", len(found))
        held = [lang, b" ".join(numbers), ids.tobytes(), np.array(units, "<i8").tobytes(), np.array(counts, "<i8").tobytes(),
                sum(w * c for w, c in zip(words, counts)), sum(units)]
        types = [pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(held, types)],
                                          ["lang", "names", "ids", "units", "counts", "words", "size"])

    for batch in batches:
        for lang, *entry in zip(*(batch.column(c).to_pylist() for c in ["lang", "chunk", "units", "words", "n"])):
            waiting.setdefault(lang, []).append(entry)
            sizes[lang] = sizes.get(lang, 0) + len(entry[0])
            if sizes[lang] >= BLOCK_BYTES:
                yield block(lang)
    for lang in list(waiting):
        yield block(lang)


class _Block:
    """The phrases that start in the chunks of a block, each with its key and how often it occurs."""

    def __init__(self, batch: pa.RecordBatch, row: int, most_words: int) -> None:
        values = {c: batch.column(c)[row].as_py() for c in ["lang", "names", "ids", "units", "counts"]}
        self.names = values["names"].split(b" ")
        self.ids = np.frombuffer(values["ids"], "<i4")
        hashes = stable_hashes(self.names)[self.ids]
        # The first two names stand for the end of a chunk and for a break.
        between = self.ids == 0
        chunk = np.cumsum(between)
        starts = np.r_[0, np.flatnonzero(between) + 1]
        own = np.arange(len(self.ids)) - starts[chunk] < np.frombuffer(values["units"], "<i8")[chunk]
        word = self.ids > 1
        salt = stable_hashes([values["lang"].encode()])[0]
        keys, places, lengths, whole = [], [], [], own & word
        for n in range(1, most_words + 1):
            if n > 1:
                whole = whole[:-1] & word[n - 1 :]
            at = np.flatnonzero(whole)
            keys.append(mix(windows(hashes, n)[at] ^ salt) >> np.uint64(64 - KEY_BITS))
            places.append(at)
            lengths.append(np.full(len(at), n))
        self.keys, self.places, self.lengths = map(np.concatenate, (keys, places, lengths))
        self.counts = np.frombuffer(values["counts"], "<i8")[chunk[self.places]]

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, key = np.unique(self.keys, return_inverse=True)
        return keys, np.bincount(key, self.counts, len(keys)).astype(np.int64)

    def phrases(self, frequent: np.ndarray) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
        """Phrases, their number of words and their counts for the keys that are marked as frequent, in the order of ``totals``."""
        _, first, key = np.unique(self.keys, return_index=True, return_inverse=True)
        chosen = np.flatnonzero(frequent[key])
        key, model = key[chosen], first[key[chosen]]
        places, lengths, counts = self.places[chosen], self.lengths[chosen], self.counts[chosen]
        same = lengths == self.lengths[model]
        for k in range(int(lengths.max(initial=0))):
            reach = np.flatnonzero(same & (lengths > k))
            same[reach] = self.ids[places[reach] + k] == self.ids[self.places[model[reach]] + k]
        totals = np.bincount(key[same], counts[same], len(frequent)).astype(np.int64)
        # Other phrases with the same hash are told apart by their words.
        rows = np.concatenate((first[frequent], chosen[~same]))
        totals = np.concatenate((totals[frequent], counts[~same]))
        names = pa.array(self.names, pa.binary())
        for n in np.unique(self.lengths[rows]).tolist():
            at = np.flatnonzero(self.lengths[rows] == n)
            words = [names.take(pa.array(self.ids[self.places[rows[at]] + k])) for k in range(n)]
            yield pc.binary_join_element_wise(*words, b" ").cast(pa.string()), n, totals[at]


def phrase_counts(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, count`` of phrases that occur at least ``least`` times, and ``lang, n`` with all words.

    Both are exact.  ``size`` is the number of words, from 1 on.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    dictionary = texts.mapInArrow(_chunk_rows(most_words - 1), "lang string, chunk binary, units int, words int").groupBy(
        "lang", "chunk", "units", "words").agg(F.count("*").alias("n"))
    stored = dictionary.mapInArrow(
        _block_rows, "lang string, names binary, ids binary, units binary, counts binary, words long, size long")
    blocks = cut_lineage(stored.withColumn("block", F.monotonically_increasing_id()), "chunks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    def keys_of(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
        return _Block(batch, row, most_words).totals()

    marks = total_counts(blocks, keys_of, size * most_words, lambda totals: (totals >= least).tobytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                frequent = np.frombuffer(b"".join(batch.column("answers")[row].as_py()), bool)
                for phrases, size, counts in _Block(batch, row, most_words).phrases(frequent):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("lang")[row], len(phrases)), phrases,
                         pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), pa.array(counts, pa.int64())],
                        ["lang", "phrase", "size", "count"])

    # A stated number of tasks, which Spark does not merge into a few with many large rows each.
    tasks = -(-blocks.count() // TASK_BLOCKS) or 1
    found = blocks.repartition(tasks, "block").join(marks, "block").mapInArrow(write, "lang string, phrase string, size int, count long")
    counts = found.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count")).filter(F.col("count") >= least)
    return cut_lineage(counts, "phrases"), blocks.groupBy("lang").agg(F.sum("words").alias("n"))


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``most_words`` words and occurs ``a >= least`` times.  It
    is cut in two where ``floor(1000000 * a * a / (l * r))`` is lowest, ``l`` and
    ``r`` being the counts of the parts; that is its score.  A phrase that is
    part of a longer one in at least half of its places is left out.  ``n`` is
    the number of words in the language.

    A null text is empty and a null language is ``und``.  Rows that repeat count
    each time.  Without frequent phrases the result is empty.
    """
    counts, words = phrase_counts(docs, most_words, least)
    phrases = counts.filter("size > 1").withColumnRenamed("count", "a")
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(38,0))" for c in "alr"}
    scored = cuts.withColumn("score", F.expr(f"1000000BD * {exact['a']} * {exact['a']} div ({exact['l']} * {exact['r']})"))
    best = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # Every phrase with the most frequent longer one around it.
    parts = F.expr("""flatten(transform(sequence(2, size - 1), n ->
        transform(sequence(1, size - n + 1), at -> array_join(slice(split(phrase, ' '), at, n), ' '))))""")
    around = phrases.filter("size > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    kept = best.join(around, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(words), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
