"""Near-duplicate documents by MinHash sketches, confirmed on whole shingle sets.

A document's set holds its distinct windows of five lower-cased words.  Equal
sets collapse into one class first.  Each class is sketched by fast similarity
sketching: round after round throws every shingle into a random bin until all
bins are filled, and from round ``BINS`` on each round serves one fixed bin,
so none stays empty.  Bands of bins propose links and the whole sets decide.

With 28 bands of 4 bins, a pair at similarity 0.75 is missed with a
probability of about 2 in 100,000, a closer pair less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import components
from ledgerline.llm.word_encoder import bounded_groups
from ledgerline.llm.words import mix, stable_hashes, windows, words_of
from ledgerline.session import cut_lineage

SHINGLE = 5
BANDS, ROWS = 28, 4
BINS = BANDS * ROWS
PERCENT = 75

_EMPTY = np.uint64((1 << 64) - 1)
_VALUE_BITS = np.uint64(44)
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word windows; of all words as one when there are fewer than five."""
    words = words_of(text, lower=True)
    hashes = stable_hashes(words)
    return np.unique(windows(hashes, min(SHINGLE, len(words)))) if words else np.empty(0, np.uint64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """``BINS`` minimums for each set; a bin agrees for two sets with a probability equal to their similarity."""
    filled = np.full(len(sets) * BINS, _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for turn in range(2 * BINS):
        h = mix(elements ^ _SEEDS[turn])
        place = ((h >> _VALUE_BITS) * np.uint64(BINS) >> np.uint64(20)).astype(np.int64) if turn < BINS else turn - BINS
        value = h & np.uint64((1 << 44) - 1) | np.uint64(turn) << _VALUE_BITS
        np.minimum.at(filled, owner * BINS + place, value)
        open_sets = (filled.reshape(-1, BINS) == _EMPTY).any(axis=1)
        still = open_sets[owner]
        if not still.any():
            break
        owner, elements = owner[still], elements[still]
    return filled.reshape(-1, BINS)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch; keys of different bands differ."""
    cells = sketch.reshape(len(sketch), BANDS, ROWS)
    with np.errstate(over="ignore"):
        key = mix(np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), cells.shape[:2]))
        for k in range(ROWS):
            key = mix(key + cells[:, :, k])
    return key.view(np.int64)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in bounded_groups(batch.column("text").to_pylist()):
            sets = [shingles(t) for t in texts]
            bands = band_keys(sketches(sets))
            ids = batch.column("doc_id").slice(done, len(texts))
            done += len(texts)
            offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                ids,
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
            ], ["doc_id", "n_shingles", "set_key", "bands"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


@F.pandas_udf(T.BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([bool(_linked([x], [y])[0, 0]) for x, y in zip(a, b)])


def _linked(left: list[bytes], right: list[bytes], width: int = 4096) -> np.ndarray:
    """For each set on the left and each on the right, whether they are similar enough.

    Shared shingles are counted as a product of membership matrices, ``width``
    shingles at a time.
    """
    sides = [[np.frombuffer(s, np.uint64) for s in sets] for sets in (left, right)]
    sizes = [np.array([len(s) for s in sets], np.int64) for sets in sides]
    values = [np.concatenate(sets) for sets in sides]
    owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
    both = np.intersect1d(*values)
    shared = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, len(both), width):
        columns = both[at : at + width]
        member = []
        for value, owner, n in zip(values, owners, sizes):
            place = np.minimum(np.searchsorted(columns, value), len(columns) - 1)
            hit = columns[place] == value
            member.append(np.zeros((len(n), len(columns)), np.float32))
            member[-1][owner[hit], place[hit]] = 1
        shared += np.rint(member[0] @ member[1].T).astype(np.int64)
    return 100 * shared >= PERCENT * (sizes[0][:, None] + sizes[1][None, :] - shared)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to and ``kept`` marks
    the document that has it.  A null or empty text has no shingles and links
    with nothing.  A row without an id links with nothing, has no component
    and is kept.  Rows that repeat an id should repeat its text too; they then
    share one result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = cut_lineage(
        texts.mapInArrow(_sketch_rows, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    usable = rows.filter("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    members = usable.join(classes, ["set_key", "doc_id"], "left_semi").select("doc_id", F.explode("bands").alias("band"))
    groups = cut_lineage(_groups_by_head(members), "groups")
    wanted = groups.select("doc_id").distinct()
    sets = cut_lineage(
        _roughly(texts, wanted).join(wanted, "doc_id", "left_semi").mapInArrow(_set_rows, "doc_id long, shingles binary")
        .dropDuplicates(["doc_id"]), "shingle-sets")

    # One comparison with the head joins most of a group; the rest is compared with all members.
    links = cut_lineage(_links_to_head(groups, sets), "links-to-head")
    found = components(links)
    found = components(found.toDF("a", "b").union(_other_links(groups, sets, found)))

    joined = classes.join(found, classes.doc_id == found.node, "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return rows.join(joined, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _roughly(texts: DataFrame, wanted: DataFrame, residues: int = 1 << 20) -> DataFrame:
    """The wanted texts and few others, found without moving any text.

    At most ``residues`` hash residues are broadcast. The more ids are wanted,
    the more other texts pass; no wanted one is lost.
    """
    residue = F.pmod(F.xxhash64("doc_id"), F.lit(residues)).alias("residue")
    some = F.broadcast(wanted.select(residue).distinct())
    return texts.join(some, F.pmod(F.xxhash64("doc_id"), F.lit(residues)) == some.residue, "left_semi")


def _groups_by_head(members: DataFrame) -> DataFrame:
    """``head, doc_id``: documents that share a band, under the band's most central member, itself included.

    The member with the most company over all its bands is the likeliest
    origin of the others.  Bands with the same head form one group.
    """
    sizes = members.groupBy("band").count().filter("count > 1")
    shared = cut_lineage(members.join(sizes, "band"), "shared-bands")
    company = shared.groupBy("doc_id").agg(F.sum("count").alias("company"))
    heads = shared.join(company, "doc_id").groupBy("band").agg(
        F.max(F.struct("company", -F.col("doc_id"))).alias("best")).select("band", (-F.col("best.col2")).alias("head"))
    return shared.join(heads, "band").select("head", "doc_id").distinct()


def _links_to_head(groups: DataFrame, sets: DataFrame) -> DataFrame:
    members = groups.filter("head != doc_id").join(sets, "doc_id")
    heads = sets.select(F.col("doc_id").alias("head"), F.col("shingles").alias("of_head"))
    return members.join(heads, "head").filter(_similar("shingles", "of_head")).select(
        F.col("head").alias("a"), F.col("doc_id").alias("b"))


def _other_links(groups: DataFrame, sets: DataFrame, found: DataFrame, block: int = 512) -> DataFrame:
    """Links between components that still share a group, at least one for any two that are linked.

    Of such a link one end at least lies outside the group's largest
    component.  Those documents are compared with all members, in blocks that
    are each a task's work; no pairs are written but the links found.
    """
    placed = groups.join(found, groups.doc_id == found.node, "left").select(
        "head", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = placed.groupBy("head", "component").count()
    plan = sizes.groupBy("head").agg(
        F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("members"), F.count("*").alias("parts"),
    ).filter("parts > 1").select(
        "head", F.col("most.component").alias("largest"),
        F.ceil((F.col("members") - F.col("most.count")) / block).cast("int").alias("rows"),
        F.ceil(F.col("members") / block).cast("int").alias("columns"))
    mixed = cut_lineage(placed.join(plan, "head"), "mixed-groups")

    def dealt(side: DataFrame, own: str, other: str, left: bool) -> DataFrame:
        own_block = F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int").alias(own[0])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0])
        cells = side.select("head", "doc_id", "component", own_block, every, F.lit(left).alias("left"))
        return cells.select("head", "r", "c", "left", "doc_id", "component")

    cells = dealt(mixed.filter("component != largest"), "rows", "columns", True).unionByName(
        dealt(mixed, "columns", "rows", False))
    return cells.join(sets, "doc_id").groupBy("head", "r", "c").applyInPandas(_cell_links, "a long, b long")


def _cell_links(cell: pd.DataFrame) -> pd.DataFrame:
    left, right = cell[cell.left], cell[~cell.left]
    links = []
    if len(left) and len(right):
        found = _linked(list(left.shingles), list(right.shingles))
        found &= left.component.to_numpy()[:, None] != right.component.to_numpy()[None, :]
        for i in np.flatnonzero(found.any(axis=1)):
            # One link for each component is enough to join it.
            links += [(left.doc_id.iloc[i], other) for other in np.unique(right.component.to_numpy()[found[i]])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept; rows without an id all stay.

    Different texts that share an id are compared as documents of their own.
    """
    named = docs.filter("doc_id is not null")
    text_key = F.xxhash64("text")
    shared = cut_lineage(named.groupBy(F.col("doc_id").alias("_shared")).agg(
        F.min(text_key).alias("_first"), F.max(text_key).alias("_last")).filter("_first < _last").drop("_last"), "shared-ids")
    # One text keeps the id. The others get large ones, so that ordinary ids are kept before them.
    other = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(1 << 62)
    own = named.join(shared, named.doc_id == shared._shared, "left").withColumn(
        "_own", F.when(text_key != F.col("_first"), other).otherwise(F.col("doc_id").cast("long")))
    kept = near_duplicates(own.select(F.col("_own").alias("doc_id"), "text")).filter("kept").select(
        F.col("doc_id").alias("_own")).distinct()
    return own.join(kept, "_own", "left_semi").dropDuplicates(["_own"]).select(*docs.columns).unionByName(
        docs.filter("doc_id is null"))
