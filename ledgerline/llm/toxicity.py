"""Toxic documents, told by a convolutional classifier trained on labelled ones.

The score sees the text only.  Part of the labelled rows is kept back from
training to place the threshold at a score of one half, and to find the
threshold that suits each language best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.conv_text import TextClassifier, fit, word_hashes

MOST_ROWS = 20_000
# One labelled row in so many places the thresholds.
KEPT_BACK = 5
# A language with fewer toxic rows among those takes the common threshold.
LEAST_TOXIC = 20
BATCH_TEXTS = 1000


@dataclass
class ToxicityModel:
    """A classifier with the log-odds at which a text counts as toxic, and for each language that threshold as a score."""

    classifier: TextClassifier
    middle: float
    thresholds: dict[str, float]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1, one half and more for texts that are more likely toxic than not."""
        return _squashed(self.classifier.score([word_hashes(t) for t in texts]) - self.middle)


def _squashed(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the highest F1 value, halfway between the scores next to it."""
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(toxic[order])
    quality = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    # Equal scores fall on the same side.
    quality[:-1][ranked[:-1] == ranked[1:]] = -1
    last = int(quality.argmax())
    return float((ranked[last] + ranked[last + 1]) / 2 if last + 1 < len(ranked) else ranked[last] - 1)


def train(docs: DataFrame, labels: DataFrame, teaches: Column | None = None, most_rows: int = MOST_ROWS) -> ToxicityModel:
    """Fit a model on at most ``most_rows`` labelled documents, those whose hashed ids come first.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with a null in either, or
    with another value than 0 or 1, teach nothing, and neither do those for
    which ``teaches`` is not true.  Without toxic rows, or with nothing else,
    every text scores below one half.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    if teaches is not None:
        usable = usable.filter(teaches)
    chosen = usable.select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_hashes(t).tobytes())

    # The sample is bounded by most_rows, so it always fits a broadcast.
    sample = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "toxic", "lang", hashed("text").alias("words")).toPandas().sort_values("doc_id", kind="stable")
    texts = [np.frombuffer(w, np.uint64) for w in rows.pop("words")]
    toxic = rows["toxic"].to_numpy(float)
    back = np.random.default_rng(2).permutation(len(texts)) % KEPT_BACK == 0
    classifier = fit([t for t, b in zip(texts, back) if not b], toxic[~back])
    if len(set(toxic[~back])) < 2:
        return ToxicityModel(classifier, 1.0, {})
    if not toxic[back].any():
        return ToxicityModel(classifier, 0.0, {})
    odds = classifier.score([t for t, b in zip(texts, back) if b])
    middle = best_threshold(odds, toxic[back])
    thresholds = {}
    for lang, places in pd.Series(range(len(odds))).groupby(rows["lang"].to_numpy()[back]):
        if toxic[back][places].sum() >= LEAST_TOXIC:
            thresholds[lang] = float(_squashed(np.array(best_threshold(odds[places], toxic[back][places]) - middle)))
    return ToxicityModel(classifier, middle, thresholds)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, threshold, toxic`` for each row of ``docs``.

    ``toxic`` tells whether the score reaches the threshold of the row's
    language; a language without one of its own, or none, has 0.5.  A null
    text counts as empty.  Repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                scores = shared.value.score(part.column("text").to_pylist())
                limits = np.array([shared.value.thresholds.get(lang, 0.5) for lang in part.column("lang").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array(limits), pa.array(scores >= limits)],
                                                 ["doc_id", "score", "threshold", "toxic"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(
        score, "doc_id long, score double, threshold double, toxic boolean")
