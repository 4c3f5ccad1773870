"""Quality rules: fixed counts that reject a document outright, then boosted trees over text statistics.

The trees learn from labelled documents (quality 1 or 0).  Their score may
only fall as symbols, repetition or capitals grow, so a document never gains
by getting worse in one of these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.boosted_trees import BoostedTrees, fit
from ledgerline.llm.words import local_hashes, windows, words_of

WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Statistics the trees see, with the direction their score may take as each grows.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "digits_per_char": -1,
    "capitals_per_char": -1,
    "dup_lines_share": -1,
    "repeat_words_share": -1,
    "distinct_words_share": 0,
    "words_per_line": 0,
    "stops_per_word": 0,
}

_SPACES = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")


def text_counts(text: str | None) -> tuple[list[int], list[float]]:
    """The values of ``COUNTS`` and of ``FEATURES`` for one whole text."""
    words = words_of(text)
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    byte = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    chars = int(len(text) - byte[_SPACES].sum())
    symbols = int(byte[_SYMBOLS].sum())
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    dup_lines = len(lines) - len(set(lines))
    hashes = local_hashes(words)
    repeated = _words_in_repeats(windows(hashes, WINDOW), n)
    features = [
        np.log1p(n), chars / n, symbols / n, byte[ord("!")] / n, byte[48:58].sum() / chars, byte[65:91].sum() / chars,
        dup_lines / len(lines), repeated / n, len(np.unique(hashes)) / n, n / len(lines), byte[list(b".?")].sum() / n,
    ]
    return [n, chars, symbols, dup_lines, repeated], features


def _words_in_repeats(window: np.ndarray, n: int) -> int:
    """How many of ``n`` words lie in a window that the text holds twice or more."""
    if len(window) < 2:
        return 0
    _, group, count = np.unique(window, return_inverse=True, return_counts=True)
    edge = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(count[group] > 1)
    edge[starts] += 1
    edge[starts + WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> BoostedTrees:
    """Fit the trees on at most ``most_rows`` labelled documents, those whose hashed ids come first.

    ``labels`` holds ``doc_id`` and ``quality``; rows with a null in either, or
    with another value than 0 or 1, teach nothing.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", "quality").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    )
    # The sample is bounded by most_rows, so it always fits a broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = _features(F.col("text"))
    rows = sample.select("doc_id", "quality", features.alias("x")).toPandas().sort_values("doc_id", kind="stable")
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_counts(t)[1])

    return compute(text)


def verdict(text: Column, model: BoostedTrees) -> Column:
    """A struct for each text: ``COUNTS``, ``base_failed``, ``score`` and ``kept``.

    A null or empty text has no words, so it fails the fixed rules.  Scores
    are the log-odds of good quality; from 0 on a text is kept.
    """
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [text_counts(t) for t in texts]
        out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS, dtype="int64")
        out["base_failed"] = (out.n_words < 10) | (100 * out.n_repeat_words > 20 * out.n_words)
        out["score"] = model.score(np.array([x for _, x in found], float).reshape(len(found), len(FEATURES)))
        out["kept"] = ~out.base_failed & (out.score >= 0)
        return out

    return judge(text)


def judged(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """One row for each document: its id, its counts and whether it is kept."""
    return docs.select("doc_id", verdict(F.col("text"), model).alias("_v")).select("doc_id", "_v.*")


def good_documents(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """The kept documents with all their columns."""
    return docs.filter(verdict(F.col("text"), model)["kept"])
