"""A small convolutional text classifier over hashed words, trained in numpy.

Every word's vector is the sum of three rows of hashed tables, so two words
share a whole vector practically never.  Filters of several widths slide over
the words, each keeps its highest response in the text, and a logistic unit
joins these.  Texts of any length are scored in pieces of bounded size, since
the highest response of a text is that of its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerline.llm.words import stable_hashes

TABLES = 3
ROWS = 1 << 15
DEPTH = 4
WIDTHS = (1, 2, 3)
FILTERS = 4
PIECE_WORDS = 1 << 16
# Texts that every table row is taken to be in before any is counted.
SMOOTHING = 5.0

_PAD = max(WIDTHS) - 1
# Everything but letters parts words; bytes from 128 on belong to letters outside ASCII.
_APART = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    return stable_hashes((text or "").lower().encode(errors="replace").translate(_APART).split())


def table_rows(hashes: np.ndarray) -> np.ndarray:
    """For each word the rows of the tables that make up its vector."""
    bits = ROWS.bit_length() - 1
    return np.stack([(hashes >> np.uint64(bits * t) & np.uint64(ROWS - 1)).astype(np.int32) + t * ROWS for t in range(TABLES)], axis=1)


def _pieces(texts: list[np.ndarray], most: int) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts side by side, up to about ``most`` words at a time: owners, rows, and where each piece's windows start and end.

    A word beyond the last table row stands behind each text, so that short texts have windows too.
    """
    nothing = np.full((_PAD, TABLES), TABLES * ROWS, np.int32)
    owners, parts, bounds, at = [], [], [], 0
    for owner, rows in enumerate(texts):
        padded = np.concatenate([rows if len(rows) else nothing[:1], nothing])
        for start in range(0, len(padded) - _PAD, most):
            part = padded[start : start + most + _PAD]
            owners.append(owner)
            parts.append(part)
            bounds += [at, at + len(part) - _PAD]
            at += len(part)
            if at >= most:
                yield owners, np.concatenate(parts), np.array(bounds)
                owners, parts, bounds, at = [], [], [], 0
    if owners:
        yield owners, np.concatenate(parts), np.array(bounds)


@dataclass
class TextClassifier:
    """Tables, filters of each width, and the logistic unit."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.responses = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"responses": None}

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-odds of label 1 for whole texts, given by their words' hashes; also for a text without words."""
        if self.responses is None:
            # What each table row adds to each filter at each of its places, side by side.
            places = np.concatenate(self.filters).transpose(1, 0, 2).reshape(DEPTH, -1)
            self.responses = (self.vectors @ places).astype(np.float32)
        best = np.full((len(texts), len(WIDTHS) * FILTERS), -np.inf, np.float32)
        for owners, rows, bounds in _pieces([table_rows(t) for t in texts], PIECE_WORDS):
            at_word = self.responses[rows[:, 0]]
            for t in range(1, TABLES):
                at_word += self.responses[rows[:, t]]
            found = np.zeros((len(rows) + 1, len(WIDTHS) * FILTERS), np.float32)
            place = 0
            for i, width in enumerate(WIDTHS):
                for k in range(width):
                    found[: len(rows) - k, i * FILTERS : (i + 1) * FILTERS] += at_word[k:, place : place + FILTERS]
                    place += FILTERS
            np.maximum.at(best, owners, np.maximum.reduceat(found, bounds)[::2])
        return np.maximum(best, 0) @ self.weights + self.bias


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 1, batch: int = 32, rate: float = 0.02,
        seed: int = 1) -> TextClassifier:
    """Train on whole texts, given by their words' hashes, and their 0/1 labels by gradient steps with per-weight rates.

    Both labels weigh the same.  The first table column starts as the log-odds
    of label 1 among the texts that hold a row, which the filters then refine.
    """
    rng = np.random.default_rng(seed)
    rows = [table_rows(t) for t in texts]
    share = labels.mean() if len(labels) else 0.0
    vectors = rng.normal(0, 0.05, (TABLES * ROWS + 1, DEPTH))
    vectors[-1] = 0
    filters = [rng.normal(0, 0.1, (w, DEPTH, FILTERS)) for w in WIDTHS]
    model = TextClassifier(vectors, filters, rng.normal(0.3, 0.05, len(WIDTHS) * FILTERS), 0.0)
    if not 0 < share < 1:
        # One label only teaches nothing.
        model.weights[:] = 0
        return model
    held = np.zeros((2, len(vectors)))
    for words, label in zip(rows, labels):
        held[int(label), np.unique(words)] += 1
    odds = [(held[k] + SMOOTHING * part) / part for k, part in ((0, 1 - share), (1, share))]
    vectors[:-1, 0] = np.log(odds[1] / odds[0])[:-1].clip(-2, 8) / TABLES
    for f in filters:
        f[:, 0] = 1 / len(f)
    # Rare words have few gradients, so their vectors must not take full steps.
    seen = [np.ones(vectors.shape), *(np.full(p.shape, 1e-3) for p in (*filters, model.weights))]
    seen_bias = 1e-3

    def step(parameter: np.ndarray, gradient: np.ndarray, squares: np.ndarray, at=slice(None)) -> None:
        squares[at] += gradient**2
        parameter[at] -= rate * gradient / np.sqrt(squares[at])

    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            columns, picked = [], []
            nothing = np.full((_PAD, TABLES), TABLES * ROWS, np.int32)
            padded = [np.concatenate([rows[i] if len(rows[i]) else nothing[:1], nothing]) for i in chosen]
            lengths = np.array([len(p) for p in padded])
            ends = np.cumsum(lengths)
            words = np.concatenate(padded)
            x = vectors[words].sum(axis=1)
            for f in filters:
                sums = np.zeros((len(words), FILTERS))
                for k, place in enumerate(f):
                    sums[: len(words) - k] += x[k:] @ place
                # The place of each text's highest response, to which alone the gradient goes back.
                top = np.array([e - n + sums[e - n : e - _PAD].argmax(axis=0) for e, n in zip(ends, lengths)])
                picked.append(top)
                columns.append(np.take_along_axis(sums, top, axis=0))
            pooled = np.hstack(columns)
            active = np.maximum(pooled, 0)
            odds = (active @ model.weights + model.bias).clip(-30, 30)
            weight = np.where(labels[chosen] == 1, 0.5 / share, 0.5 / (1 - share))
            error = weight * (1 / (1 + np.exp(-odds)) - labels[chosen]) / len(chosen)
            back = error[:, None] * model.weights * (pooled > 0)
            step(model.weights, active.T @ error, seen[-1])
            seen_bias += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
            gradient: dict[str, list] = {"rows": [], "values": []}
            for i, (f, top) in enumerate(zip(filters, picked)):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                change = np.zeros_like(f)
                for k in range(len(f)):
                    change[k] = np.einsum("bfd,bf->df", x[top + k], part)
                    gradient["rows"].append(words[top + k].reshape(-1, TABLES))
                    gradient["values"].append((part[:, :, None] * f[k].T).reshape(-1, DEPTH))
                step(f, change, seen[i + 1])
            touched = np.concatenate(gradient["rows"])
            values = np.repeat(np.concatenate(gradient["values"]), TABLES, axis=0)
            unique, place = np.unique(touched.ravel(), return_inverse=True)
            sums = np.zeros((len(unique), DEPTH))
            np.add.at(sums, place, values)
            sums[unique == TABLES * ROWS] = 0
            step(vectors, sums, seen[0], unique)
    return model
