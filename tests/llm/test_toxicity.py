"""Toxicity scores on held-out and odd rows. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import conv_text, toxicity

RUDE = ["blorkish", "snerd", "grumblefink"]
SCHEMA = "doc_id long, text string, lang string, score string, toxic string"


def _documents(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        words = ["".join(rng.choices("etaoinshr", k=rng.randint(1, 7))) for _ in range(rng.randint(5, 120))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE).upper() + rng.choice(["", "!", "***"]))
        yield i, " ".join(words), ["aa", "bb", None][i % 3], "x", int(toxic)


def test_held_out_documents_and_odd_rows(spark):
    rows = list(_documents(1500, 3))
    labels = [(i, toxic) for i, *_, toxic in rows] + [(None, 1), (3, None), (4, 7), (999_999, 1)]
    odd = [(5000, None, None, "", ""), (5001, "", "zz", "", ""), (5002, "** 12", "aa", "", ""), (None, "snerd blorkish", "aa", "", "")]
    docs = spark.createDataFrame([(i, t, lang, s, str(y)) for i, t, lang, s, y in rows] + odd + odd[:1], SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 3 > 0)
    got = toxicity.scored(docs, model).collect()
    assert len(got) == 1505 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 1500 and r.doc_id % 3 == 0]
    right = [(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held]
    assert np.mean(right) > 0.97
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[None] >= 0.5 > max(by_id[5000], by_id[5001]) and by_id[5000] == by_id[5001] == by_id[5002]


def test_a_text_scores_the_same_in_pieces(monkeypatch):
    texts = [conv_text.word_hashes(t) for _, t, *_ in _documents(60, 4)] + [conv_text.word_hashes("")]
    model = conv_text.fit(texts[:50], np.arange(50) % 5 == 0, epochs=2)
    whole = model.score(texts)
    for most in (1, 2, 7, 50):
        monkeypatch.setattr(conv_text, "PIECE_WORDS", most)
        assert np.allclose(model.score(texts), whole, atol=1e-5)
    assert np.allclose([model.score([t])[0] for t in texts], whole, atol=1e-5)


def test_one_label_or_no_rows_call_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "snerd", None, "", "")], SCHEMA)
    for labels in [[], [(1, 1)], [(1, 0)]]:
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.scored(docs, model).first().score < 0.5
    assert toxicity.scored(docs.limit(0), model).collect() == []


def test_threshold_takes_equal_scores_together():
    scores, toxic = np.array([3.0, 2, 2, 1]), np.array([1, 1, 0, 0])
    assert toxicity.best_threshold(scores, toxic) == 1.5
    assert toxicity.best_threshold(scores, np.ones(4)) < 1
