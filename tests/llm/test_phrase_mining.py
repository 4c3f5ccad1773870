"""Phrase counts and collocations against a plain count in Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import hash_counts, phrase_mining
from ledgerline.llm.words import stable_hashes

SCHEMA = "doc_id long, text string, lang string, phrase string, count string"


def _texts(count):
    rng = random.Random(5)
    vocabulary = ["Ab", "c", "é*", "the", "of", "x\x00y", "New", "york", "q" * 40, " "]
    for _ in range(count):
        yield "".join(rng.choice(vocabulary) + rng.choice([" "] * 9 + ["\t ", ". ", "\n", ",", "!?"]) for _ in range(rng.randint(0, 60)))


def _plain(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least:
                longer = [b for p, b in f.items() if len(phrase) == 2 and len(p) == 3 and b >= least and phrase in (p[:2], p[1:])]
                if all(100 * b < 50 * a for b in longer):
                    cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                    score, k = min(cuts)
                    scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, words[lang], -score


@pytest.mark.parametrize("blocks,part_keys", [(1 << 22, 1 << 20), (300, 50)])
def test_collocations_match_a_plain_count(spark, monkeypatch, blocks, part_keys):
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", blocks)
    monkeypatch.setattr(hash_counts.total_counts, "__defaults__", (part_keys,))
    texts = list(_texts(150))
    rows = [(t, ["a", "b", None, "und"][i % 4]) for i, t in enumerate(texts)] + [(texts[0], "a")] * 12 + [(None, "a"), ("", None)]
    docs = spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    got = phrase_mining.collocations(docs, least=10, top=40).collect()
    assert len(got) > 50
    assert sorted(map(tuple, got)) == sorted(_plain(rows, 10, 40))


def test_phrases_that_share_a_hash_are_counted_apart(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "mix", lambda keys: keys & np.uint64(3 << 62))
    docs = spark.createDataFrame([(i, "new york is in new york", "en", "", "") for i in range(6)], SCHEMA)
    counts, words = phrase_mining.phrase_counts(docs)
    assert {r.phrase: r["count"] for r in counts.collect()} == {"new": 12, "york": 12, "new york": 12}
    assert words.first().n == 36


def test_rare_phrases_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "", ""), (2, None, None, "", "")], SCHEMA)
    assert phrase_mining.collocations(docs).collect() == []
    assert phrase_mining.collocations(docs.limit(0)).collect() == []


def test_texts_are_cut_together_as_they_are_alone(monkeypatch):
    texts = [None, *_texts(40), "", "One", "...", "a b", None]
    cut = lambda rows: [c.tolist() if isinstance(c, np.ndarray) else c for c in phrase_mining._chunks(rows, 2)]
    alone = [cut([t]) for t in texts]
    hashed = []
    monkeypatch.setattr(phrase_mining, "stable_hashes", lambda words: hashed.append(1) or stable_hashes(words))
    text, chunks, units, words = cut(texts)
    assert len(hashed) == 2
    assert text == [i for i, rows in enumerate(alone) for _ in rows[0]]
    for at, together in enumerate((chunks, units, words), 1):
        assert together == [value for rows in alone for value in rows[at]]


def test_key_lists_survive_packing():
    for keys in [[], [0], [5, 9, (1 << hash_counts.KEY_BITS) - 1]]:
        assert hash_counts.unpack_sorted(hash_counts.pack_sorted(np.array(keys, np.uint64))).tolist() == keys
