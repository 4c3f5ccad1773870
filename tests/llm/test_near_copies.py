"""Near copies of documents, vectors and passages against brute force. All texts are made up."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.cap_filters import CapFilters
from ledgerline.llm.components import components
from ledgerline.llm.near_dedup import distinct_documents, near_duplicates, shingles, sketches
from ledgerline.llm.passage_dedup import repeated_passages, without_repeats
from ledgerline.llm.vector_dedup import PASSED, _lister, near_vectors


def prose(rng, n):
    return [rng.choice("time year people way day man thing woman life child world school".split()) + str(rng.randrange(300))
            for _ in range(n)]


def roots(nodes, links):
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(of[a], of[b])
            changed |= of[a] != of[b]
            of[a] = of[b] = least
    return of


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = {}
    for family in range(6):
        base = prose(rng, 80)
        for copy in range(12):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 6])):
                words[rng.randrange(80)] = "edit" + str(rng.random())
            rows[len(rows)] = " ".join(words)
    odd = [None, "", " \t\n", "one", "ONE", "two words", "Two  Words", "a b c d e", "é É", "long " * 30_000]
    return rows | {100 + i: t for i, t in enumerate(odd)}


def sets_of(rows):
    found = {}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        found[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return found


def test_near_duplicates_match_brute_force(spark, texts):
    sets = sets_of(texts)
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    # Extra columns may carry any name, also those the operator uses.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, band int, kept string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if want[i] == i}


def test_near_duplicates_of_nothing_and_without_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (2, "same text"), (2, "same text")], schema)
    assert [r.kept for r in near_duplicates(docs).collect()] == [True] * 4
    assert sorted(str(r.doc_id) for r in distinct_documents(docs).collect()) == ["2", "None", "None"]


def test_sketches_fill_every_bin_and_estimate_similarity():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(1, 1 << 62, 900).astype(np.uint64))
    b = np.unique(np.concatenate((a[:700], rng.integers(1, 1 << 62, 200).astype(np.uint64))))
    made = sketches([a, b, a[:1], a[:3]])
    assert (made != np.uint64((1 << 64) - 1)).all()
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((made[0] == made[1]).mean() - true) < 0.2
    assert len(shingles(None)) == 0 and len(shingles("A b")) == 1


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame(chain + star + [(7, 7), (3, 2), (None, 5)], "x long, y long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for family in range(30):
        base = rng.standard_normal(16)
        for _ in range(8):
            rows.append((len(rows), [float(v) for v in base + 0.13 * rng.standard_normal(16)], family % 2))
    rows += [(900, rows[0][1], 0), (901, rows[0][1], 0), (902, rows[0][1], None), (903, None, 0), (904, [0.0] * 16, 0),
             (905, [float("nan")] * 16, 0), (906, [None] * 16, 0), (907, [2 * v for v in rows[0][1]], 0), (908, [1.0, 2.0], 0)]
    links = []
    for (a, x, p), (b, y, q) in combinations([r for r in rows if r[0] < 902 or r[0] == 907], 2):
        x, y = np.array(x), np.array(y)
        if p == q and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    want = roots([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert len(links) > 100
    assert got == {i: (sum(i in pair for pair in links), want[i], want[i] == i) for i, _, _ in rows}
    assert near_vectors(table.limit(0)).count() == 0


def test_filters_of_a_vector_do_not_grow_with_their_number():
    rng = np.random.default_rng(4)
    x, away = rng.standard_normal((2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    near = 0.98 * x + (1 - 0.98**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
    for words in (16, 2000):
        filters = CapFilters(64, words, 2, PASSED)
        ours, theirs = filters.passing(x), filters.passing(near)
        assert ours.shape == (2000, PASSED)
        assert all(np.intersect1d(a, b).size for a, b in zip(ours, theirs))
    first, second = CapFilters(64, 16, 2, PASSED).codewords()
    products = (x[:, :32] @ first.T)[:, :, None] + (x[:, 32:] @ second.T)[:, None, :]
    closest = np.argsort(-products.reshape(2000, -1), axis=1)[:, :PASSED]
    assert (CapFilters(64, 16, 2, PASSED).passing(x) == np.sort(closest, axis=1)).all()


def test_vectors_are_listed_in_small_steps():
    vectors = np.random.default_rng(6).standard_normal((3000, 64)).astype(np.float32)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(3000)), pa.array([1] * 3000), pa.array([0] * 3000, pa.int32()), pa.array(list(vectors))],
        ["vec_id", "copies", "label", "embedding"])
    listed = list(_lister(4000, PASSED)(iter([batch])))
    assert sum(len(b) for b in listed) == 3000 * PASSED
    assert max(b.nbytes for b in listed) < 8_000_000


def test_passages_are_cut_from_all_but_the_first(spark):
    rng = random.Random(8)
    sentence = lambda n: " ".join(prose(rng, n)).capitalize() + "."
    passage = " ".join(sentence(9) for _ in range(6))
    own = [" ".join(prose(rng, 20)) for _ in range(5)]
    common = "Licensed to all."
    rows = {1: f"{own[0]} {passage} {own[1]}", 2: f"{own[2]}\n{passage.upper()[:0]}{passage} {own[3]}", 3: f"{common}\n{own[4]}",
            4: f"{common}\nNothing else.", 5: passage.replace(" ", "  "), 6: None, 7: ""}
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows.items()], "doc_id long, text string, n_chars int, start string")
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {2, 5}
    assert rows[2][found[2].start : found[2].end] == passage and found[2].first_doc_id == 1 and found[2].n_words == 54
    left = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert {i: r.text for i, r in left.items()} == {i: t for i, t in rows.items() if i not in (2, 5)} | {
        2: f"{own[2]}\n {own[3]}"}
    assert left[2].n_chars == len(left[2].text) and left[1].n_chars == 5


def cut_words(texts, least):
    """By brute force: for each text, which words stand in a window that occurred before."""
    seen, cut = {}, {}
    for i, text in sorted(texts.items()):
        words = text.lower().split()
        cut[i] = [False] * len(words)
        for at in range(len(words) - least + 1):
            if seen.setdefault(tuple(words[at : at + least]), (i, at)) != (i, at):
                cut[i][at : at + least] = [True] * least
    return cut


def test_passages_match_brute_force(spark):
    rng = random.Random(3)
    source = prose(rng, 3000)
    texts = {}
    for i in range(150):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            at = rng.randrange(2900)
            parts += source[at : at + rng.randrange(25, 90)] if rng.random() < 0.5 else prose(rng, rng.randrange(40))
        texts[i] = rng.choice([" ", "\n", "  "]).join(rng.choice([w, w.capitalize()]) for w in parts)
    texts[150] = "la " * 41
    texts[151] = "one two three " * 200
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {i: [w for w, gone in zip(texts[i].split(), cut) if not gone] for i, cut in cut_words(texts, 30).items()}
    assert {r.doc_id: r.text.split() for r in without_repeats(docs).collect()} == {
        i: words for i, words in want.items() if words or not texts[i].split()}


def test_phrases_that_occur_apart_are_no_passage(spark):
    names = [f"Anna{i} Berg{i}" for i in range(40)]
    rows = [(i, f"{name} kam. Die {name} ging.") for i, name in enumerate(names)] + [(99, " ".join(names))]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_passages_inside_sentences_and_without_spaces(spark):
    rng = random.Random(4)
    passage = " ".join(prose(rng, 31))
    signs = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(60))
    thai = "".join(chr(rng.randrange(0x0E01, 0x0E2F)) for _ in range(400))
    rows = {1: f"so {passage} it", 2: f"İ we {passage} they", 3: signs, 4: f"一{signs}二", 5: thai, 6: f"x\n{thai}\ny"}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r.doc_id: rows[r.doc_id][r.start : r.end] for r in repeated_passages(docs).collect()}
    assert found == {2: passage, 4: signs, 6: thai}


def test_different_texts_that_share_an_id_all_stay(spark):
    rng = random.Random(6)
    a, b, c = (" ".join(prose(rng, 40)) for _ in range(3))
    rows = [(1, a), (2, b), (2, c), (2, c), (3, a), (4, c)]
    left = distinct_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(r.text for r in left) == sorted([a, b, c])
