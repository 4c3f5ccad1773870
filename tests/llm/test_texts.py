"""Quality rules, secrets, page texts and tokens. All texts, pages and credentials are made up."""

import base64
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import backoff_model, quality, secret_scan
from ledgerline.llm.boosted_trees import fit
from ledgerline.llm.html_text import main_text, page_texts
from ledgerline.llm.pieces import PieceModel, encoded
from ledgerline.llm.word_encoder import WordEncoder

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def test_trees_keep_their_direction_and_generalise():
    rng = np.random.default_rng(4)
    x = rng.random((4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) > 0.6).astype(float)
    model = fit(x[:2000], y[:2000], np.array([1, 0, -1]))
    assert ((model.score(x[2000:]) > 0) == y[2000:]).mean() > 0.95
    for feature, sign in ((0, 1), (2, -1)):
        line = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
        line[:, :, feature] = np.linspace(0, 1, 40)
        steps = np.diff(model.score(line.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-9).all()


def test_one_class_or_no_rows_give_a_neutral_model():
    x = np.ones((3, 2))
    for model in (fit(x, np.ones(3), np.zeros(2)), fit(x[:0], np.ones(0), np.zeros(2))):
        assert list(model.score(x)) == [0, 0, 0]


def test_text_counts():
    counts = lambda text: quality.text_counts(text)[0]
    assert counts(None) == counts("") == counts(" \n\t") == [0, 0, 0, 0, 0]
    assert counts("a b é* #\nx\nx\n \n \nx") == [6, 9, 2, 2, 0]
    assert counts("a b c d e a b c d e") == [10, 10, 0, 0, 10]
    assert counts("1 2 3 4 5 6 " + "1 2 3 4 5") [4] == 10


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(300):
        words = ["".join(rng.choices("etaoinshr", k=rng.randint(1, 9))) for _ in range(60)]
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else [w + rng.choice(["***", "&&&"]) for w in words]), 1))
        labels.append((i, int(good)) if i < 200 else (i, None))
    docs = spark.createDataFrame(rows + [(900, None, 1), (901, "", 1)], "doc_id long, text string, score int")
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {r.doc_id: r.kept for r in quality.judged(docs, model).collect()}
    assert all(kept[i] == (i % 3 > 0) for i in range(200, 300)) and not kept[900] and not kept[901]
    assert quality.good_documents(docs, model).columns == docs.columns


def test_secret_spans(spark):
    rng = random.Random(3)
    key = base64.b64encode(rng.randbytes(30)).decode()
    text = f'é💥 my PassWord = "abc123" and token: x1, {key} or AKIA{"Z9" * 8} in get_user_profile_settings {"0f" * 12} 1234567890123456789'
    ordinary = " ".join("the quick reader finds many ordinary identifiers and configuration settings in a page of text".split() * 3)
    docs = spark.createDataFrame([(i, f"{ordinary} {i}") for i in range(400)], "doc_id long, text string")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    cases = spark.createDataFrame([(1, text, 3), (2, None, 3), (3, ordinary, 3)], "doc_id long, text string, found int")
    rows = {r.doc_id: r for r in secret_scan.scanned(cases, ratios).collect()}
    spans = [s.split(":") for s in rows[1].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("assign", 'PassWord = "abc123'), ("random", key), ("access", "AKIA" + "Z9" * 8), ("hex", "0f" * 12)]
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 1, 1)
    assert rows[2].spans == rows[3].spans == ""
    clean = {r.doc_id: r.text for r in secret_scan.redacted(cases, ratios).collect()}
    assert clean[1].startswith('é💥 my [secret]" and token: x1, [secret] or [secret] in get_user_profile_settings [secret] 1234')
    assert clean[2] is None and clean[3] == ordinary


def _plain_spans(text, ratios):
    """The same spans by Python's own patterns, every pair of spans compared."""
    text, size = text or "", len(secret_scan.ALPHABET)
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    more = []
    for m in re.finditer("[A-Za-z0-9+/_=-]{16,}", text):
        codes = [secret_scan.ALPHABET.index(c) for c in m[0]]
        ratio = sum(ratios[a * size + b] for a, b in zip(codes, codes[1:]))
        if re.search("[A-Za-z]", m[0]) and ratio >= secret_scan.LEAST_RATIO and not any(
                a < m.end() and m.start() < b for a, _, b in found):
            more.append((m.start(), 3, m.end()))
    return ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found + more))


def test_secret_spans_equal_a_plain_search(spark):
    rng = random.Random(12)
    parts = ["token=", "Secret: '", "api_key", " ", " ", "\n", "é", "💥", "AKIA", "Q7XZ2PL9K4MW8RTV", "0f3a9c", "deadbeef" * 3, "word", "_", "x9Kq/Zp2+Lm7Vt4=", "="]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)] + [None, "", "deadbeef" * 3]
    ordinary = "many ordinary words name the settings of a program in its configuration files"
    ratios = secret_scan.train(secret_scan.labelled_samples(
        spark.createDataFrame([(i, f"{ordinary} {i}") for i in range(300)], "doc_id long, text string")))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "y")], "doc_id long, text string, spans string")
    rows = secret_scan.scanned(docs, ratios).collect()
    assert len(rows) == len(texts) + 1 and secret_scan.scanned(docs.limit(0), ratios).collect() == []
    assert [(r.doc_id, r.spans) for r in rows] == [(r.doc_id, _plain_spans(texts[r.doc_id], ratios)) for r in rows]
    assert {s.split(":")[0] for r in rows for s in r.spans.split(",") if s} == set(secret_scan.KINDS)


def test_a_long_list_of_checksums(spark):
    text = "\n".join(f"{i:064x}  file" for i in range(20_000))
    row = secret_scan.scanned(spark.createDataFrame([(1, text)], "doc_id long, text string"), [0.0] * len(secret_scan.ALPHABET) ** 2).first()
    assert row.n_hex == 20_000 and row.spans.endswith(f"hex:{len(text) - 70}:{len(text) - 6}")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just &amp; text", "just & text"), ("<p>a<p>b<br>c", "a b c"),
    ("<nav><a>Menu</a></nav><article><h1>T<b>it</b>le</h1><p>Body  text\n here.</article><footer>f</footer>", "Title Body text here."),
    ("<div class='cookie-notice'>We use cookies on this very long notice.</div><div><p>One.</p><p>Two.</p></div>", "One. Two."),
    ("<main><p>Long enough article text.</p><form><p>Sign</p></form><div id='comments'><p>A reader wrote this.</p></div></main>",
     "Long enough article text."),
    ("<article><p>x<script>if (a</b) '</p>'</script><style>p{}</style>y</article>", "x y"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_main_text_keeps_what_stands_beside_the_largest_part():
    lead, rest, end = "A lead paragraph of the article.", "A paragraph of its largest part. " * 9, "A closing paragraph of the article."
    page = (f"<body><header><h1>Site</h1></header><div><h2>Title</h2><p>{lead}</p><div><p>{rest}</p><p>{rest}</p></div>"
            f"<div><p>{end}</p></div></div><footer>A firm.</footer>")
    assert main_text(page) == " ".join(f"Title {lead} {rest} {rest} {end}".split())


@pytest.mark.parametrize("before, after", [
    ("<body><div class='content-sidebar-wrap'>", "<div class='sidebar'><h2>More</h2><p>Other news.</p></div></div>"),
    ("<body class='has-sidebar'><div class='has-sidebar'><p>", "</div><footer>A firm.</footer>"),
    ("<body><form id='aspnetForm'><nav><a>Menu</a></nav>", "<input><div id='comments'><p>" + "A reader wrote. " * 30 + "</p></div></form>"),
    ("<head><title>T</title><meta charset='utf-8'><body>", ""), ("<head><title>T</title>", ""),
    ("<body><aside>", "</aside><p>Short.</p>"), ("<body><header><h1>Site</h1></header><form>", "</form>"),
])
def test_main_text_inside_wrappers(before, after):
    article = "<article><h1>Title</h1><p>The first long paragraph of it.</p><p>The second long paragraph of it.</p></article>"
    for page in (article, article.replace("article", "div")):
        if "aside" not in before or page is article:
            assert main_text(before + page + after) == "Title The first long paragraph of it. The second long paragraph of it."


@pytest.mark.parametrize("part, kept", [
    ("<h2 id='related-work'>Related work</h2>", "Related work"), ("<h2 id='header-files'>Header files</h2>", "Header files"),
    ("<p class='share-price'>It fell.</p>", "It fell."), ("<div class='share-price'>It fell.</div>", "It fell."),
    ("<section id='comments'><h2>Comments</h2><p>They start with a hash sign.</p></section>", "Comments They start with a hash sign."),
    ("<section id='comments'><h2>Comments</h2><div class='comment'><time>1 May</time><p>Nice!</p></div></section>", ""),
    ("<div id='comments'><p>Nice!</p></div>", ""), ("<div class='share-buttons'><a>Mail</a></div>", ""), ("<div class='ad'>Buy!</div>", ""),
    ("<p>Press <button>Save</button> now.</p><button>Share</button>", "Press Save now."),
])
def test_main_text_judges_parts_by_more_than_a_word_in_their_name(part, kept):
    page = f"<article><h1>Title</h1><p>The first paragraph of the article.</p>{part}<p>The last one.</p></article>"
    assert main_text(page) == " ".join(f"Title The first paragraph of the article. {kept} The last one.".split())


@pytest.mark.parametrize("unit", ["<td>x ", "<div>x ", "<b>x <div>", "<p>x </b>"])
def test_main_text_of_deep_pages(unit):
    start = time.monotonic()
    assert main_text("<table>" + unit * 50_000) == " ".join("x" * 50_000)
    assert time.monotonic() - start < 30


def test_page_texts(spark):
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (2, None, None, None), (3, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, page_texts(pages).collect()), key=str) == [
        (1, "u", "a", 1), (1, "u", "a", 1), (2, None, "", 0), (3, "v", "", 0)]
    assert page_texts(pages.limit(0)).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abeinrst AZ.,'\n\t12é日💥 ", max_size=60))
def test_pieces_and_word_ids_equal_the_libraries(text):
    if not hasattr(test_pieces_and_word_ids_equal_the_libraries, "made"):
        with open(f"{VOCABULARIES}/piece_bpe_32k.model", "rb") as f, open(f"{VOCABULARIES}/word_bpe_49k.json") as g:
            content, definition = f.read(), g.read()
        test_pieces_and_word_ids_equal_the_libraries.made = (
            PieceModel(content), sentencepiece.SentencePieceProcessor(model_proto=content),
            WordEncoder(definition, most_words=50), Tokenizer.from_str(definition))
    own, library, words, tokenizer = test_pieces_and_word_ids_equal_the_libraries.made
    assert own.encode(text).tolist() == library.encode(text)
    assert own.decode(own.encode(text)) == text
    assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_unigram_splits_equal_the_library():
    # The same pieces read as a unigram model, with fractional scores so that no two splits tie.
    from sentencepiece import sentencepiece_model_pb2 as pb

    with open(f"{VOCABULARIES}/piece_bpe_32k.model", "rb") as f:
        model = pb.ModelProto.FromString(f.read())
    rng = random.Random(1)
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = -rng.uniform(5, 15) if piece.type == 1 else 0
    content = model.SerializeToString()
    own, library = PieceModel(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    for _ in range(300):
        text = "".join(rng.choices("etaoin shr日", k=rng.randint(0, 30)))
        assert own.encode(text).tolist() == library.encode(text)


def test_encoded_table(spark):
    docs = spark.createDataFrame([(1, "two words"), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: (r.n_ids, r.round_trip) for r in encoded(docs, f"{VOCABULARIES}/piece_bpe_32k.model").collect()}
    assert rows == {1: (2, True), 2: (0, True), 3: (0, True)}


def test_backoff_scores(spark):
    docs = spark.createDataFrame([(1, "cat dog"), (2, "cat dog cat"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in backoff_model.scored(docs, f"{VOCABULARIES}/word_bpe_49k.json").collect()}
    # Three cats and two dogs; "cat dog" comes twice, "dog cat" once.
    first = np.log(3 / 5) + np.log(2 / 3)
    assert rows[1].log_score == pytest.approx(first)
    assert rows[2].log_score == pytest.approx(first + np.log(1 / 2))
    assert (rows[3].n_tokens, rows[3].log_score, rows[3].mean_log_score) == (0, 0, None)


@pytest.mark.parametrize("own", [True, False])
@pytest.mark.parametrize("block", [1, 40, 1_000_000])
def test_backoff_scores_match_a_plain_count(spark, monkeypatch, own, block):
    monkeypatch.setattr(backoff_model, "BLOCK_TOKENS", block)
    rng = random.Random(block)
    texts = [" ".join(rng.choices(["cat", "dog", "sun", "Zebraic", "é", "the", "the"], k=rng.randint(0, 30))) for _ in range(60)]
    path = f"{VOCABULARIES}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    known = ids if own else ids[:20]
    single, pairs = Counter(), Counter()
    for tokens in known:
        single.update(tokens)
        pairs.update(zip(tokens, tokens[1:]))
    total = sum(single.values())

    def score(before, token):
        alone = max(single[token], 1) / total
        if before is None:
            return np.log(alone)
        return np.log(pairs[before, token] / single[before] if pairs[before, token] else 0.4 * alone)

    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, ""), (7, texts[7])], "doc_id long, text string").repartition(3)
    got = backoff_model.scored(rows, path, None if own else rows.filter("doc_id < 20").dropDuplicates(["doc_id"])).collect()
    if own:
        # The repeated row counts too, so only the number of rows and tokens is compared.
        assert sorted((r.doc_id is None, r.n_tokens) for r in got) == sorted([(False, len(i)) for i in ids + [ids[7]]] + [(True, 0)])
        rows = rows.filter("doc_id is not null").dropDuplicates(["doc_id"])
        got = backoff_model.scored(rows, path).collect()
    for row in got:
        tokens = ids[row.doc_id] if row.doc_id is not None else []
        assert row.log_score == pytest.approx(sum(map(score, [None, *tokens], tokens)), abs=1e-9)
    assert backoff_model.scored(rows.limit(0), path).collect() == []
