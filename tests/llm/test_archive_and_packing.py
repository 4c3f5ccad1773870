"""Exact round trips of web archives and packed sequences. All pages and texts are made up."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import grouping_genetic, packing, warc

WORDS = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_archive_round_trip(spark, tmp_path):
    shared = "<p>é</p>" * 200
    pages = {1: shared, 5: shared, 9: shared, 2: "small", 3: "small", 4: None, 6: "", 7: "x\r\n\r\ny" * 5000}
    rows = [(i, f"http://a/{i}" if i != 3 else None, h, "x") for i, h in pages.items()] + [(9, "http://a/again", shared, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    files = []
    for name, parts in (("a", 1), ("b", 5)):
        folder = str(tmp_path / name)
        manifest = warc.write_archive(table.repartition(parts), folder, shard_bytes=8000, file_bytes=500)
        files.append(sorted((r.name, r.records, r.sha256) for r in manifest.collect()))
        got = [r.asDict() for r in warc.read_archive(manifest, folder).collect()]
    assert files[0] == files[1] and len(files[0]) > 2
    assert warc.read_archive(manifest, folder).rdd.getNumPartitions() == len(files[0])
    assert sorted((r["page_id"], r["record_type"], r["refers_to"] or 0) for r in got) == [
        (1, "revisit", 9), (2, "response", 0), (3, "response", 0), (4, "response", 0), (5, "revisit", 9), (6, "response", 0),
        (7, "response", 0), (9, "response", 0), (9, "response", 0)]
    for r in got:
        want = pages[r["page_id"]] or ""
        assert r["payload_bytes"] == len(want.encode())
        assert r["payload"] == (want if r["record_type"] == "response" else None)
    empty = warc.write_archive(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(empty, str(tmp_path / "none")).count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["cat", "dog", "sun"], k=rng.randint(0, 60))) for i in range(300)}
    texts |= {900: None, 901: "cat " * 500, 902: "cat " * 99}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(902, texts[902], 1)], "doc_id long, text string, offset int")
    rows = packing.packed(docs, WORDS, capacity=100).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    want = []
    for i, text in [*texts.items(), (902, texts[902])]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(i, k // 100, k, len(ids[k : k + 100]), zlib.crc32(ids[k : k + 100].tobytes())) for k in range(0, len(ids), 100)]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(sequences) <= -(-sum(r.length for r in rows) // 100) + 1
    assert packing.packed(docs.limit(0), WORDS).count() == 0


def test_levels_join_the_leftovers_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ITEMS", 40)
    docs = spark.createDataFrame([(i, "cat " * (7 + i % 50)) for i in range(400)], "doc_id long, text string")
    rows = packing.packed(docs, WORDS, capacity=100).collect()
    assert len(rows) == 400
    assert len({r.sequence_id for r in rows}) <= 1.03 * sum(r.length for r in rows) / 100


def test_genetic_search_beats_or_equals_best_fit():
    rng = random.Random(9)
    for seed in range(5):
        lengths = [rng.randint(20, 60) for _ in range(120)]
        start = grouping_genetic.best_fit(list(range(120)), lengths, 100, [])
        best = grouping_genetic.evolve(lengths, 100, [], seed)[0]
        assert sorted(i for held in best for i in held) == list(range(120))
        assert max(sum(lengths[i] for i in held) for held in best) <= 100 and len(best) <= len(start)
