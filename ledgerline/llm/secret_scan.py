"""Credentials in texts: fixed patterns, then strings too random to be names.

Three patterns find assignments, access keys and long hexadecimal strings.
Further strings are judged by two character-pair models, one of random strings
and one of ordinary words and identifiers: a string counts as a secret when
its log-likelihood ratio is high.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
BASE_KINDS = 3

# Pattern and test of a match, by kind. An assignment of a short value is dropped whole, not searched again.
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_RULES: list[tuple[str, Callable[[Column], Column]]] = [
    (_ASSIGN, lambda hit: F.length(F.regexp_extract(hit, _ASSIGN, 1)) >= 6),
    ("AKIA[A-Z0-9]{16,}", lambda hit: F.lit(True)),
    ("[0-9a-f]{24,}", lambda hit: F.lit(True)),
]

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"

# Natural logarithm of the odds needed: about one candidate in 20,000 is a secret.
LEAST_RATIO = 10.0


def labelled_samples(docs: DataFrame, most_docs: int = 2_000) -> DataFrame:
    """``token, secret`` samples from at most ``most_docs`` documents, those whose hashed ids come first.

    Random strings are encodings of the texts' digests; ordinary ones are the
    texts' words, alone and joined in pairs as identifiers are.
    """
    # Ids alone are ordered and broadcast, of which there are most_docs at most.
    ids = docs.filter("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(F.coalesce("text", F.lit("")).alias("text"))
    digest = F.base64(F.unhex(F.sha2("text", 512)))
    random = F.array(F.sha2("text", 256), F.upper(F.md5("text")), digest, F.upper(digest), F.translate(digest, "+/=", "_-"))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws("_", a, b))
    return chosen.select(F.explode(random).alias("token"), F.lit(True).alias("secret")).union(
        chosen.select(F.explode(F.concat(words, pairs)), F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of random to ordinary for each pair of characters of ``ALPHABET``, row by row.

    Every pair counts once more than it was seen, so unseen pairs stay
    possible and no samples at all give ratios of zero.  Null tokens teach
    nothing.
    """
    size = len(ALPHABET)
    codes = samples.filter("token is not null and secret is not null").select("secret", _codes(F.col("token")).alias("c"))
    pairs = codes.filter(F.size("c") > 1).select("secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("c") - 1), lambda i: F.get("c", i - 1) * size + F.get("c", i))).alias("pair"))
    # At most one row for each class and pair of characters reaches the driver.
    seen = {(row.secret, row.pair): row["count"] for row in pairs.groupBy("secret", "pair").count().collect()}
    ratios = []
    for a in range(size):
        rows = {s: [seen.get((s, a * size + b), 0) + 1 for b in range(size)] for s in (True, False)}
        totals = {s: sum(rows[s]) for s in rows}
        ratios += [log(rows[True][b] / totals[True]) - log(rows[False][b] / totals[False]) for b in range(size)]
    return ratios


def _codes(token: Column) -> Column:
    """Positions in ``ALPHABET`` of the token's characters; others are left out."""
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return F.filter(places, lambda p: p >= 0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _matches(text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches that pass the test.

    Spark gives matches without places, so these follow from the lengths of
    the matches and of the pieces between them.
    """
    def placed(x: Column) -> Column:
        # Before a hit lie the pieces up to it and the hits before it; both sums run over the whole text.
        ends = _running(F.zip_with(x["gaps"], x["sizes"], lambda gap, size: gap + F.coalesce(size, F.lit(0))), _add)
        spans = F.zip_with(x["hits"], F.slice(ends, 1, F.size(x["hits"])), lambda hit, end: F.when(
            wanted(hit), F.struct((end - F.length(hit)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))))
        return F.filter(spans, lambda s: s.isNotNull())

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = _let(hits, lambda h: F.struct(
        h.alias("hits"), F.transform(h, F.length).alias("sizes"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps")))
    return F.when(text.rlike(pattern), _let(found, placed)).otherwise(F.array().cast(_SPANS))


_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _add(a: Column, b: Column) -> Column:
    return a + b


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with all before it.

    Spark's array functions have no running total.  Totals of blocks as long as
    their number keep the work at n * sqrt(n) for n values.
    """
    def total(some: Column) -> Column:
        return F.aggregate(F.slice(some, 2, F.greatest(F.size(some), F.lit(1))), F.get(some, 0), merge)

    def within(block: Column) -> Column:
        return F.transform(block, lambda _, i: total(F.slice(block, 1, i + 1)))

    def joined(blocks: Column) -> Column:
        return _let(_let(F.transform(blocks, total), within), lambda before: F.flatten(F.transform(blocks, lambda block, b: F.when(
            b == 0, within(block)).otherwise(_let(F.get(before, b - 1), lambda earlier: F.transform(
                within(block), lambda value: merge(earlier, value)))))))

    def dealt(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = _let(width, lambda w: F.transform(F.sequence(F.lit(0), F.size(v) - 1, w), lambda at: F.slice(v, at + 1, w)))
        return F.when(F.size(v) > 0, _let(blocks, joined)).otherwise(v)

    return _let(values, dealt)


def _apart(spans: Column) -> Column:
    """``spans``, in order, without those of the models that overlap one of a pattern."""
    def judged(s: Column) -> Column:
        fixed = lambda span, place, other: F.when(span["kind"] < BASE_KINDS, span[place]).otherwise(F.lit(other))
        reached = _running(F.transform(s, lambda span: fixed(span, "end", 0)), lambda a, b: F.greatest(a, b))
        # The next pattern's start is a running minimum from the end.
        ahead = F.reverse(_running(F.reverse(F.transform(s, lambda span: fixed(span, "start", 2**31 - 1))), lambda a, b: F.least(a, b)))
        clear = F.zip_with(reached, ahead, lambda r, a: F.struct(r.alias("reached"), a.alias("ahead")))
        kept = F.zip_with(s, clear, lambda span, c: F.when(
            (span["kind"] < BASE_KINDS) | (c["reached"] <= span["start"]) & (c["ahead"] >= span["end"]), span))
        return F.filter(kept, lambda span: span.isNotNull())

    return _let(spans, lambda s: F.when(F.exists(s, lambda span: span["kind"] == BASE_KINDS), judged(s)).otherwise(s))


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """Array of ``start, kind, end`` by place, ``kind`` an index of ``KINDS``; code points, the end exclusive.

    A null text counts as empty.  Strings judged by the models are added where
    no pattern matched; digits alone are no secret.
    """
    table, size = F.array(*map(F.lit, ratios)), len(ALPHABET)

    def ratio(token: Column) -> Column:
        return _let(_codes(token), lambda c: F.aggregate(
            F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0),
            lambda total, i: total + F.get(table, F.get(c, i - 1) * size + F.get(c, i))))

    text = F.coalesce(text, F.lit(""))
    base = F.concat(*(_matches(text, pattern, kind, wanted) for kind, (pattern, wanted) in enumerate(_RULES)))
    random = _matches(text, _CANDIDATE, BASE_KINDS, lambda hit: hit.rlike("[A-Za-z]") & (ratio(hit) >= LEAST_RATIO))

    return _apart(F.array_sort(F.concat(base, random)))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def scanned(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """For each document its spans, their counts by pattern and a digest of the pattern spans."""
    found = docs.select("doc_id", secret_spans(F.col("text"), ratios).alias("found"))
    counts = [_count(F.col("found"), kind).alias(f"n_{KINDS[kind]}") for kind in range(BASE_KINDS)]
    base = F.filter("found", lambda s: s["kind"] < BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def redacted(docs: DataFrame, ratios: list[float], marker: str = "[secret]") -> DataFrame:
    """``docs`` with each secret replaced by ``marker``, overlapping ones together; all columns and rows stay.

    ``n_chars``, where there is such a column, follows the new text.
    """
    spans = secret_spans(F.col("text"), ratios)

    def replaced(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def step(done: Column, s: Column) -> Column:
            gap = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
            return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))) \
                .otherwise(F.struct(s["end"].alias("at"), F.concat(done["out"], gap, F.lit(marker)).alias("out")))

        return F.aggregate(found, start, step, lambda done: F.concat(
            done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))

    text = _let(spans, lambda found: F.when(F.size(found) > 0, replaced(found)).otherwise(F.col("text")))
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed
