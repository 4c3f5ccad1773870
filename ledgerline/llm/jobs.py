"""Jobs that apply each operator to its whole table.

Each takes ``(spark, tables_dir)``, reads ``{tables_dir}/{table}.parquet`` and
returns one row per document, page or vector (or what its docstring says).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    backoff_model, html_text, near_dedup, packing, passage_dedup, phrase_mining, pieces, quality,
    secret_scan, toxicity, vector_dedup, warc, whitening,
)
from ledgerline.session import fresh_dir, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names as ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judged(docs, quality.train(docs, read_table(spark, tables_dir, "labels")))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count, component and kept flag of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that another document holds already, with its place in the original text."""
    return passage_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials in every document, with counts by pattern."""
    docs = read_table(spark, tables_dir, "documents")
    return secret_scan.scanned(docs, secret_scan.train(secret_scan.labelled_samples(docs)))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with the training sequence and offset they take."""
    return packing.packed(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and kept flag of every vector among those of its label."""
    return vector_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to a new web archive, read the archive back and return its records without payloads."""
    folder = fresh_dir(spark, "archive")
    manifest = warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(manifest, folder).drop("payload", "url")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the pair counts of all documents."""
    return backoff_model.scored(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encoded(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the eight leading components of all vectors, in standard deviations."""
    return whitening.whitened(read_table(spark, tables_dir, "embeddings"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled rows that are not held out.

    A fifth of all documents, by the checksum of their id, teaches nothing, so
    the model can be judged on them.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.scored(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels"), ~held_out))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "threshold", "toxic")


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, counted over all documents."""
    return phrase_mining.collocations(read_table(spark, tables_dir, "documents"))
