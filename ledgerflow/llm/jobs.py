"""Ready jobs ``(spark, tables_dir) -> DataFrame`` over whole corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import read_table
from . import decontaminate, langid, minhash, ngram_join, phrases, pieces, secrets, sharding, token_store, topk, warc


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner-product neighbours of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report the records read back."""
    path = scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)
    return warc.read_records(spark, path)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of equal row counts that keep equal texts together."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=8)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.find_contamination(docs, read_table(spark, tables_dir, "benchmark")).drop("text")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents into a compressed store and report what reads back."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, path).drop("ids")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return langid.identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_join.link_near_duplicates(read_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pieces.decode_documents(pieces.encode_documents(docs, model), model)
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"), "token_ids")


def strong_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases per language whose words stand together most."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"), threshold=10, most=2000)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles, and the one to keep of each."""
    return minhash.group_near_duplicates(read_table(spark, tables_dir, "documents"), n=2, percent=80)
