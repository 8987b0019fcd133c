"""From raw documents to token ids: language, near copies, benchmark passages, secrets, pieces.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes every
result as Parquet and hands it to the next stage. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, langid, ngram_join, pieces, secrets
from ledgerflow.session import scratch_path
from ledgerflow.sources import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Hand texts to Python in batches of about 4 MB, unless the session sets a size of its own.

    Spark's default of 64 MB is held several times over, by the executor and by Python.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        size = "spark.sql.execution.arrow.maxBytesPerBatch"
        if spark.conf.get(size, None) is None:
            spark.conf.set(size, "4m")
        return stage(spark, docs, sf_dir)
    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; a missing ``lang`` becomes the predicted one."""
    return (langid.identify_languages(docs).where("lang_pred != 'und'")
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.keep_one_per_group(docs, n=5, percent=80)


@in_small_batches
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


@in_small_batches
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = pieces.encode_documents(docs.select("doc_id", "lang", "source", "text"), model)
    return out.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
