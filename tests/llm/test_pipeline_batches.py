"""Stages of the corpus pipeline hand long texts to Python in small batches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def largest_batch(docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])
    return docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]


@pytest.mark.parametrize("own, least, most", [(None, 4_000_000, 6_000_000), ("8m", 8_000_000, 10_000_000)])
def test_stages_bound_batches(spark, own, least, most):
    session = spark.newSession()
    if own:
        session.conf.set(SIZE, own)
    docs = session.range(0, 20, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    corpus_pipeline.hide_secrets(session, docs, "")
    assert least <= largest_batch(docs) <= most
