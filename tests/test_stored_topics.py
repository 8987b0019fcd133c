"""Streams over stored tables that are folders of several files."""

import datetime

import pytest

from ledgerflow.plans import streams as PS
from ledgerflow.sources import MESSAGE_SCHEMA

T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)

# Each stream, and what it must sum up to over the tables below.
CASES = [
    ("edge_log_stream", ["count(*)", "sum(src)", "sum(weight)"], (2, 5, 11)),
    ("moving_average_stream", ["count(*)", "sum(mean)"], (2, 25)),
    ("payer_velocity_alerts", ["count(*)", "min(transfers)", "max(median_hourly)"], (6, 4, 1.0)),
    ("payer_hourly_totals_stream", ["count(*)", "max(transfers)", "int(sum(amount))"], (4, 4, 70)),
    ("resumable_transfer_ingest", ["count(*)", "int(sum(amount))"], (7, 70)),
    ("running_amount_sums_double_stream", ["count(*)", "max(id)", "sum(amount_sum)"], (1, 97, 70.0)),
    ("running_transfer_counts_stream", ["count(*)", "max(id)", "sum(transfers)"], (1, 97, 7)),
    ("transfer_graph_edges_stream", ["count(*)", "min(src)", "max(dst)"], (7, 97, 98)),
    ("running_transfer_totals_stream", ["int(sum(total_amount))", "sum(total_weight)"], (70, 7)),
    ("transfer_graph_summary_stream", ["count(*)", "max(num_vertices)", "max(num_edges)"], (1, 2, 7)),
    ("windowed_word_count_stream", ["count(*)", "sum(count)", "max(count)"], (301, 600, 2)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Small tables of several files each, made up for the test."""
    root = str(tmp_path_factory.mktemp("tables"))

    def messages(name, rows):
        data = [(None, v.encode(), "t", 0, o, T0 + datetime.timedelta(seconds=s), 0) for o, (s, v) in enumerate(rows)]
        spark.createDataFrame(data, MESSAGE_SCHEMA).repartition(2, "offset").write.option("maxRecordsPerFile", 1) \
            .parquet(f"{root}/{name}.parquet")

    messages("transfer_msgs", [(h * 3600, "a\x01b\x0110.00\x011") for h in (0, 2, 4, 9, 9, 9, 9)])
    messages("reading_msgs", [(0, "10"), (1, "20")])
    messages("text_msgs", [(0, "hi"), (2, "hi")])
    spark.createDataFrame([(0, T0, "2\t1\t7"), (1, T0, "3\t2\t4")], "line_id long, received timestamp, line string") \
        .write.option("maxRecordsPerFile", 1).parquet(f"{root}/edge_lines.parquet")
    return root


@pytest.mark.parametrize("name, sums, expected", CASES, ids=[c[0] for c in CASES])
def test_stream_reads_every_file_of_a_table(spark, tables, name, sums, expected):
    assert tuple(getattr(PS, name)(spark, tables).selectExpr(*sums).first()) == expected
