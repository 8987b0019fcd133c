"""Landing folders and publishing: flat scans, hidden names, line numbers, each file once."""

import os

from pyspark.sql import functions as F
from ledgerflow.sources.publish import publish_files, publish_rows


def make_folder(root):
    # File names and lines made up for the test, including hidden names and a subfolder.
    files = {
        "0000012_0": "a\x01b\x0110\x011\r\nb\x01c\x012.5\x012\n",
        "transfers_text_1.txt": "x\x01y\x011\x011\n\nprose line\n",
        "Textual.txt": "q\x01r\x013\x011",
        "_SUCCESS": "",
        ".hidden_text": "h\x01h\x011\x011\n",
        "archive/old_text.txt": "o\x01o\x011\x011\n",
    }
    for name, body in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)


def test_publish_files_once(spark, scratch):
    lines = spark.createDataFrame([("/f/1", 1, "one"), ("/f/1", 2, ""), ("/f/2", 1, "two")],
                                  "path string, line_no bigint, value string")
    ledger, sink = f"{scratch}/ledger", f"{scratch}/topic"
    assert publish_files(lines, "lines", ledger, fmt="parquet", sink_path=sink) == 2
    assert publish_files(lines, "lines", ledger, fmt="parquet", sink_path=sink) == 0
    more = lines.unionByName(spark.createDataFrame([("/f/3", 1, "three")], lines.schema))
    assert publish_files(more, "lines", ledger, fmt="parquet", sink_path=sink) == 1
    sent = spark.read.parquet(sink)
    assert sorted(r.value for r in sent.collect()) == ["", "one", "three", "two"]
    assert sent.where(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in sent.collect()} == {"lines"}


def test_send_cut_short_is_replaced(spark, scratch):
    lines = spark.createDataFrame([("/f/1", 1, "one"), ("/f/1", 2, "two")], "path string, line_no bigint, value string")
    # What a send leaves that ended before its files were recorded.
    lines.limit(1).write.parquet(f"{scratch}/topic/send=0")
    assert publish_files(lines, "lines", f"{scratch}/ledger", fmt="parquet", sink_path=f"{scratch}/topic") == 1
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/topic").collect()) == ["one", "two"]


def test_publish_keyed_rows(spark, scratch):
    rows = spark.createDataFrame([("97", "280.00\x014")], "key string, value string")
    publish_rows(rows, "totals", fmt="parquet", sink_path=f"{scratch}/t")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [("97", "280.00\x014", "totals")]
