"""WARC archives as a chunked record table.

A payload becomes one or more rows of record id and chunk number; each row is a WARC record
of its own (oversized payloads use continuation segments). Writing and reading handle one
chunk at a time and carry the digest along, so no task builds a whole oversized record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = b"WARC/1.1\r\n"
CHUNK_BYTES = 1 << 20
#: Names revisits whose payload equals that of an earlier response.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PART = ("page_id long, record_id string, record_type string, refers_to long, segment int, segments int, "
        "payload_bytes long, payload_digest string, data binary")


def base32_digest(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def chunks(payload: memoryview, size: int = CHUNK_BYTES) -> Iterator[memoryview]:
    """Cut a payload into chunks of at most ``size`` bytes, none of which holds a record mark.

    Archives can then be split at the mark, by any number of readers.
    """
    at = 0
    while True:
        end = min(at + size, len(payload))
        found = (bytes(payload[at:end]) + b"\r\n").find(MARK)
        if found >= 0:
            end = at + found + 4
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def _record(headers: list[tuple[str, object]], data: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return b"%s%sContent-Length: %d\r\n\r\n%s\r\n" % (MARK, lines.encode(), len(data), data)


def _uri(url: str | None) -> str | None:
    return None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%-._~")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, held = [], 0
        for i in range(len(batch)):
            page, url, sha1, size, first, first_url = (
                batch[c][i].as_py() for c in ("page_id", "url", "sha1", "size", "first_page", "first_url"))
            revisit = first is not None and first != page
            name = f"<urn:uuid:{uuid.uuid4()}>"
            common = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name),
                      ("WARC-Date", f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"), ("WARC-Target-URI", _uri(url)),
                      ("WARC-Payload-Digest", f"sha1:{base32_digest(sha1)}"), ("Payload-Length", size),
                      ("Page-ID", page), ("Refers-To-Page", first if revisit else None),
                      ("WARC-Profile", SAME_PAYLOAD if revisit else None),
                      ("WARC-Refers-To-Target-URI", _uri(first_url) if revisit else None)]
            payload = memoryview(b"" if revisit else batch["payload"][i].as_buffer())
            total = sum(1 for _ in chunks(payload))
            for n, data in enumerate(chunks(payload), 1):
                kind = common if n == 1 else [
                    ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), *common[2:]]
                segment = [("WARC-Segment-Number", n), ("WARC-Segment-Origin-ID", name), ("Segments", total)]
                out.append(_record(kind + (segment if total > 1 else []), bytes(data)))
                held += len(out[-1])
                if held > 16 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
                    out, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])


def write_warc(pages: DataFrame, path: str, per_file: int = 20_000) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to gzip archives at ``path``.

    Among equal payloads the one with the largest ``page_id`` is the response; the others are
    revisits without a payload. Rows that repeat this page id are responses too. A null html
    is an empty payload. An archive holds at most ``per_file`` records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("size"))
    shared = (rows.groupBy("sha1").agg(F.max("page_id").alias("first_page"), F.max_by("url", "page_id").alias("first_url"),
                                        F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    (rows.join(shared, "sha1", "left").mapInArrow(_records, "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch["value"]:
            raw = value.as_buffer()
            head = bytes(raw[:16384]).split(b"\r\n\r\n", 1)[0] if len(raw) <= 16384 or b"\r\n\r\n" in bytes(raw[:16384]) \
                else bytes(raw).split(b"\r\n\r\n", 1)[0]
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            data = bytes(raw[len(head) + 4:len(head) + 4 + int(fields["Content-Length"])])
            if len(data) != int(fields["Content-Length"]):
                raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
            kind, total = fields["WARC-Type"], int(fields.get("Segments", 1))
            size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"][5:]
            if kind != "revisit" and total == 1:
                size, digest = len(data), base32_digest(hashlib.sha1(data).hexdigest())
            page, refers = fields.get("Page-ID"), fields.get("Refers-To-Page")
            rows.append((page and int(page), fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                         "response" if kind == "continuation" else kind, refers and int(refers),
                         int(fields.get("WARC-Segment-Number", 1)), total, size, digest, data))
        names = ["page_id", "record_id", "record_type", "refers_to", "segment", "segments", "payload_bytes",
                 "payload_digest", "data"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of the archives at ``path``: one row per record id and segment."""
    text = spark.read.option("lineSep", MARK.decode()).text(path)
    return text.where("value != ''").select(F.col("value").cast("binary").alias("value")).mapInArrow(_parse, PART)


def _digest_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest payloads whose segments arrive in order, holding one segment at a time."""
    digest, size, expected = hashlib.sha1(), 0, 1
    for batch in batches:
        for i in range(len(batch)):
            segment, total = batch["segment"][i].as_py(), batch["segments"][i].as_py()
            if segment != expected:
                raise ValueError(f"segment {expected} of {batch['record_id'][i]} is missing")
            data = batch["data"][i].as_buffer()
            digest.update(data)
            size, expected = size + len(data), segment + 1
            if segment == total:
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [row["page_id"], pa.array([size], pa.int64()), pa.array([base32_digest(digest.hexdigest())]),
                     row["record_type"], row["refers_to"]],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                digest, size, expected = hashlib.sha1(), 0, 1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest of responses are computed from the payload that was read.
    """
    table = read_chunks(spark, path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    long = (table.where("segments > 1").repartition("record_id").sortWithinPartitions("record_id", "segment")
            .mapInArrow(_digest_segments, "page_id long, payload_bytes long, payload_digest string, "
                                          "record_type string, refers_to long"))
    return table.where("segments = 1").select(*columns).unionByName(long)
