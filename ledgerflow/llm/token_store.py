"""Token ids in compressed blocks with one shared zstandard dictionary.

A store is a Parquet folder with one row per block of documents. Each document's ids
(little-endian unsigned 32-bit) are a zstandard frame of their own, so a short document is
read through the block's offset index without touching its neighbours.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCS_PER_BLOCK = 256
BYTES_PER_BLOCK = 8_000_000
BLOCK = ("part int, block int, n_tokens long, dictionary string, doc_ids array<long>, "
         "offsets array<long>, data binary")


def _kinds() -> np.ndarray:
    """What each byte of a text is: 1 letter, 2 digit, 3 mark, 4 space; 0 control or not ASCII."""
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = 3
    kinds[ord("0"):ord("9") + 1] = 2
    kinds[ord("A"):ord("Z") + 1] = kinds[ord("a"):ord("z") + 1] = 1
    kinds[[9, 10, 11, 12, 13, 32]] = 4
    return kinds


class Encoder:
    """Ids of whole texts from a tokenizer file, as little-endian unsigned 32-bit integers.

    Byte-level tokenizers never join a letter or digit with a following character of another kind,
    nor anything but a space with a following space. Texts are cut there and every different part is
    encoded once. Other tokenizers get whole texts, and so do texts that spell out an added token.
    """

    KINDS = _kinds()
    #: Whether a text is cut between a byte of one kind (row) and of the next (column).
    CUTS = np.array([[0, 0, 0, 0, 0], [0, 0, 1, 1, 1], [0, 1, 0, 1, 1], [0, 0, 0, 0, 1], [0, 0, 0, 0, 0]], bool)
    AT_ONCE = 5000

    def __init__(self, tokenizer_file: str, end_id: int):
        # Spark already runs a task on every core; more threads in each only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = np.array([end_id], "<u4").tobytes()
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        split = rules.get("pre_tokenizer") or {}
        self.cut = (rules.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                    and not split.get("add_prefix_space"))
        self.added = [t["content"].encode() for t in rules.get("added_tokens", [])]
        self.known: dict[bytes, bytes] = {}

    def _bounds(self, text: np.ndarray) -> np.ndarray:
        """Whether ``text`` (UTF-8) can be cut after each byte but the last."""
        kind = self.KINDS[text]
        # The last byte of a two-byte character from U+00C0 on, none of which is a space, counts as a mark.
        kind[1:][(text[:-1] >= 0xC3) & (text[:-1] <= 0xDF)] = 3
        return self.CUTS.ravel()[kind[:-1] * np.uint8(5) + kind[1:]]

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        """Ids of different parts."""
        if len(self.known) > 500_000:
            self.known.clear()
        out = list(map(self.known.get, parts))
        new = [i for i, ids in enumerate(out) if ids is None]
        for at in range(0, len(new), self.AT_ONCE):
            some = new[at:at + self.AT_ONCE]
            found = self.tokenizer.encode_batch_fast([parts[i].decode() for i in some], add_special_tokens=False)
            for i, ids in zip(some, found):
                out[i] = array("I", ids.ids).tobytes()
                if len(parts[i]) < 64:
                    self.known[parts[i]] = out[i]
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text and the end id; null texts are empty."""
        raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0] + [len(t) for t in raw])
        text = b"".join(raw)
        cut = np.zeros(len(text) + 1, bool)
        if self.cut and text:
            cut[1:-1] = self._bounds(np.frombuffer(text, np.uint8))
            for i, own in enumerate(raw):
                if any(t in own for t in self.added):
                    cut[ends[i]:ends[i + 1]] = False
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(text)]).dictionary_encode()
        ids = pa.array(self._ids(parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[np.searchsorted(cuts, ends)].tolist() if len(ids) else [0] * len(ends)
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) + self.end for a, b in zip(at, at[1:])]


@lru_cache(1)
def encoder_of(tokenizer_file: str, end_id: int) -> Encoder:
    """The encoder that all tasks of one Python process share, with the parts it knows."""
    return Encoder(tokenizer_file, end_id)


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int, sample_docs: int = 1000) -> bytes:
    """A dictionary from the id arrays of up to ``sample_docs`` short documents, chosen by hash.

    Equal texts count once. Too few samples give an empty dictionary, which means plain compression.
    """
    short = docs.where(F.octet_length("text").between(1, 20_000)).select("text", F.xxhash64("text").alias("h"))
    # Hashes alone choose the texts, so that no more than the sample itself is collected.
    last = short.select("h").distinct().orderBy("h").limit(sample_docs).agg(F.max("h")).first()[0]
    texts = [] if last is None else sorted(
        r["text"] for r in short.where(F.col("h") <= last).groupBy("h").agg(F.min("text").alias("text")).collect())
    samples = Encoder(tokenizer_file, end_id).encode(pa.array(texts, pa.string()))
    try:
        return zstandard.train_dictionary(65_536, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def _options(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> bytes:
    """Tokenize ``doc_id, text`` into a store at ``path``, in ascending ``doc_id`` order.

    Null texts are empty; every document ends with ``end_id``. Returns the dictionary, which
    is also stored beside the blocks in ``path/dictionary``.
    """
    dictionary = train_dictionary(docs, tokenizer_file, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_file, end_id)
        press = zstandard.ZstdCompressor(level=3, **_options(dictionary))
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = np.cumsum([0, *pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()])
            at = 0
            while at < len(batch):
                # Documents are encoded many at once, as most of their words are the same, and stored in blocks.
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_PER_BLOCK, "right")) - 1)
                encoded = encoder.encode(batch["text"].slice(at, to - at))
                for first in range(0, to - at, DOCS_PER_BLOCK):
                    some = encoded[first:first + DOCS_PER_BLOCK]
                    frames = [press.compress(ids) for ids in some]
                    offsets = [0, *np.cumsum([len(f) for f in frames]).tolist()]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                        pa.array([sum(map(len, some)) // 4], pa.int64()), pa.array([name]),
                        pa.array([batch["doc_id"].slice(at + first, len(some)).to_pylist()], pa.list_(pa.int64())),
                        pa.array([offsets], pa.list_(pa.int64())), pa.array([b"".join(frames)], pa.binary())],
                        names=["part", "block", "n_tokens", "dictionary", "doc_ids", "offsets", "data"])
                    number += 1
                at = to

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_h", F.xxhash64("text"))
     .repartitionByRange(parts, "doc_id", "_h").sortWithinPartitions("doc_id", "_h").drop("_h")
     .mapInArrow(blocks, BLOCK).write.parquet(f"{path}/blocks"))
    spark.createDataFrame([(name, bytearray(dictionary))], "name string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary")
    return dictionary


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before this one. It is summed over one row per
    block within each part and one row per part overall.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    options_of, name = bytes(stored["data"]), stored["name"]
    blocks = spark.read.parquet(f"{path}/blocks")
    before = lambda *keys: Window.partitionBy(*keys).orderBy
    up_to = (Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*up_to)), F.lit(0)).alias("p")))
    starts = (blocks.select("part", "block", "n_tokens")
              .withColumn("b", F.coalesce(F.sum("n_tokens").over(before("part")("block").rowsBetween(*up_to)), F.lit(0)))
              .join(parts, "part").select("part", "block", (F.col("p") + F.col("b")).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(**_options(options_of))
        for batch in batches:
            for row in range(len(batch)):
                if batch["dictionary"][row].as_py() != name:
                    raise ValueError("a block was written with another dictionary")
                data, offsets = batch["data"][row].as_py(), batch["offsets"][row].as_py()
                raw = [unpack.decompress(data[a:b]) for a, b in zip(offsets, offsets[1:])]
                bounds = np.cumsum([0] + [len(r) // 4 for r in raw])
                ids = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(raw))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(batch["doc_ids"][row].as_py(), pa.int64()),
                    pa.array(batch["start"][row].as_py() + bounds[:-1], pa.int64()),
                    pa.array(np.diff(bounds), pa.int64()), pa.array([zlib.crc32(r) for r in raw], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return (blocks.select("part", "block", "dictionary", "doc_ids", "offsets", "data").join(starts, ["part", "block"])
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"))
