"""SentencePiece encoding and decoding with a max-plus parallel scan for giant documents.

Ids are those of the SentencePiece library for a BPE model. Such a segmentation is the only one
in which every two neighbouring pieces would be segmented the same way on their own. A giant
document can therefore be cut into chunks: a chunk's transfer matrix says which pieces over its
start can lead to which pieces over its end (0, or ``NEVER``). Matrices combine associatively;
once the piece over each boundary is known, chunks are traced back independently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import scratch_path

SPACE = "▁"
#: Stands for a literal U+2581 in a text; a lone surrogate never occurs in valid UTF-8.
LITERAL = "\ud800"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
CHUNK = 1 << 16
RUN = 16
NEVER = -1e18
CACHED = 500_000


def marked(text: str | None) -> str:
    """``text`` in the form pieces are matched against: a leading mark, and marks for spaces."""
    return SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE) if text else ""


class Pieces:
    """Segmentation into the pieces of a SentencePiece BPE model, with byte fallback."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {names[i]: (model.get_score(i), i) for i in plain}
        self.bytes = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.raw = [n.replace(SPACE, " ").encode() for n in names]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.longest = max(map(len, self.scores))
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError(f"{model_file} has pieces that reach over a word's end")
        self.known: dict[str, list[int]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def spell(self, piece: str) -> list[int]:
        hit = self.scores.get(piece)
        return [hit[1]] if hit else [self.bytes[b] for b in (SPACE if piece == LITERAL else piece).encode()]

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the neighbours with the best joint piece merge first, from the left."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b][0], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                       default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def follows(self, first: str, second: str) -> bool:
        """Whether ``second`` may stand after ``first`` (empty: at the start of a word)."""
        hit = self.pairs.get((first, second))
        if hit is None:
            if len(self.pairs) > CACHED:
                self.pairs.clear()
            hit = self.pairs[first, second] = self.merged(first + second) == [p for p in (first, second) if p]
        return hit

    def walk(self, text: str, at: int = 0, size: int = 0, like: dict[int, int] | None = None) -> dict[int, int]:
        """Size of the last piece for every end at which segmentation can stop.

        Starts at ``at`` behind a piece of ``size`` characters. ``like`` is an earlier walk over
        this text: once both agree over the length of a piece, they agree for good.
        """
        ends, same = {at: size}, 0
        for end in range(at + 1, len(text) + 1):
            for n in range(1, min(self.longest, end - at) + 1):
                before, piece = ends.get(end - n), text[end - n:end]
                if before is not None and (n == 1 or piece in self.scores) and self.follows(text[end - n - before:end - n], piece):
                    ends[end] = n
                    break
            if like is not None:
                same = same + 1 if ends.get(end) == like.get(end) else 0
                if same > self.longest:
                    return ends | {e: n for e, n in like.items() if e > end}
        return ends

    def back(self, text: str, ends: dict[int, int], start: int, end: int) -> list[int]:
        """Ids of the pieces of a walk between ``start`` and ``end``."""
        found = []
        while end > start:
            found.append(self.spell(text[end - ends[end]:end]))
            end -= ends[end]
        return [i for ids in reversed(found) for i in ids]

    def words(self, text: str) -> list[int]:
        """Ids of a marked text that starts with a word."""
        out: list[int] = []
        for word in WORD.findall(text):
            ids = self.known.get(word)
            if ids is None:
                ids = self.back(word, self.walk(word), 0, len(word)) if LITERAL in word \
                    else self.model.encode(word[1:].replace(SPACE, " ")) if len(word) > 1 else self.spell(word)
                if len(word) < 64:
                    if len(self.known) > CACHED:
                        self.known.clear()
                    self.known[word] = ids
            out += ids
        return out

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null and empty texts have none."""
        return self.words(marked(text)) if text and SPACE in text else self.model.encode(text or "")

    def states(self, text: str, at: int) -> list[tuple[int, int]]:
        """Pieces that may lie over position ``at``: characters before it (at least one) and after it."""
        if at == 0:
            return [(0, 0)]
        return [(b, a) for b in range(1, min(self.longest, at) + 1) for a in range(min(self.longest - b, len(text) - at) + 1)
                if a + b == 1 or text[at - b:at + a] in self.scores]

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Transfer matrix of the chunk ``text[start:end]`` from the pieces over its start to those over its end."""
        before, after = self.states(text, start), self.states(text, end)
        near = text[:end + self.longest]
        cuts = [m.start() for m in WORD_START.finditer(text, start, end)]
        reached = lambda ends: np.array([ends.get(end + a) == a + b for b, a in after])
        if cuts:
            head = [cuts[0] in self.walk(text[:cuts[0]], start + a, a + b) for b, a in before]
            return np.where(np.outer(head, reached(self.walk(near, cuts[-1]))), 0.0, NEVER)
        rows, like = [], None
        for b, a in before:
            like = self.walk(near, start + a, a + b, like)
            rows.append(reached(like))
        return np.where(rows, 0.0, NEVER)

    def trace(self, text: str, start: int, end: int, first: int, last: int) -> list[int]:
        """Ids of a chunk behind its ``first`` boundary piece, up to and with its ``last``."""
        (b, a), (_, over) = self.states(text, start)[first], self.states(text, end)[last]
        cuts = [m.start() for m in WORD_START.finditer(text, start, end)]
        if not cuts:
            return self.back(text, self.walk(text[:end + over], start + a, a + b), start + a, end + over)
        head = self.back(text, self.walk(text[:cuts[0]], start + a, a + b), start + a, cuts[0])
        tail = self.back(text, self.walk(text[:end + over], cuts[-1]), cuts[-1], end + over)
        return head + self.words(text[cuts[0]:cuts[-1]]) + tail

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` were made from."""
        return b"".join([self.raw[i] for i in ids]).decode()[1:]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return np.maximum((first[:, :, None] + second[None, :, :]).max(1), NEVER)


def boundary_states(matrices: list[np.ndarray], first: int = 0, last: int | None = None) -> list[int]:
    """The state before each chunk, and after the last, on the best path from ``first`` to ``last`` (none: any)."""
    ends = np.arange(matrices[-1].shape[1])
    ahead = [np.where((ends == last) | (last is None), 0.0, NEVER)]
    for m in reversed(matrices):
        ahead.append((m + ahead[-1][None, :]).max(1))
    ahead.reverse()
    states = [first]
    for m, rest in zip(matrices, ahead[1:]):
        states.append(int((m[states[-1]] + rest).argmax()))
    return states


def encode_documents(docs: DataFrame, model_file: str, giant: int = 1_000_000, chunk: int = CHUNK,
                     run: int = RUN) -> DataFrame:
    """``docs`` with ``token_ids``, the pieces of the whole ``text``; ``decode_documents`` inverts it.

    Null and empty texts have no ids. A ``token_ids`` column of ``docs`` is replaced. Texts over
    ``giant`` characters are encoded in chunks of ``chunk`` characters by many tasks;
    ``run`` neighbouring chunks are combined before the boundary states are sought.
    """
    base = docs.drop("token_ids")
    names = ", ".join(f"`{c}` {t}" for c, t in base.dtypes)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [np.array(pieces.encode(t.as_py()), np.int32) for t in part["text"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32()))],
                                                 names=[*part.schema.names, "token_ids"])

    long = F.coalesce(F.length("text") > giant, F.lit(False))
    short = base.where(~long).mapInArrow(whole, f"{names}, token_ids array<int>")
    if base.where(long).isEmpty():
        return short
    return short.unionByName(_encode_giants(base.where(long), model_file, chunk, run))


def _encode_giants(docs: DataFrame, model_file: str, chunk: int, run: int) -> DataFrame:
    spark = docs.sparkSession
    path = scratch_path(spark, "giants")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    reach = Pieces(model_file).longest
    chunk = max(chunk, 2 * reach)
    part = pa.schema([("_row", pa.int64()), ("n", pa.int32()), ("start", pa.int32()), ("size", pa.int32()), ("data", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["_row"], batch["text"]):
                full = marked(text.as_py())
                for n, at in enumerate(range(0, len(full), chunk)):
                    start = min(at, 2 * reach)
                    data = full[at - start:at + chunk + 2 * reach].encode("utf-8", "surrogatepass")
                    yield pa.RecordBatch.from_pylist([{"_row": row.as_py(), "n": n, "start": start,
                                                       "size": min(chunk, len(full) - at), "data": data}], schema=part)

    (rows.select("_row", "text").mapInArrow(cut, "_row long, n int, start int, size int, data binary")
     .repartition("_row", "n").write.parquet(f"{path}/chunks"))
    chunks = spark.read.parquet(f"{path}/chunks")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            found = [pieces.transfer(d.as_py().decode("utf-8", "surrogatepass"), a.as_py(), a.as_py() + s.as_py())
                     for d, a, s in zip(batch["data"], batch["start"], batch["size"])]
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], batch["n"], pa.array([len(m) for m in found], pa.int32()),
                 pa.array([m.tobytes() for m in found], pa.binary())], names=["_row", "n", "height", "m"])

    def matrices(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(m, float).reshape(h, -1) for h, m in zip(table["height"].to_pylist(), table["m"].to_pylist())]

    def product(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        return pa.table({"_row": table["_row"][:1], "run": table["run"][:1], "height": table["height"][:1],
                         "m": pa.array([reduce(combine, matrices(table)).tobytes()], pa.binary())})

    def between_runs(table: pa.Table) -> pa.Table:
        table = table.sort_by("run")
        states = boundary_states(matrices(table))
        return pa.table({"_row": table["_row"], "run": table["run"], "first": pa.array(states[:-1], pa.int32()),
                         "last": pa.array(states[1:], pa.int32())})

    def inside_run(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        states = boundary_states(matrices(table), table["first"][0].as_py(), table["last"][0].as_py())
        return pa.table({"_row": table["_row"], "n": table["n"], "first": pa.array(states[:-1], pa.int32()),
                         "last": pa.array(states[1:], pa.int32())})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            found = [pieces.trace(d.as_py().decode("utf-8", "surrogatepass"), at.as_py(), at.as_py() + s.as_py(), a.as_py(), b.as_py())
                     for d, at, s, a, b in zip(*(batch[c] for c in ("data", "start", "size", "first", "last")))]
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["n"], pa.array(found, pa.list_(pa.int32()))],
                                             names=["_row", "n", "ids"])

    (chunks.mapInArrow(score, "_row long, n int, height int, m binary")
     .withColumn("run", F.floor(F.col("n") / run).cast("int")).write.parquet(f"{path}/matrices"))
    scored = spark.read.parquet(f"{path}/matrices")
    runs = (scored.groupBy("_row", "run").applyInArrow(product, "_row long, run int, height int, m binary")
            .groupBy("_row").applyInArrow(between_runs, "_row long, run int, first int, last int"))
    states = (scored.join(runs, ["_row", "run"]).groupBy("_row", "run")
              .applyInArrow(inside_run, "_row long, n int, first int, last int"))
    ids = (chunks.join(states, ["_row", "n"]).mapInArrow(trace, "_row long, n int, ids array<int>")
           .groupBy("_row").agg(F.flatten(F.sort_array(F.collect_list(F.struct("n", "ids")))["ids"]).alias("token_ids")))
    return rows.join(ids, "_row").drop("_row")


def decode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``token_ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            texts = [pieces.decode(i.as_py() or []) for i in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    base = docs.drop("decoded")
    return base.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in base.dtypes) + ", decoded string")
