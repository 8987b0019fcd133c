"""Search, near duplicates, archives, shards, token stores and pieces against plain Python."""

import base64
import glob
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerflow.llm import ngram_join, pieces, sharding, token_store, topk, warc
from ledgerflow.sources import read_table


def test_search_equals_all_scores(spark, sf01):
    table = read_table(spark, sf01, "embeddings").select("vec_id", "embedding")
    odd = spark.createDataFrame([(-50, None), (-1, [1.0, None]), (-2, [float("nan")]), (-3, [float("inf")])], table.schema)
    rows = [(r[0], np.floor(np.array(r[1], float) * 256).astype(int)) for r in table.collect()]
    every = table.unionByName(odd)
    got = defaultdict(list)
    for r in topk.top_k(every, every.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    want = {q: [(i, -s) for s, i in sorted((-int(v @ w), i) for i, w in rows if i != q)[:5]] for q, v in rows if q % 50 == 0}
    assert got == want


def test_search_ties_and_few_rows(spark):
    few = spark.createDataFrame([(i, [0.5, -0.5]) for i in (4, 0, 2, 2)], "vec_id long, embedding array<float>")
    got = topk.top_k(few, few.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 2, 32768), (2, 4, 32768)]
    assert topk.top_k(few.limit(0), few.limit(0)).count() == 0


def plain_components(texts, n, percent):
    sets = {}
    for doc, text in texts:
        words = bytes(text or "", "utf-8").lower().split()
        sets[doc] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    head = {d: d for d in sets}

    def find(d):
        while head[d] != d:
            d = head[d]
        return d
    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                head[y] = x
    return {d: (len(sets[d]), find(d)) for d in docs}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, n, percent):
    rng = random.Random(5)
    texts = [None, "", " \t", "one two", "ONE two", "one two three"]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 200))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(12)):
            words = list(words)
            for _ in range(rng.randrange(1, 5)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_near_duplicates(docs, n, percent).collect()}
    want = plain_components(enumerate(texts), n, percent)
    assert got == want
    kept = {r["doc_id"] for r in ngram_join.keep_one_per_group(docs, n, percent).collect()}
    assert kept == {d for d, (_, c) in want.items() if d == c}
    assert ngram_join.link_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id_stay_once(spark):
    text = "one two three four five six seven"
    rows = [(1, text, 0), (1, text, 0), (2, text, 0), (None, text, 0), (None, text, 0), (3, None, 0), (3, None, 0), (4, "", 1), (5, "", 1),
            (6, "other words", 1), (6, "other words", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int")
    got = sorted((tuple(r) for r in ngram_join.keep_one_per_group(docs).collect()), key=str)
    assert got == sorted({r for r in rows if r[0] != 2}, key=str)


def test_archives_read_back(spark, scratch, monkeypatch):
    mark = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n"
    html = ["a", "a", None, "", f"x{mark}y{mark}", "ends WARC/1.1", "é\r\n", "long " * 600_000, "a"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://e.org/{i} \r\nx", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch}/w")
    got = {r["page_id"]: r for r in warc.read_records(spark, f"{scratch}/w").collect()}
    last = {h or "": i for i, h in enumerate(html)}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data, first = (h or "").encode(), last[h or ""]
        assert got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if first == i else ("revisit", first))
    assert warc.read_records(spark, f"{scratch}/w").count() == len(html)


def test_archives_hold_the_fields_their_format_requires(spark, scratch):
    pages = spark.createDataFrame([(1, "http://e.org/1", "same"), (2, "http://e.org/2", "same"), (3, None, "z" * 1_500_000)],
                                  "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch}/w", per_file=1)
    files = glob.glob(f"{scratch}/w/*.gz")
    records = [r for f in files for r in gzip.open(f).read().split(b"WARC/1.1\r\n")[1:]]
    assert len(files) == len(records) == 4
    seen = Counter()
    for record in records:
        head, rest = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= set(fields)
        assert len(rest) == int(fields["Content-Length"]) + 4 and rest.endswith(b"\r\n\r\n")
        seen[fields["WARC-Type"]] += 1
        if fields["WARC-Type"] == "revisit":
            assert fields["WARC-Profile"].endswith("identical-payload-digest")
            assert fields["WARC-Refers-To-Target-URI"] == "http://e.org/2"
        if fields["WARC-Type"] == "continuation":
            assert fields["WARC-Segment-Number"] == "2" and "WARC-Segment-Origin-ID" in fields
    assert seen == {"response": 2, "revisit": 1, "continuation": 1}
    assert warc.read_records(spark, f"{scratch}/w").count() == 3
    warc.write_warc(pages.limit(0), f"{scratch}/none")
    assert warc.read_records(spark, f"{scratch}/none").count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    texts = ["hot"] * 40 + ["pair a", "pair b", "pair c"] * 2 + [None, ""] + [f"single {i}" for i in range(55)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 1
    for s, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n))
    where = {r["doc_id"]: r["shard"] for r in rows}
    assert len({where[i] for i in range(40)}) <= 5
    assert sum(where[i] == where[i + 3] for i in range(40, 43)) >= 2
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [[2] * 300, [2, 3, 4, 5, 7] * 30, [400, 90, 2, 2, 2, 3, 3]])
def test_copies_stay_together_when_every_text_has_one(spark, sizes):
    texts = [f"text {g}" for g, n in enumerate(sizes) for _ in range(n)]
    random.Random(4).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held, counts = defaultdict(set), Counter()
    for r in sharding.shard_documents(docs).collect():
        held[texts[r["doc_id"]]].add(r["shard"])
        counts[r["shard"]] += 1
    assert sum(counts.values()) == len(texts) and len(counts) == 8
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(len(s) > 1 for s in held.values()) < 8


def test_copies_find_each_other_between_full_shards(spark):
    rows = [(i, i // 2, i % 4) for i in range(800)]
    linked = spark.createDataFrame(rows, "_uid long, _group long, shard int")
    after = sharding.propagate_labels(linked, [200] * 4, 800, rounds=6).collect()
    assert sorted((r["_uid"], r["_group"]) for r in after) == [(i, g) for i, g, _ in rows]
    assert set(Counter(r["shard"] for r in after).values()) == {200}
    held = defaultdict(set)
    for r in after:
        held[r["_group"]].add(r["shard"])
    assert sum(len(s) == 1 for s in held.values()) >= 300


def test_moves_between_full_shards_are_exchanges():
    assert sharding.grant_moves([[0, 5], [3, 0]], [0, 0]) == [[0, 3], [3, 0]]
    assert sharding.grant_moves([[0, 5], [3, 0]], [0, 1]) == [[0, 4], [3, 0]]


def test_token_store_reads_back(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "hello world", "é😀 " * 3000] + [f"text number {i} of many" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_store.write_tokens(docs, f"{scratch}/t", path)
    start = 0
    tokenizer = Tokenizer.from_file(path)
    rows = token_store.read_tokens(spark, f"{scratch}/t").orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(ids), ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_ids_of_many_texts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    signs = ["a", "B", "é", "я", "1", "²", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u3000", "'s", "don't", ".", "-", "😀", "漢", "\u0301"]
    texts = [None, "", "one<|endoftext|> two"] + ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(texts, token_store.Encoder(path, 2).encode(pa.array(texts, pa.string())), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], text


def test_words_between_marks_are_tokenized_once():
    encoder = token_store.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    encoder.encode(pa.array([f"x{end} café so" for end in ".,;:!?"]))
    encoder.encode(pa.array(["x! café so; so."]))
    assert sorted(encoder.known) == sorted(w.encode() for w in ["x", *".,;:!?", " café", " so"])


def test_chunked_pieces_equal_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(3)
    texts = [None, "", " ", "a ▁ b\n", "x" * 300, "the quick  brown   fox jumps " * 30, "漢字かな" * 80,
             "".join(rng.choice("ab ▁é😀\n") for _ in range(500)), " " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r["doc_id"]: r for r in pieces.decode_documents(pieces.encode_documents(docs, path), path).collect()}
    cut = {r["doc_id"]: r for r in pieces.decode_documents(pieces.encode_documents(docs, path, giant=100, chunk=64, run=3), path).collect()}
    model = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert whole[i]["decoded"] == cut[i]["decoded"] == (text or "")
        assert whole[i]["token_ids"] == cut[i]["token_ids"]
        if "▁" not in (text or ""):
            assert whole[i]["token_ids"] == model.encode(text or "")


def test_pieces_of_documents_equal_the_library(spark, sf01):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, sf01, "documents").select("doc_id", "text")
    model = SentencePieceProcessor(model_file=path)
    for giant in (1_000_000, 2_000):
        rows = pieces.encode_documents(docs, path, giant=giant, chunk=500, run=4).collect()
        assert len(rows) == docs.count()
        assert all(r["token_ids"] == model.encode(r["text"] or "") for r in rows)
    assert pieces.encode_documents(docs.limit(0), path).count() == 0
