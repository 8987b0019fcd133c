"""Near-duplicate groups against comparing all pairs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import linking, minhash
from ledgerflow.sources import read_table


def groups_by_all_pairs(rows, n, percent):
    sets, having, parent = {}, defaultdict(list), {}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in sorted(rows):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
        parent[i] = i
        for j, both in Counter(j for s in sets[i] for j in having[s]).items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
        for s in sets[i]:
            having[s].append(i)
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def grouped(docs, n, percent):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
            for r in minhash.group_near_duplicates(docs, n, percent).collect()}


def test_groups_equal_all_pairs(spark, sf01, odd):
    for folder, n, percent in ((sf01, 2, 80), (odd, 5, 85)):
        docs = read_table(spark, folder, "documents")
        expected = groups_by_all_pairs([(r["doc_id"], r["text"]) for r in docs.collect()], n, percent)
        assert grouped(docs, n, percent) == expected


def test_large_group_of_borderline_copies(spark):
    """More sets than one block holds, many just below or above the limit."""
    r = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(1500):
        words = list(base)
        for k in r.sample(range(60), r.choice([1, 2, 3, 4, 5])):
            words[k] = f"x{r.randrange(400)}"
        rows.append((i, " ".join(words)))
    expected = groups_by_all_pairs(rows, 2, 80)
    assert 1 < sum(kept for _, _, kept in expected.values()) < 1500
    assert grouped(spark.createDataFrame(rows, "doc_id long, text string"), 2, 80) == expected


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One"), (5, "one\x0b"), (6, "a b c"), (7, "A B c"), (7, "A B c"),
            (8, "c b a"), (None, "a b c"), (9, "wor d " * 5000), (10, "wor d " * 4000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, set_id string")
    assert minhash.group_near_duplicates(docs, 2).count() == len(rows)
    got = grouped(docs, 2, 80)
    assert got[None] == (2, None, True)
    assert {k: v[1] for k, v in got.items() if k} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9, 10: 9}
    assert minhash.group_near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        minhash.group_near_duplicates(docs, percent=60)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(6)
    pool = np.unique(rng.integers(0, 2**63, 3000).astype(np.uint64))
    a, b = pool[:2000], pool[500:2500]
    one, two = minhash.signatures([a, b])
    assert abs((one == two).mean() - 1500 / 2500) < 0.12
    assert (minhash.signatures([b])[0] == two).all()


def test_shared_sizes_equal_set_intersections():
    rng = np.random.default_rng(7)
    sets = [np.unique(rng.integers(0, 9000, rng.integers(1, 4000))).astype(np.uint64) for _ in range(12)]
    some = np.array([0, 3, 11])
    expected = [[len(np.intersect1d(sets[i], s)) for s in sets] for i in some]
    other = some[:, None] != np.arange(12)
    assert (linking.shared_sizes(sets, some)[other] == np.array(expected)[other]).all()
