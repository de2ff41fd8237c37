"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from talentrank.llm import ranked_search


def by_hand(docs, items, top=10):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    known = [(doc_id, Counter(own), len(own)) for doc_id, text in docs if (own := terms(text))]
    total, held = sum(n for *_, n in known), Counter(t for _, own, _ in known for t in own)
    rows = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * len(known) + 2) / (2 * held[t] + 1))) for t in terms(text)}
        scores = []
        for doc_id, own, n in known:
            m = 10 + 90 * n * len(known) // total
            if score := sum(w * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, w in weights.items()):
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return rows


def test_ranks_equal_those_of_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 7)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "東京", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda k: rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=k)).swapcase()
    docs = [(i, text(rng.randint(1, 60))) for i in range(400)] + [(1000 + i, "w1 w2 w2 w50") for i in range(150)]  # many copies
    docs += [(None, "w50 w51"), (None, None), (2000, ""), (2001, " .!"), (2002, "w3 " * 20_000), docs[0]]
    items = [(i, text(rng.randint(1, 25))) for i in range(20)] + [(50, "w50"), (50, "w50"), (51, None), (52, "unheard"), (None, "w51 W51")]
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda row: [(v is None, v or 0) for v in row]
    assert sorted(map(tuple, got), key=key) == sorted(by_hand(docs, items), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "bread")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "bread")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0 == ranked_search.search(docs, items.limit(0)).count()


def test_search_leaves_most_branches_out():
    rng = random.Random(5)
    rare = {i: rng.randrange(40) for i in range(4000)}
    own = [np.array([rare[i], 40 + rng.randrange(20) // 4]) for i in range(4000)]
    counts = [np.ones(2, np.int64) for _ in own]
    tree = ranked_search.PathTree(own, counts, np.full(4000, 100), np.arange(4000), 60)
    weights = np.zeros((60, 1))
    weights[[7, 41], 0] = 5000, 100
    best, scored = ranked_search.Best(weights, 10), []
    score = best._score
    best._score = lambda tree, leaf, queries: (scored.append(leaf), score(tree, leaf, queries))
    best.search(tree)
    assert len(scored) < 0.2 * sum(not b for b in tree.below)
    assert all(rare[i] == 7 for i in best.ids[0])
