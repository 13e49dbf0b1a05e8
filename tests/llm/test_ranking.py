"""Lexical ranking against scoring every document in plain Python; all texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from innledger.llm import ranking
from innledger.llm.ranking import BallTree, Vectors, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in queries:
        asked[item].update(terms(text))
    expected = []
    for item, words in asked.items():
        scores = []
        for i, c in counts:
            if c:
                m = 50 + 50 * sum(c.values()) * n_docs // n_terms
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if t in c
                )
                if score:
                    scores.append((-score, i is None, i or 0, i))
        expected += [(item, k, s[3], -s[0]) for k, s in enumerate(sorted(scores)[:top], 1)]
    return Counter(expected)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    words = [*"abcdefghij", "É1", "日本", "Zz", "x-y", "_q_"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(400)]
    docs = [*enumerate([*texts, *texts[:60], None, "", " .-", "a " * 50_000])]
    docs += [docs[3], (None, texts[3]), (None, texts[4])]
    queries = [(1, "a É1 zz"), (2, "日本 b b c"), (2, "j"), (3, None), (4, "unseen"), (5, "..."), (None, "x q"), (7, " ".join(words)), (1, "a É1 zz")]
    return docs, queries


@pytest.mark.parametrize("block_bytes", [1 << 18, 20])
def test_ranking_equals_scoring_all(spark, corpus, block_bytes):
    docs, queries = corpus
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id bigint, text string, n int, score int").repartition(3)
    found = rank_documents(spark, table, spark.createDataFrame(queries, "item_id int, text string"), 50, block_bytes)
    assert Counter(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == plain_ranking(docs, queries, 50)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id bigint, text string")
    queries = spark.createDataFrame(corpus[1], "item_id int, text string")
    assert rank_documents(spark, docs.limit(0), queries).count() == 0
    assert rank_documents(spark, docs, queries.limit(0)).count() == 0


def test_search_leaves_balls_closed_and_misses_nothing():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 12, 3000)
    group = rng.integers(0, 10, 3000)  # documents of ten subjects, with words of their own
    rows = [np.unique(rng.integers(0, 50, n) + 50 * g) for n, g in zip(sizes, group)]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    docs = Vectors(np.arange(3000), starts, np.concatenate(rows).astype(np.int32), rng.integers(1, 10**6, starts[-1]))
    weights = rng.integers(1, 9000, 500)
    tree = BallTree(docs, weights)
    opened = []
    dot = Vectors.dot
    tree.docs.dot = lambda dense, low=0, high=None: opened.append(low) or dot(tree.docs, dense, low, high)
    asked = np.arange(100, 140)
    best = tree.search(asked, weights[asked], [], 10)
    dense = np.zeros(500, dtype=np.int64)
    dense[asked] = weights[asked]
    scores = docs.dot(dense)
    assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:10]
    assert len(opened) < sum(not b.children for b in tree.balls) / 2


def test_trees_split_large_batches(spark, corpus, monkeypatch):
    monkeypatch.setattr(ranking, "TREE_TERMS", 100)
    import pyarrow as pa

    batch = pa.record_batch({
        "doc_id": pa.array(range(90)), "n": pa.array([9] * 90),
        "terms": pa.array([[0, 1, 2]] * 90, pa.list_(pa.int32())), "counts": pa.array([[1, 1, 2]] * 90, pa.list_(pa.int64())),
    })
    trees = list(ranking._trees(iter([batch, batch]), np.array([5, 5, 5]), 90, 900))
    assert sum(len(t.docs.ids) for t in trees) == 180 and len(trees) == 3
