"""Ranking all documents for stated queries by the words that they share.

A score is an inner product of two sparse vectors of whole numbers: the weights of the query's terms,
and how strongly each term stands in the document. Every task builds ball trees over its documents. A
ball's centre and radius bound the score of everything inside it, so the search opens the most
promising ball first and stops when no other can reach the best documents found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.llm.decontaminate import split_words
from innledger.session import materialize

TOP = 50
# Bytes of query text searched in one pass over the documents; bounds the vocabulary that a task holds.
BLOCK_BYTES = 128 << 10
# Documents' terms in one tree, and documents in one leaf.
TREE_TERMS = 2 << 20
LEAF_DOCS = 32
NO_ID = (1 << 63) - 1  # stands for a NULL doc_id, which ranks last among equals


@dataclass
class Vectors:
    """Documents as rows of a sparse matrix: row i has the terms and values from starts[i] to starts[i+1]."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(self.ids[rows], starts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray, low: int = 0, high: int | None = None) -> np.ndarray:
        """Inner products of the rows from low to high with a dense vector, in its own number type."""
        high = len(self.ids) if high is None else high
        a, b = self.starts[low], self.starts[high]
        return np.add.reduceat(dense[self.terms[a:b]] * self.values[a:b], self.starts[low:high] - a)


@dataclass
class Ball:
    """A range of documents with children (none for a leaf)."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    # Centre plus radius of each single term: its largest value.
    reach: np.ndarray
    children: tuple[int, ...] = ()


class BallTree:
    """Documents with at least one term each, in balls within balls.

    Distances are measured after multiplying each term by the root of its weight; queries are divided by
    it. That leaves scores as they are and makes the bounds of rare and common terms alike.
    """

    def __init__(self, docs: Vectors, weights: np.ndarray):
        self.scale = np.sqrt(np.maximum(weights, 1).astype(float))
        self.balls: list[Ball] = []
        parts: list[Vectors] = []
        self._add(docs, 0, parts)
        sizes = np.concatenate([np.diff(p.starts) for p in parts])
        self.docs = Vectors(*(np.concatenate(x) for x in (
            [p.ids for p in parts], [[0], np.cumsum(sizes)], [p.terms for p in parts], [p.values for p in parts],
        )))
        self.radii = np.array([b.radius for b in self.balls])
        self.centres, self.reaches = (np.stack([getattr(b, c) for b in self.balls], axis=1) for c in ("centre", "reach"))

    def _add(self, docs: Vectors, low: int, leaves: list[Vectors]) -> int:
        n, scale = len(docs.ids), self.scale
        centre = np.bincount(docs.terms, docs.values, len(scale)) * scale / n
        norms = np.add.reduceat((docs.values * scale[docs.terms]) ** 2, docs.starts[:-1])

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared, and a little too large rather than too small whatever the rounding."""
            size = point @ point
            return np.maximum(norms - 2 * docs.dot(point * scale) + size, 0) + 1e-9 * (norms + size)

        away = distances(centre)
        number = len(self.balls)
        reach = np.zeros(len(scale), dtype=np.float32)  # holds values below 2^24 without rounding
        np.maximum.at(reach, docs.terms, docs.values.astype(np.float32))
        self.balls.append(Ball(low, low + n, centre, float(np.sqrt(away.max())), reach))
        if n <= LEAF_DOCS:
            leaves.append(docs)
            return number

        def dense(row: int) -> np.ndarray:
            point = np.zeros(len(scale))
            a, b = docs.starts[row : row + 2]
            point[docs.terms[a:b]] = docs.values[a:b] * scale[docs.terms[a:b]]
            return point

        # Two documents far apart; each half takes those nearer to one of them.
        one = dense(int(away.argmax()))
        other = dense(int(distances(one).argmax()))
        order = np.argsort(docs.dot((other - one) * scale), kind="stable")
        left = self._add(docs.take(order[: n // 2]), low, leaves)
        right = self._add(docs.take(order[n // 2 :]), low + n // 2, leaves)
        self.balls[number].children = (left, right)
        return number

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """The `top` best (score, -doc_id) among `best` and the tree's documents, as a heap.

        `weights` are the whole-number weights of the query's terms. Bounds are rounded up, and a ball
        whose bound equals the last score kept is still opened, so that equal scores rank by doc_id.
        """
        query = weights / self.scale[terms]
        wide = query @ self.centres[terms] + np.sqrt(query @ query) * self.radii
        bounds = np.minimum(wide, weights @ self.reaches[terms].astype(float)) * (1 + 1e-9) + 1
        dense = np.zeros(len(self.scale), dtype=np.int64)
        dense[terms] = weights
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, number = heapq.heappop(waiting)
            if len(best) == top and -bound < best[0][0]:
                break
            ball = self.balls[number]
            for child in ball.children:
                heapq.heappush(waiting, (-bounds[child], child))
            if ball.children:
                continue
            scores = self.docs.dot(dense, ball.low, ball.high)
            lowest = best[0][0] if len(best) == top else 1
            for row in np.flatnonzero(scores >= lowest):
                found = (int(scores[row]), -int(self.docs.ids[ball.low + row]))
                if len(best) < top:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)
        return best


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms in the text, with repeats), and the different terms of the vocabulary with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                found, times = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times)
            starts = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            of_docs = lambda parts, kind: pa.ListArray.from_arrays(starts, pa.array(np.concatenate(parts), kind))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                "terms": of_docs(terms, pa.int32()), "counts": of_docs(counts, pa.int64()),
            })

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"
    )


def _trees(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[BallTree]:
    """Ball trees over the documents of a task, each of about TREE_TERMS terms."""

    def tree(parts: list[Vectors]) -> BallTree:
        sizes = np.concatenate([np.diff(p.starts) for p in parts])
        joined = (np.concatenate(x) for x in ([p.ids for p in parts], [[0], np.cumsum(sizes)], [p.terms for p in parts], [p.values for p in parts]))
        return BallTree(Vectors(*joined), weights)

    parts, size = [], 0
    for batch in batches:
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
        length = 50 + np.array([50 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], dtype=np.int64)
        starts = terms.offsets.to_numpy().astype(np.int64)
        starts -= starts[0]
        values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, np.diff(starts)))
        docs = Vectors(batch.column("doc_id").to_numpy(), starts, terms.flatten().to_numpy(), values)
        # A batch may hold more terms than a tree takes.
        ends = np.searchsorted(starts, np.arange(TREE_TERMS, starts[-1] + TREE_TERMS, TREE_TERMS), "right") - 1
        low = 0
        for high in np.unique(np.append(ends, len(docs.ids))):
            if high <= low:
                continue
            parts.append(docs.take(np.arange(low, high)))
            size += int(starts[high] - starts[low])
            low = high
            if size >= TREE_TERMS:
                yield tree(parts)
                parts, size = [], 0
    if parts:
        yield tree(parts)


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The `top` documents for each query: item_id, rank (from 1), doc_id and score (above 0).

    `docs` has doc_id and text, `queries` item_id and text; other columns are ignored. Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z as a-z. Rare terms weigh more, and a term counts
    more in short documents. Equal scores rank by doc_id, NULL last. Every row of `docs` is a document;
    rows of `queries` with equal item_id are one query with the terms of all. NULL and empty texts have no
    terms: such documents are in no result, such queries have none.

    Each query is compared with all documents, in blocks of queries. The driver receives one block of query
    texts and a count for each of its terms; a task keeps `top` documents for each query.
    """
    items = queries.filter(F.length("text") > 0).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = [
        _rank_block(spark, docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), top) for b in range(blocks)
    ]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def _rank_block(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    by_item: dict = {}
    vocabulary: dict[bytes, int] = {}
    for row in items.collect():  # one block
        terms = (vocabulary.setdefault(w, len(vocabulary)) for w in split_words(row["text"]))
        by_item.setdefault(row["item_id"], set()).update(terms)
    names = list(by_item)
    counted = materialize(spark, _term_counts(docs, vocabulary), "document-terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # of the block's vocabulary
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    asked = [np.array(sorted(by_item[name]), dtype=np.int64) for name in names]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for tree in _trees(batches, weights, n_docs, n_terms):
            for terms, heap in zip(asked, best):
                if len(terms):
                    tree.search(terms, weights[terms], heap, top)
        rows = [(i, -d, s) for i, heap in enumerate(best) for s, d in heap]
        yield pa.record_batch({
            name: pa.array([r[k] for r in rows], kind)
            for k, (name, kind) in enumerate((("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())))
        })

    some = counted.filter(F.size("terms") > 0).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    best = some.mapInArrow(search, "item int, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ids = items.schema["item_id"].dataType
    named = F.get(F.lit(names).cast(f"array<{ids.simpleString()}>") if names else F.array().cast(f"array<{ids.simpleString()}>"), F.col("item"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        named.alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )


def ranking_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents of `documents` for each item of `benchmark`."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return rank_documents(spark, read("documents"), read("benchmark"))
