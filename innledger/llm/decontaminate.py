"""Finding and removing documents that hold passages of benchmark items.

The corpus is searched shard by shard: the words of a batch of documents form a suffix array, and
every suffix of every benchmark item is looked up in it by binary search. Hits on neighbouring
suffixes of an item are one longer verbatim match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.session import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 16 << 20

# Letters, digits and everything beyond ASCII make up words; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)

STRETCH = "struct<at:int,n_words:int>"
MATCH = "struct<item_id:string,at:int,item_at:int,n_words:int>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _keys(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The `width` word numbers from each start on as one byte string, so that order is word order."""
    rows = ids[starts[:, None] + np.arange(width)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * width}").ravel()


@dataclass
class TestSuffixes:
    """The suffixes of a block of benchmark items, cut to the window they have to match.

    An item of at least `window` words has a suffix for each window; a shorter one is a window by
    itself. `by_width` holds, for each window width, the different keys in order and the places of key i
    (item number and position, once for each item) from starts[i] to starts[i + 1].
    """

    items: list[str]
    vocabulary: dict[bytes, int]
    by_width: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> TestSuffixes:
        vocabulary: dict[bytes, int] = {}
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for number, (_, text) in enumerate(items):
            ids = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)], dtype=np.uint32)
            if width := min(window, len(ids)):
                # A window that repeats inside the item counts at its first place.
                keys, at = np.unique(_keys(ids, np.arange(len(ids) - width + 1), width), return_index=True)
                found.setdefault(width, []).append((keys, np.full(len(keys), number), at))
        by_width = {}
        for width, parts in found.items():
            keys, item, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys, kind="stable")
            keys, starts = np.unique(keys[order], return_index=True)
            by_width[width] = keys, np.append(starts, len(order)), item[order], at[order]
        return cls([item for item, _ in items], vocabulary, by_width)

    def search(self, texts: list[str | None]) -> list[tuple[int, list[dict], list[dict]]]:
        """For each text: its words, the stretches that any item covers, and its matches with each item."""
        split = [split_words(t) for t in texts]
        widest = max(self.by_width, default=1)
        # One number per word, 0 for words that no item has; zeros also part the documents.
        begins = np.cumsum([0, *(len(words) + 1 for words in split)])
        ids = np.zeros(int(begins[-1]) + widest, dtype=np.uint32)
        for begin, words in zip(begins, split):
            ids[begin : begin + len(words)] = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint32, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        covered = np.zeros(len(ids) + 1, dtype=np.int64)
        matches: dict[int, list[dict]] = {}
        for width, (keys, *places) in self.by_width.items():
            # A suffix can only match when all words of its window occur in the benchmark.
            suffixes = np.flatnonzero(known[width:] - known[:-width] == width)
            suffix_keys = _keys(ids, suffixes, width)
            order = np.argsort(suffix_keys, kind="stable")
            ordered = suffix_keys[order]
            low, high = np.searchsorted(ordered, keys, "left"), np.searchsorted(ordered, keys, "right")
            # Keys differ, so no suffix is hit twice.
            key = np.repeat(np.arange(len(keys)), high - low)
            at = suffixes[order[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(key))]]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + width, -1)
            doc = np.searchsorted(begins, at, "right") - 1
            order = np.lexsort((at, key, doc))
            key, at, doc = key[order], at[order], doc[order]
            first = np.ones(len(key), dtype=bool)  # of the equal windows of a document
            first[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
            key, at, doc = key[first], at[first], doc[first]
            for d in np.unique(doc):
                of_doc = slice(*np.searchsorted(doc, [d, d + 1]))
                matches.setdefault(int(d), []).extend(self._longest(key[of_doc], at[of_doc] - begins[d], width, *places))
        edges = np.diff((np.cumsum(covered) > 0).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        doc = np.searchsorted(begins, begin, "right") - 1
        stretches: dict[int, list[dict]] = {}
        for d, a, b in zip(doc.tolist(), begin.tolist(), end.tolist()):
            stretches.setdefault(d, []).append({"at": a - int(begins[d]), "n_words": b - a})
        return [(len(words), stretches.get(d, []), matches.get(d, [])) for d, words in enumerate(split)]

    def _longest(self, key: np.ndarray, at: np.ndarray, width: int, starts: np.ndarray, item: np.ndarray, item_at: np.ndarray) -> list[dict]:
        """The matches of one document, from its different windows and where they stand."""
        n = starts[key + 1] - starts[key]
        place = np.repeat(starts[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, item_at, at = item[place], item_at[place], np.repeat(at, n)
        # Matches of one item on one diagonal that start a word apart are parts of a longer one.
        order = np.lexsort((at, at - item_at, item))
        item, item_at, at = item[order], item_at[order], at[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (item_at[1:] != item_at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        return [
            {"item_id": self.items[i], "at": a, "item_at": b, "n_words": c + width - a}
            for i, a, b, c in zip(item[first].tolist(), at[first].tolist(), item_at[first].tolist(), at[last].tolist())
        ]


def _shards(texts: pd.Series) -> Iterator[list[str | None]]:
    shard, size = [], 0
    for text in texts:
        shard.append(text)
        size += len(text or "")
        if size >= SHARD_BYTES:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def find_benchmark_matches(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents with n_words, stretches (of words that benchmark passages cover) and matches.

    A match is the longest verbatim one around its words. It has item_id (as text), its place in the
    document and in the item (in words, from 0) and its length: `window` words at least, or the whole of a
    shorter item. A window that repeats inside a document or an item is matched at its first place, while
    stretches cover all places. Every row of `docs` gives one row; columns with the added names are
    replaced. NULL texts have no words.

    The benchmark is read in blocks of about `block_bytes`, each held by every executor while one
    pass over the documents looks it up; so memory doesn't grow with the benchmark. With several blocks,
    only hashes of texts and what was found in them are written between the passes.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    added = ["n_words", "stretches", "matches"]

    def look_up(texts: DataFrame, block: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        suffixes = TestSuffixes.of([(r["item_id"], r["text"]) for r in part.collect()], window)  # one block

        @F.pandas_udf(f"n_words bigint, stretches array<{STRETCH}>, matches array<{MATCH}>")
        def search(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([row for shard in _shards(texts) for row in suffixes.search(shard)], columns=added)

        found = texts.withColumn("__found", search("text"))
        return found.withColumns({c: F.col(f"__found.{c}") for c in added}).drop("__found")

    if blocks == 1:
        return look_up(docs, 0)
    text_hash = [F.xxhash64("text").alias("__h1"), F.xxhash64(F.lit(1), "text").alias("__h2")]
    texts = docs.select("text", *text_hash)
    found = look_up(texts, 0).drop("text")
    for block in range(1, blocks):
        found = found.union(look_up(texts, block).filter(F.size("stretches") > 0).drop("text"))
        found = materialize(spark, found.distinct(), "benchmark-matches")
    found = found.groupBy("__h1", "__h2").agg(
        F.max("n_words").alias("n_words"), *(F.flatten(F.collect_list(c)).alias(c) for c in added[1:])  # a row for each block
    )
    rows = docs.drop(*added).withColumns({"__h1": text_hash[0], "__h2": text_hash[1]})
    return rows.join(found, ["__h1", "__h2"]).drop("__h1", "__h2")


def contamination_report(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """What each document shares with the benchmark, one row per row.

    Columns: doc_id, n_words, n_hit (words inside any match), n_items (items matched), items_sha256
    (of their ids, sorted as text and joined by commas) and contaminated (n_hit > 0).
    """
    found = find_benchmark_matches(spark, docs.select("doc_id", "text"), benchmark, window, block_bytes)
    # Stretches of different blocks may overlap; in order, each adds what lies beyond those before it.
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    end = lambda s: s["at"] + s["n_words"]
    hit = F.aggregate(
        F.array_sort("stretches"), state,
        lambda a, s: F.struct(F.greatest(a["end"], end(s)).alias("end"), (a["n"] + F.greatest(end(s) - F.greatest(a["end"], s["at"]), F.lit(0))).alias("n")),
        lambda a: a["n"],
    )
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    return (
        found.withColumn("items", items)
        .select(
            "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark passage; columns as in `docs`."""
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    found = find_benchmark_matches(spark, docs.select(row, "text"), benchmark, window)
    return found.filter(F.size("stretches") == 0).select("row.*")


def contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document of `documents` shares with the items of `benchmark`."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return contamination_report(spark, read("documents"), read("benchmark"))
