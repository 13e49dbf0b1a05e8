"""SimHash near-duplicate detection with multi-index hashing.

Every text becomes a 64-bit fingerprint; texts whose fingerprints differ in a few bits are linked,
and linked texts form groups. Fingerprints that differ in at most `max_distance` bits differ in at
most `max_distance // 2` bits of one of their two halves. So each half is an index: a fingerprint
looks up all half values in that small Hamming ball, and every match is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.graph import connected_components
from innledger.session import materialize

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 for texts without words.

    Words are runs of non-space characters with A-Z lower-cased; shingles count as often as they
    occur, and a text of fewer words is one shingle. A bit is set when more than half of the
    shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):  # bounds the unpacked bits of very long texts
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("bigint")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def hamming_links(fingerprints: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Pairs a < b of the given distinct fingerprints that differ in at most `max_distance` bits.

    Each half of each fingerprint stands once in the index table; each looks up every value within
    `max_distance // 2` bits of its own half. With 32-bit halves few strangers share a value, so the
    matches to verify stay close to the true links. A value shared by many fingerprints is an
    ordinary skewed join key, which Spark splits.
    """
    masks = [0] + [
        sum(1 << bit for bit in bits)
        for flips in range(1, max_distance // 2 + 1)
        for bits in combinations(range(32), flips)
    ]
    halves = F.explode(
        F.array(
            F.struct(F.lit(0).alias("half"), F.shiftrightunsigned(column, 32).alias("value")),
            F.struct(F.lit(1).alias("half"), F.col(column).bitwiseAND(F.lit(0xFFFFFFFF)).alias("value")),
        )
    )
    index = fingerprints.select(F.col(column).alias("b"), halves.alias("h")).select("b", "h.half", "h.value")
    ball = F.explode(F.transform(F.lit(masks), lambda m: F.col("h.value").bitwiseXOR(m)))
    probes = fingerprints.select(F.col(column).alias("a"), halves.alias("h")).select("a", "h.half", ball.alias("value"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # The planner sizes the lookups as if each fingerprint made one, so it must not choose to broadcast.
    return probes.join(index.hint("merge"), ["half", "value"]).filter((F.col("a") < F.col("b")) & (distance <= max_distance)).select("a", "b")


def simhash_groups(spark: SparkSession, rows: DataFrame, column: str = "fingerprint", max_distance: int = 3) -> DataFrame:
    """Each distinct fingerprint of `rows` with the smallest fingerprint it is linked to, directly
    or through others: columns `column` and root. Equal fingerprints are one node of the graph."""
    distinct = materialize(spark, rows.select(column).distinct(), "fingerprints")
    roots = connected_components(spark, hamming_links(distinct, column, max_distance))
    return distinct.join(roots.withColumnRenamed("node", column), column, "left").select(
        column, F.coalesce("root", column).alias("root")
    )


def simhash_components(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Near-duplicate groups: doc_id, fingerprint (16 hex digits) and component_id, one row per row.

    component_id is the smallest doc_id of the group; it is NULL when no row of the group has one.
    Empty and NULL texts have fingerprint zero and are linked like any others.
    """
    prints = materialize(
        spark,
        docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    groups = materialize(spark, simhash_groups(spark, prints, max_distance=max_distance), "groups")
    smallest = (
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        .join(groups, "fingerprint")
        .groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    ids = groups.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents with one row of each near-duplicate group left, columns unchanged.

    The row with the smallest doc_id stays (rows without an id come last, then the smallest
    fingerprint decides); of repeated rows one stays.
    """
    mark = "__fingerprint"
    marked = materialize(
        spark, docs.withColumn(mark, fingerprint_column(F.col("text"), shingle_words)), "fingerprinted"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(mark).alias("print"))).alias("first")
    chosen = (
        marked.groupBy(mark).agg(first)
        .join(simhash_groups(spark, marked, mark, max_distance), mark)
        .groupBy("root").agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("chosen_id"), F.col("first.print").alias("chosen_print"))
    )
    same = marked["doc_id"].eqNullSafe(chosen["chosen_id"]) & (marked[mark] == chosen["chosen_print"])
    return marked.join(chosen, same, "left_semi").dropDuplicates(["doc_id", mark]).select(docs.columns)


def simhash_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return simhash_components(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
