"""A reproducible shuffle of a corpus into shards.

Rows are numbered without gaps in the order of their ids, and a keyed permutation of those numbers
gives every row its place. The place is computed, not drawn: anyone who knows the row count and the
key can tell the shard and slot of a row, or the row of a slot, without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.session import materialize

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser: multiply and shift until every input bit reaches every output bit."""
    x = x + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A permutation of 0..n-1, evaluated at `numbers`.

    A Feistel network permutes the smallest even-sized power of two that holds n, which is less than
    4n; a result beyond n is fed in again until it falls inside (cycle walking), so the result is a
    permutation of exactly 0..n-1.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = [(seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % 2**64 for r in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & low)
        return (left << np.uint64(half)) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def number_rows(spark: SparkSession, rows: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, int]:
    """Add column `name` with gapless numbers from 0 in the given order; also gives the row count.

    The rows are range-partitioned and sorted, and written once with their place inside the
    partition; what is gathered is one count per partition. Rows with equal order keys are spread
    like any others, so a repeated key does not fill one partition.
    """
    place = "__place"
    spread = F.monotonically_increasing_id()
    ranged = rows.withColumn("__spread", spread).repartitionByRange(*order, "__spread").sortWithinPartitions(*order, "__spread")
    written = materialize(spark, ranged.drop("__spread").withColumn(place, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(place, 33)
    counts = sorted(written.groupBy(part.alias("part")).count().collect())
    starts, n = [], 0
    for c in counts:
        starts.append((c["part"], n))
        n += c["count"]
    offsets = spark.createDataFrame(starts, "__part bigint, __start bigint")
    inside = F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    numbered = written.withColumn("__part", part).join(F.broadcast(offsets), "__part")  # a row per partition
    return numbered.withColumn(name, F.col("__start") + inside).drop("__part", "__start", place), n


def shard_rows(spark: SparkSession, rows: DataFrame, shards: int, order: list[Column], seed: int = 0) -> DataFrame:
    """Add shard (0 to shards-1) and slot (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most. The same rows always get the same places, however they
    are stored. Columns of the input named shard or slot are replaced.
    """
    numbered, n = number_rows(spark, rows.drop("shard", "slot"), order, "__number")

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (
        numbered.withColumn("__number", place("__number"))
        .withColumns({
            "shard": (F.col("__number") % shards).cast("int"),
            "slot": F.expr(f"__number div {int(shards)}"),
        })
        .drop("__number")
    )


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 16) -> DataFrame:
    """Places of all documents, and what identifies their texts.

    Columns: doc_id, size (UTF-8 bytes plus one; a NULL text has none), text_crc32 (NULL for a NULL
    text), law ('rows': shard sizes differ by one row at most), shard, slot and grown_shard (NULL:
    with another number of shards all rows move).
    """
    text = F.col("text").cast("binary")
    light = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
    )
    order = [F.col(c) for c in ("doc_id", "size", "text_crc32")]
    return shard_rows(spark, light, shards, order).withColumn("grown_shard", F.lit(None).cast("int"))


def shard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the whole `documents` table in sixteen shards."""
    return shard_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
