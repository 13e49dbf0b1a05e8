"""Snapshot tables that are brought up to date instead of being loaded anew.

A table is stored in one folder per month. A list of the current folders is written last and never changed,
so a refresh only writes the months that changed, readers keep the version they opened, and a refresh
that breaks off leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.session import materialize
from innledger.sources.tables import path_exists
from innledger.sources.versions import latest_version

_MONTH = "stored_month"


def _folders(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """The number of the current version and its folder for each month; a row per month."""
    if not path_exists(spark, f"{table}/versions"):
        return 0, {}
    version = latest_version(spark, f"{table}/versions")
    number = int(version.rstrip("/").rsplit("/", 1)[1].split("-")[0])
    return number, {r["month"]: r["folder"] for r in spark.read.parquet(version).collect()}


def read_stored(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """The current rows of a stored table with the columns of `like`; none when it isn't stored yet."""
    folders = _folders(spark, table)[1].values()
    if not folders:
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(*folders)


def _month_of(ts: str) -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("none"))


def refresh_table(spark: SparkSession, table: str, newer: DataFrame, key: str, ts: str = "arrival_ts") -> DataFrame:
    """Make the stored table equal `newer`, and return what changed: id, change, month_before, month_after.

    Months are those of `ts`. Rows are compared by key and two hashes of all columns (NULL equals NULL),
    so only keys and hashes are shuffled; rows that share a key count as one entry. Months without a
    change keep their files, and without any change nothing is written. The first refresh loads the table.
    """
    number, folders = _folders(spark, table)
    columns = [c for name in newer.columns for c in (F.col(name), F.col(name).isNull())]

    def hashed(rows: DataFrame, side: int) -> DataFrame:
        sums = (F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)").alias(f"h{seed}") for seed in (1, 2))
        return rows.select(F.col(key).cast("bigint").alias("id"), F.lit(side).alias("side"), F.trunc(ts, "month").alias("month"), _month_of(ts).alias(_MONTH), *sums)

    both = hashed(read_stored(spark, table, newer), 0).union(hashed(newer, 1))
    of = lambda side, value: F.when(F.col("side") == side, value)
    entries = both.groupBy("id").agg(
        *(F.sum(of(side, F.col(h))).alias(f"{h}_{side}") for side in (0, 1) for h in ("h1", "h2")),
        F.count(of(0, F.lit(1))).alias("n_0"), F.count(of(1, F.lit(1))).alias("n_1"),
        F.min(of(0, F.col("month"))).alias("month_before"), F.min(of(1, F.col("month"))).alias("month_after"),
        F.collect_set(_MONTH).alias("months"),
    )
    change = F.when(F.col("n_0") == 0, "inserted").when(F.col("n_1") == 0, "deleted").when(
        (F.col("n_0") != F.col("n_1")) | (F.col("h1_0") != F.col("h1_1")) | (F.col("h2_0") != F.col("h2_1")), "updated"
    )
    changes = materialize(
        spark, entries.withColumn("change", change).filter("change is not null").select("id", "change", "month_before", "month_after", "months"), "changes"
    )
    months = [r["month"] for r in changes.select(F.explode("months").alias("month")).distinct().collect()]
    if months:
        target = f"{table}/months/{number + 1:012d}-{uuid.uuid4().hex}"
        rows = newer.withColumn(_MONTH, _month_of(ts)).filter(F.col(_MONTH).isin(months))
        rows.hint("rebalance", _MONTH).write.partitionBy(_MONTH).parquet(target)
        kept = {m: f for m, f in folders.items() if m not in months}
        written = {m: f"{target}/{_MONTH}={m}" for m in months if path_exists(spark, f"{target}/{_MONTH}={m}")}
        current = spark.createDataFrame([*(kept | written).items()], "month string, folder string")
        current.coalesce(1).write.parquet(f"{table}/versions/{number + 1:012d}-{uuid.uuid4().hex}")
    return changes.drop("months")
