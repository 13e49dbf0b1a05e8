"""Nights that only one of two live streams has charged: room postings, or nightly charges on master bills.

A night is judged once no more charges are expected for it. Until then its counts are carried from batch to
batch; afterwards only the table keeps them, where a charge that comes later still finds them. Each
micro-batch writes one folder, and one that runs twice replaces its own.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.conform import conform
from innledger.functions.expressions import is_live, night_of
from innledger.sources.versions import batch_folders

DEFINITION = "charge-check-v1"
# Days to wait for the other charge.
WAIT = timedelta(days=5)
_NIGHT = ["room_no", "night"]
_COUNTS = ["postings", "nights"]


def night_charges(bills: DataFrame, bill_nights: DataFrame) -> DataFrame:
    """Live charges of both raw tables as room_no, night and a 1 for their source; works on streams too."""
    live = lambda rows: conform(rows).filter(is_live() & (F.col("room_no") != "") & F.col("bill_ts").isNotNull())
    one = lambda postings, nights: [F.lit(n).cast("bigint").alias(c) for c, n in zip(_COUNTS, (postings, nights))]
    night = night_of("bill_ts").alias("night")
    return live(bills).filter("code = 'RC'").select("room_no", night, *one(1, 0)).union(live(bill_nights).select("room_no", night, *one(0, 1)))


def _sum(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_NIGHT).agg(*(F.sum(c).alias(c) for c in _COUNTS))


def _one_sided() -> Column:
    return (F.col("postings") == 0) != (F.col("nights") == 0)


def _read(spark: SparkSession, folders: list[str], kind: str) -> DataFrame:
    rows = spark.read.parquet(folders[0])
    for folder in folders[1:]:
        rows = rows.unionByName(spark.read.parquet(folder))
    return rows.filter(F.col("kind") == kind).select(*_NIGHT, *_COUNTS)


def run_live_charge_check(spark: SparkSession, charges: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep `table` current from a stream of `night_charges`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = [path for n, path in sorted(batch_folders(spark, table).items()) if n < batch_id]
        new = _sum(batch).persist()
        try:
            judged = _read(spark, earlier[-1:], "judged until").first()["night"] if earlier else date(1000, 1, 1)
            newest = new.agg(F.max("night")).first()[0]
            until = max(judged, newest - WAIT) if newest else judged
            late, waiting = new.filter(F.col("night") <= F.lit(judged)), new.filter(F.col("night") > F.lit(judged))
            if earlier:
                waiting = _sum(waiting.union(_read(spark, earlier[-1:], "waiting")))
                known = _sum(_read(spark, earlier, "counted").join(late.select(*_NIGHT), _NIGHT, "left_semi"))
            else:
                known = new.limit(0)
            due = F.col("night") <= F.lit(until)
            before = known.select(*_NIGHT, _one_sided().alias("was_reported"))
            changed = _sum(known.union(late)).join(before, _NIGHT, "left")
            was, now = F.coalesce("was_reported", F.lit(False)), _one_sided()
            parts = {
                "counted": waiting.filter(due).union(late),
                "waiting": waiting.filter(~due),
                "reported": waiting.filter(due & now).union(changed.filter(now & ~was).select(new.columns)),
                "withdrawn": changed.filter(was & ~now).select(new.columns),
                "judged until": spark.range(1).select(F.lit(None), F.lit(until), F.lit(0), F.lit(0)),
            }
            result = None
            for kind, rows in parts.items():
                rows = rows.withColumn("kind", F.lit(kind))
                result = rows if result is None else result.union(rows)
            result.write.partitionBy("kind").parquet(f"{table}/{batch_id:012d}-{uuid.uuid4().hex}")
        finally:
            new.unpersist()

    query = charges.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    handle = (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")).start()
    if available_now:
        handle.awaitTermination()
    return handle


def _with_source(counts: DataFrame) -> DataFrame:
    source = F.when(F.col("nights") == 0, "posting").otherwise("night")
    return counts.select(*_NIGHT, source.alias("source"), (F.col("postings") + F.col("nights")).alias("charges"))


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """The nights reported so far and not withdrawn, with their charges when reported."""
    folders = list(batch_folders(spark, table).values())
    return _with_source(_read(spark, folders, "reported").join(_read(spark, folders, "withdrawn"), _NIGHT, "left_anti"))


def read_one_sided_nights(spark: SparkSession, table: str) -> DataFrame:
    """All nights that only one source has charged so far, also those still waiting for the other."""
    batches = batch_folders(spark, table)
    counts = _read(spark, list(batches.values()), "counted").union(_read(spark, [batches[max(batches)]], "waiting"))
    return _with_source(_sum(counts).filter(_one_sided()))
