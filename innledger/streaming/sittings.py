"""Sittings from the live stream of outlet orders: orders of one room with short breaks between them.

Each micro-batch joins the sittings still open, and is written as one folder with what it finished, what
stays open and which orders came too late for that. Only open sittings are carried on, so this state
shrinks again. A batch that runs twice replaces its own folder, so no order counts twice after a restart.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.functions.conform import conform
from innledger.functions.expressions import amt, is_live, money2, rate_or_one
from innledger.sources.versions import batch_folders

DEFINITION = "sittings-v1"
OUTLETS = ("RES", "BAR", "COF")
BREAK = timedelta(minutes=90)
# Orders may be stored so long after newer ones before their sitting counts as finished.
LATENESS = timedelta(hours=6)
_SITTING = ["room_no", "started", "ended", "orders", "amount"]


def outlet_orders(postings: DataFrame, house_room: str = "999") -> DataFrame:
    """Live outlet postings charged to a guest room, each as a sitting of its own."""
    rows = conform(postings).filter(
        is_live() & F.col("code").isin(*OUTLETS) & (F.col("room_no") != "") & (F.col("room_no") != house_room) & F.col("bill_ts").isNotNull()
    )
    amount = (amt("total") * rate_or_one()).cast("decimal(38,6)")
    return rows.select("room_no", F.col("bill_ts").alias("started"), F.col("bill_ts").alias("ended"), F.lit(1).cast("bigint").alias("orders"), amount.alias("amount"))


def join_sittings(parts: DataFrame) -> DataFrame:
    """Join parts of sittings of a room that lie at most a break apart; any split into parts gives the same.

    Equal times are summed first, so that many orders at once are one row by the time a room is put in order.
    """
    sums = [F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(38,6)").alias("amount")]
    parts = parts.groupBy("room_no", "started", "ended").agg(*sums)
    order = Window.partitionBy("room_no").orderBy("started", "ended")
    reached = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("started") <= reached + F.lit(BREAK), 0).otherwise(1)
    numbered = parts.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = [F.min("started").alias("started"), F.max("ended").alias("ended")]
    return numbered.groupBy("room_no", "number").agg(*ends, *sums).select(_SITTING)


def _time(at: datetime) -> Column:
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def run_live_sittings(spark: SparkSession, postings: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the sittings in `table` current from a stream of raw postings."""

    def write(batch: DataFrame, batch_id: int) -> None:
        before = max(((n, path) for n, path in batch_folders(spark, table).items() if n < batch_id), default=None)
        orders = outlet_orders(batch).persist()
        try:
            newest = orders.agg(F.max("ended")).first()[0]
            closed, parts = datetime(1, 1, 2), orders  # orders before `closed` come too late
            if before:
                state = spark.read.parquet(before[1])
                closed = state.filter("kind = 'closed'").first()["ended"]
                parts = orders.filter(F.col("ended") >= _time(closed)).union(state.filter("kind = 'open'").select(_SITTING))
            late = orders.filter(F.col("ended") < _time(closed)).withColumn("kind", F.lit("late"))
            closed = max(closed, newest - LATENESS) if newest else closed
            finished = F.col("ended") + F.lit(BREAK) < _time(closed)
            joined = join_sittings(parts).withColumn("kind", F.when(finished, "finished").otherwise("open"))
            mark = spark.range(1).select(F.lit(None), _time(closed), _time(closed), F.lit(0), F.lit(0), F.lit("closed"))
            result = joined.union(late).union(mark)
            result.write.partitionBy("kind").parquet(f"{table}/{batch_id:012d}-{uuid.uuid4().hex}")
        finally:
            orders.unpersist()

    query = postings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    handle = (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")).start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_parts(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """Sittings that are `finished` or `open`, or `late` orders, as the batches wrote them."""
    batches = batch_folders(spark, table)
    folders = [batches[max(batches)]] if kind == "open" else list(batches.values())
    rows = spark.read.parquet(folders[0])
    for folder in folders[1:]:
        rows = rows.unionByName(spark.read.parquet(folder))
    return rows.filter(F.col("kind") == kind).select(_SITTING)


def read_sittings(spark: SparkSession, table: str) -> DataFrame:
    """All sittings so far; late orders lengthen or join the finished ones that they belong to."""
    parts = read_parts(spark, table, "finished").union(read_parts(spark, table, "open")).union(read_parts(spark, table, "late"))
    return join_sittings(parts).withColumn("amount", money2(F.col("amount")))
