"""Live figures with Structured Streaming, replacing the browser's periodic polling.

* `live_daily_kpis` keeps the daily department revenue, room nights and cash current from the
  stream of postings. Late postings count in their own day however late they arrive, so the
  aggregation keeps one state row per day (bounded by the calendar, not by the data) instead of
  dropping rows behind a watermark. The daily table has one row per day whatever the data volume,
  so after every micro-batch the whole table is rewritten in place from the state (complete
  mode); a replayed batch writes the same table again (no double count), and the checkpoint makes
  restarts resume where they stopped. Its few rows are brought together by a shuffle: one task over
  all parts of the state would hold the memory of every part at once.
* `live_room_status` keeps each room's latest status (last arrival wins) in state, one entry per
  room, and writes the current rack counts after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, Site
from innledger.functions.conform import conform
from innledger.functions.expressions import RACK_COLUMNS, SUM_MONEY, day_of, is_live, money2
from innledger.operators.daily import bill_measure_columns
from innledger.operators.frontdesk import rack_counts
from innledger.sources.schemas import TABLE_SCHEMAS
from innledger.sources.tables import path_exists
from innledger.sources.versions import latest_version, versions_of

KPI_MEASURES = ["room", "meal_plan", "food", "beverage", "spa", "laundry", "misc", "rc_rooms", "cash"]

# Identify each stream's state layout; a checkpoint is only resumed by the same definition.
KPI_DEFINITION = "daily-kpis-v1:" + ",".join(KPI_MEASURES)
ROOM_STATUS_DEFINITION = "room-status-v1"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one hotel table: a folder of arriving files `<folder>/<name>/`, or the
    single file `<folder>/<name>.parquet`. Rows arrive in stored order."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = folder.rstrip("/")
    if path_exists(spark, f"{base}/{name}.parquet") and not _is_dir(spark, f"{base}/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    if path_exists(spark, f"{base}/{name}.parquet"):
        return reader.parquet(f"{base}/{name}.parquet")
    return reader.parquet(f"{base}/{name}")


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def daily_kpi_stream(postings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Running per-day KPI sums over a stream of raw postings (conformed, live rows only)."""
    cols = bill_measure_columns(site)
    live = conform(postings).filter(is_live("is_void") & F.col("bill_ts").isNotNull())
    return live.withColumn("day", day_of("bill_ts")).groupBy("day").agg(*[cols[n].alias(n) for n in KPI_MEASURES])


def run_live_daily_kpis(
    spark: SparkSession, postings: DataFrame, sink: str, checkpoint: str, site: Site = DEFAULT_SITE,
    available_now: bool = True,
):
    """Start (and, with available_now, run to the end of the available input) the KPI stream."""
    query = (
        daily_kpi_stream(postings, site)
        .writeStream.outputMode("complete")
        .foreachBatch(versions_of(spark, sink, lambda batch: batch.repartition(1)))
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_daily_kpis(spark: SparkSession, sink: str) -> DataFrame:
    """The daily KPI table as written by the stream, with money rounded for display."""
    d = spark.read.parquet(latest_version(spark, sink))
    return d.select(
        F.col("day").cast("date").alias("day"),
        *[money2(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in KPI_MEASURES[:7]],
        F.col("rc_rooms").cast("long").alias("room_nights"),
        F.coalesce(F.col("cash"), F.lit(0)).cast(SUM_MONEY).alias("cash"),
    ).orderBy("day")


def room_status_stream(rooms: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """Latest status per room from a stream of room rows.

    With order_cols (such as a change time and a sequence number) the greatest value wins;
    otherwise the last arrival wins, ordered by file time, file and row position.
    """
    if order_cols:
        arrival = F.struct(*[F.col(c) for c in order_cols])
    else:
        arrival = F.struct(
            F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"), F.col("_metadata.row_index")
        )
    return rooms.select("room_id", "status", arrival.alias("_arrival")).groupBy("room_id").agg(
        F.max_by("status", "_arrival").alias("status")
    )


def run_live_room_status(
    spark: SparkSession, rooms: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
    order_cols: list[str] | None = None,
):
    """Keep per-room state and write the current rack counts after every batch."""
    query = (
        room_status_stream(rooms, order_cols)
        .writeStream.outputMode("complete")
        .foreachBatch(versions_of(spark, sink, rack_counts))
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="2 minutes")
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_rack_counts(spark: SparkSession, sink: str) -> DataFrame:
    d = spark.read.parquet(latest_version(spark, sink))
    return d.select(*[F.col(c).cast("long").alias(c) for c in RACK_COLUMNS])
