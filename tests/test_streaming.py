"""The live streams equal the batch reports, counting a late posting and surviving a restart."""

import tempfile

from pyspark.sql import functions as F

from innledger import jobs
from innledger.sources.tables import read_raw
from innledger.streaming import live


def _split_into_files(df, folder, parts):
    """Write rows as several files in order (file k holds row numbers k mod parts)."""
    indexed = df.withColumn("_k", F.monotonically_increasing_id() % parts)
    for k in range(parts):
        indexed.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_kpi_stream_equals_batch_with_late_row_and_restart(spark, small_dir):
    base = tempfile.mkdtemp(prefix="kpi-")
    src = f"{base}/bills"
    bills = read_raw(spark, small_dir, "bills")
    # The earliest posting day arrives last, after postings days newer than it: a late row.
    first_day = bills.agg(F.min(F.to_date("bill_ts"))).first()[0]
    late = bills.filter(F.to_date("bill_ts") == F.lit(first_day))
    rest = bills.filter(F.to_date("bill_ts") != F.lit(first_day))
    _split_into_files(rest, src, 3)
    stream = live.stream_table(spark, base, "bills", max_files_per_trigger=1)
    live.run_live_daily_kpis(spark, stream, f"{base}/daily", f"{base}/ck")
    late.coalesce(1).write.mode("append").parquet(src)
    # Restart from the saved progress: only the new file is read.
    stream = live.stream_table(spark, base, "bills", max_files_per_trigger=1)
    live.run_live_daily_kpis(spark, stream, f"{base}/daily", f"{base}/ck")
    got = live.read_daily_kpis(spark, f"{base}/daily")
    batch = jobs.department_revenue_job(spark, small_dir).join(
        jobs.daily_occupancy_job(spark, small_dir).select("day", F.col("rc_rooms").alias("room_nights")), "day"
    ).join(jobs.cash_received_job(spark, small_dir).select("day", "cash"), "day")
    active = got.select("day")
    expected = batch.join(active, "day").select(*got.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.filter(F.col("day") == F.lit(first_day)).count() == 1


def test_each_part_of_the_daily_state_has_its_own_task(spark, small_dir, tmp_path):
    """One task for the state of all days would hold the memory of every part at once."""
    read_raw(spark, small_dir, "bills").limit(100).coalesce(1).write.parquet(f"{tmp_path}/bills")
    run = live.run_live_daily_kpis(spark, live.stream_table(spark, str(tmp_path), "bills"), f"{tmp_path}/daily", f"{tmp_path}/ck")
    tracker = spark.sparkContext.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup(str(run.runId)) for i in tracker.getJobInfo(job).stageIds}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts > 1 and parts in {tracker.getStageInfo(i).numTasks for i in stages}


def test_room_status_last_arrival_wins(spark, small_dir):
    base = tempfile.mkdtemp(prefix="rooms-")
    rooms = read_raw(spark, small_dir, "rooms")
    rooms.coalesce(1).write.parquet(f"{base}/rooms")
    stream = live.stream_table(spark, base, "rooms", max_files_per_trigger=1)
    live.run_live_room_status(spark, stream, f"{base}/counts", f"{base}/ck")
    before = live.read_rack_counts(spark, f"{base}/counts").first()
    # Every room turns dirty in a later file.
    rooms.withColumn("status", F.lit(2)).coalesce(1).write.mode("append").parquet(f"{base}/rooms")
    stream = live.stream_table(spark, base, "rooms", max_files_per_trigger=1)
    live.run_live_room_status(spark, stream, f"{base}/counts", f"{base}/ck")
    after = live.read_rack_counts(spark, f"{base}/counts").first()
    assert before == jobs.rack_counts_job(spark, small_dir).first()
    assert after["dirty"] == rooms.count() and after["occupied"] == 0


def test_room_changes_ordered_by_their_own_columns(spark):
    base = tempfile.mkdtemp(prefix="changes-")
    # Made-up status changes: room 1 turns dirty then occupied; the later change arrives first.
    rows = [(1, 0, 20, 2), (1, 2, 10, 1), (2, 7, 5, 1)]
    spark.createDataFrame(rows, "room_id long, status int, changed_ts long, seq long").coalesce(1).write.parquet(f"{base}/in")
    stream = spark.readStream.schema("room_id long, status int, changed_ts long, seq long").parquet(f"{base}/in")
    live.run_live_room_status(spark, stream, f"{base}/counts", f"{base}/ck", order_cols=["changed_ts", "seq"])
    got = live.read_rack_counts(spark, f"{base}/counts").first()
    assert (got["occupied"], got["dirty"], got["houseuse"]) == (1, 0, 1)
