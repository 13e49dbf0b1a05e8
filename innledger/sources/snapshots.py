"""Loading raw hotel tables into conformed snapshot tables, and inspecting tables.

`load_hotel_tables` checks every table's schema before writing anything, conforms each row and
writes one snapshot per table into a new folder, so readers of earlier snapshots are not disturbed;
posting tables are partitioned by posting month so later reports prune months.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innledger.functions.conform import conform
from innledger.sources.schemas import PARTITION_COLUMN, POSTING_TIME_COLUMNS, TABLE_SCHEMAS
from innledger.sources.tables import read_raw

# Timestamps outside this range are counted as suspect (the rows are still written).
SANE_FROM = "2000-01-01"
SANE_TO = "2100-12-31"


def _suspect(df: DataFrame) -> Column:
    cond = F.lit(False)
    lo = F.lit(SANE_FROM).cast("timestamp_ntz")
    hi = F.lit(SANE_TO + " 23:59:59.999999").cast("timestamp_ntz")
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.col(f.name)
            cond = cond | F.coalesce((c < lo) | (c > hi), F.lit(False))
    return cond


def load_hotel_tables(
    spark: SparkSession, source_dir: str, snapshot_dir: str, names: list[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Check, conform and write every hotel table under `snapshot_dir`; one result row per table.

    Each raw table is read once: its rows are counted while they are written. A table that already
    has a snapshot in the folder is an error.

    Columns: table_name, rows_read, rows_written, suspect_rows.
    """
    names = names or list(TABLE_SCHEMAS)
    raws = {n: read_raw(spark, source_dir, n) for n in names}  # fails here, before any write

    def load(name: str) -> tuple[str, int, int, int]:
        raw = raws[name]
        stats = Observation(f"read {name}")
        target = f"{snapshot_dir.rstrip('/')}/{name}"
        conformed = conform(raw.observe(stats, F.count(F.lit(1)).alias("n"), F.count_if(_suspect(raw)).alias("s")))
        ts = POSTING_TIME_COLUMNS.get(name)
        if ts:
            # Month partitions for pruning; rows sorted by time inside each file so Parquet row
            # groups carry tight min/max statistics for the posting-window filters.
            # Rebalancing gathers a month into few files, however many tasks read the table.
            conformed = conformed.withColumn(PARTITION_COLUMN, F.date_format(ts, "yyyy-MM")).hint("rebalance", PARTITION_COLUMN)
            writer = conformed.sortWithinPartitions(PARTITION_COLUMN, ts).write.partitionBy(PARTITION_COLUMN)
        else:
            writer = conformed.write
        writer.parquet(target)
        written = spark.read.parquet(target).count()
        return name, int(stats.get["n"]), int(written), int(stats.get["s"])

    # Tables are independent, so their jobs run concurrently and share the cluster.
    with ThreadPoolExecutor(max_workers=min(parallelism, len(names))) as pool:
        out = list(pool.map(load, names))
    return spark.createDataFrame(
        out, "table_name string, rows_read bigint, rows_written bigint, suspect_rows bigint"
    ).orderBy("table_name")


def conform_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table with the shared clean-up applied; row count and types unchanged."""
    return conform(read_raw(spark, source_dir, name)).drop(PARTITION_COLUMN)


def table_sample(df: DataFrame, n: int = 5, where: Column | None = None, order: list[Column] | None = None) -> DataFrame:
    """The first min(n, 50) rows of a table, optionally filtered and ordered (a distributed top-k
    when ordered)."""
    if where is not None:
        df = df.filter(where)
    if order:
        df = df.orderBy(*order)
    return df.limit(min(n, 50))
