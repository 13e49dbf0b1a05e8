"""Session helpers: a local session for tests and tools, and the shared work folder for job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_WORK_DIR_KEY = "spark.checkpoint.dir"

# Folders that `materialize` wrote inside each open `scratch_tables`.
_scratch: list[list[str]] = []


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "innledger") -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, few shuffle partitions."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When it is unset, a session running in local mode gets a fresh local folder; on a cluster the
    setting is required, since every executor must reach the folder.
    """
    current = spark.conf.get(_WORK_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="innledger-checkpoints-")
        # The setting itself is fixed once a session runs; the context keeps the folder instead.
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's output under the shared checkpoint folder.

    Pass a fixed run_id for outputs that must be overwritten in place on rerun; otherwise each run
    gets its own folder.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/innledger/{name}/{run_id or uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a (small, reused) table once under the shared work folder and read it back.

    Later plans read the files, so the work behind them runs once, a lost executor re-reads the
    files instead of recomputing, and the planner sees the table's real size.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    if _scratch:
        _scratch[-1].append(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `materialize` writes inside the block once it ends.

    What is built on them must be written elsewhere before that.
    """
    _scratch.append([])
    try:
        yield
    finally:
        for path in _scratch.pop():
            remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of this run, on any file system Hadoop can reach."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
