"""Small result tables that a stream renews after every batch while others read them.

Each batch writes a folder of its own under the table's folder; readers take the newest complete one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Versions that stay for readers who opened them before a newer one was complete.
KEPT_VERSIONS = 3


def _folder(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def versions_of(spark: SparkSession, table: str, result: Callable[[DataFrame], DataFrame]):
    """A batch function that writes `result` of each batch as the next version of the table.

    Old versions are removed only if this same run wrote them.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table}/{batch_id:012d}-{uuid.uuid4().hex}"
        result(batch).write.parquet(path)
        written.append(path)
        while len(written) > KEPT_VERSIONS:
            files, old = _folder(spark, written.pop(0))
            files.delete(old, True)

    return write


def latest_version(spark: SparkSession, table: str) -> str:
    """The folder of the newest complete version: the latest batch, and of its tries the last one."""
    files, folder = _folder(spark, table)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/*/_SUCCESS")
    complete = [(f.getPath().getParent().getName().split("-")[0], f.getModificationTime(), f.getPath().getParent().toString()) for f in files.globStatus(marker)]
    if not complete:
        raise FileNotFoundError(f"no complete version under {folder}")
    return max(complete)[2]


def batch_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each complete batch; of several tries of a batch the last."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    tries = sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in found)
    return {int(path.rsplit("/", 1)[1].split("-")[0]): path for _, path in tries}
