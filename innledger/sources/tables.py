"""Reading the hotel tables.

`HotelTables` reads each table once per use from a folder of Parquet files (or of the conformed
snapshots written by `load_hotel_tables`), checks it against its declared schema and conforms it.
Conforming is a projection, so column pruning and timestamp filters still reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.conform import conform
from innledger.sources.schemas import PARTITION_COLUMN, TABLE_SCHEMAS, check_schema


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of a table inside a folder: `<name>.parquet` if present, else `<name>`."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def file_version(spark: SparkSession, folder: str, name: str) -> str:
    """Length and modification time of a table stored as one file, so that a replaced file is told
    from the one before; empty for a folder, whose files arrive one by one and stay as they are."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(spark, folder, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return "" if status.isDirectory() else f"|{status.getLen()}|{status.getModificationTime()}"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table and check its schema; columns are returned in declared order."""
    df = spark.read.parquet(table_path(spark, folder, name))
    check_schema(name, df.schema)
    keep = [f.name for f in TABLE_SCHEMAS[name].fields]
    if PARTITION_COLUMN in df.columns:
        keep.append(PARTITION_COLUMN)  # a snapshot's month partitions, for pruning
    return df.select(*keep)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{name}.parquet") or path_exists(
        spark, f"{folder.rstrip('/')}/{name}"
    )


class HotelTables:
    """Conformed hotel tables from one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def _conformed(self, name: str) -> DataFrame:
        return conform(self.raw(name))

    @cached_property
    def bills(self) -> DataFrame:
        return self._conformed("bills")

    @cached_property
    def bill_nights(self) -> DataFrame:
        return self._conformed("bill_nights")

    @cached_property
    def master_bills(self) -> DataFrame:
        return self._conformed("master_bills")

    @cached_property
    def rooms(self) -> DataFrame:
        return self._conformed("rooms")

    @cached_property
    def reservations(self) -> DataFrame:
        return self._conformed("reservations")

    @cached_property
    def stays(self) -> DataFrame:
        return self._conformed("stays")

    @cached_property
    def guests(self) -> DataFrame:
        return self._conformed("guests")

    @cached_property
    def night_audit(self) -> DataFrame:
        return self._conformed("night_audit")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._conformed("accounts")

    @cached_property
    def gl_lines(self) -> DataFrame:
        return self._conformed("gl_lines")

    @cached_property
    def store_transactions(self) -> DataFrame:
        return self._conformed("store_transactions")

    @cached_property
    def journal_vouchers(self) -> DataFrame:
        return self._conformed("journal_vouchers")

    def optional(self, name: str) -> DataFrame | None:
        """A table the property may not keep (such as payroll): None when absent."""
        if not table_exists(self.spark, self.folder, name):
            return None
        return conform(self.spark.read.parquet(table_path(self.spark, self.folder, name)))
