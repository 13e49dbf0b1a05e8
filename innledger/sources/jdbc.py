"""Reading the hotel tables straight from the property's database over JDBC.

Each table is read in parallel slices of a numeric column (the usual id column), then checked
against its declared schema and conformed exactly like a Parquet snapshot. Column names must be the
library's (alias them in `query` when the database uses its own).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.conform import conform
from innledger.sources.schemas import TABLE_SCHEMAS, check_schema


@dataclass(frozen=True)
class JdbcSlice:
    """How to split one table's read: a numeric column, its bounds and the number of slices."""

    column: str
    lower: int
    upper: int
    partitions: int


def read_jdbc_table(
    spark: SparkSession, url: str, name: str, query: str, properties: dict[str, str],
    slicing: JdbcSlice | None = None,
) -> DataFrame:
    """One table read over JDBC (a table name or a `(SELECT ...) t` query), checked and conformed.

    Spark casts the database's types to the declared ones only where they differ; a missing
    column fails the read before any report runs.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if slicing is not None:
        reader = (
            reader.option("partitionColumn", slicing.column)
            .option("lowerBound", slicing.lower)
            .option("upperBound", slicing.upper)
            .option("numPartitions", slicing.partitions)
        )
    df = reader.load()
    declared = TABLE_SCHEMAS[name]
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in present]
    if missing:
        check_schema(name, df.schema)
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    return conform(typed)
