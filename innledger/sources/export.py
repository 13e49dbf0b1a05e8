"""Exporting reports as nested JSON documents, one per key, for other systems.

Rows are grouped by the key columns and the remaining fields become an array of objects in a given
order; dates and timestamps are written as text and NULLs as JSON null. The grouping runs on the
executors (one group per document), and documents can be written as JSON-lines files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str) -> Column:
    t = df.schema[name].dataType
    if isinstance(t, T.DateType):
        return F.date_format(name, "yyyy-MM-dd").alias(name)
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss").alias(name)
    return F.col(name)


def report_json(
    df: DataFrame, keys: list[str], fields: list[str], order_by: list[str], array_name: str = "lines"
) -> DataFrame:
    """One row per key with `doc`, the JSON text {key..., array_name: [{field...}, ...]}, and
    `line_count`. Array items follow `order_by` (ascending; NULLs first)."""
    item = F.struct(
        F.struct(*[F.col(c) for c in order_by]).alias("_order"),
        F.struct(*[_as_text(df, c) for c in fields]).alias("_item"),
    )
    grouped = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(item)).alias("_items"), F.count(F.lit(1)).alias("line_count")
    )
    doc = F.to_json(
        F.struct(*[F.col(k) for k in keys], F.transform("_items", lambda x: x["_item"]).alias(array_name)),
        {"ignoreNullFields": "false"},
    )
    return grouped.select(*keys, doc.alias("doc"), "line_count")


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write one document per line as text files (one file set per run, replacing the folder)."""
    docs.select("doc").write.text(path)
