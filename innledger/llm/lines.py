"""Removing passages that a corpus repeats, found as overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.quality import SPACE, _let
from innledger.session import materialize

WINDOW_LINES = 3


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Keep each run of `window` lines only where the corpus has it first.

    Windows overlap and skip blank lines; lines are compared without the spaces around them. The
    first place is the one with the smallest doc_id (NULL first), then the smallest line number.
    All lines that a later occurrence covers are removed. A text of fewer lines is one window by itself,
    so of short texts that are alike throughout the first stays. Rows with equal doc_id and text count as one document and stay alike.

    Returns doc_id, text (without the removed lines; NULL for a NULL text), n_lines (lines with a
    word) and n_removed, a row for each row. Only hashes and positions are grouped across documents,
    never texts, and each group is reduced before it is shuffled.
    """
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(F.btrim(x, F.lit(" \t\x0b\x0c\r")).alias("line"), i.alias("i")))
    worded = F.filter(lines, lambda x: x["line"] != "")

    def windows(w):
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.least(F.size(w), F.lit(1)), F.lit(0))),
            lambda x, k: F.struct(
                # Two hashes: over a large corpus single 64-bit hashes of different passages do meet.
                *(F.xxhash64(F.lit(salt), *(F.get(w, k + j)["line"] for j in range(window))).alias(name)
                  for salt, name in ((1, "h1"), (2, "h2"))),
                F.array_compact(F.array(*(F.get(w, k + j)["i"] for j in range(window)))).alias("covers"),
            ),
        )

    text_hash = F.xxhash64("text").alias("text_hash")
    # The text is hashed before its windows become rows, once for all of them.
    found = docs.select("doc_id", text_hash, _let(worded, windows).alias("w")).select("doc_id", "text_hash", F.inline("w"))
    found = materialize(spark, found, "line-windows")
    place = F.struct("doc_id", "text_hash", "covers")
    first = found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    removed = (
        found.join(first.select("h1", "h2", "first"), ["h1", "h2"])
        .filter(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("removed_id"), F.col("text_hash").alias("removed_hash"))
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("covers")))).alias("removed"))  # lines of one text
    )

    def between_removed(lines):
        """The runs of lines between one removed line and the next."""
        until = lambda k: F.coalesce(F.get("removed", k), F.size(lines))
        return F.flatten(F.transform(F.concat(F.array(F.lit(-1)), "removed"), lambda at, k: F.slice(lines, at + 2, until(k) - at - 1)))

    kept = _let(F.split("text", "\n"), between_removed)
    rows = docs.select("doc_id", "text", text_hash)
    same = rows["doc_id"].eqNullSafe(removed["removed_id"]) & (rows["text_hash"] == removed["removed_hash"])
    return rows.join(removed, same, "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(rf"[^{SPACE}]"))).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )


def repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole `documents` table without the passages it repeats."""
    return drop_repeated_lines(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
