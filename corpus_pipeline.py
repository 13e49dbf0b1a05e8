"""From a crawled corpus to training shards: clean, deduplicate, decontaminate, mix and shard.

`run(spark, tables_dir)` takes `documents` through all stages. Each stage is a function of
(spark, docs, tables_dir); what it returns is written to the shared work folder, so the next stage
starts from files, and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.decontaminate import drop_contaminated
from innledger.llm.mixing import mixed_documents
from innledger.llm.quality import with_quality
from innledger.llm.sharding import shard_rows
from innledger.llm.simhash import drop_near_copies
from innledger.session import remove_folder, scratch_tables, work_dir

SHARDS = 16


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole."""
    kept = with_quality(docs).filter("kept")
    changed = {"text": F.col("quality_text"), "n_chars": F.length("quality_text").cast("bigint")}
    return kept.withColumns(changed).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(spark, docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that hold a passage of a benchmark item."""
    return drop_contaminated(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its target share; a document taken twice stands in two rows."""
    return mixed_documents(spark, docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every row its shard and slot in the training order."""
    return shard_rows(spark, docs, SHARDS, [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("quality rules", clean_documents),
    ("near-copy removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; the columns of documents with shard and slot.

    A stage's result is removed when the next one is complete, so only the last is left.
    """
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        with scratch_tables(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
