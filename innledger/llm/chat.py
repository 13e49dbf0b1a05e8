"""Chat training examples from conversations between several people.

Each conversation is rendered once per participant: that speaker becomes the assistant, whose words
are trained on, and everyone else a named user. Spark's own functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|start|>", "<|end|>\n"


def rotate_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """One training example per conversation and participant, with every turn of the conversation.

    `turns` has conv_id, turn, text and the speaker column. The speaker `system` sets the scene and is no
    participant. A turn without a speaker is shown as a user named `unknown` and gives no perspective, as it
    may be anyone's; a speaker of that name is a participant. A turn without a number comes before turn 0,
    and a turn without a conversation is one by itself. Turns with equal numbers follow the order of speaker
    and text; NULL texts are empty, and repeated rows stay. Conversations in which nobody speaks but the
    system and missing speakers give no example.

    Columns: conv_id, perspective, n_turns, text, and mask: the start (from 0) and length, in characters, of
    each stretch to train on (the assistant's words and their end mark). Delimiters inside a turn's text are
    broken up, so a text can't open a turn of its own.
    """
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    told = turns.select(F.struct("conv_id", alone.alias("alone")).alias("talk"), "turn", F.col(speaker).alias("speaker"), said.alias("said"))
    people = F.collect_set(F.when(F.col("speaker") != "system", F.col("speaker"))).over(Window.partitionBy("talk"))
    views = told.withColumn("people", people).withColumn("perspective", F.explode("people"))

    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    header = (
        F.when(own, F.lit("assistant"))
        .when(F.col("speaker") == "system", F.lit("system"))
        .otherwise(F.concat(F.lit("user name="), F.coalesce("speaker", F.lit("unknown"))))
    )
    pieces = views.select(
        "talk", "perspective", "turn", "speaker", "said", own.alias("own"),
        F.concat(F.lit(OPEN), header, F.lit("\n")).alias("head"), F.concat("said", F.lit(CLOSE)).alias("body"),
    )
    order = Window.partitionBy("talk", "perspective").orderBy(F.coalesce("turn", F.lit(0)), "turn", "speaker", "said")
    before = F.sum(F.length("head") + F.length("body")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    examples = (
        pieces.withColumn("start", F.coalesce(before, F.lit(0)).cast("int"))
        .groupBy("talk", "perspective")
        .agg(F.sort_array(F.collect_list(F.struct("start", "head", "body", "own"))).alias("pieces"))
    )
    span = lambda p: F.struct((p["start"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))
    return examples.select(
        F.col("talk.conv_id").alias("conv_id"), "perspective", F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.transform(F.filter("pieces", lambda p: p["own"]), span).alias("mask"),
    )


def chat_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training examples of the whole `conversations` table, each role being a speaker."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
