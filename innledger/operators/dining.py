"""Which dishes guests order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.operators.occupancy import with_one_row
from innledger.session import materialize


def dish_pairs(spark: SparkSession, items: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of dishes ordered at one sitting: how often, and how much more often than by chance.

    A sitting has a dish once, however many lines or menu entries name it; dishes without a name are
    left out. `share` is the share of all sittings that have both, `lift` that share over the one
    expected if dishes were ordered independently.
    """
    named = menu.filter("name <> ''").select("menu_id", F.col("name").alias("dish"))
    ordered = materialize(spark, items.join(named, "menu_id").select("cover_id", "dish").distinct(), "sittings")
    second = ordered.withColumnRenamed("dish", "dish_b")
    pairs = (
        ordered.withColumnRenamed("dish", "dish_a").join(second, "cover_id").filter("dish_a < dish_b")
        .groupBy("dish_a", "dish_b").agg(F.count("*").alias("together"))
    )
    single = ordered.groupBy("dish").agg(F.count("*").cast("double").alias("n"))
    sittings = ordered.agg(F.count_distinct("cover_id").alias("sittings"))
    return (
        with_one_row(pairs, sittings)
        .join(single.select(F.col("dish").alias("dish_a"), F.col("n").alias("n_a")), "dish_a")
        .join(single.select(F.col("dish").alias("dish_b"), F.col("n").alias("n_b")), "dish_b")
        .select(
            "dish_a", "dish_b", "together", (F.col("together") / F.col("sittings")).alias("share"),
            (F.col("together") * F.col("sittings") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )
