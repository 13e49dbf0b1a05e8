"""Mixing sources to target weights with the cube method.

Every source is taken to its target number of words: whole copies of all its documents first, then a
random part of them for what is left. The cube method draws that part so that both the words and
the number of documents come out as planned, where independent draws would scatter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.quality import SPACE
from innledger.session import materialize

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
GROUP_ROWS = 1000
# Up to this many sources, their table of targets (a few MB at most) is broadcast.
BROADCAST_SOURCES = 100_000
_SETTLED = 1e-9


def target_words(sizes: list[tuple[str | None, int]], weights: Iterable[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> dict[str | None, float]:
    """Target words of every source; together as many as all sources hold.

    Sources take the weights in turn, in code-point order with NULL last. No target exceeds
    `max_epochs` times the source's words; what is cut off is shared among the others by weight,
    until no target is above its bound.
    """
    weights = list(weights)
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    size, targets, open_ = dict(ordered), {}, dict(weight)
    left = float(sum(size.values()))
    while open_:
        share = left / sum(open_.values())
        above = [s for s, w in open_.items() if w * share > max_epochs * size[s]]
        if not above:
            return targets | {s: w * share for s, w in open_.items()}
        for s in above:
            targets[s] = float(max_epochs * size[s])
            left -= targets[s]
            del open_[s]
    return targets


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Round inclusion chances to 0 or 1 while keeping their sum and their size-weighted sum.

    Three undecided documents at a time: the direction that changes neither total is their null
    space, and a random step along it, zero on average, decides one of them. At most two documents
    stay undecided; with `land` they are decided too, giving up the words total first.
    """
    out = chance.astype(float).tolist()
    weight = size.astype(float).tolist()
    draws = iter(rng.random(2 * len(out) + 4).tolist())
    held: list[int] = []

    def step(direction: list[float]) -> None:
        ups = [((1 - out[i]) if d > 0 else out[i]) / abs(d) for i, d in zip(held, direction) if d]
        downs = [(out[i] if d > 0 else (1 - out[i])) / abs(d) for i, d in zip(held, direction) if d]
        up, down = min(ups), min(downs)
        move = up if next(draws) * (up + down) < down else -down
        for i, d in zip(held, direction):
            value = out[i] + move * d
            out[i] = 0.0 if value < _SETTLED else 1.0 if value > 1 - _SETTLED else value
        held[:] = [i for i in held if 0 < out[i] < 1]

    for i, p in enumerate(out):
        if not 0 < p < 1:
            continue
        held.append(i)
        if len(held) == 3:
            a, b, c = (weight[j] for j in held)
            direction = [b - c, c - a, a - b]
            top = max(map(abs, direction))
            step([d / top for d in direction] if top else [1.0, -1.0, 0.0])
    if land:
        if len(held) == 2:
            step([1.0, -1.0])
        for i in held:
            out[i] = float(next(draws) < out[i])
    return np.array(out)


def _flight_of_group(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["spread", "doc_id", "size"], kind="stable", ignore_index=True)
        rng = np.random.default_rng([seed, len(group), int(group["spread"].iloc[0]) % 2**32])
        last = bool(group["groups"].iloc[0] == 1)
        group["chance"] = flight(group["chance"].to_numpy(), group["weight"].to_numpy(), rng, last)
        return group

    return run


def balanced_copies(
    spark: SparkSession, units: DataFrame, targets: DataFrame, seed: int = 0, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """How often each unit is taken: the units with source_size, target and copies.

    `units` has source, doc_id, size and weight (the words of all rows of the unit); `targets` has
    source, source_size, source_units and target. Each source is dealt into groups of about
    `group_rows` units, which are rounded side by side; the two documents that each group leaves
    undecided meet in fewer groups of the next round, until one group per source lands the last.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = units["source"].eqNullSafe(targets["source"])
    whole = F.floor(F.col("rate") + _SETTLED)
    pool = (
        units.join(targets, same).drop(targets["source"])
        .withColumn("rate", rate)
        .withColumns({
            "base": whole.cast("int"),
            "chance": F.greatest(F.col("rate") - whole, F.lit(0.0)),
            "spread": F.xxhash64(F.lit(seed), "doc_id", "size"),
            "groups": F.ceil(F.col("source_units") / group_rows).cast("bigint"),
        })
        .drop("rate", "source_units")
    )
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    most = targets.agg(F.max("source_units")).first()[0] or 0
    groups, done = -(-most // group_rows), []
    while True:
        dealt = pool.withColumn("group", F.pmod(F.xxhash64("spread", "groups"), F.greatest("groups", F.lit(1))))
        pool = materialize(
            spark, dealt.groupBy("source", "group").applyInPandas(_flight_of_group(seed), dealt.schema).drop("group"), "mixing"
        )
        done.append(pool.filter(~undecided))
        if groups <= 1:
            break
        pool = pool.filter(undecided).withColumn(
            "groups", F.when(F.col("groups") > 1, F.ceil(2 * F.col("groups") / group_rows)).otherwise(F.col("groups")).cast("bigint")
        )
        groups = -(-2 * groups // group_rows)
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.select(
        "source", "doc_id", "size", "source_size", "target", (F.col("base") + F.col("chance")).cast("int").alias("copies")
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: Iterable[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """The documents with size (words), source_size, target (words of the source) and copies.

    `docs` has doc_id, source and size besides any other columns. Rows that agree in all three are
    one unit and share their number of copies, 0 to `max_epochs`. Documents without words count as
    size 0. Reruns agree, whatever the storage layout. Columns of `docs` with an added name are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    units = materialize(
        spark,
        docs.groupBy("source", "doc_id", "size").agg(F.sum("size").alias("weight")),
        "mixing-units",
    )
    # Per-source totals: one row per configured source, not per document.
    totals = units.groupBy("source").agg(F.sum("weight").alias("n"), F.count("*").alias("units")).collect()
    targets = target_words([(t["source"], t["n"]) for t in totals], weights, max_epochs)
    table = spark.createDataFrame(
        [(t["source"], t["n"], t["units"], targets[t["source"]]) for t in totals],
        "source string, source_size bigint, source_units bigint, target double",
    )
    # With web hosts as sources the table may be large; it is then joined by source instead.
    copies = balanced_copies(spark, units, F.broadcast(table) if len(totals) <= BROADCAST_SOURCES else table, seed)
    keys = {c: F.col(c) for c in ("source", "doc_id", "size")}
    decided = copies.select(*(k.alias(f"__{c}") for c, k in keys.items()), "source_size", "target", "copies")
    same = [docs[c].eqNullSafe(decided[f"__{c}"]) for c in keys]
    return docs.join(decided, same).drop(*(f"__{c}" for c in keys))


def text_size(text: str = "text"):
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(rf"[^{SPACE}]+")).cast("bigint")


def mixed_documents(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of `docs`."""
    held = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", text_size().alias("size"))
    mixed = mix_sources(spark, held, **settings)
    rows = mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select("row.*")


def mixing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document when all sources of `documents` are mixed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", text_size().alias("size"))
    return mix_sources(spark, docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
