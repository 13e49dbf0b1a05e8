"""How document filters interact: what each removes at every place of every order, and what it is worth.

A document is removed by a set of filters when it fails one of them, so all orders follow from one
small table: how many documents each set of filters removes. The worth of a filter (its Shapley value)
is the solution of a weighted least-squares problem over that table, solved in exact fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.quality import _let, words_of


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of `n` filters, the weight of every coalition's value in that filter's Shapley value.

    Coalitions are bit sets. The values phi that minimise the sum of kernel * (value(S) - phi(S))^2 over
    all coalitions S but the empty and the full one, with phi of the full one equal to its value,
    solve linear equations (with a multiplier for the constraint). They are solved for all values at once.
    """
    full = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + full + 1) for _ in range(n + 1)]
    for s in range(1, full):
        members = [i for i in range(n) if s >> i & 1]
        kernel = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += kernel
            rows[i][n + 1 + s] += kernel
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + full] = Fraction(1)
    for i in range(n + 1):  # Gauss-Jordan elimination
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[n + 1 :] for row in rows[:n]]


def text_failures(text: Column, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 2) -> dict[str, Column]:
    """Conditions under which a text fails: A too few words, B too few different ones, C too many
    capitals (both in percent), D any symbol of markup. NULL is an empty text."""
    text = F.coalesce(text, F.lit(""))
    few = lambda w: F.size(F.array_distinct(w)) * 100 < F.size(w) * min_distinct
    return {
        "A": F.size(words_of(text)) < min_words,
        "B": _let(words_of(text), few),
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * max_capitals,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: part (its source, '' for NULL), the conditions A to E, good and toxic.

    E: a row with a smaller doc_id has the same text. A row without doc_id fails E if any row with one has
    its text. Labels that stand more than once count when any of them is 1. Texts are compared by two
    64-bit hashes, so no text is shuffled. Looking up the first document of each text by doc_id and hash
    deals the copies of a text out to many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
        *(c.alias(k) for k, c in text_failures(F.col("text")).items()),
    )
    firsts = rows.filter("doc_id is not null").groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    one = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)))
    marks = labels.groupBy("doc_id").agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    alone = F.col("doc_id").isNull()
    known = rows.filter(~alone).join(marks, "doc_id", "left").join(firsts, ["doc_id", "h1", "h2"], "left").withColumn("E", F.col("first").isNull())
    unknown = rows.filter(alone).join(firsts.select("h1", "h2", "first"), ["h1", "h2"], "left").withColumns(
        {"E": F.col("first").isNotNull(), "good": F.lit(False), "toxic": F.lit(False)}
    )
    columns = ["part", *"ABCDE", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))]
    return known.select(columns).union(unknown.select(columns))


def audit_filters(docs: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order, per part; zeros included.

    `docs` has part, a boolean column for each letter of `filters` (true: the document fails; NULL: it
    passes), good and toxic. Returns part, filter_order, step (from 1) and, for the filter at that
    step: kept (documents left after it), removed (by it), redundant (failing it, but removed
    before), unique_fails (failing no other filter), good_lost, toxic_lost and shapley (the documents
    that it removes, summed over all orders). An empty table gives no rows.

    Documents are counted per part and set of failed filters first: 32 rows for each part, however
    many documents it has.
    """
    n = len(filters)
    full = (1 << n) - 1
    failed = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = docs.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    # One array for each measure: what every coalition of filters removes.
    by_set = lambda c: F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(c)).otherwise(0)) for s in range(full + 1)))
    coalitions = counts.groupBy("part").agg(F.sum("n").alias("total"), *(by_set(c).alias(c) for c in ("n", "good", "toxic")))

    orders = factorial(n)
    weights = [[int(w * orders) for w in row] for row in shapley_weights(n)]  # whole: each order counts once
    shapley = F.array(*(
        F.aggregate(F.zip_with("n", F.lit(row), lambda v, w: v * w), F.lit(0).cast("bigint"), lambda a, x: a + x) for row in weights
    ))
    steps = (
        coalitions.withColumn("shapley", shapley)
        .withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(filters)])))
        .withColumn("step", F.explode(F.lit(list(range(1, n + 1)))))
    )
    place = lambda at: F.instr(F.lit(filters), F.substr("filter_order", at, F.lit(1))) - 1
    bit = lambda at: F.call_function("shiftleft", F.lit(1), place(at))
    before = F.aggregate(F.slice(F.lit(list(range(1, n + 1))), F.lit(1), F.col("step") - 1), F.lit(0), lambda a, k: a + bit(k))
    steps = steps.withColumns({"before": before, "own": bit(F.col("step"))})
    after = F.col("before") + F.col("own")
    gained = lambda c: F.get(c, after) - F.get(c, F.col("before"))
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("n", after)).alias("kept"),
        gained("n").alias("removed"),
        (F.get("n", F.col("own")) - gained("n")).alias("redundant"),
        (F.get("n", F.lit(full)) - F.get("n", F.lit(full) - F.col("own"))).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        F.get("shapley", place(F.col("step"))).alias("shapley"),
    )


def audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five text filters over all `documents`, with the marks of `labels`."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return audit_filters(failing_documents(read("documents"), read("labels")))
