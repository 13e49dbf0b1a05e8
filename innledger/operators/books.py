"""Closing the books: checked vouchers, a monthly trial balance, cleaned postings and a balance sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.config import DEFAULT_SITE, Site
from innledger.functions.expressions import SUM_MONEY, amt, blank_to_empty, day_of, is_foreign, is_live, money2
from innledger.operators.ledger import account_balance
from innledger.session import materialize
from innledger.sources.schemas import PARTITION_COLUMN


def balance_sheet(spark: SparkSession, gl_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account with its own balance and the total of it and all accounts below it.

    Each pass joins the known (account, account above) pairs with themselves, which doubles the
    levels they span; passes end when no pair is new, also where parents form a cycle.
    """
    opening = F.when(F.col("opening_side") == "CR", -amt("opening_balance")).otherwise(amt("opening_balance"))
    own = materialize(
        spark,
        accounts.select("code", blank_to_empty("parent_code").alias("parent_code"), opening.alias("opening"))
        .join(account_balance(gl_lines, accounts), "code")
        .select("code", "name", "type", "parent_code", (F.col("opening") + F.col("balance")).cast(SUM_MONEY).alias("own")),
        "account-balances",
    )
    known = own.select(F.col("code").alias("above"))
    pairs = materialize(spark, own.select("code", F.col("parent_code").alias("above")).join(known, "above").select("code", "above"), "chart")
    seen, n = -1, pairs.count()
    while n != seen:
        further = pairs.withColumnRenamed("above", "via").join(pairs.select(F.col("code").alias("via"), "above"), "via")
        pairs = materialize(spark, pairs.union(further.select("code", "above")).distinct(), "chart")
        seen, n = n, pairs.count()
    below = (
        pairs.filter("code <> above").join(own.select("code", "own"), "code")
        .groupBy(F.col("above").alias("code")).agg(F.count("*").alias("below"), F.sum("own").alias("lower"))
    )
    return own.join(below, "code", "left").select(
        "code", "name", "type", "parent_code", "own", F.coalesce("below", F.lit(0)).cast("bigint").alias("below"),
        (F.col("own") + F.coalesce("lower", F.lit(0))).cast(SUM_MONEY).alias("total"),
    )


def ledger_close(
    spark: SparkSession, gl_lines: DataFrame, accounts: DataFrame, store: DataFrame, journal: DataFrame, out: str
) -> DataFrame:
    """Check every voucher and write the month's trial balance of those in order.

    A voucher is set aside whole when it has no day, an amount or side is missing, an account is
    unknown, or its debits and credits differ. Writes two tables under `out`, a new folder:
    `trial_balance`, which is returned, and `set_aside`, the lines of faulty vouchers with `reasons`.

    Lines are summed per voucher and account first, so a voucher of very many lines is small by the
    time that it is judged as a whole.
    """
    days = (
        store.select("voucher_no", day_of("txn_ts").alias("day"))
        .union(journal.select("voucher_no", day_of("entry_ts").alias("day")))
        .groupBy("voucher_no").agg(F.min("day").alias("day"))
    )
    side = lambda s: F.coalesce(F.sum(F.when(F.col("side") == s, F.col("amount"))), F.lit(0)).cast(SUM_MONEY)
    sums = gl_lines.groupBy("voucher_no", "account_code").agg(
        side("DR").alias("debits"), side("CR").alias("credits"), F.count("*").alias("lines"),
        F.count_if(F.col("amount").isNull()).alias("no_amount"),
        F.count_if(~F.coalesce(F.col("side").isin("DR", "CR"), F.lit(False))).alias("no_side"),
    )
    chart = accounts.select(F.col("code").alias("account_code"), F.lit(True).alias("known"))
    sums = materialize(spark, sums.join(chart, "account_code", "left"), "voucher-sums")
    faults = {
        "no day": F.col("day").isNull(),
        "line without amount": F.col("no_amount") > 0,
        "line without side": F.col("no_side") > 0,
        "unknown account": F.col("unknown") > 0,
        "debits and credits differ": F.col("debits") != F.col("credits"),
    }
    judged = (
        sums.groupBy("voucher_no").agg(
            *(F.sum(c).alias(c) for c in ("debits", "credits", "no_amount", "no_side")),
            F.count_if(F.col("known").isNull()).alias("unknown"),
        )
        .join(days, "voucher_no", "left")
        .select("voucher_no", "day", F.array_compact(F.array(*(F.when(c, F.lit(r)) for r, c in faults.items()))).alias("reasons"))
    )
    judged = materialize(spark, judged, "judged-vouchers")
    faulty = judged.filter(F.size("reasons") > 0).select("voucher_no", "reasons")
    gl_lines.join(faulty, "voucher_no").write.parquet(f"{out}/set_aside")

    month = F.trunc("day", "month").alias("month")
    so_far = Window.partitionBy("account_code").orderBy("month")  # a row per month
    trial = (
        sums.join(judged.filter(F.size("reasons") == 0).select("voucher_no", month), "voucher_no")
        .groupBy("month", "account_code")
        .agg(*(F.sum(c).cast(SUM_MONEY).alias(c) for c in ("debits", "credits")), F.sum("lines").alias("lines"))
        .withColumn("balance", F.sum(F.col("debits") - F.col("credits")).over(so_far).cast(SUM_MONEY))
    )
    trial.write.parquet(f"{out}/trial_balance")
    return spark.read.parquet(f"{out}/trial_balance")


def clean_postings(spark: SparkSession, bills: DataFrame, out: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Write each posting once, apart from those without a home-currency value, and reconcile.

    Rows alike in all columns are one posting imported again. Writes two tables under `out`, a new
    folder, both in partitions by month: `outcome=kept`, and `outcome=set_aside` with the `reason`;
    `copies` tells how often a posting was imported. Returns the counts and home total per month.
    """
    foreign = is_foreign("currency", site.home_currency)
    reason = F.when(F.col("total").isNull(), F.lit("no total")).when(
        foreign & (F.coalesce(F.col("fx_rate"), F.lit(0)) == 0), F.lit("foreign without exchange rate")
    )
    rows = bills.drop(PARTITION_COLUMN)
    once = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumns({
        "reason": reason,
        "outcome": F.when(reason.isNull(), F.lit("kept")).otherwise(F.lit("set_aside")),
        PARTITION_COLUMN: F.date_format("bill_ts", "yyyy-MM"),
    })
    # Rebalancing gathers each month into few files and splits the months that are too large for one.
    once.hint("rebalance", PARTITION_COLUMN).write.partitionBy("outcome", PARTITION_COLUMN).parquet(out)

    kept = F.col("outcome") == "kept"
    home = F.col("total") * F.when(foreign, F.col("fx_rate")).otherwise(F.lit(1).cast("decimal(10,4)"))
    return spark.read.parquet(out).groupBy(F.trunc(day_of("bill_ts"), "month").alias("month")).agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(~kept).alias("set_aside"),
        F.count_if(kept).alias("kept"),
        money2(F.coalesce(F.sum(F.when(kept & is_live(), home)), F.lit(0))).alias("home_total"),
    )


def fill_exchange_rates(spark: SparkSession, bills: DataFrame, out: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Give each foreign posting without an exchange rate the last earlier rate of its currency.

    Rates of voided postings count too; of several at one time the highest is taken. Writes all postings
    to `out`, a new folder in partitions by month, with fx_rate filled in, `lacked_rate` and `rate_ts` (when
    the rate was posted). Returns the rows that lacked one, with their home-currency total.

    Postings meet the rates of their own hour only. What was known when an hour began comes from a table
    of one row per currency and hour, so no task holds all postings of a currency.
    """
    has_rate = F.coalesce(F.col("fx_rate") != 0, F.lit(False))
    hour = F.datediff("bill_ts", F.lit("1970-01-01")) * 24 + F.hour("bill_ts")
    rows = bills.drop(PARTITION_COLUMN).withColumns({"lacked_rate": is_foreign("currency", site.home_currency) & ~has_rate, "hour": hour})
    lacking = rows.filter("lacked_rate")
    rates = rows.filter(has_rate & is_foreign("currency", site.home_currency)).groupBy("currency", "hour", "bill_ts").agg(F.max("fx_rate").alias("rate"))
    posted = F.when(F.col("rate").isNotNull(), F.struct("bill_ts", "rate"))

    hours = rates.select("currency", "hour", posted.alias("last")).union(lacking.select("currency", "hour", F.lit(None)).distinct())
    earlier = Window.partitionBy("currency").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # a row per hour
    known = hours.groupBy("currency", "hour").agg(F.max("last").alias("last")).select("currency", "hour", F.max("last").over(earlier).alias("before"))

    # At one time postings come before rates, so that a rate only counts for later ones.
    so_far = Window.partitionBy("currency", "hour").orderBy("bill_ts", F.col("rate").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = lacking.unionByName(rates, allowMissingColumns=True).withColumn("found", F.max(posted).over(so_far)).filter("lacked_rate")
    found = F.coalesce("found", "before")
    filled = met.join(known, ["currency", "hour"], "left").withColumns({"fx_rate": found["rate"], "rate_ts": found["bill_ts"]})
    every = rows.filter(~F.coalesce("lacked_rate", F.lit(False))).withColumn("rate_ts", F.lit(None).cast("timestamp_ntz"))
    columns = [c for c in every.columns if c != "hour"]
    every = every.select(columns).union(filled.select(columns)).withColumn(PARTITION_COLUMN, F.date_format("bill_ts", "yyyy-MM"))
    every.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(out)
    return spark.read.parquet(out).filter("lacked_rate").select(
        "bill_no", "bill_ts", "currency", "total", F.col("fx_rate").alias("rate"), "rate_ts", money2(F.col("total") * F.col("fx_rate")).alias("home_total")
    )
