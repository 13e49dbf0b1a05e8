"""Guest profiles: the registrations of one person under one id, in spite of misspelt names and missing passports.

Two names are alike when they are equal, in any order of words, once at most one letter is left out of each.
So likeness is an equality of keys, and no two registrations are ever compared: a guide's passport or an
agency's address on very many registrations makes no pairs.

Tables with a row for each guest are joined by merging. Their files are so small that Spark would broadcast
them, many times their size and once for each round of linking, through its driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.expressions import blank_to_empty, day_of, nonblank
from innledger.session import materialize

# Names longer than this are alike only when they are equal, as each letter left out makes a key.
LONGEST_VARIED_NAME = 100

# What tells people apart; '' where it isn't known.
IDENTITY = ("name", "passport", "email", "nationality", "country")


def _spellings(name: Column) -> Column:
    """The name, and the name without each of its letters, with the words in alphabetical order."""
    ordered = lambda text: F.array_join(F.array_sort(F.split(text, " ")), " ")
    places = F.when(F.length(name) <= LONGEST_VARIED_NAME, F.sequence(F.lit(1), F.length(name))).otherwise(F.array())
    without = F.transform(places, lambda i: ordered(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.concat(F.array(ordered(name)), without))


def _keys(evidence: list[Column], spellings: Column) -> Column:
    """One key for each piece of evidence that is known and each spelling."""
    known = F.array_compact(F.array(*evidence))
    return F.flatten(F.transform(known, lambda e: F.transform(spellings, lambda s: F.concat_ws("|", e, s))))


def _tagged(tag: str, column: str) -> Column:
    return F.when(F.col(column) != "", F.concat(F.lit(tag), F.col(column)))


def _linked(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """The smallest id reachable over shared keys, for every id that shares one: columns id and person.

    The smallest id travels from key to key until nothing changes. That takes as many rounds as the longest
    chain of spellings of one person has links. Each round is written, so a lost executor costs no earlier one.
    """
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("key")
    keys = materialize(spark, keys.join(shared.hint("merge"), "key"), "profile_keys")
    people, total = keys.select("id", F.col("id").alias("person")).distinct(), None
    while True:
        lowest = keys.join(people.hint("merge"), "id").groupBy("key").agg(F.min("person").alias("person"))
        people = materialize(spark, keys.join(lowest.hint("merge"), "key").groupBy("id").agg(F.min("person").alias("person")), "profile_people")
        before, total = total, people.agg(F.sum(F.col("person").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return people


def with_profile_id(spark: SparkSession, guests: DataFrame, reservations: DataFrame) -> DataFrame:
    """The registrations with `profile_id`, the guest_id of one registration of the same person.

    Registrations with names alike are one person's when they share a passport number or the booking's email
    address, or when neither has a passport and nationality or country agree. People without a passport then
    join the one person with a passport whose name and nationality or country match; an equal name goes before
    one that is only alike, and where several people match, none is taken. A registration without a name
    joins the one person with its passport; without either it stays on its own.
    """
    text = F.coalesce(nonblank("name"), F.concat_ws(" ", "first_name", "last_name"))
    letters = lambda c: F.regexp_replace(F.upper(blank_to_empty(c)), r"[^\p{L}\p{N}]+", "")
    emails = reservations.select("reservation_id", F.lower(blank_to_empty("email")).alias("_email"))
    rows = guests.join(emails.hint("merge"), "reservation_id", "left").withColumns({
        "_name": F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")),
        "_passport": letters("passport_no"), "_email": blank_to_empty("_email"),
        "_nationality": letters("nationality"), "_country": letters("country"),
    })
    own = ["_" + c for c in IDENTITY]
    # Registrations that say the same are one from here on, however many they are.
    known = rows.filter("_name <> '' or _passport <> ''").groupBy(*[F.col(c).alias(c[1:]) for c in own]).agg(F.min("guest_id").alias("id"))
    known = materialize(spark, known.withColumn("spellings", F.when(F.col("name") != "", _spellings(F.col("name")))), "profile_identities")

    origin = [_tagged("n", "nationality"), _tagged("c", "country")]
    without_passport = [F.when(F.col("passport") == "", e) for e in origin]
    strong = _keys([_tagged("p", "passport"), _tagged("e", "email"), *without_passport], F.col("spellings"))
    people = _linked(spark, known.filter("name <> ''").select("id", F.explode(strong).alias("key")))
    known = known.join(people.hint("merge"), "id", "left").withColumn("person", F.coalesce("person", "id"))
    proven = known.filter("name <> '' and passport <> ''").select("person").distinct().withColumn("proven", F.lit(True))
    known = materialize(spark, known.join(proven.hint("merge"), "person", "left"), "profile_people")

    alike = F.transform(_keys(origin, F.col("spellings")), lambda k: F.struct(F.lit(False).alias("exact"), k.alias("key")))
    equal = F.transform(_keys(origin, F.slice("spellings", 1, 1)), lambda k: F.struct(F.lit(True).alias("exact"), k.alias("key")))
    by_passport = F.array(F.struct(F.lit(True).alias("exact"), _tagged("p", "passport").alias("key")))
    offered = F.when(F.col("passport") != "", F.concat(alike, equal, by_passport)).otherwise(F.concat(alike, equal))
    sought = F.when(F.col("name") == "", by_passport).otherwise(F.concat(alike, equal))
    offers = known.filter("proven").select("person", F.inline(offered)).groupBy("exact", "key").agg(
        F.min("person").alias("low"), F.max("person").alias("high")
    )
    low, high = (lambda exact: F.min(F.when(F.col("exact") == exact, F.col("low")))), (lambda exact: F.max(F.when(F.col("exact") == exact, F.col("high"))))
    found = known.filter("proven is null").select("person", F.inline(sought)).join(offers.hint("merge"), ["exact", "key"]).groupBy("person").agg(
        F.when(low(True).isNotNull(), F.when(low(True) == high(True), low(True))).when(low(False) == high(False), low(False)).alias("joined")
    )
    profiles = known.join(found.hint("merge"), "person", "left").select(
        *[F.col(c).alias("_" + c) for c in IDENTITY], F.coalesce("joined", "person").alias("profile_id")
    )
    return rows.join(profiles.hint("merge"), own, "left").select(*guests.columns, F.col("_email").alias("email"), F.coalesce("profile_id", "guest_id").alias("profile_id"))


def guest_profiles(spark: SparkSession, guests: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per person: the most frequent spelling of the name, the latest passport number, the most frequent
    email address, nationality and country, and the number of registrations, nights and open balance of all stays."""
    usual = lambda c: F.mode(nonblank(c), True).alias(c)
    nights = F.greatest(F.coalesce(F.datediff(day_of("departure_ts"), day_of("arrival_ts")), F.lit(0)), F.lit(0))
    passport = nonblank("passport_no")
    return with_profile_id(spark, guests, reservations).groupBy("profile_id").agg(
        usual("name"),
        F.max(F.when(passport.isNotNull(), F.struct("arrival_ts", "guest_id", "passport_no")))["passport_no"].alias("passport_no"),
        usual("email"), usual("nationality"), usual("country"),
        F.count("*").alias("registrations"),
        F.sum(nights).alias("nights"),
        F.min(day_of("arrival_ts")).alias("first_arrival"),
        F.max(day_of("departure_ts")).alias("last_departure"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(38,2)").alias("balance"),
    )
