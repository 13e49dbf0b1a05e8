"""Allowing and blocking web addresses by rules.

A list may hold very many rules, and a regular expression is slow, so no address is tested against
all of them. Each rule is filed under the rarest word that every address it fits must have; the words
of an address fetch the few rules filed under them, and only those are tested.

A rule is text to find in host and path, such as `example.net/en/`. It starts at the host or at any
of its subdomain labels, and whatever follows it is free. `*` stands for any characters, before the
rule's first `/` for those of the host only, and `^` for a place where a word begins or ends. Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Sites to allow or block; the longest rule that fits decides.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words of hosts that sell, advertise or trick rather than inform; they decide where no site rule does.
WORD_RULES = {f"*^{word}^": "block" for word in (
    "ads", "adult", "bet", "bets", "casino", "clickbait", "escort", "jackpot", "loans", "malware",
    "phishing", "pills", "poker", "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx",
)}

_EDGE = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only) and the path; both empty for NULL and where `://` is missing."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, *levels: dict[str, str]) -> DataFrame:
    """Rules as a table: rule, verdict and level, which is 0 for the first of the given lists."""
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"), F.lit(n).alias("level"))
            for n, rules in enumerate(levels) for r, v in rules.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\w+"), F.lit(0)))


def _address_words(urls: DataFrame) -> DataFrame:
    """Each address with each of its words, and once with the empty word, where rules without one are filed."""
    return urls.select("address", F.explode(F.concat(_words(F.col("address")), F.array(F.lit("")))).alias("word"))


def rule_index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """The rules with the `pattern` to test, each under its word with the fewest addresses in `words`.

    A word only counts if it is whole in every address that the rule fits: next to `*`, or at the
    rule's end, it may be part of a longer one. NULL and empty rules fit nothing.
    """
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    path = F.substr("rule", F.length(host) + 1)
    text = F.concat(host, path)

    def pattern(part: Column, any_characters: str) -> Column:
        for sign, meaning in ((r"\E", r"\\E"), ("^", _EDGE), ("*", any_characters)):
            part = F.replace(part, F.lit(sign), F.lit(rf"\E{meaning}\Q"))
        return F.concat(F.lit(r"\Q"), part, F.lit(r"\E"))

    whole = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?<![\w*])\w+(?![\w*]|\z)"), F.lit(0)))
    rules = rules.filter("rule <> '' and verdict is not null").select(
        "rule", "verdict", "level", F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), pattern(host, "[^/]*"), pattern(path, ".*")).alias("pattern"), whole.alias("words"),
    ).distinct()
    filed = rules.select("rule", F.explode("words").alias("word")).distinct()
    met = words.join(filed.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = filed.join(met, "word", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("least"))
    return rules.drop("words").join(rarest, "rule", "left").select(
        F.coalesce("least.word", F.lit("")).alias("word"), "rule", "verdict", "level", "pattern"
    )


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and level to every row.

    Of the rules that fit, the lowest level decides, in it the longest rule, and of equally long ones the
    first in text order (`block` before `allow` when one rule has both). Without any, rule and level are
    NULL and the verdict is `allow`; so for NULL urls. Columns of `pages` with an added name are replaced.

    Equal addresses are judged once, so that repeated pages cost a look-up only.
    """
    host, path = host_and_path(F.col(url))
    added = ["host", "path", "rule", "verdict", "level"]
    rows = pages.select(*(c for c in pages.columns if c not in added), host.alias("host"), path.alias("path"))
    # The key is NULL where no rule can fit; such rows need no partner.
    address = F.when(F.concat("host", "path") != "", F.concat("host", "path"))
    words = _address_words(rows.select(address.alias("address")).filter("address is not null").distinct())
    index = materialize(spark, rule_index(rules, words), "url-rules")  # files have a size, by which Spark picks the join
    order = F.struct("level", -F.length("rule"), "rule", F.when(F.col("verdict") == "block", 0).otherwise(1))
    found = (
        words.join(index, "word").filter(F.expr("address rlike pattern"))
        .groupBy("address").agg(F.min_by(F.struct("rule", "verdict", "level"), order).alias("best"))
        .select(F.col("address").alias("__address"), "best")
    )
    return rows.join(found, address == F.col("__address"), "left").select(
        *(c for c in rows.columns), "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), "best.level"
    )


def url_report(spark: SparkSession, pages: DataFrame, sites: dict[str, str] = SITE_RULES, words: dict[str, str] = WORD_RULES) -> DataFrame:
    """The verdict on every page: page_id, host, path, rule, verdict and word_rule.

    `rule` is the site rule that decided; where none fits, `word_rule` is the word rule that did.
    """
    judged = judge_urls(spark, pages.select("page_id", "url"), rule_table(spark, sites, words))
    return judged.select(
        "page_id", "host", "path", F.when(F.col("level") == 0, F.col("rule")).alias("rule"), "verdict",
        F.when(F.col("level") == 1, F.col("rule")).alias("word_rule"),
    )


def url_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page of `pages`."""
    return url_report(spark, spark.read.parquet(f"{tables_dir}/pages.parquet"))
