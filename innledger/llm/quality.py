"""Line-first text cleaning: judge every line, drop the lines that fail, then reject documents that
lose too much of their text.

Everything is built from Spark's own functions, so the whole pass is one projection over the
documents: no shuffle, no Python, and no state beyond one document at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"

# Phrases of page furniture rather than prose: notices, consent banners and calls to act.
BOILERPLATE = (
    "all rights reserved", "copyright ©", "copyright (c)", "licensed under", "spdx-license-identifier",
    "terms of use", "terms of service", "privacy policy", "cookie policy", "we use cookies",
    "accept cookies", "enable javascript", "subscribe to our newsletter", "sign up for our newsletter",
    "click here to", "skip to content", "skip to main content", "back to top", "share on facebook",
    "share on twitter", "powered by",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the final verdict."""

    # Marks that end a sentence, closing quotes aside; prose has one in so many words at least. Latin, Greek
    # and Cyrillic; Chinese and Japanese; Arabic and Urdu; Indian; Burmese; Ethiopic; Khmer; Tibetan; Armenian.
    sentence_ends: str = ".!?:;…" "。！？．｡" "؟۔؛" "।॥" "။" "።፧፨" "។៕" "།༎" "։՞՜"
    max_sentence_words: int = 100
    # Lines of fewer words may stand without any sentence end (headings).
    heading_words: int = 8
    # Share of the words that carry symbols or doubled exclamation marks, from which a line is noise.
    noisy_word_share: float = 0.3
    # Menu separators between entries, and the words per separator up to which the line is a menu.
    menu_separators: str = "|•·»›>"
    menu_words_per_separator: float = 3.0
    boilerplate: tuple[str, ...] = BOILERPLATE
    # A document is rejected when more than this share of its words stood in removed lines.
    max_lost_share: float = 0.3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it in `body`, also inside nested lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The runs of non-space characters of a text, as an array; empty for NULL and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, rf"[{SPACE}]+"))


def repeated_window_words(words: Column, size: int = 8) -> Column:
    """Words that lie in a window of `size` words which the same text holds more than once.

    Windows are compared by a 64-bit hash. Only texts that repeat a window pay for finding out
    which words the repeats cover: their windows are sorted by hash, so equal ones are neighbours.
    """

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(p: Column) -> Column:
            last = F.size(p) - 1
            return F.filter(
                F.transform(
                    p,
                    lambda x, k: F.when(
                        ((k > 0) & (F.get(p, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))
                        | ((k < last) & (F.get(p, F.least(k + 1, last))["h"] == x["h"])),
                        x["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            )

        def union_length(at: Column) -> Column:
            last = F.size(at) - 1
            gaps = F.transform(
                at, lambda i, k: F.when(k == last, F.lit(size)).otherwise(F.least(F.lit(size), F.get(at, k + 1) - i))
            )
            return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

        return _let(_let(pairs, repeats), lambda at: _let(F.sort_array(at), union_length))

    def count(w: Column) -> Column:
        # Each word is hashed once; a window's hash is that of its word hashes.
        of_words = F.transform(w, lambda x: F.xxhash64(x))
        hashes = _let(
            of_words,
            lambda a: F.transform(
                F.slice(a, 1, F.size(a) - (size - 1)),
                lambda x, i: F.xxhash64(x, *(F.get(a, i + k) for k in range(1, size))),
            ),
        )
        return F.when(F.size(w) <= size, F.lit(0)).otherwise(
            _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
        )

    return _let(words, count).cast("bigint")


def _has_boilerplate(text: Column, rules: LineRules) -> Column:
    def any_phrase(lowered: Column) -> Column:
        return reduce(or_, (F.contains(lowered, F.lit(p)) for p in rules.boilerplate), F.lit(False))

    return _let(F.lower(text), any_phrase)


def line_fails(line: Column, n_words: Column, rules: LineRules) -> Column:
    """Whether a line breaks one of the three kinds of rule; lines without a word never fail."""
    closing = r"[\"'”’»)\]]*"
    ended = line.rlike(rf"[{rules.sentence_ends}]{closing}[{SPACE}]*\z")
    ends = F.regexp_count(line, F.lit(rf"[{rules.sentence_ends}](?={closing}[{SPACE}])"))
    noisy = F.regexp_count(line, F.lit(r"[#*$%&<>]+|!!+"))
    separators = F.regexp_count(line, F.lit(rf"[{rules.menu_separators}](?=[{SPACE}])"))
    menu = _let(separators, lambda k: (k >= 2) & (n_words <= (rules.menu_words_per_separator + 1) * (k + 1)))
    punctuation = (n_words >= rules.heading_words) & ~ended & (ends * rules.max_sentence_words < n_words)
    return (n_words > 0) & (
        (noisy > rules.noisy_word_share * n_words) | menu | punctuation | _has_boilerplate(line, rules)
    )


def _may_fail(text: Column, rules: LineRules) -> Column:
    """Whether any line could fail: the text holds a mark, a separator, a boilerplate phrase or a
    line whose last character ends no sentence. The lines of other texts need no look each.

    Rare characters are looked for one by one, and line ends before what stands at them: a pattern
    that tests every character against a class beyond Latin-1 takes ten times as long.
    """
    rare = [c for c in (*rules.menu_separators, "!!") if c > "\xff" or len(c) > 1]
    common = re.escape("#*$%&<>" + "".join(c for c in rules.menu_separators if c <= "\xff"))
    unended = rf"(?=\n|\z)(?<![{rules.sentence_ends}\n])"
    found = [text.rlike(f"[{common}]"), *(F.contains(text, F.lit(c)) for c in rare), text.rlike(unended)]
    return reduce(or_, found) | _has_boilerplate(text, rules)


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules(), prefix: str = "quality_") -> DataFrame:
    """Add what the line rules leave of each text, and the counts behind the verdict.

    Adds `<prefix>text` (the lines that pass, in order; NULL for a NULL text), `<prefix>n_lines_lost`,
    `<prefix>n_lost` (words in removed lines) and `<prefix>kept`. Texts without a word are not kept.
    Every row of the input gives one row; a column of the input with an added name is replaced.
    """

    def judge(line: Column) -> Column:
        count = F.regexp_count(line, F.lit(rf"[^{SPACE}]+"))
        return _let(count, lambda n: F.struct(line.alias("line"), n.alias("n"), line_fails(line, n, rules).alias("fails")))

    def verdict(lines: Column) -> Column:
        total = F.aggregate(lines, F.lit(0), lambda a, x: a + x["n"])
        lost = F.aggregate(lines, F.lit(0), lambda a, x: a + F.when(x["fails"], x["n"]).otherwise(0))
        good = F.transform(F.filter(lines, lambda x: ~x["fails"]), lambda x: x["line"])
        return F.struct(
            F.array_join(good, "\n").alias("text"),
            (F.size(lines) - F.size(good)).alias("n_lines_lost"),
            lost.cast("bigint").alias("n_lost"),
            ((total > 0) & (lost <= rules.max_lost_share * total)).alias("kept"),
        )

    whole = F.coalesce(F.col(text), F.lit(""))
    untouched = F.struct(
        whole.alias("text"), F.lit(0).alias("n_lines_lost"), F.lit(0).cast("bigint").alias("n_lost"),
        whole.rlike(rf"[^{SPACE}]").alias("kept"),
    )
    judged = F.when(_may_fail(whole, rules), _let(F.transform(F.split(whole, "\n"), judge), verdict)).otherwise(untouched)
    found = docs.withColumn("__verdict", judged)
    return found.withColumns({
        f"{prefix}text": F.when(F.col(text).isNotNull(), F.col("__verdict.text")),
        **{f"{prefix}{c}": F.col(f"__verdict.{c}") for c in ("n_lines_lost", "n_lost", "kept")},
    }).drop("__verdict")


def with_quality(docs: DataFrame, rules: LineRules = LineRules(), min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """The documents with their counts and the verdict, one row per input row.

    Adds to the columns of `clean_lines`: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short, or too much of the text lies in repeated eight-word
    windows) and kept. NULL and empty texts have no words and fail; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(rf"[^{SPACE}]"))
    counts = _let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        clean_lines(docs, rules=rules)
        .withColumn("__counts", counts)
        .withColumns({
            **{c: F.col(f"__counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")},
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        })
        .drop("__counts")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("quality_kept"))
    )


def quality_report(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Counts and verdict of `with_quality` for every document, without the texts."""
    return with_quality(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("quality_n_lost").alias("n_lost_words"), F.col("quality_n_lines_lost").alias("n_lost_lines"),
    )


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report over the whole `documents` table."""
    return quality_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
