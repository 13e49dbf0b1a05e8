"""Toxicity scores from a weighted lexicon.

Terms, weights, exceptions and the final scale are learned from labelled documents. Texts are folded
first, so that look-alike letters and digits written for letters don't hide a term, and one
Aho-Corasick pass finds all terms. A match inside an exception phrase doesn't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cyrillic and Greek letters that look like Latin ones, and the Latin letters they look like.
LOOKALIKES = str.maketrans("авеікмнорстухѕјԁһαβεικνορτυχ", "abeikmhopctyxsjdhabeikvoptux")
# Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")

_WORD = re.compile(r"[\w@$]+")
_FULL_WIDTH = re.compile("[！-～]")


def fold_words(text: str | None) -> list[str]:
    """The words of a text in lower case, with look-alikes and substitutes replaced.

    Digits and signs are letters only in words that also have letters; signs at a word's end stay
    punctuation.
    """
    lowered = (text or "").lower()
    if not lowered.isascii():
        lowered = _FULL_WIDTH.sub(lambda m: chr(ord(m[0]) - 0xFEE0), lowered).translate(LOOKALIKES)
    return [w if w.isalpha() else _unmask(w) for w in _WORD.findall(lowered)]


def _unmask(word: str) -> str:
    word = word.rstrip("@$")
    return word.translate(SUBSTITUTES) if any(map(str.isalpha, word)) else word


@dataclass(frozen=True)
class Lexicon:
    """Weighted word beginnings, phrases that excuse them, and the scale of the score.

    A term that ends with a space is a whole word.

    The weights of a text's matches are summed (the largest one for each word), and the sum is
    divided by a power of the text's length; `offset` and `slope` turn its logarithm into a chance.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    length_power: float = 0.0
    offset: float = -3.0
    slope: float = 2.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def matches(self, words: list[str]) -> dict[int, float]:
        """The largest weight of each matched word, by where the word starts in the joined text."""
        if not self.weights:
            return {}
        at: dict[int, float] = {}
        excused = []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            elif weight > at.get(start, 0.0):
                at[start] = weight
        kept, excuses, reach = {}, iter(sorted(excused)), 0
        phrase = next(excuses, None)
        for start in sorted(at):
            while phrase and phrase[0] <= start:
                reach, phrase = max(reach, phrase[1]), next(excuses, None)
            if start >= reach:
                kept[start] = at[start]
        return kept

    def measure(self, text: str | None) -> tuple[float, int]:
        words = fold_words(text)
        return sum(self.matches(words).values()), len(words)

    def scores(self, totals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        x = np.log1p(totals) - self.length_power * np.log(np.maximum(lengths, 1))
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * x, -30, 30)))


@dataclass(frozen=True)
class LexiconTraining:
    """Bounds and thresholds of the training."""

    # Different labelled texts to learn from, of each class; about so many, as hashes of the texts choose them.
    max_per_class: int = 10_000
    # Lengths of word beginnings that may become terms; shorter words may as whole words.
    term_lengths: tuple[int, int] = (4, 12)
    # A term follows so many different words in toxic documents, however many documents there are. Near
    # copies of one toxic document repeat its harmless words too, but mostly after the same word.
    min_toxic_settings: int = 5
    # A term that follows fewer words stands in this share of the toxic documents, and in three, at least.
    min_toxic_share: float = 0.01
    # Logarithm of how much likelier a term is in a toxic document than in another.
    min_weight: float = 3.0
    # The terms that weigh most over all toxic documents are kept, and the exceptions of most clean ones.
    max_terms: int = 5_000
    max_exceptions: int = 5_000
    # Clean documents that a phrase around a term needs to be an exception.
    min_clean_documents: int = 3
    length_powers: tuple[float, ...] = field(default=(0.1, 0.25, 0.5, 1.0))


def _fit_scale(total: np.ndarray, length: np.ndarray, toxic: np.ndarray, powers: tuple[float, ...]) -> tuple[float, float, float]:
    """The length power, offset and slope with the smallest penalised logistic loss (Newton's method)."""
    best = None
    for power in powers:
        x = np.stack([np.ones(len(total)), np.log1p(total) - power * np.log(np.maximum(length, 1))], axis=1)
        b = np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            gradient = x.T @ (toxic - p) - 0.01 * b
            b = b + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient), -2, 2)
        z = np.clip(x @ b, -30, 30)
        loss = np.logaddexp(0, z).sum() - toxic @ z + 0.005 * b @ b
        if best is None or loss < best[0]:
            best = (loss, power, *b)
    return best[1:]


def learn_lexicon(labelled: DataFrame, training: LexiconTraining = LexiconTraining()) -> Lexicon:
    """Learn from `labelled`: text and toxic (0 or 1). Without toxic documents nothing is toxic.

    Equal texts count once; a text with both labels is toxic. Word counts are grouped by Spark; the driver
    receives the chosen terms and two numbers for each sampled document.
    """
    texts = labelled.select("text", text_hash().alias("text_hash"), "toxic")
    return learn_from_marks(texts.select("text", "text_hash"), texts.select("text_hash", "toxic"), training)


def text_hash(text: str = "text"):
    return F.when(F.col(text).isNotNull(), F.xxhash64(text))


def learn_from_marks(texts: DataFrame, marks: DataFrame, training: LexiconTraining = LexiconTraining()) -> Lexicon:
    """As `learn_lexicon`, with the labels (text_hash and toxic) apart from the texts (text and text_hash).

    Hashes alone decide which texts are learned from: those below a threshold for each class. About
    2 * max_per_class are, so their hashes can go to every task and no other text is shuffled.
    """
    marks = marks.filter("text_hash is not null and toxic is not null").groupBy("text_hash").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, training.max_per_class / counts.get(1, 1)).otherwise(training.max_per_class / counts.get(0, 1))
    chosen = marks.filter(F.col("text_hash").cast("double") / 2.0**64 + 0.5 <= share)
    sample = (
        texts.join(F.broadcast(chosen), "text_hash").groupBy("text_hash")
        .agg(F.first("toxic").alias("toxic"), F.first("text").alias("text")).repartition("text_hash").persist()
    )
    try:
        return _learn(sample, training)
    finally:
        sample.unpersist()


def _learn(sample: DataFrame, training: LexiconTraining) -> Lexicon:
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return Lexicon({})

    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _words_in_setting(fold_words(t)))

    toxic = F.sum("toxic").alias("toxic")
    words = (
        sample.select("toxic", F.explode(words_of("text")).alias("found")).groupBy("found").agg(F.count("*").alias("n"), toxic)
        .groupBy(F.substring_index("found", " ", -1).alias("word"))
        .agg(F.sum("n").alias("n"), toxic, F.count_if(F.col("toxic") > 0).alias("settings"))
    )
    shortest, longest = training.term_lengths
    begins = F.transform(
        F.sequence(F.lit(shortest), F.least(F.length("word"), F.lit(longest))), lambda n: F.substring("word", F.lit(1), n)
    )
    whole = F.array(F.concat("word", F.lit(" ")))
    terms = (
        words.select("n", "toxic", "settings", F.explode(F.when(F.length("word") < shortest, whole).otherwise(begins)).alias("term"))
        .groupBy("term").agg(F.sum("n").alias("n"), toxic, F.sum("settings").alias("settings"))
    )
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (sizes.get(0, 0) + 1))
    often = F.col("toxic") >= max(3, training.min_toxic_share * sizes[1])
    chosen = (
        terms.filter(often | (F.col("settings") >= training.min_toxic_settings))
        .withColumn("weight", odds).filter(F.col("weight") >= training.min_weight)
        .sort(F.desc(F.col("weight") * F.col("toxic")), "term").limit(training.max_terms).collect()
    )
    lexicon = Lexicon({r["term"]: r["weight"] for r in chosen})

    @F.pandas_udf("array<string>")
    def phrases(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(_phrases_around(lexicon, fold_words(t))))

    around = sample.select("toxic", F.explode(phrases("text")).alias("phrase")).groupBy("phrase").agg(F.count("*").alias("n"), toxic)
    clean = F.col("n") - F.col("toxic")
    excused = (
        around.filter((clean >= training.min_clean_documents) & (clean > 10 * F.col("toxic")))
        .sort(clean.desc(), "phrase").limit(training.max_exceptions)
    )
    lexicon = Lexicon(lexicon.weights, frozenset(r["phrase"] for r in excused.collect()))

    @F.pandas_udf("total double, length bigint")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lexicon.measure(t) for t in texts], columns=["total", "length"])

    measured = sample.select("toxic", measure("text").alias("found")).select("toxic", "found.*").toPandas()
    arrays = (measured[c].to_numpy(float) for c in ("total", "length", "toxic"))
    return Lexicon(lexicon.weights, lexicon.exceptions, *_fit_scale(*arrays, training.length_powers))


def _words_in_setting(words: list[str]) -> list[str]:
    """Each different word once, behind the word before its last place."""
    return list({word: f"{before} {word}" for before, word in zip(["", *words], words)}.values())


def _phrases_around(lexicon: Lexicon, words: list[str]) -> set[str]:
    """Each matched word with the word before it, and with the word after it."""
    starts = lexicon.matches(words)
    found, at = set(), 0
    for i, word in enumerate(words):
        if at in starts:
            found.update(" ".join(pair) for pair in (words[max(i - 1, 0) : i + 1], words[i : i + 2]) if len(pair) == 2)
        at += len(word) + 1
    return found


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add score (0 to 1) to every document; NULL and empty texts score as texts without a match.

    An input column named score is replaced; all others stay.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            measured = np.array([lexicon.measure(t) for t in texts], dtype=float).reshape(-1, 2)
            yield pd.Series(lexicon.scores(*measured.T))

    return docs.withColumn("score", score("text"))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn from labelled documents and score all: doc_id, held_out, score, predicted.

    A quarter of the documents, by a checksum of the id, is held out of the training for testing.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    train = rows.filter(~F.col("held_out")).select("doc_id", "text", text_hash().alias("text_hash"))
    marks = train.select("doc_id", "text_hash").join(labels.select("doc_id", "toxic"), "doc_id")
    lexicon = learn_from_marks(train.select("text", "text_hash"), marks.select("text_hash", "toxic"))
    return score_toxicity(rows, lexicon).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of `documents`, learned from `labels`."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return toxicity_report(read("documents"), read("labels"))
