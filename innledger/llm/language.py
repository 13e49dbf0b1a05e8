"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text; the strongest response of each
filter feeds a softmax over the languages. The network is trained with numpy on a sample of labelled
texts and applied to all windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_BYTES = 256
UNDETERMINED = "und"


def to_windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts (lower-cased UTF-8, padded with zeros) and each one's text number."""
    data = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    counts = np.array([-(-len(d) // WINDOW_BYTES) for d in data], dtype=np.int64)
    padded = b"".join(d.ljust(int(n) * WINDOW_BYTES, b"\0") for d, n in zip(data, counts))
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(data)), counts)


@dataclass
class ByteNetwork:
    """filters: for each width an array (width, 256, n) of weights per byte; top: the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    top: np.ndarray
    bias: np.ndarray

    @classmethod
    def blank(cls, languages: list[str], widths: tuple[int, ...], n: int, rng: np.random.Generator) -> ByteNetwork:
        filters = [rng.normal(0, 0.3 / np.sqrt(w), (w, 256, n)).astype(np.float32) for w in widths]
        top = rng.normal(0, 0.1, (n * len(widths), len(languages))).astype(np.float32)
        return cls(languages, filters, top, np.zeros(len(languages), np.float32))

    def pool(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window, and with `places` where it was."""
        strongest, where = [], []
        for f in self.filters:
            length = WINDOW_BYTES - len(f) + 1
            response = f[0][windows[:, :length]]
            for k in range(1, len(f)):
                response += f[k][windows[:, k : k + length]]
            if places:
                at = response.argmax(axis=1)
                where.append(at)
                strongest.append(np.take_along_axis(response, at[:, None, :], axis=1)[:, 0])
            else:
                strongest.append(response.max(axis=1))
        return np.maximum(np.concatenate(strongest, axis=1), 0), where

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for start in range(0, len(windows), 64):  # keeps the responses in the processor's cache
            z = self.pool(windows[start : start + 64])[0] @ self.top + self.bias
            z -= z.max(axis=1, keepdims=True)
            out.append(z - np.log(np.exp(z).sum(axis=1, keepdims=True)))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its chance, from the mean over the text's windows."""
        windows, owner = to_windows(texts)
        logs = np.zeros((len(texts), len(self.languages)))
        np.add.at(logs, owner, self.log_chances(windows))
        logs /= np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
        chances = np.exp(logs - logs.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        return [self.languages[i] for i in chances.argmax(axis=1)], chances.max(axis=1)


def train(
    texts: list[str], labels: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 12, epochs: int = 6,
    batch: int = 64, rate: float = 0.01, seed: int = 0,
) -> ByteNetwork:
    """Fit a network by gradient descent (Adam); the gradient of a maximum goes to where it was."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    net = ByteNetwork.blank(languages, widths, filters, rng)
    windows, owner = to_windows(texts)
    number = {name: i for i, name in enumerate(languages)}
    target = np.array([number[x] for x in labels])[owner]
    weights = [*net.filters, net.top, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    columns = np.arange(filters)
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            x = windows[chosen]
            hidden, where = net.pool(x, places=True)
            z = hidden @ net.top + net.bias
            chance = np.exp(z - z.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(x)), target[chosen]] -= 1
            error = chance / len(x)
            back = (error @ net.top.T) * (hidden > 0)
            gradients = []
            for i, (f, at) in enumerate(zip(net.filters, where)):
                g = np.zeros_like(f)
                own = back[:, i * filters : (i + 1) * filters]
                for k in range(len(f)):
                    np.add.at(g[k], (np.take_along_axis(x, at + k, axis=1), columns), own)
                gradients.append(g)
            steps += 1
            for w, g, (m, v) in zip(weights, [*gradients, hidden.T @ error, error.sum(axis=0)], moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-7)
    return net


def sample_windows(docs: DataFrame, per_language: int, windows: int = 3) -> list[tuple[str, str]]:
    """Up to about `per_language` different labelled texts of each language, chosen by a hash of the text,
    with `windows` stretches from anywhere in each: what the training may hold on the driver."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("key"))
    counts = labelled.select("lang", "key").distinct().groupBy("lang").count()
    chance = F.pmod("key", F.lit(1_000_003)) / 1_000_003
    last = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1
    starts = [(F.pmod(F.xxhash64("text", F.lit(k)), last) + 1).cast("int") for k in range(windows)]
    rows = labelled.join(F.broadcast(counts), "lang").filter(chance * F.col("count") < per_language)  # a row per language
    cut = F.posexplode(F.array(*(F.substring("text", s, F.lit(WINDOW_BYTES)) for s in starts)))
    stretches = rows.select("lang", "key", cut.alias("place", "text")).distinct()  # copies of a text count once
    return [tuple(r) for r in stretches.select("lang", "text").sort("lang", "text").collect()]


def identify_languages(docs: DataFrame, net: ByteNetwork, text: Column | None = None) -> DataFrame:
    """Add lang_pred and score to the documents; `und` with score 0 for texts without a letter."""
    text = F.col("text") if text is None else text

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, parts = texts.tolist(), []
            for start in range(0, len(rows), 256):
                names, scores = net.predict(rows[start : start + 256])
                parts.append(pd.DataFrame({"lang_pred": names, "score": scores}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    worded = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("__found", predict(text)).withColumns({
        "lang_pred": F.when(worded, F.col("__found.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(worded, F.col("__found.score")).otherwise(0.0),
    }).drop("__found")


def language_report(docs: DataFrame, per_language: int = 1500) -> DataFrame:
    """Train on two thirds of the documents and predict all: doc_id, held_out, lang_pred, score.

    A third of the documents, by a checksum of the id, is held out of the training for testing.
    Without any labelled text every prediction is `und`.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    rows = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    sample = sample_windows(rows.filter(~F.col("held_out")), per_language)
    if not sample:
        return rows.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train([text for _, text in sample], [lang for lang, _ in sample])
    return identify_languages(rows, net).select("doc_id", "held_out", "lang_pred", "score")


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of `documents`."""
    return language_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
