"""Counting the tokens of a unigram tokenizer without building them.

The tokenizer splits a text into the pieces with the best total score. Here an Aho-Corasick
automaton lists all vocabulary pieces in a text, and dynamic programming carries only the best score
and its number of pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_SEGMENTS = 400_000


@dataclass(frozen=True)
class UnigramCounter:
    """Counts pieces under a unigram vocabulary.

    A text is taken with a space in front and every space as a visible mark. Of paths with equal
    scores the one whose last piece is longest wins. A character that is no piece costs the lowest
    score less a penalty; it counts one token per UTF-8 byte when `byte_fallback` holds, else a run
    of such characters is one token.
    """

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramCounter:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        fallback = any(model.is_byte(i) for i in range(model.get_piece_size()))
        return cls({model.id_to_piece(i): model.get_score(i) for i in ids}, fallback)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            found.add_word(piece, (len(piece), score))
        found.make_automaton()
        return found

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    @cached_property
    def segments(self) -> re.Pattern | None:
        """Cuts a text where no piece can cross: before a space that follows another character, and
        around line ends. None when some piece does cross, or when unknown runs are counted."""
        crossing = any("\n" in p or SPACE_MARK in p.lstrip(SPACE_MARK) for p in self.scores)
        return None if crossing or not self.byte_fallback else re.compile(rf"{SPACE_MARK}*[^{SPACE_MARK}\n]+|\n|{SPACE_MARK}+")

    def count_segment(self, text: str) -> int:
        n = len(text)
        lowest = self.unknown_score
        best, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(text):
            matches[end].append(match)
        for end in range(n):
            top, to = None, end + 1
            for length, score in sorted(matches[end], reverse=True):  # the earliest start first
                start = to - length
                if top is None or best[start] + score > top:
                    top, count[to] = best[start] + score, count[start] + 1
            if text[end] not in self.scores and (top is None or best[end] + lowest > top):
                top, unknown[to] = best[end] + lowest, True
                count[to] = count[end] + (len(text[end].encode("utf-8", "surrogatepass")) if self.byte_fallback else not unknown[end])
            best[to] = top
        return int(count[n])

    def counter(self):
        """A function from text to token count that remembers the segments it has seen."""

        class Seen(dict):
            def __missing__(seen, segment: str) -> int:
                if len(seen) >= CACHED_SEGMENTS:  # bounds the memory; counts don't change
                    seen.clear()
                seen[segment] = n = self.count_segment(segment)
                return n

        seen = Seen()

        def count(text: str | None) -> int:
            if not text:
                return 0
            marked = SPACE_MARK + text.replace(" ", SPACE_MARK)
            if self.segments is None:
                return self.count_segment(marked)
            return sum(map(seen.__getitem__, self.segments.findall(marked)))

        return count


def count_tokens(spark: SparkSession, docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and n_tokens for every document; NULL and empty texts have none.

    `model_path` names a SentencePiece file whose pieces and scores are the unigram vocabulary. It is
    read once here and sent to the executors; a vocabulary has a fixed size.
    """
    model = UnigramCounter.from_sentencepiece(model_path)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counted = model.counter()
        for texts in batches:
            yield pd.Series([counted(t) for t in texts], dtype="int64")

    return docs.select("doc_id", count("text").alias("n_tokens"))


def token_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole `documents` table under the 32k-piece vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
