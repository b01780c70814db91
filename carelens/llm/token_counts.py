"""Number of tokens of texts under a unigram vocabulary, without the tokens.

An Aho-Corasick automaton lists the pieces that end at each character. Going
through the ends in order, only the best score and the number of pieces behind
it are carried along. Of equally good paths the one whose last piece is longest
stays, which is how unigram tokenizers decide.

No piece crosses from a word into the space after it. So words are counted
apart, and each distinct one once, up to a bound on what is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_WORDS = 500_000
_WORDS = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their log scores; unknown characters count one token for each UTF-8 byte."""

    pieces: Sequence[tuple[str, float]]

    def __post_init__(self) -> None:
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        if any(crossing.search(piece) for piece, _ in self.pieces):
            raise ValueError("a piece crosses from a word into the space after it")

    @staticmethod
    def from_sentencepiece(model: bytes) -> Vocabulary:
        """The ordinary pieces of a sentencepiece model with the scores it gives them."""
        from sentencepiece import SentencePieceProcessor

        p = SentencePieceProcessor(model_proto=model)
        ordinary = (i for i in range(p.vocab_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i)))
        return Vocabulary([(p.id_to_piece(i), p.get_score(i)) for i in ordinary])


class TokenCounter:
    """Counts the tokens of texts; keeps the counts of words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score))
        if len(self._automaton):
            self._automaton.make_automaton()
        self._unknown = min((score for _, score in vocabulary.pieces), default=0.0) - _UNKNOWN_PENALTY
        self._seen: dict[str, int] = {}

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float]]]:
        return self._automaton.iter(text) if len(self._automaton) else ()

    def count_word(self, word: str) -> int:
        """The number of pieces on the best path through ``word``."""
        scores, counts = [0.0], [0]
        best, count, single = None, 0, False

        def close(end: int) -> None:
            """Settle the character before ``end``, which may be an unknown one."""
            nonlocal best, count, single
            if not single and (best is None or scores[-1] + self._unknown > best):
                best = scores[-1] + self._unknown
                count = counts[-1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
            best, count, single = None, 0, False

        for last, (length, score) in self._matches(word):
            while len(scores) <= last:
                close(len(scores))
            start = last + 1 - length
            if best is None or scores[start] + score > best:
                best, count = scores[start] + score, counts[start] + 1
            single |= length == 1
        while len(scores) <= len(word):
            close(len(scores))
        return counts[-1]

    def count(self, text: str | None) -> int:
        """The number of tokens of a text, which is read as if a space came before it."""
        if not text:
            return 0
        seen, total = self._seen, 0
        for word in _WORDS.findall(f" {text}"):
            n = seen.get(word)
            if n is None:
                if len(seen) >= _REMEMBERED_WORDS:
                    seen.clear()
                n = seen[word] = self.count_word(word.replace(" ", SPACE))
            total += n
        return total


def token_count(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """The number of tokens of ``text``; 0 if it is NULL or empty."""
    shared = spark.sparkContext.broadcast(vocabulary)
    counters: list[TokenCounter] = []

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        if not counters:
            counters.append(TokenCounter(shared.value))
        return pd.Series([counters[0].count(t) for t in texts], dtype="int64")

    return run(text)
