"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word; dynamic programming over their ends keeps the best
score and the number of pieces only. Ties are settled as unigram tokenizers do: the longest last piece wins, a known
piece wins over an unknown character, and unknown characters in a row count as one token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import inf, log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from featureloom.llm.text import document_rows, original_id, slices

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN = 1_000_000  # words whose counts a worker remembers, in about 150 MB
LONG = 50  # characters of the longest word remembered; texts without blanks are words of any size


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file by rank, scored as Zipf's law has their log frequency."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), -log(i + 10)) for i in range(model.get_piece_size())]


class PieceCounts(dict):
    """The number of tokens of words, each counted when it is first met."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]) -> None:
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        count = self.count(word)
        if len(word) <= LONG:
            self[word] = count
        return count

    def count(self, word: str) -> int:
        """Tokens on the best path through ``word``."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ends[end].append(piece)
        # For each place: the best score, its number of tokens, and whether an unknown character comes last.
        best = [(0.0, 0, False)]
        for end, found in enumerate(ends, 1):
            top = (-inf, 0, False)
            for length, score in sorted(found, reverse=True):
                before = best[end - length]
                if before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if not found or min(found)[0] > 1:
                before = best[-1]
                if before[0] + self.unknown > top[0]:
                    top = (before[0] + self.unknown, before[1] + (not before[2]), True)
            best.append(top)
        return best[-1][1]

    def of(self, text: str) -> int:
        """Tokens of a text whose blanks are marked and which starts with a mark; each mark starts a word."""
        words = text.split(" ")
        return sum(map(self.__getitem__, [BLANK + word for word in (words[1:] if text[:1] == " " else words)])) if text else 0


@lru_cache(maxsize=1)
def piece_counts(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounts:
    """One automaton for all tasks of a Python worker, with the words that it has met."""
    return PieceCounts(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Returns ``doc_id`` and ``n_tokens``, one row for each input row; a null or empty text has none.

    Repeated rows count alike, and columns other than ``doc_id`` and ``text`` are ignored.

    ``vocabulary`` lists distinct pieces and their scores (log probabilities), with blanks written as "▁".
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))  # as large as the tokenizer's, whatever the input

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_counts(shared.value)
        for batch in slices(batches):
            counts = [known.of(text.replace(BLANK, " ")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return document_rows(docs).mapInArrow(counted, "doc_id long, n_tokens long").select(original_id(), "n_tokens")
