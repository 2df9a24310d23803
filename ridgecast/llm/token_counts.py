"""Count the tokens of a unigram tokenizer without materialising them."""

import math
import re
from collections import deque
from collections.abc import Callable, Mapping
from functools import cached_property

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from ridgecast.llm.frames import with_text_columns
from ridgecast.sources.folders import read_file

SPACE_MARK = "▁"
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_WORDS = 1 << 19
# In scripts without spaces, a "word" is a whole paragraph and is unlikely to recur, so it is not worth caching.
MAX_CACHED_WORD_LENGTH = 40
_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


class _TokenCountCache(dict):
    """Lazily populated cache of token counts per word, bounded in both entry count and word length."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


class UnigramCounter:
    """Count the tokens in the highest-scoring segmentation of a text, following the unigram tokenizer's rules.

    * Ties are broken by the longest last piece, then the longest piece before it, and so on.
    * A character that is not itself a piece may be treated as unknown, with a penalty. With ``byte_fallback``
      it counts as one token per UTF-8 byte; otherwise a run of unknown characters counts as one token.

    Scores are summed in double precision. Spaces are replaced with ``▁`` and one is prepended, unless
    ``model``, a serialised SentencePiece model, provides its own normalisation.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        model: bytes | None = None,
    ):
        self.scores = dict(scores)
        self._byte_fallback = byte_fallback
        self._model = model
        self._unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self._longest_piece = max(map(len, self.scores))
        self._word_counts = _TokenCountCache(self._viterbi)
        # If no piece crosses a word boundary, each word can be segmented independently.
        self._splits_words = SPACE_MARK in self.scores and all(
            map(_WORD_PATTERN.fullmatch, self.scores)
        )

    def __reduce__(self):
        return type(self), (self.scores, self._byte_fallback, self._model)

    @classmethod
    def from_sentencepiece(cls, spark: SparkSession, path: str) -> "UnigramCounter":
        """Load the pieces, scores and normalisation from a SentencePiece model file.

        A BPE model is also read as a unigram vocabulary. Its own encoder merges by rank, so the counts
        may differ.
        """
        model = read_file(spark, path)
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(processor.is_byte, piece_ids)), model)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _normalise(self):
        if self._model:
            return SentencePieceProcessor(model_proto=self._model).normalize
        return lambda text: text and SPACE_MARK + text.replace(" ", SPACE_MARK)

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best segmentation, tracking the best score and count at each position.

        Matches are ordered by end position, longest first. No backtracking is needed, so only the last
        ``_longest_piece`` positions are kept.
        """
        best_scores = deque([0.0], self._longest_piece)
        counts = deque([0], self._longest_piece)
        matches = self._automaton.iter(text)
        match = next(matches, None)
        prev_is_unknown = False
        for position, character in enumerate(text):
            best_score, count, length = -math.inf, 0, 0
            while match and match[0] == position:
                length, score = match[1]
                if best_scores[-length] + score > best_score:
                    best_score = best_scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                length != 1 and best_scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                best_score = best_scores[-1] + self._unknown_score
                count = counts[-1] + (
                    len(character.encode())
                    if self._byte_fallback
                    else not prev_is_unknown
                )
            prev_is_unknown = is_unknown
            best_scores.append(best_score)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        normalised = self._normalise(text)
        if not self._splits_words:
            return self._viterbi(normalised)
        return sum(
            map(self._word_counts.__getitem__, _WORD_PATTERN.findall(normalised))
        )


def count_tokens(documents: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add an ``n_tokens`` column, which is 0 for null or empty text. BOS and EOS tokens are not counted."""
    return with_text_columns(
        documents, lambda texts: [list(map(counter.count, texts))], "n_tokens long"
    )
