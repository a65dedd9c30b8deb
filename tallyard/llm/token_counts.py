"""Count tokens under a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. The Viterbi recurrence tracks
only the best score and its token count, so it needs no lattice or backward pass. No piece extends
from a word into the following space, so each distinct word is segmented once.
"""

import functools
import math
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.word_cache import WordCache
from tallyard.workers import distribute_library, iter_text_chunks

SPACE_MARKER = "▁"
# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces and their log probabilities, where ``▁`` represents a space.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise
    consecutive unknown characters count as a single token.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    def __post_init__(self):
        if not self.pieces:
            raise ValueError("a vocabulary needs pieces")
        for piece, _ in self.pieces:
            if not piece or " " in piece or SPACE_MARKER in piece.lstrip(SPACE_MARKER):
                raise ValueError(f"the piece {piece!r} is empty or spans words")

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces and their scores from a SentencePiece model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = tuple(
            (model.id_to_piece(piece_id), model.get_score(piece_id))
            for piece_id in normal_ids
        )
        return cls(pieces, byte_fallback=any(map(model.is_byte, ids)))


def with_token_counts(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the best segmentation of ``text``.

    The only normalization is a prepended space. Scores are summed as doubles, and ties go to the
    path with the longer last piece, matching the tokenizers. Null and empty texts have zero tokens.
    Every row is kept regardless of its id, and no shuffle is needed.
    """
    distribute_library(documents.sparkSession)

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counter = _get_cached_counter(vocabulary)
        return pa.array(
            np.concatenate(
                [counter.count_texts(chunk) for chunk in iter_text_chunks(texts)]
            )
        )

    return documents.withColumn("n_tokens", count_tokens("text"))


class ViterbiCounter:
    """Counts tokens within one worker."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score in vocabulary.pieces
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._cache = WordCache(
            lambda words: list(map(self._count_word, words)), pa.int32()
        )

    def count_texts(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        words, first_word_indices = _split_words_with_spaces(texts)
        cumulative_counts = np.cumsum(
            self._cache.values_of(words).to_numpy(), dtype=np.int64
        )
        return np.diff(np.concatenate([[0], cumulative_counts])[first_word_indices])

    def _count_word(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        unknown_end = -1
        for last_index, (length, score) in self._matches(word):
            end = last_index + 1
            path_score = best_scores[end - (length or 1)] + score
            if path_score <= best_scores[end]:
                continue
            best_scores[end] = path_score
            if length:
                token_counts[end] = token_counts[end - length] + 1
            elif self._byte_fallback:
                token_counts[end] = token_counts[last_index] + len(
                    word[last_index].encode()
                )
            else:
                token_counts[end] = token_counts[last_index] + (
                    unknown_end != last_index
                )
                unknown_end = end
        return token_counts[-1]

    def _matches(self, word: str):
        """Return matches ordered by end index, longest first. Unknown characters have length 0."""
        piece_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return piece_matches
        unknown = (0, self._unknown_score)
        unknown_matches = [
            (i, unknown) for i, char in enumerate(word) if char not in self._alphabet
        ]
        return sorted([*piece_matches, *unknown_matches], key=lambda match: match[0])


@functools.lru_cache(maxsize=1)
def _get_cached_counter(vocabulary: UnigramVocabulary) -> ViterbiCounter:
    """Return the worker's shared counter, so its word cache is reused across tasks."""
    return ViterbiCounter(vocabulary)


def _split_words_with_spaces(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words with their leading spaces, and the texts' offsets into that word array."""
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    prefixed = pc.binary_join_element_wise(
        prefixes, pc.replace_substring(texts, SPACE_MARKER, " "), ""
    )
    text_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(prefixed).to_numpy())]
    )
    data_buffer = prefixed.buffers()[2]
    is_space = np.frombuffer(data_buffer, np.uint8, text_offsets[-1]) == ord(" ")
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.searchsorted(word_offsets, text_offsets)
