"""Count tokens for a SentencePiece vocabulary without materializing them.

An Aho-Corasick automaton finds the pieces that end at each character. A Viterbi pass over those matches tracks only
the best score and its piece count, so no backtracking is needed. The result matches a unigram tokenizer exactly.
For byte-pair encoding (BPE) vocabularies, the same dynamic program can select pieces by the merge rules instead.
"""

import os
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from meterbook.llm.arrays import iter_chunks, flatten_bytes, row_sums
from meterbook.llm.frames import text_column, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_CHUNK_BYTES = 8 << 20
_MAX_CACHE_SIZE = 400_000
_MAX_PATH = 4096
_PAIR_BITS = 22
_START = ("", [])

# One dynamic programming (DP) step: takes the cells of all shorter prefixes, the next character and the matches
# ending at it, and returns the cell of the extended prefix. A cell is (piece count, score, last piece).
Step = Callable[[list[tuple], str, list[tuple]], tuple]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pair_hashes(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * 2053 + code_points[1:]) & ((1 << _PAIR_BITS) - 1)


class BoundedCache(dict):
    """A memoization cache that computes values on first access and is cleared when full."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self.function(key))


class TokenCounter:
    """Counts tokens using the vocabulary and scores of a SentencePiece model.

    With byte fallback, an out-of-vocabulary character counts as one token per UTF-8 byte. Otherwise, each run of
    unknown characters counts as one token.
    """

    def __init__(self, model: bytes):
        self.model = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        is_byte = processor.is_byte(ids)
        reserved = map(
            any,
            zip(
                is_byte,
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_unused(ids),
            ),
        )
        entries = zip(processor.id_to_piece(ids), processor.get_score(ids), reserved)
        self.scores = {
            piece: score for piece, score, is_reserved in entries if not is_reserved
        }
        self.byte_fallback = any(is_byte)
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.scores))
        self.is_piece = np.zeros(sys.maxunicode + 1, bool)
        self.is_spanned = np.zeros(1 << _PAIR_BITS, bool)
        self.is_piece[[ord(piece) for piece in self.scores if len(piece) == 1]] = True
        self.is_spanned[_pair_hashes(_code_points("\0".join(self.scores)))] = True
        self.states = {
            piece[:end] for piece in self.scores for end in range(len(piece) + 1)
        }
        self.automaton, self.failures = BoundedCache(self._transition), BoundedCache(
            self._failure
        )
        self.histories, self.fitting = BoundedCache(self._history), BoundedCache(
            self._fits
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token counts for the model's own algorithm and for the best unigram segmentation."""
        words, offsets = self._words(texts)
        order = pc.sort_indices(words.dictionary).to_numpy()
        unique_words = (
            words.dictionary.take(order).to_numpy(zero_copy_only=False).tolist()
        )
        word_indices = np.argsort(order)[words.indices.to_numpy()]
        steps = (
            [self._merge_step, self._viterbi_step]
            if self._merges_pairs()
            else [self._viterbi_step]
        )
        counts = [
            row_sums(word_counts[word_indices], offsets)
            for word_counts in self._solved(unique_words, steps)
        ]
        return counts[0], counts[-1]

    def _merges_pairs(self) -> bool:
        """Return whether the model uses BPE, relying on n-best encoding being supported only by unigram models."""
        try:
            self.model.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return True
        return False

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise texts and split them into words between characters that are not adjacent in any piece.

        The words are dictionary-encoded so that duplicates are segmented only once.
        """
        normalised = [self.model.normalize(text or "") for text in texts.to_pylist()]
        (data, offsets), chars = flatten_bytes(pa.array(normalised)), _code_points(
            "".join(["\0", *normalised])
        )
        is_piece = self.is_piece[chars]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][data & 0xC0 != 0x80] = ~self.is_spanned[
            _pair_hashes(chars)
        ] & (is_piece[:-1] | is_piece[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _transition(self, state_and_char: str) -> tuple[str, list[tuple]]:
        """Return the automaton's next state (a prefix of a piece) and its matches, longest first."""
        state = state_and_char[:-1]
        char = state_and_char[-1]
        if state_and_char not in self.states:
            return self.automaton[self.failures[state][0] + char] if state else _START
        piece = state_and_char
        exact_match = (
            [(len(piece), self.scores[piece], piece)] if piece in self.scores else []
        )
        return piece, exact_match + self.failures[piece][1]

    def _failure(self, state: str) -> tuple[str, list[tuple]]:
        """Follow a state's failure link to its longest proper suffix that is also a state."""
        return (
            self.automaton[self.failures[state[:-1]][0] + state[-1]]
            if len(state) > 1
            else _START
        )

    def _solved(self, words: list[str], steps: list[Step]) -> np.ndarray:
        """Return the token counts of the sorted words for each step function.

        Each word reuses the DP cells of the prefix it shares with the previous word.
        """
        automaton = self.automaton
        counts = []
        cached_prefix = ""
        for word in words:
            while not word.startswith(cached_prefix):
                cached_prefix = cached_prefix[:-1]
            if not (prefix_len := len(cached_prefix)):
                states = [_START]
                dp_tables = [(step, [(0, 0.0, "")]) for step in steps]
            del states[prefix_len + 1 :]
            for char in word[prefix_len:]:
                states.append(automaton[states[-1][0] + char])
            for step, cells in dp_tables:
                del cells[prefix_len + 1 :]
                for idx in range(prefix_len, len(word)):
                    cells.append(step(cells, word[idx], states[idx + 1][1]))
                    if idx >= _MAX_PATH:
                        del cells[: -self.longest]
                counts.append(cells[-1][0])
            cached_prefix = word if len(word) < _MAX_PATH else ""
        return np.array(counts, np.int64).reshape(len(words), len(steps)).T

    def _after_unknown(self, cell: tuple, char: str) -> tuple:
        n_pieces, score, last_piece = cell
        n_added = (
            len(char.encode())
            if self.byte_fallback
            else int(not last_piece or last_piece in self.scores)
        )
        return n_pieces + n_added, score + self.unknown_score, char

    def _viterbi_step(
        self, cells: list[tuple], char: str, matches: list[tuple]
    ) -> tuple:
        """Return the highest-scoring cell, summing in double precision. Ties go to the longest final piece."""
        best = (0, -inf, "")
        for length, score, piece in matches:
            n_pieces, prefix_score, _ = cells[-length]
            if prefix_score + score > best[1]:
                best = (n_pieces + 1, prefix_score + score, piece)
        if (
            char not in self.scores
            and (unknown_cell := self._after_unknown(cells[-1], char))[1] > best[1]
        ):
            return unknown_cell
        return best

    def _merge_step(self, cells: list[tuple], char: str, matches: list[tuple]) -> tuple:
        """Return the next BPE cell.

        BPE produces the unique sequence in which all adjacent pieces are compatible, so at most one match qualifies.
        """
        for length, _, piece in matches:
            n_pieces, _, last_piece = cells[-length]
            if self.fitting[last_piece, piece]:
                return n_pieces + 1, 0.0, piece
        return self._after_unknown(cells[-1], char)

    def _history(self, piece: str) -> list[tuple]:
        """Return (first part, last part, merge score) before each BPE merge within a piece.

        The highest-scoring merge is applied first, and ties go to the leftmost pair.
        """
        parts, history = list(piece), []
        while True:
            scores = [
                self.scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            history.append(
                (parts[0], parts[-1], best_score := max(scores, default=-inf))
            )
            if best_score == -inf:
                return history
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Return whether two adjacent pieces are compatible under BPE.

        The second piece must merge into a single part, and no merge across the boundary may ever take priority.
        """
        prev_piece, piece = pair
        right_history = self.histories[piece]
        if right_history[-1][0] != piece or not prev_piece:
            return right_history[-1][0] == piece
        left_history = self.histories[prev_piece]
        i = 0
        j = 0
        while True:
            (_, left_part, left_score), (right_part, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self.scores.get(left_part + right_part, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def with_token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace the ``n_tokens`` and ``n_merged_tokens`` columns, preserving all rows and other columns.

    ``n_tokens`` is the length of the Viterbi segmentation under the model's pieces and scores, which matches a
    unigram tokenizer exactly. For a BPE model, ``n_merged_tokens`` is the count from its own tokenizer; otherwise the
    two are equal. Null or empty text has 0 tokens, and no special tokens are added. Texts are never truncated,
    duplicate rows are each counted, and empty input gives empty output.

    ``model_path`` is a local path on the driver. It defaults to ``DEFAULT_MODEL`` in the TOKENIZER_DIR directory.
    """
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model_path, or set TOKENIZER_DIR to the folder with {DEFAULT_MODEL}"
        )
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model = path.read_bytes()
    output_cols = ["n_tokens", "n_merged_tokens"]

    @arrow_udf(", ".join(f"{name} long" for name in output_cols))
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model)
        for texts in batches:
            counts = np.zeros((len(output_cols), len(texts)), np.int64)
            for row_slice in iter_chunks(texts, _CHUNK_BYTES):
                counts[1, row_slice], counts[0, row_slice] = counter.count(
                    texts[row_slice]
                )
            yield pa.StructArray.from_arrays(list(counts), output_cols)

    return with_struct_fields(
        docs, count_tokens(make_valid_utf8(text_column())), output_cols
    )
