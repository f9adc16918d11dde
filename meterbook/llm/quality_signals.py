"""Text statistics used by the quality rules. Words and lines are compared byte for byte, so all counts are exact."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from meterbook.llm.arrays import (
    Words,
    iter_chunks,
    split_by_byte_class,
    flatten_bytes,
    factorize_pairs,
    extract_byte_ranges,
    row_sums,
    offsets_to_row_ids,
    split_on_whitespace,
    struct_array,
)
from meterbook.llm.frames import text_column, with_struct_fields

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_letters": "of those, the ASCII letters and all beyond ASCII",
    "n_symbols": "of those, the SYMBOLS",
    "n_plain_words": "words of letters, with no more around them than the punctuation of a sentence",
    "n_upper_words": "words whose letters are all capitals",
    "n_stop_words": "words that are STOP_WORDS, whatever their case and punctuation",
    "n_sentences": "words that end a sentence",
    "top_word_uses": "how often the most frequent word occurs",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "of those, the ones that equal an earlier line",
}
SYMBOLS = b"#*$%&|<>"
# Common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """the be to of and that have with a in is it for on as was by this are
    der die das und ist von mit den zu ein eine im nicht auf für dem sich auch als
    le la les de des et un une en du que qui est dans pour pas au sur
    el los las y del por con para se es no una al lo como""".split()

_PLAIN_WORD = r"""^[("'¿¡«“„‘]*[\pL\pM]+([-'’][\pL\pM]+)*[)"'»”’]*([.,;:!?…。]|\.\.\.)?[)"'»”’]*$"""
_SENTENCE_END = r"""[.!?…。][)"'»”’]*$"""
_PUNCTUATION = """.,;:!?()"'"""
_BYTE_TESTS = {
    "word_chars": bytes(
        not (bytes([byte]).isspace() or 0x80 <= byte < 0xC0) for byte in range(256)
    ),
    "n_letters": bytes(bytes([byte]).isalpha() or byte >= 0xC0 for byte in range(256)),
    "n_symbols": bytes(byte in SYMBOLS for byte in range(256)),
}


def compute_text_signals(texts: pa.Array) -> pa.StructArray:
    """Compute the ``SIGNALS`` for each text. All counts are zero for a null text."""
    words = split_on_whitespace(texts)
    byte_offsets = flatten_bytes(texts)[1]
    encoded = extract_byte_ranges(
        words.data, words.starts, words.ends
    ).dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    data = words.data.tobytes()
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    word_masks = {
        "n_plain_words": pc.match_substring_regex(vocabulary, _PLAIN_WORD),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_stop_words": pc.is_in(normalized, pa.array(STOP_WORDS, normalized.type)),
        "n_sentences": pc.match_substring_regex(vocabulary, _SENTENCE_END),
    }
    counts = (
        {"n_words": np.diff(words.offsets)}
        | _compute_repetition_signals(codes, words.offsets)
        | _compute_line_signals(words, byte_offsets)
    )
    for name, lookup_table in _BYTE_TESTS.items():
        counts[name] = row_sums(
            np.frombuffer(data.translate(lookup_table), bool), byte_offsets
        )
    for name, mask in word_masks.items():
        counts[name] = row_sums(
            mask.to_numpy(zero_copy_only=False)[codes], words.offsets
        )
    return struct_array(**{name: counts[name] for name in SIGNALS})


def _compute_repetition_signals(
    codes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute word and trigram repetition. Word IDs are unique per text, so a trigram spanning texts never matches."""
    row_ids = offsets_to_row_ids(offsets)
    word_ids = factorize_pairs(row_ids, codes)
    top_word_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(top_word_counts, row_ids, np.bincount(word_ids)[word_ids])
    trigram_ids = factorize_pairs(
        factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for shift in range(3):
        is_covered[repeat_starts + shift] = True
    return {
        "top_word_uses": top_word_counts,
        "n_repeat_words": row_sums(is_covered, offsets),
    }


def _compute_line_signals(
    words: Words, byte_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    lines = split_by_byte_class(words.data, words.data != ord("\n"), byte_offsets)
    n_texts = len(byte_offsets) - 1
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_ids = offsets_to_row_ids(lines.offsets)[has_word]
    encoded = extract_byte_ranges(
        lines.data, lines.starts[has_word], lines.ends[has_word]
    ).dictionary_encode()
    _, first_indices = np.unique(
        factorize_pairs(row_ids, encoded.indices.to_numpy()), return_index=True
    )
    n_lines = np.bincount(row_ids, minlength=n_texts)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(row_ids[first_indices], minlength=n_texts),
    }


def with_signals(docs: DataFrame) -> DataFrame:
    """Add or replace the ``SIGNALS`` columns, computed on each full text. Keeps all rows and does not shuffle."""

    @arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_text_signals(texts[chunk]) for chunk in iter_chunks(texts)]
        )

    return with_struct_fields(
        docs, signals_udf(make_valid_utf8(text_column())), SIGNALS
    )
