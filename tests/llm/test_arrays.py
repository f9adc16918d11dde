import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.arrays import iter_chunks, hash_ngrams, hash_words
from tests.llm.corpus import spaced_words

TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from([*"aAbÉé \n\0", "x" * 31])).map("".join),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    hashes, offsets = hash_ngrams(
        *hash_words(pa.array(["cut off", *texts], pa.string())[1:]), ngram_size
    )
    ngrams = [
        list(zip(*[spaced_words(text)[shift:] for shift in range(ngram_size)]))
        for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams))
    flat_ngrams = sum(ngrams, [])
    assert (
        len(set(zip(flat_ngrams, hashes))) == len(set(flat_ngrams)) == len(set(hashes))
    )


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 5, None, "b" * 30, "c", ""])
    assert [texts[chunk].to_pylist() for chunk in iter_chunks(texts, 10)] == [
        ["a" * 5, None, "b" * 30],
        ["c", ""],
    ]
    assert list(iter_chunks(texts[:0])) == []
