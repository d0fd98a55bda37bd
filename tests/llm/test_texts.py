import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shiftbill.llm.arrays import ngram_hashes, slice_by_budget
from shiftbill.llm.texts import flatten_bytes, split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab \n\t\x00é ", max_size=40), max_size=6)


@given(TEXTS)
def test_splits_words_per_text_and_hashes_match_iff_words_are_equal(texts):
    words = split_words(*flatten_bytes(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [word for text in texts for word in words_of(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@given(st.text("ab", max_size=30), st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_are_equal(letters, length):
    hashes = ngram_hashes(
        split_words(*flatten_bytes(pa.array([" ".join(letters)]))).hashes(), length
    ).tolist()
    ngrams = [letters[i : i + length] for i in range(len(letters) - length + 1)]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_all_items_and_only_last_item_can_exceed_budget(sizes, budget):
    batches = [
        sizes[batch_slice]
        for batch_slice in slice_by_budget(np.array(sizes, np.int64), budget)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch[:-1]) < budget for batch in batches)
