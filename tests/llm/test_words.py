"""Tests for word tokenization and hashing on Arrow buffers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafline.llm import words as kernel
from tests.llm import plain

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00 é😀", max_size=40), max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = kernel.split_words(pa.array(texts, pa.string()), kernel.NON_WHITESPACE)
    expected = [plain.split_words(text) for text in texts]
    assert words.strings().to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]

    hashes = kernel.hash_ngrams(words, words.hashes(), ngram_size).to_pylist()
    pairs = {
        pair
        for doc_words, doc_hashes in zip(expected, hashes, strict=True)
        for pair in zip(
            plain.word_ngrams(doc_words, ngram_size), doc_hashes, strict=True
        )
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_long_words_that_differ_anywhere_have_different_hashes():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)] + [
        "a" * 41,
        "a" * 41 + "\0",
    ]
    hashes = kernel.split_words(pa.array(variants), kernel.NON_WHITESPACE).hashes()
    assert len(np.unique(hashes)) == len(variants)


def test_normalization_lowercases_and_drops_punctuation_and_symbols():
    words = kernel.split_normalized_words(pa.array(["«ÉTÉ»—it’s😀 Ünï,かな。x_1"]))
    assert words.strings().to_pylist() == ["été", "it", "s", "ünï", "かな", "x", "1"]


def test_slice_by_bytes_covers_batch_in_order():
    texts = pa.array(["a" * 6, None, "b" * 50, "", "c", "d"])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in kernel.slice_by_bytes(texts, 10)
    ]
    assert chunks == [["a" * 6, None, "b" * 50], ["", "c", "d"]]
    assert list(kernel.slice_by_bytes(texts[:0])) == []


def test_blocks_are_filled_across_batches():
    texts = [f"{i:06d}" for i in range(100)]
    batches = iter(pa.table({"text": texts}).to_batches(7))
    blocks = [
        pa.Table.from_batches(block)["text"]
        for block in kernel.split_into_blocks(batches, 320)
    ]
    assert [text for block in blocks for text in block.to_pylist()] == texts
    assert all(32 <= len(block) <= 36 for block in blocks[:-1])
