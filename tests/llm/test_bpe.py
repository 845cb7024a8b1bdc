"""Tests for chunked BPE encoding and for decoding to raw bytes."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheafline.llm.bpe import Tokenizer, decode_tokens, encode_texts
from tests.llm import plain
from tests.llm.corpus import make_df


@pytest.fixture(scope="module")
def in_tiny_pieces():
    return Tokenizer(piece_chars=2)


@given(st.text("as'lt1 .,\n\t\x1c\x85 é漢の。😀", max_size=60))
@settings(deadline=None, database=None, max_examples=1000)
def test_chunking_preserves_token_ids(in_tiny_pieces, text):
    assert in_tiny_pieces.encode(text).tolist() == plain.token_ids(text)


@pytest.mark.parametrize(
    "text", ["word " * 5000, "漢字です。" * 5000, "aGVsbG8x" * 5000], ids=len
)
def test_chunks_long_texts_with_or_without_spaces(text):
    assert max(map(len, Tokenizer(piece_chars=100).pieces(text))) < 110


@pytest.mark.parametrize("ending", ["", "b", "\nb", " \x1c"])
def test_preserves_token_ids_for_long_whitespace_runs(in_tiny_pieces, ending):
    text = "a" + " \n\n  " * 2000 + ending
    assert in_tiny_pieces.encode(text).tolist() == plain.token_ids(text)


def test_round_trips_millions_of_spaces():
    tokenizer = Tokenizer()
    text = "a" + " " * 2_000_000 + "b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_for_partial_characters(spark):
    tokenizer = Tokenizer()
    token_ids = F.col("token_ids")
    token_columns = [
        token_ids,
        F.slice(token_ids, 1, 1),
        F.slice(token_ids, 1, 0),
        F.lit([60_000]),
        F.lit([1, None]),
    ]
    encoded_df = encode_texts(make_df(spark, [(1, "😀")]), tokenizer)
    decoded_row = encoded_df.select(
        *(decode_tokens(column, tokenizer) for column in token_columns)
    ).first()
    assert list(decoded_row) == ["😀".encode(), "😀".encode()[:3], b"", None, None]
