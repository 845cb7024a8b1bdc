"""Byte-level BPE encoding and decoding with tiktoken, from a local rank file."""

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.llm.frames import make_text_udf, valid_utf8_text, expand_struct
from sheafline.llm.words import to_list_array, sizes_to_offsets

# Pre-tokenization pattern; each match is encoded separately. The split points below are only safe
# for this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# No match or lookahead crosses from non-whitespace into whitespace, or from a letter into a digit
# or punctuation. The second kind of split point handles scripts written without spaces.
_SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \t\r\n])|[A-Za-zぁ-ゖ一-龥](?=[0-9,.、。，])")

# Unicode whitespace. A long run could overflow the stack of tiktoken's regex engine, so the
# equivalent match is found here and passed to tiktoken as a single pre-token.
_WHITESPACE_CLASS = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_CLASS})({_WHITESPACE_CLASS}{{4096,}}(?={_WHITESPACE_CLASS}|\Z))"
)
_MATCH_ALL_PATTERN = r"(?s).+"


class Tokenizer:
    """BPE tokenizer backed by a ``.tiktoken`` rank file, by default the one in ``$TOKENIZER_DIR``.

    The file is read on the driver, and the ranks are shipped to executors with their tasks. Special
    tokens are not recognized and are encoded as ordinary text. Text is passed to tiktoken in chunks
    of about ``piece_chars`` characters, which does not affect the token ids.
    """

    def __init__(self, rank_file: str | None = None, piece_chars: int = 16_384):
        rank_file = rank_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE
        )
        with open(rank_file, "rb") as file:
            entries = (line.split() for line in file if line.strip())
            self._ranks = {
                base64.b64decode(token): int(rank) for token, rank in entries
            }
        self._piece_chars = piece_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def _encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def pieces(self, text: str) -> Iterator[str]:
        """Split the text into chunks that always end on a pre-token boundary."""
        start = 0
        while boundary := _SAFE_SPLIT_PATTERN.search(
            text, start + self._piece_chars - 1
        ):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        """Encode a text into token ids."""
        ids = []
        for chunk in self.pieces(text):
            parts = (
                _LONG_WHITESPACE_PATTERN.split(chunk)
                if len(chunk) > 2 * self._piece_chars
                else [chunk]
            )
            for i, part in enumerate(parts):
                encoding = self._encoding(
                    _MATCH_ALL_PATTERN if i % 2 else SPLIT_PATTERN
                )
                ids.append(encoding.encode_to_numpy(part, disallowed_special=()))
        return np.concatenate(ids).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids into raw bytes, or return None if any id is out of vocabulary."""
        try:
            return self._encoding().decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns for each full text, without a shuffle.

    With ``decode_again``, also add a binary ``decoded`` column for round-trip validation. Null or
    empty text yields no tokens. Rows are encoded independently, so null ids and duplicate rows are
    preserved. Existing columns with the same names as the new ones are overwritten.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = [tokenizer.encode(text) for text in texts.to_pylist()]
        token_counts = np.array([len(row) for row in ids], np.int64)
        fields = {
            "token_ids": to_list_array(
                sizes_to_offsets(token_counts), np.concatenate(ids)
            ),
            "n_tokens": token_counts,
        }
        if decode_again:
            fields["decoded"] = pa.array(map(tokenizer.decode, ids), pa.binary())
        return pa.record_batch(fields).to_struct_array()

    result_schema = (
        "token_ids array<int>, n_tokens bigint" + ", decoded binary" * decode_again
    )
    return expand_struct(docs, make_text_udf(encode, result_schema)(valid_utf8_text()))


def decode_tokens(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids into raw bytes.

    The result may not be valid UTF-8, since a token can end mid-character. It is null if the array
    is null or contains a null or unknown id.
    """

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        rows = (row.values for row in id_lists)
        decoded = [
            None if ids is None else tokenizer.decode(ids.fill_null(-1).to_numpy())
            for ids in rows
        ]
        return pa.array(decoded, pa.binary())

    return decode(token_ids)
