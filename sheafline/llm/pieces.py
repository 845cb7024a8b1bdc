"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalised by :mod:`sheafline.llm.charsmap`, which tracks the source offset of each byte.
The sentencepiece library only segments the normalised text. Piece lengths give offsets into the
normalised text, which are then mapped back to byte offsets in the original.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.llm.charsmap import CharacterMap, Normalizer
from sheafline.llm.frames import make_text_udf, valid_utf8_text, expand_struct
from sheafline.llm.words import to_list_array, sizes_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_SELF_TEST = 4
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_BPE_MODEL_TYPE = 2
_CHARSMAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

# Serialised normaliser spec with no rules and all three whitespace flags disabled.
_NO_NORMALIZER = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _ADD_SPACE << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
        _MARK_SPACES << 3,
        0,
    ]
)


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset + 1
    while message[end - 1] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset:end])),
        end,
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    start = 0
    while start < len(message):
        tag, offset = _read_varint(message, start)
        if tag & 7 == 0:
            value, end = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            end = offset + size
        yield tag >> 3, value, message[start:end]
        start = end


def _parse_proto_message(message: bytes) -> dict[int, int | bytes]:
    return {number: value for number, value, _ in _iter_proto_fields(message)}


class SentencePieceModel:
    """A SentencePiece model loaded from a ``.model`` file, by default from ``$TOKENIZER_DIR``.

    The file is read on the driver and shipped to executors with their tasks. BPE models encode long
    texts in chunks of about ``part_chars`` characters, which does not affect the token ids.
    """

    def __init__(self, model_file: str | None = None, part_chars: int = 4096):
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE
        )
        with open(model_file, "rb") as file:
            self._model = file.read()
        fields = list(_iter_proto_fields(self._model))
        retained_fields = (
            raw for number, _, raw in fields if number not in (_NORMALIZER, _SELF_TEST)
        )
        self._bare_model = b"".join(retained_fields) + _NO_NORMALIZER

        entries = (
            _parse_proto_message(value)
            for number, value, _ in fields
            if number == _PIECE
        )
        vocabulary = [
            (entry[_PIECE_TEXT], entry.get(_PIECE_TYPE, _NORMAL)) for entry in entries
        ]
        trainer_spec, normalizer_spec = (
            _parse_proto_message(
                b"".join(value for number, value, _ in fields if number == spec_field)
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self.normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARSMAP, b"")),
            protected=[
                piece for piece, piece_type in vocabulary if piece_type == _USER_DEFINED
            ],
            add_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            mark_spaces=bool(normalizer_spec.get(_MARK_SPACES, True)),
        )
        self._sizes = np.array(
            [
                1 if piece_type == _BYTE else len(piece)
                for piece, piece_type in vocabulary
            ]
        )

        pieces = [
            piece.decode() for piece, piece_type in vocabulary if piece_type != _BYTE
        ]
        self._letters = {piece for piece in pieces if len(piece) == 1}
        self._joined = {a + b for piece in pieces for a, b in pairwise(piece)}
        self._part_chars = (
            part_chars if trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE else None
        )

    @cached_property
    def _segmenter(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._bare_model)

    @cached_property
    def _decoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    def parts(self, normalized: str) -> Iterator[str]:
        """Chunk normalised text, splitting before in-vocabulary characters where no piece spans."""
        start = 0
        end = self._part_chars or len(normalized)
        while end < len(normalized):
            if (
                normalized[end] in self._letters
                and normalized[end - 1 : end + 1] not in self._joined
            ):
                yield normalized[start:end]
                start, end = end, end + self._part_chars
            else:
                end += 1
        yield normalized[start:]

    def encode(
        self, text: bytes, begin_and_end: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 into token ids and the byte offsets of all token boundaries."""
        normalized, source_offsets = self.normalizer.normalize(text)
        ids, sizes = map(
            np.concatenate, zip(*map(self._segment, self.parts(normalized.decode())))
        )
        bounds = source_offsets[sizes_to_offsets(sizes)]
        if begin_and_end:
            bos_id = self._segmenter.bos_id()
            eos_id = self._segmenter.eos_id()
            if min(bos_id, eos_id) < 0:
                raise ValueError(
                    "This model has no ids for the begin and the end of a text."
                )
            ids = np.concatenate(([bos_id], ids, [eos_id]), dtype=np.int32)
            bounds = np.concatenate(([0], bounds, [len(text)]), dtype=np.int32)
        return ids, bounds

    def _segment(self, normalized: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._segmenter.encode_as_numpy(normalized)
        sizes = self._sizes[ids]
        is_unknown = ids == self._segmenter.unk_id()
        if is_unknown.any():
            surface_sizes = [
                len(piece.encode())
                for piece in self._segmenter.encode_as_pieces(normalized)
            ]
            sizes = np.where(is_unknown, surface_sizes, sizes)
        return ids, sizes

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is out of vocabulary."""
        if not len(ids):
            return ""
        in_vocabulary = ids.min() >= 0 and ids.max() < len(self._sizes)
        return (
            self._decoder.decode(ids.astype(np.int32, copy=False))
            if in_vocabulary
            else None
        )


def encode_texts(
    docs: DataFrame,
    model: SentencePieceModel,
    begin_and_end: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``token_bounds`` for each full text, without a shuffle.

    Token ``i`` covers the UTF-8 byte range ``[token_bounds[i], token_bounds[i + 1])``. When one
    character or normalisation rule produces several tokens, its bytes are assigned to the last. The
    BOS and EOS tokens cover whatever normalisation strips from either end, usually nothing. If
    ``decode_again`` is set, a ``decoded`` column holds the round-tripped text.

    A null or empty text yields only the BOS and EOS tokens, and invalid UTF-8 is treated as U+FFFD.
    Rows are encoded independently, so null ids and duplicate rows are preserved. Existing columns
    with the same names as the output columns are overwritten.
    """

    def encode(texts: pa.Array) -> pa.Array:
        encoded = (
            model.encode(text, begin_and_end)
            for text in texts.cast("binary").to_pylist()
        )
        ids, bounds = zip(*encoded, strict=True)
        sizes = np.array([len(row) for row in ids], np.int64)
        fields = {
            "token_ids": to_list_array(sizes_to_offsets(sizes), np.concatenate(ids)),
            "n_tokens": sizes,
            "token_bounds": to_list_array(
                sizes_to_offsets(sizes + 1), np.concatenate(bounds)
            ),
        }
        if decode_again:
            fields["decoded"] = pa.array(map(model.decode, ids), pa.string())
        return pa.record_batch(fields).to_struct_array()

    result_schema = "token_ids array<int>, n_tokens bigint, token_bounds array<int>"
    result_schema += ", decoded string" * decode_again
    return expand_struct(docs, make_text_udf(encode, result_schema)(valid_utf8_text()))


def decode_tokens(token_ids: Column, model: SentencePieceModel) -> Column:
    """Decode token id arrays to text. A null array, null id or out-of-vocabulary id yields null."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        rows = (row.values for row in id_lists)
        texts = [
            None if ids is None else model.decode(ids.fill_null(-1).to_numpy())
            for ids in rows
        ]
        return pa.array(texts, pa.string())

    return decode(token_ids)
