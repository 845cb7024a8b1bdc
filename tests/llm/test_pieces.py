"""Tests comparing token IDs and spans with the SentencePiece library across normalizers."""

import hashlib
import os
import struct
from itertools import pairwise
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheafline.llm import jobs
from sheafline.llm.pieces import (
    DEFAULT_MODEL_FILE,
    SentencePieceModel,
    decode_tokens,
    encode_texts,
)
from tests.llm import plain
from tests.llm.corpus import make_df, random_text, read_rows
from tests.support.compare import assert_same_rows

# Whitespace, characters that normalization removes, expands or composes, and out-of-vocabulary ones.
FRAGMENTS = [
    *" \t\n\xa0　​\x00\x01́̈▁aeAÉßﬁ½¨①ｶﾞㄱㅏ漢😀𐀀<>",
    *["the", "  ", "<ﬁ>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


def encode_proto_field(field_number, payload):
    """Encode a protobuf field. Append it to a model to add a piece or override settings."""
    length_varint = bytes(
        [len(payload) & 127 | 128, len(payload) >> 7 & 127 | 128, len(payload) >> 14]
    )
    return bytes([field_number << 3 | 2]) + length_varint + payload


def encode_normalizer_spec(
    rule_name, add_dummy_prefix=1, remove_extra_whitespaces=1, escape_whitespaces=1
):
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    return encode_proto_field(
        3,
        spec
        + bytes(
            [
                0x18,
                add_dummy_prefix,
                0x20,
                remove_extra_whitespaces,
                0x28,
                escape_whitespaces,
            ]
        ),
    )


def piece(text, piece_type):
    return encode_proto_field(
        1, encode_proto_field(1, text.encode()) + bytes([0x18, piece_type])
    )


def tiny_unigram_model():
    special_tokens = piece("<unk>", 2) + piece("<s>", 3) + piece("</s>", 3)
    return special_tokens + b"".join(
        piece(text, 1) for text in ["▁", "a", "e", "▁the", "fi"]
    )


MODELS = {
    "as it is": model_bytes,
    "nfkc": lambda: model_bytes() + encode_normalizer_spec("nmt_nfkc"),
    "folded, all spaces": lambda: model_bytes()
    + encode_normalizer_spec("nfkc_cf", 0, 0, 0),
    "own symbol": lambda: model_bytes()
    + encode_normalizer_spec("nmt_nfkc")
    + piece("<ﬁ>", 4),
    "space as suffix": lambda: model_bytes()
    + encode_normalizer_spec("nmt_nfkc")
    + encode_proto_field(2, b"\xc0\x01\x01"),
    "unknown pieces": lambda: tiny_unigram_model() + encode_normalizer_spec("nmt_nfkc"),
}


@pytest.fixture(scope="module", params=MODELS)
def models(request, tmp_path_factory):
    """Load the same file with SentencePieceModel (tiny chunk size) and the reference library."""
    path = tmp_path_factory.mktemp("pieces") / "changed.model"
    path.write_bytes(MODELS[request.param]())
    return SentencePieceModel(str(path), 3), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


@given(text=TEXTS)
@settings(deadline=None, database=None, max_examples=400)
def test_token_ids_and_spans_match_sentencepiece(models, text):
    model, reference = models
    expected = reference.encode(text, return_type="offset_mapping", return_bytes=True)
    ids, bounds = model.encode(text.encode(), begin_and_end=False)
    assert ids.tolist() == expected["ids"]
    assert list(pairwise(bounds)) == expected["offsets"]


def test_chunking_long_text_preserves_token_ids():
    model = SentencePieceModel(part_chars=50)
    text = f"{random_text(3000, 0)}{' ' * 500}{'x' * 500}{'漢字' * 500}"
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    assert model.encode(text.encode(), begin_and_end=False)[
        0
    ].tolist() == reference.encode(text)
    assert len(list(model.parts(text.replace(" ", "▁")))) > 200


def test_token_spans_index_into_original_text(spark, tmp_path):
    (tmp_path / "nfkc.model").write_bytes(MODELS["nfkc"]())
    model = SentencePieceModel(str(tmp_path / "nfkc.model"))
    text = "  The  ﬁrst ① "
    row = encode_texts(make_df(spark, [(1, text)]), model, decode_again=True).first()
    substrings = [
        text.encode()[start:end].decode() for start, end in pairwise(row.token_bounds)
    ]
    assert substrings == ["  ", "The", "  ﬁrst", " ", "①", " "]
    assert (row.n_tokens, row.decoded, row.key) == (6, "The first 1", "x")


def test_null_or_out_of_range_ids_decode_to_null(spark):
    model = SentencePieceModel()
    id_lists = [
        model.encode("Grüße 𐀀".encode())[0].tolist(),
        [],
        None,
        [5, None],
        [32_000],
        [-1],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = ids_df.select(decode_tokens(F.col("ids"), model)).collect()
    assert [text for (text,) in decoded] == ["Grüße 𐀀", "", None, None, None, None]


def test_piece_report_matches_sentencepiece(spark, any_corpus):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.append((doc_id, len(ids), digest, plain.sha256(reference.decode(ids))))
    assert_same_rows(
        [row[:4] for row in jobs.piece_report(spark, any_corpus).collect()], expected
    )
