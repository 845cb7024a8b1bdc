"""End-to-end tests for the corpus pipeline. The toxic text and password are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheafline.llm.bpe import Tokenizer
from sheafline.sources.scratch import materialize
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support.compare import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = random_text(30, "item")
    original = random_text(200, "original")
    texts = {
        1: f"{original}. You idiot. I will kill you.",
        2: original,
        3: original,
        4: apply_random_edits(original, 2, 0),
        5: f"{random_text(80, 5)} {apply_random_edits(item, 4, 0)}",
        6: f"{random_text(80, 6)} password: made-up-1",
        7: random_text(80, 7),
    }
    corpus_dir = write_corpus(
        tmp_path, documents=list(texts.items()), benchmark=[(1, item)]
    )
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    tokenizer = Tokenizer()
    actual = {
        row.doc_id: tokenizer.decode(np.array(row.token_ids)).decode() for row in rows
    }
    assert actual == {
        2: original,
        6: f"{random_text(80, 6)} password: <SECRET>",
        7: texts[7],
    }


def test_filter_stages_preserve_schema_on_edge_case_rows(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    input_dtypes = docs.dtypes
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, odd_corpus), name)
        assert docs.dtypes == input_dtypes

    rows = set(read_rows(odd_corpus, "documents", "doc_id", "text", "key"))
    toxic_or_duplicate_ids = (8, 6, 12)
    expected = [
        (doc_id, text and text.replace("ab12" * 8, "<SECRET>"), extra)
        for doc_id, text, extra in rows
        if doc_id not in toxic_or_duplicate_ids
    ]
    assert_same_rows(docs.select("doc_id", "text", "key").collect(), expected)
    assert tokenize(spark, docs, odd_corpus).where("n_tokens = 0").count() == 3


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_interrupted_run_resumes_from_its_own_checkpoints(spark, tmp_path, monkeypatch):
    def make_append_stage(suffix):
        return lambda _, docs, __: docs.withColumn(
            "text", F.concat("text", F.lit(suffix))
        )

    def interrupt(*_):
        raise InterruptedError

    def run_pipeline(first_stage, second_stage, **options):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return (
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"), **options)
            .first()
            .text
        )

    corpus_dir = write_corpus(tmp_path, documents=[(1, "")])
    assert (
        run_pipeline(make_append_stage("a"), make_append_stage("b"), resume=True)
        == "ab"
    )
    with pytest.raises(InterruptedError):
        run_pipeline(make_append_stage("c"), interrupt)
    assert run_pipeline(interrupt, make_append_stage("d"), resume=True) == "cd"
    assert run_pipeline(interrupt, interrupt, resume=True) == "cd"


def test_tokenize_validates_round_trip(spark):
    # The last text is synthetic and contains an invalid UTF-8 byte.
    texts = ["Grüße,\n 世界".encode(), b"", None, b"bro\xffken"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text binary")
    docs = docs.withColumns(
        {"text": F.col("text").cast("string"), "decoded": F.lit("own")}
    )
    docs = docs.withColumns(
        dict.fromkeys(["N_Tokens", "token_ids", "round_trip"], F.lit("own"))
    )
    rows = corpus_pipeline.tokenize(spark, docs, "unused").orderBy("doc_id").collect()
    assert [row.round_trip for row in rows] == [True, True, True, False]
    assert {row.decoded for row in rows} == {"own"}
    assert rows[1] == (1, "own", [], 0, True)


def test_n_chars_is_updated_only_for_masked_text(spark):
    docs = make_df(spark, enumerate(["token=made-up-secret", "clean", None]))
    masked_df = corpus_pipeline.mask_secrets(
        spark, docs.withColumn("n_chars", F.lit(99)), "unused"
    )
    assert [row.n_chars for row in masked_df.orderBy("doc_id").collect()] == [
        14,
        99,
        99,
    ]
