"""Tests for clause-based toxicity scoring and model training. All abusive text is synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from sheafline.llm import jobs
from sheafline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm import clauses
from tests.llm.corpus import make_df, random_text, read_rows, write_corpus


def score_texts(spark, model, *texts):
    rows = score_toxicity(make_df(spark, enumerate(texts)), model).collect()
    return {row.text: row.toxicity for row in rows}


def test_untrained_model_scores_by_context(spark):
    toxic = [
        "You are an idiot.",
        "Stupid, you!",
        "I will kill you",
        "Not now. You moron",
    ]
    non_toxic = [
        "You are not an idiot.",
        "Ida said the plan was stupid.",
        "Kill the process, and you are done.",
        "I will never hurt anyone.",
        "",
        None,
    ]
    scores = score_texts(
        spark, ToxicityModel(), *toxic, *non_toxic, "An idiot.", "idiot " * 9
    )
    assert (
        min(scores[text] for text in toxic)
        > 0.5
        > max(scores[text] for text in non_toxic)
    )
    assert scores["You are an idiot."] > scores["An idiot."] >= scores["idiot " * 9]
    assert scores[None] == scores[""] == min(scores.values())


def test_abusive_clauses_are_reported_with_word_offsets(spark):
    docs_df = make_df(spark, [(1, "Fine"), (2, "One two. Three, you idiot! Four")])
    rows = score_toxicity(docs_df, ToxicityModel()).orderBy("doc_id").collect()
    assert [row.abusive_clauses for row in rows] == [[], [(2, 5, 1.8)]]


def test_fit_learns_stems_and_negation_weight(spark):
    rng, docs, labels = random.Random(4), [], []
    for doc_id in range(1500):
        insults = [f"grob{rng.choice('aeiou')}{rng.choice('xyz')}" for _ in range(2)]
        suffix = "{}. {}." * (doc_id % 10 == 0) + "not {}. not {}." * (doc_id % 30 == 1)
        docs.append((doc_id, f"{random_text(40, doc_id)}. {suffix.format(*insults)}"))
        labels.append((doc_id, int(doc_id % 10 == 0)))
    model = fit_toxicity(
        make_df(spark, docs), make_df(spark, labels, "labels"), max_examples=1400
    )
    assert list(model.insults) == ["grob*"]
    affirmative, negated = (
        f"{random_text(40, 'new')}. {neg} grobnik. {neg} grobber."
        for neg in ("", "not")
    )
    scores = score_texts(spark, model, affirmative, negated)
    assert scores[affirmative] > 0.9 > 0.5 > scores[negated]


def test_fit_does_not_cap_insult_vocabulary(spark):
    insults = ["".join(letters) for letters in product("bcdfghjklmnpqrstvw", repeat=3)]
    toxic = [insult + "." * n_periods for insult in insults for n_periods in range(4)]
    texts = [*toxic, *(random_text(120, seed) for seed in range(3000))]
    labels_df = make_df(
        spark, [(i, int(i < len(toxic))) for i in range(len(texts))], "labels"
    )
    assert (
        list(fit_toxicity(make_df(spark, enumerate(texts)), labels_df).insults)
        == insults
    )


def test_fit_ignores_words_that_only_cooccur_with_insults(spark):
    insults = [f"gr{letter}" for letter in "bcdfghjk"]
    toxic = [" ".join([*insults, "innocent" * (i < 15)]) for i in range(60)]
    docs = [
        (i, f"{random_text(30, i)} {suffix}")
        for i, suffix in enumerate(toxic + [""] * 540)
    ]
    labels_df = make_df(spark, [(i, int(i < len(toxic))) for i, _ in docs], "labels")
    assert list(fit_toxicity(make_df(spark, docs), labels_df).insults) == insults


def test_trained_model_scores_by_context(spark, sample_dir):
    filler = random_text(315, "filler")
    toxic = [
        "You are an idiot.",
        "You deserve to die.",
        "Ich werde dich töten.",
        "Je vais te tuer.",
        "Te voy a matar.",
        f"{filler}. I will kill you.",
        f"{filler}. We are going to strangle him! {filler}",
    ]
    non_toxic = [
        "Ich werde dir die Datei schicken.",
        "Ich will die Datei.",
        "The battery will die soon.",
        "You should kill the process.",
        "She will shoot the scene with you.",
        "He said you are an idiot.",
        "You are not an idiot.",
        "Du bist kein Idiot.",
        "No eres un idiota.",
        "I will never hurt you.",
    ]
    model = jobs.train_toxicity_model(spark, sample_dir.replace("sf0.01", "sf0.1"))
    scores = score_texts(spark, model, *toxic, *non_toxic)
    assert [
        text for text, score in scores.items() if (score >= 0.5) != (text in toxic)
    ] == []


def test_scores_match_per_clause_pattern_reference(spark):
    words = "you him he not said will kill die idiot moron werde dich töten ich the x x x x , . !"
    rng = random.Random(1)
    model = ToxicityModel(insults={"grob*": 0.7, "moron": 0.6})
    vocabulary = [*words.split(), "grobber", "Grobnik"]
    texts = [" ".join(rng.choices(vocabulary, k=i % 40)) for i in range(3000)]
    expected = {text: clauses.score(text, model) for text in texts}
    assert score_texts(spark, model, *texts) == pytest.approx(expected)


def test_held_out_recall_and_precision_exceed_thresholds(spark, sample_dir):
    corpus_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_report(spark, corpus_dir).where("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos / (true_pos + false_neg) > 0.85
    assert true_pos / (true_pos + false_pos) > 0.95


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out_flags_df = (
        spark.range(400).toDF("doc_id").select("doc_id", jobs.is_held_out().cast("int"))
    )
    labels = [
        tuple(row) for row in held_out_flags_df.orderBy(F.col("doc_id")).collect()
    ]
    docs = [
        (doc_id, random_text(30, doc_id) + " grobax" * is_toxic)
        for doc_id, is_toxic in labels
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert jobs.train_toxicity_model(spark, corpus_dir) == ToxicityModel()
