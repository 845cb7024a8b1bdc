"""Classify papers by subject based on their text.

The model is complement naive Bayes (Rennie et al., 2003), which trains in a single pass and is
robust to class imbalance. It is stored as a table with one weight per co-occurring subject and
term, so it scales to any number of subjects and any vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.functions.text import terms
from sheafline.operators.catalogue import get_current_papers, primary_subject
from sheafline.operators.skew import skew_join

_SMOOTHING = 0.2


def build_subject_examples(store: DataFrame) -> DataFrame:
    """Return each current paper's ``subject``, ``publish_date`` and title/abstract ``terms``."""
    papers = get_current_papers(
        store, "publish_date", "categories", "title", "abstract_text"
    )
    return papers.select(
        "paper_id",
        "publish_date",
        primary_subject().alias("subject"),
        terms("title", "abstract_text").alias("terms"),
    )


def get_majority_subject(examples: DataFrame) -> str | None:
    """Return the most frequent subject, breaking ties by name, or ``None`` for empty input."""
    top_row = (
        examples.groupBy("subject").count().orderBy(F.desc("count"), "subject").first()
    )
    return top_row and top_row["subject"]


def _to_fixed_point(value: Column) -> Column:
    """Convert a log value to a fixed-point integer, so that sums do not depend on row order."""
    return F.round(value * 1e6).cast("bigint")


def train_subject_model(examples: DataFrame) -> DataFrame:
    """Compute a ``weight`` per ``term`` and ``subject``, along with each subject's ``base`` weight.

    A subject's score measures how unlikely the text is under all other subjects: its base weight
    times the number of tokens, plus the weight of each token seen with that subject in training.
    """
    tokens = examples.select("subject", F.explode("terms").alias("term"))
    counts = tokens.groupBy("term", "subject").count()
    term_totals = counts.groupBy("term").agg(F.sum("count").alias("of_term"))
    subject_totals = counts.groupBy("subject").agg(F.sum("count").alias("of_subject"))
    smoothed_count = F.col("of_term") + _SMOOTHING
    corpus_total = term_totals.agg(F.sum(smoothed_count)).scalar()
    return skew_join(
        skew_join(counts, term_totals, ["term"]), subject_totals, ["subject"]
    ).select(
        "term",
        "subject",
        _to_fixed_point(
            F.log(smoothed_count / (smoothed_count - F.col("count")))
        ).alias("weight"),
        _to_fixed_point(F.log(corpus_total - F.col("of_subject"))).alias("base"),
    )


def with_predicted_subject(
    papers: DataFrame, model: DataFrame, default_subject: str | None
) -> DataFrame:
    """Replace ``terms`` with the highest-scoring subject that shares a term with the paper."""
    n_tokens = F.size("terms").alias("size")
    term = F.explode("terms").alias("term")
    score = F.sum("weight") + F.max(F.col("size") * F.col("base"))
    top_subjects = (
        skew_join(papers.select("paper_id", n_tokens, term), model, ["term"])
        .groupBy("paper_id", "subject")
        .agg(score.alias("score"))
        .groupBy("paper_id")
        .agg(
            F.min_by("subject", F.struct(-F.col("score"), "subject")).alias(
                "predicted_subject"
            )
        )
    )
    predictions = papers.drop("terms").join(top_subjects, "paper_id", "left")
    fallback = F.lit(default_subject).cast("string")
    return predictions.withColumn(
        "predicted_subject", F.coalesce("predicted_subject", fallback)
    )


def evaluate_subject_model(
    predictions: DataFrame, majority_subject: str | None
) -> DataFrame:
    """Compute the accuracy of the model and of a majority-class baseline on labelled papers."""
    subject = F.col("subject")
    return predictions.where(subject.isNotNull()).agg(
        F.count("*").alias("n_papers"),
        F.avg((subject == F.col("predicted_subject")).cast("int")).alias("accuracy"),
        F.avg((subject == F.lit(majority_subject)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
