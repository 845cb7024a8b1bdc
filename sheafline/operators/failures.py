"""Failure prediction for HTTP attempts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.functions.times import SECONDS_PER_DAY, time_bucket
from sheafline.operators.attempts import attempt_order, succeeded
from sheafline.operators.skew import (
    highest,
    last_non_null,
    with_prefix_aggregates,
    skew_join,
    rebalance_if_skewed,
)
from sheafline.protocol import ATTEMPT_KEY, MAX_ATTEMPTS, PAUSE_S

FEATURE_COLUMNS = ["last_try", "streak", "try_number", "quarter_of_day", "endpoint"]

_N_HASH_BUCKETS = 2**12

# The total L2 penalty is fixed, so its effect shrinks as the number of attempts grows.
_REGULARIZATION_STRENGTH = 6.0


def build_failure_examples(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one example per distinct attempt: the ``failed`` label and features known at its start.

    Failures come in bursts, so the outcome of the run's previous attempt is the strongest
    predictor. Every other feature is crossed with it, because its effect differs during a burst.
    The run's history is used only if all prior attempts started strictly earlier.
    """
    failed = F.col("failed")
    started_us = F.unix_micros("started_at")
    with_history = with_prefix_aggregates(
        attempts.select(
            *ATTEMPT_KEY, "started_at", (~succeeded()).alias("failed")
        ).distinct(),
        rebalance_if_skewed(attempt_order(), attempts),
        last_failed=last_non_null(failed),
        failure_us=highest(F.when(failed, started_us)),
        success_us=highest(F.when(~failed, started_us)),
    )
    has_history = F.greatest("failure_us", "success_us") < started_us
    previous_outcome = (
        F.when(has_history & F.col("last_failed"), "failed")
        .when(has_history, "succeeded")
        .otherwise("unknown")
    )
    streak_in_pauses = F.abs(F.col("failure_us") - F.col("success_us")) / (
        PAUSE_S * 1_000_000
    )
    features = {
        "streak": F.when(has_history, F.floor(F.log2(1 + streak_in_pauses))),
        "try_number": F.least(F.greatest("attempt", F.lit(1)), F.lit(MAX_ATTEMPTS + 1)),
        "quarter_of_day": F.pmod(
            time_bucket("started_at", SECONDS_PER_DAY // 4), F.lit(4)
        ),
        "endpoint": F.col("base_url"),
    }
    return skew_join(
        with_history, runs.select("harvest_id", "base_url"), ["harvest_id"], "left"
    ).select(
        *ATTEMPT_KEY,
        "started_at",
        "failed",
        previous_outcome.alias("last_try"),
        *(
            F.concat_ws(" ", previous_outcome, value).alias(name)
            for name, value in features.items()
        ),
    )


def aggregate_examples(examples: DataFrame) -> DataFrame:
    """Count examples by features and label, so training scans weighted rows instead of the log."""
    return examples.groupBy(
        *FEATURE_COLUMNS, F.col("failed").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))


def compute_failure_rate(weighted_examples: DataFrame) -> float | None:
    """Return the failure rate in the output of :func:`aggregate_examples`, or ``None`` if empty."""
    return weighted_examples.agg(
        F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    ).first()[0]


def train_failure_model(weighted_examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of :func:`aggregate_examples`.

    Feature hashing keeps the model size fixed.
    """
    (n_attempts,) = weighted_examples.agg(F.sum("weight")).first()
    stages = [
        FeatureHasher(
            inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=_N_HASH_BUCKETS
        ),
        LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=_REGULARIZATION_STRENGTH / n_attempts,
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_examples)


def with_failure_probability(
    examples: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add ``failure_probability``, which defaults to 0.5 if there is no model.

    It is rounded to six decimals, since further digits depend on floating-point summation order.
    """
    if model is None:
        return examples.withColumn("failure_probability", F.lit(0.5))
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(examples).select(
        *examples.columns, probability.alias("failure_probability")
    )


def evaluate_failure_model(
    predictions: DataFrame, training_rate: float | None
) -> DataFrame:
    """Compute the mean squared error of the model and of a constant ``training_rate`` baseline."""
    label = F.col("failed").cast("double")
    return predictions.agg(
        F.count("*").alias("n_attempts"),
        F.avg((F.col("failure_probability") - label) ** 2).alias("squared_error"),
        F.avg((F.lit(training_rate) - label) ** 2).alias("baseline_squared_error"),
    )
