"""Unsupervised topic modelling of the catalogue's titles and abstracts, ignoring categories.

The model is smoothed probabilistic latent semantic analysis (Hofmann, 1999): a topic is a
distribution over terms, and a paper is a mixture of topics. Terms are hashed into a fixed number of
*features*, and every training iteration reads all papers, regardless of catalogue size.

Functions that run on executors are closures, so executors do not need to import this package.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheafline.functions.text import terms
from sheafline.operators.catalogue import get_current_papers
from sheafline.operators.skew import skew_join
from sheafline.session import get_shuffle_partitions

# The model has at most one row per feature, which comes to 1 MB per topic.
_N_FEATURES = 2**18

# Smoothing pseudocounts for the topic-term and paper-topic distributions.
_WORD_PRIOR, _MIX_PRIOR = 0.1, 0.1

# Approximate number of entries per chunk, and number of iterations, when fitting topic mixtures.
_ENTRIES_AT_ONCE, _MIX_STEPS = 4096, 15

_N_LABEL_WORDS = 8

Batches = Iterator[pa.RecordBatch]


def extract_paper_terms(store: DataFrame) -> DataFrame:
    """Tokenize each current paper's full title and abstract into ``terms``."""
    papers = get_current_papers(store, "title", "abstract_text")
    return papers.select("paper_id", terms("title", "abstract_text").alias("terms"))


def build_paper_features(papers: DataFrame) -> DataFrame:
    """Build a sparse TF-IDF vector, ``entries``, of (feature, weight) pairs per non-empty paper.

    Features that occur in only one paper get half weight, but no feature is dropped.
    """
    tokens = papers.select("paper_id", F.explode("terms").alias("term"))
    feature = F.pmod(F.hash("term"), F.lit(_N_FEATURES)).alias("feature")
    term_freqs = tokens.groupBy("paper_id", feature).count()
    doc_freqs = term_freqs.groupBy("feature").agg(F.count("*").alias("n_papers"))
    idf = F.log((papers.count() + 1) / F.col("n_papers")) * (
        1 - 0.5 / F.col("n_papers")
    )
    entry = F.struct("feature", (F.log1p("count") * idf).cast("float").alias("weight"))
    entries = F.sort_array(F.collect_list(entry)).alias("entries")
    # Fitting is expensive relative to input size, so spread even small inputs over all partitions.
    n_partitions = get_shuffle_partitions(papers.sparkSession)
    joined_df = skew_join(term_freqs, doc_freqs, ["feature"]).repartition(
        n_partitions, "paper_id"
    )
    return joined_df.groupBy("paper_id").agg(entries)


class TopicModel:
    """A topic model: sorted ``features`` and their per-topic probabilities, ``shares``."""

    def __init__(self, features: np.ndarray, expected_counts: np.ndarray):
        self.features = features
        smoothed_counts = expected_counts + _WORD_PRIOR
        self.shares = (smoothed_counts / smoothed_counts.sum(axis=0)).astype(np.float32)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature``, i.e. ``pmod(hash(word), 2^18)``, with its ``shares``."""
        shares = pa.array(list(self.shares), pa.list_(pa.float32()))
        return spark.createDataFrame(
            pa.table({"feature": self.features, "shares": shares})
        )

    def mixer(self) -> Callable[[Batches], Iterator[tuple]]:
        """Return a function that fits the topic mixtures of papers in small chunks.

        For each chunk it yields the papers, their mixtures and, for each entry, its row index in
        the model, its expected count per topic, and its weighted log-likelihood.
        """
        model_features = self.features
        topic_term_probs = self.shares

        def fit_chunk(papers: pa.RecordBatch) -> tuple:
            features, weights = map(np.asarray, papers["entries"].flatten().flatten())
            lengths = papers["entries"].value_lengths().to_numpy()
            offsets = np.cumsum(lengths) - lengths
            row_indices = np.searchsorted(model_features, features)
            term_probs = joint_probs = topic_term_probs[row_indices]
            for _ in range(_MIX_STEPS):
                likelihoods = np.einsum("ij->i", joint_probs)
                expected_counts = joint_probs * (weights / likelihoods)[:, None]
                mixtures = np.add.reduceat(expected_counts, offsets) + _MIX_PRIOR
                mixtures /= mixtures.sum(axis=1, keepdims=True)
                joint_probs = term_probs * np.repeat(mixtures, lengths, axis=0)
            return (
                papers,
                mixtures,
                row_indices,
                expected_counts,
                weights * np.log(likelihoods),
            )

        def fit_batches(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                end_offsets = np.cumsum(batch["entries"].value_lengths().to_numpy())
                _, chunk_starts, chunk_sizes = np.unique(
                    end_offsets // _ENTRIES_AT_ONCE, True, return_counts=True
                )
                yield from map(fit_chunk, map(batch.slice, chunk_starts, chunk_sizes))

        return fit_batches


def _expectation_step(papers: DataFrame, model: TopicModel) -> tuple[np.ndarray, float]:
    """Compute the expected feature-topic counts and the log-likelihood in one pass over papers."""
    fit_batches, (n_rows, n_topics) = model.mixer(), model.shares.shape
    sum_cols = [f"sum_{i}" for i in range(n_topics + 1)]

    def aggregate_partition(batches: Batches) -> Batches:
        sums = np.zeros((len(sum_cols), n_rows))
        for _, _, row_indices, expected_counts, log_likelihoods in fit_batches(batches):
            for acc, values in zip(
                sums, [*expected_counts.T, log_likelihoods], strict=True
            ):
                np.add.at(acc, row_indices, values.astype(np.float64))
        nonzero_rows = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_rows, *sums[:, nonzero_rows]], ["row", *sum_cols]
        )

    partial_sums = papers.mapInArrow(
        aggregate_partition, "row bigint, " + ", ".join(f"{c} double" for c in sum_cols)
    )
    table = (
        partial_sums.groupBy("row")
        .sum(*sum_cols)
        .toArrow()
        .sort_by("row")
        .drop_columns("row")
    )
    sums = np.column_stack([column.to_numpy() for column in table.columns])
    return sums[:, :-1], sums[:, -1].sum()


def train_topic_model(
    papers: DataFrame, n_topics: int, tolerance: float = 0.01
) -> TopicModel:
    """Fit a topic model to the output of :func:`build_paper_features` by expectation maximisation.

    The model is initialised randomly. Training stops when an iteration's gain in log-likelihood is
    at most ``tolerance`` times the cumulative gain.
    """
    distinct_features = papers.select(F.explode("entries.feature")).distinct()
    features = np.sort(distinct_features.toArrow().column(0).to_numpy())
    model = TopicModel(
        features, np.random.default_rng(1).gamma(10, size=(len(features), n_topics))
    )
    log_likelihoods = []
    while len(features):
        expected_counts, log_likelihood = _expectation_step(papers, model)
        model = TopicModel(features, expected_counts)
        log_likelihoods.append(log_likelihood)
        # Exclude the first iteration's gain: it only learns overall term frequencies, not topics.
        gains = np.diff(log_likelihoods[1:])
        if len(gains) and gains[-1] <= tolerance * gains.sum():
            break
    return model


def infer_topic_mixtures(papers: DataFrame, model: TopicModel) -> DataFrame:
    """Infer ``topic_mix`` and ``main_topic`` for each paper from :func:`build_paper_features`."""
    fit_batches = model.mixer()

    def infer_partition(batches: Batches) -> Batches:
        for chunk, mixtures, *_ in fit_batches(batches):
            normalized = mixtures / mixtures.sum(
                axis=1, keepdims=True, dtype=np.float64
            )
            columns = [
                chunk["paper_id"],
                mixtures.argmax(axis=1).astype(np.int32),
                list(normalized),
            ]
            yield pa.record_batch(columns, ["paper_id", "main_topic", "topic_mix"])

    return papers.mapInArrow(
        infer_partition, "paper_id string, main_topic int, topic_mix array<double>"
    )


def describe_topics(papers: DataFrame, mixtures: DataFrame, n_topics: int) -> DataFrame:
    """Return each paper's topic mixture, along with its main topic's proportion and top terms.

    ``papers`` is the output of :func:`extract_paper_terms`. A term ranks high if it occurs in many
    of the topic's papers and few others. Papers without terms get a uniform mixture and no main
    topic.
    """
    paper_topics = papers.join(mixtures, "paper_id", "left")
    topic_terms = paper_topics.select(
        "main_topic", F.explode(F.array_distinct("terms")).alias("term")
    )
    doc_freq = F.sum("count").over(Window.partitionBy("term"))
    rank_window = Window.partitionBy("main_topic").orderBy(F.desc("typical"), "term")
    top_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    labels = (
        topic_terms.groupBy("main_topic", "term")
        .count()
        .withColumn("typical", F.col("count") * F.log((papers.count() + 1) / doc_freq))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= _N_LABEL_WORDS)
        .groupBy("main_topic")
        .agg(F.array_join(top_terms, " ").alias("topic_words"))
    )
    return skew_join(paper_topics.drop("terms"), labels, ["main_topic"], "left").select(
        "paper_id",
        "main_topic",
        F.get("topic_mix", "main_topic").alias("main_share"),
        "topic_words",
        F.coalesce("topic_mix", F.array_repeat(F.lit(1 / n_topics), n_topics)).alias(
            "topic_mix"
        ),
    )
