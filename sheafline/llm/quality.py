"""Document- and host-level quality rules, implemented using only built-in Spark functions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.llm.frames import text_or_empty
from sheafline.operators.once import with_column_once
from sheafline.operators.skew import skew_join
from sheafline.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 3
_POSITION_BITS = 31

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def default_rules() -> dict[str, Column]:
    """Return the default failure conditions, defined over the :func:`text_signals` columns."""
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    return {
        "too_short": n_words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * n_words,
        "symbol_heavy": 4 * F.col("n_symbols") > n_words,
        "exclamatory": 2 * F.col("n_exclamations") > n_words,
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "odd_word_length": ~word_chars.between(2 * n_words, 15 * n_words),
    }


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL without its ``www.`` prefix, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def text_signals(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with the counts used by quality rules.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    df = with_column_once(
        df, "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    df = _with_repeated_windows(with_column_once(df, "lines", lines))
    newly_covered = F.transform(
        "repeated",
        lambda start, i: F.least(F.lit(_WINDOW_SIZE), start - F.get("repeated", i - 1)),
    )
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_exclamations": F.regexp_count("text", F.lit("!")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            newly_covered, F.lit(0), lambda total, n: total + n
        ),
    }
    signals_df = df.withColumns(
        {name: value.cast("bigint") for name, value in signals.items()}
    )
    return signals_df.drop("text", "words", "lines", "repeated")


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the sorted start positions of ``words`` n-grams that occur more than once.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so each n-gram is
    first sorted as one integer, with its hash in the high bits and its position in the low bits.
    Only n-grams with matching hashes are then sorted by their words.
    """

    def ngram_at(start: Column) -> Column:
        return F.struct(
            *(F.get("words", start + n).alias(f"word_{n}") for n in range(_WINDOW_SIZE))
        )

    def filter_duplicates(col_name: str, key: Callable[[Column], Column]) -> Column:
        def matches_neighbour(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(col_name, i + 1))) | (
                key(entry) == key(F.get(col_name, i - 1))
            )

        return F.filter(col_name, matches_neighbour)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(ngram_at(start).alias("window"), start.alias("at"))

    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - _WINDOW_SIZE + 1, F.lit(0))
    )
    hashed = F.transform(
        first_words,
        lambda _, start: F.shiftleft(F.xxhash64(ngram_at(start)), _POSITION_BITS)
        + start,
    )
    df = with_column_once(df, "hashed", hashed)
    df = with_column_once(df, "hashed", F.sort_array("hashed"))
    candidates = filter_duplicates(
        "hashed", lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    df = with_column_once(
        df, "alike", F.sort_array(F.transform(candidates, resolve_ngram))
    )
    duplicates = filter_duplicates("alike", lambda entry: entry["window"])
    return with_column_once(df, "repeated", F.sort_array(duplicates["at"])).drop(
        "hashed", "alike"
    )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, with a ``mean`` and a pseudo-count ``strength``."""

    mean: float
    strength: float

    def shrink(self, failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (n_docs + self.strength)


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the rates ``n_failed / n_docs`` by the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the fit. Binomial sampling
    variance is subtracted from the observed variance; the less remains, the stronger the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, variance, mean_inverse_size = (value or 0.0 for value in moments)
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not 0 < mean < 1 or mean_inverse_size == 1:
        return BetaPrior(mean, min_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    )


def evaluate_hosts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's document count, failure count, smoothed rate and rejection flag."""
    n_failed = F.count_if(F.size("failed_rules") > 0).alias("n_failed")
    by_host = evaluated_docs.where(F.col("host").isNotNull()).groupBy("host")
    hosts = materialize(by_host.agg(F.count("*").alias("n_docs"), n_failed), "hosts")
    rate = fit_prior(hosts).shrink(F.col("n_failed"), F.col("n_docs"))
    rejected = (rate > max_failure_rate) & (
        F.col("n_failed") > max_failure_rate * F.col("n_docs")
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def apply_quality_rules(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Evaluate each document against the quality rules and its host's overall failure rate.

    Each host's failure rate is shrunk towards the mean across hosts, so that a small sample, such
    as two failures in three pages, does not reject a host. A host is rejected if both its raw and
    smoothed rates strictly exceed ``max_failure_rate``. A document is ``kept`` if it passes every
    rule and its host is not rejected.

    Returns one row per input row with ``doc_id``, ``host``, the :func:`text_signals` columns,
    ``failed_rules``, ``host_failure_rate``, ``host_rejected`` and ``kept``. Null text is treated as
    empty. Documents with a null host skip the host check. Duplicate rows are counted separately,
    ids may be null, and other columns are ignored. Texts are read once and never shuffled.
    """
    rules = default_rules() if rules is None else rules
    signals = text_signals(
        docs.select("doc_id", host.alias("host"), text_or_empty().alias("text"))
    )
    failures = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    evaluated_docs = materialize(signals, "text-signals").withColumn(
        "failed_rules", F.array_compact(failures.cast("array<string>"))
    )
    host_results = evaluate_hosts(evaluated_docs, max_failure_rate).drop(
        "n_docs", "n_failed"
    )
    rejected = F.coalesce("host_rejected", F.lit(False))
    return skew_join(evaluated_docs, host_results, ["host"], "left").withColumns(
        {"host_rejected": rejected, "kept": (F.size("failed_rules") == 0) & ~rejected}
    )
