"""Tests for host-level quality filtering with an empirical beta prior."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheafline.llm import quality
from tests.llm import plain
from tests.llm.corpus import make_df, random_text


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    host_counts = list(zip(doc_counts.tolist(), failure_counts.tolist(), strict=True))
    prior = quality.fit_prior(
        spark.createDataFrame(host_counts, ["n_docs", "n_failed"])
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_rejects_all_pages_of_low_quality_host_unless_sample_is_small(spark):
    host_counts = {"spam": (60, 20), "tiny": (2, 1), "half": (20, 20), None: (30, 1)}
    host_counts |= {f"fine{i}": (2 + i % 3, 30) for i in range(30)}
    pages = [
        (host and f"https://WWW.{host}.example.org/{i}", 10 if i < n_failed else 60)
        for host, (n_failed, n_passed) in host_counts.items()
        for i in range(n_failed + n_passed)
    ]
    docs = make_df(
        spark,
        [(n, random_text(n_words, n), url) for n, (url, n_words) in enumerate(pages)],
    )
    scored_df = quality.apply_quality_rules(docs, quality.extract_host(F.col("source")))
    actual = dict(scored_df.groupBy("host").agg(F.count_if("kept")).collect())
    expected = {
        host and f"{host}.example.org": n_passed
        for host, (_, n_passed) in host_counts.items()
    }
    assert actual == expected | {"spam.example.org": 0}


def test_host_filtering_matches_reference(spark):
    rng = np.random.default_rng(3)
    doc_counts = enumerate(rng.integers(1, 30, 120).tolist())
    host_counts = {
        f"h{n}": (rng.binomial(n_docs, rng.beta(2, 3)), n_docs)
        for n, n_docs in doc_counts
    }
    pages = [
        (host, i < n_failed)
        for host, (n_failed, n_docs) in host_counts.items()
        for i in range(n_docs)
    ]
    docs = [
        (n, random_text(10 if fails else 60, n), host)
        for n, (host, fails) in enumerate(pages)
    ]
    scored_df = quality.apply_quality_rules(make_df(spark, docs), F.col("source"))
    rows = scored_df.orderBy("doc_id").collect()

    failure_rates = plain.host_failure_rates(host_counts)
    majority_failed = {
        host
        for host, (n_failed, n_docs) in host_counts.items()
        if 2 * n_failed > n_docs
    }
    rejected = {host for host in majority_failed if failure_rates[host] > 0.5}
    assert set() < rejected < majority_failed
    assert {row.host: row.host_failure_rate for row in rows} == pytest.approx(
        failure_rates
    )
    assert [row.kept for row in rows] == [
        not fails and h not in rejected for h, fails in pages
    ]


def test_signals_are_exact_under_hash_collisions_without_python_udfs(
    spark, monkeypatch
):
    monkeypatch.setattr(quality.F, "xxhash64", lambda window: F.lit(-1).cast("bigint"))
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abcde"), n_words)) for n_words in range(40)]
    signals = quality.text_signals(
        make_df(spark, enumerate(texts)).select("doc_id", "text")
    )
    actual = (
        signals.orderBy("doc_id").drop("doc_id", "n_exclamations", "n_lines").collect()
    )
    assert actual == list(map(plain.quality_signals, texts))
    assert "Python" not in signals._jdf.queryExecution().executedPlan().toString()
