"""Tests for conversation repair. All chat turns are synthetic test data."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from sheafline.llm import conversations, dawg, jobs
from sheafline.llm.conversations import repair_conversations
from sheafline.operators import skew
from sheafline.sources.published import read_published
from tests.llm import dialogues
from tests.llm.corpus import make_df, read_rows, write_corpus
from tests.support.compare import assert_same_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def turns_from_signature(symbols):
    """Build (role, text) turns that match the given signature."""
    return [
        (
            ROLES[symbol.lower()],
            "" if symbol == "x" else f"Line {i}" + "." * symbol.islower(),
        )
        for i, symbol in enumerate(symbols)
    ]


def test_suffix_graph_matches_reference_for_all_short_signatures():
    signatures = (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUAx", repeat=length)
    )
    graph = dawg.SuffixGraph()
    for signature in sorted(signatures, key=lambda signature: signature[::-1]):
        node = graph.add(signature + dawg.END_SYMBOL)
        actual = node.best[dawg.START][0], node.audit(dawg.START)
        assert (
            actual
            == dialogues.find_min_cost_repair(turns_from_signature(signature))[:2]
        )
    assert graph.n_nodes == sum(7**length for length in range(5))


def test_shared_suffix_reuses_nodes():
    graph = dawg.SuffixGraph()
    suffix = "ua" * 500 + dawg.END_SYMBOL
    for prefix in ("", "a", "s", "xs"):
        graph.add(prefix + suffix)
    assert graph.n_nodes == len(suffix) + 3


def test_custom_edit_costs_change_repair():
    assert dawg.SuffixGraph().add("uau$").audit(dawg.START) == "KKKI"
    assert (
        dawg.SuffixGraph(dawg.EditCosts(insert=9)).add("uau$").audit(dawg.START)
        == "KKD"
    )
    with pytest.raises(ValueError, match="insertion"):
        dawg.SuffixGraph(dawg.EditCosts(insert=0))


def test_conversation_report_matches_reference(spark, any_corpus):
    turns = read_rows(any_corpus, "conversations", "conv_id", "turn", "role", "text")
    assert_same_rows(
        jobs.conversation_report(spark, any_corpus).collect(), dialogues.audits(turns)
    )


def test_multi_segment_conversations_match_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_QUANTILE_BLOCK_BITS", 2)
    rng = random.Random(0)
    turns = [
        (conv_id, rng.choice([None, *[i] * 8, i // 2]), *row)
        for conv_id in range(300)
        for i, row in enumerate(
            turns_from_signature(rng.choices("suuuaaaoSUAx", k=rng.randrange(30)))
        )
        for _ in range(rng.choice([1] * 8 + [2, 3]))
    ]
    report = jobs.conversation_report(
        spark, write_corpus(tmp_path, conversations=turns)
    )
    assert_same_rows(report.collect(), dialogues.audits(turns))


def test_single_row_and_distributed_repairs_match_reference(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_GATHERED_BYTES", 100)
    rng = random.Random(1)
    turns = [
        (conv_id or None, rng.choice([None, *[i] * 4, i // 2]), *row)
        for conv_id in range(200)
        for i, row in enumerate(
            turns_from_signature(rng.choices("suuuaaaoSUAx", k=rng.randrange(16)))
        )
        for _ in range(rng.choice([1] * 4 + [2, 3]))
    ]
    repair = repair_conversations(make_df(spark, turns, "conversations").repartition(3))
    assert_same_rows(
        jobs.build_audits_with_digests(repair).collect(), dialogues.audits(turns)
    )
    sizes = [
        sum(len(turn.text) for turn in row.turns) for row in repair.gathered.collect()
    ]
    assert 50 < len(sizes) < 150
    assert max(sizes) <= 100


def test_publishes_repaired_turns_with_lineage(spark, tmp_path):
    turns = [(1, 10 * i, *row) for i, row in enumerate(turns_from_signature("saxuo"))]
    jobs.conversation_report(
        spark, write_corpus(tmp_path, conversations=turns), f"{tmp_path}/out"
    )
    assert read_published(spark, f"{tmp_path}/out/conversations").orderBy(
        "turn"
    ).collect() == [
        (1, 0, "system", "Line 0.", "K", 0),
        (1, 1, "user", "", "I", None),
        (1, 2, "assistant", "Line 1.", "K", 10),
        (1, 3, "user", "Line 3.", "K", 30),
        (1, 4, "assistant", "Line 4.", "R", 40),
    ]


def test_large_conversation_is_distributed_across_partitions(spark, settings):
    n_turns, n_duplicates = 60_000, 30_000
    turn_index = F.greatest(F.col("id"), F.lit(0))
    turns = spark.range(-n_duplicates, n_turns).select(
        F.lit(1).alias("conv_id"),
        (turn_index * 10**9).alias("turn"),
        F.when(turn_index % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.format_string("Line %d.", turn_index).alias("text"),
    )
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark_conf):
        repair = repair_conversations(turns)
        same_position_df = repair.turns.where(
            F.col("source_turn") == F.col("turn") * 10**9
        )
        partition_sizes = [
            n
            for _, n in same_position_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == n_turns > 4 * max(partition_sizes)
    audit = repair.audits.first()
    assert (audit.cost, audit.audit) == (
        4 * n_duplicates,
        "K" + "D" * n_duplicates + "K" * (n_turns - 1),
    )


def test_internal_column_name_collisions_do_not_affect_repair(spark):
    turns = make_df(spark, [(1, 0, "user", "Hello?")], "conversations")
    colliding_columns = dict.fromkeys(
        ["digest", "_seq", "fault", "audit", "cost"], F.lit("x")
    )
    assert (
        repair_conversations(turns.withColumns(colliding_columns)).audits.first().audit
        == "KI"
    )
