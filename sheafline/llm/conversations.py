"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

Only compact turn metadata is sorted. It is split into bounded-length *segments* (the ``stretch``
column); a typical conversation has just one. The distinct signatures of all segments are solved on
a directed acyclic word graph (:mod:`sheafline.llm.dawg`), range-partitioned across tasks by suffix.
A non-final segment is solved for every possible end state, and the minimum-cost path through a
conversation is then computed from those costs alone.

Texts are shuffled only to be joined to their edits. Short conversations are collected into one row,
while long ones are joined turn by turn to spread them across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sheafline.llm import dawg
from sheafline.llm.dawg import EditCosts, SuffixGraph
from sheafline.llm.frames import join_sparse
from sheafline.operators.sieve import BloomFilter
from sheafline.operators.skew import in_sequence, skew_join, quantile_blocks
from sheafline.sources.scratch import materialize

DEFECT_TYPES = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"

# Turns that tie on these columns are ordered by text.
_POSITION_KEY = ["conv_id", "turn", "role"]
_TURN_KEY = [*_POSITION_KEY, "digest"]
_SEGMENT_KEY = ["conv_id", "stretch"]

# A conversation is collected into one row only if it is a single segment of at most this many bytes.
_GATHERED_BYTES = 2**20

_SOLUTION_SCHEMA = pa.schema(
    {
        "signature": pa.string(),
        "entry": pa.int32(),
        "cost": pa.int64(),
        "edits": pa.string(),
    }
)


@dataclass(frozen=True)
class RepairResult:
    """The result of :func:`repair_conversations`.

    :attr:`turns` holds the repaired conversations. Each one is either in ``gathered``, as a single
    bounded-size row with ``conv_id`` and an array of ``turns``, or in ``scattered``, with one row
    per turn. Conversation-level processing of ``gathered`` needs no further shuffle.

    ``audits`` has one row per conversation: ``gaps`` (turn numbers missing between the first and
    the last), a row count for each of the :data:`DEFECT_TYPES`, ``illegal`` (invalid role
    transitions between adjacent turns), the ``cost``, and the ``audit``, one letter per edit in order.
    """

    gathered: DataFrame
    scattered: DataFrame
    audits: DataFrame

    @property
    def turns(self) -> DataFrame:
        """One row per repaired turn, with the ``edit`` that produced it (K, R or I).

        Also includes ``conv_id``, ``turn`` (renumbered from 0), ``role``, ``text`` and ``source_turn``.
        """
        return self.gathered.select("conv_id", F.inline("turns")).unionByName(
            self.scattered
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Roles are
    matched by their first letter. A turn is *blank* if its text is whitespace, otherwise a
    *duplicate* if its role and text occurred earlier, otherwise *truncated* unless it ends in one of
    ``.!?``. The edits are keep (K), reassign the role (R), delete (D) and insert an empty turn (I).
    Blank and duplicate turns are always deleted. Ties between minimum-cost repairs are broken by
    taking the lexicographically smallest edit sequence.

    A null role or text is treated as empty. Null turn numbers sort first, rows with the same number
    are ordered by role and text, and repeated rows count as duplicates. Rows with a null id form one
    conversation, and ``gaps`` is null on 64-bit overflow. Empty input gives empty results. Texts and
    conversations may be of any length; a text is shuffled only once, to be joined to its edit.
    """
    turns = _add_turn_metadata(turns)
    ordered = _deduplicate_and_order_turns(turns)
    segments = materialize(
        _build_segments(_flag_defects(ordered)), "conversation-stretches"
    )
    edits = materialize(_select_best_edits(segments, costs), "conversation-edits")
    conv_key = F.struct("conv_id")
    oversized_filter = BloomFilter(
        materialize(
            _find_oversized_conversations(segments), "long-conversations"
        ).select(conv_key)
    )
    return RepairResult(
        _repair_turns_by_collect(oversized_filter.others(turns, conv_key), edits),
        _repair_turns_by_join(
            *(
                oversized_filter.suspects(df, conv_key)
                for df in (turns, segments, edits)
            )
        ),
        _build_audits(segments, edits, _count_turn_gaps(ordered), costs),
    )


def _add_turn_metadata(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select("conv_id", F.col("turn").cast("bigint"), role, text)
    return normalized.withColumn("digest", F.unhex(F.sha1("text")))


def _deduplicate_and_order_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate and order turns, adding ``n_copies``. Texts are joined in only to break ties."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1)).alias("ending")
    n_bytes = F.max(
        F.octet_length("role").cast("bigint") + F.octet_length("text")
    ).alias("n_bytes")
    distinct_turns = turns.groupBy(*_TURN_KEY, last_char).agg(
        F.count("*").alias("n_copies"), n_bytes
    )
    distinct_turns = materialize(distinct_turns, "distinct-turns")

    position_key = F.struct(*_POSITION_KEY)
    tie_filter = BloomFilter(
        distinct_turns.groupBy(*_POSITION_KEY)
        .count()
        .where(F.col("count") > 1)
        .select(position_key)
    )
    join_key = F.struct(*_TURN_KEY).alias("key")
    tied_texts = (
        tie_filter.suspects(turns, position_key)
        .select(join_key, "text")
        .dropDuplicates(["key"])
    )
    with_texts = join_sparse(
        distinct_turns.select("*", join_key),
        materialize(tied_texts, "tied-turns"),
        "left",
    )
    return in_sequence(with_texts.drop("key"), *_POSITION_KEY, "text").drop("text")


def _flag_defects(ordered: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the defect type of each row's first occurrence."""
    keyed = ordered.withColumn("key", F.struct("conv_id", "role", "digest"))
    occurrences = keyed.groupBy("key").agg(
        F.min("_seq").alias("first"), F.count("*").alias("n_uses")
    )
    repeated = materialize(occurrences.where(F.col("n_uses") > 1), "repeated-turns")
    defect = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("_seq") > F.col("first"), "duplicate")
        .when(~F.col("ending").isin(*".!?"), "truncated")
    )
    return join_sparse(keyed, repeated, "left").withColumn("fault", defect)


def _build_segments(flagged: DataFrame) -> DataFrame:
    """Group turns into segments, each with its ``rows``, ``symbols`` and ``n_bytes``.

    Extra copies of a row get no symbol. They are always deleted, which affects no other edit.
    """

    def encode_turn(row: Column) -> Column:
        initial = _role_initial(row)
        role = F.when(initial.isin(*"sua"), initial).otherwise(dawg.OTHER_ROLE)
        defect_symbol = F.when(row["fault"] == "truncated", F.upper(role)).otherwise(
            dawg.UNFIT
        )
        return F.when(row["fault"].isNull(), role).otherwise(defect_symbol)

    row = F.struct("_seq", "turn", "role", "digest", "n_copies", "fault")
    grouped = flagged.groupBy("conv_id", quantile_blocks()[-1].alias("stretch"))
    rows = F.sort_array(F.collect_list(row)).alias("rows")
    segments = grouped.agg(rows, F.sum("n_bytes").alias("n_bytes"))
    return segments.withColumn(
        "symbols", F.array_join(F.transform("rows", encode_turn), "")
    )


def _role_initial(row: Column) -> Column:
    return row["role"].substr(1, 1)


def solve_signatures(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the ``cost`` and ``edits`` for each distinct ``signature`` and ``entry`` state.

    Signatures are globally sorted by suffix, so each graph node is built once. The exception is a
    suffix that spans a partition boundary, whose nodes are built by both adjacent tasks.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixGraph(costs)
        for batch in batches:
            nodes = (
                (signature, graph.add(signature))
                for signature in batch["signature"].to_pylist()
            )
            rows = [
                {
                    "signature": signature,
                    "entry": state,
                    "cost": cost,
                    "edits": node.audit(state),
                }
                for signature, node in nodes
                for state, (cost, _) in enumerate(node.best)
                if cost < math.inf
            ]
            yield pa.RecordBatch.from_pylist(rows, _SOLUTION_SCHEMA)

    sort_key = F.reverse("signature")
    sorted_by_suffix = (
        signatures.distinct()
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
    )
    return sorted_by_suffix.mapInArrow(
        solve_partition, from_arrow_schema(_SOLUTION_SCHEMA)
    )


def _select_best_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's ``entry`` state, ``cost`` and ``edits`` on the minimum-cost path.

    ``start`` is the number of repaired turns that precede the segment.
    """
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy("stretch")
    annotated = segments.select(
        *_SEGMENT_KEY,
        "symbols",
        F.lead("stretch").over(ordered_window).isNull().alias("is_last"),
        (F.count("*").over(conv_window) == 1).alias("is_whole"),
    )
    sinks = F.when(F.col("is_last"), F.lit([dawg.END_SYMBOL])).otherwise(
        F.lit([*map(str, dawg.STATES)])
    )
    candidates = annotated.withColumn("sink", F.explode(sinks))
    candidates = candidates.withColumn("signature", F.concat("symbols", "sink"))
    solutions = materialize(
        solve_signatures(candidates.select("signature"), costs), "solved-signatures"
    )
    options = skew_join(candidates, solutions, ["signature"])

    # No edit sequence of a segment is a prefix of another, so ties can be broken within the segment.
    rank = F.row_number().over(
        Window.partitionBy(*_SEGMENT_KEY, "entry").orderBy("edits")
    )
    option_key = [*_SEGMENT_KEY, "entry", "sink"]
    multi_segment = options.where(~F.col("is_whole"))
    ranked = multi_segment.select(*option_key, "cost", rank.alias("rank"))
    best_paths = ranked.groupBy("conv_id").applyInArrow(
        _find_min_cost_path, ranked.schema
    )
    single_segment = options.where(F.col("is_whole") & (F.col("entry") == dawg.START))
    selected = single_segment.unionByName(
        skew_join(multi_segment, best_paths, option_key, "left_semi")
    )

    n_turns = F.length(F.replace("edits", F.lit(dawg.DELETE)))
    start = (F.sum(n_turns).over(ordered_window) - n_turns).alias("start")
    return selected.select(*_SEGMENT_KEY, "entry", "cost", "edits", start)


def _find_min_cost_path(options: pa.Table) -> pa.Table:
    """Select one option per segment to form the minimum-cost path through a conversation."""
    options = options.sort_by([("stretch", "descending")])
    columns = (
        options[name].to_pylist()
        for name in ("stretch", "entry", "sink", "cost", "rank")
    )
    best_by_segment = [{dawg.END_SYMBOL: (0,)}]
    current_segment = None
    for row_idx, (segment, entry, sink, cost, rank) in enumerate(
        zip(*columns, strict=True)
    ):
        if segment != current_segment:
            best_by_segment.append({})
            current_segment = segment
        next_best, best = best_by_segment[-2:]
        if sink in next_best:
            option = cost + next_best[sink][0], rank, row_idx, sink
            best[str(entry)] = min(best.get(str(entry), option), option)

    path_indices, state = [], str(dawg.START)
    for best in reversed(best_by_segment[1:]):
        *_, row_idx, state = best[state]
        path_indices.append(row_idx)
    return options.take(path_indices)


def _group_edits_by_row() -> Column:
    """Group a segment's edits by row, with preceding insertions. Trailing insertions come last."""
    return F.regexp_extract_all("edits", F.lit(f"{dawg.INSERT}*+.?"), 0)


def _count_turn_gaps(ordered: DataFrame) -> DataFrame:
    gaps = F.try_subtract(F.max("turn"), F.min("turn")) - (F.count_distinct("turn") - 1)
    gap_count = F.when(F.count("turn") > 0, gaps).otherwise(0)
    return ordered.groupBy("conv_id").agg(gap_count.alias("gaps"))


def _build_audits(
    segments: DataFrame, edits: DataFrame, gaps: DataFrame, costs: EditCosts
) -> DataFrame:
    def count_defects(defect: str) -> Column:
        def add_row_count(acc: Column, row: Column) -> Column:
            copy_defect = F.when(row["fault"] == "blank", "blank").otherwise(
                "duplicate"
            )
            n_copies = F.when(copy_defect == defect, row["n_copies"] - 1).otherwise(0)
            return acc + row["fault"].eqNullSafe(defect).cast("bigint") + n_copies

        return F.aggregate("rows", F.lit(0).cast("bigint"), add_row_count).alias(defect)

    def append_copy_deletes(row_edits: Column, n_copies: Column) -> Column:
        n_extra = F.coalesce(n_copies - 1, F.lit(0)).cast("int")
        return F.concat(row_edits, F.repeat(F.lit(dawg.DELETE), n_extra))

    def repeat_role_initial(row: Column) -> Column:
        return F.repeat(F.rpad(_role_initial(row), 1, " "), row["n_copies"].cast("int"))

    segment_stats = segments.select(
        *_SEGMENT_KEY,
        *map(count_defects, DEFECT_TYPES),
        F.col("rows.n_copies"),
        F.array_join(F.transform("rows", repeat_role_initial), "").alias("roles"),
    )
    audit = F.array_join(
        F.zip_with(_group_edits_by_row(), "n_copies", append_copy_deletes), ""
    )
    n_deleted_copies = (F.length("audit") - F.length("edits")).cast("bigint")
    # Only the audit and role strings, at one character per row, are collected per conversation.
    segment_strings = F.sort_array(
        F.collect_list(F.struct("stretch", "audit", "roles"))
    )
    conv_stats = (
        skew_join(segment_stats, edits, _SEGMENT_KEY)
        .withColumn("audit", audit)
        .groupBy("conv_id")
        .agg(
            *(F.sum(defect).alias(defect) for defect in DEFECT_TYPES),
            F.sum(F.col("cost") + costs.delete * n_deleted_copies).alias("cost"),
            segment_strings.alias("letters"),
        )
    )
    roles = F.array_join("letters.roles", "")
    n_valid_transitions = F.regexp_count(roles, F.lit("[sa](?=u)|u(?=a)"))
    return skew_join(conv_stats, gaps, ["conv_id"]).select(
        "conv_id",
        "gaps",
        *DEFECT_TYPES,
        (F.length(roles) - 1 - n_valid_transitions).cast("bigint").alias("illegal"),
        "cost",
        F.array_join("letters.audit", "").alias("audit"),
    )


def _find_oversized_conversations(segments: DataFrame) -> DataFrame:
    """Return the ids of conversations with multiple segments or too many bytes, and the null id."""
    is_oversized = (F.count("*") > 1) | (F.sum("n_bytes") > _GATHERED_BYTES)
    flagged = segments.groupBy("conv_id").agg(is_oversized.alias("is_long"))
    return flagged.where(F.col("is_long") | F.col("conv_id").isNull()).select("conv_id")


def _apply_edits(with_edits: DataFrame) -> DataFrame:
    """Return each segment's ``results``: new ``turn`` and ``role``, ``edit`` and source ``row``."""

    def apply_row_edits(row_edits: Column, row: Column) -> Column:
        def build_result(edit: Column) -> Column:
            return F.struct(
                edit.alias("edit"), F.when(edit != dawg.INSERT, row).alias("row")
            )

        return F.transform(
            F.regexp_extract_all(row_edits, F.lit(f"[^{dawg.DELETE}]"), 0), build_result
        )

    # User and assistant alternate from the entry state. A system turn takes an assistant position.
    first_result = F.get("results", 0)
    has_system = (
        (first_result["edit"] == dawg.KEEP)
        & (_role_initial(first_result["row"]) == "s")
    ).eqNullSafe(True)
    role_offset = ((F.col("entry") == dawg.AFTER_USER) | has_system).cast("int")

    def assign_turn_and_role(result: Column, index: Column) -> Column:
        expected_role = F.when((index + role_offset) % 2 == 0, "user").otherwise(
            "assistant"
        )
        role = F.when(result["edit"] == dawg.KEEP, result["row"]["role"]).otherwise(
            expected_role
        )
        return result.withField("turn", F.col("start") + index).withField("role", role)

    with_results = with_edits.withColumn(
        "results", F.flatten(F.zip_with(_group_edits_by_row(), "rows", apply_row_edits))
    )
    return with_results.select(
        "conv_id", F.transform("results", assign_turn_and_role).alias("results")
    )


def _repaired_turn_columns(result: Column, text: Column) -> list[Column]:
    return [
        result["turn"].alias("turn"),
        result["role"].alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        result["edit"].alias("edit"),
        result["row"]["turn"].alias("source_turn"),
    ]


def _repair_turns_by_collect(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Repair the ``turns`` of short conversations, whose sorted distinct rows form one segment."""
    rows = F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("rows")
    with_edits = turns.groupBy("conv_id").agg(rows).join(edits, "conv_id", "left")
    repaired = F.transform(
        "results",
        lambda result: F.struct(*_repaired_turn_columns(result, result.row.text)),
    )
    return _apply_edits(with_edits).select("conv_id", repaired.alias("turns"))


def _repair_turns_by_join(
    turns: DataFrame, segments: DataFrame, edits: DataFrame
) -> DataFrame:
    """Repair conversations of any length by joining each turn to its text individually."""
    results = _apply_edits(skew_join(segments, edits, _SEGMENT_KEY))
    exploded = results.select("conv_id", F.explode("results").alias("result"))
    result = F.col("result")
    # Deduplicating on the join key lets the deduplication and the join share one shuffle.
    texts = turns.select(F.struct(*_TURN_KEY).alias("key"), "text").dropDuplicates(
        ["key"]
    )
    # Inserted turns match no text. Key them by their new turn number to avoid skew.
    turn = F.when(result["edit"] == dawg.INSERT, result["turn"]).otherwise(
        result["row"]["turn"]
    )
    join_key = F.struct(
        "conv_id", turn.alias("turn"), "result.row.role", "result.row.digest"
    )
    with_texts = exploded.withColumn("key", join_key).join(texts, "key", "left")
    return with_texts.select("conv_id", *_repaired_turn_columns(result, F.col("text")))
