"""Apply the progress rule to whole chains.

The rule is sequential, but can be evaluated without a loop. Up to a chain's terminal page, the
expected size is the first advertised size and the record count is a sum over the pages that
advertise one. Both are prefix aggregates, so even a very long chain is processed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.functions import progress as rule
from sheafline.functions.text import empty_to_null, null_to_zero
from sheafline.operators.skew import (
    Ordering,
    first_non_null,
    last_non_null,
    with_prefix_aggregates,
    top_row_per_key,
    total,
    rebalance_if_sparse,
)
from sheafline.protocol import CHAIN_KEY, PAGE_KEY

RULE_INPUT_COLUMNS = ("n_records", "next_token", "list_cursor", "list_size")

# A block holds 4,096 consecutive page numbers, or 65,536 consecutive response ids of one page.
_PAGE_BLOCK_BITS = 12
_RESPONSE_BLOCK_BITS = 16


def dense_page_ordering() -> Ordering:
    """Return the ordering for pages whose numbers are unique within a chain and known to be dense."""
    return Ordering(
        CHAIN_KEY, ["page_seq"], [F.shiftright("page_seq", _PAGE_BLOCK_BITS)]
    )


def page_ordering(page_log: DataFrame) -> Ordering:
    """Return the ordering for logged pages, whose numbers are unique within a chain."""
    return rebalance_if_sparse(dense_page_ordering(), page_log)


def response_ordering(responses: DataFrame) -> Ordering:
    """Return the ordering for responses, any number of which may share a page number."""
    response_block = F.struct(
        "page_seq", F.shiftright("response_id", _RESPONSE_BLOCK_BITS)
    )
    blocks = [*dense_page_ordering().blocks, response_block]
    return rebalance_if_sparse(
        Ordering(CHAIN_KEY, ["page_seq", "response_id"], blocks), responses
    )


def deduplicate_pages(page_log: DataFrame, *columns: str) -> DataFrame:
    """Select the page key and the given columns from the page log, dropping duplicate rows."""
    return page_log.select(*PAGE_KEY, *columns).distinct()


def apply_progress_rule(
    pages: DataFrame,
    ordering: Ordering,
    *,
    repaired: bool = False,
    start: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Apply the progress rule to deduplicated pages, in order.

    Adds each page's ``outcome``, its 1-based position in the chain (``place``), and the state after
    it: ``seen``, ``expected`` and ``resume``. ``resume`` holds the next token to send, with the
    cursor and size of the page that returned it. The same three columns suffixed with ``_before``
    hold the state before the page, and ``current_size`` is the count passed to the next request.
    These values are undefined after a chain's terminal page; see :func:`truncate_at_chain_end` and
    :func:`chain_states`.

    Under the ``repaired`` rule a single-page list completes, and a short page is excluded from
    later counts because it will be refetched. ``start`` is the record count and expected size that
    the chains had reached before these pages.
    """
    size = rule.advertised_size()
    is_counted = rule.should_follow_token() if repaired else size.isNotNull()
    token = F.struct(
        F.col("next_token").alias("token"),
        F.col("list_cursor").alias("token_cursor"),
        F.col("list_size").alias("token_size"),
    )
    pages = with_prefix_aggregates(
        pages,
        ordering,
        place=total(F.lit(1)),
        seen_before=total(F.when(is_counted, F.col("n_records"))),
        expected_before=first_non_null(size),
        resume_before=last_non_null(F.when(rule.should_follow_token(), token)),
    )

    start_seen, start_expected = start or (F.lit(0), F.lit(None))
    seen = start_seen + null_to_zero("seen_before")
    expected = F.coalesce(start_expected, "expected_before")
    next_state = (rule.repaired_step if repaired else rule.step)(seen, expected)
    return pages.withColumns(
        {
            "place": null_to_zero("place") + 1,
            "seen_before": seen,
            "expected_before": expected,
            **next_state,
            "resume": F.coalesce(
                F.when(next_state["outcome"] == rule.CONTINUE, token), "resume_before"
            ),
            "current_size": F.when(is_counted, next_state["seen"]).otherwise(seen),
        }
    )


def get_rule_input_columns(repaired: bool) -> tuple[str, ...]:
    """Return the page columns required by the strict or the repaired rule."""
    return (
        (*RULE_INPUT_COLUMNS, "page_status", "error_code")
        if repaired
        else RULE_INPUT_COLUMNS
    )


def apply_progress_rule_to_log(
    page_log: DataFrame, *, repaired: bool = False
) -> DataFrame:
    """Deduplicate a page log and run :func:`apply_progress_rule` on it."""
    pages = deduplicate_pages(page_log, *get_rule_input_columns(repaired))
    return apply_progress_rule(pages, page_ordering(page_log), repaired=repaired)


def is_terminal_outcome(outcome_col: str = "outcome") -> Column:
    """Return a condition that is true if the outcome ends its chain."""
    return F.col(outcome_col).isin(*rule.TERMINAL_OUTCOMES)


def truncate_at_chain_end(evaluated_pages: DataFrame) -> DataFrame:
    """Keep each chain's pages up to and including its first terminal page."""
    position = F.col("place")
    end_pos = F.coalesce(
        F.min(F.when(is_terminal_outcome(), position)), F.max(position)
    ).alias("last_place")
    # Replicate the end position to every block so that a long chain never lands in one partition.
    blocks = F.explode(
        F.sequence(F.lit(0), F.shiftright("last_place", _PAGE_BLOCK_BITS))
    )
    chain_ends = (
        evaluated_pages.groupBy(*CHAIN_KEY).agg(end_pos).withColumn("block", blocks)
    )
    with_blocks = evaluated_pages.withColumn(
        "block", F.shiftright(position, _PAGE_BLOCK_BITS)
    )
    truncated = with_blocks.join(chain_ends, [*CHAIN_KEY, "block"]).where(
        position <= F.col("last_place")
    )
    return truncated.drop("block", "last_place")


def compute_page_outcomes(page_log: DataFrame, *, repaired: bool = False) -> DataFrame:
    """Return the outcome and resulting state of each logged page, up to the end of its chain."""
    evaluated_pages = apply_progress_rule_to_log(page_log, repaired=repaired)
    return truncate_at_chain_end(evaluated_pages).select(
        *PAGE_KEY, "outcome", "seen", "expected"
    )


def chain_states(evaluated_pages: DataFrame) -> DataFrame:
    """Return each chain's state at its first terminal page, or at its last page if it has none."""
    pages = evaluated_pages.select(
        *CHAIN_KEY,
        F.col("outcome").alias("state"),
        F.col("place").alias("n_pages"),
        "seen",
        "expected",
        F.col("page_seq").alias("last_page_seq"),
        F.col("list_cursor").alias("last_cursor"),
        F.col("list_size").alias("last_size"),
        empty_to_null("next_token").alias("last_token"),
        "resume.*",
        "current_size",
    )
    is_terminal = is_terminal_outcome("state")
    sort_key = F.when(is_terminal, -F.col("n_pages")).otherwise(F.col("n_pages"))
    return top_row_per_key(pages, CHAIN_KEY, is_terminal, sort_key)


def with_pending_chains(states: DataFrame, known_chains: DataFrame) -> DataFrame:
    """Add a ``pending`` state row for each known chain that has no pages yet."""
    counters = ("n_pages", "seen", "current_size")
    return (
        states.join(known_chains.select(*CHAIN_KEY).distinct(), list(CHAIN_KEY), "full")
        .withColumn("state", F.coalesce("state", F.lit(rule.PENDING)))
        .withColumns({counter: null_to_zero(counter) for counter in counters})
    )


def get_drifted_chains(states: DataFrame) -> DataFrame:
    """Return the chains terminated by list size drift, with the offending page and its list size."""
    return states.where(F.col("state") == rule.DRIFT).select(
        *CHAIN_KEY,
        F.col("last_page_seq").alias("page_seq"),
        "seen",
        "expected",
        F.col("last_size").alias("list_size"),
    )


def compute_running_progress(page_log: DataFrame) -> DataFrame:
    """Compute the running record count at every page, including pages past the end of a chain.

    Only pages that advertise the chain's first size are ``counted``.
    """
    size = rule.advertised_size()
    ordering = page_ordering(page_log)
    pages = deduplicate_pages(page_log, "n_records", "list_size")
    with_expected = with_prefix_aggregates(
        pages, ordering, expected=first_non_null(size)
    )
    with_expected = with_expected.withColumn("expected", F.coalesce("expected", size))
    is_counted = (size == F.col("expected")).eqNullSafe(True)
    n_counted = F.when(is_counted, null_to_zero("n_records")).otherwise(0)
    return with_prefix_aggregates(
        with_expected, ordering, seen=total(n_counted)
    ).select(
        *PAGE_KEY,
        "expected",
        is_counted.alias("counted"),
        (null_to_zero("seen") + n_counted).alias("seen"),
    )


def find_size_drift(page_log: DataFrame) -> DataFrame:
    """Find every page whose advertised size differs from the first one in its chain."""
    pages = deduplicate_pages(page_log.where(F.col("list_size") != 0), "list_size")
    return (
        with_prefix_aggregates(
            pages, page_ordering(page_log), expected=first_non_null(F.col("list_size"))
        )
        .where(F.col("list_size") != F.col("expected"))
        .select(*PAGE_KEY, "expected", "list_size")
        .withColumn("size_change", F.try_subtract("list_size", "expected"))
    )
