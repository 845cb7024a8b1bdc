"""State transitions for a pagination chain, applied one page at a time.

A chain's state consists of ``seen``, the running record count, and ``expected``, the advertised
size of the complete list. The first matching condition determines the page's outcome:

========  ================================================  =====================================
retry     the page advertises no list size                  state unchanged; retry the request
drift     the list size differs from ``expected``           state unchanged; end the chain
continue  the page has a resumption token                   count its records; follow the token
complete  the updated ``seen`` equals ``expected``          end the chain; the set is complete
short     the updated ``seen`` differs from ``expected``    count its records; retry the request
========  ================================================  =====================================

The expressions read the page columns ``n_records``, ``next_token`` and ``list_size``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheafline.functions.text import null_to_empty, null_to_zero
from sheafline.protocol import NO_RECORDS_MATCH

RETRY = "retry"
DRIFT = "drift"
CONTINUE = "continue"
COMPLETE = "complete"
SHORT = "short"
PENDING = "pending"

TERMINAL_OUTCOMES = (DRIFT, COMPLETE)
NEEDS_REQUEST = (PENDING, RETRY, CONTINUE, SHORT)


def advertised_size() -> Column:
    """Return the list size advertised by the page, or null if it is missing or 0."""
    return F.nullif("list_size", F.lit(0))


def has_token() -> Column:
    """Check whether the page has a resumption token. Never null."""
    return null_to_empty("next_token") != ""


def should_follow_token() -> Column:
    """Check whether the page has both a resumption token and a list size. Never null."""
    return has_token() & advertised_size().isNotNull()


def is_single_page_list() -> Column:
    """Check for an unpaginated list: no list size, and either a valid last page or an empty set."""
    is_valid_last_page = (F.col("page_status") == "ok") & ~has_token()
    is_empty_set = F.col("error_code").eqNullSafe(NO_RECORDS_MATCH)
    return advertised_size().isNull() & (is_valid_last_page | is_empty_set)


def step(seen: Column, expected: Column) -> dict[str, Column]:
    """Apply a page to the chain state, returning ``outcome`` and the new ``seen`` and ``expected``."""
    list_size = advertised_size()
    next_expected = F.coalesce(expected, list_size)
    next_seen = F.try_add(seen, null_to_zero("n_records"))
    outcome = (
        F.when(list_size.isNull(), RETRY)
        .when(list_size != next_expected, DRIFT)
        .when(has_token(), CONTINUE)
        .when(next_seen == list_size, COMPLETE)
        .otherwise(SHORT)
    )
    return {
        "outcome": outcome,
        "seen": F.when(list_size == next_expected, next_seen).otherwise(seen),
        "expected": next_expected,
    }


def repaired_step(seen: Column, expected: Column) -> dict[str, Column]:
    """Like :func:`step`, but a single-page list completes a chain with no expected size yet."""
    strict_state = step(seen, expected)
    is_single_page = expected.isNull() & is_single_page_list()
    return {
        **strict_state,
        "outcome": F.when(is_single_page, COMPLETE).otherwise(strict_state["outcome"]),
        "seen": F.when(is_single_page, null_to_zero("n_records")).otherwise(
            strict_state["seen"]
        ),
    }
