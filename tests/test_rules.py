"""Table-driven tests for the progress rule, retry rule and stop condition."""

from collections import defaultdict

import pytest

from sheafline.operators import attempts, progress
from tests.support.compare import collect_rows
from tests.support.tables import at, make_df

# Each case lists pages as (n_records, next_token, list_size), followed by the expected
# (outcomes, final count) under the strict rule and, if different, under the repaired rule.
CHAIN_CASES = {
    "normal": (
        [(2, "a", 5), (2, "b", 5), (1, "", 5)],
        ("continue continue complete", 5),
    ),
    "throttled": (
        [(2, "a", 3), (0, "", 0), (1, "", 3)],
        ("continue retry complete", 3),
    ),
    "drift": ([(2, "a", 5), (2, "b", 6), (1, "", 5)], ("continue drift", 2)),
    "full with a token": (
        [(2, "a", 2), (0, "", 2), (1, "", 2)],
        ("continue complete", 2),
    ),
    "single page": ([(2, "", None)], ("retry", 0), ("complete", 2)),
    "false completion": (
        [(2, "a", 4), (1, "", 4), (1, "", 4)],
        ("continue short complete", 4),
        ("continue short short", 3),
    ),
    "overshoot": (
        [(2, "a", 5), (2, "", 5), (2, "", 5)],
        ("continue short short", 6),
        ("continue short short", 4),
    ),
}

# Maps the HTTP statuses of a request's attempts to (result, deciding attempt, backoff seconds).
REQUEST_CASES = {
    (200,): ("ok", 1, 0),
    (200, 503, 200): ("ok", 1, 0),
    (503, None, 503, 200): ("ok", 4, 20),
    (503, 503, 503, 503, 503, 200): ("http_error", 5, 75),
    (503, None, None, None, None): ("transport_error", 5, 5),
    (503, 503): ("open", None, 15),
}


@pytest.mark.parametrize("repaired", [False, True])
@pytest.mark.parametrize("spacing", [1, 100_000])
def test_progress_rule(spark, repaired, spacing):
    log = [
        {
            "harvest_id": 1,
            "set_spec": name,
            "page_seq": page_index * spacing,
            "page_status": "ok",
            **dict(zip(("n_records", "next_token", "list_size"), page, strict=True)),
        }
        for name, (pages, *_) in CHAIN_CASES.items()
        for page_index, page in enumerate(pages)
    ]
    outcomes_df = progress.compute_page_outcomes(
        make_df(spark, "page_log", log * 2), repaired=repaired
    )
    actual = defaultdict(list)
    for row in collect_rows(outcomes_df.orderBy("page_seq")):
        actual[row["set_spec"]].append(row)
    for name, (_, *expected) in CHAIN_CASES.items():
        labels = " ".join(row["outcome"] for row in actual[name])
        assert (labels, actual[name][-1]["seen"]) == expected[
            -1 if repaired else 0
        ], name


def test_retry_rule(spark):
    log = [
        {
            "harvest_id": 1,
            "set_spec": "a",
            "page_seq": page,
            "attempt": attempt,
            "http_status": code,
        }
        for page, statuses in enumerate(REQUEST_CASES)
        for attempt, code in enumerate(statuses, 1)
    ]
    resolved_df = attempts.resolve_attempts(make_df(spark, "fetch_attempts", log * 2))
    actual = (
        resolved_df.orderBy("page_seq")
        .select("result", "deciding_attempt", "backoff_s")
        .collect()
    )
    assert [tuple(row) for row in actual] == list(REQUEST_CASES.values())


def test_gap_of_exactly_five_minutes_does_not_split_session(spark):
    offsets_s = [0, 300, 600.000001, 700]
    log = [{"harvest_id": 1, "started_at": at(offset)} for offset in offsets_s]
    sessions = collect_rows(
        attempts.sessionize_attempts(make_df(spark, "fetch_attempts", log))
    )
    session_bounds = sorted(
        (row["first_started_at"], row["last_started_at"]) for row in sessions
    )
    assert session_bounds == [(at(0), at(300)), (at(600.000001), at(700))]
