"""Harvest audits: consistency checks within each log and reconciliation across logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.functions import progress as rule
from sheafline.functions.findings import collect_triggered_checks
from sheafline.functions.text import cleaned, null_to_empty, null_to_zero
from sheafline.functions.times import SECONDS_PER_DAY, millis_between, time_bucket
from sheafline.operators.attempts import succeeded
from sheafline.operators.bodies import OK
from sheafline.operators.progress import (
    RULE_INPUT_COLUMNS,
    deduplicate_pages,
    page_ordering,
)
from sheafline.operators.skew import (
    Ordering,
    highest,
    last_non_null,
    with_prefix_aggregates,
    skew_join,
    total,
)
from sheafline.protocol import (
    ATTEMPT_KEY,
    BAD_RESUMPTION_TOKEN,
    CHAIN_KEY,
    PAGE_KEY,
    RAW_FORMAT,
)


def audit_paging(page_log: DataFrame) -> DataFrame:
    """Return one row per page and pagination violation.

    ``token_break``: the request did not send the token expected after the previous page.
    ``token_loop``: the response returned a token that its chain has already sent.
    ``cursor_jump``: the cursor does not continue from where the previous page ended.
    """
    pages = deduplicate_pages(
        page_log, "request_token", *RULE_INPUT_COLUMNS
    ).withColumns(
        {name: null_to_empty(name) for name in ("request_token", "next_token")}
    )
    next_request_token = F.when(
        rule.should_follow_token(), F.col("next_token")
    ).otherwise(F.col("request_token"))
    expected = pages.select(
        *CHAIN_KEY,
        F.try_add("page_seq", F.lit(1)).alias("page_seq"),
        next_request_token.alias("token_due"),
        F.when(
            rule.should_follow_token(),
            F.try_add("list_cursor", null_to_zero("n_records")),
        ).alias("cursor_due"),
    )
    first_sent = pages.groupBy(
        *CHAIN_KEY, F.col("request_token").alias("next_token")
    ).agg(F.min("page_seq").alias("first_sent"))
    expected_token = F.when(F.col("page_seq") == 0, "").otherwise(F.col("token_due"))
    checks = {
        "token_break": F.col("request_token") != expected_token,
        "token_loop": rule.has_token() & (F.col("first_sent") <= F.col("page_seq")),
        "cursor_jump": F.col("list_cursor") != F.col("cursor_due"),
    }
    joined = pages.join(expected, list(PAGE_KEY), "left")
    joined = skew_join(joined, first_sent, [*CHAIN_KEY, "next_token"], "left")
    return joined.select(
        *PAGE_KEY, F.explode(collect_triggered_checks(checks)).alias("finding")
    )


def find_page_gaps(page_log: DataFrame) -> DataFrame:
    """Find each chain's ranges of missing page numbers between 0 and its highest logged page."""
    pages = deduplicate_pages(page_log.where(F.col("page_seq") >= 0))
    first_missing = F.coalesce("previous", F.lit(-1)) + 1
    return (
        with_prefix_aggregates(
            pages, page_ordering(page_log), previous=highest(F.col("page_seq"))
        )
        .where(first_missing < F.col("page_seq"))
        .select(
            *CHAIN_KEY,
            first_missing.alias("first_missing"),
            (F.col("page_seq") - 1).alias("last_missing"),
            (F.col("page_seq") - first_missing).alias("n_missing"),
        )
    )


def find_retry_episodes(page_log: DataFrame) -> DataFrame:
    """Find sequences of consecutive pages with no advertised size and whether the chain recovered."""
    pages = deduplicate_pages(page_log, "logged_at", "page_status", "list_size")
    is_retry = rule.advertised_size().isNull()
    # Gaps and islands: an episode and the page ending it share the count of earlier pages with a size.
    with_episode = with_prefix_aggregates(
        pages, page_ordering(page_log), episode=total(F.when(~is_retry, 1))
    )
    return (
        with_episode.groupBy(*CHAIN_KEY, "episode")
        .agg(
            F.min(F.when(is_retry, F.col("page_seq"))).alias("first_page_seq"),
            F.max(F.when(is_retry, F.col("page_seq"))).alias("last_page_seq"),
            F.count_if(is_retry).alias("n_pages"),
            F.count_if(is_retry & (F.col("page_status") == OK)).alias("n_ok"),
            F.min(F.when(is_retry, F.col("logged_at"))).alias("first_logged_at"),
            F.max(F.when(is_retry, F.col("logged_at"))).alias("last_logged_at"),
            F.bool_or(~is_retry).alias("recovered"),
        )
        .where(F.col("n_pages") > 0)
        .drop("episode")
    )


def estimate_token_lifetimes(page_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each endpoint's maximum accepted and minimum rejected resumption token age.

    A page counts only if it sent the latest token that its chain followed. Token age is the time
    between the two log lines, in whole seconds; lines logged out of order are excluded.
    """
    pages = deduplicate_pages(
        page_log,
        "logged_at",
        "request_token",
        "page_status",
        "error_code",
        *RULE_INPUT_COLUMNS,
    )
    last_issued = last_non_null(
        F.when(rule.should_follow_token(), F.struct("next_token", "logged_at"))
    )
    token_uses = (
        with_prefix_aggregates(pages, page_ordering(page_log), issued=last_issued)
        .withColumn(
            "age_s", F.floor(millis_between("issued.logged_at", "logged_at") / 1000)
        )
        .where(
            (F.col("request_token") == F.col("issued.next_token"))
            & (F.col("age_s") >= 0)
        )
    )
    is_accepted = F.col("page_status") == OK
    is_rejected = F.col("error_code") == BAD_RESUMPTION_TOKEN
    return (
        skew_join(token_uses, runs, ["harvest_id"])
        .groupBy("base_url")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_if(is_rejected).alias("n_refused"),
            F.max(F.when(is_accepted, F.col("age_s"))).alias("oldest_accepted_s"),
            F.min(F.when(is_rejected, F.col("age_s"))).alias("youngest_refused_s"),
        )
    )


def audit_carried_counters(steps: DataFrame) -> DataFrame:
    """Find queued pages whose carried counters could not have come from any earlier step.

    ``not_fresh``: a first-page request already has a record count or an expected size.
    ``unknown_token``: no step in the chain produced the token that was sent.
    ``wrong_counters``: some step produced the token, but never with these counters.

    ``steps`` is the parser's step trace. Only steps that count a page produce an output state.
    """
    token_key = [*CHAIN_KEY, "token"]
    counter_cols = ["current_size", "complete_size"]
    counted_steps = steps.where(F.col("outcome").isin(rule.CONTINUE, rule.SHORT))
    before_cols = (
        F.col(f"{name}_before").alias(name) for name in ("token", *counter_cols)
    )
    input_states = steps.where(F.col("set_spec").isNotNull()).select(
        "message_id", *CHAIN_KEY, *before_cols
    )
    is_first_page = F.col("token").isNull()
    is_initial_state = (
        is_first_page & (F.col("current_size") == 0) & F.col("complete_size").isNull()
    )
    output_states = counted_steps.select(*token_key, *counter_cols).distinct()
    unmatched = skew_join(
        input_states.where(~is_initial_state),
        output_states,
        token_key + counter_cols,
        "left_anti",
    )

    known_tokens = counted_steps.select(
        *token_key, F.lit(True).alias("known")
    ).distinct()
    finding = (
        F.when(is_first_page, "not_fresh")
        .when(F.col("known"), "wrong_counters")
        .otherwise("unknown_token")
    )
    return (
        skew_join(unmatched, known_tokens, token_key, "left")
        .withColumn("finding", finding)
        .drop("known")
    )


def _filter_raw_format_runs(
    df: DataFrame, runs: DataFrame, raw_format: str
) -> DataFrame:
    """Keep rows from runs that request the raw format or no format. Other runs store no records."""
    raw_format_runs = runs.where(null_to_empty("metadata_prefix").isin("", raw_format))
    return skew_join(
        df, raw_format_runs.select("harvest_id"), ["harvest_id"], "left_semi"
    )


def reconcile_record_counts(
    page_log: DataFrame,
    records: DataFrame,
    runs: DataFrame,
    raw_format: str = RAW_FORMAT,
) -> DataFrame:
    """Find pages whose stored record count differs from the logged count."""
    logged_counts = page_log.groupBy(*PAGE_KEY).agg(
        F.max(null_to_zero("n_records").cast("long")).alias("n_logged")
    )
    stored_counts = records.groupBy(*PAGE_KEY).agg(
        F.count_distinct("delivery_id").alias("n_kept")
    )
    finding = (
        F.when(F.col("n_logged").isNull(), "unlogged")
        .when(F.col("n_kept") < F.col("n_logged"), "missing_records")
        .when(F.col("n_kept") > F.col("n_logged"), "extra_records")
    )
    mismatches = (
        logged_counts.join(stored_counts, list(PAGE_KEY), "full")
        .fillna(0, ["n_kept"])
        .select(*PAGE_KEY, finding.alias("finding"), "n_logged", "n_kept")
        .where(F.col("finding").isNotNull())
    )
    return _filter_raw_format_runs(mismatches, runs, raw_format)


def verify_completions(
    states: DataFrame, records: DataFrame, runs: DataFrame, raw_format: str = RAW_FORMAT
) -> DataFrame:
    """Check whether each complete chain stored the expected number of distinct records."""
    complete_chains = states.where(F.col("state") == rule.COMPLETE)
    complete_chains = _filter_raw_format_runs(complete_chains, runs, raw_format)
    deliveries = records.select(
        *PAGE_KEY, "delivery_id", cleaned("oai_identifier").alias("identifier")
    )
    stored_counts = (
        skew_join(
            deliveries.distinct(),
            complete_chains.select(*CHAIN_KEY, "last_page_seq"),
            CHAIN_KEY,
        )
        .where(F.col("page_seq") <= F.col("last_page_seq"))
        .groupBy(*CHAIN_KEY)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_distinct("identifier").alias("n_identifiers"),
        )
    )
    return (
        complete_chains.select(*CHAIN_KEY, "expected")
        .join(stored_counts, list(CHAIN_KEY), "left")
        .fillna(0, ["n_deliveries", "n_identifiers"])
        .withColumn("verified", F.col("n_identifiers") == F.col("expected"))
    )


def reconcile_set_status(done_flags: DataFrame, states: DataFrame) -> DataFrame:
    """Find chains whose done flag is missing or conflicts with the state of their logged pages."""
    is_complete = F.col("state").eqNullSafe(rule.COMPLETE)
    finding = (
        F.when(F.col("done").isNull(), "unregistered")
        .when(F.col("done") & ~is_complete, "done_without_proof")
        .when(~F.col("done") & is_complete, "complete_not_marked")
    )
    return (
        done_flags.join(states, list(CHAIN_KEY), "full")
        .select(
            *CHAIN_KEY,
            finding.alias("finding"),
            "done",
            is_complete.alias("is_complete"),
        )
        .where(F.col("finding").isNotNull())
    )


def detect_set_list_changes(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Find sets ``added`` or ``removed`` since the endpoint's previous run that had a listing."""
    listed_runs = runs.join(
        listings.select("harvest_id").distinct(), "harvest_id", "left_semi"
    )
    ordering = Ordering(
        ["base_url"],
        ["started_at", "harvest_id"],
        [time_bucket("started_at", SECONDS_PER_DAY)],
    )
    run_pairs = (
        with_prefix_aggregates(
            listed_runs,
            ordering,
            previous_harvest_id=last_non_null(F.col("harvest_id")),
        )
        .where(F.col("previous_harvest_id").isNotNull())
        .select("harvest_id", "base_url", "previous_harvest_id")
    )

    # Join each pair of consecutive runs to both listings. A set that matches only once has changed.
    exploded_pairs = run_pairs.withColumn(
        "listed_by", F.explode(F.array("harvest_id", "previous_harvest_id"))
    )
    joined = skew_join(
        listings.withColumnRenamed("harvest_id", "listed_by"),
        exploded_pairs,
        ["listed_by"],
    )
    change_kind = F.when(F.col("listed_by") == F.col("harvest_id"), "added").otherwise(
        "removed"
    )
    return (
        joined.groupBy(*CHAIN_KEY, "base_url", "previous_harvest_id")
        .agg(F.count("*").alias("times"), F.max("listed_by").alias("listed_by"))
        .where(F.col("times") == 1)
        .select(
            *CHAIN_KEY,
            "base_url",
            "previous_harvest_id",
            change_kind.alias("change_kind"),
        )
    )


def build_run_report(
    runs: DataFrame, attempts: DataFrame, page_log: DataFrame, records: DataFrame
) -> DataFrame:
    """Summarize each run's attempts, pages, deliveries and duration, aggregating before the joins."""
    attempt_stats = (
        attempts.select(*ATTEMPT_KEY, "started_at", "http_status")
        .distinct()
        .groupBy("harvest_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~succeeded()).alias("n_failed_attempts"),
            F.max("started_at").alias("last_attempt_at"),
        )
    )
    page_stats = (
        deduplicate_pages(page_log, "page_status")
        .groupBy("harvest_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(F.col("page_status") != OK).alias("n_bad_pages"),
        )
    )
    record_stats = (
        records.select("harvest_id", "delivery_id", "deleted", "oai_identifier")
        .distinct()
        .groupBy("harvest_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_if("deleted").alias("n_deleted"),
            F.count_distinct(cleaned("oai_identifier")).alias("n_identifiers"),
        )
    )
    report = runs.select("harvest_id", "base_url", "started_at")
    for stats in (attempt_stats, page_stats, record_stats):
        report = report.join(stats, "harvest_id", "left")
    duration_s = F.floor(millis_between("started_at", "last_attempt_at") / 1000)
    return (
        report.fillna(0)
        .withColumn("duration_s", duration_s)
        .drop("started_at", "last_attempt_at")
    )
