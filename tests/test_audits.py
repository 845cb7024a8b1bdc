"""Edge cases for cross-run audits, using hand-built logs."""

import pytest

from sheafline.operators import audits, history
from tests.support.tables import URL, at, make_df

SECONDS_PER_DAY = 86_400


def test_token_age_is_measured_from_issuing_page(spark):
    def make_page(page_seq, seconds, request_token, next_token=None, error=None):
        return {
            **{
                "harvest_id": 1,
                "set_spec": "a",
                "page_seq": page_seq,
                "logged_at": at(seconds),
            },
            **{
                "request_token": request_token,
                "next_token": next_token,
                "list_size": 9 if next_token else None,
            },
            **{"page_status": "oai_error" if error else "ok", "error_code": error},
        }

    log = [
        make_page(0, 0, None, "t1"),
        make_page(1, 20, "t1", error="badArgument"),
        make_page(2, 50.9, "t1", "t2"),
        make_page(3, 40, "t2", error="badResumptionToken"),
        make_page(4, 60, "never given", error="badResumptionToken"),
        make_page(5, 951, "t2", error="badResumptionToken"),
    ]
    runs_df = make_df(spark, "harvest_runs", [{"harvest_id": 1, "base_url": URL}])
    lifetimes_df = audits.estimate_token_lifetimes(
        make_df(spark, "page_log", log * 2), runs_df
    )
    assert lifetimes_df.collect() == [(URL, 3, 1, 50, 900)]


@pytest.fixture
def later_runs():
    """Return overrides for follow-up runs, keyed by the set each run re-harvests."""
    return {
        "asked in full": {},
        "asked since its day": {"from_date": "2024-05-05"},
        "asked up to the start": {"until_date": "2024-06-02"},
        "undated, asked in full": {},
        "undated, asked since a day": {"from_date": "2000-01-01"},
        "undated, asked up to a day": {"until_date": "2030-01-01"},
        "got a page twice": {},
        "lost a row": {},
        "asked since a later day": {"from_date": "2024-05-06"},
        "asked up to an earlier day": {"until_date": "2024-06-01"},
        "asked on the same day": {"started_at": at(60)},
        "asked elsewhere": {"base_url": "http://mirror.example.org"},
        "asked for headers": {"metadata_prefix": "oai_dc"},
        "unfinished": {},
        "delivered again": {},
        "reported as deleted": {},
    }


def test_record_is_vanished_only_if_missing_from_a_covering_harvest(spark, later_runs):
    # Identifiers stored by each later chain, one per character. Every chain counted two records.
    stored_ids = {"delivered again": "12", "got a page twice": "22", "lost a row": "2"}
    runs = [{"harvest_id": 0, "base_url": URL, "started_at": at(0)}]
    states = []
    records = []
    for run_id, (spec, overrides) in enumerate(later_runs.items(), 1):
        runs.append(
            {
                "harvest_id": run_id,
                "base_url": URL,
                "started_at": at(SECONDS_PER_DAY),
                **overrides,
            }
        )
        states.append(
            (run_id, spec, "short" if spec == "unfinished" else "complete", 2, 0)
        )
        record = {
            "set_spec": spec,
            "page_seq": 0,
            "deleted": spec == "reported as deleted",
        }
        record["datestamp"] = None if spec.startswith("undated") else "2024-05-05"
        for harvest_id, seconds, identifier in [
            (0, 1, "1"),
            *((run_id, SECONDS_PER_DAY, n) for n in stored_ids.get(spec, "23")),
        ]:
            delivery = {
                "delivery_id": len(records),
                "harvest_id": harvest_id,
                "fetched_at": at(seconds),
            }
            records.append({**record, **delivery, "oai_identifier": identifier})

    chain_columns = ["harvest_id", "set_spec", "state", "expected", "last_page_seq"]
    vanished_df = history.find_vanished_records(
        make_df(spark, "harvested_records", records * 2),
        spark.createDataFrame(states, chain_columns),
        make_df(spark, "harvest_runs", runs),
    )
    assert sorted(vanished_df.select("missed_by", "set_spec").collect()) == [
        (1, "asked in full"),
        (2, "asked since its day"),
        (3, "asked up to the start"),
        (4, "undated, asked in full"),
    ]
