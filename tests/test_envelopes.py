"""Tests for envelopes, requests and URLs. The malformed payloads are synthetic."""

from pyspark.sql import functions as F

from sheafline.operators import envelopes, requests
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import URL, envelope, make_df, make_messages


def apply_operator(spark, operator, *payloads):
    rows = collect_rows(
        operator(make_df(spark, "parser_queue", make_messages(*payloads)))
    )
    return sorted(rows, key=lambda row: row["message_id"])


def test_envelope_serialization_round_trips(spark):
    special_chars = ' "\\\n\x00<é𝔽> '
    string_columns = [
        name
        for name in envelopes.REQUEST_COLUMNS
        if name not in envelopes.COUNTER_COLUMNS
    ]
    fields = [f"{name} string" for name in (*string_columns, "body")]
    fields += [f"{name} bigint" for name in envelopes.COUNTER_COLUMNS]
    populated_row = (
        *(name + special_chars for name in (*string_columns, "body")),
        1,
        2,
        2**63 - 1,
        -4,
    )
    empty_row = (*(None for _ in string_columns), "", 0, 0, 0, None)
    original_df = spark.createDataFrame([populated_row, empty_row], ", ".join(fields))

    payloads_df = envelopes.to_envelopes(original_df).select(
        F.to_json(F.struct("*")).alias("payload")
    )
    assert_same_rows(
        envelopes.unpack(payloads_df).select(*original_df.columns), original_df
    )


def test_only_a_single_json_object_is_readable(spark):
    valid = envelope()
    malformed = [
        None,
        "",
        "{}",
        valid[:-1],
        valid + "x",
        valid + "]",
        valid * 2,
        f"{valid},{valid}",
    ]
    rows = apply_operator(
        spark, envelopes.unpack, f" {valid}\n", f"[{valid}]", *malformed
    )
    assert [row["readable"] for row in rows] == [True] + [False] * (len(malformed) + 1)
    assert {row["current_size"] for row in rows[1:]} == {None}


def test_builds_request_urls(spark):
    cases = {
        envelope(verb="ListSets", set=""): "?verb=ListSets",
        envelope(
            set="a:b", metadataPrefix="x"
        ): "?metadataPrefix=x&set=a%3Ab&verb=ListRecords",
        envelope(
            token="a b|2", metadataPrefix="x"
        ): "?resumptionToken=a+b%7C2&verb=ListRecords",
        envelope(resumptionToken="stale"): "?set=a&verb=ListRecords",
        envelope(verb="", set=""): "",
    }
    rows = apply_operator(spark, requests.dispatch, *cases)
    assert [row["url"] for row in rows] == [URL + query for query in cases.values()]


def test_rejects_request_with_unknown_parameter(spark):
    payload = envelope(Set="a")
    (row,) = apply_operator(spark, requests.dispatch, payload)
    assert (row["status"], row["url"], row["payload"]) == (
        "unknown_parameter",
        None,
        payload,
    )


def test_overrides_apply_in_order_until_first_unknown_parameter(spark):
    params = [
        ("set", "a"),
        ("set", "b"),
        ("metadataPrefix", ""),
        ("colour", "x"),
        ("verb", "V"),
    ]
    overrides = [{"param": name, "setting": value} for name, value in params]
    specs_df = make_df(spark, "request_specs", [{"spec_id": 1, "overrides": overrides}])
    (row,) = collect_rows(requests.with_params(specs_df))
    assert (row["set_spec"], row["metadata_prefix"], row["verb"]) == (
        "b",
        None,
        "Identify",
    )
    assert (row["valid"], row["bad_pos"], row["request_type"]) == (False, 3, "GET")


def test_unpacks_large_response_without_truncation(spark):
    unpacked_df = envelopes.unpack(
        make_df(spark, "parser_queue", make_messages(envelope("x" * 21_000_000)))
    )
    assert unpacked_df.select(F.length("body")).first()[0] == 21_000_000
