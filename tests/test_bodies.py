"""Tests for decoding XML response bodies. The malformed bodies are synthetic."""

from functools import partial

import pytest

from sheafline.operators import bodies
from tests.support.compare import collect_rows
from tests.support.tables import make_df, page_xml, record_xml, responses, sets_xml

FULL_PAGE = """<?xml version="1.0"?>
<!-- cached -->
<o:OAI-PMH xmlns:o="urn:oai"><o:ListRecords>
  <o:record>
    <o:header>
      <o:identifier> oai:example.org:1 </o:identifier><o:datestamp>2020-03-01</o:datestamp>
      <o:setSpec>a</o:setSpec><o:setSpec> </o:setSpec><o:setSpec>a</o:setSpec>
    </o:header>
    <o:metadata><eprintRaw xmlns="urn:raw">
      <version version="v1"><date>Thu, 2 Jan 2020 09:30:00 GMT</date><size>9kb</size></version>
      <title>Lenses &amp;
 lat<!-- note -->tices<sup>skipped</sup></title>
      <version/>
      <abstract><![CDATA[x < y <record/>]]></abstract>
    </eprintRaw></o:metadata>
  </o:record>
  <!-- <record>withheld</record> -->
  <o:record><o:header status="deleted"/></o:record>
  <o:resumptionToken cursor=" 0 " completeListSize="3"> a|2 </o:resumptionToken>
</o:ListRecords></o:OAI-PMH>
"""


def decode(spark, decoder, *texts, **columns):
    decoded_df = decoder(make_df(spark, "responses", responses(*texts, **columns)))
    return sorted(
        collect_rows(decoded_df), key=lambda row: (row["response_id"], row.get("pos"))
    )


def test_flattens_page_into_records(spark):
    active, deleted = decode(spark, bodies.extract_records, FULL_PAGE)
    assert active["oai_identifier"] == "oai:example.org:1"
    assert active["set_specs"] == ["a", "a"]
    assert active["title"] == "Lenses &\n lattices"
    assert active["abstract"] == "x < y <record/>"
    assert active["authors"] is None
    assert active["versions"] == [
        {"vno": "v1", "vdate": "Thu, 2 Jan 2020 09:30:00 GMT"},
        {"vno": None, "vdate": None},
    ]
    assert (active["deleted"], active["has_metadata"]) == (False, True)
    assert (deleted["deleted"], deleted["has_metadata"], deleted["versions"]) == (
        True,
        False,
        [],
    )


def test_summary_ignores_record_tags_in_comments_and_cdata(spark):
    (page,) = decode(spark, bodies.summarize_pages, FULL_PAGE)
    summary = [
        page[name] for name in ("n_records", "next_token", "list_cursor", "list_size")
    ]
    assert summary == [2, "a|2", 0, 3]


def test_classifies_page_status(spark):
    valid_body = page_xml(2, "t", 5)
    cases = {
        valid_body: "ok",
        "<OAI-PMH/>": "ok",
        "<OAI-PMH a='>'></OAI-PMH >\n<?done?><!-- </OAI-PMH> -->": "ok",
        None: "not_oai",
        "": "not_oai",
        "<html><OAI-PMH/></html>": "not_oai",
        "<OAI-PMHx/>": "not_oai",
        f"<!-- a --> text <!-- b -->{valid_body}": "not_oai",
        valid_body[:-1]: "malformed",
        valid_body.replace("<record/>", "<record>a & b</record>"): "malformed",
        f" <?xml version='1.0'?>{valid_body}": "malformed",
        f"{valid_body}gateway timeout": "malformed",
        f"{valid_body}<html/>": "malformed",
        valid_body * 2: "malformed",
        "<OAI-PMH><error/></OAI-PMH>": "oai_error",
    }
    pages = decode(spark, bodies.summarize_pages, *cases)
    assert (
        dict(zip(cases, (page["page_status"] for page in pages), strict=True)) == cases
    )
    failed_pages = [page for page in pages if page["page_status"] != "ok"]
    assert {(page["n_records"], page["next_token"]) for page in failed_pages} == {
        (0, None)
    }


def test_error_code_comes_from_first_error(spark):
    body = "<OAI-PMH><error code='badArgument'>x</error><error code='other'/></OAI-PMH>"
    assert decode(spark, bodies.summarize_pages, body)[0]["error_code"] == "badArgument"


def test_request_verb_selects_decoder(spark):
    body = sets_xml("a", " ", "a")
    rows = decode(spark, bodies.extract_sets, body, verb="ListSets")
    assert [row["set_spec"] for row in rows] == ["a", None, "a"]
    assert decode(spark, bodies.extract_sets, body) == []
    assert decode(spark, bodies.extract_records, FULL_PAGE, verb="GetRecord") == []


def test_decodes_large_page_without_truncation(spark):
    title = "x &amp; y " * 100_000 + "end"
    comments = "<!-- note -->\n" * 20_000
    body = comments + page_xml(record_xml("1", title=title) + "<record/>" * 20_000)
    records = decode(spark, bodies.extract_records, body)
    assert len(records) == 20_001
    assert records[0]["title"] == title.replace("&amp;", "&")


def test_preserves_whitespace_between_markup(spark):
    titles = {
        "a<!--c--> <!--c-->b": "a b",
        "a<i>x</i> <i>y</i>b": "a b",
        "a<i/>&#10;<i/><![CDATA[ ]]><i/>b": "a\n b",
        "<![CDATA[<p> <b>]]><![CDATA[ ]]>c": "<p> <b> c",
        " <!--c--> ": None,
        "><?p?> <?p?>>": "> >",
        "<![CDATA[<>]]><i/> <i/>b": "<> b",
    }
    pages = [page_xml(record_xml("1", title=title)) for title in titles]
    per_page_records = decode(spark, bodies.extract_records, *pages)
    assert [record["title"] for record in per_page_records] == list(titles.values())
    body = page_xml("\n".join(record_xml("1", title=title) for title in titles))
    records = decode(spark, bodies.extract_records, body)
    assert [record["title"] for record in records] == list(titles.values())


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_xml_names_are_case_sensitive_regardless_of_session_config(
    spark, settings, case_sensitive
):
    body = """<OAI-PMH><Error code="x"/><ListRecords><Record/><o:RECORD></o:RECORD>
        <record><header STATUS="deleted"/><metadata><eprintRaw>
            <title>A Status = <![CDATA[<Title>]]></title><Title>other</Title>
        </eprintRaw></metadata></record>
    </ListRecords></OAI-PMH>"""
    with settings({"spark.sql.caseSensitive": case_sensitive}):
        (record,) = decode(spark, bodies.extract_records, body)
    assert (record["title"], record["deleted"]) == ("A Status = <Title>", False)


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_raw_format_name_is_configurable(spark, settings, case_sensitive):
    names = ["my-Raw.2", "MY-RAW.2", "eprintRaw"]
    body = page_xml(
        "".join(record_xml("1").replace("eprintRaw", name) for name in names)
    )
    with settings({"spark.sql.caseSensitive": case_sensitive}):
        records = decode(
            spark, partial(bodies.extract_records, raw_format="my-Raw.2"), body
        )
    assert [record["title"] for record in records] == ["T", None, None]
    with pytest.raises(ValueError, match="cannot be the name"):
        bodies.build_record_schema("a`b")
