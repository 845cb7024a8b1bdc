"""Recover valid records from malformed XML pages.

A single invalid character or a truncated body makes a whole page unparseable. Without recovery, an
endpoint that always returns the same bad record would permanently keep the other records on that
page out of the store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.operators import bodies
from sheafline.protocol import LIST_RECORDS, PAGE_KEY, RAW_FORMAT

# A record ends at the next record tag, ignoring tags inside comments and CDATA. No part of the
# pattern backtracks, so a page is scanned in linear time.
_COMMENT_OR_CDATA_PATTERN = r"<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
_RECORD_TAG_PATTERN = r"(?:[^\s<>/:]++:)?record(?=[\s/>])"
_RECORD_CONTENT_PATTERN = (
    rf"(?:[^<]++|{_COMMENT_OR_CDATA_PATTERN}|<(?!/?{_RECORD_TAG_PATTERN}))*+"
)
_RECORD_SCAN_PATTERN = rf"(?s){_COMMENT_OR_CDATA_PATTERN}|(<{_RECORD_TAG_PATTERN}{_RECORD_CONTENT_PATTERN}(?:</{_RECORD_TAG_PATTERN}\s*+>)?)"


def salvage_records(responses: DataFrame, raw_format: str = RAW_FORMAT) -> DataFrame:
    """Return one flattened row per well-formed record with an identifier on a malformed page.

    ``pos`` is the index among all records that start on the page, including unrecoverable ones.
    """
    pages = bodies.parse_bodies(
        bodies.filter_by_verb(responses, LIST_RECORDS), bodies.RECORD_COUNT_SCHEMA
    )
    malformed_pages = pages.where(F.col("page_status") == bodies.MALFORMED)
    fragments = F.array_remove(
        F.regexp_extract_all("body", F.lit(_RECORD_SCAN_PATTERN), 1), ""
    )
    wrapped_body = F.format_string(
        "<OAI-PMH><ListRecords>%s</ListRecords></OAI-PMH>", "piece"
    )
    fragment_pages = (
        malformed_pages.select("response_id", *PAGE_KEY, "body")
        .distinct()
        .select("response_id", *PAGE_KEY, F.posexplode(fragments).alias("pos", "piece"))
        .withColumn("body", wrapped_body)
    )
    parsed = bodies.parse_bodies(
        fragment_pages,
        bodies.build_record_list_schema(bodies.build_record_schema(raw_format)),
    )
    records = parsed.withColumn("record", F.explode("document.ListRecords.record"))
    return bodies.expand_record_columns(records).where(
        F.col("oai_identifier").isNotNull()
    )
