"""Parse the XML bodies of OAI-PMH responses.

Each decoder passes ``from_xml`` only the part of the schema it needs and runs in the partition
where the body was read. Decoding does not shuffle, so duplicate responses are decoded twice:
callers deduplicate afterwards, when the rows are small.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.functions.elements import (
    HEADER_SCHEMA,
    ESCAPE_MARKER,
    RAW_METADATA_SCHEMA,
    TEXT_SCHEMA,
    extract_header_fields,
    extract_raw_metadata_fields,
    text_of,
    extract_value,
)
from sheafline.functions.text import integer, null_to_empty_array, null_to_zero
from sheafline.operators.once import with_column_once
from sheafline.protocol import (
    CHAIN_KEY,
    GET_RECORD,
    LIST_IDENTIFIERS,
    LIST_RECORDS,
    LIST_SETS,
    PAGE_KEY,
    RAW_FORMAT,
)

OK = "ok"
MALFORMED = "malformed"

# Columns retained for a failed response, in addition to its ID and page key.
_FAILURE_COLUMNS = ("verb", "page_status", "error_code", "body")

_SKIPPED_ELEMENT_SCHEMA = "struct<_unread:string>"
_TOKEN_FIELD = "resumptionToken:struct<_VALUE:array<string>, _cursor:string, _completeListSize:string>"


def build_metadata_field(element_schemas: Mapping[str, str]) -> str:
    """Build the DDL for a record's ``metadata`` field from element names and their schemas."""
    for name in element_schemas:
        if not re.fullmatch(r"[^\W\d_][\w.-]*", name):
            raise ValueError(
                f"{name!r} cannot be the name of a metadata format's element."
            )
    fields = ", ".join(f"`{name}`:{schema}" for name, schema in element_schemas.items())
    return f"metadata:struct<{fields}>"


def build_record_schema(raw_format: str) -> str:
    """Build the schema of a record with a header and a metadata element named ``raw_format``."""
    return f"struct<header:{HEADER_SCHEMA}, {build_metadata_field({raw_format: RAW_METADATA_SCHEMA})}>"


def build_record_list_schema(record_schema: str) -> str:
    """Build the ``ListRecords`` schema fragment for records with the given schema."""
    return f"ListRecords:struct<record:array<{record_schema}>, {_TOKEN_FIELD}>"


# Schema fragments that can be passed to parse_bodies.
SET_LIST_SCHEMA = (
    f"ListSets:struct<set:array<struct<setSpec:{TEXT_SCHEMA}, setName:{TEXT_SCHEMA}>>>"
)
IDENTIFIER_LIST_SCHEMA = f"ListIdentifiers:struct<header:array<{HEADER_SCHEMA}>>"
RECORD_COUNT_SCHEMA = build_record_list_schema(_SKIPPED_ELEMENT_SCHEMA)
RECORD_HEADERS_SCHEMA = build_record_list_schema(f"struct<header:{HEADER_SCHEMA}>")

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

# Content allowed around the root element: whitespace, processing instructions and comments.
_XML_MISC_PATTERN = r"(?s:[ \t\r\n]++|<\?.*?\?>|<!--.*?-->)*+"
ROOT_START_PATTERN = rf"\A{_XML_MISC_PATTERN}<(?:[^\s<>/:!?]++:)?OAI-PMH[ \t\r\n/>]"
_ROOT_CLOSE_PATTERN = rf"OAI-PMH(?:[ \t\r\n]*+|[^<]*/)>{_XML_MISC_PATTERN}\z"
_XML_DECLARATION_PATTERN = r"\A(?:<\?xml[ \t\r\n][^>]*+>)?"

# Matches the end of markup that precedes a potentially whitespace-only text node.
_BEFORE_BLANK_TEXT_PATTERN = r">(?=(?:[ \t\r\n]++|&#\w++;)++<|<!\[)"

# Matches text followed by more markup in the same element. Elsewhere, blank text is trimmed anyway.
_MIXED_CONTENT_PATTERN = r">(?:(?<=\]\]>)\s*+<[^/]|\s*+[^<\s][^<>]*+(?:>|<[^/]))"


def _parse_with_text_markers(
    document: Column, body: Column, schema: str, case_sensitive: bool
) -> Column:
    """Insert escape markers into the wrapped body wherever ``from_xml`` would misparse it.

    ``from_xml`` drops whitespace-only text, such as the space between two comments. In a
    case-insensitive session it also matches ``<Title>`` to ``title``; a marker prevents that match.
    """
    if case_sensitive:
        escaped = F.regexp_replace(
            document, _BEFORE_BLANK_TEXT_PATTERN, f"$0{ESCAPE_MARKER}"
        )
        return F.when(body.rlike(_MIXED_CONTENT_PATTERN), escaped).otherwise(document)

    patterns = [_BEFORE_BLANK_TEXT_PATTERN]
    quoted_names = map(re.escape, re.findall(r"`([^`]+)`", schema))
    elements = "|".join(sorted({*quoted_names, *re.findall(r"\b([A-Za-z]+):", schema)}))
    attributes = "|".join(sorted(set(re.findall(r"\b_([A-Za-z]+):", schema))))
    for prefix, names, suffix in (
        (r"</?(?:[^\s<>/:]++:)?", elements, r"[\s/>]"),
        (r"[\s:](?=\w++\s*+=)", attributes, r"[\s=]"),
    ):
        patterns.append(f"{prefix}(?!(?:{names}){suffix})(?iu:{names})(?={suffix})")
    return F.regexp_replace(document, "|".join(patterns), f"$0{ESCAPE_MARKER}")


def parse_bodies(responses: DataFrame, *schema_fragments: str) -> DataFrame:
    """Parse each ``body`` once and add ``page_status``, ``error_code`` and ``document``.

    The status is the first that applies: ``not_oai`` (wrong root element, or not XML),
    ``malformed`` (not well-formed), ``oai_error`` (the endpoint reports an error) or ``ok``.
    ``document`` holds the fields in ``schema_fragments`` and is null unless the status is ``ok``.
    """
    # from_xml neither validates the root's name nor reads past its end. Wrapping the body makes
    # the root an ordinary child, so a trailing second document or error message is detected.
    body = F.col("body")
    wrapped_xml = F.concat(
        F.regexp_replace(body, _XML_DECLARATION_PATTERN, "$0<wrapper>"),
        F.lit("</wrapper>"),
    )
    root_schema = (
        f"struct<error:array<struct<_code:string>>, {', '.join(schema_fragments)}>"
    )
    schema = f"`OAI-PMH` array<{root_schema}>, _VALUE array<string>, _corrupt string"
    case_sensitive = (
        responses.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    )
    escaped_xml = _parse_with_text_markers(wrapped_xml, body, schema, case_sensitive)
    parse_expr = F.when(
        body.rlike(ROOT_START_PATTERN), F.from_xml(escaped_xml, schema, _XML_OPTIONS)
    )

    wrapper = F.col("_wrapper")
    root = F.get(wrapper["OAI-PMH"], 0)
    is_well_formed = (
        wrapper["_corrupt"].isNull()
        & text_of(wrapper).isNull()
        & (_array_size_or_zero(wrapper["OAI-PMH"]) == 1)
        & body.rlike(_ROOT_CLOSE_PATTERN)
    )
    status = (
        F.when(wrapper.isNull(), "not_oai")
        .when(~is_well_formed, MALFORMED)
        .when(_array_size_or_zero(root["error"]) > 0, "oai_error")
        .otherwise(OK)
    )
    parsed = with_column_once(responses, "_wrapper", parse_expr)
    with_status = with_column_once(parsed, "page_status", status)
    first_error_code = extract_value(F.get(root["error"], 0)["_code"])
    return with_status.withColumns(
        {
            "error_code": F.when(F.col("page_status") == "oai_error", first_error_code),
            "document": F.when(F.col("page_status") == OK, root),
        }
    ).drop("_wrapper")


def _array_size_or_zero(elements: Column) -> Column:
    return null_to_zero(F.array_size(elements))


def page_summary_columns() -> dict[str, Column]:
    """Return the columns needed to track harvest progress from a parsed record page."""
    token = F.col("document.ListRecords.resumptionToken")
    return {
        "n_records": _array_size_or_zero(F.col("document.ListRecords.record")),
        "next_token": text_of(token),
        "list_cursor": integer(extract_value(token["_cursor"])),
        "list_size": integer(extract_value(token["_completeListSize"])),
    }


def listed_set_specs() -> Column:
    """Return a parsed listing's set specs, with blank specs as null. The array is never null."""
    sets = F.col("document.ListSets.set")
    return null_to_empty_array(
        F.transform(sets, lambda element: text_of(element["setSpec"]))
    )


def filter_by_verb(responses: DataFrame, *verbs: str) -> DataFrame:
    """Filter responses by request verb, regardless of what the body contains."""
    return responses.where(F.col("verb").isin(*verbs))


def route_by_verb(responses: DataFrame) -> DataFrame:
    """Add a ``route`` column naming each response's decoder: ``sets`` or ``records``."""
    return responses.withColumn(
        "route", F.when(F.col("verb") == LIST_SETS, "sets").otherwise("records")
    )


def clear_decoded_bodies(parsed: DataFrame) -> DataFrame:
    """Null out successfully decoded bodies, so only those to quarantine are passed downstream."""
    return parsed.withColumn("body", F.when(F.col("page_status") != OK, F.col("body")))


def get_failed_bodies(parsed: DataFrame) -> DataFrame:
    """Return the failed responses with their body and status, for quarantine."""
    return parsed.where(F.col("page_status") != OK).select(
        "response_id", *PAGE_KEY, *_FAILURE_COLUMNS
    )


def extract_sets(responses: DataFrame) -> DataFrame:
    """Return one row per set element in each ``ListSets`` response."""
    parsed = parse_bodies(filter_by_verb(responses, LIST_SETS), SET_LIST_SCHEMA)
    elements = F.posexplode("document.ListSets.set").alias("pos", "element")
    return parsed.select("response_id", "harvest_id", elements).select(
        "response_id",
        "pos",
        "harvest_id",
        text_of(F.col("element.setSpec")).alias("set_spec"),
        text_of(F.col("element.setName")).alias("set_name"),
    )


def extract_listed_chains(responses: DataFrame) -> DataFrame:
    """Return the distinct (harvest run, set) pairs found in the set listings."""
    return (
        extract_sets(responses)
        .where(F.col("set_spec").isNotNull())
        .select(*CHAIN_KEY)
        .distinct()
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return each record page's status, record count, next token, cursor and reported list size."""
    summary_columns = page_summary_columns()
    return (
        parse_bodies(filter_by_verb(responses, LIST_RECORDS), RECORD_COUNT_SCHEMA)
        .withColumns(summary_columns)
        .select("response_id", *PAGE_KEY, "page_status", "error_code", *summary_columns)
    )


def parse_record_pages(responses: DataFrame, raw_format: str = RAW_FORMAT) -> DataFrame:
    """Fully parse the record pages for :func:`flatten_records` and :func:`get_failed_bodies`."""
    pages = filter_by_verb(responses, LIST_RECORDS)
    return clear_decoded_bodies(
        parse_bodies(pages, build_record_list_schema(build_record_schema(raw_format)))
    )


def flatten_records(parsed: DataFrame, verb: str = LIST_RECORDS) -> DataFrame:
    """Flatten parsed pages to one row per record, with its header and raw metadata."""
    records = F.posexplode(f"document.{verb}.record").alias("pos", "record")
    return expand_record_columns(parsed.select("response_id", *PAGE_KEY, records))


def flatten_records_with_failures(parsed: DataFrame) -> DataFrame:
    """Return the :func:`flatten_records` rows plus one per failed body, to be reduced in one pass.

    Use :func:`get_decoded_records` and :func:`get_failed_bodies` to split the result.
    """
    records = F.posexplode_outer("document.ListRecords.record").alias("pos", "record")
    exploded = parsed.select("response_id", *PAGE_KEY, *_FAILURE_COLUMNS, records)
    exploded = exploded.where(F.col("pos").isNotNull() | (F.col("page_status") != OK))
    return expand_record_columns(exploded, *_FAILURE_COLUMNS)


def get_decoded_records(df: DataFrame) -> DataFrame:
    """Return the decoded records from the output of :func:`flatten_records_with_failures`."""
    return df.where(F.col("page_status") == OK).drop(*_FAILURE_COLUMNS)


def expand_record_columns(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the ``record`` struct into columns, keeping the key columns and ``extra_columns``."""
    (raw_format,) = records.schema["record"].dataType["metadata"].dataType.names
    metadata = F.col("record.metadata")[raw_format]
    return records.select(
        "response_id",
        "pos",
        *PAGE_KEY,
        *extract_header_fields(F.col("record.header")),
        metadata.isNotNull().alias("has_metadata"),
        *extract_raw_metadata_fields(metadata),
        *extra_columns,
    )


def extract_records(responses: DataFrame, raw_format: str = RAW_FORMAT) -> DataFrame:
    """Return one flattened row per record in each ``ListRecords`` response."""
    return flatten_records(parse_record_pages(responses, raw_format))


def extract_single_records(
    responses: DataFrame, raw_format: str = RAW_FORMAT
) -> DataFrame:
    """Return one flattened row per record in each ``GetRecord`` response."""
    response_schema = (
        f"{GET_RECORD}:struct<record:array<{build_record_schema(raw_format)}>>"
    )
    parsed = parse_bodies(filter_by_verb(responses, GET_RECORD), response_schema)
    return flatten_records(parsed, GET_RECORD)


def extract_headers(responses: DataFrame) -> DataFrame:
    """Return one row per header in each record or identifier page, in any metadata format."""
    pages = filter_by_verb(responses, LIST_RECORDS, LIST_IDENTIFIERS)
    headers = F.when(
        F.col("verb") == LIST_RECORDS, F.col("document.ListRecords.record.header")
    ).otherwise(F.col("document.ListIdentifiers.header"))
    request_columns = ("harvest_id", "verb", "set_spec")
    return (
        parse_bodies(pages, RECORD_HEADERS_SCHEMA, IDENTIFIER_LIST_SCHEMA)
        .select(
            "response_id",
            *request_columns,
            F.posexplode(headers).alias("pos", "header"),
        )
        .select(
            "response_id",
            "pos",
            *request_columns,
            *extract_header_fields(F.col("header")),
        )
    )


def count_metadata(responses: DataFrame, raw_format: str = RAW_FORMAT) -> DataFrame:
    """Add ``n_records`` and ``n_with_metadata``, the number of records that have raw metadata."""
    records = F.col("document.ListRecords.record")
    with_metadata = F.filter(
        records, lambda record: record["metadata"][raw_format].isNotNull()
    )
    return (
        parse_bodies(
            responses,
            build_record_list_schema(
                f"struct<{build_metadata_field({raw_format: _SKIPPED_ELEMENT_SCHEMA})}>"
            ),
        )
        .withColumns(
            {
                "n_records": _array_size_or_zero(records),
                "n_with_metadata": _array_size_or_zero(with_metadata),
            }
        )
        .drop("document")
    )
