"""Map records in any supported metadata format to a common paper schema.

The store is built from the raw format only, since no other format lists a paper's versions. The
others still provide the title, authors, categories and abstract, each with its own schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.functions.elements import (
    HEADER_SCHEMA,
    TEXT_SCHEMA,
    extract_header_fields,
    text_of,
    extract_texts,
)
from sheafline.functions.papers import author_list
from sheafline.functions.text import empty_to_null, null_to_empty_array, squeezed, words
from sheafline.functions.times import day_of
from sheafline.operators import bodies
from sheafline.operators.once import with_column_once
from sheafline.operators.papers import live_records
from sheafline.protocol import (
    CHAIN_KEY,
    DUBLIN_CORE,
    LIST_RECORDS,
    OLD_FORMAT,
    RAW_FORMAT,
    STRUCTURED_FORMAT,
)

_NAME_PARTS = ("forenames", "keyname", "suffix")
_PERSON_SCHEMA = f"struct<forenames:{TEXT_SCHEMA}, keyname:{TEXT_SCHEMA}, suffix:{TEXT_SCHEMA}, affiliation:array<{TEXT_SCHEMA}>>"
_DUBLIN_CORE_ELEMENTS = ("title", "creator", "subject", "description")


def _eprint_schema(authors_schema: str) -> str:
    return f"struct<title:{TEXT_SCHEMA}, authors:{authors_schema}, categories:{TEXT_SCHEMA}, abstract:{TEXT_SCHEMA}>"


def crosswalk_records(
    responses: DataFrame,
    raw_format: str = RAW_FORMAT,
    structured_format: str = STRUCTURED_FORMAT,
    old_format: str = OLD_FORMAT,
) -> DataFrame:
    """Return a paper row for each live record with metadata, including its ``metadata_format``.

    The format is detected from the body, regardless of what was requested. If a record has several,
    the order of precedence is raw, structured, old, then Dublin Core.
    """
    format_schemas = {
        raw_format: _eprint_schema(TEXT_SCHEMA),
        structured_format: _eprint_schema(f"struct<author:array<{_PERSON_SCHEMA}>>"),
        old_format: _eprint_schema(TEXT_SCHEMA),
        "dc": "struct<{}>".format(
            ", ".join(f"{n}:array<{TEXT_SCHEMA}>" for n in _DUBLIN_CORE_ELEMENTS)
        ),
    }
    page_schema = bodies.build_record_list_schema(
        f"struct<header:{HEADER_SCHEMA}, {bodies.build_metadata_field(format_schemas)}>"
    )
    pages = bodies.parse_bodies(
        bodies.filter_by_verb(responses, LIST_RECORDS), page_schema
    )
    elements = F.posexplode("document.ListRecords.record").alias("pos", "record")
    records = pages.select("response_id", *CHAIN_KEY, elements)
    live_df = live_records(
        records.select("*", *extract_header_fields(F.col("record.header")))
    )

    metadata = F.col("record.metadata")
    author_names = F.transform(
        metadata[structured_format]["authors"]["author"], _format_author_name
    )
    content = F.coalesce(
        _from_eprint(
            metadata, raw_format, author_list(text_of(metadata[raw_format]["authors"]))
        ),
        _from_eprint(
            metadata,
            structured_format,
            null_to_empty_array(F.array_compact(author_names)),
        ),
        _from_eprint(
            metadata, old_format, author_list(text_of(metadata[old_format]["authors"]))
        ),
        _from_dublin_core(metadata["dc"]),
    )
    return (
        with_column_once(live_df, "content", content)
        .where(F.col("content").isNotNull())
        .withColumn("publish_date", day_of("datestamp"))
        .select(
            "response_id", "pos", *CHAIN_KEY, "paper_id", "publish_date", "content.*"
        )
    )


def _format_author_name(person: Column) -> Column:
    """Format a structured author as a name plus any affiliations; null if the name is blank."""
    name = squeezed(F.concat_ws(" ", *(text_of(person[part]) for part in _NAME_PARTS)))
    affiliations = empty_to_null(
        F.array_join(extract_texts(person["affiliation"]), ", ")
    )
    return F.coalesce(
        F.concat(name, F.lit(" ("), squeezed(affiliations), F.lit(")")), name
    )


def _from_eprint(metadata: Column, metadata_format: str, authors: Column) -> Column:
    element = metadata[metadata_format]
    return _struct_if_present(
        element,
        metadata_format=F.lit(metadata_format),
        title=squeezed(text_of(element["title"])),
        authors=authors,
        categories=words(text_of(element["categories"])),
        abstract_text=text_of(element["abstract"]),
    )


def _from_dublin_core(element: Column) -> Column:
    """Map Dublin Core metadata to paper fields, using the first title and description.

    Any element may repeat. Later titles are variants, and later descriptions are comments.
    """
    return _struct_if_present(
        element,
        metadata_format=F.lit(DUBLIN_CORE),
        title=squeezed(F.get(extract_texts(element["title"]), 0)),
        authors=F.transform(extract_texts(element["creator"]), squeezed),
        categories=F.transform(extract_texts(element["subject"]), squeezed),
        abstract_text=F.get(extract_texts(element["description"]), 0),
    )


def _struct_if_present(element: Column, **fields: Column) -> Column:
    """Return the fields as a struct, or null if the source element is missing."""
    content = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.when(element.isNotNull(), content)
