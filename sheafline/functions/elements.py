"""Schemas and value extractors for the XML elements of a record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheafline.functions.text import cleaned, null_to_empty_array

# Parse text as an array of fragments so that interleaved comments and child elements are skipped.
TEXT_SCHEMA = "struct<_VALUE:array<string>>"
HEADER_SCHEMA = f"struct<_status:string, identifier:{TEXT_SCHEMA}, datestamp:{TEXT_SCHEMA}, setSpec:array<{TEXT_SCHEMA}>>"
RAW_METADATA_SCHEMA = f"""struct<
    title:{TEXT_SCHEMA}, authors:{TEXT_SCHEMA}, categories:{TEXT_SCHEMA}, abstract:{TEXT_SCHEMA},
    version:array<struct<_version:string, date:{TEXT_SCHEMA}>>
>"""

# Sentinel inserted into a document before parsing and stripped from the parsed values. It consists
# of rare characters that are valid in both XML names and text.
ESCAPE_MARKER = "\u02d1\u0387\u3005\u02d0"


def extract_value(parsed_value: Column) -> Column:
    """Strip escape markers from a parsed attribute or text and trim it; null if missing or blank."""
    return cleaned(F.replace(parsed_value, F.lit(ESCAPE_MARKER)))


def text_of(element: Column) -> Column:
    """Return an element's trimmed text, or null if it is missing or blank."""
    return extract_value(F.array_join(element["_VALUE"], ""))


def extract_texts(elements: Column) -> Column:
    """Return the non-blank texts of repeated elements as an ordered array. Never null."""
    return null_to_empty_array(F.array_compact(F.transform(elements, text_of)))


def extract_header_fields(header: Column) -> list[Column]:
    """Extract the columns of a struct parsed with :data:`HEADER_SCHEMA`."""
    return [
        text_of(header["identifier"]).alias("oai_identifier"),
        text_of(header["datestamp"]).alias("datestamp"),
        extract_texts(header["setSpec"]).alias("set_specs"),
        extract_value(header["_status"]).eqNullSafe("deleted").alias("deleted"),
    ]


def extract_raw_metadata_fields(metadata: Column) -> list[Column]:
    """Extract the columns of a struct parsed with :data:`RAW_METADATA_SCHEMA`."""

    def extract_version(element: Column) -> Column:
        label = extract_value(element["_version"])
        date = text_of(element["date"])
        return F.struct(label.alias("vno"), date.alias("vdate"))

    text_fields = ("title", "authors", "categories", "abstract")
    return [
        *(text_of(metadata[name]).alias(name) for name in text_fields),
        null_to_empty_array(F.transform(metadata["version"], extract_version)).alias(
            "versions"
        ),
    ]
