"""Filter records by set, date, identifier and format, as an endpoint does in selective harvests."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.functions.sets import belongs_to_set
from sheafline.functions.text import cleaned
from sheafline.functions.times import day_of
from sheafline.operators.skew import skew_join
from sheafline.protocol import METADATA_FORMATS

# Size limit for broadcasting an identifier list, and the estimated overhead per identifier.
_MAX_BROADCAST_BYTES = 100 * 2**20
_BYTES_PER_ENTRY = 64


def filter_with_identifier(records: DataFrame) -> DataFrame:
    """Trim ``oai_identifier`` and drop the rows where it is missing."""
    cleaned_df = records.withColumn("oai_identifier", cleaned("oai_identifier"))
    return cleaned_df.where(F.col("oai_identifier").isNotNull())


def filter_by_set(records: DataFrame, set_spec: str) -> DataFrame:
    """Return the records whose header lists the given set or one of its descendants."""
    return records.where(belongs_to_set("set_specs", F.lit(set_spec)))


def filter_by_datestamp(
    records: DataFrame,
    from_date: datetime.date | None = None,
    until_date: datetime.date | None = None,
) -> DataFrame:
    """Return the records last modified within the inclusive date range, adding ``stamp_day``.

    Both bounds are optional. Records with an invalid datestamp never match.
    """
    dated_df = records.withColumn("stamp_day", day_of("datestamp"))
    return dated_df.where(in_date_range(from_date, until_date))


def in_date_range(
    from_date: datetime.date | None, until_date: datetime.date | None
) -> Column:
    """Return a predicate that ``stamp_day`` is non-null and within the optional inclusive range."""
    day = F.col("stamp_day")
    condition = day.isNotNull() if from_date is None else day >= from_date
    return condition if until_date is None else condition & (day <= until_date)


def get_records(records: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the distinct records whose identifier appears at least once in ``requested_ids``.

    A small identifier list is broadcast, so only the matching records are shuffled. A large list
    requires a shuffle join, so the records are deduplicated first.
    """
    join_keys = ["oai_identifier"]
    records = filter_with_identifier(records)
    identifiers = filter_with_identifier(requested_ids).select(*join_keys)
    (size_bytes,) = identifiers.agg(
        F.sum(F.octet_length(*join_keys) + _BYTES_PER_ENTRY)
    ).first()
    if (size_bytes or 0) <= _MAX_BROADCAST_BYTES:
        matched_df = records.join(F.broadcast(identifiers), join_keys, "left_semi")
        return matched_df.select(*records.columns).distinct()
    return skew_join(records.distinct(), identifiers.distinct(), join_keys)


def filter_format(responses: DataFrame, *formats: str) -> DataFrame:
    """Return the responses requested in the given metadata formats (default: all known formats)."""
    return responses.where(
        F.col("metadata_prefix").isin(*(formats or METADATA_FORMATS))
    )
