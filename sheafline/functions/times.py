"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A[ \t\r\n]*+((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"

# Submission times use the email header date format: "Sat, 29 Feb 2020 18:00:05 GMT".
_SUBMISSION_TIME_PATTERN = (
    r"\A[A-Za-z]{3}, ([0-9]{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r" (?!0000)[0-9]{4} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]) GMT\z"
)


def day_of(text: Column | str) -> Column:
    """Parse the leading date of a datestamp or date bound; null if it is not a valid date."""
    return F.regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


def submission_time(text: Column | str) -> Column:
    """Parse a version's date as a timestamp; null unless it is valid and in the exact format."""
    without_weekday = F.regexp_extract(text, _SUBMISSION_TIME_PATTERN, 1)
    return F.try_to_timestamp(
        F.concat(without_weekday, F.lit("Z")), F.lit("d MMM yyyy HH:mm:ssX")
    )


def time_bucket(moment: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(moment) / bucket_seconds)


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(moment, SECONDS_PER_DAY).cast("int"))


def utc_text(moment: Column | str) -> Column:
    """Format a timestamp as ISO 8601, truncated to seconds, e.g. ``2020-02-29T18:00:05Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(moment), epoch).cast("string")
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1000)


def is_later(day: Column, other_day: Column) -> Column:
    """Check whether ``day`` is after ``other_day``, ordering nulls first. Never null."""
    return F.coalesce(day > other_day, day.isNotNull())
