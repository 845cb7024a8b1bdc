"""Text cleaning helpers. As in XML, whitespace means only space, tab, CR and LF."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
_WHITESPACE_PATTERN = r"[ \t\r\n]+"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def cleaned(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim_whitespace(text))


def squeezed(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and trim, returning null if the result is empty."""
    return empty_to_null(F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never null."""
    return F.ltrim(null_to_empty(text), F.lit(WHITESPACE)) == ""


def filter_non_blank(texts: Column | str) -> Column:
    """Return the non-blank elements of an array, unchanged and in order. Never null."""
    return null_to_empty_array(F.filter(texts, lambda text: ~is_blank(text)))


def words(text: Column | str) -> Column:
    """Split the text on whitespace. Null or blank text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), _WHITESPACE_PATTERN), "")


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on overflow or any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def null_to_empty_array(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def terms(*texts: Column | str) -> Column:
    """Tokenize the full texts into lowercase words for use as model features."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0
    )
