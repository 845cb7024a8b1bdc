"""Serialization and parsing of envelopes, the messages between the fetcher and the parser.

An envelope is a JSON object with string values. Its ``referrer`` is a nested, JSON-encoded object
of the same kind, as are the referrer's ``parameters`` and ``resumptionToken``. Envelopes sent to
the parser also have a ``response``, which holds the fetched body.

An unpacked envelope is a *request row* with the columns in :data:`REQUEST_COLUMNS`. Request rows
use null for unset values; the sentinels (empty string, 0 and -1) appear only inside envelopes.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.functions.text import empty_to_null, integer, null_to_empty, null_to_zero
from sheafline.operators.once import with_column_once
from sheafline.protocol import PARAMETER_COLUMNS, UNKNOWN_SIZE

# Cursor and list size of the page that issued the token, then the record counts seen and expected.
COUNTER_COLUMNS = ("token_cursor", "token_size", "current_size", "complete_size")
REQUEST_COLUMNS = (
    "base_url",
    "request_type",
    *PARAMETER_COLUMNS.values(),
    *COUNTER_COLUMNS,
)

# JSON keys at each nesting level of an envelope.
_PAYLOAD_KEYS = ("referrer", "response")
_REFERRER_KEYS = (
    "base_url",
    "request_type",
    "current_size",
    "complete_size",
    "parameters",
    "resumptionToken",
)
_TOKEN_KEYS = ("value", "cursor", "complete_size")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _parse_json_object(json_text: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys into a struct, or null unless the text is exactly one JSON object."""
    # from_json ignores trailing content. Wrapping the text in a two-element array forces a full parse.
    fields_ddl = ", ".join(f"`{key}`:string" for key in keys)
    wrapped = F.concat(F.lit("["), json_text, F.lit(",null]"))
    parsed = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
    # Bind the parsed array to a lambda variable so that using it twice does not parse it twice.
    return F.transform(
        F.array(parsed), lambda items: F.when(F.size(items) == 2, items[0])
    )[0]


def parse_referrers(df: DataFrame, referrer_json: Column) -> DataFrame:
    """Parse a referrer into the struct columns ``carried``, ``parameters`` and ``token_object``."""
    df = with_column_once(
        df, "carried", _parse_json_object(referrer_json, _REFERRER_KEYS)
    )
    parameters = _parse_json_object(F.col("carried.parameters"), PARAMETER_COLUMNS)
    token_object = _parse_json_object(F.col("carried.resumptionToken"), _TOKEN_KEYS)
    df = with_column_once(df, "parameters", parameters)
    return with_column_once(df, "token_object", token_object)


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the ``envelope`` struct and the nested referrer structs."""
    parsed = with_column_once(
        messages, "envelope", _parse_json_object(F.col("payload"), _PAYLOAD_KEYS)
    )
    return parse_referrers(parsed, F.col("envelope.referrer"))


def raw_referrer_columns() -> dict[str, Column]:
    """Return the raw string values of a parsed referrer, keyed by request column.

    The token is read from the token object, because the parameter of the same name may be stale.
    """
    return {
        "base_url": F.col("carried.base_url"),
        "request_type": F.col("carried.request_type"),
        **{
            column: F.col("parameters")[name]
            for name, column in PARAMETER_COLUMNS.items()
        },
        "token": F.col("token_object.value"),
        "token_cursor": F.col("token_object.cursor"),
        "token_size": F.col("token_object.complete_size"),
        "current_size": F.col("carried.current_size"),
        "complete_size": F.col("carried.complete_size"),
    }


def typed_referrer_columns() -> dict[str, Column]:
    """Return the typed request columns of a parsed referrer. Non-integer counters default to 0."""
    typed = {
        column: (
            null_to_zero(integer(value))
            if column in COUNTER_COLUMNS
            else empty_to_null(value)
        )
        for column, value in raw_referrer_columns().items()
    }
    return {
        **typed,
        "complete_size": F.nullif(typed["complete_size"], F.lit(UNKNOWN_SIZE)),
    }


def unpack(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into request columns plus ``readable``, ``stray_keys`` and ``body``.

    ``readable`` is true if the envelope, its referrer and its parameters are all JSON objects.
    Otherwise the other added columns are null. ``stray_keys`` flags unknown parameters, and
    ``body`` holds the response, which is null only if the envelope has none.
    """
    is_readable = F.col("parameters").isNotNull()
    parameter_keys = F.json_object_keys(F.col("carried.parameters"))
    columns = {
        **typed_referrer_columns(),
        "stray_keys": F.exists(
            parameter_keys, lambda key: ~key.isin(*PARAMETER_COLUMNS)
        ),
        "body": F.col("envelope.response"),
    }
    return parse_payloads(messages).select(
        *messages.columns,
        is_readable.alias("readable"),
        *(F.when(is_readable, value).alias(name) for name, value in columns.items()),
    )


def encode_expected_size(expected_size: Column | str) -> Column:
    """Encode an expected list size for an envelope, using -1 for unknown."""
    return F.coalesce(expected_size, F.lit(UNKNOWN_SIZE))


def envelope_size_columns() -> list[Column]:
    """Return a request row's ``current_size`` and ``complete_size`` in their envelope encoding."""
    return [
        F.col("current_size"),
        encode_expected_size("complete_size").alias("complete_size"),
    ]


def with_request_columns(df: DataFrame) -> DataFrame:
    """Add any missing request columns as typed nulls."""
    return df.withColumns(
        {
            column: F.lit(None).cast(
                "bigint" if column in COUNTER_COLUMNS else "string"
            )
            for column in REQUEST_COLUMNS
            if column not in df.columns
        }
    )


def referrer() -> Column:
    """Serialize a request row as referrer JSON. Every key is present and has a string value."""
    parameters = F.struct(
        *(
            null_to_empty(column).alias(name)
            for name, column in PARAMETER_COLUMNS.items()
        )
    )
    token_object = F.struct(
        null_to_empty("token").alias("value"),
        null_to_zero("token_cursor").cast("string").alias("cursor"),
        null_to_zero("token_size").cast("string").alias("complete_size"),
    )
    return F.to_json(
        F.struct(
            null_to_empty("base_url").alias("base_url"),
            null_to_empty("request_type").alias("request_type"),
            null_to_zero("current_size").cast("string").alias("current_size"),
            encode_expected_size("complete_size").cast("string").alias("complete_size"),
            F.to_json(parameters).alias("parameters"),
            F.to_json(token_object).alias("resumptionToken"),
        )
    )


def to_envelopes(requests: DataFrame, *tag_columns: str) -> DataFrame:
    """Convert request rows to string columns that form envelopes when written as JSON Lines.

    ``tag_columns`` become extra top-level keys. A ``body`` column is emitted as ``response``.
    """
    columns = [
        *(F.col(tag).cast("string") for tag in tag_columns),
        referrer().alias("referrer"),
    ]
    if "body" in requests.columns:
        columns.append(null_to_empty("body").alias("response"))
    return with_request_columns(requests).select(*columns)
