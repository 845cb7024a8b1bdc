"""Build URLs from request rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheafline.functions.text import empty_to_null, null_to_empty
from sheafline.protocol import PARAMETER_COLUMNS

# In OAI-PMH, resumptionToken is an exclusive argument: only the verb may be sent with it.
_RESUMPTION_PARAMS = ("resumptionToken", "verb")


def form_encoded(value: Column | str) -> Column:
    """Form-encode a value, leaving exactly the RFC 3986 unreserved characters unescaped."""
    encoded = F.replace(F.url_encode(value), F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("*"), F.lit("%2A"))


def build_request_url() -> Column:
    """Build a request row's URL from its ``base_url`` and query parameters, sorted by name."""
    has_no_token = empty_to_null("token").isNull()
    params = []
    for name, column in sorted(PARAMETER_COLUMNS.items()):
        param = F.concat(F.lit(f"{name}="), form_encoded(empty_to_null(column)))
        params.append(
            param if name in _RESUMPTION_PARAMS else F.when(has_no_token, param)
        )
    return F.concat_ws(
        "?", null_to_empty("base_url"), empty_to_null(F.concat_ws("&", *params))
    )
