"""OAI-PMH 2.0 constants and the fetch policy assumed by the jobs."""

# Protocol verbs.
GET_RECORD = "GetRecord"
IDENTIFY = "Identify"
LIST_IDENTIFIERS = "ListIdentifiers"
LIST_RECORDS = "ListRecords"
LIST_SETS = "ListSets"

# Metadata formats offered by endpoints. The paper store is built from the raw format. The last
# three names are defaults, since they vary by repository.
METADATA_FORMATS = ("oai_dc", "eprint", "eprintOld", "eprintRaw")
DUBLIN_CORE, STRUCTURED_FORMAT, OLD_FORMAT, RAW_FORMAT = METADATA_FORMATS

# Mapping from OAI-PMH request parameters to column names.
PARAMETER_COLUMNS = {
    "verb": "verb",
    "metadataPrefix": "metadata_prefix",
    "set": "set_spec",
    "from": "from_date",
    "until": "until_date",
    "identifier": "oai_identifier",
    "resumptionToken": "token",
}

# Request defaults.
DEFAULT_PARAMETERS = {"verb": IDENTIFY, "metadataPrefix": RAW_FORMAT}
DEFAULT_METHOD = "GET"

# Sentinel used in envelopes when the list size is not yet known.
UNKNOWN_SIZE = -1

# Error codes for an empty result list and an expired resumption token.
NO_RECORDS_MATCH = "noRecordsMatch"
BAD_RESUMPTION_TOKEN = "badResumptionToken"

# Fetch policy: attempts per request, linear backoff step and delay between requests (in seconds).
MAX_ATTEMPTS = 5
BACKOFF_STEP_S = 5
PAUSE_S = 15

# HTTP status codes for success and throttling.
HTTP_OK = 200
HTTP_THROTTLED = (429, 503)

# Composite keys. A chain is the sequence of pages for one set in one harvest run.
CHAIN_KEY = ("harvest_id", "set_spec")
PAGE_KEY = (*CHAIN_KEY, "page_seq")
ATTEMPT_KEY = (*PAGE_KEY, "attempt")
