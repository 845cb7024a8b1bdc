"""Schemas of the input tables. Readers never infer a schema.

Tables marked as logs have at-least-once delivery: rows may arrive late or as exact duplicates.
"""

PAPER_FIELDS = """
    title string, publish_date date, authors array<string>, categories array<string>,
    abstract_text string, versions array<struct<version_num:int, submission_date:timestamp>>
"""

HEADER_FIELDS = (
    "oai_identifier string, datestamp string, set_specs array<string>, deleted boolean"
)

METADATA_FIELDS = """
    title string, authors string, categories string, abstract string,
    versions array<struct<vno:string, vdate:string>>
"""

MESSAGE_FIELDS = (
    "message_id bigint, harvest_id bigint, queued_at timestamp, payload string"
)

TABLES = {
    # The configuration of each harvest run.
    "harvest_runs": """
        harvest_id bigint, base_url string, metadata_prefix string, from_date string,
        until_date string, started_at timestamp
    """,
    # Log of response bodies, each with its originating request.
    "responses": """
        response_id bigint, harvest_id bigint, verb string, metadata_prefix string,
        set_spec string, page_seq bigint, request_token string, fetched_at timestamp, body string
    """,
    # Log of responses to single-record fetches. Its ID sequence is independent of the one above.
    "record_responses": """
        response_id bigint, harvest_id bigint, verb string, metadata_prefix string,
        oai_identifier string, fetched_at timestamp, body string
    """,
    # Logs of the messages queued for the parser and for the fetcher.
    "parser_queue": MESSAGE_FIELDS,
    "request_queue": MESSAGE_FIELDS,
    # Log with the parser's entry for each page of records.
    "page_log": """
        harvest_id bigint, set_spec string, page_seq bigint, logged_at timestamp,
        request_token string, n_records int, next_token string, list_cursor bigint,
        list_size bigint, page_status string, error_code string
    """,
    # Log of HTTP attempts. A null status indicates a transport error.
    "fetch_attempts": """
        harvest_id bigint, set_spec string, page_seq bigint, attempt int, started_at timestamp,
        http_status int, elapsed_ms bigint
    """,
    # Log of record deliveries, decoded but not cleaned.
    "harvested_records": f"""
        delivery_id bigint, harvest_id bigint, set_spec string, page_seq bigint, pos int,
        fetched_at timestamp, {HEADER_FIELDS}, {METADATA_FIELDS}
    """,
    # The paper store: one row per paper and set.
    "stored_papers": f"paper_id string, set_spec string, {PAPER_FIELDS}",
    # A snapshot of the done flags, and the log of subsequent updates.
    "set_status": "harvest_id bigint, set_spec string, done boolean",
    "set_updates": """
        update_seq bigint, harvest_id bigint, set_spec string, done boolean, written_at timestamp
    """,
    # User-submitted request specifications and identifier lookups.
    "request_specs": """
        spec_id bigint, base_url string, request_type string,
        overrides array<struct<param:string, setting:string>>
    """,
    "record_lookups": "lookup_id bigint, oai_identifier string",
}

# The deduplication key of each log with large rows.
LOG_ID_COLUMNS = {
    "responses": "response_id",
    "record_responses": "response_id",
    "parser_queue": "message_id",
    "request_queue": "message_id",
    "harvested_records": "delivery_id",
}
