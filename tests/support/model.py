"""Sequential Python reference implementations of jobs not expressible in SQL. They share no library code.

Each function named after a job takes the input folder and returns that job's expected rows.
"""

import contextlib
import datetime
import hashlib
import json
import re
from collections import Counter, defaultdict, deque
from urllib.parse import quote_plus
from xml.etree import ElementTree

import numpy as np

from tests.support.compare import read_table_rows

WHITESPACE = " \t\r\n"
PARAMETERS = {
    "verb": "verb",
    "metadataPrefix": "metadata_prefix",
    "set": "set_spec",
    "from": "from_date",
    "until": "until_date",
    "identifier": "oai_identifier",
    "resumptionToken": "token",
}
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def clean(text):
    return (text or "").strip(WHITESPACE) or None


def squeeze(text):
    return clean(re.sub(f"[{WHITESPACE}]+", " ", text or ""))


def parse_int(text):
    if text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def day(text):
    match = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", clean(text) or "")
    try:
        return match and datetime.date(*map(int, match.groups()))
    except ValueError:
        return None


def date_sort_key(date):
    return date.toordinal() if date else 0


def parse_timestamp(text):
    match = re.fullmatch(
        r"[A-Za-z]{3}, (\d\d?) (\w+) (\d{4}) (\d\d):(\d\d):(\d\d) GMT", text or ""
    )
    if not match:
        return None
    date, month, year, *time_parts = match.groups()
    try:
        return datetime.datetime(
            int(year), MONTHS.index(month) + 1, int(date), *map(int, time_parts)
        )
    except ValueError:
        return None


def authors(byline):
    parts = re.split(r"(?:,|(?<=[ ,])and(?= ))(?![^()]*\))", squeeze(byline) or "")
    return [clean(part) for part in parts if clean(part)]


def paper_id(identifier):
    return re.sub(r"^oai:[^:]+:", "", identifier)


def select_fields(row, *names):
    return {name: row[name] for name in names}


def distinct(folder, table, *key_columns):
    rows = {
        tuple(row[name] for name in key_columns): row
        for row in read_table_rows(folder, table)
    }
    return [rows[key] for key in sorted(rows)]


class ResponseBody:
    """A response body parsed with the standard library's XML parser."""

    def __init__(self, text):
        self.root, self.error_code = None, None
        remaining = text or ""
        while match := re.match(
            rf"[{WHITESPACE}]+|<\?.*?\?>|<!--.*?-->", remaining, re.DOTALL
        ):
            remaining = remaining[match.end() :]
        if not re.match(r"<(\w+:)?OAI-PMH[\s/>]", remaining):
            self.status = "not_oai"
            return
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            self.status = "malformed"
            return
        error = root.find("{*}error")
        if error is None:
            self.status, self.root = "ok", root
        else:
            self.status = "oai_error"
            self.error_code = clean(error.get("code"))

    def all(self, path):
        return find_children(self.root, path)

    def listed(self):
        specs = (child_text(element, "setSpec") for element in self.all("ListSets/set"))
        return [spec for spec in specs if spec]

    def summary(self):
        token = next(iter(self.all("ListRecords/resumptionToken")), {})
        return {
            "n_records": len(self.all("ListRecords/record")),
            "next_token": child_text(self.root, "ListRecords/resumptionToken"),
            "list_cursor": parse_int(clean(token.get("cursor"))),
            "list_size": parse_int(clean(token.get("completeListSize"))),
        }


def find_children(element, path):
    return [] if element is None else element.findall("{*}" + path.replace("/", "/{*}"))


def child_text(element, path):
    return next((clean(child.text) for child in find_children(element, path)), None)


def parse_header(header):
    specs = (clean(spec.text) for spec in find_children(header, "setSpec"))
    return {
        "oai_identifier": child_text(header, "identifier"),
        "datestamp": child_text(header, "datestamp"),
        "set_specs": [spec for spec in specs if spec],
        "deleted": header is not None and clean(header.get("status")) == "deleted",
    }


class ChainState:
    """Pagination state of a resumption token chain, advanced one page at a time."""

    def __init__(self, seen=0, expected=None, token=None):
        self.seen = seen
        self.expected = expected
        self.token = token
        self.token_page, self.state = {}, "pending"

    @property
    def ended(self):
        return self.state in ("drift", "complete")

    def take(self, page):
        size = page["list_size"]
        if not size:
            self.state = "retry"
        elif self.expected not in (None, size):
            self.state = "drift"
        else:
            self.expected = size
            self.seen += page["n_records"] or 0
            if page["next_token"]:
                self.state, self.token, self.token_page = (
                    "continue",
                    page["next_token"],
                    page,
                )
            else:
                self.state = "complete" if self.seen == size else "short"


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_envelope(payload):
    """Return an envelope's request fields and ``body``, or ``None`` if it cannot be parsed."""
    envelope = parse_json_object(payload) or {}
    referrer = parse_json_object(envelope.get("referrer")) or {}
    parameters = parse_json_object(referrer.get("parameters"))
    if parameters is None:
        return None
    expected = parse_int(referrer.get("complete_size")) or 0
    return {
        **{column: parameters.get(name) or None for name, column in PARAMETERS.items()},
        "base_url": referrer.get("base_url"),
        "token": (parse_json_object(referrer.get("resumptionToken")) or {}).get("value")
        or None,
        "current_size": parse_int(referrer.get("current_size")) or 0,
        "complete_size": None if expected == -1 else expected,
        "body": envelope.get("response"),
    }


def with_parsed_payload(row):
    """Return the row with its nested JSON payload parsed, so comparisons ignore key order and escaping."""
    if "payload" not in row:
        return row
    envelope = json.loads(row["payload"])
    referrer = json.loads(envelope["referrer"])
    nested_fields = {
        name: json.loads(referrer[name]) for name in ("parameters", "resumptionToken")
    }
    return {**row, "payload": {**envelope, "referrer": {**referrer, **nested_fields}}}


def build_nested_referrer(request, chain):
    return {
        "base_url": request["base_url"],
        "request_type": request["request_type"],
        "current_size": str(chain.seen),
        "complete_size": str(-1 if chain.expected is None else chain.expected),
        "parameters": {
            name: request.get(column) or "" for name, column in PARAMETERS.items()
        },
        "resumptionToken": {
            "value": request["token"] or "",
            "cursor": str(chain.token_page.get("list_cursor") or 0),
            "complete_size": str(chain.token_page.get("list_size") or 0),
        },
    }


def url(request):
    params = {name: request.get(column) for name, column in PARAMETERS.items()}
    if params["resumptionToken"]:
        params = select_fields(params, "resumptionToken", "verb")
    query = "&".join(
        f"{name}={quote_plus(params[name])}" for name in sorted(params) if params[name]
    )
    return request["base_url"] + (f"?{query}" if query else "")


def read_parsed_responses(folder, *verbs):
    responses = distinct(folder, "responses", "page_seq", "response_id")
    return [
        (row, ResponseBody(row["body"])) for row in responses if row["verb"] in verbs
    ]


def read_runs_by_id(folder):
    return {
        run["harvest_id"]: {
            **run,
            "request_type": "GET",
            "verb": "ListRecords",
            "metadata_prefix": run["metadata_prefix"] or "eprintRaw",
            "from_date": run["from_date"] or None,
            "until_date": run["until_date"] or None,
        }
        for run in read_table_rows(folder, "harvest_runs")
    }


def listings(folder):
    sets_by_run = defaultdict(set)
    for response, body in read_parsed_responses(folder, "ListSets"):
        sets_by_run[response["harvest_id"]].update(body.listed())
    return sets_by_run


def read_registered_sets(folder):
    rows = read_table_rows(folder, "set_status") + read_table_rows(
        folder, "set_updates"
    )
    return {(row["harvest_id"], row["set_spec"]) for row in rows}


def read_responses(folder):
    for row in distinct(folder, "responses", "response_id"):
        content = (row["body"] or "").encode()
        yield {
            **select_fields(row, "response_id", "harvest_id", "page_seq"),
            **{
                name: row[name] or None
                for name in ("verb", "metadata_prefix", "set_spec")
            },
            "body_bytes": len(content),
            "body_sha256": hashlib.sha256(content).hexdigest(),
        }


def extract_sets(folder):
    for response, body in read_parsed_responses(folder, "ListSets"):
        for pos, element in enumerate(body.all("ListSets/set")):
            yield {
                **select_fields(response, "response_id", "harvest_id"),
                "pos": pos,
                "set_spec": child_text(element, "setSpec"),
                "set_name": child_text(element, "setName"),
            }


def extract_records(folder, verb="ListRecords"):
    for response, body in read_parsed_responses(folder, verb):
        for pos, record in enumerate(body.all(f"{verb}/record")):
            yield flatten_record(response, pos, record)


stream_records = extract_records


def flatten_record(response, pos, record):
    raw = record.find("{*}metadata/{*}eprintRaw")
    return {
        **select_fields(response, "response_id", "harvest_id", "set_spec", "page_seq"),
        "pos": pos,
        **parse_header(record.find("{*}header")),
        "has_metadata": raw is not None,
        **{
            name: child_text(raw, name)
            for name in ("title", "authors", "categories", "abstract")
        },
        "versions": [
            {"vno": clean(version.get("version")), "vdate": child_text(version, "date")}
            for version in find_children(raw, "version")
        ],
    }


def parse_first_element(text):
    """Parse the leading XML element, ignoring trailing content. Return ``None`` if it is malformed."""
    prefixes = set(re.findall(r"[< ](\w+):\w", text)) - {"xml", "xmlns"}
    namespaces = " ".join(
        f'xmlns:{prefix}="urn:any"' for prefix in prefixes if prefix[0].isalpha()
    )
    parser = ElementTree.XMLPullParser(["start", "end"])
    depth = 0
    parser.feed(f"<root {namespaces}>{text}")
    with contextlib.suppress(ElementTree.ParseError):
        for event, element in parser.read_events():
            depth += 1 if event == "start" else -1
            if (event, depth) == ("end", 1):
                return element
    return None


def salvage_records(folder):
    for response, body in read_parsed_responses(folder, "ListRecords"):
        text = response["body"] if body.status == "malformed" else ""
        comment_or_cdata = r"(?s)<!--.*?(-->|$)|<!\[CDATA\[.*?(]]>|$)"
        markup = re.sub(comment_or_cdata, lambda match: " " * len(match[0]), text)
        for pos, start_tag in enumerate(re.finditer(r"<(\w+:)?record[\s/>]", markup)):
            record = parse_first_element(text[start_tag.start() :])
            if child_text(record, "header/identifier"):
                yield flatten_record(response, pos, record)


def written_name(person):
    parts = (
        child_text(person, part) or "" for part in ("forenames", "keyname", "suffix")
    )
    name = squeeze(" ".join(parts))
    affiliations = [
        squeeze(node.text)
        for node in find_children(person, "affiliation")
        if clean(node.text)
    ]
    return f"{name} ({', '.join(affiliations)})" if name and affiliations else name


def extract_record_content(record):
    for name in ("eprintRaw", "eprint", "eprintOld"):
        for element in find_children(record, f"metadata/{name}"):
            structured_authors = filter(
                None, map(written_name, find_children(element, "authors/author"))
            )
            byline_authors = authors(child_text(element, "authors"))
            yield {
                "metadata_format": name,
                "title": squeeze(child_text(element, "title")),
                "authors": (
                    list(structured_authors) if name == "eprint" else byline_authors
                ),
                "categories": re.findall(
                    f"[^{WHITESPACE}]+", child_text(element, "categories") or ""
                ),
                "abstract_text": child_text(element, "abstract"),
            }
    for element in find_children(record, "metadata/dc"):
        titles, creators, subjects, descriptions = (
            [
                clean(child.text)
                for child in find_children(element, name)
                if clean(child.text)
            ]
            for name in ("title", "creator", "subject", "description")
        )
        yield {
            "metadata_format": "oai_dc",
            "title": squeeze(next(iter(titles), None)),
            "authors": list(map(squeeze, creators)),
            "categories": list(map(squeeze, subjects)),
            "abstract_text": next(iter(descriptions), None),
        }


def crosswalk_records(folder):
    for response, body in read_parsed_responses(folder, "ListRecords"):
        for pos, record in enumerate(body.all("ListRecords/record")):
            header = parse_header(record.find("{*}header"))
            content = next(extract_record_content(record), None)
            if content and header["oai_identifier"] and not header["deleted"]:
                yield {
                    **select_fields(response, "response_id", "harvest_id", "set_spec"),
                    "pos": pos,
                    "paper_id": paper_id(header["oai_identifier"]),
                    "publish_date": day(header["datestamp"]),
                    **content,
                }


def summarize_pages(folder):
    for response, body in read_parsed_responses(folder, "ListRecords"):
        yield {
            **select_fields(
                response, "response_id", "harvest_id", "set_spec", "page_seq"
            ),
            "page_status": body.status,
            "error_code": body.error_code,
            **body.summary(),
        }


def list_identifiers(folder):
    for response, body in read_parsed_responses(
        folder, "ListRecords", "ListIdentifiers"
    ):
        if response["verb"] == "ListRecords":
            headers = [
                record.find("{*}header") for record in body.all("ListRecords/record")
            ]
        else:
            headers = body.all("ListIdentifiers/header")
        request = select_fields(
            response, "response_id", "harvest_id", "verb", "set_spec"
        )
        for pos, header in enumerate(headers):
            yield {**request, "pos": pos, **parse_header(header)}


def filter_format(folder):
    for response, body in read_parsed_responses(folder, "ListRecords"):
        if response["metadata_prefix"] in (
            "oai_dc",
            "eprint",
            "eprintOld",
            "eprintRaw",
        ):
            yield {
                **select_fields(
                    response, "response_id", "harvest_id", "set_spec", "metadata_prefix"
                ),
                "n_records": len(body.all("ListRecords/record")),
                "n_with_metadata": len(
                    body.all("ListRecords/record/metadata/eprintRaw")
                ),
            }


def bootstrap_harvest(folder):
    sets_by_run = listings(folder)
    for run_id, run in read_runs_by_id(folder).items():
        settings = {name: value for name, value in run.items() if name != "started_at"}
        initial_state = {"current_size": 0, "complete_size": -1, "done": False}
        for spec in sets_by_run[run_id]:
            yield {**settings, "set_spec": spec, **initial_state}


def set_list_changes(folder):
    sets_by_run = listings(folder)
    latest_run_by_url = {}
    for run in distinct(folder, "harvest_runs", "started_at", "harvest_id"):
        current_sets = sets_by_run[run["harvest_id"]]
        previous_id = latest_run_by_url.get(run["base_url"])
        if not current_sets:
            continue
        latest_run_by_url[run["base_url"]] = run["harvest_id"]
        for spec in (
            current_sets ^ sets_by_run[previous_id] if previous_id is not None else ()
        ):
            yield {
                **select_fields(run, "harvest_id", "base_url"),
                "set_spec": spec,
                "previous_harvest_id": previous_id,
                "change_kind": "added" if spec in current_sets else "removed",
            }


def harvest_run(folder):
    chains = {
        (run, spec): ChainState()
        for run, specs in listings(folder).items()
        for spec in specs
    }
    for response, body in read_parsed_responses(folder, "ListRecords"):
        if clean(response["set_spec"]):
            chain = chains.setdefault(
                (response["harvest_id"], response["set_spec"]), ChainState()
            )
            if not chain.ended:
                chain.take(body.summary())
    unfinished_runs = {
        run for (run, _), chain in chains.items() if chain.state != "complete"
    }
    for (run, spec), chain in chains.items():
        state = select_fields(vars(chain), "state", "seen", "expected", "token")
        yield {
            "harvest_id": run,
            "set_spec": spec,
            **state,
            "run_finished": run not in unfinished_runs,
        }


def enqueue_responses(folder):
    runs = read_runs_by_id(folder)
    chains = defaultdict(ChainState)
    for response, body in read_parsed_responses(folder, "ListRecords"):
        chain = chains[response["harvest_id"], response["set_spec"]]
        if (
            clean(response["set_spec"])
            and response["harvest_id"] in runs
            and not chain.ended
        ):
            request = {**runs[response["harvest_id"]], **response, "token": chain.token}
            referrer = build_nested_referrer(request, chain)
            yield {
                **select_fields(
                    request, "response_id", "harvest_id", "set_spec", "token"
                ),
                "current_size": chain.seen,
                "complete_size": int(referrer["complete_size"]),
                "payload": {"referrer": referrer, "response": response["body"] or ""},
            }
            chain.take(body.summary())


def build_work_list_fields(request, chain):
    """Build the work list fields for a request from the current chain state."""
    return {
        **select_fields(request, "harvest_id", "set_spec"),
        "token": chain.token,
        "current_size": chain.seen,
        "complete_size": -1 if chain.expected is None else chain.expected,
        "url": url({**request, "token": chain.token}),
    }


def harvest_cycle(folder):
    pages = {
        page[0]["response_id"]: page
        for page in read_parsed_responses(folder, "ListRecords")
    }
    queued = defaultdict(list)
    for row in enqueue_responses(folder):
        queued[row["harvest_id"], row["set_spec"]].append(row)
    for seed in bootstrap_harvest(folder):
        requests = [("first", None, build_work_list_fields(seed, ChainState()))]
        ended = False
        for row in queued[seed["harvest_id"], seed["set_spec"]]:
            response, body = pages[row["response_id"]]
            expected = None if row["complete_size"] == -1 else row["complete_size"]
            chain = ChainState(row["current_size"], expected, row["token"])
            chain.take(body.summary())
            ended |= chain.ended
            if not chain.ended:
                requests.append(
                    (
                        chain.state,
                        row["response_id"],
                        build_work_list_fields(seed | response, chain),
                    )
                )
        for request_no, (reason, response_id, request) in enumerate(requests):
            lineage = {
                "request_no": request_no,
                "reason": reason,
                "response_id": response_id,
            }
            yield {
                **request,
                **lineage,
                "waiting": request_no == len(requests) - 1 and not ended,
            }


def requeue_failed_requests(folder):
    statuses = defaultdict(dict)
    logged_pages = defaultdict(list)
    response_pages = defaultdict(list)
    for row in read_table_rows(folder, "fetch_attempts"):
        if 1 <= row["attempt"] <= 5:
            request_key = row["harvest_id"], row["set_spec"], row["page_seq"]
            statuses[request_key][row["attempt"]] = row["http_status"]
    for page in distinct(folder, "page_log", "harvest_id", "set_spec", "page_seq"):
        logged_pages[page["harvest_id"], page["set_spec"]].append(page)
    for response, body in read_parsed_responses(folder, "ListRecords"):
        if clean(response["set_spec"]):
            response_pages[response["harvest_id"], response["set_spec"]].append(
                response | body.summary()
            )

    runs = read_runs_by_id(folder)
    for (run, spec, page_seq), attempts in statuses.items():
        if run in runs and attempts.get(5, 0) is None and 200 not in attempts.values():
            chain = ChainState()
            for page in logged_pages[run, spec] or response_pages[run, spec]:
                if page["page_seq"] < page_seq and not chain.ended:
                    chain.take(page)
            if not chain.ended:
                yield {
                    **build_work_list_fields({**runs[run], "set_spec": spec}, chain),
                    "page_seq": page_seq,
                }


def user_requests(folder):
    for spec in read_table_rows(folder, "request_specs"):
        request = dict.fromkeys(PARAMETERS.values(), "")
        request.update(verb="Identify", metadata_prefix="eprintRaw")
        for override in spec["overrides"] or []:
            if not override or override["param"] not in PARAMETERS:
                break
            request[PARAMETERS[override["param"]]] = override["setting"] or ""
        else:
            method = spec["request_type"] or "GET"
            yield {
                **select_fields(spec, "spec_id", "base_url"),
                "request_type": method,
                **request,
            }


def write_requests(folder):
    for request in user_requests(folder):
        referrer = build_nested_referrer(request, ChainState())
        payload = {"spec_id": str(request["spec_id"]), "referrer": referrer}
        yield {
            **request,
            "current_size": "0",
            "complete_size": "-1",
            "payload": payload,
        }


def request_urls(folder):
    for request in user_requests(folder):
        yield {**select_fields(request, "spec_id", "request_type"), "url": url(request)}


def seed_requests(folder):
    runs = read_runs_by_id(folder)
    for run, spec in read_registered_sets(folder):
        if run in runs:
            request = {**runs[run], "set_spec": spec}
            yield {
                **select_fields(request, "harvest_id", "set_spec", "request_type"),
                "url": url(request),
            }


def next_requests(folder):
    runs = read_runs_by_id(folder)
    chains = {key: ChainState() for key in read_registered_sets(folder)}
    for page in distinct(folder, "page_log", "harvest_id", "set_spec", "page_seq"):
        chain = chains.setdefault((page["harvest_id"], page["set_spec"]), ChainState())
        is_last_page = page["page_status"] == "ok" and not page["next_token"]
        is_complete_list = not page["list_size"] and (
            is_last_page or page["error_code"] == "noRecordsMatch"
        )
        if chain.expected is None and is_complete_list:
            chain.state = "complete"
        elif not chain.ended:
            seen = chain.seen
            chain.take(page)
            chain.seen = seen if chain.state == "short" else chain.seen
    for (run, spec), chain in chains.items():
        if run in runs and not chain.ended:
            request = {**runs[run], "set_spec": spec, "token": chain.token}
            yield {
                **select_fields(request, "harvest_id", "set_spec", "token"),
                "reason": chain.state,
                "current_size": chain.seen,
                "complete_size": chain.expected,
                "url": url(request),
            }


def read_queued_responses(folder):
    for message in distinct(folder, "parser_queue", "message_id"):
        request = parse_envelope(message["payload"])
        yield select_fields(message, "message_id", "harvest_id"), request, ResponseBody(
            request and request["body"]
        )


def parse_and_advance(folder):
    for ids, request, body in read_queued_responses(folder):
        if request is None or request["body"] is None:
            null_fields = dict.fromkeys(
                ["set_spec", "n_items", "seen", "expected", "token"]
            )
            yield {**ids, "outcome": "unreadable", **null_fields}
            continue
        chain = ChainState(
            request["current_size"], request["complete_size"], request["token"]
        )
        if request["verb"] == "ListSets":
            chain.state, items = "sets", body.all("ListSets/set")
        else:
            chain.take(body.summary())
            items = body.all("ListRecords/record")
        yield {
            **ids,
            "outcome": chain.state,
            "set_spec": request["set_spec"],
            "n_items": len(items),
            "seen": chain.seen,
            "expected": -1 if chain.expected is None else chain.expected,
            "token": chain.token,
        }


def advance_state(folder):
    for ids, request, body in read_queued_responses(folder):
        if request and request["body"] is not None and request["verb"] != "ListSets":
            previous_state = select_fields(
                request, "current_size", "complete_size", "token"
            )
            chain = ChainState(*previous_state.values())
            chain.take(body.summary())
            yield {
                **ids,
                "set_spec": request["set_spec"],
                **{f"{name}_before": value for name, value in previous_state.items()},
                **body.summary(),
                "outcome": chain.state,
                **dict(
                    zip(
                        previous_state,
                        (chain.seen, chain.expected, chain.token),
                        strict=True,
                    )
                ),
            }


def audit_carried_counters(folder):
    steps = list(advance_state(folder))
    state_fields = ("token", "current_size", "complete_size")
    states_by_chain = defaultdict(lambda: [(None, 0, None)])
    for step in steps:
        if step["outcome"] in ("continue", "short"):
            states_by_chain[step["harvest_id"], step["set_spec"]].append(
                tuple(map(step.get, state_fields))
            )
    for step in steps:
        request_state = {name: step[f"{name}_before"] for name in state_fields}
        valid_states = states_by_chain[step["harvest_id"], step["set_spec"]]
        if step["set_spec"] and tuple(request_state.values()) not in valid_states:
            is_known_token = request_state["token"] in [
                token for token, *_ in valid_states
            ]
            token_finding = "wrong_counters" if is_known_token else "unknown_token"
            ids = select_fields(step, "message_id", "harvest_id", "set_spec")
            yield {
                **ids,
                **request_state,
                "finding": token_finding if request_state["token"] else "not_fresh",
            }


def stream_parser_worker(folder):
    sets = defaultdict(lambda: {"done": None, "n_requests": 0, "n_drifts": 0})
    for row, (_, _, body) in zip(
        parse_and_advance(folder), read_queued_responses(folder), strict=True
    ):
        run, spec, outcome = row["harvest_id"], row["set_spec"], row["outcome"]
        if outcome == "sets":
            for listed_spec in body.listed():
                sets[run, listed_spec]["done"] = False
        elif spec and outcome == "complete":
            sets[run, spec]["done"] = True
        elif spec:
            sets[run, spec]["n_drifts" if outcome == "drift" else "n_requests"] += 1
    return [
        {"harvest_id": run, "set_spec": spec, **row}
        for (run, spec), row in sets.items()
    ]


def bfs_distances(start, get_neighbours):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def rebuild_page_order(folder):
    pages = []
    token_graphs = defaultdict(lambda: defaultdict(set))
    for ids, request, body in read_queued_responses(folder):
        if request and request["verb"] == "ListRecords" and request["set_spec"]:
            graph = token_graphs[ids["harvest_id"], request["set_spec"]]
            graph[request["token"]].add(body.summary()["next_token"])
            pages.append((ids, request, graph))
    for ids, request, graph in pages:
        depth = bfs_distances(None, graph.__getitem__).get(request["token"])
        yield {**ids, "set_spec": request["set_spec"], "page_depth": depth}


def newest_last(record):
    return date_sort_key(day(record["datestamp"])), record["response_id"], record["pos"]


def record_to_paper(record, paper, spec):
    version_matches = (
        re.fullmatch(r"v([0-9]{1,9})", v["vno"] or "") for v in record["versions"]
    )
    return {
        "paper_id": paper,
        "set_spec": spec,
        "title": squeeze(record["title"]),
        "publish_date": day(record["datestamp"]),
        "authors": authors(record["authors"]),
        "categories": re.findall(f"[^{WHITESPACE}]+", record["categories"] or ""),
        "abstract_text": record["abstract"],
        "versions": [
            {
                "version_num": match and int(match[1]),
                "submission_date": parse_timestamp(version["vdate"]),
            }
            for match, version in zip(version_matches, record["versions"], strict=True)
        ],
    }


def read_latest_records(folder):
    return select_latest_records(extract_records(folder))


def select_latest_records(records):
    return {
        (paper_id(record["oai_identifier"]), record["set_spec"]): record
        for record in sorted(records, key=newest_last)
        if record["oai_identifier"]
        and clean(record["set_spec"])
        and (record["deleted"] or record["has_metadata"])
    }


def load_paper_store(folder):
    latest_records = read_latest_records(folder)
    return [
        record_to_paper(record, *key)
        for key, record in latest_records.items()
        if not record["deleted"]
    ]


def expected_store_after_landing(folder):
    """Return the expected store rows after ingesting all responses from the landing folder."""
    rows = read_table_rows(folder, "stored_papers")
    store = {
        (row["paper_id"], row["set_spec"]): {**row, "response_id": None} for row in rows
    }
    for key, record in read_latest_records(folder).items():
        if (
            date_sort_key(store.get(key, {}).get("publish_date"))
            <= newest_last(record)[0]
        ):
            store.pop(key, None)
            if not record["deleted"]:
                store[key] = {
                    **record_to_paper(record, *key),
                    "response_id": record["response_id"],
                }
    return store.values()


def stream_publish_sets(folder):
    outcomes = {row["message_id"]: row["outcome"] for row in parse_and_advance(folder)}
    chains = defaultdict(list)
    for ids, request, body in read_queued_responses(folder):
        if request and request["verb"] == "ListRecords" and clean(request["set_spec"]):
            chains[ids["harvest_id"], request["set_spec"]].append(
                (ids["message_id"], body)
            )
    for (run, spec), pages in chains.items():
        records = []
        for message_id, body in sorted(pages, key=lambda page: page[0]):
            response = {
                "response_id": message_id,
                "harvest_id": run,
                "set_spec": spec,
                "page_seq": None,
            }
            if outcomes[message_id] in ("continue", "short", "complete"):
                elements = enumerate(body.all("ListRecords/record"))
                records += [
                    flatten_record(response, pos, element) for pos, element in elements
                ]
            if outcomes[message_id] in ("complete", "drift"):
                break
        for key, record in select_latest_records(
            records if outcomes[message_id] == "complete" else []
        ).items():
            if not record["deleted"]:
                ids = {"completed_by": message_id, "message_id": record["response_id"]}
                yield {"harvest_id": run, **ids, **record_to_paper(record, *key)}


def flatten_xml_fields(element, path=""):
    """Yield ``(path, value, is_blank)`` for every descendant element and its attributes."""
    for child in element:
        child_path = path + child.tag.rpartition("}")[2]
        value = clean((child.text or "") + "".join(inner.tail or "" for inner in child))
        yield child_path, value, value is None and len(child) == 0
        for name, text in child.items():
            yield f"{child_path}/@{name.rpartition('}')[2]}", clean(text), clean(
                text
            ) is None
        yield from flatten_xml_fields(child, f"{child_path}/")


def profile_record_fields(folder):
    endpoints = {
        run["harvest_id"]: run["base_url"]
        for run in read_table_rows(folder, "harvest_runs")
    }
    records = [
        (endpoints[row["harvest_id"]], record)
        for table in ("responses", "record_responses")
        for row in distinct(folder, table, "response_id")
        if row["harvest_id"] in endpoints
        and row["verb"] in ("ListRecords", "GetRecord")
        for record in ResponseBody(row["body"]).all(f"{row['verb']}/record")
    ]
    totals = Counter(endpoint for endpoint, _ in records)
    occurrences_by_field = defaultdict(list)
    for record_id, (endpoint, record) in enumerate(records):
        for path, value, is_blank in flatten_xml_fields(record):
            occurrences_by_field[endpoint, path].append((record_id, value, is_blank))
    for (endpoint, path), occurrences in occurrences_by_field.items():
        record_ids, values, blank_flags = zip(*occurrences, strict=True)
        yield {
            "base_url": endpoint,
            "path": path,
            "n_records": len(set(record_ids)),
            "record_share": len(set(record_ids)) / totals[endpoint],
            "n_occurrences": len(occurrences),
            "n_blank": sum(blank_flags),
            "max_per_record": max(Counter(record_ids).values()),
            "n_distinct": len(set(values) - {None}),
        }


def merge_refetched_records(folder):
    rows = read_table_rows(folder, "stored_papers")
    stored = {(row["paper_id"], row["set_spec"]): row for row in rows}
    merged = {key: {**row, "action": "kept"} for key, row in stored.items()}
    latest_records = {
        paper_id(record["oai_identifier"]): record
        for record in sorted(extract_records(folder, "GetRecord"), key=newest_last)
        if record["oai_identifier"] and (record["deleted"] or record["has_metadata"])
    }
    source_keys = {
        (paper, spec)
        for paper, record in latest_records.items()
        for spec in record["set_specs"]
    }
    for key in source_keys | {key for key in stored if key[0] in latest_records}:
        record, stored_date = latest_records[key[0]], stored.get(key, {}).get(
            "publish_date"
        )
        if date_sort_key(stored_date) > newest_last(record)[0]:
            continue
        merged.pop(key, None)
        if not record["deleted"]:
            action = "replaced" if key in stored else "inserted"
            merged[key] = {**record_to_paper(record, *key), "action": action}
    return merged.values()


def read_current_papers(folder):
    rows = distinct(folder, "stored_papers", "set_spec", "paper_id")[::-1]
    rows.sort(key=lambda row: date_sort_key(row["publish_date"]))
    return {row["paper_id"]: row for row in rows}


def plan_record_refetch(folder):
    stored_dates = {
        paper: row["publish_date"] for paper, row in read_current_papers(folder).items()
    }
    latest_headers = {
        paper_id(header["oai_identifier"]): header
        for header in sorted(list_identifiers(folder), key=newest_last)
        if header["verb"] == "ListIdentifiers"
        and header["oai_identifier"]
        and day(header["datestamp"])
    }
    for paper, header in latest_headers.items():
        listed_date = day(header["datestamp"])
        stored_date = stored_dates.get(paper)
        if header["deleted"]:
            action = (
                paper in stored_dates
                and (stored_date is None or stored_date <= listed_date)
                and "remove"
            )
        elif paper in stored_dates:
            action = (
                stored_date is None or stored_date < listed_date
            ) and "fetch_changed"
        else:
            action = "fetch_new"
        if action:
            dates = {"listed_date": listed_date, "stored_date": stored_date}
            yield {
                "paper_id": paper,
                **select_fields(header, "oai_identifier"),
                "action": action,
                **dates,
            }


def group_coauthors_by_author(folder):
    coauthor_sets = defaultdict(list)
    for paper in read_current_papers(folder).values():
        coauthors = {author for author in paper["authors"] or [] if clean(author)}
        for author in coauthors:
            coauthor_sets[author].append(coauthors)
    return coauthor_sets


def coauthor_components(folder):
    coauthor_sets = group_coauthors_by_author(folder)
    visited = set()
    for root in sorted(coauthor_sets):
        if root not in visited:
            members = bfs_distances(
                root, lambda author: set().union(*coauthor_sets[author])
            )
            visited.update(members)
            for author in members:
                yield {
                    "author": author,
                    "component": root,
                    "component_size": len(members),
                }


def collaboration_distance(folder):
    coauthor_sets = group_coauthors_by_author(folder)
    if coauthor_sets:
        source = min(
            coauthor_sets, key=lambda author: (-len(coauthor_sets[author]), author)
        )
        distances = bfs_distances(
            source, lambda author: set().union(*coauthor_sets[author])
        )
        for author in coauthor_sets:
            yield {"author": author, "distance": distances.get(author)}


def compute_exact_ranks(folder):
    """Compute each author's PageRank by solving the random walk's linear system."""
    coauthor_sets = group_coauthors_by_author(folder)
    index = {author: i for i, author in enumerate(coauthor_sets)}
    transitions = np.zeros((len(index), len(index)))
    for author, groups in coauthor_sets.items():
        for group in groups:
            transitions[[index[member] for member in group], index[author]] += (
                1 / len(groups) / len(group)
            )
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions, np.full(len(index), 0.15)
    )
    return dict(zip(index, scores, strict=True))
