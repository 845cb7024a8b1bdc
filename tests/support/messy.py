"""Generate random input tables with dirty data that still satisfies their key constraints.

All data is synthetic, including the deliberately malformed XML and JSON. Numeric values and
timestamps are spread out so that a single key spans several of the blocks the jobs split it into.
"""

import datetime
import json
import random
from xml.sax.saxutils import escape, quoteattr

from tests.support.tables import at, envelope, page_xml, record_xml

HARVEST_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 99]
SETS = [
    "lumic",
    "lumic",
    "lumic:a",
    "lumic:a:b",
    "lumics",
    "LUMIC",
    "007",
    "é/澪 %",
    ":x",
    "",
]
TOKENS = [None, "", "t1", "t2", "t3", "t4", "a b~*|é&"]
FORMATS = [
    "eprintRaw",
    "eprintRaw",
    "eprintRaw",
    "oai_dc",
    "eprint",
    "EPRINTRAW",
    "",
    None,
]
VERBS = ["ListRecords"] * 6 + [
    "ListSets",
    "ListSets",
    "ListIdentifiers",
    "GetRecord",
    "listsets",
]
DATESTAMPS = [
    *(
        "2024-02-29",
        "2024-03-01",
        "2024-05-05T10:00:00Z",
        " \n2024-09-30 ",
        "2024-10-01",
    ),
    *("2022-01-01", "2023-02-29", "2024-3-1", "2024-03", "2024/03/01", "", None),
]
IDENTIFIERS = [
    *(
        f"oai:example.org:{paper_id}"
        for paper_id in (1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 70, 71)
    ),
    *(
        " oai:example.org:2\n",
        "oai:other:3",
        "4",
        "oai::5",
        "OAI:x:6",
        "oai:x:",
        " ",
        "",
        None,
    ),
]
TITLES = [
    "Plain",
    "Plain",
    " Two\n  lines\t",
    "\xa0x < y & z\xa0",
    'A "𝔽" \\ ]]>',
    " ",
    "",
    None,
]
BYLINES = [
    *(
        "A. One",
        "A (Lab, X), B, and C",
        "A and B,and C and and D",
        "and A, Jr., AND B and",
    ),
    *(
        "A (x (y, z), w), B",
        "A), B (C, D",
        " A ,\n,\tÉ ",
        "Sand and Andy",
        ",",
        " ",
        None,
    ),
]
CATEGORIES = ["lumic.AB", "lumic.AB x\tlumic.AB\n", "x.Y\xa0z", " ", "", None]
VERSION_LABELS = ["v1", "v1", "v2", "v02", "V1", "v", "v1234567890", "v1\n", "", None]
VERSION_DATES = [
    *("Sat, 29 Feb 2020 18:00:05 GMT", "Xyz, 1 Jan 2021 00:00:00 GMT"),
    *("Sun, 10 Mar 2024 02:30:00 GMT", "Mon, 29 Feb 2021 18:00:05 GMT"),
    *(
        "Sat, 1 feb 2020 18:00:05 GMT",
        "Sat, 1 Feb 2020 24:00:00 GMT",
        "Sat, 1 Feb 2020 18:00",
    ),
    *("Sat, 1 Feb 2020 18:00:05 GMT\n", "", None),
]
AUTHOR_NAMES = [
    *"AAAABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "a",
    "A ",
    "é",
    "é",
    "Ａ",
    "𝔽",
    " ",
    "",
    None,
]
COUNTERS = [
    "0",
    "0",
    "2",
    "2",
    "4",
    "4",
    "-1",
    "-1",
    "+4",
    " 4",
    "2.0",
    "many",
    "",
    "9" * 19,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html><OAI-PMH/></html>",
    "busy\n",
    "<OAI-PMHx/>",
    "<OAI-PMH>a & b",
]
MALFORMED_JSON = ["", "null", "[]", "{}", '"x"', '{"a":', "{} x", "{'a':'b'}"]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, factory, max_size: int) -> list | None:
        return (
            None
            if self.chance(0.08)
            else [factory() for _ in range(self.random.randint(0, max_size))]
        )

    def as_log(self, rows: list[dict]) -> list[dict]:
        """Add duplicates, including one heavily repeated row, and shuffle the result."""
        rows = (
            rows + self.random.choices(rows, k=len(rows) // 8) + [self.pick(rows)] * 30
        )
        return self.random.sample(rows, len(rows))

    def element(self, tag: str, text: str | None) -> str:
        if text is None:
            return ""
        should_escape = "]]>" in text or self.chance(0.8)
        return (
            f"<{tag}>{escape(text) if should_escape else f'<![CDATA[{text}]]>'}</{tag}>"
        )

    def attribute(self, name: str, value: str | None) -> str:
        return "" if value is None else f" {name}={quoteattr(value)}"

    def header(self) -> str:
        status = self.attribute(
            "status", self.pick([None] * 5 + ["deleted", "Deleted"])
        )
        specs = self.some(lambda: self.element("setSpec", self.pick(SETS)), 3) or []
        identifier = self.element("identifier", self.pick(IDENTIFIERS))
        datestamp = self.element("datestamp", self.pick(DATESTAMPS))
        return f"<header{status}>{identifier}{datestamp}{''.join(specs)}</header>"

    def version(self) -> str:
        label = self.attribute("version", self.pick(VERSION_LABELS))
        return f"<version{label}>{self.element('date', self.pick(VERSION_DATES))}</version>"

    def record(self) -> str:
        field_values = {
            "title": TITLES,
            "authors": BYLINES,
            "categories": CATEGORIES,
            "abstract": TITLES,
        }
        fields = [
            self.element(name, self.pick(values))
            for name, values in field_values.items()
        ]
        fields += self.some(self.version, 3) or []
        self.random.shuffle(fields)
        root = self.pick(["eprintRaw"] * 5 + ["eprintOld"])
        metadata = (
            f"<metadata><{root} xmlns='urn:raw'>{''.join(fields)}</{root}></metadata>"
        )
        parts = (part for part in (self.header(), metadata) if self.chance(0.95))
        return f"<record>\n {''.join(parts)}</record>"

    def set_element(self) -> str:
        spec = self.element("setSpec", self.pick([*SETS, " lumic\n", None]))
        return f"<set>{spec}{self.element('setName', self.pick(TITLES))}</set>"

    def body(self, verb: str) -> str | None:
        if self.chance(0.07):
            return self.pick(MALFORMED_BODIES)
        verb = self.pick(VERBS) if self.chance(0.05) else verb
        make_item = {"ListSets": self.set_element, "ListIdentifiers": self.header}.get(
            verb, self.record
        )
        content = "<!-- <record/> -->".join(self.some(make_item, 4) or [])
        if self.chance(0.9):
            cursor = self.attribute("cursor", self.pick([*COUNTERS, None]))
            list_size = self.attribute(
                "completeListSize", self.pick(["4"] * 40 + [*COUNTERS, None])
            )
            token = escape(self.pick(TOKENS) or " ")
            content += f"<resumptionToken{cursor}{list_size}>{token}</resumptionToken>"
        content = f"<{verb}>{content}</{verb}>"
        if self.chance(0.07):
            code = self.attribute("code", self.pick(["badArgument", " ", None]))
            content += f"<error{code}/><error code='second'>text</error>"
        prolog = self.pick(
            ["", "\n", '<?xml version="1.0"?>\n<?view a?><!-- <html> -->']
        )
        root = self.pick(["OAI-PMH", "oai:OAI-PMH"])
        document = f"{prolog}<{root} xmlns:oai='urn:oai'>{content}</{root}>"
        if self.chance(0.05):
            return document[: self.random.randrange(len(document))]
        return document + self.pick(
            [""] * 20 + ["\n<!-- done -->\n", "busy", "<br/>", "<OAI-PMH/>"]
        )

    def json_level(self, fields: dict) -> str:
        if self.chance(0.03):
            return self.pick(MALFORMED_JSON)
        return json.dumps(
            {key: value or "" for key, value in fields.items() if self.chance(0.98)}
        )

    def payload(self, with_response: bool) -> str | None:
        parameters = {
            "verb": self.pick(VERBS),
            "metadataPrefix": self.pick(FORMATS),
            "set": self.pick(SETS),
            "from": self.pick(DATESTAMPS),
            "until": "",
            "identifier": self.pick(IDENTIFIERS),
            "resumptionToken": self.pick(TOKENS),
            **({"Set": "x"} if self.chance(0.05) else {}),
        }
        token = {
            "value": self.pick(TOKENS),
            "cursor": self.pick(COUNTERS),
            "complete_size": "4",
        }
        referrer = {
            "base_url": "http://example.org/oai2",
            "request_type": self.pick(["GET", "POST", ""]),
            "current_size": self.pick(COUNTERS),
            "complete_size": self.pick(["4", "-1"] * 10 + COUNTERS),
            "parameters": self.json_level(parameters),
            "resumptionToken": self.json_level(token),
        }
        response = {"response": self.body(parameters["verb"])} if with_response else {}
        payload_json = self.json_level(
            {"referrer": self.json_level(referrer), **response}
        )
        return None if self.chance(0.02) else payload_json

    def queue(self, with_response: bool) -> list[dict]:
        payloads = [self.payload(with_response) for _ in range(250)]
        return self.as_log(
            [
                {
                    "message_id": i,
                    "harvest_id": self.pick(HARVEST_IDS[:7]),
                    "queued_at": at(i),
                    "payload": self.pick(payloads),
                }
                for i in range(400)
            ]
        )

    def harvest_runs(self) -> list[dict]:
        return [
            {
                "harvest_id": harvest_id,
                "base_url": f"http://mirror{harvest_id % 3 % 2}.example.org/oai2",
                "metadata_prefix": self.pick(FORMATS) if harvest_id > 1 else None,
                "from_date": self.pick([f"2024-{harvest_id:02d}-10"] * 20 + DATESTAMPS),
                "until_date": self.pick(
                    [f"2024-{harvest_id:02d}-20"] * 10 + DATESTAMPS
                ),
                "started_at": at(86_400 * 30 * (harvest_id // 2 * 2 - 4) + 43_200),
            }
            for harvest_id in sorted(set(HARVEST_IDS) - {99})
        ]

    def responses(self) -> list[dict]:
        verbs = [self.pick(VERBS) for _ in range(500)]
        return self.as_log(
            [
                {
                    "response_id": i * 1000,
                    "harvest_id": self.pick(HARVEST_IDS),
                    "verb": verb,
                    "metadata_prefix": self.pick(FORMATS),
                    "set_spec": self.pick([*SETS, None, " ", "澪" * 70]),
                    "page_seq": self.pick([-1, 0, 0, 1, 2, 3, 5000, 25_000]),
                    "fetched_at": at(i),
                    "body": self.body(verb),
                }
                for i, verb in enumerate(verbs)
            ]
        )

    def chains(self) -> list[dict]:
        return [
            {"harvest_id": harvest_id, "set_spec": spec}
            for harvest_id in sorted(set(HARVEST_IDS))
            for spec in sorted(set(SETS))
            if self.chance(0.85)
        ]

    def page_log(self) -> list[dict]:
        rows = []
        for chain in self.chains():
            start = self.pick([0, 0, 0, 0, 1, -2])
            step = self.pick([1, 1, 1, 1500])
            list_size = self.pick([2, 2, 4, 4, 6, 500])
            for page_index in range(self.pick([1, 2, 4, 8, 20])):
                page = {
                    **chain,
                    "page_seq": (start + page_index) * step,
                    "logged_at": at(self.pick([0, 0.0007, 3600, 3601, 4000, 7500.5])),
                    "request_token": self.pick(TOKENS),
                    "n_records": self.pick([2, 2, 2, 2, 0, 1, None]),
                    "next_token": self.pick([*TOKENS, None, None]),
                    "list_cursor": self.pick([2 * page_index, 2 * page_index, 3, None]),
                    "list_size": self.pick(
                        [list_size] * 18 + [0, 0, None, None, None, -1]
                    ),
                    "page_status": self.pick(["ok", "ok", "oai_error", "malformed"]),
                    "error_code": self.pick(
                        [None, None, None, "noRecordsMatch", "badArgument"]
                    ),
                }
                rows += [page] if self.chance(0.95) else []
        return self.as_log(rows)

    def fetch_attempts(self) -> list[dict]:
        def make_timestamp() -> datetime.datetime:
            year_offset = self.pick([0, 0, 365 * 86_400])
            return at(
                year_offset
                + 300 * self.random.randrange(50)
                + self.pick([0, 0, 1e-6, 7.5, 20])
            )

        return self.as_log(
            [
                {
                    **chain,
                    "page_seq": page_seq,
                    "attempt": attempt,
                    "started_at": make_timestamp(),
                    "http_status": self.pick(
                        [200, 200, 204, 429, 500, 503, None, None]
                    ),
                    "elapsed_ms": self.pick([0, 20, 350, 9000, None]),
                }
                for chain in self.chains()
                for page_seq in range(self.pick([1, 3]))
                for attempt in range(self.pick([0, 1, 1]), self.pick([2, 4, 6, 7]))
                if self.chance(0.85)
            ]
        )

    def harvested_records(self) -> list[dict]:
        def make_version() -> dict | None:
            fields = {
                "vno": self.pick(VERSION_LABELS),
                "vdate": self.pick(VERSION_DATES),
            }
            return None if self.chance(0.05) else fields

        def make_metadata() -> dict:
            return {
                "title": self.pick(TITLES),
                "authors": self.pick(BYLINES),
                "categories": self.pick(CATEGORIES),
                "abstract": self.pick(TITLES),
                "versions": self.some(make_version, 3),
            }

        text_fields = {"title": "T", "authors": "A", "categories": "c", "abstract": "x"}
        valid_metadata = {
            **text_fields,
            "versions": [{"vno": "v1", "vdate": VERSION_DATES[0]}],
        }
        return self.as_log(
            [
                {
                    "delivery_id": i * 50_000,
                    "harvest_id": self.pick(HARVEST_IDS),
                    "set_spec": self.pick(SETS),
                    "page_seq": self.pick([0, 0, 1, 2, 1500]),
                    "pos": i % 4,
                    "fetched_at": at(i * 43_200),
                    "oai_identifier": self.pick(IDENTIFIERS),
                    "datestamp": self.pick(DATESTAMPS),
                    "set_specs": self.some(
                        lambda: self.pick([*SETS, " lumic", None]), 3
                    ),
                    "deleted": self.chance(0.2),
                    **(valid_metadata if self.chance(0.4) else make_metadata()),
                }
                for i in range(700)
            ]
        )

    def stored_papers(self) -> list[dict]:
        def make_version() -> dict | None:
            submitted_at = at(
                self.pick([0, 43_200, 0.5]) - 86_400 * self.random.randrange(0, 200, 31)
            )
            fields = {
                "version_num": self.pick([1, 1, 2, 2, 3, 0, None]),
                "submission_date": None if self.chance(0.1) else submitted_at,
            }
            return None if self.chance(0.05) else fields

        dates = [
            None,
            *map(
                datetime.date.fromisoformat, ("2022-01-01", "2024-09-30", "2025-01-01")
            ),
        ]
        categories = ["lumic.AB", "lumic.CD", "lumic", "x.Y", "X.Y", " ", "", None]
        return [
            {
                "paper_id": str(paper_id),
                "set_spec": spec,
                "title": self.pick(TITLES),
                "publish_date": self.pick(dates),
                "authors": self.some(lambda: self.pick(AUTHOR_NAMES), 3),
                "categories": self.some(lambda: self.pick(categories), 3),
                "abstract_text": self.pick(TITLES),
                "versions": self.some(make_version, 6),
            }
            for paper_id in range(60)
            for spec in self.random.sample(sorted(set(SETS)), self.pick([1, 1, 2, 5]))
        ]

    def set_updates(self) -> list[dict]:
        chains = self.chains()
        return self.as_log(
            [
                {
                    "update_seq": i - 5,
                    **self.pick(chains),
                    "done": self.chance(0.8),
                    "written_at": at(self.random.randrange(100)),
                }
                for i in range(150)
            ]
        )

    def request_specs(self) -> list[dict]:
        valid_params = [
            "verb",
            "metadataPrefix",
            "set",
            "from",
            "until",
            "identifier",
            "resumptionToken",
        ]

        def make_override() -> dict | None:
            name = self.pick(valid_params * 6 + ["Set", "set ", "", None])
            return (
                None
                if self.chance(0.02)
                else {"param": name, "setting": self.pick(TITLES)}
            )

        return [
            {
                "spec_id": i,
                "base_url": self.pick(["http://example.org/oai2", 'http://é"\\', ""]),
                "request_type": self.pick(["GET", "POST", "", None]),
                "overrides": self.some(make_override, 6),
            }
            for i in range(150)
        ]


def _generate_conflicting_chains(seed: int) -> list[dict]:
    """Generate queued pages with several final pages per chain and conflicting paper records."""
    rng, rows = random.Random(seed), []
    # Scenarios for a three-record page: (token, records seen, reported list size, expected size).
    continuing = ("t", 0, 9, 9)
    incomplete = ("", 0, 9, 9)
    retried = ("", 0, 0, 9)
    complete = ("", 6, 9, 9)
    size_mismatch = ("", 6, 9, 8)
    for message_id in range(10**6, 10**6 + 150):
        scenarios = [continuing, incomplete, retried, complete, size_mismatch]
        ((token, n_seen, list_size, expected_size),) = rng.choices(
            scenarios, [8, 2, 2, 3, 1]
        )
        field_choices = (
            ("1234 ", ["", "2024-01-01"], [f"{message_id} {pos}", None])
            for pos in range(3)
        )
        records = (record_xml(*map(rng.choice, choices)) for choices in field_choices)
        body = page_xml("".join(records), token, list_size)
        spec = rng.choice("abcdefghijk ")
        base_row = {"message_id": message_id, "harvest_id": 60, "queued_at": at(0)}
        rows.append(
            {
                **base_row,
                "payload": envelope(
                    body, seen=n_seen, expected=expected_size, set=spec
                ),
            }
        )
    return rows + rows[::10]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    # A late run completes two sets with one record each, so their other records count as missing.
    late_key = {"harvest_id": 50}
    started_at = at(330 * 86_400)
    late_run = {
        **late_key,
        "base_url": "http://mirror1.example.org/oai2",
        "started_at": started_at,
    }
    late_page = {
        **late_key,
        "page_seq": 0,
        "logged_at": started_at,
        "n_records": 1,
        "list_size": 1,
    }
    late_pages = [
        {**late_page, "set_spec": spec, "page_status": "ok"} for spec in ("007", "")
    ]
    late_record = {
        **late_key,
        "page_seq": 0,
        "pos": 0,
        "fetched_at": started_at,
        "deleted": False,
    }
    late_records = [
        {
            **late_record,
            "delivery_id": 10**9 + i,
            "set_spec": spec,
            "oai_identifier": "4",
        }
        for i, spec in enumerate(("007", ""))
    ]
    tables = {
        "harvest_runs": [
            *generator.harvest_runs(),
            {**late_run, "from_date": "2024-03-01"},
        ],
        "responses": generator.responses(),
        "parser_queue": generator.queue(with_response=True)
        + _generate_conflicting_chains(seed),
        "request_queue": generator.queue(with_response=False),
        "page_log": generator.page_log() + late_pages,
        "fetch_attempts": generator.fetch_attempts(),
        "harvested_records": generator.harvested_records() + late_records,
        "stored_papers": generator.stored_papers(),
        "set_status": [
            {**chain, "done": generator.chance(0.7)} for chain in generator.chains()
        ],
        "set_updates": generator.set_updates(),
        "request_specs": generator.request_specs(),
        "record_lookups": [
            {"lookup_id": i, "oai_identifier": generator.pick(IDENTIFIERS)}
            for i in range(15)
        ],
    }
    record_responses = [
        row for row in generator.responses() if row["verb"] == "GetRecord"
    ]
    return {**tables, "record_responses": record_responses}
