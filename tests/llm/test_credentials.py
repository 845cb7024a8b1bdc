"""Tests for credential format inference and secret scanning. All keys are random test data."""

import math
import random
import string

import pytest

from sheafline.llm import credentials, jobs
from sheafline.llm.automata import Automaton
from tests.llm import plain
from tests.llm.corpus import make_df, write_corpus


def key(prefix, alphabet, length, seed):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def formats():
    return credentials.infer_formats(credentials.generate_synthetic_credentials())


def test_automaton_keeps_prefix_states_and_merges_random_body_states():
    automaton = Automaton(
        key("zq_", string.hexdigits[:16], 30, seed) for seed in range(200)
    )
    unseen = key("zq_", string.hexdigits[:16], 30, "unseen")
    assert 4 <= automaton.n_states <= 6
    assert automaton.log_likelihood(unseen) == pytest.approx(-4 * 30, abs=10)
    assert (
        automaton.log_likelihood("zx" + unseen[2:])
        < automaton.log_likelihood(unseen) - 7
    )
    for invalid_key in (
        "z9" + unseen[2:],
        unseen[3:],
        unseen + "!",
        unseen.upper(),
        "zq",
    ):
        assert automaton.log_likelihood(invalid_key) == -math.inf


def test_small_language_likelihoods_match_sample_frequencies():
    automaton = Automaton(["x-1"] * 300 + ["x_1"] * 100)
    probabilities = [
        2 ** automaton.log_likelihood(value) for value in ("x-1", "x_1", "x1")
    ]
    assert probabilities == pytest.approx([0.75, 0.25, 0], abs=0.06)


def test_detects_unseen_keys_and_ignores_lookalikes(spark, formats):
    keys = [
        (label, key(*spec, f"{label}{seed}"))
        for label, spec in credentials.PUBLIC_FORMATS.items()
        for seed in range(50)
    ]
    benign_text = (
        "1234567890123456 AbstractSingletonProxyFactory ASIANPACIFICAMERICANS npm_install_them"
        " ghp_is_the_prefix_of_a_token donaudampfschifffahrt /usr/local/share/doc/index"
    )
    docs = make_df(
        spark, enumerate([f"😀 see {value}." for _, value in keys] + [benign_text])
    )
    *rows, benign_row = (
        credentials.scan_secrets(docs, formats).orderBy("doc_id").collect()
    )
    detected = [
        [span[:3] for span in row.secrets] == [(label, 6, 6 + len(value))]
        for row, (label, value) in zip(rows, keys, strict=True)
    ]
    assert sum(detected) >= 0.9 * len(keys)
    assert benign_row.secrets == []


def test_rules_match_reference_and_feed_format_inference(spark, tmp_path):
    custom_keys = [
        key("acme-", string.ascii_uppercase + string.digits, 22, seed)
        for seed in range(61)
    ]
    texts = [
        f"bare {custom_keys[0]} here",
        *(f"API_KEY: '{value}'" for value in custom_keys[1:]),
    ]
    texts += [
        "token: token: abcdefgh",
        'PassWord" =  "12345 secret=123456',
        f"token={'a1' * 12} {'f' * 23} AKIA{'7' * 15} xAKIAAKIA{'Q' * 12}",
    ]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = jobs.secret_report(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row[1:5] for row in rows] == list(map(plain.rule_secrets, texts))
    assert [row.spans for row in rows[:2]] == ["like_assign:5:32", "assign:0:37"]
    assert rows[-1].spans == "assign:0:30,hex:6:30,access:76:96"


def test_assignment_span_covers_name_and_value(spark, tmp_path, formats):
    texts = [f"😀 Passwd' = '{'a1' * 12}'", f"{'0' * 23}api_key=made-up", "token=short"]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = jobs.secret_report(spark, corpus_dir).orderBy("doc_id").collect()
    spans = ["assign:2:37,hex:13:37", "hex:0:24,assign:23:38", ""]
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (s, plain.sha256(s)) for s in spans
    ]

    rows = credentials.scan_secrets(make_df(spark, enumerate(texts)), formats).orderBy(
        "doc_id"
    )
    values = [
        [row.text[s.value_start : s.end] for s in row.secrets] for row in rows.collect()
    ]
    assert values == [["a1" * 12] * 2, ["0" * 23 + "a", "made-up"], []]


def test_overlapping_secrets_are_redacted_once(spark, formats):
    token = key(*credentials.PUBLIC_FORMATS["github_token"], 1)
    texts = [f"é token='{'a1' * 12}.x' and {token}", "clean", None]
    rows = credentials.redact_secrets(
        make_df(spark, enumerate(texts)), formats
    ).orderBy("doc_id")
    assert [row.text for row in rows.collect()] == [
        "é token='<SECRET>' and <SECRET>",
        *texts[1:],
    ]


@pytest.mark.parametrize(
    "setting",
    [
        "https://example.org/hook/{}",
        "KEY_{}",
        "/srv/api/v2/{}/status",
        "deploy-{}-prod",
    ],
)
def test_redacts_keys_in_paths_and_after_prefixes(spark, formats, setting):
    specs = credentials.PUBLIC_FORMATS.values()
    keys = [key(*spec, f"embedded {seed}") for spec in specs for seed in range(50)]
    docs = make_df(
        spark, [(doc_id, setting.format(value)) for doc_id, value in enumerate(keys)]
    )
    prefix, suffix = setting.split("{}")
    rows = credentials.redact_secrets(docs, formats).collect()
    parts = [row.text.split("<SECRET>") for row in rows if "<SECRET>" in row.text]
    n_fully_redacted = sum(
        prefix.startswith(left) and suffix.endswith(rest[0]) for left, *rest in parts
    )
    assert n_fully_redacted >= 0.9 * len(keys)


def test_long_benign_paths_and_identifiers_are_not_flagged(spark, formats):
    benign_texts = [
        "https://example.org/docs/2024/getting-started-with-the-command-line",
        "src/main/java/org/example/AbstractSingletonProxyFactoryBean",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS_PER_HOST backup_2024-06-01_120000_final",
        "/reports/ASIANPACIFICAMERICANS/index part-00017-000000000000012345",
    ]
    rows = credentials.scan_secrets(
        make_df(spark, enumerate(benign_texts)), formats
    ).collect()
    assert [row.secrets for row in rows] == [[]] * len(benign_texts)


def test_single_pass_span_search_matches_brute_force(formats):
    rng = random.Random(0)
    keys = [
        key(*spec, seed)
        for spec in credentials.PUBLIC_FORMATS.values()
        for seed in "ab"
    ]
    for _ in range(60):
        segments = rng.choices([*keys, *["path", "KEY", "7", ""] * 4], k=5)
        value = "".join(segment + rng.choice("/_-+") for segment in segments)
        ends = [pos for pos, char in enumerate(value) if not char.isalnum()]
        starts = [0, *(pos + 1 for pos in ends)]
        baseline = credentials.background_log_likelihoods(value)
        for automaton in formats.values():
            expected = {}
            for start, end in ((a, b) for a in starts for b in ends if b - a >= 16):
                score = (
                    automaton.log_likelihood(value[start:end])
                    - baseline[end]
                    + baseline[start]
                )
                if score > expected.get(end, -math.inf):
                    expected[end] = score
            actual = automaton.best_spans(value, starts, ends, baseline, 16)
            assert {end: score for _, end, score in actual} == pytest.approx(expected)


def test_extracts_long_credentials_when_max_chars_is_none(spark):
    long_key = key("long_", string.ascii_letters + string.digits, 1000, 0)
    docs = make_df(spark, [(1, f"token = {long_key}")])
    assert credentials.extract_credential_examples(docs) == []
    assert credentials.extract_credential_examples(docs, max_chars=None) == [
        ("like_assign", long_key)
    ]
