"""Secret scanning with regex rules, supplemented by automata inferred from labelled credentials."""

import math
import random
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.llm.automata import Automaton
from sheafline.llm.frames import make_text_udf, valid_utf8_text, expand_struct

# Maps each kind to (regex whose capture group is the secret value, minimum value length).
SECRET_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Matches any token that could be a machine-generated key or contain one between separators.
MIN_KEY_CHARS = 16
_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_KEY_CHARS},}}={{0,2}}"
_SEPARATORS = "+/_-="

# Like the candidate pattern, but excludes plain words. Used only to select which texts to scan.
_PREFILTER_PATTERN = "|".join(
    [
        r"[A-Za-z0-9+/_-]{8}[A-Z0-9+/_-]",
        r"[0-9+/_-][A-Za-z0-9+/_-]{8}",
        r"[A-Za-z][A-Z][A-Za-z]{7}",
    ]
)

_BASE62 = string.ascii_letters + string.digits

# Publicly documented key formats, as (prefix, body alphabet, body length).
PUBLIC_FORMATS = {
    "aws_session_key": ("ASIA", string.ascii_uppercase + "234567", 16),
    "base64_key": ("", _BASE62 + "+/", 40),
    "github_token": ("ghp_", _BASE62, 36),
    "gitlab_token": ("glpat-", _BASE62 + "_-", 20),
    "google_api_key": ("AIza", _BASE62 + "_-", 35),
    "hex_key": ("", string.digits + "ABCDEF", 40),
    "npm_token": ("npm_", _BASE62, 36),
    "stripe_key": ("sk_live_", _BASE62, 24),
}

# The background model treats non-secrets (words, numbers, identifiers) as runs of one character class.
# Its parameters are the probability that a run continues and the effective size of each class.
_RUN_CONTINUATION_PROB = 0.85
_CHAR_CLASS_SIZES = {"[0-9]": 10, "[a-z]": 20, "[A-Z]": 20, "[^0-9a-zA-Z]": 3}

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, evidence: double, value_start: bigint>>"


def generate_synthetic_credentials(n_per_format: int = 300) -> list[tuple[str, str]]:
    """Generate labelled random strings in the :data:`PUBLIC_FORMATS`. None is a real credential."""
    rng = random.Random(0)
    return [
        (label, prefix + "".join(rng.choices(alphabet, k=length)))
        for label, (prefix, alphabet, length) in PUBLIC_FORMATS.items()
        for _ in range(n_per_format)
    ]


def extract_credential_examples(
    docs: DataFrame, max_examples: int = 2000, max_chars: int | None = 256
) -> list[tuple[str, str]]:
    """Extract rule-matched secrets from a corpus as training examples, labelled ``like_KIND``.

    Only values that look machine-generated are included: 16 or more characters with both letters
    and digits. After deduplication, the ``max_examples`` with the lowest hash are returned.
    ``max_chars`` limits the length of each value (``None`` for no limit), so together the two
    parameters bound the sample size.
    """

    def extract_labelled_secrets(texts: pa.Array) -> list:
        secrets_by_row = [[] for _ in range(len(texts))]
        for row_idx, text in _filter_matching_texts(
            texts, [pattern for pattern, _ in SECRET_RULES.values()]
        ):
            for kind, _, end, _, value_start in _match_rules(text):
                secrets_by_row[row_idx].append((f"like_{kind}", text[value_start:end]))
        return secrets_by_row

    secrets_udf = make_text_udf(
        extract_labelled_secrets, "array<struct<label: string, value: string>>"
    )
    examples = (
        docs.select(F.inline_outer(secrets_udf(valid_utf8_text())))
        .where(F.col("value").rlike(f"^(?=.*[0-9])(?=.*[A-Za-z]){_CANDIDATE_PATTERN}$"))
        .where(F.lit(True) if max_chars is None else F.length("value") <= max_chars)
        .distinct()
    )
    sample = examples.orderBy(F.xxhash64("value"), "value", "label").limit(max_examples)
    return [tuple(row) for row in sample.collect()]


def infer_formats(credentials: Iterable[tuple[str, str]]) -> dict[str, Automaton]:
    """Infer one automaton per label from (label, credential) pairs."""
    by_label = groupby(sorted(set(credentials)), lambda credential: credential[0])
    return {label: Automaton(value for _, value in group) for label, group in by_label}


def _filter_matching_texts(
    texts: pa.Array, patterns: list[str]
) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for texts matching any pattern, using one vectorized Arrow pass."""
    is_match = pc.match_substring_regex(texts, "|".join(patterns)).to_numpy(
        zero_copy_only=False
    )
    return ((row_idx, texts[row_idx].as_py()) for row_idx in np.flatnonzero(is_match))


def _match_rules(text: str) -> list[tuple]:
    return [
        (kind, *match.span(), None, match.start(1))
        for kind, (pattern, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def background_log_likelihoods(value: str) -> list[float]:
    """Return the background-model log2 likelihood of each prefix, starting with the empty one."""
    run_start_penalty = math.log2(
        (1 - _RUN_CONTINUATION_PROB)
        / (len(_CHAR_CLASS_SIZES) - 1)
        / _RUN_CONTINUATION_PROB
    )
    log_probs = [0.0] * len(value)
    for char_class, class_size in _CHAR_CLASS_SIZES.items():
        for run in re.finditer(f"{char_class}+", value):
            log_probs[run.start() : run.end()] = [
                math.log2(_RUN_CONTINUATION_PROB / class_size)
            ] * len(run[0])
            log_probs[run.start()] += run_start_penalty
    return list(accumulate(log_probs, initial=0.0))


def find_keys(
    value: str, formats: Mapping[str, Automaton], min_bits: float
) -> list[tuple]:
    """Return (label, start, end, evidence) for the whole token if it is a key, else for keys in it.

    An embedded key must start and end at a separator or a token boundary. Overlapping spans are
    merged and take the label and evidence of the highest-scoring one.
    """
    baseline = background_log_likelihoods(value)
    token_scores = [
        (automaton.log_likelihood(value) - baseline[-1], label)
        for label, automaton in formats.items()
    ]
    bits, label = max(token_scores, default=(-math.inf, None))
    if bits >= min_bits:
        return [(label, 0, len(value), bits)]

    separator_positions = [pos for pos, char in enumerate(value) if char in _SEPARATORS]
    starts = {0, *(pos + 1 for pos in separator_positions)}
    ends = {*separator_positions, len(value)}
    spans = sorted(
        (start, end, bits, label)
        for label, automaton in (formats.items() if separator_positions else ())
        for start, end, bits in automaton.best_spans(
            value, starts, ends, baseline, MIN_KEY_CHARS
        )
        if bits >= min_bits
    )
    merged = []
    for start, end, *best in spans:
        if merged and start < merged[-1][1]:
            start, prev_end, prev_best = merged.pop()
            end, best = max(end, prev_end), max(best, prev_best)
        merged.append((start, end, best))
    return [(label, start, end, bits) for start, end, (bits, label) in merged]


def _match_formats(
    text: str, formats: Mapping[str, Automaton], min_bits: float
) -> Iterator[tuple]:
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        if not (match[0].isalpha() and match[0][1:].islower()):
            for label, start, end, bits in find_keys(match[0], formats, min_bits):
                start = match.start() + start
                end = match.start() + end
                yield label, start, end, round(bits, 6), start


def _find_secrets(
    texts: pa.Array, formats: Mapping[str, Automaton], min_bits: float
) -> Iterator[tuple]:
    """Yield (row index, text, sorted spans) for each text that passes the prefilter."""
    for row_idx, text in _filter_matching_texts(
        texts, [_PREFILTER_PATTERN, *(pattern for pattern, _ in SECRET_RULES.values())]
    ):
        spans, covered = _match_rules(text), np.zeros(len(text), bool)
        for _, _, end, _, value_start in spans:
            covered[value_start:end] = True
        format_spans = _match_formats(text, formats, min_bits)
        spans += [span for span in format_spans if not covered[span[1] : span[2]].all()]
        yield row_idx, text, sorted(spans, key=lambda span: span[1])


def scan_secrets(
    docs: DataFrame, formats: Mapping[str, Automaton], min_bits: float = 16.0
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind`` and code point range [``start``, ``end``).

    The span of an assignment includes the variable name. The secret value itself begins at
    ``value_start``, which equals ``start`` for all other kinds.

    The :data:`SECRET_RULES` are applied first, taking leftmost non-overlapping matches per kind.
    Then every token of 16 or more key characters that is not a plain word is scored against all
    ``formats``. It is added with the best format's label if no rule covers it and its ``evidence``,
    the log-likelihood ratio against the background model, is at least ``min_bits``. Below that
    threshold, its separator-delimited substrings are scored to find keys in paths and after prefixes.

    Spans are sorted by start; on a tie, rule matches come first, in rule order. A null or empty text
    has no spans. No shuffle is needed, null ids and duplicate rows are preserved, and an existing
    ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list:
        spans_by_row = {
            row_idx: spans
            for row_idx, _, spans in _find_secrets(texts, formats, min_bits)
        }
        return [(spans_by_row.get(row_idx, []),) for row_idx in range(len(texts))]

    return expand_struct(
        docs, make_text_udf(scan_batch, f"secrets {_SPANS_SCHEMA}")(valid_utf8_text())
    )


def redact_secrets(
    docs: DataFrame,
    formats: Mapping[str, Automaton],
    min_bits: float = 16.0,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace every secret that :func:`scan_secrets` finds in ``text`` with ``mask``.

    Assignments keep their variable name, and overlapping values share one mask. Null texts, texts
    without secrets and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        redacted = [None] * len(texts)
        for row_idx, text, spans in _find_secrets(texts, formats, min_bits):
            pieces, cursor = [], 0
            for start, end in sorted(
                (value_start, end) for _, _, end, _, value_start in spans
            ):
                if start >= cursor:
                    pieces += [text[cursor:start], mask]
                cursor = max(cursor, end)
            redacted[row_idx] = "".join([*pieces, text[cursor:]]) if spans else None
        return redacted

    return docs.withColumn(
        "text",
        F.coalesce(make_text_udf(redact_batch, "string")(valid_utf8_text()), "text"),
    )
