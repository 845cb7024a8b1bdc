"""Naive reference implementations that compute the expected corpus reports."""

import base64
import hashlib
import os
import re
import statistics
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def find_repeated_positions(words, n, ngram_counts):
    """Return the word positions covered by any n-gram that occurs more than once."""
    starts = [
        i for i, ngram in enumerate(word_ngrams(words, n)) if ngram_counts[ngram] > 1
    ]
    return {start + offset for start in starts for offset in range(n)}


def license_names(text):
    """Match license names and return (n_words, n_base, first_word, last_word, base_labels)."""
    lowered = (text or "").translate(_LOWER_ASCII)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    matches = [
        (pos, label)
        for name, label in label_by_name.items()
        for pos, ngram in enumerate(word_ngrams(words, len(name.split())))
        if " ".join(ngram) == name
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def rule_secrets(text):
    """Detect secrets by regex and return (n_assign, n_access, n_hex, base_sha256)."""
    name_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern = name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans_by_rule = {
        "assign": [
            m.span()
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        (start, rank, end, rule)
        for rank, rule in enumerate(spans_by_rule)
        for start, end in spans_by_rule[rule]
    )
    return *map(len, spans_by_rule.values()), sha256(
        ",".join(f"{rule}:{start}:{end}" for start, _, end, rule in spans)
    )


def jaccard_groups(rows, shingle_size, threshold_percent):
    """Return (doc_id, n_shingles, component_id) rows, comparing all pairs that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = split_words((text or "").translate(_LOWER_ASCII))
        shingle_sets.append(
            set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    components = [{i} for i in range(len(rows))]
    for (a, b), overlap in overlaps.items():
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        if 100 * overlap >= threshold_percent * union_size and b not in components[a]:
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[i][0] for i in component} - {None}, default=None),
        )
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, components, strict=True
        )
    ]


def remove_repeated_ngrams(rows, n):
    """Remove repeated n-grams and return (doc_id, n_words, n_removed, remaining text) rows."""
    documents = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        ngram for _, words in documents for ngram in word_ngrams(words, n)
    )
    result = []
    for doc_id, words in documents:
        removed_positions = find_repeated_positions(words, n, ngram_counts)
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), remaining_text))
    return result


def quality_signals(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(find_repeated_positions(words, 3, Counter(word_ngrams(words, 3)))),
    )


def build_archive_index(pages):
    """Map (page_id, html) to (page_id, payload_bytes, payload_digest, record_type, refers_to)."""
    ids_by_html = defaultdict(set)
    for page_id, html in pages:
        ids_by_html[html or ""].add(page_id)
    result = []
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = max(ids_by_html[html or ""] - {None}, default=None)
        is_revisit = len(payload) >= 1000 and page_id != original_id
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        result.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    return result


@cache
def letters_of(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


@cache
def _encoding():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(text):
    """Return tiktoken's token IDs for the whole text, without chunking."""
    return _encoding().encode_ordinary(text)


def alignment_score(a, b):
    """Compute the Smith-Waterman score by filling in the full scoring matrix."""
    scores = defaultdict(int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal = scores[i - 1, j - 1] + (2 if x == y else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)


def best_similarity(words, template):
    """Return the highest longest-common-subsequence ratio between any span and the template."""
    best = 0.0
    for start in (i for i, word in enumerate(words) if word in template):
        lcs_row = [0] * (len(template) + 1)
        for span_len, word in enumerate(words[start : start + 2 * len(template)], 1):
            prev_row = lcs_row.copy()
            for j, template_word in enumerate(template):
                lcs_row[j + 1] = max(
                    prev_row[j + 1], lcs_row[j], prev_row[j] + (word == template_word)
                )
            best = max(best, 2 * lcs_row[-1] / (span_len + len(template)))
    return best


def host_failure_rates(host_counts):
    """Shrink each host's (failed, total) document rate toward a method-of-moments prior."""
    rates = [n_failed / n_docs for n_failed, n_docs in host_counts.values()]
    mean = statistics.mean(rates)
    mean_inverse_n = statistics.mean(1 / n for _, n in host_counts.values())
    between_variance = (
        statistics.variance(rates) - mean * (1 - mean) * mean_inverse_n
    ) / (1 - mean_inverse_n)
    prior_strength = mean * (1 - mean) / between_variance - 1
    return {
        host: (n_failed + mean * prior_strength) / (n + prior_strength)
        for host, (n_failed, n) in host_counts.items()
    }
