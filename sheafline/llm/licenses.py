"""License detection by diagonal voting.

Each word n-gram shared by a text and a template votes for a *diagonal*: its position in the text
minus its position in the template. An exact copy puts all its votes on one diagonal, and each word
insertion or deletion shifts the remaining votes to an adjacent one. Nearby diagonals are merged
into bands, and the span of each band with enough votes is aligned with the template word by word.
"""

from collections.abc import Callable, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheafline.llm.frames import join_sparse, document_key, make_text_udf, text_or_empty
from sheafline.llm.license_templates import TEMPLATES, LicenseTemplate
from sheafline.llm.words import ALPHANUMERIC, TokenizedTexts, hash_ngrams, split_words
from sheafline.operators.skew import skew_join
from sheafline.sources.scratch import materialize

# License names use bigrams. Notices use trigrams, as they are full of common bigrams like "of the".
_EXACT_WIDTH, _LOOSE_WIDTH = 2, 3

# Maximum gap between diagonals in a band, i.e. the most consecutive word insertions or deletions.
_MAX_SHIFT = 8

# Minimum fraction of a notice's n-grams that must vote for a band before it is verified.
_MIN_VOTE_SHARE = 0.2

# Limit on total template words, since the index is broadcast at tens of bytes per word.
_MAX_TEMPLATE_WORDS = 1_000_000

_MATCHES_SCHEMA = (
    "array<struct<template: int, label: string, first_word: bigint, end_word: bigint, "
    "similarity: double>>"
)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ALPHANUMERIC, lower_ascii=True)


def _get_ngram_width(template: LicenseTemplate) -> int:
    return _EXACT_WIDTH if template.exact else _LOOSE_WIDTH


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Find all license names and quoted license notices in each document.

    Words are runs of ASCII letters, digits and characters from other scripts; only A-Z is
    lowercased. An exact template matches when its words appear consecutively. Other templates match
    spans whose ``similarity``, the fraction of span and template words that can be aligned in
    order, is at least ``min_similarity``.

    Returns one row per input row with ``doc_id``, ``n_words`` and ``matches``, sorted by start
    position. Each match has its ``template`` index, its ``label`` and the word range
    ``[first_word, end_word)``. Overlapping matches are all reported. Null or empty texts have no
    matches, duplicate rows get identical results, ids may be null, and other columns are ignored.
    Only texts with a candidate span are shuffled.
    """
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    diagonals = materialize(_collect_diagonal_votes(texts, templates), "license-votes")
    spans = materialize(_merge_bands(diagonals), "license-spans")
    verify_udf = make_text_udf(
        _make_span_verifier(templates, min_similarity), _MATCHES_SCHEMA
    )
    verified = join_sparse(texts, spans, "inner").select(
        "key", verify_udf("text", "spans").alias("matches")
    )

    duplicate_index = F.explode(F.sequence(F.lit(1), "n_rows"))
    doc_rows = diagonals.where(F.col("template").isNull()).select(
        "key", "n_words", duplicate_index
    )
    return skew_join(doc_rows, verified.distinct(), ["key"], "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per template n-gram, with its position and the template's band thresholds."""
    rows = []
    for template_id, template in enumerate(templates):
        words = _words(pa.array([template.text]))
        width = _get_ngram_width(template)
        (ngrams,) = hash_ngrams(words, words.hashes(), width).to_pylist()
        if not ngrams:
            raise ValueError(
                f"The template {template.text!r} needs at least {width} words."
            )
        max_shift, min_vote_share = (
            (0, 1.0) if template.exact else (_MAX_SHIFT, _MIN_VOTE_SHARE)
        )
        metadata = (
            template_id,
            len(words.starts),
            max_shift,
            min_vote_share * len(ngrams),
        )
        rows += [(ngram, position, metadata) for position, ngram in enumerate(ngrams)]
    if len(rows) > _MAX_TEMPLATE_WORDS:
        raise ValueError(f"The templates may have {_MAX_TEMPLATE_WORDS} words in all.")
    metadata_schema = (
        "struct<number: int, n_words: int, max_shift: int, min_votes: double>"
    )
    return spark.createDataFrame(
        rows, f"gram bigint, template_at int, template {metadata_schema}"
    )


def _collect_diagonal_votes(
    texts: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Collect the matching template positions for each text, template and diagonal.

    Each text also gets a row with a null template that carries its ``n_words`` and ``n_rows``.
    """

    def hash_batch(batch: pa.Array) -> pa.Array:
        words = _words(batch)
        hashes = words.hashes()
        ngrams = {
            f"by_{k}": hash_ngrams(words, hashes, k)
            for k in (_EXACT_WIDTH, _LOOSE_WIDTH)
        }
        return pa.record_batch({"n_words": words.counts, **ngrams}).to_struct_array()

    ngram_cols = [f"by_{_EXACT_WIDTH}", f"by_{_LOOSE_WIDTH}"]
    hashed_schema = ", ".join(
        ["n_words bigint", *(f"{name} array<bigint>" for name in ngram_cols)]
    )
    null_sentinel = F.array(F.lit(None).cast("bigint"))
    ngrams = (
        texts.select(
            "key", F.inline(F.array(make_text_udf(hash_batch, hashed_schema)("text")))
        )
        .select(
            "key",
            "n_words",
            F.explode(F.array(null_sentinel, *ngram_cols)).alias("grams"),
        )
        .select("key", "n_words", F.posexplode("grams").alias("at", "gram"))
    )
    index = F.broadcast(_build_template_index(texts.sparkSession, templates))
    return (
        ngrams.join(index, "gram", "left")
        .where(F.col("template").isNotNull() | F.col("gram").isNull())
        .withColumn("diagonal", F.col("at") - F.col("template_at"))
        .groupBy("key", "n_words", "template", "diagonal")
        .agg(F.collect_set("template_at").alias("voters"), F.count("*").alias("n_rows"))
    )


def _merge_bands(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return, per text, the ``spans`` with enough votes."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    span = F.struct(
        F.greatest(F.min("diagonal"), F.lit(0)).alias("first_word"),
        (F.max("diagonal") + F.col("template.n_words")).alias("end_word"),
        F.col("template.number").alias("template"),
    )
    votes = F.size(F.array_distinct(F.flatten(F.collect_list("voters"))))
    return (
        diagonals.where(F.col("template").isNotNull())
        .withColumn("opens_band", gap > F.col("template.max_shift"))
        .withColumn("band", F.count_if("opens_band").over(window))
        .groupBy("key", "template", "band")
        .agg(span.alias("span"), votes.alias("votes"))
        .where(F.col("votes") >= F.col("template.min_votes"))
        .groupBy("key")
        .agg(F.collect_list("span").alias("spans"))
    )


def _make_span_verifier(
    templates: Sequence[LicenseTemplate], min_similarity: float
) -> Callable:
    """Return a batch function that keeps only the candidate spans that match their templates."""
    template_words = _words(
        pa.array([template.text for template in templates], pa.string())
    )

    def match_span(
        words: list[bytes], first_word: int, template_id: int
    ) -> tuple | None:
        template = templates[template_id]
        expected = template_words.between(
            *template_words.offsets[template_id : template_id + 2]
        )
        if words == expected:
            return template_id, template.label, first_word, first_word + len(words), 1.0
        *blocks, _ = SequenceMatcher(
            None, words, expected, autojunk=False
        ).get_matching_blocks()
        if template.exact or not blocks:
            return None
        start = first_word + blocks[0].a
        end = first_word + blocks[-1].a + blocks[-1].size
        similarity = (
            2 * sum(block.size for block in blocks) / (end - start + len(expected))
        )
        if similarity < min_similarity:
            return None
        return template_id, template.label, start, end, similarity

    def verify_spans(texts: pa.Array, spans_by_text: pa.Array) -> list:
        words, matches = _words(texts), []
        for row, spans in enumerate(spans_by_text.to_pylist()):
            base, limit = words.offsets[row : row + 2]
            row_matches = set()
            for start, end, template_id in map(dict.values, spans):
                row_matches.add(
                    match_span(
                        words.between(base + start, min(base + end, limit)),
                        start,
                        template_id,
                    )
                )
            matches.append(
                sorted(row_matches - {None}, key=lambda match: (match[2], match))
            )
        return matches

    return verify_spans
