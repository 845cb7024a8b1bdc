"""Jobs that run each operator on a directory of input tables and return a compact report.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
Reports replace long values with digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.llm import (
    bpe,
    credentials,
    pieces,
    quality,
    search,
    sharding,
    toxicity,
    warc,
)
from sheafline.llm.automata import Automaton
from sheafline.llm.conversations import RepairResult, repair_conversations
from sheafline.llm.decontamination import flag_contaminated
from sheafline.llm.digests import sha256_of_lines, sha256_of_ints
from sheafline.llm.frames import read_corpus_table
from sheafline.llm.jaccard import JaccardSimilarity, find_similar_groups
from sheafline.llm.license_templates import FAMILY_NAMES, TEMPLATES
from sheafline.llm.licenses import scan_licenses
from sheafline.llm.substrings import remove_repeated_passages
from sheafline.operators.skew import skew_join
from sheafline.sources.published import publish
from sheafline.sources.scratch import new_scratch_path


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout, which is never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, input_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, input_dir, "labels").where(~is_held_out())
    return toxicity.fit_toxicity(
        read_corpus_table(spark, input_dir, "documents"), labels
    )


def build_credential_formats(docs: DataFrame) -> dict[str, Automaton]:
    """Infer credential formats from publicly known formats and rule-based matches in the corpus."""
    return credentials.infer_formats(
        credentials.generate_synthetic_credentials()
        + credentials.extract_credential_examples(docs)
    )


def shard_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write documents to size-bounded shards and read them back to report each document's shard."""
    docs = read_corpus_table(spark, input_dir, "documents")
    shard_dir = f"{output_dir or new_scratch_path(spark, 'corpus')}/shards"
    sharding.write_shards(docs, shard_dir, F.col("doc_id"), max_bytes)
    shards = sharding.read_shards(spark, shard_dir, "doc_id bigint")
    return shards.select("row.doc_id", "shard", "local_depth", "n_bytes")


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with the best match's similarity score.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only the plain MIT, Apache and GPL
    family names.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_template_ids)
    )
    return scan_licenses(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def toxicity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it was held out from training."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, input_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("abusive_clauses").alias("n_clauses"),
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, then read them back and return an index of the records.

    Large duplicate payloads are stored as revisit records.
    """
    archive_dir = f"{output_dir or new_scratch_path(spark, 'corpus')}/archives"
    warc.write_archives(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    return warc.index_records(
        warc.read_archives(spark, archive_dir, split_bytes=4 * 2**20)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    return credentials.scan_secrets(docs, build_credential_formats(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.SECRET_RULES
        ),
        F.sha2(format_spans(filter_by_kind(*credentials.SECRET_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return find_similar_groups(docs, JaccardSimilarity(shingle_words=4, percent=85))


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, input_dir, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it and its source pass the rules."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return quality.apply_quality_rules(docs, host=F.col("source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the top match's item, score and span."""
    docs = read_corpus_table(spark, input_dir, "documents")
    top_match = F.col("worst")
    return flag_contaminated(
        docs, read_corpus_table(spark, input_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.coalesce(top_match["score"], F.lit(0.0)).alias("score"),
        "n_items",
        *(
            top_match[name].alias(name)
            for name in ("item_id", "first_word", "end_word")
        ),
    )


def token_report(
    spark: SparkSession, input_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and decoded bytes."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_texts(docs, bpe.Tokenizer(rank_file), decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def search_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_hits: int = 50,
) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by BM25 with k1 = 2 and b = 0.5.

    The index is saved as ``search_index`` in the output directory for reuse in later searches.
    """
    docs, queries = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    index = search.build_index(docs, output_dir and f"{output_dir}/search_index")
    return search.search(
        index, queries, n_hits, search.Bm25(k1_tenths=20, b_percent=50)
    )


def piece_report(
    spark: SparkSession, input_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of ids, text and spans."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    return pieces.encode_texts(
        docs, pieces.SentencePieceModel(model_file), decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha256_of_ints("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        sha256_of_ints("token_bounds").alias("bounds_sha256"),
    )


def conversation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each conversation's validation errors and minimum-cost repair.

    If ``output_dir`` is set, the repaired turns are written there as ``conversations``.
    """
    repair_result = repair_conversations(
        read_corpus_table(spark, input_dir, "conversations")
    )
    if output_dir:
        publish(repair_result.turns, f"{output_dir}/conversations")
    return build_audits_with_digests(repair_result)


def build_audits_with_digests(repair_result: RepairResult) -> DataFrame:
    """Add to each audit row the SHA-256 of its repaired turns, formatted as ``role:text`` lines."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    short_conv_digests = repair_result.gathered.select(
        "conv_id", F.sha2(F.array_join(lines, "\n"), 256)
    )
    long_conv_lines = repair_result.scattered.withColumn(
        "line", F.concat_ws(":", "role", "text")
    )
    digests = sha256_of_lines(long_conv_lines, "conv_id", "turn").union(
        short_conv_digests
    )
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    audits = skew_join(repair_result.audits, digests, ["conv_id"], "left")
    return audits.select(*repair_result.audits.columns, digest)
