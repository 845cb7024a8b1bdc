"""Pipeline that turns raw documents into training-ready token ids.

It drops toxic, near-duplicate and benchmark-contaminated documents, masks secrets, and tokenizes
the rest. Each stage takes the Spark session, the output of the previous stage, and the directory
containing the ``documents``, ``labels`` and ``benchmark`` tables.

All stages pass extra columns through, regardless of name, except that the last stage overwrites any
that collide with its three output columns. Null or empty text passes every filter and yields no
tokens, null ids are allowed, and empty input produces empty output. Text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.llm.bpe import Tokenizer, encode_texts
from sheafline.llm.credentials import redact_secrets
from sheafline.llm.decontamination import drop_contaminated
from sheafline.llm.frames import read_corpus_table, text_or_empty
from sheafline.llm.jaccard import JaccardSimilarity, drop_near_duplicates
from sheafline.llm.jobs import build_credential_formats, train_toxicity_model
from sheafline.llm.toxicity import score_toxicity
from sheafline.sources.published import (
    Outputs,
    next_version_number,
    versions,
    write_version,
)


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Duplicate rows are treated identically."""
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    scored_df = score_toxicity(packed_df, train_toxicity_model(spark, sf_dir))
    return scored_df.where(F.col("toxicity") < 0.5).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 80%.
    Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or edited.

    The alignment threshold is inclusive. Duplicate rows are treated identically.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each document and recompute ``n_chars`` where the text changed.

    Overlapping secrets share one mask. No rows are dropped, and duplicates are masked identically.
    """
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    masked_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("text") != F.col("row.text"), masked_row).otherwise(F.col("row"))
    return redact_secrets(packed_df, build_credential_formats(docs)).select(
        F.inline(F.array(row))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` check.

    ``round_trip`` is true if the ids decode to the original bytes, which holds for valid UTF-8.
    Input columns with these three names are overwritten. Duplicate rows are kept and get the same
    token ids.
    """
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    encoded_df = encode_texts(packed_df, Tokenizer(), decode_again=True)
    round_trip = F.col("decoded") == text_or_empty().cast("binary")
    token_cols = {"token_ids": F.col("token_ids"), "n_tokens": F.col("n_tokens")}
    token_cols["round_trip"] = round_trip
    passthrough_cols = [
        name for name in docs.drop("text").columns if name.lower() not in token_cols
    ]
    output_cols = {name: F.col("row")[name] for name in passthrough_cols} | token_cols
    return encoded_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Each stage publishes a table named after it in ``output_dir``, or in a scratch directory by
    default. All tables from one run share a version number. With ``resume``, the latest run that
    completed a stage continues from that point instead of a new run being started.
    """
    outputs = Outputs(spark, output_dir, "corpus")
    table_paths = [outputs.path(name) for name, _ in STAGES]
    n_runs = next_version_number(spark, table_paths[0])
    version = n_runs - 1 if resume and n_runs else n_runs

    docs = read_corpus_table(spark, sf_dir, "documents")
    for table_path, (_, stage) in zip(table_paths, STAGES, strict=True):
        version_path = versions(spark, table_path, version).get(version)
        version_path = version_path or write_version(
            stage(spark, docs, sf_dir), table_path, version
        )
        docs = spark.read.parquet(version_path)
    return docs
