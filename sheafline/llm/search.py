"""Exact top-k BM25 search with integer scores over a document-partitioned inverted index.

Each task indexes its input texts into *shards* of bounded size, so texts are never shuffled and
posting lists stay short even for very common terms. A search joins the query terms to the posting
lists and runs :mod:`sheafline.llm.range_maxima` on each shard and query *block*. Shards are
searched in waves of increasing size, using the current k-th score as the next wave's threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sheafline.llm.frames import make_text_udf, valid_utf8_text
from sheafline.llm.memory import limit_arrow_batch_size, released_memory
from sheafline.llm.range_maxima import ImpactLists
from sheafline.llm.words import (
    ALPHANUMERIC,
    to_list_array,
    split_into_blocks,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    split_words,
)
from sheafline.operators.sieve import BloomFilter
from sheafline.operators.skew import skew_join
from sheafline.session import get_shuffle_partitions
from sheafline.sources.published import empty_table, publish, read_published
from sheafline.sources.scratch import ScratchTables, new_scratch_path

# Start a new shard once the current shard's documents reach this many bytes.
_SHARD_BYTES = 8 * 2**20

# Approximate number of terms per query block.
_BLOCK_TERMS = 2**18

# Queries are batched until their posting lists total about this many postings.
_POSTINGS_PER_BATCH = 2**21

# Factor by which the cumulative number of searched shards grows with each wave.
_WAVE_GROWTH = 16

# Each row holds a term's posting list in one shard or, if term is null, the shard's document list.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_HITS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 parameters (``k1`` in tenths, ``b`` in percent) for reproducible scores.

    Given ``N`` documents with ``L`` terms in total, a document with ``n`` terms has length factor
    ``m = 100 - b + b * n * N // L``. A term with term frequency ``tf`` and document frequency
    ``df`` adds ``floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf // (1000 * tf + k1 * m))``.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} is out of range.")

    def length_factors(
        self, lengths: list[int], n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return ``k1 * m`` for each document length."""
        b = self.b_percent
        return self.k1_tenths * np.array(
            [100 - b + b * n * n_docs // n_terms for n in lengths]
        )


def _term_lists(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts, ALPHANUMERIC, lower_ascii=True)
    return to_list_array(words.offsets, words.strings().cast(pa.string()))


def _index_shard(
    shard: int, doc_ids: pa.Array, terms: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    """Yield the index rows for one shard, assigning document ordinals in ``doc_id`` order."""
    lengths = pc.list_value_length(terms).to_numpy().astype(np.int64)
    if not lengths.any():
        return
    id_order = pc.sort_indices(doc_ids).to_numpy()
    id_order = id_order[lengths[id_order] > 0]
    ordinals = np.zeros(len(lengths), np.int64)
    ordinals[id_order] = np.arange(len(id_order))
    doc_list = {
        "shard": shard,
        "doc_ids": doc_ids.take(id_order).to_pylist(),
        "lengths": lengths[id_order],
    }
    yield pa.RecordBatch.from_pylist([doc_list], _INDEX_SCHEMA)

    encoded = pc.list_flatten(terms).dictionary_encode().combine_chunks()
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys += np.repeat(ordinals, lengths)
    term_doc_keys.sort()
    run_starts = find_run_starts(term_doc_keys)
    term_freqs = np.diff(run_starts, append=len(term_doc_keys))
    postings = term_doc_keys[run_starts]
    offsets = np.append(find_run_starts(postings >> 32), len(postings))
    posting_cols = [
        to_list_array(offsets, values.astype(np.int32))
        for values in (postings, term_freqs)
    ]
    nulls = pa.nulls(len(encoded.dictionary), pa.list_(pa.int64()))
    shard_ids = pa.repeat(shard, len(nulls))
    yield pa.record_batch(
        [shard_ids, encoded.dictionary, *posting_cols, nulls, nulls],
        schema=_INDEX_SCHEMA,
    )


def build_index(docs: DataFrame, table: str | None = None) -> DataFrame:
    """Build an inverted index of all terms and publish it to ``table`` or a scratch directory.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Every row with at least one term is a document, including duplicates and rows with a null id.
    Null and empty texts are skipped, long texts are not truncated, and other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = TaskContext.get().partitionId() << 32
        for shard, chunks in enumerate(
            split_into_blocks(batches, _SHARD_BYTES), first_shard
        ):
            with released_memory():
                ids, terms = zip(
                    *((chunk["doc_id"], _term_lists(chunk["text"])) for chunk in chunks)
                )
                yield from _index_shard(
                    shard, pa.concat_arrays(ids), pa.chunked_array(terms)
                )

    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    index_df = texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    return publish(index_df, table or new_scratch_path(spark, "search-index"))


def read_index(spark: SparkSession, table: str) -> DataFrame:
    """Read the index that :func:`build_index` published to ``table``."""
    return read_published(spark, table, from_arrow_schema(_INDEX_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score: item_id, rank, doc_id, score.

    ``queries`` needs ``item_id`` and ``text``; other columns are ignored. There is no limit on the
    number or length of queries. Query terms are deduplicated, and rows with the same id (including
    null) form one query. Ranks start at 1, with ties broken by ascending ``doc_id``, nulls last.
    Queries without terms return no rows, and neither does any query against an empty index.
    """
    if k < 1:
        raise ValueError("Ask for at least one document.")
    spark = index.sparkSession
    scratch = ScratchTables(index.sparkSession, "search")
    doc_lists = index.where(F.col("term").isNull()).select(
        "shard", "doc_ids", "lengths"
    )
    shard_term_count = F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    n_shards, n_docs, n_terms = doc_lists.agg(
        F.count("*"), F.sum(F.size("lengths")), F.sum(shard_term_count)
    ).first()

    terms = F.explode(
        make_text_udf(_term_lists, "array<string>")(valid_utf8_text())
    ).alias("term")
    query_terms = scratch.save(
        queries.select(F.col("item_id").cast("bigint"), terms).distinct()
    )
    n_blocks = max(math.ceil(query_terms.count() / _BLOCK_TERMS), 1)
    query_terms = query_terms.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int")
    )
    doc_lists = doc_lists.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    postings = index.select(
        "shard", "term", "places", "counts", F.size("places").alias("n")
    )
    postings = scratch.save(
        BloomFilter(query_terms.select("term")).suspects(postings, F.col("term"))
    )
    idf = F.floor(1000 * F.log(F.lit(2.0 * (n_docs or 0) + 2) / (2 * F.sum("n") + 1)))
    term_weights = scratch.save(
        postings.groupBy("term").agg(idf.alias("weight")).where("weight > 0")
    )

    def search_group(shard_postings: pa.Table, doc_list: pa.Table) -> pa.Table:
        factors = bm25.length_factors(doc_list["lengths"][0].as_py(), n_docs, n_terms)
        shard_hits = (
            _search_shard(shard_postings, doc_list["doc_ids"][0].values, factors, k)
            if shard_postings
            else []
        )
        return pa.concat_tables([_HITS_SCHEMA.empty_table(), *shard_hits])

    top_hits = _top_k_per_query(empty_table(spark, from_arrow_schema(_HITS_SCHEMA)), k)
    shard_bucket = F.pmod(F.xxhash64("shard"), F.lit(n_shards))
    n_tasks = get_shuffle_partitions(spark)
    for start, end in pairwise(_compute_wave_bounds(n_shards)):
        thresholds = top_hits.where(F.col("rank") == k).select("item_id", "score")
        query_struct = F.struct("item_id", F.coalesce("score", F.lit(1)).alias("floor"))
        grouped_queries = skew_join(
            query_terms, thresholds, ["item_id"], "left"
        ).groupBy("term", "block")
        term_queries = grouped_queries.agg(
            F.collect_list(query_struct).alias("askers")
        ).join(term_weights, "term")
        in_wave = shard_bucket.between(start, end - 1)
        grouped_postings, grouped_docs = (
            df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
            for df in (
                skew_join(postings.where(in_wave), term_queries, ["term"]),
                doc_lists.where(in_wave),
            )
        )
        hits = grouped_postings.cogroup(grouped_docs).applyInArrow(
            search_group, from_arrow_schema(_HITS_SCHEMA)
        )
        top_hits = scratch.save(
            _top_k_per_query(hits.unionByName(top_hits.drop("rank")), k)
        )
    return top_hits


def _compute_wave_bounds(n_shards: int) -> list[int]:
    """Return the cumulative number of shards searched at each wave boundary, starting from 0."""
    bounds = [n_shards]
    while bounds[0]:
        bounds.insert(0, bounds[0] // _WAVE_GROWTH)
    return bounds


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("item_id", rank, "doc_id", "score").where(F.col("rank") <= k)


def _search_shard(
    postings: pa.Table, doc_ids: pa.Array, length_factors: np.ndarray, k: int
) -> Iterator[pa.Table]:
    """Yield one shard's hits for the queries attached to the given posting lists."""
    postings = postings.sort_by([("n", "descending")])
    sizes = postings["n"].to_numpy().astype(np.int64)
    ordinals, term_freqs = (
        pc.list_flatten(postings[name]).to_numpy() for name in ("places", "counts")
    )
    term_freqs = term_freqs.astype(np.int64)
    saturated_tf = 10**9 * term_freqs // (1000 * term_freqs + length_factors[ordinals])
    impacts = ImpactLists(
        sizes, ordinals, np.repeat(postings["weight"].to_numpy(), sizes) * saturated_tf
    )

    query_ids, thresholds = (
        pc.list_flatten(postings["askers"]).combine_chunks().flatten()
    )
    query_ids = query_ids.dictionary_encode(null_encoding="encode")
    query_order = np.argsort(query_ids.indices.to_numpy(), kind="stable")
    list_ids = offsets_to_segment_ids(
        sizes_to_offsets(pc.list_value_length(postings["askers"]).to_numpy())
    )[query_order]
    offsets = sizes_to_offsets(np.bincount(query_ids.indices.to_numpy()))
    thresholds = thresholds.to_numpy()[query_order[offsets[:-1]]]

    batch_ids = sizes_to_offsets(sizes[list_ids])[offsets[:-1]] // _POSTINGS_PER_BATCH
    for start, end in pairwise([*find_run_starts(batch_ids), len(batch_ids)]):
        batch_offsets = offsets[start : end + 1]
        hits = impacts.search(
            list_ids[batch_offsets[0] : batch_offsets[-1]],
            np.diff(batch_offsets),
            thresholds[start:end],
            k,
        )
        id_cols = query_ids.dictionary.take(start + hits.query), doc_ids.take(
            hits.place
        )
        yield pa.table([*id_cols, hits.score], schema=_HITS_SCHEMA)
