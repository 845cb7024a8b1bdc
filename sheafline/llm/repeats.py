"""Count per-word hashes across a corpus and report which hashes in each text are repeated.

Using one row per hash would shuffle many times the corpus size. Instead, each *block* of texts
sends its distinct hashes to their *buckets* in packed payloads, at about nine bytes per hash. Each
bucket sums the counts and sends responses for hashes that occur more than once. The block metadata
needed to map responses back to texts is held in the block's home partition.

Block size is bounded, and the number of buckets scales with the corpus. Even a hash that appears in
every text is sent to its bucket only once per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafline.llm.memory import (
    limit_arrow_batch_size,
    released_memory,
    split_into_batches,
)
from sheafline.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    build_records,
    pack_records,
    unpack_records,
    append_rows,
)
from sheafline.llm.words import (
    split_into_blocks,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from sheafline.session import get_shuffle_partitions

# Bytes of text per block, and per bucket on average. This corresponds to about a million hashes.
_BLOCK_BYTES = 8 * 2**20

_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


@dataclass(frozen=True)
class Fingerprints:
    """Item hashes for a batch of texts, where ``n_items`` is the number of items in each text.

    ``routes`` holds a second hash of each item, which selects its bucket. Items collide only if
    both hash and bucket match, so the chance of a false match does not grow with the corpus.
    """

    n_items: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """Repeated items for a batch of texts, in order, with ``offsets`` delimiting each text.

    Each item has a position among its text's ``n_items`` (``places``), a corpus-wide id
    (``numbers``) and a corpus-wide occurrence count (``counts``).
    """

    n_items: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def find_repeats(
    texts: DataFrame,
    n_bytes: int,
    fingerprint: Callable[[pa.Array], Fingerprints],
    summarize: Callable[[Repeats], dict[str, pa.Array | np.ndarray]],
    summary_schema: str,
) -> DataFrame:
    """Find repeated items and return each row's ``key`` with the columns from ``summarize``.

    ``n_bytes`` is the total size of the ``text`` column and only affects the number of buckets.
    """
    limit_arrow_batch_size(texts.sparkSession)
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * max(math.ceil(n_bytes / _BLOCK_BYTES / n_partitions), 1)
    router = ShuffleRouter(n_buckets, width=7, n_tasks=n_partitions)
    key_type = texts.schema["key"].dataType.simpleString()
    shuffle_schema = StructType.fromDDL(
        f"{PAYLOAD_SCHEMA}, task int, block int, keys array<{key_type}>, n_items array<bigint>, "
        "followers binary"
    )
    result_schema = StructType.fromDDL(f"key {key_type}, {summary_schema}")
    shuffle_arrow_schema = to_arrow_schema(shuffle_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def get_home_partitions(tasks: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Map adjacent tasks to adjacent partitions, spreading each task's blocks far apart."""
        return (
            tasks + (blocks * _INVERSE_GOLDEN_RATIO * n_buckets).astype(np.int64)
        ) % n_buckets

    def send_block(
        task: int, block: int, block_batches: Iterable[pa.RecordBatch]
    ) -> pa.Table:
        keys = []

        def fingerprint_batch(batch: pa.RecordBatch) -> Fingerprints:
            keys.extend(batch["key"].to_pylist())
            return fingerprint(batch["text"])

        metadata, records = _deduplicate_block_hashes(
            task, block, map(fingerprint_batch, block_batches), n_buckets
        )
        partition = int(get_home_partitions(np.array([task]), np.array([block]))[0])
        metadata |= {"station": partition, "keys": keys}
        return pa.Table.from_pylist(
            [metadata, *router.send(records, partition)], shuffle_arrow_schema
        )

    def send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for block, block_batches in enumerate(split_into_blocks(batches, _BLOCK_BYTES)):
            with released_memory():
                yield from split_into_batches(send_block(task, block, block_batches))

    def count_hashes(
        bucket: int, records: np.ndarray, metadata_rows: pa.Table
    ) -> pa.Table:
        repeated, hash_ids, totals = _aggregate_duplicate_hashes(
            _joined(*records[4:6]), counts=records[6]
        )
        positions, tasks, blocks = records[1:4, repeated]
        responses = build_records(
            get_home_partitions(tasks, blocks),
            positions,
            tasks,
            blocks,
            bucket,
            hash_ids,
            totals,
        )
        return append_rows(metadata_rows, router.send(responses, bucket))

    def summarize_blocks(
        _: int, responses: np.ndarray, metadata_rows: pa.Table
    ) -> pa.Table:
        summaries = (
            {"key": metadata["keys"], **summarize(_expand_repeats(metadata, responses))}
            for metadata in metadata_rows.to_pylist()
        )
        return pa.concat_tables(
            pa.table(columns, result_arrow_schema) for columns in summaries
        )

    # Sort so that a retried task builds the same blocks regardless of input row order.
    packed_hashes = (
        texts.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(send_hashes, shuffle_schema)
    )
    return router.deliver(
        router.deliver(packed_hashes, count_hashes, shuffle_schema),
        summarize_blocks,
        result_schema,
    )


def _joined(high_bits: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    return np.stack((low_bits, high_bits), axis=1, dtype="<u4").view("<u8").ravel()


def _aggregate_duplicate_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices, ids and total counts of a bucket's hashes that occur more than once."""
    by_hash = np.argsort(hashes).astype(np.uint32)
    repeated = by_hash[_equals_neighbour(hashes[by_hash]) | (counts > 1)[by_hash]]
    hash_ids = offsets_to_segment_ids(
        np.append(find_run_starts(hashes[repeated]), len(repeated))
    )
    totals = np.minimum(np.bincount(hash_ids, counts[repeated]), 2**32 - 1).astype(
        np.uint32
    )
    # Restore arrival order so that response positions are ascending and compress well.
    order = np.argsort(repeated)
    return repeated[order], hash_ids[order], totals[hash_ids[order]]


def _find_duplicate_positions(
    hashes: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted positions of duplicate (hash, bucket) pairs and each one's first occurrence."""
    by_hash = np.argsort(hashes).astype(np.uint32)
    candidates = by_hash[_equals_neighbour(hashes[by_hash])]
    run_starts = find_run_starts(hashes[candidates], buckets[candidates])
    first_positions = np.repeat(
        np.minimum.reduceat(candidates, run_starts),
        np.diff(run_starts, append=len(candidates)),
    )
    order = np.argsort(candidates)
    order = order[(candidates != first_positions)[order]]
    return candidates[order], first_positions[order]


def _equals_neighbour(values: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted values that equal an adjacent value."""
    mask = np.zeros(len(values), bool)
    equals_next = values[:-1] == values[1:]
    mask[:-1] = equals_next
    mask[1:] |= equals_next
    return mask


def _deduplicate_block_hashes(
    task: int, block: int, fingerprints: Iterable[Fingerprints], n_buckets: int
) -> tuple[dict, np.ndarray]:
    """Return block metadata and one record per distinct hash with its first position and count.

    The metadata's ``followers`` field maps each duplicate position back to its first occurrence.
    """
    batches = (
        (
            batch.n_items,
            batch.hashes,
            (batch.routes % np.uint64(n_buckets)).astype(np.uint32),
        )
        for batch in fingerprints
    )
    n_items, hashes, buckets = map(np.concatenate, zip(*batches))
    duplicate_positions, first_positions = _find_duplicate_positions(hashes, buckets)
    counts = np.ones(len(hashes), np.uint32)
    counts[duplicate_positions] = 0
    np.add.at(counts, first_positions, np.uint32(1))

    distinct_positions = np.flatnonzero(counts).astype(np.uint32)
    hashes = hashes[distinct_positions]
    buckets = buckets[distinct_positions]
    counts = counts[distinct_positions]
    metadata = {
        "task": task,
        "block": block,
        "n_items": n_items,
        "n_records": len(duplicate_positions),
        "followers": pack_records(
            build_records(duplicate_positions - first_positions, duplicate_positions)
        ),
    }
    low_bits, high_bits = hashes.astype("<u8", copy=False).view("<u4").reshape(-1, 2).T
    return metadata, build_records(
        buckets, distinct_positions, task, block, high_bits, low_bits, counts
    )


def _expand_repeats(metadata: dict, responses: np.ndarray) -> Repeats:
    """Map a block's responses back to its items, including those deduplicated before sending."""
    _, positions, tasks, blocks, buckets, hash_ids, totals = responses
    block_response_idx = np.flatnonzero(
        (tasks == metadata["task"]) & (blocks == metadata["block"])
    )
    n_items = np.array(metadata["n_items"], np.int64)
    item_offsets = sizes_to_offsets(n_items)

    item_to_response = np.full(item_offsets[-1], -1)
    item_to_response[positions[block_response_idx]] = block_response_idx
    distances, duplicate_positions = unpack_records(
        metadata["followers"], 2, metadata["n_records"]
    )
    item_to_response[duplicate_positions] = item_to_response[
        duplicate_positions - distances
    ]

    repeated = np.flatnonzero(item_to_response >= 0)
    text_offsets = np.searchsorted(repeated, item_offsets)
    response_idx = item_to_response[repeated]
    return Repeats(
        n_items,
        text_offsets,
        places=repeated - item_offsets[offsets_to_segment_ids(text_offsets)],
        numbers=_joined(buckets[response_idx], hash_ids[response_idx]).view(np.int64),
        counts=totals[response_idx].astype(np.int64),
    )
