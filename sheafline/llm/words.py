"""Vectorized tokenization and hashing of text batches, using NumPy on the Arrow buffers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _build_byte_table(byte_values: set[int]) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


# Lookup tables that flag which UTF-8 byte values can be part of a word.
NON_WHITESPACE = _build_byte_table(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = _build_byte_table(
    {byte for byte in range(256) if byte > 127 or chr(byte).isalnum()}
)

# Odd multipliers for independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build one Arrow list per segment, reinterpreting uint64 hashes as signed longs for Spark."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def slice_by_bytes(texts: pa.Array, max_bytes: int = 2**19) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about ``max_bytes`` each, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group rows with a ``text`` column into blocks of about ``block_bytes``.

    Each block is a lazy iterator of small batches and must be exhausted before requesting the next.
    """
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], block_bytes // 16)
    )

    def iter_block(chunk: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        n_bytes = 0
        while chunk is not None:
            yield chunk
            n_bytes += chunk.nbytes
            chunk = next(chunks, None) if n_bytes < block_bytes else None

    return map(iter_block, chunks)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as byte ranges in a buffer of newline-terminated texts.

    Text ``i`` starts at byte ``text_starts[i]``, and its words have the indices
    ``[offsets[i], offsets[i + 1])``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words with indices in ``[start, end)``."""
        spans = map(
            slice, self.starts[start:end].tolist(), self.ends[start:end].tolist()
        )
        return [self.data[span] for span in spans]

    def strings(self) -> pa.Array:
        """Return all words as an Arrow array."""
        bounds = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        sizes = self.ends - self.starts
        head_chunks = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(head_chunks + sizes.astype(np.uint64) * np.uint64(HASH_BASES[0]))

        long_idx = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_chunks)
        tail_chunks = uint64_view[self.starts[word_idx] + chunk_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - chunk_offsets, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64(
                tail_chunks + chunk_offsets.astype(np.uint64) * np.uint64(HASH_BASES[1])
            ),
        )
        hashes[long_idx] = mix64(hashes[long_idx])
        return hashes


def split_words(
    texts: pa.Array, byte_table: bytes, lower_ascii: bool = False
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of the bytes flagged in ``byte_table``. Nulls have no words."""
    data, text_starts = _concat_texts(texts)
    data = data.lower() if lower_ascii else data
    return _words_from_mask(
        data, text_starts, np.frombuffer(data.translate(byte_table), bool)
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize with Unicode lowercasing, dropping punctuation, typographic symbols and emoji."""
    data, text_starts = _concat_texts(pc.utf8_lower(texts))
    word_mask = np.frombuffer(data.translate(ALPHANUMERIC), bool).copy()
    raw_bytes = np.frombuffer(data, np.uint8)
    # Leading bytes of U+0080-00BF, U+2000-2FFF, U+3000-303F and U+1F000-1FFFF.
    for prefix, length in (
        (b"\xc2", 2),
        (b"\xe2", 3),
        (b"\xe3\x80", 3),
        (b"\xf0\x9f", 4),
    ):
        if prefix[:1] in data:
            symbol_starts = np.flatnonzero(raw_bytes == prefix[0])
            symbol_starts = symbol_starts[
                raw_bytes[symbol_starts + len(prefix) - 1] == prefix[-1]
            ]
            word_mask[symbol_starts[:, None] + np.arange(length)] = False
    return _words_from_mask(data, text_starts, word_mask)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(encoded).to_numpy()
    return b"\n".join([*encoded.to_pylist(), b""]), sizes_to_offsets(sizes + 1)


def _words_from_mask(
    data: bytes, text_starts: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def find_window_starts(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``width``-word window within a text, and per-text offsets."""
    n_windows = np.maximum(words.counts - width + 1, 0)
    return concat_ranges(words.offsets[:-1], n_windows), sizes_to_offsets(n_windows)


def rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute the position-independent Rabin-Karp hash of the ``width`` words at each start index.

    The hash is a polynomial in ``base``, modulo 2^64, with the word hashes as coefficients. It is
    computed as the difference of two prefix sums, so the cost does not depend on the window width.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def hash_ngrams(words: TokenizedTexts, hashes: np.ndarray, width: int) -> pa.ListArray:
    """Return the hashes of each text's n-grams of ``width`` words, in order."""
    starts, offsets = find_window_starts(words, width)
    return to_list_array(offsets, rolling_hashes(hashes, starts, width))
