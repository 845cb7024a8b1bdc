"""Smith-Waterman alignment and cheaper prefilters for sequences of hashed words."""

import numpy as np

from sheafline.llm.words import sizes_to_offsets, find_run_starts

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, _MISMATCH, _GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in the passage.

    The Smith-Waterman matrix is computed one vectorized row at a time. Each cell packs its score
    into the high bits and its alignment start into the low bits, so no traceback is needed. Ties
    are broken by latest start, then earliest end.
    """
    scale = 1 << 32
    columns = np.arange(len(passage) + 1)
    row = columns
    best = columns
    gap_penalties = columns * (_GAP * scale)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * scale, _MISMATCH * scale
        )
        row = np.maximum(row + _GAP * scale, columns)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(best.argmax())
    return *divmod(int(best[end]), scale), end


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the :func:`align` score, based on shared words and bigrams.

    A penalty applies to each word missing from the passage, and to each bigram whose words both
    occur in the passage but never adjacently. The maximum subarray sum of the resulting per-word
    scores bounds every alignment.
    """

    def hash_bigrams(words: np.ndarray) -> np.ndarray:
        return 31 * words[:-1] + words[1:]

    penalty = max(_MISMATCH, _GAP)
    in_passage = _fast_isin(item, passage)
    is_split_bigram = (
        in_passage[:-1]
        & in_passage[1:]
        & ~_fast_isin(hash_bigrams(item), hash_bigrams(passage))
    )
    word_scores = np.where(in_passage, MATCH, penalty)
    word_scores[1:] += penalty * is_split_bigram
    prefix_sums = sizes_to_offsets(word_scores)
    # Add one penalty back, since the first word of an alignment incurs no bigram penalty.
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max()) - penalty


def find_longest_exact_match(
    item: np.ndarray, own_mask: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Find the exact match with the most words flagged in ``own_mask``.

    Return the number of flagged words and the match's start and end in the passage.
    """
    rows, columns = np.nonzero(item[:, None] == passage)
    if not len(rows):
        return 0, 0, 0
    order = np.argsort(columns - rows, kind="stable")
    rows, columns = rows[order], columns[order]
    run_starts = find_run_starts(columns - rows, rows - np.arange(len(rows)))
    own_counts = np.add.reduceat(own_mask[rows].astype(np.int64), run_starts)
    best_run = own_counts.argmax()
    start = columns[run_starts[best_run]]
    length = np.diff(run_starts, append=len(rows))[best_run]
    return int(own_counts[best_run]), int(start), int(start + length)


def may_contain_exact_match(
    item: np.ndarray, passage: np.ndarray, n_words: int
) -> bool:
    """Check whether ``n_words`` consecutive item words all occur in the passage, in any order."""
    return b"\1" * n_words in _fast_isin(item, passage).tobytes()


def compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length for each pair of rows. Zeros never match."""
    lengths = np.zeros((len(left), right.shape[1] + 1), np.int8)
    for word in left.T[:, :, None]:
        diagonal = lengths[:, :-1] + ((right == word) & (word != 0))
        lengths[:, 1:] = np.maximum.accumulate(
            np.maximum(lengths[:, 1:], diagonal), axis=1
        )
    return lengths[:, -1]


def _fast_isin(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.isin``, but much faster for short arrays."""
    candidates = np.sort(candidates)
    return candidates.searchsorted(values, "right") > candidates.searchsorted(values)
