"""SentencePiece normalization that tracks the source offset of each output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sheafline.llm.words import sizes_to_offsets, concat_ranges, find_run_starts

# U+2581, which represents a space in normalized text.
SPACE_MARKER = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A model's precompiled rules: a double-array trie over UTF-8 whose leaves index replacements.

    The blob contains the trie's size in bytes, its 32-bit units, and the null-terminated
    replacement strings. An empty blob has no rules.
    """

    def __init__(self, blob: bytes):
        trie_size = int.from_bytes(blob[:4], "little")
        self._units = np.frombuffer(blob[4 : 4 + trie_size], "<u4").astype(np.int64)
        self.replacements = np.frombuffer(blob[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_prefixes(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the longest matching rule at each start offset.

        Return the indices of the matching starts, the match lengths, and the offsets and lengths of
        the replacements. Trie traversal is vectorized across all starts, one byte per step.
        """
        if not len(self._units):
            return tuple(np.zeros((4, 0), np.int64))
        match_sizes, leaves = np.zeros((2, len(starts)), np.int64)
        active, depth = np.arange(len(starts)), 0
        nodes = np.repeat(_child_offset(self._units[0]), len(starts))
        while len(active):
            byte = text[starts[active] + depth]
            nodes ^= byte
            units, depth = self._units[nodes], depth + 1
            has_transition = (units & 0x800000FF == byte) & (byte != 0)
            active = active[has_transition]
            units = units[has_transition]
            nodes = nodes[has_transition] ^ _child_offset(units)

            has_leaf = units & 0x100 != 0
            match_sizes[active[has_leaf]] = depth
            leaves[active[has_leaf]] = self._units[nodes[has_leaf]] & 0x7FFFFFFF
            has_more = starts[active] + depth < len(text)
            active, nodes = active[has_more], nodes[has_more]

        matched = np.flatnonzero(match_sizes)
        replacement_ends = self._terminators[
            self._terminators.searchsorted(leaves[matched])
        ]
        return (
            matched,
            match_sizes[matched],
            leaves[matched],
            replacement_ends - leaves[matched],
        )


def _child_offset(units: np.ndarray) -> np.ndarray:
    return units >> 10 << ((units & 0x200) >> 6)


@dataclass(frozen=True)
class Normalizer:
    """Apply a model's character map and whitespace options, exempting ``protected`` symbols."""

    rules: CharacterMap
    protected: Sequence[bytes] = ()
    add_space: bool = True
    space_as_suffix: bool = False
    squeeze_spaces: bool = True
    mark_spaces: bool = True

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalize valid UTF-8 and return it with the source offset of each byte and of its end.

        All bytes produced by one character or rule map to the start offset of that match.
        """
        starts, sizes, data = self._replace(text)
        offsets, end = np.repeat(starts, sizes), len(text)
        if self.squeeze_spaces:
            is_space = (sizes == 1) & (
                np.append(data, 0)[sizes_to_offsets(sizes)[:-1]] == _SPACE
            )
            keep_mask = ~_find_extra_spaces(data, offsets)
            starts = starts[~is_space]
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if not len(starts):
            return b"", np.array([end], np.int32)

        if self.add_space and not self.space_as_suffix:
            data = np.concatenate((np.array([_SPACE], np.uint8), data))
            offsets = np.concatenate((starts[:1], offsets))
        normalized, space = data.tobytes(), b" "
        if self.mark_spaces:
            normalized = normalized.replace(space, SPACE_MARKER)
            space = SPACE_MARKER
            offsets = np.repeat(offsets, np.where(data == _SPACE, len(SPACE_MARKER), 1))

        size = len(normalized)
        while self.squeeze_spaces and normalized.endswith(space, 0, size):
            size -= len(space)
            end = offsets[size]
        suffix = space if self.add_space and self.space_as_suffix else b""
        end_offsets = np.full(len(suffix) + 1, end, np.int32)
        return normalized[:size] + suffix, np.concatenate((offsets[:size], end_offsets))

    def _replace(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply longest-prefix replacement, returning match starts, output sizes and output bytes.

        In order of precedence, a match is a protected symbol, the longest rule, or one character.
        """
        raw = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(raw >> 6 != 2).astype(np.int32)
        sizes = np.diff(starts, append=np.int32(len(raw)))
        matched, match_sizes, replacement_offsets, replacement_sizes = (
            self.rules.longest_prefixes(raw, starts)
        )
        if not len(matched) and not self.protected:
            return starts, sizes, raw

        char_ends = starts + sizes
        ends = char_ends.copy()
        buffer_offsets = starts.astype(np.int64)
        ends[matched], buffer_offsets[matched] = (
            starts[matched] + match_sizes,
            len(raw) + replacement_offsets,
        )
        sizes[matched] = replacement_sizes
        for start, end in self._protected_spans(text):
            i = starts.searchsorted(np.int32(start))
            ends[i], buffer_offsets[i], sizes[i] = end, start, end - start

        # Drop matches that start inside an earlier multi-character match.
        keep_mask = np.ones(len(starts), bool)
        for i in np.flatnonzero(ends > char_ends):
            if keep_mask[i]:
                keep_mask[i + 1 : starts.searchsorted(ends[i])] = False
        buffer = np.concatenate((raw, self.rules.replacements))
        sizes = sizes[keep_mask]
        return (
            starts[keep_mask],
            sizes,
            buffer[concat_ranges(buffer_offsets[keep_mask], sizes)],
        )

    def _protected_spans(self, text: bytes) -> list[tuple[int, int]]:
        if not self.protected:
            return []
        pattern = b"|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        return [match.span(1) for match in re.finditer(b"(?=(%s))" % pattern, text)]


def _find_extra_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of leading spaces and spaces that follow a space from an earlier match."""
    is_space = data == _SPACE
    run_starts = find_run_starts(is_space)
    run_start_per_byte = np.repeat(run_starts, np.diff(run_starts, append=len(data)))
    return is_space & (
        (run_start_per_byte == 0) | (offsets != offsets[run_start_per_byte])
    )
