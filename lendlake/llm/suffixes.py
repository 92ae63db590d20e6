"""Repeated substring detection using sparse suffix sorting.

Each sliding window is anchored at its minimizer: the position whose following bytes have the lowest
hash. Identical windows have their anchors at the same offset, and adjacent windows usually share an
anchor, so one record represents a whole run of windows. It stores the suffix from the anchor to the
end of the run, and the preceding bytes (the left context) in reverse order. Two records share a
window if and only if their longest common prefixes (LCP) in both directions sum to at least the
window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendlake.llm.batches import ranges

# This byte never occurs in UTF-8, so it can safely pad a record past the end of its run.
PAD_BYTE = 0xFF

WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SuffixRecords:
    """Builds and compares suffix records for windows of `length` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """Number of bytes, starting at the anchor, that every window of a record contains."""
        return min(24, (self.length + 1) // 2)

    @property
    def dtype(self) -> np.dtype:
        """Record layout, ordered bytewise. Salting lets equal keys be split across buckets."""
        text_fields = [
            ("suffix", "u1", (self.length,)),
            ("before", "u1", (self.length - self.lead,)),
        ]
        return np.dtype(
            [*text_fields, ("salt", "u1"), ("row", "<i8", (2,)), ("anchor", "<i4")]
        )

    def of_texts(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        row_keys: np.ndarray,
        fraction: float = 1.0,
    ) -> Iterator[np.ndarray]:
        """Yield the records for concatenated texts, sampling approximately `fraction` of them."""
        context_len = self.length - self.lead
        padding = np.zeros(self.length + 8, np.uint8)
        padded = np.concatenate([data, padding])
        windows = sliding_window_view(padded, self.length)
        left_contexts = sliding_window_view(
            np.concatenate([data[::-1], padding]), context_len
        )
        boundaries = np.append(offsets, offsets[1:] - self.length + 1)
        for low in range(0, len(data) - self.length + 1, WINDOWS_PER_BATCH):
            high = min(low + WINDOWS_PER_BATCH, len(data) - self.length + 1)
            anchors = self._anchors(padded[low:], high - low)
            is_run_start = np.append(True, anchors[1:] != anchors[:-1])
            is_run_start[
                boundaries[(boundaries >= low) & (boundaries < high)] - low
            ] = True
            start = low + np.flatnonzero(is_run_start)
            end = np.append(start[1:], high) - 1 + self.length
            anchor = low + anchors[start - low]
            doc_idx = np.searchsorted(offsets, start, "right") - 1
            mask = end <= offsets[doc_idx + 1]
            mask[mask] = ~self._redundant(
                windows, start[mask], end[mask], doc_idx[mask]
            )
            mask &= (
                hash_to_uniform(row_keys[doc_idx], anchor - offsets[doc_idx]) < fraction
            )
            start = start[mask]
            end = end[mask]
            anchor = anchor[mask]
            doc_idx = doc_idx[mask]

            records = np.empty(len(start), self.dtype)
            records["suffix"] = _mask_past_length(windows[anchor], end - anchor)
            records["before"] = _mask_past_length(
                left_contexts[len(data) - anchor], anchor - start
            )
            records["row"], records["anchor"] = (
                row_keys[doc_idx],
                anchor - offsets[doc_idx],
            )
            records["salt"] = (
                hash_to_uniform(records["row"], ~records["anchor"]) * 256
            ).astype(np.uint8)
            yield records

    def compare(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort a bucket and return its repeated spans and boundary records.

        Each span is a row of (id, digest, start, end), where id and digest form the row key.
        """
        records = records[multikey_quicksort(records["suffix"])]
        lcp = _common_prefix_lengths(records["suffix"][:-1], records["suffix"][1:])
        left_len, right_len = self._repeated_reach(records["before"], lcp)
        matched = right_len > 0
        anchors = records["anchor"][matched].astype(np.int64)
        endpoints = np.sort(
            np.abs([anchors - left_len[matched], anchors + right_len[matched]]), axis=0
        )
        spans = np.column_stack([records["row"][matched], endpoints.T])
        return _merge_overlapping_spans(spans), self._at_boundaries(records, lcp)

    def _anchors(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        """Locate each window's leftmost minimizer, using a sliding minimum of doubling width."""
        n_candidates = self.length - self.lead + 1
        words = np.ndarray(n_windows + n_candidates - 1, "<u8", data, strides=(1,))
        minima = (
            (words << 8 * max(8 - self.lead, 0)) * _HASH_MULTIPLIER
        ) & ~_POSITION_MASK
        minima |= np.arange(len(minima), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & _POSITION_MASK).view(np.int64)

    def _redundant(
        self,
        windows: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        doc_idx: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of runs that need no record because identical nearby runs cover them.

        Periodic text produces a chain of identical runs, one per period. Keeping the first, the
        last and one every `length` bytes is enough: they match each other and anything the dropped
        runs would match.
        """
        dup_idx = np.flatnonzero((np.diff(end - start) == 0) & (np.diff(doc_idx) == 0))
        # A run is shorter than two windows, so its first and last windows cover all its bytes.
        for offset in (start, end - self.length):
            dup_idx = dup_idx[
                (windows[offset[dup_idx]] == windows[offset[dup_idx + 1]]).all(axis=1)
            ]
        equals_previous = np.zeros(len(start) + 1, bool)
        equals_previous[dup_idx + 1] = True
        is_interior = equals_previous[:-1] & equals_previous[1:]
        return is_interior & (np.diff(start // self.length, prepend=-1) == 0)

    def _repeated_reach(
        self, left_context: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match lengths to the left and right of each sorted record's anchor.

        Traverses the LCP interval tree top-down. Records within an interval are sorted by left
        context, so each record's longest match is with an adjacent one.
        """
        left_len, right_len, rank = np.zeros((3, len(left_context)), np.int64)
        lcp_idx = np.flatnonzero(lcp >= self.lead)
        candidates = np.union1d(lcp_idx, lcp_idx + 1)
        rank[candidates[multikey_quicksort(left_context[candidates])]] = np.arange(
            len(candidates)
        )
        while len(lcp_idx):
            starts = np.flatnonzero(np.diff(lcp_idx, prepend=-2) > 1)
            sizes = np.diff(starts, append=len(lcp_idx))
            interval_lcp = np.minimum.reduceat(lcp[lcp_idx], starts)
            interval_ids = np.repeat(np.arange(len(sizes)), sizes + 1)
            members = ranges(lcp_idx[starts], sizes + 1)
            members = members[np.argsort(interval_ids * len(rank) + rank[members])]
            pairs = np.flatnonzero(interval_ids[1:] == interval_ids[:-1])
            left_lcp = _common_prefix_lengths(
                left_context[members[pairs]], left_context[members[pairs + 1]]
            )
            right_lcp = interval_lcp[interval_ids[pairs]]
            matched = left_lcp + right_lcp >= self.length
            for idx in (members[pairs[matched]], members[pairs[matched] + 1]):
                left_len[idx], right_len[idx] = (
                    np.maximum(left_len[idx], left_lcp[matched]),
                    right_lcp[matched],
                )
            lcp_idx = lcp_idx[lcp[lcp_idx] > np.repeat(interval_lcp, sizes)]
        return left_len, right_len

    def _at_boundaries(self, records: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return records that may match other buckets, reversed to sort in the other direction next.

        A suffix's LCP with any suffix in another bucket is bounded by its LCP with the first or
        last suffix of its own bucket, so it is truncated to that length. Records that become
        identical have already been reported as repeats, so they are deduplicated.
        """
        lcp_with_first = np.minimum.accumulate(np.append(self.length, lcp))
        lcp_with_last = np.minimum.accumulate(np.append(self.length, lcp[::-1]))[::-1]
        max_lcp = np.maximum(lcp_with_first, lcp_with_last)
        records = records[max_lcp >= self.lead]
        max_lcp = max_lcp[max_lcp >= self.lead]
        suffix = _mask_past_length(records["suffix"], max_lcp)
        left_context = records["before"].copy()
        records["suffix"] = np.hstack([suffix[:, self.lead - 1 :: -1], left_context])
        records["before"], records["anchor"] = (
            suffix[:, self.lead :],
            -records["anchor"] - self.lead,
        )
        content = np.hstack([suffix, left_context])
        valid_idx = np.flatnonzero((content != PAD_BYTE).sum(axis=1) >= self.length)
        unique_idx = np.unique(
            content[valid_idx].view(f"S{content.shape[1]}"), return_index=True
        )[1]
        return records[valid_idx[unique_idx]]


def hash_to_uniform(row_keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (row key, position) pair to a deterministic value in [0, 1)."""
    mixed = np.zeros(len(positions), np.uint64)
    for column in (row_keys[:, 0], row_keys[:, 1], positions):
        mixed = (mixed ^ column.astype(np.uint64)) * _HASH_MULTIPLIER
        mixed ^= mixed >> 32
    return (mixed * _HASH_MULTIPLIER >> 11) / 2**53


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways on an eight-byte token, and only the partition equal to the
    pivot advances to the next token. Each step is vectorized across all unsorted ranges.
    """
    tokens = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))).view(">u8")
    order = np.arange(len(tokens))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(tokens)], [0]])
    while (active := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[active]
        sizes = sizes[active]
        depths = depths[active]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[ranges(starts, sizes)]
        token = tokens[rows, depths[range_ids]].astype(np.uint64)
        pivot = token[np.cumsum(sizes) - 1 - rng.integers(sizes)][range_ids]
        subranges = []
        for mask, depth_step in (
            (token < pivot, 0),
            (token == pivot, 1),
            (token > pivot, 0),
        ):
            counts = np.bincount(range_ids[mask], minlength=len(sizes))
            order[ranges(starts, counts)] = rows[mask]
            subranges.append([starts, counts, depths + depth_step])
            starts = starts + counts
        starts, sizes, depths = np.hstack(subranges)
    return order


def _mask_past_length(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    width = strings.shape[1]
    pad_masks = sliding_window_view(
        np.repeat(np.array([0, PAD_BYTE], np.uint8), width), width
    )
    return strings | pad_masks[width - lengths]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatch = (left != right) | (left == PAD_BYTE)
    first_idx = mismatch.argmax(axis=1)
    return np.where(
        mismatch[np.arange(len(first_idx)), first_idx], first_idx, left.shape[1]
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per document, since periodic text produces one span per period."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[2::-1])]
    doc_offsets = (
        np.cumsum(np.append(0, (spans[1:, :2] != spans[:-1, :2]).any(axis=1))) << 32
    )
    max_end = np.maximum.accumulate(spans[:, 3] + doc_offsets)
    group_starts = np.flatnonzero(
        np.append(True, (spans[:, 2] + doc_offsets)[1:] > max_end[:-1])
    )
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(spans[:, 3], group_starts)]
    )
