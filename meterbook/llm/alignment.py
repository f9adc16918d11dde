"""Candidate matching and sequence alignment for text chunks, represented as flat arrays of 32-bit tokens."""

import numpy as np

from meterbook.llm.arrays import (
    mark_group_starts,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_ids,
)

_LOW_32_MASK = 0xFFFFFFFF
# Prevents rounding errors from dropping a span that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-3
# Batch size for scoring token windows, and the cap on candidate rows per token in the first pass.
_STARTS_PER_BATCH = 128
_MAX_ROWS_PER_TOKEN = 64


def _encode_postings(tokens: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
    """Pack each token and position into one int64 that sorts by token, then by position."""
    return tokens.astype(np.int64) << 32 | positions


def _align_tokens(query: tuple, reference: tuple, diagonals: np.ndarray) -> np.ndarray:
    """Return, for each query token, the index of its matching token in the same row of ``reference``, or -1.

    If a token repeats on either side, the occurrences nearest to the row's diagonal are matched. This prevents
    a quotation of a passage from taking the matches that belong to the passage itself.
    """
    rows = offsets_to_row_ids(query[1])
    matches = np.full(len(query[0]), -1)
    if not len(reference[0]):
        return matches
    lower = reference[1][rows]
    upper = reference[1][rows + 1]
    expected = np.arange(len(rows)) - query[1][rows] + diagonals[rows] + lower
    postings = np.sort(_encode_postings(reference[0], np.arange(len(reference[0]))))
    keys = _encode_postings(query[0], 0)
    insert_idx = np.searchsorted(postings, keys + np.clip(expected, lower, upper))
    neighbors = (
        postings.take(np.stack([insert_idx - 1, insert_idx]), mode="clip") - keys
    )
    distances = np.where(
        (lower <= neighbors) & (neighbors < upper),
        np.abs(neighbors - expected),
        _LOW_32_MASK >> 1,
    )
    min_distance = distances.min(axis=0)
    nearest = np.where(distances[0] < distances[1], *neighbors)
    query_idx = np.flatnonzero(min_distance < _LOW_32_MASK >> 1)
    costs = min_distance[query_idx] << 32 | query_idx
    min_costs = np.full(len(reference[0]), np.iinfo(np.int64).max)
    np.minimum.at(min_costs, nearest[query_idx], costs)
    query_idx = query_idx[min_costs[nearest[query_idx]] == costs]
    matches[query_idx] = nearest[query_idx]
    return matches


def find_candidate_runs(
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple:
    """Return the indices of runs that could start a similar span and, for each, the last run that could end it.

    Runs of matched tokens must be sorted and disjoint. Regardless of the reference text, a span needs at least
    ``min_length`` tokens, of which at least a ``threshold`` fraction must be matched.
    """
    cum_matches = lengths_to_offsets(ends - starts)
    row_penalty = rows * (ends.max(initial=0) + 1) * 2
    suffix_max = np.maximum.accumulate(
        (cum_matches[1:] - threshold * ends - row_penalty)[::-1]
    )
    last = (
        len(rows)
        - 1
        - np.searchsorted(
            suffix_max,
            cum_matches[:-1] - threshold * starts - row_penalty - _ROUNDING_TOLERANCE,
        )
    )
    first = np.flatnonzero(ends[last] - starts >= min_length)
    return first, last[first]


def find_similar_spans(
    query: tuple,
    reference: tuple,
    diagonals: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple:
    """Find the longest spans in ``query`` that are similar to a span in the same row of ``reference``.

    Each input is a (tokens, offsets) tuple, and the result is the arrays (row, start, end, similarity). Both spans
    have at least ``min_length`` tokens and start and end on a matched token. Similarity is Jaccard-style: the number
    of aligned tokens divided by the size of the spans' union, counting duplicates. A span may contain gaps of any
    length, as long as its overall similarity meets the threshold.
    """
    offsets = query[1]
    matches = _align_tokens(query, reference, diagonals)
    query_idx = np.flatnonzero(matches >= 0)
    rows = offsets_to_row_ids(offsets)[query_idx]
    ranks = np.arange(len(query_idx))
    run_idx = np.flatnonzero(
        mark_group_starts(rows, query_idx - ranks, matches[query_idx] - ranks)
    )
    rows = rows[run_idx]
    ref_starts = matches[query_idx[run_idx]]
    lengths = np.diff(run_idx, append=len(query_idx))
    starts = query_idx[run_idx] - offsets[rows]
    ends = starts + lengths
    ref_ends = ref_starts + lengths

    first_runs, last_runs, similarities = [], [], []
    for first, max_last in np.transpose(
        find_candidate_runs(rows, starts, ends, min_length, threshold)
    ).tolist():
        prev_last = last_runs[-1] if last_runs else -1
        if max_last <= prev_last:
            continue
        runs = slice(first, max_last + 1)
        match_count = lengths[runs].cumsum()
        query_length = ends[runs] - starts[first]
        ref_length = np.maximum.accumulate(ref_ends[runs]) - np.minimum.accumulate(
            ref_starts[runs]
        )
        similarity = match_count / (query_length + ref_length - match_count)
        valid_idx = np.flatnonzero(
            (np.minimum(query_length, ref_length) >= min_length)
            & (similarity >= threshold)
        )
        if len(valid_idx) and first + valid_idx[-1] > prev_last:
            first_runs.append(first)
            last_runs.append(first + valid_idx[-1])
            similarities.append(similarity[valid_idx[-1]])
    return (
        rows[first_runs],
        starts[first_runs],
        ends[last_runs],
        np.array(similarities, float),
    )


def find_best_matching_rows(
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_active: np.ndarray,
    is_candidate: np.ndarray,
    row_limits: np.ndarray,
    window_size: int,
    min_shared: int,
) -> np.ndarray:
    """For each sliding window with an active token, find the candidate row that shares the most tokens with it.

    Windows come from non-candidate rows, and row ``i`` is compared only with candidates before ``row_limits[i]``.
    A match must share at least ``min_shared`` tokens, including an active one. Returns the columns (row, first start,
    last start, matched row, diagonal), with one entry per run of window starts that match the same row.
    """
    rows = offsets_to_row_ids(offsets)
    postings = np.sort(
        _encode_postings(tokens, np.arange(len(tokens)))[is_candidate[rows]]
    )
    postings = postings[
        mark_group_starts(postings >> 32, rows[postings & _LOW_32_MASK])
    ]
    posting_starts, posting_counts, query_idx = *np.zeros(
        (2, len(tokens)), np.int64
    ), np.flatnonzero(~is_candidate[rows])
    posting_starts[query_idx] = np.searchsorted(
        postings, _encode_postings(tokens[query_idx], 0)
    )
    posting_ends = np.searchsorted(
        postings,
        _encode_postings(tokens[query_idx], offsets[row_limits[rows[query_idx]]]),
    )
    posting_counts[query_idx] = posting_ends - posting_starts[query_idx]

    max_scores = _rolling_sums(posting_counts > 0, window_size)
    has_active = _rolling_sums(is_active & (posting_counts > 0), window_size) > 0
    starts = np.flatnonzero(
        (max_scores >= min_shared)
        & has_active
        & (rows[: len(max_scores)] == rows[window_size - 1 :])
    )
    batch_offsets = np.flatnonzero(
        mark_group_starts(starts // _STARTS_PER_BATCH, rows[starts])
    )
    results = []
    for batch in np.split(starts, batch_offsets)[1:]:
        span = slice(batch[0], batch[-1] + window_size)
        row_offset = offsets[rows[batch[0]]]
        # Try truncated posting lists first: one of the first rows usually reaches the maximum possible score.
        for counts in (
            np.minimum(posting_counts[span], _MAX_ROWS_PER_TOKEN),
            posting_counts[span],
        ):
            hits = postings[expand_ranges(posting_starts[span], counts)] & _LOW_32_MASK
            token_idx = np.arange(len(counts)).repeat(counts)
            candidate_rows, candidate_idx = np.unique(rows[hits], return_inverse=True)
            positions = np.full((len(candidate_rows), len(counts)), -1, np.int32)
            positions[candidate_idx, token_idx] = hits - offsets[rows[hits]]
            has_active_match = (
                _rolling_sums((positions >= 0) & is_active[span], window_size) > 0
            )
            scores = (_rolling_sums(positions >= 0, window_size) * has_active_match)[
                :, batch - batch[0]
            ]
            if (scores.max(axis=0) == max_scores[batch]).all() or posting_counts[
                span
            ].max() <= _MAX_ROWS_PER_TOKEN:
                break
        is_match = scores.max(axis=0) >= min_shared
        best_candidates = scores.argmax(axis=0)[is_match]
        match_starts = batch[is_match] - batch[0]
        run_idx = np.flatnonzero(mark_group_starts(best_candidates))
        for candidate, first, last in zip(
            best_candidates[run_idx],
            match_starts[run_idx],
            np.maximum.reduceat(match_starts, run_idx),
        ):
            shared_idx = first + np.flatnonzero(
                positions[candidate, first : last + window_size] >= 0
            )
            diagonal = np.sort(positions[candidate, shared_idx] - shared_idx)[
                len(shared_idx) // 2
            ] - (batch[0] - row_offset)
            results.append(
                (
                    rows[batch[0]],
                    batch[0] - row_offset + first,
                    batch[0] - row_offset + last,
                    candidate_rows[candidate],
                    diagonal,
                )
            )
    return np.array(results, np.int64).reshape(-1, 5).T


def _rolling_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Count the true flags in each sliding window of ``window_size`` elements along the last axis."""
    prefix_sums = np.cumulative_sum(
        flags, axis=-1, dtype=np.int32, include_initial=True
    )
    return prefix_sums[..., window_size:] - prefix_sums[..., :-window_size]
