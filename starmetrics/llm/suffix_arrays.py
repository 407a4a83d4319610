"""A suffix array over the token streams of multiple pages, used to find long substrings shared between pages."""

import numpy as np

from starmetrics.llm.arrays import count_distinct_pairs, run_start_mask, run_offsets


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` tokens, and a mask of ties with the previous suffix.

    Tokens are non-negative integers. Uses prefix doubling (Manber and Myers, 1993). Sorting stops at ``depth``
    because the order beyond it does not affect the extent of any repeat.
    """
    ranks, length = tokens.astype(np.int64) + 1, 1
    while True:
        step = min(length, depth - length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        suffixes = np.argsort(keys)
        is_run_start = run_start_mask(keys[suffixes])
        length += step
        if length == depth:
            return suffixes, ~is_run_start
        ranks[suffixes] = np.cumsum(is_run_start)


def count_pages_per_substring(
    tokens: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the page count for each distinct substring of ``length`` tokens.

    Page ``p`` is ``tokens[bounds[p]:bounds[p + 1]]``, and substrings never cross a page boundary.
    Suffixes that start with the same substring are adjacent in the suffix array.
    """
    suffixes, matches_previous = suffix_array(tokens, length)
    pages = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[suffixes]
    within_page = suffixes + length <= bounds[pages + 1]
    substring_ids = np.cumsum(~matches_previous)[within_page]
    return suffixes[within_page][run_start_mask(substring_ids)], np.diff(
        run_offsets(count_distinct_pairs(substring_ids, pages[within_page])[0])
    )
