"""Exact containment join between token sets and a small number of templates.

Containment is the fraction of a template's tokens present in a set. The filters follow Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). Tokens are integer ids in one global
order, rarest first, which keeps the template prefixes selective.
"""

from collections.abc import Collection, Sequence

import numpy as np

from starmetrics.llm.arrays import (
    count_distinct_pairs,
    expand_ranges,
    sizes_to_offsets,
    find_in_sorted,
    run_offsets,
)


class TemplateIndex:
    """Sorted template tokens, with an inverted index over the template prefixes."""

    def __init__(self, templates: Sequence[Collection[int]], threshold: float) -> None:
        self._sizes = np.array([len(set(template)) for template in templates])
        self._needed = np.ceil(self._sizes * threshold - 1e-9).astype(np.int64).clip(1)
        self._offsets = sizes_to_offsets(self._sizes)
        self._tokens = np.concatenate([sorted(set(template)) for template in templates])
        # Any set that meets the threshold must contain at least one of the template's prefix tokens.
        template_ids, positions = expand_ranges(
            np.zeros_like(self._sizes), self._sizes - self._needed + 1
        )
        prefix_tokens = self._tokens[self._offsets[template_ids] + positions]
        order = np.argsort(prefix_tokens, kind="stable")
        self._posted_tokens = prefix_tokens[order]
        self._posted_templates = template_ids[order]
        self._posted_rests = (self._sizes[template_ids] - positions - 1)[order]

    def join(
        self, set_ids: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every (set, template, containment) that meets the threshold, given (set, token) entries."""
        set_ids, tokens, _ = count_distinct_pairs(set_ids, tokens)
        candidates, template_ids = self.candidates(set_ids, tokens)
        pair_idx, token_idx = expand_ranges(
            self._offsets[template_ids], self._offsets[template_ids + 1]
        )
        is_present = (
            find_in_sorted(
                set_ids << 32 | tokens,
                candidates[pair_idx] << 32 | self._tokens[token_idx],
            )
            >= 0
        )
        overlaps = np.bincount(pair_idx[is_present], minlength=len(candidates))
        is_match = overlaps >= self._needed[template_ids]
        return (
            candidates[is_match],
            template_ids[is_match],
            (overlaps / self._sizes[template_ids])[is_match],
        )

    def candidates(
        self, set_ids: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (set, template) pairs that pass all filters. Entries must be distinct and sorted by set and token."""
        # Prefix filter: generate candidates only from tokens in a template's prefix.
        prefix_entries = np.flatnonzero(np.isin(tokens, self._posted_tokens))
        posting_bounds = (
            self._posted_tokens.searchsorted(tokens[prefix_entries], side)
            for side in ("left", "right")
        )
        probe_idx, postings = expand_ranges(*posting_bounds)
        entries = prefix_entries[probe_idx]
        template_ids = self._posted_templates[postings]

        # Length filter: the set size must be at least the template's minimum overlap.
        ends = set_ids.searchsorted(set_ids[entries], "right")
        hits = np.flatnonzero(
            ends - set_ids.searchsorted(set_ids[entries]) >= self._needed[template_ids]
        )

        # Positional filter: after the last shared prefix token, both sides must have enough tokens left.
        hits = hits[np.lexsort((entries[hits], template_ids[hits]))]
        offsets = run_offsets(template_ids[hits], set_ids[entries[hits]])
        last = hits[offsets[1:] - 1]
        max_overlaps = np.diff(offsets) + np.minimum(
            self._posted_rests[postings[last]], ends[last] - entries[last] - 1
        )
        last = last[max_overlaps >= self._needed[template_ids[last]]]
        return set_ids[entries[last]], template_ids[last]
