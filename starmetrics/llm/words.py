"""Tokenization of text batches into flat arrays of words.

Separators and case folding are ASCII-only, so texts are split as UTF-8 bytes and never decoded.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from starmetrics.llm.arrays import (
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    run_offsets,
    splitmix64,
    to_struct_array,
)

WHITESPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    all_bytes = bytes(range(256))
    table = all_bytes.lower() if fold_case else all_bytes
    return table.translate(bytes.maketrans(separators, b" " * len(separators)))


PRESERVE_CASE = _build_translation_table(WHITESPACE, fold_case=False)
LOWER_CASE = _build_translation_table(WHITESPACE, fold_case=True)
# Lowercase, and split on every non-alphanumeric ASCII character.
NORMALISED = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


class TokenizedBatch:
    """A batch of tokenized texts, with words indexed across the whole batch.

    Text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``. ``data`` holds every word followed
    by one space, and word ``w`` starts at byte ``offsets[w]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        padded = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = padded != _SPACE
        current_in_word = in_word[1:]
        previous_in_word = in_word[:-1]
        packed = padded[1:][current_in_word | previous_in_word]
        self._word_origins = np.flatnonzero(current_in_word & ~previous_in_word)
        self._text_origins = sizes_to_offsets([len(text) + 1 for text in texts])
        self.data = packed.tobytes()
        self.offsets = np.append(0, np.flatnonzero(packed == _SPACE) + 1)
        self.bounds = np.searchsorted(self._word_origins, self._text_origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.owners)

    def as_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @cached_property
    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """The dictionary encoding of the batch: its vocabulary, and each word's index into it."""
        encoded = self.as_arrow().dictionary_encode()
        return [
            word[:-1] for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ], encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocabulary, codes = self.distinct
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes]

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words in a non-empty range, joined by single spaces."""
        return self.data[self.offsets[start] : self.offsets[stop] - 1]

    def byte_range(self, start: int, stop: int) -> tuple[int, int]:
        """Convert a non-empty word range within one text to byte offsets in the original text."""
        text_offset = self._text_origins[self.owners[start]]
        last_word_size = self.offsets[stop] - self.offsets[stop - 1] - 1
        return (
            self._word_origins[start] - text_offset,
            self._word_origins[stop - 1] + last_word_size - text_offset,
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return expand_ranges(self.bounds[:-1], self.bounds[1:] - length + 1)[1]

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within any of the ranges."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[self.bounds])

    def joined_per_text(self, mask: np.ndarray) -> list[bytes]:
        """Return each text's selected words, joined by single spaces."""
        sizes = np.diff(self.offsets)
        data = np.frombuffer(self.data, np.uint8)[np.repeat(mask, sizes)].tobytes()
        text_offsets = sizes_to_offsets(sizes * mask)[self.bounds].tolist()
        return [
            data[start:stop][:-1] for start, stop in zip(text_offsets, text_offsets[1:])
        ]

    def to_spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to per-text spans, with ``start`` and exclusive ``stop`` relative to the text."""
        runs = run_offsets(self.owners, mask)
        is_selected = mask[runs[:-1]]
        starts = runs[:-1][is_selected]
        stops = runs[1:][is_selected]
        text_starts = self.bounds[self.owners[starts]]
        return to_list_array(
            self.owners[starts],
            to_struct_array(start=starts - text_starts, stop=stops - text_starts),
            len(self.counts),
        )

    def from_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans to batch-level start and stop indices. A null list is treated as empty."""
        text_starts = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = spans.flatten().flatten()
        return text_starts + starts.to_numpy(), text_starts + stops.to_numpy()


class NgramHashes:
    """Karp-Rabin fingerprints: a 64-bit hash of any word n-gram, computed in constant time."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, word_hashes: np.ndarray) -> None:
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size, self._BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(size, pow(self._BASE, -1, 2**64), np.uint64)
        )

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts]
        )
