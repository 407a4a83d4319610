"""Byte-pair encoding and decoding with a pretrained vocabulary in the JSON format of the tokenizers library.

Normalisation and pre-tokenisation are delegated to that library to match its Unicode tables exactly.
This module implements the merges and the decoding.
"""

import hashlib
import json
import re
from array import array
from collections.abc import Iterable
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from starmetrics.llm.arrays import sizes_to_offsets, run_offsets
from starmetrics.llm.frames import Columns, with_text_annotations
from starmetrics.llm.pair_index import GAP, Merges, PairIndex
from starmetrics.llm.words import WHITESPACE

# Bytes of a partition's text per encoding batch. Each batch builds one pair index over its distinct words.
_INDEXED_BYTES = 2**23
# Token ids per decoding batch. Longer rows are decoded whole.
_DECODED_IDS = 2**19

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Sample text with varied whitespace, used to detect pre-tokenisers that match across chunk boundaries.
_SPACING_PROBE = b"One two  three.\nFour!\n\nfive \n six\t7 8 's  "

_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE))
# Possible leading bytes of a Unicode whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class BytePairCodec:
    """BPE encoder and decoder that matches the tokenizers library with special tokens neither added nor skipped."""

    def __init__(self, definition: dict) -> None:
        self._encoder = _Encoder(definition)
        self._decoder = _Decoder(definition)

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``token_ids`` for each text, with no truncation or padding. Does not shuffle.

        Null and empty texts produce no tokens. Special tokens in the text map to their ids. Rows are encoded
        independently, so document ids and duplicate rows do not affect the result.
        """
        return with_text_annotations(
            docs, self._encoder, "token_ids array<int>", text, _INDEXED_BYTES
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and a null array decodes to an empty string."""
        decoder = self._decoder

        def decode_batch(rows: pa.Array) -> pa.Array:
            return decoder(rows)

        return arrow_udf(decode_batch, "string")(token_ids)

    def round_trip(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``token_ids``, ``ids_sha256`` (ids hashed as little-endian 32-bit integers) and the ``decoded`` text.

        Encodes and decodes in one Python worker, which uses half the memory of chaining ``encode`` and ``decode``.
        """
        result_schema = "token_ids array<int>, ids_sha256 string, decoded string"
        return with_text_annotations(
            docs, self._there_and_back, result_schema, text, _INDEXED_BYTES
        )

    def _there_and_back(self, texts: list[bytes]) -> Columns:
        rows = self._encoder(texts)["token_ids"]
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in rows
        ]
        return {
            "token_ids": rows,
            "ids_sha256": digests,
            "decoded": self._decoder(rows),
        }


class _Encoder:
    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[name] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE vocabularies are supported, not {unsupported or model['type']}"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = Merges.in_order(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_symbols, self._final_symbols = _build_symbol_tables(vocab, suffix)
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        splitter_overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = Tokenizer.from_str(json.dumps(definition | splitter_overrides))

        probe_chunks = _split_into_chunks([_SPACING_PROBE])[0].to_pylist()
        if (
            not self._splitter.pre_tokenizer
            or self._words(probe_chunks)[:2] != self._words([_SPACING_PROBE])[:2]
        ):
            raise ValueError(
                "the vocabulary's words must not reach across the white space before a word"
            )

    def __call__(self, texts: list[bytes]) -> Columns:
        chunks, offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        tokens = self._encode_chunks(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return {"token_ids": _concat_lists(tokens.take(dict_encoded.indices), offsets)}

    def _words(self, chunks: Iterable[bytes]) -> tuple[list[str], array, array]:
        """Pre-tokenise chunks into (distinct words, word id sequence, chunk offsets). Special tokens appear as ~id."""
        normalise = (
            self._splitter.normalizer.normalize_str
            if self._splitter.normalizer
            else str
        )
        split = self._splitter.pre_tokenizer.pre_tokenize_str
        word_ids = {}
        sequence = array("i")
        offsets = array("i", [0])
        for chunk in chunks:
            for part in self._special.split(chunk.decode(errors="replace")):
                if part in self._special_ids:
                    sequence.append(~self._special_ids[part])
                else:
                    sequence.extend(
                        [
                            word_ids.setdefault(word, len(word_ids))
                            for word, _ in split(normalise(part))
                        ]
                    )
            offsets.append(len(sequence))
        return list(word_ids), sequence, offsets

    def _encode_chunks(self, chunks: Iterable[bytes]) -> pa.ListArray:
        words, sequence, offsets = self._words(chunks)
        sequence = np.array(sequence)
        special_ids, inverse_idx = np.unique(
            ~sequence[sequence < 0], return_inverse=True
        )
        sequence[sequence < 0] = len(words) + inverse_idx
        tokens = pa.concat_arrays(
            [
                self._merge(words),
                pa.array(special_ids[:, None].tolist(), pa.list_(pa.int32())),
            ]
        )
        return _concat_lists(tokens.take(sequence), np.array(offsets))

    def _merge(self, words: list[str]) -> pa.ListArray:
        # Place a GAP sentinel before each word and after the last one.
        gaps = sizes_to_offsets([len(word) + 1 for word in words])
        code_points = np.frombuffer(
            "\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32
        )
        symbols = self._inner_symbols.take(code_points, mode="clip")
        symbols[gaps[1:] - 1] = self._final_symbols.take(
            code_points[gaps[1:] - 1], mode="clip"
        )
        symbols[gaps] = GAP
        if np.count_nonzero(symbols == GAP) > len(gaps):
            raise ValueError(
                "the vocabulary lacks a character of the text; byte-level vocabularies never do"
            )
        symbols = PairIndex(symbols, self._merges).merge_all()
        is_token = symbols != GAP
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[gaps].astype(np.int32),
            symbols[is_token].astype(np.int32),
        )


class _Decoder:
    """Decodes token ids. If the definition has no decoder, the raw vocabulary tokens are joined with spaces."""

    def __init__(self, definition: dict) -> None:
        decoder_type = (definition["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder_type} decoder is not supported")
        vocab = definition["model"]["vocab"] | {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        byte_map = _byte_alphabet() if decoder_type else {}
        token_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = (
                bytes(map(byte_map.get, token))
                if byte_map.keys() >= set(token)
                else token.encode()
            )
        self._separator = b"" if decoder_type else b" "
        self._spellings = pa.array(
            [
                b"" if raw is None else self._separator + raw
                for raw in [*token_bytes, None]
            ]
        )

    def __call__(self, rows: pa.ListArray) -> pa.Array:
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        offsets = run_offsets(sizes_to_offsets(sizes)[:-1] // _DECODED_IDS)
        batches = [
            self._decode(rows[start:stop], sizes[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.chunked_array(batches, pa.string()).combine_chunks()

    def _decode(self, rows: pa.ListArray, sizes: np.ndarray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), tokens),
            b"",
        )
        return pa.array(
            [
                text[len(self._separator) :].decode(errors="replace")
                for text in joined.to_pylist()
            ]
        )


def _split_into_chunks(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the last whitespace byte preceding a word. Return the chunks and per-text chunk offsets."""
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[byte_values[:-1]] & ~_MAY_BEGIN_SPACE[byte_values[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(bounds, text_offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _build_symbol_tables(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build lookup tables from code point to token id for word-internal and word-final characters.

    The last entry of each table covers all higher code points.
    """
    alphabet = [token for token in vocab if len(token) == 1]
    tables = np.full((2, max(map(ord, alphabet)) + 2), GAP)
    for character in alphabet:
        tables[:, ord(character)] = vocab[character], vocab.get(character + suffix, GAP)
    return tables


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }
