"""Benchmark decontamination: find test items in training texts and remove the matching spans or documents."""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from starmetrics.llm.arrays import (
    count_distinct_pairs,
    expand_ranges,
    to_list_array,
    run_start_mask,
)
from starmetrics.llm.frames import (
    SPANS_TYPE,
    Columns,
    with_text_annotations,
    filter_by_derived_columns,
)
from starmetrics.llm.words import NORMALISED, NgramHashes, TokenizedBatch
from starmetrics.scratch import materialize

_SCAN_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    one_word_in: int = 20,
    broadcast_bytes: int = 2**24,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``items`` (sorted ids of matched items) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores ASCII case and punctuation. Each item
    is split into overlapping n-grams of ``window`` words; a shorter item forms a single n-gram. A word is a
    hit if it is part of a matching n-gram, and every hash match is verified word by word. A document is
    contaminated if it has a hit and its hit ratio is at least ``1 / one_word_in``.

    The n-grams are broadcast, so the documents are not shuffled. A benchmark with more text than
    ``broadcast_bytes`` is hash-partitioned into shards of about that size, with one document scan per shard.

    Null and empty texts have no words, in either input. Rows are evaluated independently, so document ids and
    duplicate rows do not affect the result. Item ids are deduplicated; items with a null id produce hits but
    are not listed.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS string)", "CAST(text AS binary)"
    ).where("text IS NOT NULL")
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / broadcast_bytes)
    prior_hits = {
        "hit_spans": array().cast(SPANS_TYPE),
        "items": array().cast("array<string>"),
    }
    for shard_id in range(num_shards):
        if shard_id:
            docs, prior_hits = materialize(docs), {
                name: col(name) for name in prior_hits
            }
        shard = (
            items.where(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id)
            .distinct()
            .toArrow()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_ngram_index(shard, window))
        )
        docs = with_text_annotations(
            docs,
            partial(_scan_for_ngrams, index),
            _SCAN_RESULT_SCHEMA,
            text,
            **prior_hits,
        )
    return docs.withColumn(
        "contaminated",
        (col("n_hit") > 0) & (col("n_hit") * one_word_in >= col("n_words")),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    return filter_by_derived_columns(
        docs,
        lambda df: find_contamination(df, benchmark, **options),
        ~col("contaminated"),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Run ``find_contamination`` and add ``kept_text``: the original text without hit spans, or empty if null."""
    annotated = find_contamination(docs, benchmark, text=text, **options)
    return with_text_annotations(
        annotated,
        _remove_hit_spans,
        "kept_text string",
        text,
        hit_spans=col("hit_spans"),
    )


class _NgramIndex(NamedTuple):
    """Distinct benchmark n-grams, sorted by hash. N-gram ``g`` occurs in items ``holders[held[g] : held[g + 1]]``."""

    hashes: np.ndarray
    occupied_slots: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: pa.Array
    held: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array


def _build_ngram_index(items: pa.Table, window: int) -> _NgramIndex:
    batch = TokenizedBatch(items["text"].to_pylist(), NORMALISED)
    ngram_sizes = np.clip(batch.counts, 1, window)
    item_idx, starts = expand_ranges(
        batch.bounds[:-1], batch.bounds[1:] - ngram_sizes + 1
    )
    hashes = NgramHashes(batch.hashes()).at(starts, ngram_sizes[item_idx])
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = starts[order].astype(np.int32)
    item_idx = item_idx[order].astype(np.int32)
    lengths = ngram_sizes[item_idx].astype(np.int32)
    words = batch.as_arrow()

    is_new = run_start_mask(hashes, lengths)
    repeat_idx = np.flatnonzero(~is_new)
    is_new[repeat_idx] = ~_ngrams_equal(
        words, starts[repeat_idx], words, starts[repeat_idx - 1], lengths[repeat_idx]
    )
    hash_bitmap = np.zeros(2 ** (len(hashes).bit_length() + 3), bool)
    hash_bitmap[hashes & len(hash_bitmap) - 1] = True
    offsets = np.append(np.flatnonzero(is_new), len(hashes))
    item_ids = items["item_id"].combine_chunks()
    return _NgramIndex(
        hashes[is_new],
        hash_bitmap,
        starts[is_new],
        lengths[is_new],
        words,
        offsets,
        item_idx,
        item_ids,
    )


def _ngrams_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    equal = np.ones(len(lengths), bool)
    for step in range(lengths.max(initial=0)):
        pos = np.minimum(step, lengths - 1)
        equal &= pc.equal(
            left.take(left_starts + pos), right.take(right_starts + pos)
        ).to_numpy(zero_copy_only=False)
    return equal


def _occurrences(
    index: _NgramIndex, batch: TokenizedBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return (start word position, n-gram id) for every verified occurrence of a benchmark n-gram."""
    ngram_hashes = NgramHashes(batch.hashes())
    candidates = [np.empty((2, 0), np.int64)]
    for length in np.flatnonzero(np.bincount(index.lengths)):
        starts = batch.window_starts(length)
        hashes = ngram_hashes.at(starts, length)
        may_match = index.occupied_slots[hashes & len(index.occupied_slots) - 1]
        starts = starts[may_match]
        hashes = hashes[may_match]
        windows, ngrams = expand_ranges(
            index.hashes.searchsorted(hashes),
            index.hashes.searchsorted(hashes, "right"),
        )
        candidates.append(
            np.stack([starts[windows], ngrams])[:, index.lengths[ngrams] == length]
        )
    starts, ngrams = np.concatenate(candidates, axis=1)
    is_match = _ngrams_equal(
        batch.as_arrow(),
        starts,
        index.words,
        index.starts[ngrams],
        index.lengths[ngrams],
    )
    return starts[is_match], ngrams[is_match]


def _scan_for_ngrams(
    shared: Broadcast, texts: list[bytes], hit_spans: pa.Array, items: pa.Array
) -> Columns:
    """Scan texts against one benchmark shard and merge the hits with those from previous shards."""
    index = _NgramIndex(*shared.value)
    batch = TokenizedBatch(texts, NORMALISED)
    starts, ngrams = _occurrences(index, batch)
    is_hit = batch.covered(starts, starts + index.lengths[ngrams]) | batch.covered(
        *batch.from_spans(hit_spans)
    )

    row_ids, ngrams, _ = count_distinct_pairs(batch.owners[starts], ngrams)
    pair_idx, postings = expand_ranges(index.held[ngrams], index.held[ngrams + 1])
    row_ids, item_idx, _ = count_distinct_pairs(
        row_ids[pair_idx], index.holders[postings]
    )
    matched_items = to_list_array(row_ids, index.item_ids.take(item_idx), len(texts))
    return {
        "n_words": batch.counts,
        "n_hit": batch.count_per_text(is_hit),
        "hit_spans": batch.to_spans(is_hit),
        "items": [
            sorted({*old, *new} - {None})
            for old, new in zip(items.to_pylist(), matched_items.to_pylist())
        ],
    }


def _remove_hit_spans(texts: list[bytes], hit_spans: pa.Array) -> Columns:
    batch = TokenizedBatch(texts, NORMALISED)
    cleaned_texts = [bytearray(text) for text in texts]
    starts, stops = batch.from_spans(hit_spans)
    for start, stop in zip(starts[::-1], stops[::-1]):
        del cleaned_texts[batch.owners[start]][slice(*batch.byte_range(start, stop))]
    return {"kept_text": cleaned_texts}
