"""Substring deduplication: keep a long passage in the first document that contains it and remove it from the rest."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    md5,
    sort_array,
    struct,
    unhex,
)

from starmetrics.llm.arrays import run_offsets
from starmetrics.llm.frames import (
    SPANS_TYPE,
    Columns,
    with_text_annotations,
    arrow_schema,
    join_doc_results,
    record_batch,
    iter_text_slices,
    to_versioned_docs,
)
from starmetrics.llm.suffix_trees import find_repeated_spans
from starmetrics.llm.words import PRESERVE_CASE, NgramHashes, TokenizedBatch
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

_RUNS_SCHEMA = "doc_id bigint, version int, signature bigint, start int, stop int"
_PASSAGES_SCHEMA = (
    "doc_id bigint, version int, first_word int, suffixes bigint, text string"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    window: int = 50,
    group_size: int = 500_000,
    id_: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` (the remaining words joined by spaces).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``window``
    consecutive words that also occur in a document with a smaller id. All windows are matched against the
    original input. ``group_size`` is the number of suffixes whose subtrees one task holds in memory, and
    does not affect the result.

    A null text has no words and an empty ``kept_text``. Duplicates within a document, or across rows with the
    same id, are kept. Rows with a null id are excluded from matching and keep all their words.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passages = _find_candidate_passages(
        to_versioned_docs(docs, id_, text).where("doc_id IS NOT NULL"), window
    )
    originals, duplicate_spans = _split_exact_duplicates(passages, window)
    spans_by_doc = (
        find_repeated_spans(originals, window, group_size)
        .unionByName(duplicate_spans)
        .groupBy("doc_id", "version")
    )
    spans = materialize(
        spans_by_doc.agg(flatten(collect_list("spans")).alias("removed_spans"))
    )
    result_schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
    return with_text_annotations(
        join_doc_results(docs, spans, id_, text),
        _remove_spans,
        result_schema,
        text,
        spans=col("removed_spans"),
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the passages whose windows may also occur in another document.

    A window's signature is the minimum hash of its short n-grams. Equal windows have equal signatures, so
    signatures found in only one document can safely be dropped. Adjacent windows usually share a signature,
    so one shuffled row covers many suffixes.
    """
    runs = materialize(
        docs.mapInArrow(
            partial(_compute_signature_runs, arrow_schema(_RUNS_SCHEMA), window),
            _RUNS_SCHEMA,
        )
    )
    signatures = runs.groupBy("signature").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared_runs = lookup(
        runs,
        materialize(signatures.where("shared").drop("shared")),
        ["signature"],
        "semi",
    )
    # Runs within a document never overlap, so two runs merge when one's stop equals the other's start.
    starts = collect_set("start")
    stops = collect_set("stop")
    merged_runs = arrays_zip(
        sort_array(array_except(starts, stops)), sort_array(array_except(stops, starts))
    )
    candidate_runs = materialize(
        shared_runs.groupBy("doc_id", "version").agg(
            merged_runs.cast(SPANS_TYPE).alias("runs")
        )
    )
    with_runs = join_doc_results(docs, candidate_runs, "doc_id", "text", "inner")
    return with_runs.mapInArrow(
        partial(_extract_passages, arrow_schema(_PASSAGES_SCHEMA), window),
        _PASSAGES_SCHEMA,
    )


def _split_exact_duplicates(
    passages: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized passages for the suffix trees, and the ``spans`` of exact duplicate passages.

    An exact duplicate of a passage with a smaller document id is removed in full and never holds the first
    occurrence of a window. A large group of duplicates therefore only adds the suffixes of its first document.
    """
    passages = materialize(passages.withColumn("digest", unhex(md5("text"))))
    id_ranges = passages.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    first_ids = materialize(id_ranges.where("first_id < last_id").drop("last_id"))
    with_first_id = lookup(passages, first_ids, ["digest"], "left")
    is_duplicate = expr("nvl(doc_id > first_id, false)")
    full_span = struct("first_word", col("first_word") + col("suffixes") + (window - 1))
    duplicate_spans = with_first_id.where(is_duplicate).select(
        "doc_id", "version", array(full_span).cast(SPANS_TYPE).alias("spans")
    )
    return (
        materialize(with_first_id.where(~is_duplicate).drop("digest", "first_id")),
        duplicate_spans,
    )


def _compute_signature_runs(
    schema: pa.Schema, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doublings = max(2 * window // 3, 1).bit_length() - 1
    ngram_length = window - 2**doublings + 1
    for texts, rows in iter_text_slices(batches):
        words = TokenizedBatch(texts, PRESERVE_CASE)
        min_hashes = (
            NgramHashes(words.hashes())
            .at(np.arange(len(words) - ngram_length + 1), ngram_length)
            .view(np.int64)
        )
        for doubling in range(doublings):
            min_hashes = np.minimum(
                min_hashes[: -(2**doubling)], min_hashes[2**doubling :]
            )
        starts = words.window_starts(window)
        runs = run_offsets(words.owners[starts], min_hashes[starts])
        run_starts = starts[runs[:-1]]
        doc_keys, positions = _locate_words(words, rows, run_starts)
        run_columns = {
            "signature": min_hashes[run_starts],
            "start": positions,
            "stop": positions + np.diff(runs),
        }
        yield record_batch(schema, doc_keys | run_columns)


def _extract_passages(
    schema: pa.Schema, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts, rows in iter_text_slices(batches):
        words = TokenizedBatch(texts, PRESERVE_CASE)
        starts, stops = words.from_spans(rows["runs"])
        doc_keys, positions = _locate_words(words, rows, starts)
        passages = [
            words.phrase(start, stop + window - 1) for start, stop in zip(starts, stops)
        ]
        yield record_batch(
            schema,
            doc_keys
            | {"first_word": positions, "suffixes": stops - starts, "text": passages},
        )


def _locate_words(
    words: TokenizedBatch, rows: pa.RecordBatch, starts: np.ndarray
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Map batch-level word indices to their document keys and their positions within those documents."""
    doc_indices = words.owners[starts]
    return {
        name: rows[name].take(doc_indices) for name in ("doc_id", "version")
    }, starts - words.bounds[doc_indices]


def _remove_spans(texts: list[bytes], spans: pa.Array) -> Columns:
    words = TokenizedBatch(texts, PRESERVE_CASE)
    removed = words.covered(*words.from_spans(spans))
    return {
        "n_words": words.counts,
        "n_removed": words.count_per_text(removed),
        "removed_spans": words.to_spans(removed),
        "kept_text": words.joined_per_text(~removed),
    }
