"""A generalised suffix tree over words, partitioned by prefix so that each task builds a few of its subtrees.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for
Very Long Strings" (2011). A hot prefix (one shared by too many suffixes) is extended until its subtree fits in
memory, and small subtrees are packed into groups. No task can read the whole corpus, so each suffix carries its
own path: Karp-Rabin fingerprints of its prefixes, at depths that double up to the minimum repeat length.
Two different paths collide only if they match in 32 bits at each later depth and in 64 bits at the last.

An internal node at that depth is a repeat, and its leaves are the occurrences. A longer repeat appears as such
nodes at consecutive word positions, which are merged into one maximal span per occurrence.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmetrics.llm.arrays import (
    find_in_sorted,
    run_start_mask,
    run_offsets,
    splitmix64,
    to_struct_array,
)
from starmetrics.llm.blocks import (
    BLOCK_SCHEMA,
    apply_to_groups,
    shuffle_partitions,
    to_blocks,
)
from starmetrics.llm.frames import SPANS_TYPE, columns_to_numpy, iter_text_slices
from starmetrics.llm.words import PRESERVE_CASE, NgramHashes, TokenizedBatch

_LEVELS = 5
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("version", "<i4"), ("word", "<i4")])
# The deepest level has two edge labels. A ``settled`` suffix is already known to occur in an earlier document.
_SUFFIX_DTYPE = np.dtype(
    [("place", _LOCATION_DTYPE), ("path", "<u4", _LEVELS + 1), ("settled", "?")]
)

# Prefix frequencies are only used to balance the groups, so they come from a uniform sample of _GROUP_PROBES per
# group. A prefix is hot if it would fill a quarter of a group. Capping the sample size limits the broadcast of
# hot prefixes, at 16 bytes each, to _LEVELS * _MAX_PROBES / _CROWDED_PROBES entries.
_GROUP_PROBES = 64
_CROWDED_PROBES = 16
_MAX_PROBES = 2**24


def find_repeated_spans(passages: DataFrame, depth: int, group_size: int) -> DataFrame:
    """Return the duplicate ``spans`` for each ``doc_id`` and ``version``.

    The spans cover every sequence of ``depth`` words that also occurs in a document with a smaller id.
    ``passages`` is a materialized table of document excerpts: ``doc_id``, ``version``, the position of the
    ``first_word``, ``text``, and the number of its ``suffixes`` with at least ``depth`` words.
    """
    spark = passages.sparkSession
    num_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 1
    tasks = shuffle_partitions(spark)
    groups = tasks * math.ceil(num_suffixes / group_size / tasks)
    depths = [max(1, depth >> level) for level in reversed(range(_LEVELS))]
    stride = math.ceil(num_suffixes / min(groups * _GROUP_PROBES, _MAX_PROBES))
    hot_prefixes = spark.sparkContext.broadcast(
        _find_hot_prefixes(passages, depths, stride)
    )

    suffix_blocks = passages.mapInArrow(
        partial(_partition_suffixes, depths, hot_prefixes, groups), BLOCK_SCHEMA
    )
    duplicates = apply_to_groups(
        suffix_blocks,
        _SUFFIX_DTYPE,
        partial(_find_duplicate_occurrences, groups),
        BLOCK_SCHEMA,
    )
    return apply_to_groups(
        duplicates,
        _LOCATION_DTYPE,
        partial(_merge_spans, depth),
        f"doc_id bigint, version int, spans {SPANS_TYPE}",
    )


def find_full_depth_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the subtrees top down and return the leaves under full-depth internal nodes, with their node ids.

    At each level, a node's suffixes are split among its children by their next edge label. A child with a
    single suffix is a leaf and is pruned.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for labels in paths.T:
        _, children, sizes = np.unique(
            nodes << 32 | labels[leaves], return_inverse=True, return_counts=True
        )
        is_internal = sizes[children] > 1
        leaves = leaves[is_internal]
        nodes = children[is_internal]
    return leaves, nodes


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, NgramHashes]]:
    """Yield the suffix locations, suffix start indices and n-gram hashes for each slice of passages."""
    for texts, rows in iter_text_slices(batches):
        words = TokenizedBatch(texts, PRESERVE_CASE)
        starts = words.window_starts(depth)
        passage_indices = words.owners[starts]
        doc_ids, versions, first_words = columns_to_numpy(
            rows, "doc_id", "version", "first_word"
        )
        locations = np.empty(len(starts), _LOCATION_DTYPE)
        locations["doc_id"], locations["version"] = (
            doc_ids[passage_indices],
            versions[passage_indices],
        )
        locations["word"] = starts + (first_words - words.bounds[:-1])[passage_indices]
        yield locations, starts, NgramHashes(words.hashes())


def _salt(places: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(places["doc_id"]) + places["word"].astype(np.uint64))


def _find_hot_prefixes(
    passages: DataFrame, depths: list[int], stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted fingerprints of the hot prefixes, and the smallest sampled document id for each."""

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations, starts, ngram_hashes in _iter_suffixes(batches, depths[-1]):
            is_sampled = _salt(locations) % stride == 0
            for depth in set(depths):
                prefixes = ngram_hashes.at(starts[is_sampled], depth).view(np.int64)
                yield pa.record_batch(
                    {"prefix": prefixes, "doc_id": locations["doc_id"][is_sampled]}
                )

    hot_prefixes = (
        passages.mapInArrow(sample_prefixes, "prefix bigint, doc_id bigint")
        .groupBy("prefix")
        .agg(count("*").alias("probes"), F.min("doc_id").alias("witness"))
        .where(col("probes") >= _CROWDED_PROBES)
    )
    return tuple(
        columns_to_numpy(
            hot_prefixes.drop("probes").toArrow().sort_by("prefix"), "prefix", "witness"
        )
    )


def _partition_suffixes(
    depths: list[int],
    crowded: Broadcast,
    groups: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each suffix to a group by its shortest prefix that is not hot.

    A prefix that is still hot at full depth is a heavily duplicated passage. Occurrences after its smallest
    sampled document id are known duplicates, so they are salted across all groups; the few others stay together.
    """
    hot_prefixes, min_doc_ids = crowded.value
    for locations, starts, ngram_hashes in _iter_suffixes(batches, depths[-1]):
        suffixes = np.zeros(len(starts), _SUFFIX_DTYPE)
        keys = np.zeros(len(starts), np.uint64)
        unassigned = np.arange(len(starts))
        for level, depth in enumerate(depths):
            fingerprints = ngram_hashes.at(starts, depth)
            suffixes["path"][:, level] = fingerprints >> 32
            keys[unassigned] = fingerprints[unassigned]
            hot_indices = find_in_sorted(hot_prefixes, keys[unassigned].view(np.int64))
            unassigned = unassigned[hot_indices >= 0]
            hot_indices = hot_indices[hot_indices >= 0]
        known_duplicates = unassigned[
            locations["doc_id"][unassigned] > min_doc_ids[hot_indices]
        ]
        keys[known_duplicates] = _salt(locations[known_duplicates])
        (
            suffixes["place"],
            suffixes["path"][:, -1],
            suffixes["settled"][known_duplicates],
        ) = (locations, fingerprints, True)
        yield to_blocks(suffixes, keys % groups)


def _find_duplicate_occurrences(groups: int, suffixes: np.ndarray) -> pa.RecordBatch:
    """Return the locations of repeats that also occur in an earlier document, in blocks partitioned by document."""
    leaves, nodes = find_full_depth_nodes(suffixes["path"])
    doc_ids = suffixes["place"]["doc_id"][leaves]
    min_doc_ids = np.full(len(suffixes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, nodes, doc_ids)
    is_duplicate = suffixes["settled"].copy()
    is_duplicate[leaves[doc_ids > min_doc_ids[nodes]]] = True
    locations = suffixes["place"][is_duplicate]
    return to_blocks(
        locations, splitmix64(locations["doc_id"] ^ locations["version"]) % groups
    )


def _merge_spans(depth: int, places: np.ndarray) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent occurrences into maximal spans."""
    places = places[np.lexsort((places["word"], places["version"], places["doc_id"]))]
    is_span_start = run_start_mask(places["doc_id"], places["version"])
    is_span_start[1:] |= np.diff(places["word"]) > depth
    first_in_span = places[is_span_start]
    last_in_span = places[np.roll(is_span_start, -1)]
    doc_offsets = run_offsets(first_in_span["doc_id"], first_in_span["version"]).astype(
        np.int32
    )
    spans = pa.ListArray.from_arrays(
        doc_offsets,
        to_struct_array(start=first_in_span["word"], stop=last_in_span["word"] + depth),
    )
    doc_keys = first_in_span[doc_offsets[:-1]]
    return pa.record_batch(
        {"doc_id": doc_keys["doc_id"], "version": doc_keys["version"], "spans": spans}
    )
