"""Near-duplicate detection with SimHash, using BK-trees for Hamming distance search.

Fingerprints within distance r differ in at most r of any set of disjoint bit blocks (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). Bucketing on each combination of matching blocks and building one
tree per bucket therefore misses no pairs. Trees are built in shards of bounded size. A shard's trees are sent
through a join only to the tasks whose queries share its buckets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, xxhash64
from xxhash import xxh64_intdigest

from starmetrics.llm.arrays import expand_ranges, sizes_to_offsets
from starmetrics.llm.bk_trees import BKForest
from starmetrics.llm.classes import DisjointSets, assign_shards, with_component_ids
from starmetrics.llm.frames import (
    Columns,
    with_text_annotations,
    columns_to_numpy,
    select_distinct_docs,
    to_versioned_docs,
)
from starmetrics.llm.words import LOWER_CASE, TokenizedBatch
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

SHINGLE_SEED = 42
# Bucket keys are widened until each tree holds at most about _TREE_SIZE unrelated fingerprints,
# provided no fingerprint is replicated to more than _MAX_TREES trees.
_TREE_SIZE, _MAX_TREES = 256, 128


def with_fingerprints(
    docs: DataFrame, *, shingle: int = 3, text: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a bigint SimHash with the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are ``shingle`` consecutive ASCII-lowercased words joined by spaces, including duplicates.
    A shorter text forms a single shingle. A null text or one with no words has fingerprint 0.
    """
    return with_text_annotations(
        docs, partial(_fingerprints, shingle), "fingerprint bigint", text
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    *,
    shingle: int = 3,
    radius: int = 3,
    shard_size: int = 2048,
    id_: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``version`` (a hash of the text), ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id in
    the connected component. Fingerprints are deduplicated before the search. ``shard_size`` limits the number
    of fingerprints in one task's trees and does not affect the result.

    Texts with no words have fingerprint 0 and are clustered like any other. Duplicate rows are preserved. A
    row with a null id is still clustered; its ``component_id`` is null if every id in its cluster is null.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    fingerprints_df = materialize(
        with_fingerprints(to_versioned_docs(docs, id_, text), shingle=shingle).drop(
            "text"
        )
    )
    nodes_df = materialize(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("smallest_id")
        )
    )
    edges_df = _search_forests(
        materialize(_build_shard_forests(nodes_df, radius, shard_size)), radius
    )
    clusters_df = materialize(
        with_component_ids(nodes_df, edges_df).selectExpr(
            "node AS fingerprint", "component_id"
        )
    )
    return lookup(fingerprints_df, clusters_df, ["fingerprint"]).select(
        "doc_id", "version", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate cluster, unchanged.

    If that id has multiple rows, or every id in the cluster is null, one row is kept per distinct text.
    """
    clusters_df = find_near_duplicate_clusters(docs, id_=id_, text=text, **options)
    return select_distinct_docs(
        docs, clusters_df.where("doc_id <=> component_id"), id_, text
    )


def bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` match under at least one."""
    num_blocks = radius + 1
    while (
        num_fingerprints >> 64 * (num_blocks - radius) // num_blocks > _TREE_SIZE
        and math.comb(num_blocks + 1, radius) <= _MAX_TREES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, num_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _fingerprints(shingle: int, texts: list[bytes]) -> Columns:
    words = TokenizedBatch(texts, LOWER_CASE)
    lengths = np.clip(words.counts, 1, shingle)
    shingle_counts = words.counts - lengths + 1
    doc_idx, starts = expand_ranges(
        words.bounds[:-1], words.bounds[:-1] + shingle_counts
    )
    data = words.data
    byte_ranges = zip(
        words.offsets[starts].data, (words.offsets[starts + lengths[doc_idx]] - 1).data
    )
    hashes = np.fromiter(
        (
            xxh64_intdigest(data[start:stop], SHINGLE_SEED)
            for start, stop in byte_ranges
        ),
        np.uint64,
    )

    has_shingles = shingle_counts > 0
    offsets = sizes_to_offsets(shingle_counts)[:-1][has_shingles]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[has_shingles] |= (
            2 * bit_counts > shingle_counts[has_shingles]
        ).astype(np.uint64) << bit
    return {"fingerprint": fingerprints.view(np.int64)}


def _build_shard_forests(
    nodes_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build the BK-tree forests, one per row. A shard oversized by a hot bucket is split into multiple ``pieces``."""
    buckets = [
        xxhash64(lit(mask), col("node").bitwiseAND(mask))
        for mask in bucket_masks(radius, nodes_df.count())
    ]
    sharded_df = assign_shards(
        nodes_df.select("node", explode(array(buckets)).alias("bucket")), shard_size
    )
    forest_fields = ", ".join(f"{name}: array<bigint>" for name in BKForest._fields)
    schema = (
        f"shard bigint, piece bigint, pieces bigint, forest struct<{forest_fields}>"
    )
    return sharded_df.groupBy("shard", "piece").applyInArrow(_build_forest, schema)


def _build_forest(entries: pa.Table) -> pa.Table:
    forest = BKForest.grow(*columns_to_numpy(entries, "node", "bucket"))
    forest_type = pa.struct({name: pa.list_(pa.int64()) for name in BKForest._fields})
    shard_info = entries.select(["shard", "piece", "pieces"]).slice(0, 1)
    return shard_info.append_column("forest", pa.array([forest._asdict()], forest_type))


def _search_forests(forests_df: DataFrame, radius: int) -> DataFrame:
    """Query each forest with the fingerprints from its own piece and all later pieces of the same shard."""
    replicated_df = forests_df.select(
        "shard", explode(sequence("piece", col("pieces") - 1)).alias("piece"), "forest"
    )
    queries_df = forests_df.select(
        "shard", "piece", "forest.fingerprints", "forest.buckets"
    )
    joined_df = queries_df.join(replicated_df, ["shard", "piece"])
    return joined_df.mapInArrow(
        partial(_find_spanning_links, radius), "node bigint, other bigint"
    )


def _find_spanning_links(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for forest_struct, queries, buckets in zip(
            batch["forest"], batch["fingerprints"], batch["buckets"]
        ):
            forest = BKForest(
                *(forest_struct[name].values.to_numpy() for name in BKForest._fields)
            )
            nodes = np.concatenate([forest.fingerprints, queries.values])
            components = DisjointSets(len(nodes))
            for query_idx, match_idx in forest.search(
                queries.values.to_numpy(), buckets.values.to_numpy(), radius
            ):
                components.link(query_idx + len(forest.fingerprints), match_idx)
            roots = components.representatives(nodes)
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
            )
