"""Embedding near-deduplication: generate candidates with an inverted multi-index, verify by exact cosine similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from starmetrics.llm.arrays import expand_ranges, to_list_array, run_offsets
from starmetrics.llm.classes import DisjointSets, assign_shards, with_component_ids
from starmetrics.llm.frames import column, columns_to_numpy
from starmetrics.llm.multi_index import MultiIndex, normalise_rows
from starmetrics.llm.samples import bounded_sample
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

# Capping the codewords per subspace bounds the broadcast index size while allowing a million cells per label.
_MAX_CODEWORDS = 1024
# Number of vectors per chunk when probing the index or comparing against a cell's resident vectors.
_CHUNK_SIZE = 512
_CONTENT_KEY_COLUMNS = ["digest", "check"]


def near_duplicate_vectors(
    rows: DataFrame,
    *,
    threshold: float = 0.98,
    target_recall: float = 0.999,
    sample_size: int = 16_384,
    cell_size: int = 64,
    shard_size: int = 4096,
    id_: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two vectors with the same ``label`` (any two if ``label`` is None) are linked if the index yields them as a
    candidate pair and their double-precision cosine similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and that row is marked ``kept``. The index is fitted on at most
    ``sample_size`` vectors, with about ``cell_size`` vectors per cell for the largest label. Every vector is
    indexed and probes enough cells to reach ``target_recall`` for pairs exactly at the threshold. ``shard_size``
    bounds the vectors per task. Exact duplicates are searched once, and links are counted within each task
    instead of being emitted as pairs.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows count as one vector.
    """
    members = _members(rows, id_, vector, label)
    distinct_vectors = materialize(
        _deduplicate_vectors(members.where("digest IS NOT NULL"))
    )
    index = _fit_multi_index(
        distinct_vectors, threshold, target_recall, sample_size, cell_size
    )
    probes = _assign_probe_cells(
        distinct_vectors, rows.sparkSession.sparkContext.broadcast(tuple(index))
    )
    matches = materialize(_verify_candidates(probes, threshold, shard_size))

    nodes = with_component_ids(
        distinct_vectors.drop("vector", "space"), matches.select("node", "other")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    per_vector = nodes.join(link_counts, "node", "left").withColumn(
        "n_links", expr("nvl(links, 0) + copies - 1")
    )
    per_vector = materialize(
        per_vector.select(*_CONTENT_KEY_COLUMNS, "n_links", "component_id")
    )
    return (
        lookup(
            members.select("vec_id", *_CONTENT_KEY_COLUMNS),
            per_vector,
            _CONTENT_KEY_COLUMNS,
            "left",
        )
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _members(rows: DataFrame, id_: str, vector: str, label: str | None) -> DataFrame:
    """Return each row with its blocking key ``space`` and a 128-bit content hash, which is null for invalid rows."""
    label_col = lit(0) if label is None else column(label)
    rows = rows.select(
        column(id_).cast("bigint").alias("vec_id"),
        column(vector).alias("vector"),
        label_col.alias("label"),
    )
    is_finite = "forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    is_valid = expr(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    content_keys = {
        name: when(is_valid, xxhash64(lit(name), "label", "vector"))
        for name in _CONTENT_KEY_COLUMNS
    }
    return rows.withColumns(
        content_keys | {"space": xxhash64("label", size("vector"))}
    ).drop("label")


def _deduplicate_vectors(members: DataFrame) -> DataFrame:
    id_stats = members.groupBy(_CONTENT_KEY_COLUMNS).agg(
        F.min("vec_id").alias("smallest_id"), count_distinct("vec_id").alias("copies")
    )
    vectors = members.drop("vec_id").dropDuplicates(_CONTENT_KEY_COLUMNS)
    return vectors.join(id_stats, _CONTENT_KEY_COLUMNS).withColumn(
        "node", monotonically_increasing_id()
    )


def _to_normalised_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return L2-normalised float64 rows. Vectors are truncated or padded to ``dim`` only for cell assignment."""
    sizes = vectors.value_lengths().to_numpy()
    rows, columns = expand_ranges(np.zeros_like(sizes), sizes)
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return normalise_rows(matrix)


def _fit_multi_index(
    distinct_vectors: DataFrame,
    threshold: float,
    target_recall: float,
    sample_size: int,
    cell_size: int,
) -> MultiIndex:
    sample = (
        bounded_sample(distinct_vectors, sample_size, *_CONTENT_KEY_COLUMNS)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample):
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)), 0.0)
    max_group_size = (
        distinct_vectors.groupBy("space").count().agg(F.max("count")).first()[0]
    )
    n_codewords = min(math.ceil(math.sqrt(max_group_size / cell_size)), _MAX_CODEWORDS)
    dim = int(np.median(sample.value_lengths()))
    return MultiIndex.fit(
        _to_normalised_matrix(sample, dim), n_codewords, threshold, target_recall
    )


def _assign_probe_cells(
    distinct_vectors: DataFrame, broadcast_index: Broadcast
) -> DataFrame:
    """Emit a row for each vector's own cell (marked ``resident``) and for each higher-numbered cell it probes.

    Each pair is therefore compared in at most one cell, so its link is counted only once.
    """

    def append_probe_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = MultiIndex(*broadcast_index.value)
        dim = index.left.shape[1] + index.right.shape[1]
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_SIZE):
                chunk = batch.slice(start, _CHUNK_SIZE)
                cells = to_list_array(
                    *index.traverse(_to_normalised_matrix(chunk["vector"], dim)),
                    len(chunk),
                )
                yield chunk.append_column("cells", cells)

    vectors = distinct_vectors.select("node", "copies", "space", "vector")
    schema = vectors.withColumn("cells", lit(None).cast("array<bigint>")).schema
    probes = materialize(vectors.mapInArrow(append_probe_cells, schema)).withColumn(
        "cell", explode("cells")
    )
    return probes.where("cell >= cells[0]").selectExpr(
        "node",
        "copies",
        "vector",
        "xxhash64(space, cell) AS bucket",
        "cell = cells[0] AS resident",
    )


def _verify_candidates(
    probes: DataFrame, threshold: float, shard_size: int
) -> DataFrame:
    """Verify candidate pairs per shard. If a skewed cell splits a shard, each pair of pieces is compared in one task."""
    tiled = assign_shards(probes, shard_size).withColumn(
        "partner", explode(expr("sequence(0, pieces - 1)"))
    )
    tiled = tiled.withColumns(
        {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
    )
    tiles = tiled.drop("partner", "pieces").groupBy("shard", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, threshold),
        "node bigint, other bigint, links bigint",
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and connected-component representative within a tile."""
    tile = tile.sort_by("bucket")
    nodes, copies, buckets, pieces, is_resident = columns_to_numpy(
        tile, "node", "copies", "bucket", "piece", "resident"
    )
    vectors = tile["vector"].combine_chunks()
    is_cross_piece = tile["low"][0] != tile["high"][0]
    link_counts = np.zeros(len(tile), np.int64)
    components = DisjointSets(len(tile))
    cell_offsets = run_offsets(buckets)
    for start, stop in zip(cell_offsets, cell_offsets[1:]):
        candidates = start + np.flatnonzero(is_resident[start:stop])
        if stop - start < 2 or not len(candidates):
            continue
        matrix = _to_normalised_matrix(vectors[start:stop], len(vectors[start]))
        for queries in np.split(
            np.arange(start, stop), range(_CHUNK_SIZE, stop - start, _CHUNK_SIZE)
        ):
            linked = matrix[queries - start] @ matrix[candidates - start].T >= threshold
            linked &= ~is_resident[queries, None] | (queries[:, None] < candidates)
            if is_cross_piece:
                linked &= pieces[queries, None] != pieces[candidates]
            link_counts[queries] += linked @ copies[candidates]
            link_counts[candidates] += copies[queries] @ linked
            query_idx, candidate_idx = np.nonzero(linked)
            components.link(queries[query_idx], candidates[candidate_idx])
    return pa.table(
        {
            "node": nodes,
            "other": components.representatives(nodes),
            "links": link_counts,
        }
    ).filter(link_counts > 0)
