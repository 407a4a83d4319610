"""Exact page counts for long substrings repeated across a host's pages, for hosts of any size.

Each host is partitioned into size-bounded shards, and a suffix array counts the substrings in each shard. A
repeated substring may occur on only one page per shard, so counts are aggregated across the host and each shard
receives the totals for its own repeats. No task loads all of a large host's substrings or repeats.

Most substrings are unique, and their fingerprints would take more space than the pages. Counts are therefore
first aggregated by cell, a narrow fingerprint range whose id needs far fewer bits. A cell's total is an upper
bound for every substring in it, so cells with too few pages can be pruned without losing any repeats (Park et
al., "An Effective Hash-Based Algorithm for Mining Association Rules", 1995). Pages are parsed and shuffled
once, and every step reuses that shuffle.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, expr, greatest, xxhash64

from starmetrics.llm.arrays import (
    count_distinct_pairs,
    expand_ranges,
    sizes_to_offsets,
    find_in_sorted,
    run_offsets,
)
from starmetrics.llm.frames import arrow_schema, record_batch
from starmetrics.llm.markup import Block, read_blocks
from starmetrics.llm.suffix_arrays import count_pages_per_substring
from starmetrics.llm.words import PRESERVE_CASE, NgramHashes, TokenizedBatch
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

_SHARD_KEYS = ["host", "shard"]
_COUNTS_SCHEMA = (
    "host string, shard bigint, cell_width bigint, bucket bigint, counts binary"
)
# Up to this many duplicates of a page share a shard. Above that, one is counted and the rest are salted across shards.
_COPIES_PER_SHARD = 16
# Cells per byte of a host's HTML, chosen so that few unique substrings collide. Only affects performance.
_CELLS_PER_BYTE = 4
# Minimum number of aggregation buckets per host, unless the host has fewer shards.
_MIN_BUCKETS = 16
_LAST_FINGERPRINT = 2**64 - 1

# Sorted keys (fingerprints or cells) and the page count for each.
Counts = tuple[np.ndarray, np.ndarray]


class TokenStreams:
    """Concatenated tag and word tokens for a batch of pages, with lookups over their ``length``-token substrings."""

    def __init__(self, packed_pages: list[bytes], length: int) -> None:
        decompress = zstandard.ZstdDecompressor().decompress
        self.pages = [
            [Block(*block) for block in json.loads(decompress(packed))]
            for packed in packed_pages
        ]
        self.first_blocks = sizes_to_offsets([len(blocks) for blocks in self.pages])
        streams = [
            f"<{block.tag}> {block.text} </{block.tag}>".encode()
            for blocks in self.pages
            for block in blocks
        ]
        self._length = length
        self._tokens = TokenizedBatch(streams, PRESERVE_CASE)
        self._page_bounds = self._tokens.bounds[self.first_blocks]
        self._phrases = NgramHashes(self._tokens.hashes())

    def repeats(self, min_pages: int) -> Counts:
        """Return the fingerprints and page counts of substrings that occur on at least ``min_pages`` pages."""
        starts, page_counts = count_pages_per_substring(
            self._tokens.distinct[1], self._page_bounds, self._length
        )
        return _sort_counts(
            self._fingerprints(starts[page_counts >= min_pages]),
            page_counts[page_counts >= min_pages],
        )

    def counts_in(self, cells: np.ndarray, cell_width: int) -> Counts:
        """Return the fingerprints that fall in the sorted ``cells``, with their page counts."""
        page_indices, starts, _ = self._occurrences(cells, cell_width)
        fingerprints, inverse = np.unique(
            self._fingerprints(starts), return_inverse=True
        )
        return fingerprints, np.bincount(count_distinct_pairs(inverse, page_indices)[0])

    def covered_shares(
        self, repeats: np.ndarray, *masks: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each mask over the sorted fingerprints ``repeats``, yield the fraction of each block's tokens covered."""
        _, starts, repeat_indices = self._occurrences(repeats)
        for mask in masks:
            covered = self._tokens.covered(
                starts[mask[repeat_indices]],
                starts[mask[repeat_indices]] + self._length,
            )
            yield self._tokens.count_per_text(covered) / self._tokens.counts

    def _occurrences(
        self, cells: np.ndarray, cell_width: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        page_indices, starts = expand_ranges(
            self._page_bounds[:-1], self._page_bounds[1:] - self._length + 1
        )
        cell_indices = find_in_sorted(cells, self._fingerprints(starts) // cell_width)
        return (
            page_indices[cell_indices >= 0],
            starts[cell_indices >= 0],
            cell_indices[cell_indices >= 0],
        )

    def _fingerprints(self, starts: np.ndarray) -> np.ndarray:
        return self._phrases.at(starts, self._length)


@dataclass(frozen=True)
class HostRepeats:
    """Finds repeats: ``length``-token substrings that occur on at least ``min_pages`` distinct pages of a host.

    ``shard_pages`` and ``shard_bytes`` bound the memory used per task and do not affect the result.
    """

    length: int
    min_pages: int
    shard_pages: int
    shard_bytes: int

    def apply(
        self, pages: DataFrame, compute: Callable[..., pa.Table], ddl: str
    ) -> DataFrame:
        """Call ``compute(shard, streams, repeats, page_counts, host_page_count)`` on every shard.

        ``pages`` must have ``page_id``, ``url``, ``host`` and ``html``. In a shard, each page has ``place``, its
        index in ``streams``, instead of the HTML. ``repeats`` holds the sorted fingerprints of the repeats on
        that shard's pages. Pages with an empty host have no repeats.
        """

        def process_shard(shard: pa.Table, host_counts: pa.Table) -> pa.Table:
            if not len(shard):
                return empty_result
            encoded = shard["blocks"].combine_chunks().dictionary_encode()
            streams = TokenStreams(encoded.dictionary.to_pylist(), self.length)
            repeats = self._repeats(shard, streams, host_counts)
            return compute(
                shard.append_column("place", encoded.indices),
                streams,
                *repeats,
                _host_page_count(shard),
            )

        def aggregate_buckets(
            partial_counts: DataFrame, aggregate: Callable[[pa.Table], pa.Table]
        ) -> GroupedData:
            return (
                partial_counts.groupBy("host", "bucket")
                .applyInArrow(lambda bucket: aggregate(bucket), _COUNTS_SCHEMA)
                .groupBy(*_SHARD_KEYS)
            )

        empty_result = arrow_schema(ddl).empty_table()
        schema = arrow_schema(_COUNTS_SCHEMA)
        shards = self._dealt(pages).repartition(*_SHARD_KEYS).groupBy(*_SHARD_KEYS)
        frequent_cells = aggregate_buckets(
            shards.applyInArrow(
                lambda shard: self._count_cells(schema, shard), _COUNTS_SCHEMA
            ),
            self._full_cells,
        )
        fingerprint_counts = shards.cogroup(frequent_cells).applyInArrow(
            lambda shard, cells: self._count(schema, shard, cells), _COUNTS_SCHEMA
        )
        return shards.cogroup(
            aggregate_buckets(fingerprint_counts, _sum_fingerprint_counts)
        ).applyInArrow(process_shard, ddl)

    def _dealt(self, pages: DataFrame) -> DataFrame:
        """Parse the pages and assign each a ``shard`` and a ``counted`` flag. Counted duplicates share a shard."""
        pages = pages.withColumns(
            {"digest": xxhash64("host", "html"), "salt": xxhash64("page_id", "url")}
        )
        page_aggs = [
            "count(*) AS copies",
            "sum(octet_length(html)) AS bytes",
            "min(salt) AS counted_salt",
        ]
        page_stats = materialize(
            pages.groupBy("host", "digest").agg(*map(expr, page_aggs))
        )
        n_shards = ceil(
            greatest(
                F.sum("copies") / self.shard_pages, F.sum("bytes") / self.shard_bytes
            )
        )
        host_aggs = count("*").alias("host_pages"), F.sum("bytes").alias("host_bytes")
        host_stats = page_stats.groupBy("host").agg(
            n_shards.alias("shards"), *host_aggs
        )
        skewed_digests = page_stats.where(col("copies") > _COPIES_PER_SHARD).select(
            "digest", "counted_salt"
        )

        parsed = pages.withColumn(
            "blocks", arrow_udf(_serialize_blocks, "binary")("html")
        ).drop("html")
        parsed = lookup(
            parsed,
            materialize(host_stats.where("shards > 1")),
            ["host"],
            "left",
            facts=pages,
        )
        parsed = lookup(
            parsed, materialize(skewed_digests), ["digest"], "left", facts=pages
        ).fillna({"shards": 1})
        parsed = parsed.withColumn("counted", expr("nvl(salt = counted_salt, true)"))
        return parsed.withColumn(
            "shard", expr("pmod(if(counted, digest, salt), shards)")
        ).drop("salt", "counted_salt")

    def _count_cells(self, schema: pa.Schema, shard: pa.Table) -> pa.Table:
        if _is_standalone_shard(shard):
            return schema.empty_table()
        cell_width = _cell_width(shard)
        fingerprints, page_counts = self._held(
            shard, lambda streams: streams.repeats(1)
        )
        return self._lists(
            schema,
            shard,
            fingerprints // cell_width,
            page_counts,
            _LAST_FINGERPRINT // cell_width,
        )

    def _count(
        self, schema: pa.Schema, shard: pa.Table, frequent_cells: pa.Table
    ) -> pa.Table:
        if not len(shard) or not len(frequent_cells):
            return schema.empty_table()
        cells, _ = _concat_counts(frequent_cells)
        counts = self._held(
            shard, lambda streams: streams.counts_in(cells, _cell_width(shard))
        )
        return self._lists(schema, shard, *counts, _LAST_FINGERPRINT)

    def _held(
        self, shard: pa.Table, count_fn: Callable[[TokenStreams], Counts]
    ) -> Counts:
        """Return a shard's partial counts. Uncounted duplicates add zero counts so they still receive host totals."""
        fingerprints, page_counts = count_fn(
            TokenStreams(_deduplicate_pages(shard), self.length)
        )
        if not (duplicates := _deduplicate_pages(shard, counted=False)):
            return fingerprints, page_counts
        uncounted = np.setdiff1d(
            count_fn(TokenStreams(duplicates, self.length))[0], fingerprints
        )
        return _sort_counts(
            np.append(fingerprints, uncounted), np.pad(page_counts, (0, len(uncounted)))
        )

    def _lists(
        self,
        schema: pa.Schema,
        shard: pa.Table,
        keys: np.ndarray,
        pages: np.ndarray,
        max_key: int,
    ) -> pa.Table:
        """Range-partition counts for keys 0 to ``max_key`` into buckets covering at most ``shard_bytes`` of HTML each."""
        n_buckets = max(
            _host_byte_count(shard) // self.shard_bytes + 1,
            min(shard["shards"][0].as_py(), _MIN_BUCKETS),
        )
        buckets = keys // (max_key // n_buckets + 1)
        offsets = run_offsets(buckets)
        metadata = {
            "host": shard["host"][0],
            "shard": shard["shard"][0],
            "cell_width": _cell_width(shard),
        }
        metadata = {
            name: pa.repeat(value, len(offsets) - 1) for name, value in metadata.items()
        }
        counts = [
            _serialize_counts(keys[start:stop], pages[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.Table.from_batches(
            [
                record_batch(
                    schema,
                    metadata | {"bucket": buckets[offsets[:-1]], "counts": counts},
                )
            ]
        )

    def _full_cells(self, bucket: pa.Table) -> pa.Table:
        """Filter each shard's cells to those with a host-wide page count of at least ``min_pages``."""
        min_pages = self.min_pages
        return _with_counts(
            bucket,
            (
                (cells[totals >= min_pages], totals[totals >= min_pages])
                for cells, totals in _sums(bucket)
            ),
        )

    def _repeats(
        self, shard: pa.Table, streams: TokenStreams, host_counts: pa.Table
    ) -> Counts:
        if _is_standalone_shard(shard):
            return TokenStreams(_deduplicate_pages(shard), self.length).repeats(
                self.min_pages
            )
        cells, page_counts = _concat_counts(host_counts)
        fingerprints, _ = streams.counts_in(cells, _cell_width(shard))
        return (
            fingerprints[page_counts >= self.min_pages],
            page_counts[page_counts >= self.min_pages],
        )


def _serialize_blocks(pages: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    parsed_pages = (
        read_blocks((html.as_py() or b"").decode(errors="replace"))
        for html in pages.cast(pa.large_binary())
    )
    return pa.array(
        [
            compress(json.dumps(page, ensure_ascii=False).encode())
            for page in parsed_pages
        ],
        pa.binary(),
    )


def _deduplicate_pages(shard: pa.Table, counted: bool = True) -> list[bytes]:
    pages = (
        shard.filter(pc.equal(shard["counted"], counted))
        if shard["host"][0].as_py()
        else shard[:0]
    )
    return list(
        dict(zip(pages["digest"].to_pylist(), pages["blocks"].to_pylist())).values()
    )


def _is_standalone_shard(shard: pa.Table) -> bool:
    return shard["shards"][0].as_py() == 1 or not shard["host"][0].as_py()


def _host_page_count(shard: pa.Table) -> int:
    return shard["host_pages"][0].as_py() or len(shard["digest"].unique())


def _host_byte_count(shard: pa.Table) -> int:
    return shard["host_bytes"][0].as_py() or 1


def _cell_width(shard: pa.Table) -> int:
    return _LAST_FINGERPRINT // (_CELLS_PER_BYTE * _host_byte_count(shard))


def _sort_counts(keys: np.ndarray, pages: np.ndarray) -> Counts:
    order = np.argsort(keys)
    return keys[order], pages[order]


def _serialize_counts(keys: np.ndarray, pages: np.ndarray) -> bytes:
    """Serialize delta-encoded keys with page counts. High bytes vary little, so byte planes are compressed separately."""
    values = np.stack(
        [np.diff(keys, prepend=np.uint64(0)), pages],
        axis=1,
        dtype="<u8",
        casting="unsafe",
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    chunks = []
    for plane in np.ascontiguousarray(values.view(np.uint8).T):
        chunks.append(compressor.compress(plane))
        if plane.any():
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def _deserialize_counts(packed: bytes) -> Counts:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(16, -1)
    deltas, page_counts = np.ascontiguousarray(planes.T).view("<u8").T
    return np.cumsum(deltas), page_counts.astype(np.int64)


def _sums(bucket: pa.Table) -> Iterator[Counts]:
    """Return each shard's keys with their page counts summed across all shards in the bucket."""
    keys, page_counts = zip(*map(_deserialize_counts, bucket["counts"].to_pylist()))
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(page_counts)).astype(np.int64)[inverse]
    return zip(
        keys,
        np.split(
            totals, sizes_to_offsets([len(shard_keys) for shard_keys in keys])[1:-1]
        ),
    )


def _sum_fingerprint_counts(bucket: pa.Table) -> pa.Table:
    """Sum counts per fingerprint, preserving order. Totals are keyed by cell, as shards can recover the fingerprints."""
    cell_width = bucket["cell_width"][0].as_py()
    return _with_counts(
        bucket,
        (
            (fingerprints // cell_width, totals)
            for fingerprints, totals in _sums(bucket)
        ),
    )


def _with_counts(bucket: pa.Table, counts: Iterable[Counts]) -> pa.Table:
    packed = pa.array(
        [_serialize_counts(*shard_counts) for shard_counts in counts],
        bucket["counts"].type,
    )
    return bucket.drop_columns("counts").append_column("counts", packed)


def _concat_counts(bucketed_counts: pa.Table) -> Counts:
    empty_counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, page_counts = zip(
        empty_counts,
        *map(
            _deserialize_counts, bucketed_counts.sort_by("bucket")["counts"].to_pylist()
        ),
    )
    return np.concatenate(keys), np.concatenate(page_counts)
