"""Bounded, deterministic sampling for model training, and fold assignment for holding out labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starmetrics.llm.frames import column


def in_fold(fold: int, num_folds: int, id_: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return (crc32(column(id_).cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, regardless of partitioning."""
    key_hash = shiftrightunsigned(xxhash64(*keys), 1)
    # Pre-filter to about twice the sample size so the final sort stays small for any input.
    candidates_df = df.where(key_hash / 2.0**63 <= (2 * size + 50) / max(df.count(), 1))
    return candidates_df.orderBy(key_hash).limit(size)


def get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_: str,
    text: str,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Join to a small table of ``doc_id`` and ``label``, returning ``text``, ``label`` and any extra columns.

    Keeps one text per id and deduplicates examples within each label, so duplicates are not overweighted.
    """
    example = struct(
        coalesce(column(text).cast("string"), lit("")).alias("text"), *extra_cols
    )
    labelled_df = docs.select(
        column(id_).alias("doc_id"), example.alias("example")
    ).join(broadcast(labels), "doc_id")
    per_id_df = labelled_df.groupBy("doc_id", "label").agg(
        F.max("example").alias("example")
    )
    return per_id_df.select("example.*", "label").distinct()
