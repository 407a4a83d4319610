"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, avg, col, lit, pmod, rint, xxhash64
from pyspark.sql.types import NumericType

from starmetrics.llm.arrays import count_distinct_pairs
from starmetrics.llm.factorisation import FactorisationMachine
from starmetrics.llm.frames import (
    Columns,
    with_text_annotations,
    column,
    filter_by_derived_columns,
)
from starmetrics.llm.learning import SPARSE_ROW_SCHEMA, SparseRows, sigmoid
from starmetrics.llm.samples import bounded_sample, get_labelled_texts
from starmetrics.llm.words import LOWER_CASE, NgramHashes, TokenizedBatch

_PROSE_MARKS = ".,;:'\"()-"
# Each character class contributes one statistic: its fraction of the text's bytes.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    _PROSE_MARKS,
    "".join(set(punctuation) - set(_PROSE_MARKS)),
    "\n",
)
# Repetition is measured within windows of this many words, so that it does not grow with text length.
_WINDOW_SIZE = 128

# Feature vector layout: hashed word slots, hashed metadata slots, then text statistics.
_WORD_SLOTS = 2**14
_METADATA_SLOTS = 2**10
_STATISTICS = len(_CHARACTER_CLASSES) + 5
_STATISTICS_OFFSET = _WORD_SLOTS + _METADATA_SLOTS


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, with the means (``centres``) and scales (``spreads``) used to standardise its statistics."""

    machine: FactorisationMachine
    centres: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text as a whole is high quality. Does not shuffle.

        A null or blank text scores 0, null metadata is treated as its own category, and ids are ignored.
        """
        return with_text_annotations(
            docs,
            self._scores,
            "score double",
            text,
            metadata=_metadata_slots(docs, self.metadata),
        )

    def keep_good(
        self, docs: DataFrame, threshold: float, *, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return filter_by_derived_columns(
            docs, partial(self.score, text=text), col("score") >= threshold
        )

    def _scores(self, texts: list[bytes], metadata: pa.Array) -> Columns:
        rows = _standardise_statistics(
            _extract_features(texts, metadata), self.centres, self.spreads
        )
        return {
            "score": sigmoid(self.machine.logits(rows))
            * [bool(text.strip()) for text in texts]
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    rank: int = 4,
    sample_size: int = 10_000,
    id_: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a quality model on up to ``sample_size`` documents labelled 1 (good) or 0 (bad) in ``labels``.

    ``metadata`` lists additional document columns to use as features; numeric values are bucketed on a log scale.
    Rows of ``labels`` with a null id or label are ignored, and multiple labels for the same id are averaged.
    With no training examples, every non-blank text scores 0.5.
    """
    valid_labels_df = labels.select(
        column(id_).alias("doc_id"), column(label).cast("double").alias("label")
    ).dropna()
    sampled_labels_df = bounded_sample(
        valid_labels_df.groupBy("doc_id").agg(avg("label").alias("label")),
        sample_size,
        "doc_id",
    )
    train_df = get_labelled_texts(
        docs,
        sampled_labels_df,
        id_,
        text,
        [_metadata_slots(docs, metadata).alias("metadata")],
    )
    train_df = with_text_annotations(
        train_df, _feature_columns, SPARSE_ROW_SCHEMA, "text", metadata=col("metadata")
    )
    sort_key = xxhash64("text", "metadata", "label").alias("order")
    sample = (
        train_df.select(sort_key, "label", "features", "values")
        .toArrow()
        .sort_by("order")
    )

    rows = SparseRows.from_columns(sample)
    statistics = (
        rows.values[rows.features >= _STATISTICS_OFFSET]
        if len(sample)
        else np.zeros(_STATISTICS)
    )
    statistics = statistics.reshape(-1, _STATISTICS)
    means = statistics.mean(axis=0)
    scales = np.maximum(statistics.std(axis=0), 0.02)
    rows = _standardise_statistics(rows, means, scales)
    model = FactorisationMachine.fit(
        rows, sample["label"].to_numpy(), _STATISTICS_OFFSET + _STATISTICS, rank
    )
    return QualityModel(model, means, scales, tuple(metadata))


def _metadata_slots(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def hash_to_slot(name: str) -> Column:
        value = column(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        return pmod(F.hash(lit(name), value), lit(_METADATA_SLOTS))

    return array(*map(hash_to_slot, column_names)).cast("array<int>")


def _feature_columns(texts: list[bytes], metadata: pa.Array) -> Columns:
    return _extract_features(texts, metadata).to_columns()


def _extract_features(texts: list[bytes], metadata: pa.Array) -> SparseRows:
    """Build sparse features: relative term frequency for word slots, 1 for metadata slots, and text statistics."""
    words = TokenizedBatch(texts, LOWER_CASE)
    num_texts = len(texts)
    hashes = words.hashes()
    word_rows, slots, frequencies = count_distinct_pairs(
        words.owners, hashes % _WORD_SLOTS
    )
    metadata_rows = np.repeat(np.arange(num_texts), metadata.value_lengths())
    stat_rows, stat_slots = np.divmod(np.arange(num_texts * _STATISTICS), _STATISTICS)
    return SparseRows.from_entries(
        num_texts,
        np.concatenate([word_rows, metadata_rows, stat_rows]),
        np.concatenate(
            [
                slots,
                _WORD_SLOTS + metadata.flatten().to_numpy(),
                _STATISTICS_OFFSET + stat_slots,
            ]
        ),
        np.concatenate(
            [
                frequencies / words.counts[word_rows],
                np.ones(len(metadata_rows)),
                _compute_text_statistics(texts, words, hashes),
            ]
        ),
    )


def _compute_text_statistics(
    texts: list[bytes], words: TokenizedBatch, hashes: np.ndarray
) -> np.ndarray:
    """Compute each text's log word count, log mean word length, three repetition ratios and character class ratios."""
    sizes = np.array([len(text) for text in texts])
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    positions = np.arange(len(words))
    window_offsets = positions - (positions - words.bounds[words.owners]) % _WINDOW_SIZE
    ngram_hashes = NgramHashes(hashes)

    def compute_repetition_ratio(n: int) -> np.ndarray:
        starts = words.window_starts(n)
        windows, _, counts = count_distinct_pairs(
            window_offsets[starts], ngram_hashes.at(starts, n) >> 33
        )
        return (
            np.bincount(words.owners[windows], counts - 1, len(texts)) * inv_word_counts
        )

    def compute_char_ratio(characters: bytes) -> np.ndarray:
        return (
            sizes - [len(text.translate(None, characters)) for text in texts]
        ) / np.maximum(sizes, 1)

    bigram_starts = words.window_starts(2)
    adjacent_repeat_ratio = (
        np.bincount(
            words.owners[bigram_starts],
            hashes[bigram_starts] == hashes[bigram_starts + 1],
            len(texts),
        )
        * inv_word_counts
    )
    log_lengths = [
        np.log1p(words.counts),
        np.log1p(np.diff(words.offsets[words.bounds]) * inv_word_counts),
    ]
    char_ratios = [
        compute_char_ratio(characters.encode()) for characters in _CHARACTER_CLASSES
    ]
    return np.column_stack(
        [
            *log_lengths,
            adjacent_repeat_ratio,
            compute_repetition_ratio(1),
            compute_repetition_ratio(3),
            *char_ratios,
        ]
    ).ravel()


def _standardise_statistics(
    rows: SparseRows, means: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Standardise the statistics and apply tanh so that a single outlier cannot dominate the score."""
    is_statistic = rows.features >= _STATISTICS_OFFSET
    values = rows.values.copy()
    values[is_statistic] = np.tanh(
        (values[is_statistic].reshape(-1, _STATISTICS) - means) / scales / 2
    ).ravel()
    return rows._replace(values=values)
