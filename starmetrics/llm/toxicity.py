"""A toxicity classifier trained only on confirmed toxic examples and unlabelled text.

Features are whole words and their first few bytes (stems), so that inflections of a toxic word also match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, sqrt, try_divide, when, xxhash64
from xxhash import xxh3_64_intdigest

from starmetrics.llm.arrays import (
    count_distinct_pairs,
    expand_ranges,
    find_in_sorted,
    splitmix64,
)
from starmetrics.llm.frames import (
    Columns,
    with_text_annotations,
    column,
    columns_to_numpy,
    iter_text_slices,
)
from starmetrics.llm.learning import SPARSE_ROW_SCHEMA, SparseRows, sigmoid
from starmetrics.llm.positive_unlabelled import fit_positive_unlabelled
from starmetrics.llm.samples import bounded_sample, get_labelled_texts
from starmetrics.llm.words import NORMALISED, TokenizedBatch
from starmetrics.scratch import materialize

_STEM_BYTES = range(4, 9)
# Beyond about this many words, feature values are scaled down by the square root of the text length.
_SHORT_TEXT_LENGTH = 100
# A feature must be this many standard errors more common among the confirmed examples than in unlabelled text.
_MIN_EVIDENCE = 3.0
# It must also raise the odds of toxicity by this factor, because even weak effects are significant in a large sample.
_MIN_ODDS_RATIO = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the sorted hashes of its ``features``, their ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text as a whole is toxic. Requires no shuffle.

        A null or empty text gets the lowest possible score. Ids and duplicate rows do not affect the score.
        """
        return with_text_annotations(docs, self._scores, "score double", text)

    def _scores(self, texts: list[bytes]) -> Columns:
        return {
            "score": sigmoid(
                self.bias
                + _build_feature_matrix(texts, self.features).times(self.weights)
            )
        }


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    positive_size: int = 5_000,
    unlabelled_size: int = 15_000,
    max_features: int = 20_000,
    id_: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a classifier with the ``confirmed`` toxic ids as positives and all documents as unlabelled examples.

    ``prior`` is the fraction of all documents that are toxic. At most ``positive_size`` and ``unlabelled_size``
    texts are sampled, and only their values for the top ``max_features`` features are collected. Rows with a
    null id are not sampled, and duplicates count once. With no confirmed examples, every score equals the prior.
    """

    def sample_ids(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        ids = df.select(
            column(id_).alias("doc_id"), lit(is_positive).alias("label")
        ).dropna()
        return bounded_sample(ids.distinct(), size, "doc_id")

    sampled_ids = sample_ids(confirmed, positive_size, True).union(
        sample_ids(docs, unlabelled_size, False)
    )
    examples = materialize(get_labelled_texts(docs, sampled_ids, id_, text))
    features = _select_top_features(examples, prior, max_features)
    examples = with_text_annotations(
        examples,
        lambda texts: _build_feature_matrix(texts, features).to_columns(),
        SPARSE_ROW_SCHEMA,
        "text",
    )
    sample = examples.select(
        xxhash64("text", "label").alias("order"), "label", "features", "values"
    )
    sample = sample.toArrow().sort_by("order")
    (is_positive,) = columns_to_numpy(sample, "label")
    bias, weights = fit_positive_unlabelled(
        SparseRows.from_columns(sample), is_positive, prior, len(features)
    )
    return ToxicityModel(features, weights, bias)


def _extract_word_features(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes, in word order, for each word and each stem it is long enough for."""
    lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    prefixes = np.array(vocabulary, "S8").view("<u8")
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = np.column_stack(
        [
            word_hashes,
            *(
                splitmix64(prefixes & 256**stem_length - 1)
                for stem_length in _STEM_BYTES
            ),
        ]
    )
    has_feature = lengths[:, None] >= [0, *_STEM_BYTES]
    return np.nonzero(has_feature)[0], hashes[has_feature].view(np.int64)


def _build_feature_matrix(texts: list[bytes], features: np.ndarray) -> SparseRows:
    """Build one sparse row per text. Each distinct word adds its log-scaled term frequency to all its features."""
    words = TokenizedBatch(texts, NORMALISED)
    vocabulary, codes = words.distinct
    word_indices, hashes = _extract_word_features(vocabulary)
    feature_indices = find_in_sorted(features, hashes)
    word_indices = word_indices[feature_indices >= 0]
    feature_indices = feature_indices[feature_indices >= 0]
    offsets = np.searchsorted(word_indices, np.arange(len(vocabulary) + 1))
    has_features = (np.diff(offsets) > 0)[codes]
    text_indices, codes, term_counts = count_distinct_pairs(
        words.owners[has_features], codes[has_features]
    )
    values = (1 + np.log(term_counts)) / np.sqrt(
        1 + words.counts[text_indices] / _SHORT_TEXT_LENGTH
    )
    pair_indices, entries = expand_ranges(offsets[codes], offsets[codes + 1])
    return SparseRows.from_entries(
        len(texts),
        text_indices[pair_indices],
        feature_indices[entries],
        values[pair_indices],
    )


def _count_feature_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts, rows in iter_text_slices(batches):
        words = TokenizedBatch(texts, NORMALISED)
        vocabulary, codes = words.distinct
        word_indices, hashes = _extract_word_features(vocabulary)
        features, feature_indices = np.unique(hashes, return_inverse=True)
        offsets = np.searchsorted(word_indices, np.arange(len(vocabulary) + 1))
        text_indices, codes, _ = count_distinct_pairs(words.owners, codes)
        pair_indices, entries = expand_ranges(offsets[codes], offsets[codes + 1])
        text_indices, feature_indices, _ = count_distinct_pairs(
            text_indices[pair_indices], feature_indices[entries]
        )
        (is_positive,) = columns_to_numpy(rows, "label")
        positive_counts, doc_counts = (
            np.bincount(indices, minlength=len(features))
            for indices in (feature_indices[is_positive[text_indices]], feature_indices)
        )
        yield pa.record_batch(
            {"feature": features, "positives": positive_counts, "holders": doc_counts}
        )


def _select_top_features(examples: DataFrame, prior: float, limit: int) -> np.ndarray:
    """Return the sorted hashes of the features most significantly associated with the positive examples."""
    positive_rate = examples.agg(avg(col("label").cast("int"))).first()[0] or 0.0
    counts = examples.mapInArrow(
        _count_feature_documents, "feature bigint, positives bigint, holders bigint"
    )
    positive_count = F.sum("positives")
    doc_count = F.sum("holders")
    z_score = try_divide(
        positive_count - doc_count * positive_rate - 0.5,
        sqrt(doc_count * positive_rate * (1 - positive_rate)),
    )
    min_lift = _MIN_ODDS_RATIO / (1 + (_MIN_ODDS_RATIO - 1) * prior)
    meets_min_lift = (
        positive_count * (1 - positive_rate)
        >= (doc_count - positive_count) * positive_rate * min_lift
    )
    scored = counts.groupBy("feature").agg(
        when(meets_min_lift, z_score).alias("evidence")
    )
    top_features = (
        scored.where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())
