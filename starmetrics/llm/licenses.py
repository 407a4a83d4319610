"""License detection by exact name matching and by containment matching against known notice templates."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    concat,
    lit,
)

from starmetrics.llm.arrays import to_list_array, sizes_to_offsets, find_in_sorted
from starmetrics.llm.containment import TemplateIndex
from starmetrics.llm.frames import (
    Columns,
    with_text_annotations,
    column,
    iter_text_slices,
)
from starmetrics.llm.notices import LICENSE_NAMES, LICENSE_TEMPLATES
from starmetrics.llm.words import NORMALISED, TokenizedBatch

LabelledPhrases = Sequence[tuple[str, str]]

# Templates of up to this many words are treated as titles, where changing one word can name a different license.
_TITLE_WORDS = 5

_RESULT_SCHEMA = """
    n_words bigint,
    mentions array<struct<label: string, start: bigint>>,
    matches array<struct<label: string, start: bigint, stop: bigint, containment: double>>
"""


def scan_licenses(
    docs: DataFrame,
    *,
    names: LabelledPhrases = LICENSE_NAMES,
    templates: LabelledPhrases = LICENSE_TEMPLATES,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, name ``mentions``, template ``matches``, their combined ``labels``, and a ``score``.

    Matching ignores ASCII case and punctuation, and word positions are zero-based. A mention is an exact
    phrase match of a name. A match is a block containing at least ``threshold`` of a template's distinct
    tokens, in any order; ``score`` is the highest containment among the matches, or 0. Tokens are unigrams,
    which tolerates light rewording of a notice. Templates of up to five words use bigrams instead, so scattered
    words cannot match a license title. Blocks are ``block_width`` tokens wide with 50% overlap, so a notice
    always fits entirely within one block regardless of line wrapping.

    The first pass ranks template tokens by corpus frequency, and the second runs the containment join. Names and
    templates are sent to every task, so the documents are not shuffled. A null or empty text has no words,
    mentions or matches. A row's result does not depend on its id or on any other row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = _Vocabulary(names, templates)
    ranks = _rank_tokens_by_frequency(
        docs.select(column(text).cast("string").alias("text")), vocabulary
    )
    annotated_df = with_text_annotations(
        docs, _LicenseScanner(vocabulary, ranks, threshold), _RESULT_SCHEMA, text
    )
    return annotated_df.withColumns(
        {
            "labels": distinct_sorted(concat("mentions.label", "matches.label")),
            "score": coalesce(array_max("matches.containment"), lit(0.0)),
        }
    )


def distinct_sorted(labels: Column | str) -> Column:
    return array_sort(array_distinct(labels))


def block_width(template_length: int) -> int:
    """Return the smallest power of two that is at least twice the template length, with a minimum of 16."""
    return max(16, 2 ** (2 * template_length - 1).bit_length())


class _Vocabulary:
    """Integer ids for name and template words and for template tokens. Other tokens cannot affect containment."""

    def __init__(self, names: LabelledPhrases, templates: LabelledPhrases) -> None:
        words = TokenizedBatch(
            [phrase.encode() for _, phrase in [*names, *templates]], NORMALISED
        )
        if (
            not names
            or not templates
            or words.counts.min() < 1
            or words.counts[len(names) :].min() < 2
        ):
            raise ValueError(
                "a scan needs names of at least one word, and templates of at least two"
            )
        self._words = words.as_arrow().unique()
        encoded_phrases = np.split(self.word_numbers(words), words.bounds[1:-1])
        ngram_sizes = [
            2 if len(word_ids) <= _TITLE_WORDS else 1
            for word_ids in encoded_phrases[len(names) :]
        ]
        codes = [
            _encode_ngrams(word_ids, n)
            for word_ids, n in zip(encoded_phrases[len(names) :], ngram_sizes)
        ]
        self.tokens = np.unique(np.concatenate(codes))
        self.spans = set(ngram_sizes)
        self.names = [
            (label, word_ids) for (label, _), word_ids in zip(names, encoded_phrases)
        ]
        self.templates = [
            (label, n, self.tokens.searchsorted(ngrams))
            for (label, _), n, ngrams in zip(templates, ngram_sizes, codes)
        ]

    def word_numbers(self, words: TokenizedBatch) -> np.ndarray:
        """Return the id of each word, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(words.as_arrow(), self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def tokens_in(
        self, words: TokenizedBatch, word_ids: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (start positions, token ids) for all known n-grams that do not cross a text boundary."""
        in_vocab = word_ids >= 0
        starts = np.flatnonzero(
            in_vocab
            if n == 1
            else in_vocab[:-1] & in_vocab[1:] & (np.diff(words.owners) == 0)
        )
        token_ids = find_in_sorted(self.tokens, _encode_ngrams(word_ids, n)[starts])
        return starts[token_ids >= 0], token_ids[token_ids >= 0]


def _encode_ngrams(word_ids: np.ndarray, n: int) -> np.ndarray:
    """Encode each unigram or bigram as an integer. Bigram codes never collide with unigram codes."""
    return word_ids if n == 1 else (word_ids[:-1] + 1) << 32 | word_ids[1:]


def _count_tokens(
    vocabulary: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary.tokens), np.int64)
    for texts, _ in iter_text_slices(batches):
        words = TokenizedBatch(texts, NORMALISED)
        word_ids = vocabulary.word_numbers(words)
        for n in vocabulary.spans:
            counts += np.bincount(
                vocabulary.tokens_in(words, word_ids, n)[1], minlength=len(counts)
            )
    yield pa.record_batch({"token": np.arange(len(counts)), "uses": counts})


def _rank_tokens_by_frequency(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Return each token's rank by corpus frequency, rarest first."""
    counts_df = texts.mapInArrow(
        partial(_count_tokens, vocabulary), "token bigint, uses bigint"
    )
    totals = dict(counts_df.groupBy("token").sum("uses").collect())
    return np.argsort(
        [totals.get(token, 0) for token in range(len(vocabulary.tokens))], kind="stable"
    ).argsort()


class _LicenseScanner:
    def __init__(
        self, vocabulary: _Vocabulary, ranks: np.ndarray, threshold: float
    ) -> None:
        self._vocabulary, self._ranks = vocabulary, ranks
        template_groups = defaultdict(list)
        for label, n, token_ids in vocabulary.templates:
            template_groups[n, block_width(len(token_ids))].append(
                (label, ranks[token_ids])
            )
        self._indexes = defaultdict(list)
        for (n, width), group in template_groups.items():
            labels, templates = zip(*group)
            self._indexes[n].append(
                (width, pa.array(labels), TemplateIndex(templates, threshold))
            )

    def __call__(self, texts: list[bytes]) -> Columns:
        words = TokenizedBatch(texts, NORMALISED)
        word_ids = self._vocabulary.word_numbers(words)
        mentions = [
            _find_name_mentions(words, word_ids, *name)
            for name in self._vocabulary.names
        ]
        matches = []
        for n, indexes in self._indexes.items():
            starts, token_ids = self._vocabulary.tokens_in(words, word_ids, n)
            matches += [
                _find_template_matches(words, starts, self._ranks[token_ids], n, *index)
                for index in indexes
            ]
        return {
            "n_words": words.counts,
            "mentions": _group_by_text(mentions, len(texts)),
            "matches": _group_by_text(matches, len(texts)),
        }


def _find_name_mentions(
    words: TokenizedBatch, word_ids: np.ndarray, label: str, name_ids: np.ndarray
) -> pa.Table:
    starts = np.flatnonzero(word_ids == name_ids[0])
    starts = starts[starts + len(name_ids) <= words.bounds[words.owners[starts] + 1]]
    starts = starts[
        (word_ids[starts[:, None] + np.arange(len(name_ids))] == name_ids).all(axis=1)
    ]
    doc_idx = words.owners[starts]
    return pa.table(
        {
            "owner": doc_idx,
            "label": pa.repeat(label, len(starts)),
            "start": starts - words.bounds[doc_idx],
        }
    )


def _find_template_matches(
    words: TokenizedBatch,
    token_starts: np.ndarray,
    tokens: np.ndarray,
    n: int,
    width: int,
    labels: pa.Array,
    index: TemplateIndex,
) -> pa.Table:
    """Match templates per block. Block b has the tokens starting in strides b and b + 1; shorter texts get one block."""
    stride = width // 2
    doc_idx = words.owners[token_starts]
    block_offsets = sizes_to_offsets(np.maximum((words.counts - n) // stride, 1))
    stride_idx = (
        block_offsets[doc_idx] + (token_starts - words.bounds[doc_idx]) // stride
    )
    blocks = np.concatenate(
        [
            np.minimum(stride_idx, block_offsets[doc_idx + 1] - 1),
            np.maximum(stride_idx - 1, block_offsets[doc_idx]),
        ]
    )
    blocks, templates, containment = index.join(blocks, np.tile(tokens, 2))

    doc_idx = np.searchsorted(block_offsets, blocks, "right") - 1
    starts = (blocks - block_offsets[doc_idx]) * stride
    spans = {
        "start": starts,
        "stop": np.minimum(starts + width + n - 1, words.counts[doc_idx]),
    }
    return pa.table(
        {
            "owner": doc_idx,
            "label": labels.take(templates),
            **spans,
            "containment": containment,
        }
    )


def _group_by_text(match_tables: list[pa.Table], num_texts: int) -> pa.ListArray:
    table = pa.concat_tables(match_tables).sort_by(
        [(name, "ascending") for name in ("owner", "start", "label")]
    )
    fields = table.drop_columns("owner")
    values = pa.StructArray.from_arrays(
        [field.combine_chunks() for field in fields.columns], fields.column_names
    )
    return to_list_array(table["owner"].to_numpy(), values, num_texts)
