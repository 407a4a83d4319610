import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmetrics.llm.frames import iter_text_slices
from starmetrics.llm.words import (
    PRESERVE_CASE,
    LOWER_CASE,
    NORMALISED,
    NgramHashes,
    TokenizedBatch,
)
from tests.llm.corpora import ascii_lower, plain_words, spaced_words

TEXTS = st.lists(st.text("aB9 \n\x0b_.É \0", max_size=12), max_size=4)
TOKENIZER_CASES = [
    (PRESERVE_CASE, spaced_words),
    (LOWER_CASE, lambda text: spaced_words(ascii_lower(text))),
    (NORMALISED, plain_words),
]


@pytest.mark.parametrize(
    ("rule", "split"), TOKENIZER_CASES, ids=["as written", "lower case", "normalised"]
)
@given(texts=TEXTS)
def test_tokenizer_matches_reference_regex(rule, split, texts):
    words = TokenizedBatch([text.encode() for text in texts], rule)
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.joined_per_text(np.ones(len(words), bool)) == [
        " ".join(split(text)).encode() for text in texts
    ]


@given(TEXTS, st.randoms())
def test_word_mask_round_trips_through_spans(texts, rng):
    words = TokenizedBatch([text.encode() for text in texts], PRESERVE_CASE)
    mask = np.array([rng.random() < 0.6 for _ in range(len(words))], bool)
    assert (words.covered(*words.from_spans(words.to_spans(mask))) == mask).all()


def test_ngram_hash_is_order_sensitive_and_position_independent():
    words = TokenizedBatch([b"a b c x", b"y y a b c b a c"], PRESERVE_CASE)
    original, repeated, reordered = NgramHashes(words.hashes()).at(
        np.array([0, 6, 9]), 3
    )
    assert original == repeated != reordered


def test_text_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["abcd", None, "efgh", "i" * 50, "", "j"]})
    slices = [
        texts for texts, _ in iter_text_slices([batch, batch.slice(0, 0)], size=8)
    ]
    assert slices == [[b"abcd", b"", b"efgh"], [b"i" * 50], [b"", b"j"]]
