import json
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmetrics.llm.bpe import BytePairCodec
from starmetrics.llm.pair_index import GAP, Merges, PairIndex
from tests.helpers import assert_rows, frame
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents

TEXT_FRAGMENTS = [
    *"aaA1 \n\t.'",
    "'s",
    "'LL",
    "the",
    "é",
    "ΟΣ",
    "İ",
    " ",
    "　",
    "\x1c",
    "\x85",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    return BytePairCodec.from_file(path), Tokenizer.from_file(str(path))


def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, vocabulary):
    codec, reference = vocabulary
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 2024, isn't it?!",
        "a" * 50_001,
        "漢字" * 50,
        TextGenerator(8).text(30_000),
    ]
    texts += ["<|startoftext|>Hi<|endoftext|> <|ENDOFTEXT|>"]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    token_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], ids, reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, token_ids)
    ]
    assert_rows(
        codec.encode(documents(spark, rows)).select(
            "doc_id", "token_ids", codec.decode("token_ids")
        ),
        expected,
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encoding_arbitrary_text_matches_reference_tokenizer(vocabulary, texts):
    codec, reference = vocabulary
    encoded = codec._encoder([text.encode() for text in texts])["token_ids"].to_pylist()
    assert encoded == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    codec, reference = vocabulary
    df = frame(
        spark, "ids array<int>", [(None,), ([],), ([-5, 300, None, 10**6, 127],)]
    )
    assert_rows(
        df.select(codec.decode("ids")), [("",), ("",), (reference.decode([300, 127]),)]
    )


def test_merges_apply_in_rank_order_then_left_to_right():
    a, b, aa, ab, aab = range(5)
    symbols = np.array([GAP, a, a, a, b, GAP, a, a, b, GAP, a, GAP, b, GAP])
    merged = PairIndex(
        symbols, Merges.in_order([(a, a, aa), (a, b, ab), (aa, b, aab)])
    ).merge_all()
    assert merged[merged != GAP].tolist() == [aa, ab, aab, a, b]


def test_rejects_unsupported_tokenizer_config(vocabulary):
    config = json.loads(vocabulary[1].to_str())
    for override in {"model": config["model"] | {"byte_fallback": True}}, {
        "pre_tokenizer": None
    }:
        with pytest.raises(ValueError):
            BytePairCodec(config | override)
    with pytest.raises(ValueError, match="later merge"):
        Merges.in_order([(2, 1, 3), (0, 0, 2)])
