import numpy as np
import pyarrow as pa
import pytest

from starmetrics.llm import decontamination
from starmetrics.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from starmetrics.llm.words import NORMALISED, NgramHashes, TokenizedBatch
from tests.helpers import assert_rows, frame
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, plain_words


def benchmark(spark, items):
    return frame(spark, "item_id bigint, text string", items)


def brute_force(rows, items):
    for doc_id, text in rows:
        words = plain_words(text)
        hits = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = plain_words(item_text)
            n = min(len(item_words), 13)
            ngrams = {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + n]) in ngrams:
                    hits |= set(range(start, start + n))
                    matched_ids |= {item_id} - {None}
        yield doc_id, len(words), len(hits), sorted(map(str, matched_ids)), bool(
            hits
        ) and 20 * len(hits) >= len(words)


@pytest.mark.parametrize(
    "broadcast_bytes", [2**24, 200], ids=["one share", "several shares"]
)
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    text_gen = TextGenerator(4)
    question = text_gen.words(30)
    items = [
        (2, " ".join(question)),
        (10, ", ".join(question[5:25])),
        (10, "Two words"),
        (None, "no id here"),
    ]
    items += [(3, None), (4, " ?! "), (5, "la " * 20), (5, "la " * 20)]
    texts = [
        f"{' '.join(question[6 : 6 + size])} {'pad ' * pad}"
        for size, pad in [(12, 0), (13, 247), (13, 248)]
    ]
    texts += [
        "-".join(question),
        "TWO\nwords!",
        "two",
        "words two",
        "No id here.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[3])]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "items", "contaminated"),
        brute_force(rows, items),
    )


def test_removes_spans_from_original_text_or_drops_document(spark):
    rows = [
        (1, "Été: The CAT, sat.\nThen the cat sat"),
        (2, "the cat " + "and " * 70 + "the cat sat"),
        (3, None),
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, [(1, "the cat sat")])
    expected = [(1, "Été: .\nThen "), (2, "the cat " + "and " * 70), (3, "")]
    assert_rows(
        remove_contaminated_spans(docs, items).select("doc_id", "kept_text"), expected
    )
    assert_rows(drop_contaminated(docs, items), rows[1:])


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(
        NgramHashes, "at", lambda self, starts, length: np.zeros(len(starts), np.uint64)
    )
    index = decontamination._build_ngram_index(
        pa.table({"item_id": ["1", "2"], "text": [b"a b", b"c d"]}), 13
    )
    starts, _ = decontamination._occurrences(
        index, TokenizedBatch([b"a c d b a b"], NORMALISED)
    )
    assert starts.tolist() == [1, 4]
