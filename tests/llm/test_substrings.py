import numpy as np
import pytest

from starmetrics.llm import suffix_trees
from starmetrics.llm.substrings import remove_duplicate_substrings
from tests.helpers import CLUSTER_LIKE_CONF, assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, spaced_words

REPEATED_PASSAGE = "the very same eight words every single time"


def brute_force(rows, window):
    def to_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in to_ngrams(spaced_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = spaced_words(text)
        starts = [
            i
            for i, ngram in enumerate(to_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def check(spark, rows, window, **options):
    result = remove_duplicate_substrings(
        documents(spark, rows), window=window, **options
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_removed", "kept_text"),
        brute_force(rows, window),
    )


def test_removed_spans_are_maximal_and_computed_from_original_text(spark):
    rows = [
        (1, "a b c d"),
        (2, "x a b\nc  d e f y"),
        (3, "d e f A b c"),
        (4, "p q r p q r"),
    ]
    result = remove_duplicate_substrings(documents(spark, rows), window=3).select(
        "doc_id", "removed_spans", "kept_text"
    )
    assert_rows(
        result,
        [
            (1, [], "a b c d"),
            (2, [(1, 5)], "x e f y"),
            (3, [(0, 3)], "A b c"),
            (4, [], "p q r p q r"),
        ],
    )


def test_fifty_word_windows_match_brute_force_on_edge_cases(spark):
    generator = TextGenerator(1)
    passage = generator.words(120)
    long_text = generator.text(30_000)
    texts = [
        f"{generator.text(40)} {' '.join(passage[9 : 9 + size])} {generator.text(3)}"
        for size in (100, 49, 50, 51, 111)
    ]
    texts += [long_text, long_text[20_000:90_000], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    check(
        spark,
        [
            *rows,
            rows[3],
            (rows[2][0], long_text[:900]),
            (None, long_text[:2000]),
            (2**62, texts[0]),
        ],
        50,
    )


@pytest.mark.parametrize("window", [1, 7])
def test_skewed_prefixes_and_small_groups_match_brute_force(spark, configure, window):
    configure(CLUSTER_LIKE_CONF)
    generator = TextGenerator(2)
    rows = [
        (doc_id, " ".join(generator.choices("aaab", k=generator.randrange(40))))
        for doc_id in range(150)
    ]
    check(spark, rows, window, group_size=60)


@pytest.fixture
def group_sizes(monkeypatch):
    """Capture the per-group record counts of each block shuffle during the test."""
    sizes = []
    original_apply = suffix_trees.apply_to_groups

    def capture_sizes(blocks, record_dtype, *args):
        bytes_per_group = (
            blocks.selectExpr("group", "length(block) AS size")
            .groupBy("group")
            .sum("size")
        )
        sizes.append(
            [size // record_dtype.itemsize for _, size in bytes_per_group.collect()]
        )
        return original_apply(blocks, record_dtype, *args)

    monkeypatch.setattr(suffix_trees, "apply_to_groups", capture_sizes)
    return sizes


def test_exact_duplicates_add_no_suffixes(spark, group_sizes):
    check(
        spark, [(doc_id, REPEATED_PASSAGE) for doc_id in range(4000)], 8, group_size=250
    )
    assert group_sizes[0] == [1]


def test_suffixes_of_frequent_passage_are_balanced_across_groups(spark, group_sizes):
    columns = [
        "id AS doc_id",
        "0 AS version",
        "0 AS first_word",
        "1L AS suffixes",
        f"'{REPEATED_PASSAGE}' AS text",
    ]
    spans = suffix_trees.find_repeated_spans(
        spark.range(4000).selectExpr(*columns), 8, group_size=250
    )
    assert_rows(spans, [(doc_id, 0, [(0, 8)]) for doc_id in range(1, 4000)])
    assert sum(group_sizes[0]) == 4000 and max(group_sizes[0]) < 400


def test_full_depth_nodes_group_suffixes_with_identical_paths():
    paths = np.array(
        [[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [5, 2, 3], [1, 9, 3]], np.uint32
    )
    leaves, nodes = suffix_trees.find_full_depth_nodes(paths)
    assert sorted(leaves[nodes == node].tolist() for node in set(nodes)) == [
        [0, 3],
        [2, 4],
    ]
