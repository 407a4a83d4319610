from itertools import pairwise, product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starmetrics.llm.containment import TemplateIndex
from starmetrics.llm.licenses import block_width, scan_licenses
from starmetrics.llm.notices import LICENSE_NAMES, LICENSE_TEMPLATES
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, plain_words

TOKEN_SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=6)


def to_sparse_entries(token_sets):
    return np.array(
        [
            (set_id, token)
            for set_id, tokens in enumerate(token_sets)
            for token in sorted(tokens)
        ]
    ).T


def brute_force(text):
    words = plain_words(text)
    mentions = []
    matches = []
    for label, name in LICENSE_NAMES:
        pattern = plain_words(name)
        mentions += [
            (label, start)
            for start in range(len(words))
            if words[start : start + len(pattern)] == pattern
        ]
    for label, template in LICENSE_TEMPLATES:
        template = plain_words(template)
        to_ngrams, extra_words = (pairwise, 1) if len(template) <= 5 else (list, 0)
        pattern, width = set(to_ngrams(template)), block_width(
            len(template) - extra_words
        )
        for start in range(
            0, max(len(words) - extra_words - width // 2, 1), width // 2
        ):
            block = words[start : start + width + extra_words]
            if (
                containment := len(pattern & set(to_ngrams(block))) / len(pattern)
            ) >= 0.8:
                matches.append((label, start, start + len(block), containment))
    return len(words), sorted(mentions), sorted(matches)


@given(TOKEN_SETS, TOKEN_SETS, st.sampled_from([0.1, 0.5, 0.6, 0.8, 1.0]))
def test_containment_join_matches_brute_force(templates, token_sets, threshold):
    scores = [
        (s, t, len(tokens & template) / len(template))
        for s, tokens in enumerate(token_sets)
        for t, template in enumerate(templates)
    ]
    matches = zip(
        *TemplateIndex(templates, threshold).join(*to_sparse_entries(token_sets))
    )
    assert sorted(matches) == [row for row in scores if row[2] >= threshold]


def test_prefix_length_and_positional_filters_prune_candidates():
    fails_prefix = {7, 8, 9, 10, 11}
    fails_length = {5, 6, 7}
    fails_position = {1, 2, 3, 6, 7}
    candidate = {6, 7, 8, 10}
    entries = to_sparse_entries([fails_prefix, fails_length, fails_position, candidate])
    assert TemplateIndex([{5, 6, 7, 8, 9}], 0.8).candidates(*entries)[0].tolist() == [3]


def test_mentions_and_matches_equal_brute_force(spark):
    generator = TextGenerator(9)
    texts = ["the MIT", "license cc", "by CC-BY cc by", *EDGE_CASE_TEXTS]
    for (_, template), drop_rate in product(LICENSE_TEMPLATES * 3, [0.07, 0.15]):
        # Deliberately drop random words from the license notices to test partial matches.
        corrupted = "\n".join(
            word for word in template.split() if generator.random() > drop_rate
        )
        texts.append(
            f"{generator.text(generator.randrange(300))} {corrupted} {generator.text(generator.randrange(30))}"
        )
    rows = scan_licenses(
        documents(spark, [*enumerate(texts), (None, texts[2]), (2, texts[2])])
    ).collect()
    assert len(rows) == len(texts) + 2 and sum(0 < row.score < 1 for row in rows) > 5
    for row in rows:
        assert (row.n_words, sorted(row.mentions), sorted(row.matches)) == brute_force(
            row.text
        )


def test_labels_include_name_and_template_matches(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (
            2,
            "Redistribution and use in source and binary\nforms are permitted provided the following conditions are met",
        ),
        (
            3,
            "Redistribution and use in source or binary forms, with modification, is permitted provided that the\n"
            "following conditions are met.",
        ),
        (4, "All " + "filler " * 30 + "rights " + "filler " * 30 + "reserved"),
        (
            5,
            "Redistribution and use in source or binary forms, with or without modification, is permitted\n"
            "provided that the following conditions are met.",
        ),
    ]
    result = scan_licenses(documents(spark, rows)).select("doc_id", "labels", "score")
    expected = [
        (1, ["cc-by", "cc-by-nc"], 1.0),
        (2, [], 0.0),
        (3, ["bsd"], 18 / 19),
        (4, [], 0.0),
        (5, ["bsd"], 1.0),
    ]
    assert_rows(result, expected)


def test_edited_word_in_long_notice_reduces_overlap_by_one_token(spark):
    # These reworded license notices are synthetic test data.
    rows = [
        (1, "This is free, unencumbered software released to the public domain."),
        (2, "CC0 1.0 Public Domain Dedication"),
        (
            3,
            "Permission to use, copy, change and distribute this program for any purpose with or without charge is "
            "hereby granted",
        ),
    ]
    result = scan_licenses(documents(spark, rows)).select("doc_id", "labels", "score")
    assert_rows(
        result, [(1, ["unlicense"], 9 / 11), (2, ["cc0"], 6 / 7), (3, ["isc"], 16 / 19)]
    )


def test_unrelated_words_near_notice_do_not_add_labels(spark):
    rows = [
        (1, "Made in Fargo, ND. Licensed under CC BY-NC 4.0."),
        (2, "Mit Dank. Under the Apache License 2.0."),
    ]
    rows.append((3, "GNU General Public License, version 3"))
    result = scan_licenses(documents(spark, rows)).select("doc_id", "labels")
    assert_rows(
        result,
        [
            (1, ["cc-by", "cc-by-nc"]),
            (2, ["apache", "apache-2.0"]),
            (3, ["gpl", "gpl-3.0"]),
        ],
    )
