from collections import defaultdict

import pytest

from starmetrics.llm.lines import drop_common_lines
from tests.helpers import CLUSTER_LIKE_CONF, assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, ascii_lower

BOILERPLATE_LINE = "Subscribe to our newsletter for more news"


def brute_force(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)] |= {doc_id} - {None}
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or max_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def test_keeps_common_line_only_in_last_document_and_preserves_line_order(spark):
    rows = [
        (1, f"a\n{BOILERPLATE_LINE}\n\nb\n {BOILERPLATE_LINE.upper()}\r\n"),
        (2, BOILERPLATE_LINE),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    result = drop_common_lines(documents(spark, rows), min_documents=3)
    expected = [(1, 6, [1, 4], "a\n\nb\n"), (2, 1, [0], ""), (3, 2, [], rows[2][1])]
    assert_rows(
        result.select("doc_id", "n_lines", "dropped_lines", "kept_text"), expected
    )


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_edge_cases_and_threshold_boundaries_match_brute_force(
    spark, configure, settings
):
    configure(settings)
    generator = TextGenerator(3)
    line_pool = [
        BOILERPLATE_LINE,
        "é" * 39,
        "😀" * 40,
        "É" * 40,
        "é" * 40,
        f" {BOILERPLATE_LINE}",
        f"\v{BOILERPLATE_LINE}\f",
        "x" * 39 + " ",
        "",
    ]
    texts = [
        "\n".join([*generator.choices(line_pool, k=3), generator.text(12)])
        for _ in range(24)
    ]
    texts += (
        ["y" * 40] * 4
        + EDGE_CASE_TEXTS
        + ["\n".join([BOILERPLATE_LINE, "kept"] * 20_000), BOILERPLATE_LINE]
    )
    rows = [
        *enumerate(texts),
        (24, "y" * 40),
        (None, "y" * 40),
        (None, BOILERPLATE_LINE),
        (0, f"other\n{BOILERPLATE_LINE}"),
    ]
    result = drop_common_lines(documents(spark, rows))
    assert_rows(
        result.selectExpr("doc_id", "n_lines", "size(dropped_lines)", "kept_text"),
        brute_force(rows),
    )
