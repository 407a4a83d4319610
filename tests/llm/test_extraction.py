"""Tests for main text extraction and boilerplate removal. All pages are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmetrics.llm.arrays import sizes_to_offsets
from starmetrics.llm.extraction import extract_main_text
from starmetrics.llm.host_repeats import HostRepeats
from starmetrics.llm.markup import read_blocks
from starmetrics.llm.suffix_arrays import count_pages_per_substring, suffix_array
from tests.helpers import CLUSTER_LIKE_CONF, assert_rows, executed_plan, frame
from tests.llm.corpora import TextGenerator

MARKED_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var p="</p>"</script></head>
<body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/">Home<li><a href="/a">About</ul></nav>
<!-- <p>remark</p> --><div id="cookieBanner">We use cookies</div><div class="layout with-sidebar"><main>
<article><header><h1>Fish &amp; chips</h1></header><p><b>One\n  two<br>three<p>caf&eacute;&#33; <i>it</i>alic
<span class="ad">Buy</span> &lt;p&gt;</p><div class="share-buttons">Share</div><ul><li>first<li>second</ul>
<p hidden>secret</p><form><label>Name</label><input></form></article>
<section id="comments"><article><p>Nice!</p></article></section></main><aside>Popular</aside></div><footer>&copy; us"""


def extract(spark, rows, **options):
    pages = frame(spark, "page_id bigint, url string, html string", rows).repartition(3)
    return extract_main_text(pages, **options).select("page_id", "text")


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_extracts_single_page_by_markup_and_keeps_edge_case_rows(spark):
    article = "Fish & chips\n\nOne two three\n\ncafé! italic <p>\n\nfirst\n\nsecond"
    lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, "http://a.test/", MARKED_PAGE),
        (2, None, MARKED_PAGE),
        (3, "http://a.test/x", None),
        (4, "", ""),
    ]
    rows += [
        (None, "no url", "plain"),
        (5, "//b.test", "<div>" * 5000 + to_html_paragraphs(lines)),
        (6, "//c.test", "<nav>x"),
    ]
    expected = [
        (1, article),
        (2, article),
        (3, ""),
        (4, ""),
        (None, "plain"),
        (5, "\n\n".join(lines)),
        (6, ""),
    ]
    assert_rows(extract(spark, [*rows, rows[0]]), [*expected, expected[0]])


@pytest.mark.parametrize(
    ("settings", "shard_pages"),
    [({}, 256), (CLUSTER_LIKE_CONF, 20)],
    ids=["whole", "cut hosts"],
)
def test_removes_host_boilerplate_without_markup_hints(
    spark, configure, settings, shard_pages
):
    configure(settings)
    text_gen = TextGenerator(10)
    rows = []
    expected = []
    greeting, notice, quote, *ads = (text_gen.text(15) for _ in range(5))
    for i in range(60):
        content = [text_gen.text(20), *[quote] * (i % 3 == 0), text_gen.text(30)]
        page = f"<div>{greeting}</div><div>{ads[i % 2]}</div><div>{to_html_paragraphs([*content, notice])}</div>"
        rows.append((i, f"https://User@Plain.test:{i}/", page))
        rows.append(
            (
                100 + i,
                f"http://marked.test/{i}",
                f"<article>{to_html_paragraphs([*content, notice])}</article>",
            )
        )
        expected += [(i, "\n\n".join(content)), (100 + i, "\n\n".join(content))]
    rows.append((999, "http://other.test/", f"<div>{greeting}</div>"))
    assert_rows(
        extract(spark, rows, shard_pages=shard_pages), [*expected, (999, greeting)]
    )


@pytest.mark.parametrize("shard_pages", [256, 12, 1])
def test_counts_repeated_text_per_host_regardless_of_sharding(spark, shard_pages):
    text_gen = TextGenerator(18)
    common = text_gen.text(10)
    rare = text_gen.text(10)
    sidebars = [*[common] * 4, *[rare] * 3, *(text_gen.text(10) for _ in range(33))]
    texts = [(sidebar, text_gen.text(40)) for sidebar in sidebars]
    pages = [f"<div>{sidebar}</div><div>{content}</div>" for sidebar, content in texts]
    # If duplicate pages were counted, the rare text would exceed the four-page threshold.
    page_indices = [*range(40), *[4] * 30, 5, 5]
    rows = [
        (page_id, f"http://a.test/{page_id}", pages[i])
        for page_id, i in enumerate(page_indices)
    ]
    expected = [
        (page_id, "\n\n".join(texts[i][i < 4 :]))
        for page_id, i in enumerate(page_indices)
    ]
    assert_rows(extract(spark, rows, min_pages=4, shard_pages=shard_pages), expected)


@pytest.mark.parametrize(
    "limits",
    [{"shard_pages": 1000}, {}, {"shard_bytes": 2**12}],
    ids=["whole", "cut", "tiny"],
)
def test_removes_infrequent_boilerplate_regardless_of_host_size(spark, limits):
    text_gen = TextGenerator(19)
    rows = []
    expected = []
    sidebar = text_gen.text(10)
    ads = [text_gen.text(10) for _ in range(8)]
    for host_size in (100, 500, 501):
        boilerplate = [*[sidebar] * 10, *ads, *ads]
        for i in range(host_size):
            side_text = boilerplate[i] if i < len(boilerplate) else text_gen.text(10)
            content = text_gen.text(40)
            expected.append(
                (
                    len(rows),
                    content if i < len(boilerplate) else f"{side_text}\n\n{content}",
                )
            )
            rows.append(
                (
                    len(rows),
                    f"http://{host_size}.test/{i}",
                    f"<div>{side_text}</div><div>{content}</div>",
                )
            )
    assert_rows(extract(spark, rows, **limits), expected)


@pytest.mark.parametrize(("shard_pages", "shard_bytes"), [(20, 2**20), (3, 500)])
def test_shard_receives_exact_counts_for_only_its_repeated_substrings(
    spark, shard_pages, shard_bytes
):
    def summarize_shard(shard, streams, repeats, pages, host_pages):
        return pa.table(
            {
                "ids": [shard["page_id"].to_pylist()],
                "pages": pa.array([pages], pa.list_(pa.int64())),
            }
        )

    text_gen = TextGenerator(20)
    texts = [" ".join(text_gen.choices("abcdefgh", k=30)) for _ in range(80)]
    rows = [
        (page_id, "", "a", f"<p>{text}</p>")
        for page_id, text in enumerate([*texts, *[texts[0]] * 40])
    ]
    page_tokens = [["<p>", *html[3:-4].split(), "</p>"] for *_, html in rows]
    page_ngrams = [
        set(zip(tokens, tokens[1:], tokens[2:], tokens[3:])) for tokens in page_tokens
    ] + [set()] * 30
    counts = Counter(ngram for ngrams in page_ngrams[:80] for ngram in ngrams)
    rows += [(page_id, "", "empty", None) for page_id in range(120, 150)]
    pages = frame(spark, "page_id bigint, url string, host string, html string", rows)
    shards = HostRepeats(4, 2, shard_pages, shard_bytes).apply(
        pages, summarize_shard, "ids array<long>, pages array<long>"
    )
    shards = shards.collect()
    assert sorted(page_id for shard in shards for page_id in shard.ids) == list(
        range(150)
    )
    for shard in shards:
        shard_ngrams = set().union(*(page_ngrams[page_id] for page_id in shard.ids))
        assert sorted(shard.pages) == sorted(
            counts[ngram] for ngram in shard_ngrams if counts[ngram] > 1
        )


def test_large_host_with_duplicates_is_parsed_once_and_split_into_small_shards(spark):
    html_expr = "concat('a b c d e f ', id % 2 * id) AS html"
    pages = spark.range(600).selectExpr(
        "id AS page_id", "'' AS url", "'a' AS host", html_expr
    )
    shard_sizes = HostRepeats(6, 2, 50, 2**20).apply(
        pages, lambda shard, *_: pa.table({"n": [len(shard)]}), "n bigint"
    )
    assert executed_plan(shard_sizes).count("ArrowEvalPython") == 1
    assert (
        sum(n for (n,) in shard_sizes.collect()) == 600
        and max(shard_sizes.collect()).n < 100
    )


def test_preserves_text_of_duplicate_and_near_duplicate_articles(spark):
    content = [TextGenerator(11).text(40), TextGenerator(12).text(40)]
    rows = [
        (
            n,
            "http://a.test/",
            f"<div>{to_html_paragraphs(content)}</div><footer>visit {n // 2}</footer>",
        )
        for n in range(12)
    ]
    rows += [
        (
            n,
            "http://b.test/",
            f"<nav>{n}</nav><article>{to_html_paragraphs(content)}</article>",
        )
        for n in range(12, 24)
    ]
    assert_rows(
        extract(spark, rows), [(page_id, "\n\n".join(content)) for page_id in range(24)]
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<a>",
                "<svg>",
                "</div>",
                "<![x",
                "<!--",
                "&#x110000;",
                "<",
                "w",
                " ",
            ]
        )
    )
)
def test_malformed_html_yields_only_non_empty_trimmed_blocks(fragments):
    assert all(
        block.text and block.text == " ".join(block.text.split())
        for block in read_blocks("".join(fragments))
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 9))
def test_suffix_array_is_sorted_up_to_depth(tokens, depth):
    suffixes, matches_previous = suffix_array(np.array(tokens), depth)
    prefixes = [tokens[start : start + depth] for start in suffixes]
    assert prefixes == sorted(
        tokens[start : start + depth] for start in range(len(tokens))
    )
    assert matches_previous.tolist() == [
        False,
        *(a == b for a, b in zip(prefixes, prefixes[1:])),
    ]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5), st.integers(1, 4)
)
def test_counts_substrings_once_per_page_without_crossing_page_boundaries(
    pages, length
):
    tokens = np.array([token for page in pages for token in page], np.int64)
    starts, counts = count_pages_per_substring(
        tokens, sizes_to_offsets([len(page) for page in pages]), length
    )
    page_ngrams = [
        {tuple(page[start : start + length]) for start in range(len(page) - length + 1)}
        for page in pages
    ]
    actual = [
        (tuple(tokens[start : start + length]), count)
        for start, count in zip(starts, counts)
    ]
    assert actual == sorted(
        Counter(ngram for ngrams in page_ngrams for ngram in ngrams).items()
    )
