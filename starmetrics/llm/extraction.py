"""Main-text extraction: treat text repeated across a host's pages as boilerplate and unique text as content.

Using repetition alone would keep an advert that appears only once and drop a paragraph quoted by two articles.
Markup that identifies boilerplate or the article body is therefore used as a second signal.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract

from starmetrics.llm.frames import column
from starmetrics.llm.host_repeats import HostRepeats, TokenStreams
from starmetrics.llm.markup import UNMARKED, Block

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# A block counts as repeated if repeated substrings cover at least this fraction of its tokens.
_COVERAGE_THRESHOLD = 0.8
# Minimum fraction and number of pages that must contain a substring for it to count as site template.
_TEMPLATE_SHARE, _TEMPLATE_PAGES = 0.8, 5


def extract_main_text(
    pages: DataFrame,
    *,
    min_repeat: int = 6,
    min_pages: int = 2,
    shard_pages: int = 256,
    shard_bytes: int = 2**24,
    id_: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_repeated`` (repeated blocks dropped) for each row.

    A host's pages are tokenised into tags and words. A suffix array then finds substrings of at least
    ``min_repeat`` tokens that occur on at least ``min_pages`` pages, for hosts of any size. Blocks covered by
    these substrings are dropped, as are menus, headers, footers, sidebars, notices, adverts, forms and comments
    identified by the markup. Within the article, only blocks repeated on nearly all of the host's pages are
    dropped. The remaining blocks are joined with blank lines.

    ``shard_pages`` and ``shard_bytes`` are approximate limits on the pages and HTML bytes per task. Repeats are
    counted across the whole host, so neither limit affects the result.

    Null or empty pages yield empty text. Pages without a host are filtered by markup only. Duplicate pages are
    counted once and each receives the same text. Ids may be null or duplicated.
    """
    if min_repeat < 1 or min_pages < 2:
        raise ValueError(
            "a repeat has at least one token, and is on at least two pages"
        )
    pages = pages.select(
        column(id_).alias("page_id"),
        column(url).alias("url"),
        column(html).alias("html"),
    )
    output_ddl = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, n_repeated bigint"
    pages = pages.withColumn(
        "host", coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    )
    host_repeats = HostRepeats(min_repeat, min_pages, shard_pages, shard_bytes)
    return host_repeats.apply(pages, _extract_shard_text, output_ddl)


def _extract_shard_text(
    shard: pa.Table,
    streams: TokenStreams,
    repeats: np.ndarray,
    pages: np.ndarray,
    host_pages: int,
) -> pa.Table:
    coverages = streams.covered_shares(
        repeats, pages > 1, pages >= max(_TEMPLATE_PAGES, _TEMPLATE_SHARE * host_pages)
    )
    page_masks = [
        np.split(coverage >= _COVERAGE_THRESHOLD, streams.first_blocks[1:-1])
        for coverage in coverages
    ]

    texts, n_repeated = [], []
    for blocks, is_repeated, in_template in zip(streams.pages, *page_masks):
        main_indices = _find_main_blocks(blocks, is_repeated, in_template)
        texts.append("\n\n".join(blocks[i].text for i in main_indices))
        n_repeated.append(
            np.count_nonzero(is_repeated) - np.count_nonzero(is_repeated[main_indices])
        )
    extracted = pa.table({"text": texts, "n_repeated": n_repeated}).take(shard["place"])
    return pa.table(
        [shard["page_id"], shard["url"], *extracted.columns],
        ["page_id", "url", *extracted.column_names],
    )


def _find_main_blocks(
    blocks: list[Block], is_repeated: np.ndarray, in_template: np.ndarray
) -> list[int]:
    """Return the indices of a page's main-text blocks, given masks of its repeated and site-template blocks."""
    zone = max([UNMARKED, *(block.zone for block in blocks)])
    candidates = [i for i, block in enumerate(blocks) if block.zone == zone]

    def text_length(indices: list[int]) -> int:
        return sum(len(blocks[i].text) for i in indices)

    if zone > UNMARKED:
        content = [i for i in candidates if not in_template[i]]
        # If a host's pages are near-duplicates, the article itself looks like template, so keep all candidates.
        return (
            content
            if 4 * text_length(content) > text_length(candidates)
            else candidates
        )

    prose = [i for i in candidates if not blocks[i].linked]
    content = [i for i in prose if not in_template[i]] or prose
    container_lengths = Counter()
    for i in content:
        container_lengths[blocks[i].container] += len(blocks[i].text)
    largest_container = max(container_lengths, key=container_lengths.get, default=None)
    article = [i for i in content if blocks[i].container == largest_container]
    unique = [i for i in article if not is_repeated[i]]
    if 4 * text_length(unique) > text_length(article):
        # Trim leading and trailing repeated blocks as boilerplate; keep those in between as quotations.
        article = [i for i in article if unique[0] <= i <= unique[-1]]
    return sorted({*article, *(i for i in content if not is_repeated[i])})
