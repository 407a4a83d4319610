"""Small synthetic test corpora and plain Python reference implementations of the word tokenization rules."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm.frames import arrow_schema
from tests.helpers import frame

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÄÖ İ ΣΑΣ x y 😀",
    "nul\0inside",
    "\n\n",
    "la " * 3000,
]

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_component_ids(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the smallest id in each node's connected component, given a symmetric adjacency matrix."""
    component_ids = np.array(ids)
    while (
        (
            min_ids := np.where(adjacency, component_ids, component_ids[:, None]).min(
                axis=1
            )
        )
        < component_ids
    ).any():
        component_ids = np.minimum(component_ids, min_ids)
    return component_ids.tolist()


class TextGenerator(random.Random):
    """Seeded generator of reproducible synthetic words and text."""

    def words(self, count: int) -> list[str]:
        syllables = "ba ke li mo nu ra se ti vo zu é ñ".split()
        return [
            "".join(self.choices(syllables, k=self.randint(1, 3))) for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows).repartition(3)


def write_corpus(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all corpus tables. Tables not given in ``rows`` are empty, and columns missing from a row are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows.get(name, [])), arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
