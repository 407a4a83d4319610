"""Corpus jobs. Each applies one operator with production settings to a full table in a data directory.

Texts and token ids are reported as SHA-256 digests so that runs can be compared cheaply. Call the
operators directly to get the texts, spans and ids.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from starmetrics.llm.bpe import BytePairCodec
from starmetrics.llm.decontamination import find_contamination
from starmetrics.llm.embeddings import near_duplicate_vectors
from starmetrics.llm.extraction import extract_main_text
from starmetrics.llm.licenses import distinct_sorted, scan_licenses
from starmetrics.llm.lines import drop_common_lines
from starmetrics.llm.quality import QualityModel, fit_quality
from starmetrics.llm.samples import in_fold
from starmetrics.llm.simhash import find_near_duplicate_clusters
from starmetrics.llm.substrings import remove_duplicate_substrings
from starmetrics.llm.toxicity import fit_toxicity
from starmetrics.sources.tables import Tables

# For each classifier: the minimum score for a positive prediction, and the (fold, n_folds) held out from training.
QUALITY_THRESHOLD, QUALITY_HELD_OUT = 0.3, (0, 5)
TOXICITY_THRESHOLD = 0.7
TOXICITY_HELD_OUT = (1, 3)

VOCABULARY_FILE = "word_bpe_49k.json"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in a document with a smaller id."""
    deduplicated = remove_duplicate_substrings(
        Tables(spark, data_dir)["documents"], window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 13-gram overlaps with benchmark items and flag documents where they cover at least 5% of the words."""
    tables = Tables(spark, data_dir)
    return find_contamination(
        tables["documents"], tables["benchmark"], window=13, one_word_in=20
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints over 3-word shingles are within Hamming distance 3."""
    clusters = find_near_duplicate_clusters(
        Tables(spark, data_dir)["documents"], shingle=3, radius=3
    )
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters that occur in 5+ documents, keeping each only in the last such document."""
    return drop_common_lines(
        Tables(spark, data_dir)["documents"], min_length=40, min_documents=5
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.98 and mark each cluster's smallest id as kept."""
    return near_duplicate_vectors(Tables(spark, data_dir)["embeddings"], threshold=0.98)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions and the standard licence notices it contains."""
    return scan_licenses(Tables(spark, data_dir)["documents"], threshold=0.8).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(distinct_sorted("mentions.label"), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing its host's boilerplate."""
    extracted = extract_main_text(Tables(spark, data_dir)["pages"])
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_repeated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four of the five label folds and score every document."""
    scored = quality_model(spark, data_dir).score(Tables(spark, data_dir)["documents"])
    return _select_predictions(scored, in_fold(*QUALITY_HELD_OUT), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on two of three document folds using positive labels, and score every document.

    Negative (non-toxic) labels are used only to estimate the class prior.
    """
    tables = Tables(spark, data_dir)
    held_out = in_fold(*TOXICITY_HELD_OUT)
    labels = tables["labels"].select("doc_id", "toxic").where(~held_out)
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(
        tables["documents"].where(~held_out), labels.where("toxic = 1"), prior
    )
    return _select_predictions(
        model.score(tables["documents"]), held_out, TOXICITY_THRESHOLD
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into token ids and decode them back to text."""
    return tokenise_documents(Tables(spark, data_dir)["documents"], tokenizer_dir).drop(
        "token_ids"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the documents and labels in ``data_dir``, with ``n_chars`` as the only metadata."""
    tables = Tables(spark, data_dir)
    return fit_quality(
        tables["documents"],
        tables["labels"].where(~in_fold(*QUALITY_HELD_OUT)),
        metadata=["n_chars"],
    )


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text.

    The vocabulary is loaded from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable.
    """
    codec = BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )
    return codec.round_trip(docs).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
