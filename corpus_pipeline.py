"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns. The first stage filters out null and blank text; later stages treat such
text as empty if they receive it. Exact duplicate rows are kept or dropped together, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from starmetrics.llm.decontamination import drop_contaminated
from starmetrics.llm.frames import unique_column_name
from starmetrics.llm.jobs import QUALITY_THRESHOLD, quality_model, tokenise_documents
from starmetrics.llm.lines import drop_common_lines
from starmetrics.llm.simhash import drop_near_duplicates
from starmetrics.scratch import materialize
from starmetrics.sources.tables import Tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return quality_model(spark, sf_dir).keep_good(docs, QUALITY_THRESHOLD)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that occur in many documents and recompute ``n_chars`` for the modified documents."""
    # Pack the input columns into a struct, since the operator overwrites columns that collide with its output.
    row_col = unique_column_name(docs, "_row")
    deduped_df = drop_common_lines(
        docs.withColumn(row_col, struct("*").withField("text", lit("")))
    )
    length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(size("dropped_lines") > 0, length).otherwise(col("n_chars"))
    updated_row = (
        col(row_col).withField("text", col("kept_text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(updated_row.alias(row_col)).select(f"{row_col}.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents within a SimHash Hamming distance of 3, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages from the benchmark table."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``, with digests of the ids and the decoded text."""
    return tokenise_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_contaminated_documents),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = Tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
