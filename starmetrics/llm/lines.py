"""Line deduplication: long lines that many documents share are kept in only one of them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
)

from starmetrics.llm.frames import join_doc_results, column, to_versioned_docs
from starmetrics.llm.words import WHITESPACE
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize


def drop_common_lines(
    docs: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 5,
    id_: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Deduplicate lines, adding ``kept_text``, the original ``n_lines``, and zero-based ``dropped_lines`` positions.

    The deduplication key is the trimmed, ASCII-lowercased line. If a key has at least ``min_length`` code
    points and appears under at least ``min_documents`` ids, its lines are dropped from every document except
    the one with the largest id. Lines are counted by a 128-bit hash to avoid shuffling their text.

    A null or empty text counts as one empty line and is returned unchanged. Rows that share an id count as one
    document, but each gets its own result. Rows with a null id are not counted and keep all their lines.
    """
    line_hashes_df = materialize(
        _hash_lines(
            to_versioned_docs(docs, id_, text).where("doc_id IS NOT NULL"), min_length
        )
    )
    common_lines_df = materialize(
        line_hashes_df.groupBy("line_hash")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .where(col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_lines_df = materialize(
        lookup(line_hashes_df, common_lines_df, ["line_hash"])
        .where("doc_id < keeper")
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    dropped_positions = coalesce("dropped_lines", array().cast("array<int>"))
    deduplicated_text = _drop_lines_at(_split_lines(column(text)), dropped_positions)
    return join_doc_results(docs, dropped_lines_df, id_, text).withColumns(
        {
            "kept_text": when(size(dropped_positions) > 0, deduplicated_text).otherwise(
                column(text)
            ),
            "n_lines": size(_split_lines(column(text))).cast("bigint"),
            "dropped_lines": dropped_positions,
        }
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines_df = docs.select(
        "doc_id",
        "version",
        posexplode(_split_lines(col("text"))).alias("position", "line"),
    )
    stripped = btrim("line", lit(WHITESPACE.decode()))
    line_hash = unhex(md5(translate(stripped, ascii_uppercase, ascii_lowercase)))
    return (
        lines_df.where(length(stripped) >= min_length)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def _drop_lines_at(lines: Column, dropped_positions: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(line_array) - 1), dropped_positions
        )
        return array_join(
            transform(remaining_positions, lambda position: line_array[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, rather than once per remaining line.
    return transform(array(lines), join_remaining_lines)[0]
