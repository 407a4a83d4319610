"""DataFrame helpers for the corpus operators: apply batched text UDFs and join results back to the input rows.

Operators preserve their input columns and add output columns, overwriting any with the same name. Temporary
columns are named to avoid collisions with the input.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmetrics.functions.sql import quoted
from starmetrics.llm.arrays import sizes_to_offsets, run_offsets

# Target bytes of text per slice. A longer text is processed whole rather than split.
SLICE_BYTES = 2**21

# Zero-based word spans within a text; ``stop`` is exclusive.
SPANS_TYPE = "array<struct<start: int, stop: int>>"

Columns = Mapping[str, object]


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots and spaces are treated literally."""
    return col(quoted(name))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    """Build a record batch from named lists, NumPy arrays or Arrow arrays, ordered and cast to match ``schema``."""

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        # Spark strings may contain invalid UTF-8, so return the bytes without validation.
        return (
            pa.array(values, pa.binary()).view(data_type)
            if data_type == pa.string()
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Split batches into size-bounded slices and yield each slice's ``text`` values (nulls as empty) and rows."""
    for batch in batches:
        offsets = run_offsets(
            sizes_to_offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[
                :-1
            ]
            // size
        )
        for start, stop in zip(offsets, offsets[1:]):
            rows = batch.slice(start, stop - start)
            yield [
                text or b"" for text in rows["text"].cast(pa.large_binary()).to_pylist()
            ], rows


def with_text_annotations(
    rows: DataFrame,
    compute: Callable[..., Columns],
    ddl: str,
    text: str,
    size: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``ddl`` by calling ``compute(texts, **inputs)`` on about ``size`` bytes of text at a time.

    Only the text and the named inputs are sent to Python, and no shuffle is required.
    """
    schema = arrow_schema(ddl)
    input_names = list(inputs)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, batch in iter_text_slices(
            map(pa.RecordBatch.from_struct_array, batches), size
        ):
            yield record_batch(
                schema, compute(texts, **{name: batch[name] for name in input_names})
            ).to_struct_array()

    # Mark the UDF nondeterministic so that filtering on a result column does not evaluate it twice.
    annotate_udf = arrow_udf(annotate_batches, ddl).asNondeterministic()
    udf_input = struct(
        column(text).cast("string").alias("text"),
        *(inputs[name].alias(name) for name in input_names),
    )
    result_col = unique_column_name(rows, "_result")
    return flatten_struct(
        rows.withColumn(result_col, annotate_udf(udf_input)), result_col
    )


def flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields as top-level columns."""
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def filter_by_derived_columns(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter rows on the columns added by ``transform`` and return only the original columns."""
    original_row_col = unique_column_name(rows, "_row")
    return (
        transform(rows.withColumn(original_row_col, struct("*")))
        .where(condition)
        .select(f"{original_row_col}.*")
    )


def to_versioned_docs(docs: DataFrame, id_: str, text: str) -> DataFrame:
    """Project the documents to ``doc_id``, ``version`` and ``text``.

    ``version`` is a hash of the text, which distinguishes results for different texts that share an id.
    """
    return docs.select(
        *_doc_key_columns(id_, text), column(text).cast("string").alias("text")
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, id_: str, text: str, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``results``, which must be unique on ``doc_id`` and ``version``, to ``docs``.

    ``results`` grows with the corpus, so it is never broadcast. The texts are shuffled once regardless of size.
    """
    key_col = unique_column_name(docs, "_document")
    result_col = unique_column_name(docs, "_found")
    value_cols = [name for name in results.columns if name not in ("doc_id", "version")]
    keyed_results = results.select(
        _join_key("doc_id", "version").alias(key_col),
        struct(*value_cols).alias(result_col),
    )
    joined = docs.withColumn(key_col, _join_key(*_doc_key_columns(id_, text))).join(
        keyed_results.hint("merge"), key_col, how
    )
    return flatten_struct(joined.drop(key_col), result_col)


def select_distinct_docs(
    docs: DataFrame, selected: DataFrame, id_: str, text: str
) -> DataFrame:
    """Return one unmodified row per text whose ``doc_id`` and ``version`` are in ``selected``, shuffling texts once."""
    key_col = unique_column_name(docs, "_document")
    keys = selected.select(_join_key("doc_id", "version").alias(key_col))
    joined = docs.withColumn(key_col, _join_key(*_doc_key_columns(id_, text))).join(
        keys.hint("merge"), key_col, "semi"
    )
    return joined.dropDuplicates([key_col, text]).drop(key_col)


def columns_to_numpy(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def _join_key(doc_id: Column | str, version: Column | str) -> Column:
    """Build a join key with the same type on both sides, so that later steps can reuse the join's partitioning."""
    return struct(doc_id, version).cast("struct<doc_id: bigint, version: int>")


def _doc_key_columns(id_: str, text: str) -> tuple[Column, Column]:
    return column(id_).cast("bigint").alias("doc_id"), F.hash(
        column(text).cast("string")
    ).alias("version")
