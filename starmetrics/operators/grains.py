"""Row count estimates for a summary table before it is built."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.sql import literal, quoted
from starmetrics.operators.aggregates import SKETCH_PRECISION


def profile_grain(keys_df: DataFrame) -> DataFrame:
    """Estimate the distinct row count with and without each column, in a single pass.

    Each column is hashed once, together with its name. The XOR of those hashes is the row hash, and
    XORing a column's hash again removes that column. Only fixed-size HLL sketches are shuffled.
    """
    hashed_df = keys_df.selectExpr(
        *[
            f"xxhash64({literal(name)}, {quoted(name)}) AS {quoted(name)}"
            for name in keys_df.columns
        ]
    )
    hashed_df = hashed_df.withColumn(
        "_row", F.expr(" ^ ".join(map(quoted, keys_df.columns)))
    )

    def approx_distinct_sql(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {SKETCH_PRECISION}))"

    map_entries = ", ".join(
        f"{literal(name)}, {approx_distinct_sql(f'_row ^ {quoted(name)}')}"
        for name in keys_df.columns
    )
    totals_df = hashed_df.selectExpr(
        "count(*)", approx_distinct_sql("_row"), f"map({map_entries})"
    )
    per_column_df = totals_df.toDF("fact_rows", "summary_rows", "without").selectExpr(
        "*", "explode(without) AS (dimension, rows_without)"
    )
    return per_column_df.select(
        "dimension", "fact_rows", "summary_rows", "rows_without"
    )
