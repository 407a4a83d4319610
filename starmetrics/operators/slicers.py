"""Report filters: predicates for user selections, and facet counts for each filter value."""

import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starmetrics.functions.sql import literal, quoted

# Field names mapped to one or more selected values. None or an empty list leaves the field unfiltered.
Selections = Mapping[str, object]


def selection_filter_sql(selections: Selections) -> str:
    """Build a SQL predicate that requires a selected value in every filtered field. Nulls never match."""
    conditions = []
    for field, selected in selections.items():
        if selected is None:
            continue
        values = (
            selected
            if isinstance(selected, (list, tuple, set, frozenset))
            else [selected]
        )
        if values:
            conditions.append(f"{quoted(field)} IN ({', '.join(map(literal, values))})")
    return " AND ".join(conditions) or "TRUE"


@lru_cache(maxsize=256)
def period_range_sql(
    spark: SparkSession, condition: str, name: str, period_sql: str, day: str
) -> str:
    """Build a ``day`` range covering every date whose period satisfies ``condition``, for Parquet predicate pushdown.

    ``condition`` refers to the period as ``name``, and ``period_sql`` derives it from a date ``_day``. Every month in
    the SQL date range is evaluated. Conditions that accept null, or are time-dependent or random, prune nothing.
    """
    if re.search(
        r"\b(?:current_\w+|now|curdate|localtimestamp|unix_timestamp|rand\w*)\b",
        condition,
        re.IGNORECASE,
    ):
        return "TRUE"
    months_df = spark.range(11, 120_000).selectExpr(
        "make_date(nullif(id DIV 12, 0), id % 12 + 1, 1) AS _day"
    )
    try:
        matching_df = months_df.withColumn(name, expr(period_sql)).where(condition)
    except AnalysisException:
        return "TRUE"
    min_date, max_date, null_count = matching_df.selectExpr(
        "min(_day)", "last_day(max(_day))", "count_if(_day IS NULL)"
    ).first()
    return (
        "TRUE"
        if null_count
        else f"{day} BETWEEN {literal(min_date)} AND {literal(max_date)}"
    )


def facet_counts(
    df: DataFrame, fields: Sequence[str], selections: Selections
) -> DataFrame:
    """Return counts for linked filters: one row per ``field`` and distinct ``value``, cast to string.

    ``total_rows`` counts the rows with that value, and ``matching_rows`` counts those that also match
    the selections on the other fields. All fields are counted in one scan.
    """
    grouped = df.groupBy(*map(quoted, dict.fromkeys([*fields, *selections])))
    facet_structs = []
    for field in fields:
        other_filters_sql = selection_filter_sql(
            {name: selected for name, selected in selections.items() if name != field}
        )
        value_sql = f"CAST({quoted(field)} AS STRING)"
        facet_structs.append(
            f"named_struct('field', {literal(field)}, 'value', {value_sql}, 'passes', {other_filters_sql})"
        )
    return (
        grouped.agg(count("*").alias("_rows"))
        .selectExpr("_rows", f"inline(array({', '.join(facet_structs)}))")
        .groupBy("field", "value")
        .agg(
            F.sum("_rows").alias("total_rows"),
            expr("sum(if(passes, _rows, 0)) AS matching_rows"),
        )
    )
