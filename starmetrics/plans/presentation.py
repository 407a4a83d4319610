"""Present measures using the display names, formats and definitions declared in their model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmetrics.functions.sql import quoted
from starmetrics.operators.lookups import lookup
from starmetrics.plans.model import Measure, Model, get_base_aggregates
from starmetrics.plans.view import MetricView
from starmetrics.sources.tables import inline_table

_CATALOG_COLUMNS = {
    "metric": "string",
    "display_name": "string",
    "format_type": "string",
    "definition": "string",
    "calculation": "string",
    "additive": "boolean",
    "synonyms": "array<string>",
}


def metric_catalog(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per measure with its names, definition and calculation."""
    rows = [
        (
            measure.name,
            measure.display_name,
            measure.format.type if measure.format else "number",
            measure.comment or calculation(measure),
            calculation(measure),
            measure.additive,
            measure.synonyms,
        )
        for measure in model.measures
    ]
    return inline_table(spark, _CATALOG_COLUMNS, rows)


def describe(view: MetricView) -> DataFrame:
    """Return one row per dimension and measure, with its data type resolved against the view's tables."""
    model = view.model
    all_fields_df = view.without_rows().query(
        model.measure_names, [dimension.name for dimension in model.dimensions]
    )
    rows = [
        (
            field.name,
            type(field).__name__.lower(),
            data_type,
            field.display_name,
            ", ".join(field.synonyms),
        )
        for field, (_, data_type) in zip(model.fields, all_fields_df.dtypes)
    ]
    columns = dict.fromkeys(
        ["field", "kind", "data_type", "display_name", "synonyms"], "string"
    )
    return inline_table(all_fields_df.sparkSession, columns, rows)


def calculation(measure: Measure) -> str:
    """Return the measure as a single SQL expression over the source rows."""
    expr = measure.formula
    for agg in measure.parts:
        expr = expr.replace(
            quoted(agg.name), agg.sql().removesuffix(f" AS {quoted(agg.name)}")
        )
    return expr


def catalog_values(
    view: MetricView, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and measure, with its catalog entry and its ``value`` as a double."""
    keys = list(map(quoted, view.keys(by)))
    measure_cols = [
        quoted(measure.name) for measure in view.model.measures_named(measures)
    ]
    wide_df = view.query(measures, by).selectExpr(
        *keys, *[f"CAST({name} AS DOUBLE) AS {name}" for name in measure_cols]
    )
    long_df = wide_df.unpivot(keys, measure_cols, "metric", "value")
    enriched_df = lookup(
        long_df, metric_catalog(wide_df.sparkSession, view.model), ["metric"]
    )
    return enriched_df.select(
        *keys, "metric", "display_name", "format_type", "definition", "value"
    )


def formatted_report(
    view: MetricView, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group, with each measure formatted as a string and aliased to its display name."""
    resolved_measures = view.model.measures_named(measures)
    keys = list(map(quoted, view.keys(by)))
    exact_exprs = [
        f"{measure.exact_formula} AS {quoted(measure.name)}"
        for measure in resolved_measures
    ]
    formatted_exprs = []
    for measure in resolved_measures:
        measure_col = quoted(measure.name)
        formatted_sql = (
            measure.format.sql(measure_col)
            if measure.format
            else f"CAST({measure_col} AS STRING)"
        )
        formatted_exprs.append(f"{formatted_sql} AS {quoted(measure.display_name)}")
    return (
        view.aggregate(get_base_aggregates(resolved_measures), by)
        .selectExpr(*keys, *exact_exprs)
        .selectExpr(*keys, *formatted_exprs)
    )
