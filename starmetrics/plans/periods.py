"""Period reporting for any model: a shared as-of date, and measures over date ranges."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode

from starmetrics.functions.dates import calendar_attributes_sql, month_start_sql
from starmetrics.functions.sql import case_sql, literal, quoted
from starmetrics.operators.aggregates import (
    ID,
    SLOT,
    aggregate,
    merge_partials,
    get_merge_aggregates,
    materialize_if_shuffled,
    stack_ids,
    unstack_counts,
)
from starmetrics.operators.spans import CHANGE, STEP, headcount_changes
from starmetrics.plans.model import (
    Measure,
    RequestError,
    get_base_aggregates,
    split_aggregates,
)
from starmetrics.plans.view import MetricView
from starmetrics.scratch import materialize

# Month-to-date comparison periods, mapped to their lookback in months.
COMPARISON_SPANS = {"current": 0, "prior_month": 1, "prior_year": 12}
GRAINS = ("year", "quarter", "month", "day")

_MONTH = "_month"


def reporting_period(
    facts_df: DataFrame, date_col: str, as_of: date | None = None
) -> DataFrame:
    """Build the single-row reporting period. The as-of date defaults to the latest ``date_col`` in the facts."""
    if as_of is None:
        as_of_df = facts_df.agg(F.max(date_col).alias("as_of_date"))
    else:
        as_of_df = facts_df.sparkSession.sql(f"SELECT {literal(as_of)} AS as_of_date")
    return as_of_df.selectExpr(
        "as_of_date",
        "trunc(as_of_date, 'month') AS month_start",
        "last_day(as_of_date) AS month_end",
        "day(as_of_date) AS days_elapsed",
        "day(last_day(as_of_date)) AS days_in_month",
    )


def as_of_date(period_df: DataFrame) -> date | None:
    """Collect the period's as-of date. Reports use it as a literal so that their date filters are pushed down."""
    return period_df.first()["as_of_date"]


def comparison_spans_sql(as_of_sql: str) -> dict[str, str]:
    """Return the SQL for the end date of each month-to-date comparison period."""
    return {
        span: f"add_months({as_of_sql}, {-months_back})"
        for span, months_back in COMPARISON_SPANS.items()
    }


def projections_sql(amounts: Mapping[str, str], as_of_sql: str) -> list[str]:
    """Build select expressions for each amount's month-to-date value and month-end projection."""
    scale_to_month_end = (
        f"* day(last_day({as_of_sql})) / CAST(day({as_of_sql}) AS DECIMAL(2))"
    )
    return [
        *[f"{value} AS mtd_{name}" for name, value in amounts.items()],
        *[
            f"CAST({value} {scale_to_month_end} AS DECIMAL(30, 2)) AS projected_{name}"
            for name, value in amounts.items()
        ],
    ]


def trend_sql(
    value: str, month: str, keys: Sequence[str], ytd_alias: str = "year_to_date"
) -> list[str]:
    """Build select expressions for MoM and YoY change, 3-month moving average and YTD of a gapless monthly series."""
    partition_cols = list(map(quoted, keys))
    series_window = (
        f"{'PARTITION BY ' if keys else ''}{', '.join(partition_cols)} ORDER BY {month}"
    )
    ytd_window = f"PARTITION BY {', '.join([*partition_cols, f'year({month})'])} ORDER BY {month}"
    rolling_window = f"{series_window} ROWS 2 PRECEDING"
    return [
        f"{value} - lag({value}, 1) OVER ({series_window}) AS month_change",
        f"{value} - lag({value}, 12) OVER ({series_window}) AS year_change",
        f"CAST(sum({value}) OVER ({rolling_window}) AS DOUBLE) / count(*) OVER ({rolling_window}) AS mean_3_months",
        f"sum({value}) OVER ({ytd_window}) AS {ytd_alias}",
    ]


def month_to_date(
    view: MetricView,
    date_dim: str,
    as_of: date | None,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute month-to-date measures through ``as_of``, and for the same ``span`` of the prior month and year."""
    date_dim = _day_sql(view, date_dim)
    end_dates = comparison_spans_sql(_anchor_sql(as_of))
    predicates = {
        span: f"{date_dim} BETWEEN trunc({end}, 'month') AND {end}"
        for span, end in end_dates.items()
    }
    comparison_view = view.where(" OR ".join(predicates.values())).with_dimensions(
        span=case_sql((predicates[span], literal(span)) for span in end_dates),
        span_end=case_sql((predicates[span], end) for span, end in end_dates.items()),
        span_start=month_start_sql("span_end"),
    )
    return comparison_view.query(measures, ["span", *by, "span_start", "span_end"])


def run_rate(
    view: MetricView,
    date_dim: str,
    as_of: date | None,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Project additive measures from ``as_of`` to month end at their month-to-date run rate.

    ``measures`` maps a short name to a measure, producing the columns ``mtd_<name>`` and ``projected_<name>``.
    """
    resolved_measures = _resolve_additive_measures(view, list(measures.values()))
    as_of_sql = _anchor_sql(as_of)
    mtd_view = view.where(
        f"{_day_sql(view, date_dim)} BETWEEN trunc({as_of_sql}, 'month') AND {as_of_sql}"
    )
    columns = {
        name: quoted(measure.name) for name, measure in zip(measures, resolved_measures)
    }
    return mtd_view.query(list(measures.values()), by).selectExpr(
        *map(quoted, view.keys(by)),
        f"{as_of_sql} AS as_of_date",
        *projections_sql(columns, as_of_sql),
    )


def monthly_trend(
    view: MetricView, date_dim: str, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute an additive measure per ``month``, zero-filled, with its MoM and YoY change, moving average and YTD."""
    (resolved_measure,) = _resolve_additive_measures(view, [measure])
    keys = view.keys(by)
    monthly_df = materialize(
        _with_month_dimension(view, date_dim).aggregate(
            resolved_measure.parts, [*keys, _MONTH]
        )
    )
    series_df = merge_partials(
        [monthly_df, _build_month_spine(monthly_df, keys)],
        [*keys, _MONTH],
        resolved_measure.parts,
    )
    value_sql = f"zeroifnull({resolved_measure.formula})"
    select_exprs = [
        *map(quoted, keys),
        f"{_MONTH} AS month",
        f"{value_sql} AS {quoted(resolved_measure.name)}",
    ]
    return series_df.selectExpr(*select_exprs, *trend_sql(value_sql, _MONTH, keys))


def trailing_months(
    view: MetricView,
    date_dim: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    months: int = 12,
) -> DataFrame:
    """Compute the measures over a rolling window of ``months`` ending at each ``month``, including empty months.

    Distinct counts are exact: an ID is counted from the month it appears in until that month leaves the window.
    """
    if months < 1:
        raise RequestError("a trailing span needs at least one month")
    resolved_measures = view.model.measures_named(measures)
    keys = view.keys(by)
    monthly_view = _with_month_dimension(view, date_dim)
    mergeable, distinct_counts = split_aggregates(resolved_measures)
    monthly_df = materialize(monthly_view.aggregate(mergeable, [*keys, _MONTH]))
    partials = [monthly_df, _build_month_spine(monthly_df, keys)]
    if distinct_counts:
        intervals_df = monthly_view.ids([*keys, _MONTH], distinct_counts).withColumn(
            "_stop", add_months(_MONTH, months)
        )
        changes_df = headcount_changes(
            intervals_df, [*keys, SLOT], ID, _MONTH, "_stop"
        ).withColumnRenamed(STEP, _MONTH)
        in_range_df = changes_df.where(
            col(_MONTH) <= monthly_df.agg(F.max(_MONTH)).scalar()
        )
        partials.append(
            unstack_counts(in_range_df, [*keys, _MONTH], distinct_counts, CHANGE)
        )

    distinct_counts = [count.as_count() for count in distinct_counts]
    series_df = merge_partials(
        partials, [*keys, _MONTH], [*mergeable, *distinct_counts]
    )
    window = _window_sql(keys)
    window_exprs = [
        agg.sql(over=f"{window} ROWS {months - 1} PRECEDING")
        for agg in get_merge_aggregates(series_df, mergeable)
    ]
    window_exprs += [
        agg.sql(over=window) for agg in get_merge_aggregates(series_df, distinct_counts)
    ]
    return _finalize_measures(
        series_df,
        [*map(quoted, keys), f"{_MONTH} AS month"],
        window_exprs,
        resolved_measures,
    )


def fiscal_year_to_date(
    view: MetricView,
    date_dim: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    start_month: int = 1,
) -> DataFrame:
    """Compute the measures from the start of the ``fiscal_year`` through each ``month`` that has rows.

    Distinct counts are exact: each ID is attributed to the first month of the fiscal year in which it appears.
    """
    resolved_measures = view.model.measures_named(measures)
    keys = view.keys(by)
    calendar = calendar_attributes_sql(_MONTH, start_month)
    monthly_view = _with_month_dimension(view, date_dim).with_dimensions(
        _year=calendar["fiscal_year_num"]
    )
    grain = [*keys, "_year", _MONTH]
    mergeable, distinct_counts = split_aggregates(resolved_measures)
    facts_df = materialize_if_shuffled(
        monthly_view.facts(grain, [*mergeable, *distinct_counts])
    )
    partials = [
        aggregate(facts_df, grain, [agg.over_own_column() for agg in mergeable])
    ]
    if distinct_counts:
        ids_df = stack_ids(
            facts_df, grain, [count.over_own_column() for count in distinct_counts]
        )
        first_seen_df = ids_df.groupBy(*map(quoted, keys), "_year", SLOT, ID).agg(
            F.min(_MONTH).alias(_MONTH)
        )
        partials.append(unstack_counts(first_seen_df, grain, distinct_counts, "1"))

    aggregates = [agg.as_count() for agg in get_base_aggregates(resolved_measures)]
    series_df = merge_partials(partials, grain, aggregates)
    window_exprs = [
        agg.sql(over=_window_sql([*keys, "_year"]))
        for agg in get_merge_aggregates(series_df, aggregates)
    ]
    key_exprs = [
        *map(quoted, keys),
        f"{_MONTH} AS month",
        f"{calendar['fiscal_year']} AS fiscal_year",
    ]
    return _finalize_measures(series_df, key_exprs, window_exprs, resolved_measures)


def by_time_grain(
    view: MetricView,
    date_dim: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Compute the measures per ``grain`` and ``period_start``, for any combination of year, quarter, month and day."""
    if not grains or not set(grains) <= set(GRAINS):
        raise RequestError(f"time grains must be among: {', '.join(GRAINS)}")
    date_dim = _day_sql(view, date_dim)
    period_starts, grouping_sets = {}, {}
    for grain in (grain for grain in GRAINS if grain in grains):
        period_starts[f"_{grain}"] = (
            date_dim if grain == "day" else f"trunc({date_dim}, '{grain}')"
        )
        # Including the coarser periods makes each grouping set a superset of the previous one, so they share a sort.
        grouping_sets[grain] = [*by, *period_starts]
    subtotals_df = view.with_dimensions(**period_starts).subtotals(
        measures, grouping_sets, "grain"
    )
    return _coalesce_periods(
        subtotals_df, "grain", list(reversed(period_starts)), "period_start"
    )


def by_date_role(
    view: MetricView,
    roles: Mapping[str, str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the measures per ``date_role`` and ``month``, where ``roles`` maps each role to a date dimension."""
    date_cols = view.keys(roles.values())
    month_exprs = {
        f"{_MONTH}_{index}": month_start_sql(quoted(date_col))
        for index, date_col in enumerate(date_cols)
    }
    grouping_sets = {
        role: [month_col, *by] for role, month_col in zip(roles, month_exprs)
    }
    subtotals_df = view.with_dimensions(**month_exprs).subtotals(
        measures, grouping_sets, "date_role"
    )
    return _coalesce_periods(subtotals_df, "date_role", list(month_exprs), "month")


def _coalesce_periods(
    subtotals_df: DataFrame, label_col: str, period_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Replace the period columns with a single column holding their first non-null value."""
    other_cols = [
        quoted(column)
        for column in subtotals_df.columns
        if column not in (label_col, *period_cols)
    ]
    return subtotals_df.selectExpr(
        label_col, f"coalesce({', '.join(period_cols)}) AS {output_col}", *other_cols
    )


def _with_month_dimension(view: MetricView, date_dim: str) -> MetricView:
    date_dim = _day_sql(view, date_dim)
    return view.where(f"{date_dim} IS NOT NULL").with_dimensions(
        **{_MONTH: month_start_sql(date_dim)}
    )


def _build_month_spine(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row per group and month, from the earliest to the latest month across all groups."""
    months = monthly_df.selectExpr(
        f"sequence(min({_MONTH}), max({_MONTH}), INTERVAL 1 MONTH)"
    ).scalar()
    return (
        monthly_df.selectExpr(*map(quoted, keys))
        .distinct()
        .withColumn(_MONTH, explode(months))
    )


def _window_sql(keys: Sequence[str]) -> str:
    """Build a per-group window ordered by month. Its size is bounded by the number of months, not of fact rows."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))} " if keys else ""
    return f"{partition_clause}ORDER BY {_MONTH}"


def _finalize_measures(
    series_df: DataFrame,
    key_exprs: list[str],
    window_exprs: list[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Select the key columns and compute the measures from their windowed base aggregates."""
    windowed_df = series_df.selectExpr(*key_exprs, *window_exprs)
    key_cols = map(quoted, windowed_df.columns[: len(key_exprs)])
    return windowed_df.select(*key_cols, *[measure.column() for measure in measures])


def _resolve_additive_measures(view: MetricView, terms: Sequence[str]) -> list[Measure]:
    measures = view.model.measures_named(terms)
    for measure in measures:
        if not measure.additive:
            raise RequestError(f"{measure.name!r} does not add up over time")
    return measures


def _day_sql(view: MetricView, term: str) -> str:
    (name,) = view.keys([term])
    return quoted(name)


def _anchor_sql(as_of: date | None) -> str:
    return f"CAST({literal(as_of)} AS DATE)"
