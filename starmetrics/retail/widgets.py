"""Dashboard datasets and widget queries. Each widget reads a single dataset.

Widgets roll up pre-aggregated rows. Ratios and means are non-additive, so summing or averaging the
dataset's column does not give the defined measure. Affected widgets return both values: the naive
aggregate as ``*_as_written``, and the measure recomputed from its components as ``*_governed``.
"""

from pyspark.sql import DataFrame

from starmetrics.operators.lookups import lookup
from starmetrics.operators.ranking import sort_columns, with_global_rank
from starmetrics.operators.slicers import Selections, facet_counts
from starmetrics.plans.summaries import Summary
from starmetrics.plans.view import MetricView
from starmetrics.retail.star import SALES_FULL_MODEL, SUPPORT_DETAIL, SUPPORT_MODEL
from starmetrics.retail.support import CREATED_MONTH_SQL
from starmetrics.scratch import materialize
from starmetrics.sources.tables import Frames

SALES_DATASET = Summary(
    "sales_dataset",
    SALES_FULL_MODEL,
    measures=(
        "total_revenue",
        "total_profit",
        "order_count",
        "profit_margin",
        "avg_order_value",
        "revenue_completed",
        "total_quantity",
    ),
    by=(
        "order_date",
        "order_status",
        "product_name",
        "product_category",
        "rep_name",
        "territory",
        "customer_name",
        "customer_segment",
        "region",
        "year",
        "quarter",
    ),
)
SUPPORT_DATASET = Summary(
    "support_dataset",
    SUPPORT_MODEL,
    SUPPORT_MODEL.measure_names,
    by=("created_at", "priority", "status"),
)
TICKET_DATASET = "ticket_dataset"

# Put the year first so that labels sort chronologically.
QUARTER_LABEL_SQL = "concat(year, ' Q', quarter)"

# Both table widgets show dataset rows without further aggregation, so a customer appears once per dataset row.
CUSTOMER_TABLE = ("customer_name", "total_revenue", "order_count", "profit_margin")
TICKET_TABLE = (
    "position",
    "ticket_id",
    "customer_name",
    "priority",
    "status",
    "issue_description",
)

_CARD_MEASURES = ("total_revenue", "total_profit", "order_count")


def ticket_dataset(tables: Frames) -> DataFrame:
    """Return tickets with customer name and ``position``, their descending rank by the raw ``created_at`` string.

    Names and ranks are computed on a narrow projection, so the long descriptions go through only one join.
    """
    join_keys = ["customer_id", "created_at"]
    names_df = (
        SUPPORT_DETAIL.narrowed(["created_at", "customer_name"])
        .widened("customer_id")
        .frame(tables)
    )
    ranked_df = materialize(
        with_global_rank(names_df, {"created_at": "desc"}).distinct()
    )
    tickets_df = lookup(
        tables[SUPPORT_DETAIL.fact], ranked_df, join_keys, match_nulls=True
    )
    return tickets_df.select(
        *TICKET_TABLE, "resolution_hours", "csat_score", "created_at"
    )


def executive_cards(sales_df: DataFrame) -> DataFrame:
    """Compute revenue, profit, order count and margin. ``margin_as_written`` sums the per-row margins."""
    return _sales_view(sales_df).query(
        [*_CARD_MEASURES, "margin_as_written", "margin_governed"]
    )


def sales_charts(sales_df: DataFrame) -> DataFrame:
    """Compute the three additive cards and the four revenue charts in a single pass over the dataset."""
    grouping_sets = {
        "revenue_by_month": ["month"],
        "revenue_by_segment": ["customer_segment"],
        "revenue_by_category": ["product_category"],
        "revenue_by_rep": ["rep_name"],
    }
    view = _sales_view(sales_df).with_dimensions(month="trunc(order_date, 'month')")
    subtotals_df = view.subtotals(
        _CARD_MEASURES, {**grouping_sets, "cards": []}, "chart"
    )
    label_sql = "coalesce(date_format(month, 'yyyy-MM'), customer_segment, product_category, rep_name) AS label"
    unpivoted_df = subtotals_df.selectExpr("chart", label_sql, *_CARD_MEASURES).unpivot(
        ["chart", "label"], list(_CARD_MEASURES), "measure", "value"
    )
    displayed_df = unpivoted_df.where("chart = 'cards' OR measure = 'total_revenue'")
    return _as_widget_values(
        displayed_df, "if(chart = 'cards', measure, chart)", "label", "value"
    )


def year_filter(sales_df: DataFrame, selections: Selections) -> DataFrame:
    """Return each available year with the count of dataset rows matching the selections on other fields."""
    return facet_counts(sales_df, ["year"], selections).selectExpr(
        "CAST(value AS INT) AS year", "matching_rows"
    )


def rep_matrix(sales_df: DataFrame) -> DataFrame:
    """Aggregate revenue and margin by rep and quarter, with row, column and grand totals."""
    grouping_sets = {
        "rep_quarter": ["rep_name", "quarter_label"],
        "rep": ["rep_name"],
        "quarter": ["quarter_label"],
        "total": [],
    }
    view = _sales_view(sales_df).with_dimensions(quarter_label=QUARTER_LABEL_SQL)
    matrix_df = view.subtotals(
        ["total_revenue", "margin_as_written", "margin_governed"], grouping_sets
    )
    return matrix_df.orderBy(
        *sort_columns({"rep_name": "asc", "quarter_label": "asc", "level": "asc"})
    )


def region_scatter(sales_df: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and average order value by region. The as-written average is unweighted."""
    view = _sales_view(sales_df).with_measures(
        avg_order_value_as_written={
            "mean": "CAST(total_revenue AS DOUBLE) / order_count"
        },
        avg_order_value_governed={"ratio": ["total_revenue", "order_count"]},
    )
    measures = [
        "order_count",
        "total_revenue",
        "avg_order_value_as_written",
        "avg_order_value_governed",
    ]
    return view.query(measures, by=["region"])


def support_cards(support_df: DataFrame) -> DataFrame:
    """Compute open tickets, average CSAT and average resolution hours.

    The as-written variants count dataset rows for open tickets and sum the per-row means for the other two.
    """
    card_measures = {
        "open_tickets_as_written": {"count": "open_tickets"},
        "open_tickets_governed": {"expr": "MEASURE(open_tickets)"},
        "avg_csat_as_written": {"sum": "avg_csat"},
        "avg_csat_governed": {"expr": "MEASURE(avg_csat)"},
        "avg_hours_as_written": {"expr": "CAST(sum(avg_resolution_hours) AS DOUBLE)"},
        "avg_hours_governed": {"ratio": ["hours", "timed_tickets"]},
    }
    hours_sum, hours_count = SUPPORT_MODEL.measure("avg_resolution_hours").parts
    view = SUPPORT_DATASET.view(support_df).with_measures(
        hours={"sum": hours_sum.name},
        timed_tickets={"sum": hours_count.name},
        **card_measures,
    )
    return view.query(list(card_measures))


def support_charts(support_df: DataFrame) -> DataFrame:
    """Count tickets by raw priority and by month."""
    grouping_sets = {"tickets_by_priority": ["priority"], "tickets_by_month": ["month"]}
    view = SUPPORT_DATASET.view(support_df).with_dimensions(month=CREATED_MONTH_SQL)
    counts_df = view.subtotals(["ticket_count"], grouping_sets, "chart")
    return _as_widget_values(
        counts_df,
        "chart",
        "coalesce(priority, date_format(month, 'yyyy-MM'))",
        "ticket_count",
    )


def _sales_view(sales_df: DataFrame) -> MetricView:
    return SALES_DATASET.view(sales_df).with_measures(
        margin_as_written={"sum": "profit_margin"},
        margin_governed={"expr": "MEASURE(profit_margin)"},
    )


def _as_widget_values(df: DataFrame, widget: str, label: str, value: str) -> DataFrame:
    return df.selectExpr(
        f"{widget} AS widget",
        f"{label} AS label",
        f"CAST({value} AS DECIMAL(38, 2)) AS value",
    )
