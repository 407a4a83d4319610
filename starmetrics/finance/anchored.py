"""SQL definitions for period report views, which re-read the stored as-of date on every query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from starmetrics.functions.sql import case_sql, literal
from starmetrics.healthcare.star import BUDGET, LEDGER_MODEL
from starmetrics.plans.model import Dimension
from starmetrics.plans.periods import comparison_spans_sql, projections_sql, trend_sql
from starmetrics.plans.summaries import Summary
from starmetrics.sources.tables import Tables


@dataclass(frozen=True)
class AnchoredReports:
    """SQL builder for claims and budget reports, relative to the as-of date in the single-row ``period_table``.

    The date is read in a scalar subquery. Spark evaluates it first, so date predicates are still pushed down.
    """

    tables: Tables
    period_table: str

    def month_to_date(self, measures: Sequence[str], by: Sequence[str]) -> str:
        end_dates = comparison_spans_sql("as_of_date")
        filters = {span: self._month_up_to(end) for span, end in end_dates.items()}
        columns = {
            "span": {span: literal(span) for span in end_dates},
            "span_start": {
                span: self._anchor(f"trunc({end}, 'month')")
                for span, end in end_dates.items()
            },
            "span_end": {span: self._anchor(end) for span, end in end_dates.items()},
        }
        dims = {
            name: case_sql((filters[span], exprs[span]) for span in end_dates)
            for name, exprs in columns.items()
        }
        return self._claims(
            measures,
            ["span", *by, "span_start", "span_end"],
            " OR ".join(filters.values()),
            **dims,
        )

    def projection(self, measures: Mapping[str, str], by: Sequence[str]) -> str:
        mtd_sql = self._claims(
            list(measures.values()), by, self._month_up_to("as_of_date")
        )
        columns = ", ".join(
            [*by, "as_of_date", *projections_sql(measures, "as_of_date")]
        )
        return f"SELECT {columns} FROM (SELECT *, {self._anchor('as_of_date')} AS as_of_date FROM ({mtd_sql}))"

    def variance(self) -> str:
        """Build budget variance SQL. ``has_actual`` and ``has_budget`` distinguish no rows from all-null amounts."""
        group_keys = ["claim_month", "facility_id", "procedure_category"]
        actual_sql = self._claims(
            ["total_billed"],
            group_keys,
            f"claim_date IS NULL OR {self._up_to_the_anchor()}",
        )
        return f"""
            SELECT
                month, facility_id, procedure_category, actual, budget, nvl(actual, 0BD) - nvl(budget, 0BD) AS variance,
                try_divide(CAST(variance AS DOUBLE), budget) AS variance_ratio, has_actual, has_budget
            FROM (
                SELECT
                    claim_month AS month, facility_id, procedure_category,
                    CAST(sum(total_billed) AS DECIMAL(28, 2)) AS actual, sum(budget_amount) AS budget,
                    bool_or(is_actual) AS has_actual, bool_or(NOT is_actual) AS has_budget
                FROM (
                    SELECT *, NULL AS budget_amount, true AS is_actual FROM ({actual_sql})
                    UNION ALL
                    SELECT trunc(budget_month, 'month'), facility_id, procedure_category, NULL, budget_amount, false
                    FROM {self.tables.sql(BUDGET.name)}
                )
                GROUP BY 1, 2, 3
            )
        """

    def trend(self) -> str:
        monthly_sql = self._claims(
            ["total_billed"], ["facility_id", "claim_month"], self._up_to_the_anchor()
        )
        month_spine_sql = "SELECT sequence(min(claim_month), max(claim_month), INTERVAL 1 MONTH) FROM monthly"
        trend_exprs = trend_sql("total_billed", "month", ["facility_id"], "ytd_billed")
        return f"""
            WITH monthly AS ({monthly_sql}), filled AS (
                SELECT * FROM monthly
                UNION ALL
                SELECT facility_id, explode(months), 0BD
                FROM (
                    SELECT *, ({month_spine_sql}) AS months FROM (SELECT DISTINCT facility_id FROM monthly)
                )
            )
            SELECT *, {", ".join(trend_exprs)}
            FROM (
                SELECT facility_id, claim_month AS month, CAST(sum(total_billed) AS DECIMAL(28, 2)) AS total_billed
                FROM filled GROUP BY 1, 2
            )
        """

    def _anchor(self, expression: str) -> str:
        # Without LIMIT, Spark merges these scalar subqueries into one struct, which prevents predicate pushdown.
        return f"(SELECT {expression} FROM {self.period_table} LIMIT 1)"

    def _month_up_to(self, end: str) -> str:
        start = f"trunc({end}, 'month')"
        return f"(claim_date >= {self._anchor(start)} AND claim_date <= {self._anchor(end)})"

    def _up_to_the_anchor(self) -> str:
        return f"claim_date <= {self._anchor('as_of_date')}"

    def _claims(
        self, measures: Sequence[str], by: Sequence[str], where: str, **dimensions: str
    ) -> str:
        extra_dimensions = [
            Dimension(name=name, display_name=name, expr=expr)
            for name, expr in dimensions.items()
        ]
        model = replace(
            LEDGER_MODEL, dimensions=(*LEDGER_MODEL.dimensions, *extra_dimensions)
        )
        return Summary("claims", model, measures, by).sql(self.tables, where)
