"""Calendar dimensions generated at query time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame

from starmetrics.functions.dates import calendar_attributes_sql
from starmetrics.functions.sql import literal
from starmetrics.sources.tables import Tables


@dataclass(frozen=True)
class Calendar:
    """A date dimension with the given attributes and one row per ``date_key`` in an inclusive date range."""

    BASIC: ClassVar = (
        "year",
        "quarter",
        "month_num",
        "month_name",
        "month_short",
        "day_of_month",
        "day_of_week",
        "day_name",
        "week_of_year",
    )

    name: str
    first_day: date
    last_day: date
    attributes: Sequence[str]
    fiscal_start_month: int = 1

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"calendar {self.name!r} ends before it starts")

    def frame(self, tables: Tables) -> DataFrame:
        return tables.spark.sql(self.sql(tables))

    def sql(self, tables: Tables) -> str:
        num_days = (self.last_day - self.first_day).days + 1
        dates_sql = f"SELECT date_add({literal(self.first_day)}, CAST(id AS INT)) AS date_key FROM range({num_days})"
        columns = ["date_key", *self.columns_sql("date_key", self.attributes)]
        return f"SELECT {', '.join(columns)} FROM ({dates_sql})"

    def covers_sql(self, date_col: str) -> str:
        """Return a predicate for the calendar's date range. Unlike a join, it can be pushed down to the scan."""
        return (
            f"{date_col} BETWEEN {literal(self.first_day)} AND {literal(self.last_day)}"
        )

    def columns_sql(self, date_col: str, attributes: Sequence[str]) -> list[str]:
        """Return select expressions that derive the given calendar attributes from ``date_col``."""
        attribute_exprs = calendar_attributes_sql(date_col, self.fiscal_start_month)
        return [f"{attribute_exprs[name]} AS {name}" for name in attributes]
