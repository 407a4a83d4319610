"""SQL expressions for calendar attributes and strict timestamp parsing."""

from starmetrics.functions.sql import literal

MONTH_NAMES = "January February March April May June July August September October November December".split()

# Matches the yyyy-MM-dd HH:mm:ss format, excluding the invalid year 0000.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def calendar_attributes_sql(
    date_expr: str, fiscal_start_month: int = 1
) -> dict[str, str]:
    """Return SQL for each calendar attribute of ``date_expr``, keyed by column name.

    Days of the week start at Sunday = 1, weeks are ISO weeks, and a fiscal year is named for the calendar
    year in which it ends.
    """
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(f"a fiscal year cannot start in month {fiscal_start_month}")
    fiscal_date_expr = f"add_months({date_expr}, {(13 - fiscal_start_month) % 12})"
    return {
        "year": f"year({date_expr})",
        "quarter": f"quarter({date_expr})",
        "month_num": f"month({date_expr})",
        "month_name": f"element_at({literal(MONTH_NAMES)}, month({date_expr}))",
        "month_short": f"monthname({date_expr})",
        "day_of_month": f"day({date_expr})",
        "day_of_week": f"dayofweek({date_expr})",
        "day_name": f"date_format({date_expr}, 'EEEE')",
        "week_of_year": f"weekofyear({date_expr})",
        "quarter_label": f"concat('Q', quarter({date_expr}), ' ', year({date_expr}))",
        "month_year": f"concat(monthname({date_expr}), ' ', year({date_expr}))",
        "fiscal_year_num": f"year({fiscal_date_expr})",
        "fiscal_year": f"concat('FY', year({fiscal_date_expr}))",
        "fiscal_quarter": f"concat('FQ', quarter({fiscal_date_expr}))",
        "is_weekend": f"weekday({date_expr}) >= 5",
        "first_of_month": month_start_sql(date_expr),
        "last_of_month": f"last_day({date_expr})",
    }


def month_start_sql(date_expr: str) -> str:
    """Return SQL that truncates a date or timestamp to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def month_diff_sql(start_date: str, end_date: str) -> str:
    """Return SQL for the number of calendar months between two dates, ignoring the day of the month."""
    return f"(year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date})"


def strict_timestamp_sql(text: str) -> str:
    """Return SQL that parses ``text`` strictly as yyyy-MM-dd HH:mm:ss, yielding null if malformed or invalid.

    The result is a TIMESTAMP_NTZ, so it is unaffected by the session time zone and DST transitions.
    """
    return f"CASE WHEN {text} RLIKE {literal(_TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
