"""The warehouse's reporting calendar and date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import (
    date_key,
    date_literal,
    sunday_week_of_year,
    utc_day,
)
from starforge.operators.rows import create_single_row_df

DAY_ATTRIBUTES = (
    "CAST(dayofweek(full_date) AS BIGINT) AS day_of_week",
    "date_format(full_date, 'EEEE') AS day_name",
    "CAST(dayofmonth(full_date) AS BIGINT) AS day_of_month",
    "CAST(dayofyear(full_date) AS BIGINT) AS day_of_year",
    f"{sunday_week_of_year('full_date')} AS week_of_year",
    "CAST(month(full_date) AS BIGINT) AS month_number",
    "date_format(full_date, 'MMMM') AS month_name",
    "CAST(quarter(full_date) AS BIGINT) AS quarter_number",
    "CAST(year(full_date) AS BIGINT) AS year_number",
    "dayofweek(full_date) IN (1, 7) AS is_weekend",
)


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(f"{self} ends before it starts")

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether a date is in the period."""
        return f"({date_expr} BETWEEN {date_literal(self.first_day)} AND {date_literal(self.last_day)})"

    def day_of(self, timestamp: str) -> str:
        """Return SQL for a timestamp's UTC date, or null if it is outside the period."""
        date_expr = utc_day(timestamp)
        return f"if({self.holds(date_expr)}, {date_expr}, NULL)"

    def days(self) -> str:
        """Return SQL for an array of all dates in the period."""
        return (
            f"sequence({date_literal(self.first_day)}, {date_literal(self.last_day)})"
        )


DEFAULT_CALENDAR = Period(date(2020, 1, 1), date(2020, 12, 31))


def dim_date(spark: SparkSession, calendar: Period) -> DataFrame:
    """Build the date dimension with one row per calendar day. Weeks start on Sunday (day 1)."""
    dates = create_single_row_df(spark, f"explode({calendar.days()}) AS full_date")
    return dates.selectExpr(
        f"{date_key('full_date')} AS date_key", "full_date", *DAY_ATTRIBUTES
    )
