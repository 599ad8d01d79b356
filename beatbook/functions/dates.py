"""Date and time helpers for ``TIMESTAMP_NTZ`` values. Results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    dayofmonth,
    lit,
    month,
    quarter,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROSECOND = timedelta(microseconds=1)

# Maps each SQL UDF to the built-in function it wraps.
SQL_FUNCTIONS = {"get_year": "year", "get_month": "month", "get_quarter": "quarter"}


def timestamp_literal(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_parts(moment: Column | str) -> dict[str, Column]:
    """Extract the year, month, day and quarter of a timestamp. All are null if the timestamp is null."""
    return {
        "year": year(moment),
        "month": month(moment),
        "day": dayofmonth(moment),
        "quarter": quarter(moment),
    }


def month_start(moment: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(moment).cast("date"), "month")


def month_number(moment: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(moment) * 12 + month(moment) - 1


def period_label(year_col: str = "year", month_col: str = "month") -> Column:
    """Format a chart label such as ``2016-3``. Rows with a null year and month get ``-``."""
    return concat_ws(
        "", col(year_col).cast("string"), lit("-"), col(month_col).cast("string")
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def epoch_micros(moment: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, treating every day as 24 hours."""
    return call_function(
        "div", moment - timestamp_literal(datetime(1970, 1, 1)), lit(MICROSECOND)
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``get_year``, ``get_month`` and ``get_quarter`` as SQL UDFs. Spark inlines their bodies."""
    for name, builtin_name in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(moment TIMESTAMP_NTZ) RETURNS INT RETURN {builtin_name}(moment)"
        )
