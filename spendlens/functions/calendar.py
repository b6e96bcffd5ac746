"""The report calendar: one row per day from 2020-01-01 through ``as_of``.

Weeks start on Sunday and week 1 is the week holding 1 January, so week
numbers run to 53 or 54. The weekend flag marks the last two days of that
week, Friday and Saturday. Names are English.

The calendar has one row per day, so its size is fixed by its two bounds,
not by the data: about 2,600 rows for seven years. That bound is what lets
joins broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2020, 1, 1)

CALENDAR_COLUMNS = (
    "year",
    "quarter",
    "month_number",
    "month_name",
    "week_number",
    "day_name",
    "year_month",
    "is_weekend",
)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, as_of, start=CALENDAR_START) -> DataFrame:
    """Every date from ``start`` through ``as_of``, both included."""
    first, last = as_date(start), as_date(as_of)
    days = (last - first).days + 1
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )


def week_number(d: Column) -> Column:
    """Week of year with Sunday-first weeks; week 1 holds 1 January."""
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("bigint")


def calendar_attributes(d: Column) -> dict[str, Column]:
    """The eight calendar columns of a date, as named expressions."""
    return {
        "year": F.year(d).cast("bigint"),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "month_number": F.month(d).cast("bigint"),
        "month_name": F.date_format(d, "MMMM"),
        "week_number": week_number(d),
        "day_name": F.date_format(d, "EEEE"),
        "year_month": F.date_format(d, "yyyy-MM"),
        # dayofweek is 1 for Sunday through 7 for Saturday.
        "is_weekend": F.dayofweek(d) >= 6,
    }


def date_dimension(spark: SparkSession, as_of, start=CALENDAR_START) -> DataFrame:
    """The calendar table: ``date`` plus the eight attributes."""
    spine = date_spine(spark, as_of, start)
    return spine.withColumns(calendar_attributes(F.col("date")))


def month_spine(spark: SparkSession, as_of, start=CALENDAR_START) -> DataFrame:
    """One row per calendar month: ``month_start`` and ``year_month``."""
    first, last = as_date(start).replace(day=1), as_date(as_of).replace(day=1)
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    return spark.range(0, max(months, 0), numPartitions=1).select(
        F.add_months(F.lit(first), F.col("id").cast("int")).alias("month_start")
    ).withColumn("year_month", F.date_format("month_start", "yyyy-MM"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
