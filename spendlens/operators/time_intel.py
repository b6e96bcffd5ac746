"""Time intelligence over the mart: month-over-month, year-to-date, rolling.

Every measure here is evaluated on totals joined to a gap-free calendar, so
an empty month or day is a row with a null total rather than a missing row:
``lag`` then always reaches the previous calendar period and a 7-row frame
always spans 7 calendar days. Mart rows dated outside the calendar
(before 2020-01-01 or after ``as_of``) count in no time measure.

The mart is first reduced to one row per day or month (and group); windows
then run on that small result, so an unpartitioned window never sees fact
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.calendar import CALENDAR_START, as_date, date_spine
from spendlens.functions.measures import change_ratio
from spendlens.operators.slicers import in_calendar

MEASURE_TYPES = {
    "total_spend": "decimal(22,2)",
    "impressions": "bigint",
    "clicks": "bigint",
    "conversions": "bigint",
}


def _sum(measure: str) -> Column:
    return F.sum(measure).cast(MEASURE_TYPES[measure])


def calendar_rows(mart: DataFrame, as_of) -> DataFrame:
    return mart.where(in_calendar(F.col("date"), as_of))


def _months(as_of) -> Column:
    """The first days of all calendar months, as an array."""
    first, last = (as_date(d).replace(day=1) for d in (CALENDAR_START, as_of))
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))


def month_grid(spark: SparkSession, as_of) -> DataFrame:
    """Every calendar month."""
    grid = spark.range(1).select(F.explode(_months(as_of)).alias("month_start"))
    return grid.withColumn("year_month", F.date_format("month_start", "yyyy-MM"))


def monthly_totals(mart: DataFrame, as_of, measures) -> DataFrame:
    """Sums per calendar month, over mart rows inside the calendar."""
    return (
        calendar_rows(mart, as_of)
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(*[_sum(m).alias(m) for m in measures])
    )


def monthly_series(spark: SparkSession, mart: DataFrame, as_of, measures, by=()) -> DataFrame:
    """The gap-free month grid with each month's sums (null when empty), for every group of the mart.

    A group and its months' sums come from one aggregation, so that the mart is computed once.
    """
    by = list(by)
    if not by:
        return month_grid(spark, as_of).join(F.broadcast(monthly_totals(mart, as_of, measures)), "month_start", "left")
    month = F.when(in_calendar(F.col("date"), as_of), F.trunc("date", "month")).alias("_month")
    totals = mart.groupBy(*by, month).agg(*[_sum(m).alias(m) for m in measures])
    entry = F.when(F.col("_month").isNotNull(), F.struct("_month", F.struct(*measures)))
    groups = totals.groupBy(*by).agg(F.map_from_entries(F.collect_list(entry)).alias("_sums"))
    each = F.transform(_months(as_of), lambda m: F.struct(m.alias("month_start"), F.try_element_at(F.col("_sums"), m).alias("sums")))
    return groups.select(*by, F.explode(each).alias("_m")).select(
        *by, "_m.month_start", F.date_format("_m.month_start", "yyyy-MM").alias("year_month"), *[F.col(f"_m.sums.{m}").alias(m) for m in measures]
    )


def month_over_month(
    spark: SparkSession, mart: DataFrame, as_of, measure: str, by=(), name: str | None = None
) -> DataFrame:
    """Each month's sum, the previous month's, and the change as a fraction."""
    name = name or measure
    series = monthly_series(spark, mart, as_of, [measure], by)
    w = Window.partitionBy(*by).orderBy("month_start")
    prev = F.lag(measure).over(w)
    return series.select(
        *by,
        "year_month",
        F.col(measure).alias(name),
        prev.alias(f"prev_{name}"),
        change_ratio(F.col(measure), prev).alias(f"{name}_mom"),
    )


def year_to_date(spark: SparkSession, mart: DataFrame, as_of, measures, by=()) -> DataFrame:
    """Running sums from 1 January through each month's end.

    Months without rows carry the running value; a value is null while its
    year has no non-null input yet.
    """
    series = monthly_series(spark, mart, as_of, measures, by)
    w = (
        Window.partitionBy(*by, F.year("month_start"))
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.select(
        *by,
        "year_month",
        *[F.sum(m).over(w).cast(MEASURE_TYPES[m]).alias(f"{m}_ytd") for m in measures],
    )


def daily_series(spark: SparkSession, mart: DataFrame, as_of, measures) -> DataFrame:
    """Every calendar date with its sums, null on days without rows."""
    totals = calendar_rows(mart, as_of).groupBy("date").agg(*[_sum(m).alias(m) for m in measures])
    return date_spine(spark, as_of).join(totals, "date", "left")


def day_over_month(spark: SparkSession, mart: DataFrame, as_of, measure: str = "total_spend") -> DataFrame:
    """Each day against the same day one month earlier.

    ``add_months`` maps a day missing in the shorter month to that month's
    last day, so 31 March compares with the end of February.
    """
    series = daily_series(spark, mart, as_of, [measure])
    prev = series.select(F.col("date").alias("prev_date"), F.col(measure).alias("prev"))
    return (
        series.withColumn("prev_date", F.add_months("date", -1))
        .join(prev, "prev_date", "left")
        .select(
            "date",
            F.col(measure).alias("spend"),
            F.col("prev").alias("prev_spend"),
            change_ratio(F.col(measure), F.col("prev")).alias("spend_mom"),
        )
    )


def rolling_average_by(mart: DataFrame, as_of, by: list[str], measures, days: int = 7) -> DataFrame:
    """Mean of each group's non-null daily totals over the last ``days`` calendar days.

    Each day's total is handed on to the days whose frame it lies in, and these are averaged. So
    days without data need no calendar for every group, and a group with much data is spread over tasks by day.
    There is a row for every day on which some measure has an average.
    """
    daily = calendar_rows(mart, as_of).groupBy(*by, "date").agg(*[_sum(m).alias(m) for m in measures])
    until = F.least(F.date_add("date", days - 1), F.lit(as_date(as_of)))
    framed = daily.withColumn("date", F.explode(F.sequence("date", until)))
    names = [f"{m}_avg_{days}d" for m in measures]
    found = framed.groupBy(*by, "date").agg(*[F.avg(F.col(m).cast("double")).alias(name) for m, name in zip(measures, names)])
    return found.where(F.coalesce(*names).isNotNull())


def rolling_average(spark: SparkSession, mart: DataFrame, as_of, measures, days: int = 7) -> DataFrame:
    """Mean of the non-null daily totals over the last ``days`` calendar days.

    The spine has every date, so a frame of ``days`` rows is exactly that
    many calendar days; days without rows are null and skipped by ``avg``,
    days with a total of 0 count.
    """
    series = daily_series(spark, mart, as_of, measures)
    w = Window.orderBy("date").rowsBetween(-(days - 1), Window.currentRow)
    return series.select(
        "date", *[F.avg(F.col(m).cast("double")).over(w).alias(f"{m}_avg_{days}d") for m in measures]
    )
