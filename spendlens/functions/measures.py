"""Report measures as Spark column expressions.

Every ratio divides sums; none averages row ratios. A ratio is null when its
numerator is null, and falls back to 0 when the denominator is 0 or null, so
spend without conversions reports a cost per acquisition of 0. Exact sums are
cast to double before dividing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schemas import MONEY, MONEY_TOTAL

# Largest magnitude that fits decimal(12,2) is 9,999,999,999.99.
MONEY_LIMIT = 10**10


def safe_divide(numerator: Column, denominator: Column, fallback: float | None = 0.0) -> Column:
    """``numerator / denominator`` as double, with a fallback for a 0 or null divisor."""
    return (
        F.when(numerator.isNull(), F.lit(None).cast("double"))
        .when(denominator.isNull() | (denominator == 0), F.lit(fallback).cast("double"))
        .otherwise(numerator.cast("double") / denominator.cast("double"))
    )


def checked_money(amount: Column) -> Column:
    """Narrow a spend sum to ``decimal(12,2)``, failing rather than truncating."""
    return F.when(
        F.abs(amount) >= F.lit(MONEY_LIMIT),
        F.raise_error(F.concat(F.lit("spend exceeds decimal(12,2): "), amount.cast("string"))),
    ).otherwise(amount.cast(MONEY))


def money_sum(column: str = "total_spend") -> Column:
    """Sum of a ``decimal(12,2)`` column, typed ``decimal(22,2)``."""
    return F.sum(column).cast(MONEY_TOTAL)


def count_sum(column: str) -> Column:
    return F.sum(column).cast("bigint")


# The four base totals over mart rows, named as the reports name them.
def base_totals() -> list[Column]:
    return [
        count_sum("impressions").alias("impressions"),
        count_sum("clicks").alias("clicks"),
        count_sum("conversions").alias("conversions"),
        money_sum("total_spend").alias("spend"),
    ]


def ctr(clicks="clicks", impressions="impressions") -> Column:
    return safe_divide(F.col(clicks), F.col(impressions))


def cvr(conversions="conversions", clicks="clicks") -> Column:
    return safe_divide(F.col(conversions), F.col(clicks))


def cpc(spend="spend", clicks="clicks") -> Column:
    return safe_divide(F.col(spend), F.col(clicks))


def cpa(spend="spend", conversions="conversions") -> Column:
    return safe_divide(F.col(spend), F.col(conversions))


def cpm(spend="spend", impressions="impressions") -> Column:
    return safe_divide(F.col(spend).cast("double") * 1000, F.col(impressions))


def change_ratio(current: Column, previous: Column) -> Column:
    """(current - previous) / previous, a null current counting as 0.

    Null when the previous value is null or 0, so an empty period after a
    non-empty one gives -1.
    """
    cur = F.coalesce(current.cast("double"), F.lit(0.0))
    prev = previous.cast("double")
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise((cur - prev) / prev)
