"""Report-wide filters: slicers, a campaign selection and hierarchy selection.

Slicer values match exactly (case and spaces count) and a null never
matches. Values within one slicer are alternatives; different slicers must
all hold. Year and month name come from the calendar, so a row dated outside
the calendar fails any year or month-name slicer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.calendar import CALENDAR_START, as_date


@dataclass(frozen=True)
class Slicers:
    year: tuple | None = None
    month_name: tuple | None = None
    channel: tuple | None = None
    device: tuple | None = None
    country: tuple | None = None
    extra: dict = field(default_factory=dict)

    @classmethod
    def of(cls, **lists) -> Slicers:
        return cls(**{k: (tuple(v) if v is not None else None) for k, v in lists.items()})

    @property
    def date_sliced(self) -> bool:
        return self.year is not None or self.month_name is not None

    def without_dates(self) -> Slicers:
        return Slicers(None, None, self.channel, self.device, self.country)


def in_calendar(date: Column, as_of, start=CALENDAR_START) -> Column:
    return date.between(F.lit(as_date(start)), F.lit(as_date(as_of)))


def calendar_year(date: Column, as_of) -> Column:
    return F.when(in_calendar(date, as_of), F.year(date).cast("bigint"))


def calendar_month_name(date: Column, as_of) -> Column:
    return F.when(in_calendar(date, as_of), F.date_format(date, "MMMM"))


def _member(value: Column, allowed) -> Column:
    allowed = [v for v in allowed if v is not None]
    if not allowed:
        return F.lit(False)
    return value.isNotNull() & value.isin(*allowed)


def slicer_predicate(slicers: Slicers | None, as_of=None, date_col: str = "date") -> Column:
    """The row condition of a slicer state; true when nothing is sliced."""
    if slicers is None:
        return F.lit(True)
    conds = []
    d = F.col(date_col)
    if slicers.year is not None:
        conds.append(_member(calendar_year(d, as_of), [int(y) for y in slicers.year]))
    if slicers.month_name is not None:
        conds.append(_member(calendar_month_name(d, as_of), slicers.month_name))
    for name in ("channel", "device", "country"):
        values = getattr(slicers, name)
        if values is not None:
            conds.append(_member(F.col(name), values))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def apply_slicers(mart: DataFrame, slicers: Slicers | None, as_of=None) -> DataFrame:
    """Mart rows kept by every given slicer, unchanged."""
    if slicers is None or all(
        getattr(slicers, n) is None for n in ("year", "month_name", "channel", "device", "country")
    ):
        return mart
    if slicers.date_sliced and as_of is None:
        raise ValueError("year and month_name slicers need the calendar's as_of date")
    return mart.where(slicer_predicate(slicers, as_of))


def campaign_filter(mart: DataFrame, campaign_ids) -> DataFrame:
    """Mart rows of the selected campaigns; an empty selection selects nothing."""
    ids = [int(i) for i in campaign_ids if i is not None]
    if not ids:
        return mart.where(F.lit(False))
    return mart.where(F.col("campaign_id").isin(*ids))


def hierarchy_filter(ad_group: DataFrame, ad: DataFrame, campaign_ids) -> DataFrame:
    """Staging ads whose group belongs to one of the selected campaigns."""
    ids = [int(i) for i in campaign_ids if i is not None]
    groups = ad_group.select("ad_group_id", "campaign_id").where(
        F.col("campaign_id").isin(*ids) if ids else F.lit(False)
    )
    return ad.select("ad_id", "ad_group_id", "ad_name").join(groups, "ad_group_id").select(
        "ad_id", "ad_group_id", "campaign_id", "ad_name"
    )
