"""Shared inputs of the report jobs: the raw tables, the mart and the report date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.calendar import CALENDAR_START, as_date, utc_date
from spendlens.operators.mart import mart_from_raw
from spendlens.sources.tables import RawTables


def latest_load_date(raw: RawTables) -> dt.date:
    """The UTC date of the latest fact load: the data's own 'today'. Without any load, the calendar's first day."""
    return raw.fact.agg(utc_date(F.max("loaded_at")).alias("d")).first()["d"] or CALENDAR_START


def latest_load(raw: RawTables) -> dt.datetime:
    return raw.fact.agg(F.max("loaded_at").alias("t")).first()["t"]


def report_inputs(spark: SparkSession, root: str, as_of=None) -> tuple[RawTables, DataFrame, dt.date]:
    """Raw tables, the mart rebuilt from them, and the calendar's last day.

    Without ``as_of`` the calendar ends on the day of the latest load, as a
    report refreshed right after that load would see it.
    """
    raw = RawTables.read(spark, root)
    day = as_date(as_of) if as_of is not None else latest_load_date(raw)
    return raw, mart_from_raw(raw), day
