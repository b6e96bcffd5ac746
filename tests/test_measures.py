"""Measures and time intelligence on a small hand-made mart."""

import datetime as dt
from decimal import Decimal

import pytest

from spendlens.operators import reports as R
from spendlens.operators import time_intel as TI
from spendlens.operators.slicers import Slicers, apply_slicers
from spendlens.schemas import MART_SCHEMA

ROWS = [
    ("2023-12-31", 1, "Alpha", "Search", "Mobile", "Canada", "Toronto", 1000, 100, 10, "100.00"),
    ("2024-01-01", 1, "Alpha", "Search", "Mobile", "Canada", "Toronto", 2000, 40, 4, "50.00"),
    ("2024-01-01", 2, "Beta", "Social", "Desktop", "Canada", "London", 500, 20, 0, "150.00"),
    ("2024-01-07", 3, "Gamma", "Social", "Mobile", "UK", "London", 100, 0, 0, "30.00"),
    ("2024-01-31", 4, "Kappa", "Display", "Tablet", "UK", "Leeds", 0, 0, 0, "20.00"),
    ("2024-02-29", 5, "Sigma", "Search", "Desktop", "Canada", "Toronto", 400, 30, 6, "10.00"),
    ("2024-03-31", 6, "Zeta", "Video", "Mobile", "UK", "London", 200, 10, 1, "5.00"),
    ("2024-05-01", 7, "Gamma", "Video", "Mobile", "Canada", "Toronto", 800, 50, 4, "10.00"),
    ("2024-05-01", 8, "Eta", "Video", "Mobile", "Canada", "Toronto", 0, 0, 0, "1.00"),
    ("2024-05-02", 9, "Theta", "Email", "Mobile", "Canada", "Toronto", None, None, None, None),
]
AS_OF = dt.date(2024, 5, 31)


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (dt.date.fromisoformat(d), *rest[:9], Decimal(rest[9]) if rest[9] else None)
        for d, *rest in ROWS
    ]
    return spark.createDataFrame(rows, MART_SCHEMA)


def test_totals_and_ratios(mart):
    t = R.kpi_totals(mart).first()
    assert (t.total_impressions, t.total_clicks, t.total_conversions) == (5000, 250, 25)
    assert t.total_spend == Decimal("376.00")
    r = R.kpi_ratios(mart).first()
    assert r.ctr == pytest.approx(0.05) and r.cvr == pytest.approx(0.1)
    assert r.cpc == pytest.approx(1.504) and r.cpa == pytest.approx(15.04)
    kappa = R.measures_by_campaign(mart).where("campaign_name = 'Kappa'").first()
    assert (kappa.ctr, kappa.cvr, kappa.cpc, kappa.cpa, kappa.cpm) == (0.0, 0.0, 0.0, 0.0, 0.0)


def test_month_over_month_and_ytd(spark, mart):
    mom = {r.year_month: r for r in TI.month_over_month(spark, mart, AS_OF, "total_spend", name="spend").collect()}
    assert mom["2024-01"].spend_mom == pytest.approx(1.5)
    assert mom["2024-02"].spend_mom == pytest.approx(-0.96)
    assert mom["2024-04"].spend is None and mom["2024-04"].spend_mom == pytest.approx(-1.0)
    assert mom["2024-05"].spend_mom is None
    ytd = {r.year_month: r for r in TI.year_to_date(spark, mart, AS_OF, ["total_spend", "clicks"]).collect()}
    assert ytd["2024-03"].total_spend_ytd == Decimal("265.00") and ytd["2024-04"].clicks_ytd == 100
    assert ytd["2020-01"].total_spend_ytd is None


def test_rolling_and_day_shift(spark, mart):
    roll = {r.date: r for r in TI.rolling_average(spark, mart, AS_OF, ["clicks", "conversions"]).collect()}
    assert roll[dt.date(2024, 1, 1)].clicks_avg_7d == pytest.approx(80.0)
    assert roll[dt.date(2024, 1, 6)].conversions_avg_7d == pytest.approx(7.0)
    assert roll[dt.date(2024, 1, 7)].clicks_avg_7d == pytest.approx(30.0)
    assert roll[dt.date(2024, 1, 8)].clicks_avg_7d == pytest.approx(0.0)
    assert roll[dt.date(2024, 1, 14)].clicks_avg_7d is None
    day = {r.date: r for r in TI.day_over_month(spark, mart, AS_OF).collect()}
    assert day[dt.date(2024, 3, 31)].spend_mom == pytest.approx(-0.5)


def test_rank_ties_and_title(mart):
    ranks = {r.campaign_name: r.spend_rank for r in R.campaign_spend_rank(mart).collect()}
    assert ranks == {"Alpha": 1, "Beta": 1, "Gamma": 2, "Kappa": 3, "Sigma": 4, "Zeta": 5, "Eta": 6, "Theta": 7}
    assert R.top_campaigns(mart, 5).count() == 6
    assert R.channel_title(mart, None).first().title == "All Channels"
    one = Slicers.of(channel=["Social"])
    assert R.channel_title(apply_slicers(mart, one, AS_OF), one).first().title == "Channel: Social"
    two = Slicers.of(channel=["Social", "Video"])
    assert R.channel_title(apply_slicers(mart, two, AS_OF), two).first().title == "Channel: Multiple"


def test_year_slicer_keeps_time_measures(spark, mart):
    card = R.spend_mom_card(spark, mart, AS_OF, Slicers.of(year=[2024], month_name=["January"])).first()
    assert card.current_spend == Decimal("250.00") and card.previous_spend == Decimal("100.00")
    assert card.spend_mom == pytest.approx(1.5)
