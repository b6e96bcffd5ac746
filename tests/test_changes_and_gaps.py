"""Change feeds, held-back rows, delivery gaps, the drill-down report and the published report, on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.operators import changes, reports
from spendlens.plans import audits, stateful
from spendlens.schemas import AD, AD_GROUP, CAMPAIGN, FACT, MART_SCHEMA

T0 = dt.datetime(2026, 1, 5, 2)
FEED = "change_no long, action string, is_update boolean, campaign_id long, campaign_name string, channel string, source_file string, file_row long, loaded_at timestamp"


def day(n):
    return dt.date(2026, 1, n)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Campaign 1 is given id 9 and campaign 2 goes and comes back; 3 is renamed twice; 5 is new; 6 is removed."""
    root = str(tmp_path_factory.mktemp("tables"))
    campaigns = [(1, "A", "Search"), (2, "B", "Search"), (3, "C", "Video"), (6, "F", "Video"), (None, "N", "Video")]
    feed = [
        (1, "DELETE", 1, "A", 1), (1, "INSERT", 9, "A", 1), (1, "INSERT", 9, "A", 1),
        (2, "DELETE", 2, "B", 2), (2, "INSERT", 8, "B", 2), (3, "DELETE", 8, "B", 2), (3, "INSERT", 2, "B", 2),
        (4, "DELETE", 3, "C", 3), (4, "INSERT", 3, "C2", 3), (5, "DELETE", 3, "C2", 3), (5, "INSERT", 3, "C3", 3),
        (6, "INSERT", 5, "E", 7), (7, "DELETE", 6, "F", 4), (8, "OTHER", 1, "X", 1),
    ]
    channels = {1: "Search", 2: "Search"}
    spark.createDataFrame([(n, a, True, i, name, channels.get(r, "Video"), "c.csv", r, T0) for n, a, i, name, r in feed], FEED).write.parquet(f"{root}/campaign_changes.parquet")
    fact = [
        (day(1), 4, "US", "Austin", "mobile", 10, 2, 1, Decimal("3.00")),
        (day(1), 5, "US", "Austin", "mobile", 10, 0, 0, Decimal("1.00")),
        (day(4), 4, "US", "Austin", "mobile", 0, 0, 0, None),
        (day(4), 7, "US", "Austin", "mobile", 5, 1, 0, Decimal("4.00")),
        (day(4), 99, "US", "Austin", "mobile", 5, 1, 0, Decimal("7.00")),
        (day(4), 7, None, "Austin", None, 5, 1, 0, Decimal("4.00")),
    ]
    for spec, values in ((CAMPAIGN, campaigns), (AD_GROUP, [(2, 1, "G"), (3, 2, "H")]), (AD, [(4, 2, "a"), (5, 2, "b"), (7, 3, "c")]), (FACT, fact)):
        frame = spark.createDataFrame([(*v, "c.csv", i, T0) for i, v in enumerate(values, 1)], spec.raw_schema())
        frame.write.parquet(f"{root}/{spec.name}.parquet")
    return root


def test_net_changes_keep_first_and_last_state(spark, tables):
    got = audits.net_campaign_changes(spark, tables)
    assert rows(got, "file_row", "action", "campaign_id", "campaign_name", "is_update") == [
        (1, "DELETE", 1, "A", True), (1, "INSERT", 9, "A", True), (3, "DELETE", 3, "C", True), (3, "INSERT", 3, "C3", True),
        (4, "DELETE", 6, "F", False), (7, "INSERT", 5, "E", False),
    ]
    part = audits.net_campaign_changes(spark, tables, after_change=2, up_to_change=4)
    assert rows(part, "file_row", "action", "campaign_id", "campaign_name") == [(2, "DELETE", 8, "B"), (2, "INSERT", 2, "B"), (3, "DELETE", 3, "C"), (3, "INSERT", 3, "C2")]


def test_a_merge_of_changes_leaves_the_old_id(spark, tables):
    now = dt.datetime(2026, 1, 7)
    got = stateful.staging_change_pairs_merge(spark, tables, now)
    assert rows(got, "campaign_id", "campaign_name") == [(2, "B"), (3, "C3"), (5, "E"), (9, "A")]
    assert {r.updated_at for r in got.collect()} == {now}


def test_impact_names_what_the_mart_would_lose(spark, tables):
    got = audits.campaign_rekey_impact(spark, tables)
    assert rows(got) == [(1, "A", [9], 1, 2, 3, Decimal("4.00")), (6, "F", [], 0, 0, 0, None)]


def test_drill_down_shares_add_up(spark, tables):
    from spendlens.plans.reports import hierarchy_performance

    got = {(r.level, r.id): r for r in hierarchy_performance(spark, tables).collect()}
    assert set(got) == {("campaign", 1), ("campaign", 2), ("ad_group", 2), ("ad_group", 3), ("ad", 4), ("ad", 5), ("ad", 7)}
    assert got["campaign", 1].spend == Decimal("4.00") and got["campaign", 1].spend_share == 0.5 and got["campaign", 1].parent_id is None
    assert got["ad", 4].spend_share == 0.75 and got["ad", 4].cpa == 3.0 and got["ad", 4].parent_id == 2 and got["ad", 4].name == "a"
    assert got["ad_group", 3].spend_share == 1.0 and got["ad_group", 3].ctr == 0.2


def test_gaps_lie_between_days_with_data(spark):
    data = [(day(d), c, "A", "S", "m", "US", "X", 1, 1, 0, Decimal(d)) for c, d in ((1, 2), (1, 3), (1, 6), (1, 7), (1, 9), (2, 5))]
    got = reports.delivery_gaps(spark.createDataFrame(data, MART_SCHEMA), "2026-01-31")
    assert rows(got) == [(1, "A", day(4), day(5), 2, Decimal("3.00")), (1, "A", day(8), day(8), 1, Decimal("7.00"))]
    assert rows(reports.delivery_gaps(spark.createDataFrame(data, MART_SCHEMA), "2026-01-08"), "gap_start") == [(day(4),)]


def test_refresh_label_cuts_seconds_and_stands_without_data(spark):
    now = dt.datetime(2026, 9, 5, 19, 9, 59, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert rows(reports.last_refreshed(spark.createDataFrame([], MART_SCHEMA), now)) == [("Last refreshed: 05 Sep 2026 17:09", None)]


def test_published_report_holds_every_visual(spark, tables):
    got = stateful.report_refresh(spark, tables, dt.datetime(2026, 1, 7, 6, 30))
    by_key = {(r.dataset, r.label_1, r.label_2, r.measure): r.value for r in got.collect()}
    assert len({k[0] for k in by_key}) == 12 and {r.last_refreshed for r in got.collect()} == {"Last refreshed: 07 Jan 2026 06:30"}
    assert by_key["kpi_totals", None, None, "total_spend"] == 8.0
    assert by_key["geo_conversions", "US", "Austin", "conversions"] == 1.0
    assert by_key["daily_trend", "2026-01-04", None, "clicks"] == 1.0


def test_profile_lists_every_column_also_without_rows(spark, tables, tmp_path):
    got = {(r.layer, r.table_name, r.column_name): r for r in stateful.warehouse_profile(spark, tables).collect()}
    assert got["raw", "dim_campaign", "campaign_id"].null_count == 1 and got["staging", "dim_campaign", "campaign_id"].row_count == 4
    assert all(r.null_count == 0 for r in got.values() if r.required)
    for spec in (CAMPAIGN, AD_GROUP, AD, FACT):
        spark.createDataFrame([], spec.raw_schema()).write.parquet(f"{tmp_path}/{spec.name}.parquet")
    empty = stateful.warehouse_profile(spark, str(tmp_path)).collect()
    assert {(r.layer, r.table_name, r.column_name) for r in empty} == set(got) and {r.row_count for r in empty} == {0}
