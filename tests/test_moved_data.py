"""How often the large fact table is sorted, shuffled and read."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spendlens.operators import mart, staging
from spendlens.operators.mart import mart_from_raw
from spendlens.operators.staging import latest_per_key
from spendlens.plans import audits, reports, warehouse
from spendlens.plans.warehouse import Warehouse, write_parts
from spendlens.schemas import AD, AD_GROUP, CAMPAIGN, FACT, SPECS
from spendlens.sources.tables import RawTables

DAY = dt.date(2024, 3, 1)


def loaded(day):
    return dt.datetime(2024, 3, day)


def fact(ad, clicks, day, city="Rome", row=1):
    return DAY, ad, "Italy", city, "Mobile", 100, clicks, 1, Decimal("2.50"), f"f{day}", row, loaded(day)


def write_tables(spark, root):
    """Two campaigns. Between the 10th and the 17th, ad 1 is restated in Rome and ad 3, delivering in Oslo, moves."""
    rows = {
        CAMPAIGN: [(1, "One", "Social", "c", 1, loaded(1)), (2, "Two", "Search", "c", 2, loaded(1))],
        AD_GROUP: [(10, 1, "a", "g", 1, loaded(1)), (20, 2, "b", "g", 2, loaded(1))],
        AD: [(1, 10, "x", "a", 1, loaded(1)), (2, 10, "y", "a", 2, loaded(1)), (3, 10, "z", "a", 3, loaded(1)), (3, 20, "z", "b", 1, loaded(15))],
        FACT: [fact(1, 5, 2), fact(2, 7, 2, row=2), fact(3, 1, 2, "Oslo", 3), fact(2, 4, 2, "Bari", 4), fact(1, 9, 17)],
    }
    for spec in SPECS:
        spark.createDataFrame(rows[spec], spec.raw_schema()).write.parquet(f"{root}/{spec.name}.parquet")


def plan(rows, capsys):
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out.splitlines()


def over_facts(lines):
    """The steps of a plan that the facts go through once they are read."""
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "impressions" in line)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    above, least = [], depth[scan]
    for i in range(scan, -1, -1):
        if depth[i] < least:
            above.append(lines[i])
            least = depth[i]
    return above


def test_raw_facts_are_sorted_only_after_their_shuffle(spark, tmp_path, capsys):
    write_tables(spark, tmp_path)
    lines = plan(latest_per_key(RawTables.read(spark, str(tmp_path)).fact, FACT), capsys)
    kinds = [kind for line in lines for kind in ("Exchange", "Sort ") if kind in line]
    assert kinds == ["Sort ", "Exchange"]


def test_joining_facts_with_their_ads_needs_no_further_shuffle(spark, tmp_path, capsys):
    write_tables(spark, tmp_path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan(mart_from_raw(RawTables.read(spark, str(tmp_path))), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("Exchange hashpartitioning" in line for line in over_facts(lines)) == 1


def test_merged_facts_are_shuffled_once(spark, tmp_path, capsys):
    write_tables(spark, tmp_path)
    raw = RawTables.read(spark, str(tmp_path)).fact
    merged = Warehouse(spark, str(tmp_path / "wh")).merge_rows(FACT, raw, loaded(20), "run")
    assert sum("Exchange" in line for line in plan(merged, capsys)) == 1
    assert sorted((r.ad_id, r.city, r.clicks, r.ym) for r in merged.collect()) == [
        (1, "Rome", 9, "2024-03"), (2, "Bari", 4, "2024-03"), (2, "Rome", 7, "2024-03"), (3, "Oslo", 1, "2024-03")
    ]


def test_a_merge_shuffles_only_facts_delivered_more_than_once(spark, tmp_path, capsys, monkeypatch):
    write_tables(spark, tmp_path)
    raw, wh = RawTables.read(spark, str(tmp_path)).fact, Warehouse(spark, str(tmp_path / "wh"))
    merged = wh.merge_rows(FACT, raw, loaded(20), "run")
    assert not any("Exchange hashpartitioning" in line for line in plan(merged, capsys))
    grouped = spark.read.parquet(*[f for f in merged.inputFiles() if "/latest-" in f])
    assert [(r.ad_id, r.city, r.clicks) for r in grouped.collect()] == [(1, "Rome", 9)]
    monkeypatch.setattr(warehouse, "BROADCAST_KEYS", 0)
    whole = wh.merge_rows(FACT, raw, loaded(20), "run")
    assert sorted(map(str, whole.collect())) == sorted(map(str, merged.collect())) and merged.count() == 4


def test_differences_between_loads_come_from_the_facts_that_can_differ(spark, tmp_path):
    write_tables(spark, tmp_path)
    found = audits.mart_diff_between_loads(spark, str(tmp_path))
    raw = RawTables.read(spark, str(tmp_path))
    whole = audits.mart_diff(mart_from_raw(raw.loaded_until(loaded(10))), mart_from_raw(raw.loaded_until(loaded(17))))
    rows = sorted((r.campaign_id, r.city, r.change_type, r.old_clicks, r.new_clicks) for r in found.collect())
    assert rows == [(1, "Oslo", "removed", 1, None), (1, "Rome", "changed", 12, 16), (2, "Oslo", "added", None, 1)]
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    files = [f for f in found.inputFiles() if "/facts-" in f]
    assert {r.city for r in spark.read.parquet(*files).collect()} == {"Rome", "Oslo"}


def test_facts_that_cannot_differ_are_left_out_before_any_shuffle(spark, tmp_path, capsys):
    write_tables(spark, tmp_path)
    facts = RawTables.read(spark, str(tmp_path)).fact
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = audits.facts_among(facts, facts.where("city = 'Oslo'").select("date", "city"), ["date", "city"])
        lines = plan(found, capsys)
        assert [r.ad_id for r in found.collect()] == [3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    early = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    assert any("Exchange hashpartitioning" in line for line in lines[:early])


def test_selected_campaigns_come_from_one_mart(spark, tmp_path):
    write_tables(spark, tmp_path)
    found = reports.campaign_selection_filter(spark, str(tmp_path))
    assert all("/mart-" in f for f in found.inputFiles())
    assert {(r.campaign_id, r.city) for r in found.collect()} == {(1, "Rome"), (1, "Bari"), (2, "Oslo")}


def test_the_mart_is_not_shuffled_to_select_campaigns(spark, tmp_path, capsys):
    write_tables(spark, tmp_path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan(reports.campaign_selection_filter(spark, str(tmp_path)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not any("SortMergeJoin" in line for line in lines)


def test_many_facts_are_dealt_to_many_tasks(spark, tmp_path, capsys, monkeypatch):
    write_tables(spark, tmp_path)
    monkeypatch.setattr(staging, "TASK_ROWS", 1)
    raw = RawTables.read(spark, str(tmp_path))
    lines = plan(mart_from_raw(raw), capsys)
    assert sum("Exchange hashpartitioning" in line and ", 6)" in line.replace(", REPARTITION", ")") for line in lines) == 1  # the facts' only shuffle
    assert {(r.campaign_id, r.city, r.clicks) for r in mart_from_raw(raw).collect()} == {(1, "Rome", 16), (1, "Bari", 4), (2, "Oslo", 1)}


def test_the_facts_of_one_busy_ad_are_dealt_to_many_tasks(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path)
    raw = RawTables.read(spark, str(tmp_path))
    many = spark.range(2000).selectExpr("id", "explode(array(1, 2)) AS delivery").selectExpr(
        "date_add(DATE'2024-03-01', CAST(id % 30 AS INT)) AS date", "1L AS ad_id", "'Italy' AS country", "concat('City ', id) AS city", "'Mobile' AS device",
        "10L AS impressions", "CAST(delivery AS LONG) AS clicks", "0L AS conversions", "CAST(1 AS DECIMAL(12,2)) AS cost", "'f' AS source_file",
        "2 * id + delivery AS file_row", "TIMESTAMP'2024-03-31 00:00:00' AS loaded_at")
    monkeypatch.setattr(staging, "TASK_ROWS", 200)
    dealt = []
    monkeypatch.setattr(mart, "latest_per_key", lambda *a, **b: dealt.append(latest_per_key(*a, **b)) or dealt[-1])
    found = mart_from_raw(replace(raw, fact=raw.fact.unionByName(many)))
    largest = next(d for d in dealt if "clicks" in d.columns).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 800
    total = found.where("city LIKE 'City%'").agg(F.count("*"), F.sum("clicks"), F.sum("total_spend")).first()
    assert tuple(total) == (2000, 4000, 2000)
    assert found.where("city = 'Rome' AND date < '2024-03-31'").agg(F.sum("clicks")).first()[0] == 16


def test_monthly_series_of_groups_read_the_facts_once(spark, tmp_path, capsys):
    write_tables(spark, tmp_path)
    for report in (reports.ytd_by_campaign_month, reports.spend_mom_by_channel_month):
        found = report(spark, str(tmp_path), as_of="2024-04-30")
        assert sum("FileScan" in line and "cost" in line for line in plan(found, capsys)) == 1
    found = reports.ytd_by_campaign_month(spark, str(tmp_path), as_of="2024-04-30").where("year_month >= '2024-02'")
    assert {(r.campaign_name, r.year_month, r.spend_ytd) for r in found.collect()} == {
        ("One", "2024-02", None), ("One", "2024-03", Decimal("7.50")), ("One", "2024-04", Decimal("7.50")),
        ("Two", "2024-02", None), ("Two", "2024-03", Decimal("2.50")), ("Two", "2024-04", Decimal("2.50")),
    }


def test_partitions_are_published_without_a_sort(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a: (seen.append(int(spark.conf.get(setting))), write(*a)))
    path = str(tmp_path / "months")
    rows = lambda n, first: spark.range(first, 12, 1, 2).selectExpr(f"id * {n} AS n", "CAST(id AS STRING) AS ym")
    write_parts(rows(1, 0), path, "ym")
    write_parts(rows(2, 6), path, "ym")
    assert min(seen) > 12 and spark.conf.get(setting) == before  # with none open at once, Spark sorts by partition
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4, 5, 12, 14, 16, 18, 20, 22]


def test_stored_tables_are_compressed_well_and_the_mart_needs_no_shuffle_by_ad(spark, tmp_path, monkeypatch, capsys):
    write_tables(spark, tmp_path)
    wh, marts, compute = Warehouse(spark, str(tmp_path / "wh")), [], warehouse.campaign_daily_mart
    warehouse.seed(wh, {s.name: RawTables.read(spark, str(tmp_path)).by_spec(s) for s in SPECS})
    monkeypatch.setattr(warehouse, "campaign_daily_mart", lambda *a, **b: marts.append(compute(*a, **b)) or marts[-1])
    found = wh.daily_refresh(loaded(20))
    assert {(r.campaign_id, r.city, r.clicks) for r in found.collect()} == {(1, "Rome", 16), (1, "Bari", 4), (2, "Oslo", 1)}
    assert all(".zstd." in f for rows in (wh.raw(FACT), wh.staging(FACT), found) for f in rows.inputFiles())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan(marts[0].select("*"), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("Exchange hashpartitioning" in line for line in over_facts(lines)) == 1


def test_more_ads_than_are_broadcast_give_the_same_mart(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path)
    raw = RawTables.read(spark, str(tmp_path))
    usual = sorted(map(str, mart_from_raw(raw).collect()))
    monkeypatch.setattr(mart, "BROADCAST_ADS", 0)
    assert sorted(map(str, mart_from_raw(raw).collect())) == usual
