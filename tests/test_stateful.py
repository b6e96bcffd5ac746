"""Loads, merges and streams on small hand-made deliveries, also when a run fails halfway."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from spendlens.operators.changes import apply_rekey, apply_update
from spendlens.operators.mart import campaign_daily_mart, mart_from_raw
from spendlens.operators.staging import latest_per_key
from spendlens.plans import stateful
from spendlens.plans.warehouse import Warehouse
from spendlens.schemas import AD, AD_GROUP, CAMPAIGN, FACT, LANDED_SCHEMA, MART_COLUMNS
from spendlens.session import new_work_dir
from spendlens.sources.tables import RawTables

T0 = dt.datetime(2026, 1, 5, 6)
T1 = dt.datetime(2026, 1, 6, 6)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_work_dir(spark, "test"))


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def load(warehouse, spec, batch, *values, at=T0):
    records = [(*v, f"{batch}.csv", i, at) for i, v in enumerate(values, 1)]
    warehouse.append_batch(warehouse.raw_path(spec), warehouse.spark.createDataFrame(records, spec.raw_schema()), batch)


def fact(ad, clicks, day=1, cost="1.50"):
    return (None if day is None else dt.date(2026, 1, day), ad, "US", "Austin", "mobile", 10, clicks, 0, Decimal(cost))


def hierarchy(warehouse):
    load(warehouse, CAMPAIGN, "c1", (1, "Old name", "Search"))
    load(warehouse, AD_GROUP, "g1", (2, 1, "Group"))
    load(warehouse, AD, "a1", (3, 2, "Ad"))


def landed(spark, path, *lines, first=1):
    return spark.createDataFrame([(path, T0, i, line) for i, line in enumerate(lines, first)], LANDED_SCHEMA)


HEADER = "campaign_id,campaign_name,channel"
PATH = "dim_campaign/2026/01/05/"


def test_a_load_that_failed_before_its_log_is_finished_first(spark, warehouse, monkeypatch):
    first = landed(spark, PATH + "a.csv", HEADER, "1,One,Search", "2,Two,Search")
    append = Warehouse.append_batch

    def failing(self, path, *rest, **more):
        if path.endswith("load_log"):
            raise RuntimeError("stopped")
        append(self, path, *rest, **more)

    monkeypatch.setattr(Warehouse, "append_batch", failing)
    with pytest.raises(RuntimeError):
        warehouse.load_files(first, CAMPAIGN, T1)
    monkeypatch.undo()
    both = first.unionByName(landed(spark, PATH + "b.csv", HEADER, "3,Three,Search"))
    for _ in range(2):
        warehouse.load_files(both, CAMPAIGN, T1)
        assert rows(warehouse.raw(CAMPAIGN), "campaign_id") == [(1,), (2,), (3,)]


def test_loads_with_the_same_time_are_all_merged(warehouse):
    load(warehouse, CAMPAIGN, "one", (1, "One", "Search"))
    assert warehouse.refresh_staging(CAMPAIGN, T1)
    load(warehouse, CAMPAIGN, "two", (2, "Two", "Search"))
    assert warehouse.refresh_staging(CAMPAIGN, T1)
    assert not warehouse.refresh_staging(CAMPAIGN, T1)
    assert rows(warehouse.staging(CAMPAIGN), "campaign_id") == [(1,), (2,)]


def test_a_batch_without_a_usable_fact_does_not_stop_later_ones(warehouse):
    hierarchy(warehouse)
    load(warehouse, FACT, "bad", fact(3, 1, day=None))
    assert warehouse.daily_refresh(T1).count() == 0
    load(warehouse, FACT, "good", fact(3, 4))
    assert rows(warehouse.daily_refresh(T1), "campaign_name", "clicks") == [("Old name", 4)]


@pytest.mark.parametrize("step", ["campaign", "ad_group", "ad", "fact", "mart"])
def test_the_mart_follows_a_rename_after_a_failure(warehouse, step):
    hierarchy(warehouse)
    load(warehouse, FACT, "f1", fact(3, 4))
    warehouse.daily_refresh(T0)
    load(warehouse, CAMPAIGN, "c2", (1, "New name", "Search"), at=T1)
    with pytest.raises(RuntimeError):
        warehouse.daily_refresh(T1, fail_before=step)
    assert rows(warehouse.daily_refresh(T1), "campaign_name", "clicks") == [("New name", 4)]


def test_a_replayed_stream_batch_changes_nothing(spark, warehouse):
    facts = spark.createDataFrame([(*fact(3, 4), "f.csv", 1, T0)], FACT.raw_schema())
    warehouse.merge_fact_batch(facts.limit(0), T0, "0")
    warehouse.merge_fact_batch(facts, T0, "1")
    before = warehouse.staging(FACT).collect()
    warehouse.merge_fact_batch(facts, T1, "1")
    assert len(before) == 1 and warehouse.staging(FACT).collect() == before


def test_a_rekeyed_campaign_leaves_its_old_id(warehouse):
    load(warehouse, CAMPAIGN, "c", (1, "Moved", "Search"), (2, "Other", "Social"))
    warehouse.refresh_staging(CAMPAIGN, T0)
    pairs = apply_rekey(warehouse, "Moved", 7)
    assert rows(pairs, "action", "campaign_id") == [("DELETE", 1), ("INSERT", 7)]
    assert rows(warehouse.raw(CAMPAIGN), "campaign_id") == [(2,), (7,)]
    warehouse.refresh_staging(CAMPAIGN, T1)
    assert rows(warehouse.staging(CAMPAIGN), "campaign_id", "campaign_name") == [(2, "Other"), (7, "Moved")]
    apply_rekey(warehouse, "Moved", 8)
    apply_rekey(warehouse, "Moved", 7)
    warehouse.refresh_staging(CAMPAIGN, T1)
    assert rows(warehouse.staging(CAMPAIGN), "campaign_id", "campaign_name") == [(2, "Other"), (7, "Moved")]


def test_refresh_of_given_tables_gives_the_full_mart(spark, root):
    assert rows(stateful.daily_refresh(spark, root), *MART_COLUMNS) == rows(mart_from_raw(RawTables.read(spark, root)), *MART_COLUMNS)


def test_streamed_facts_equal_a_batch_merge(spark, root):
    assert rows(stateful.stream_fact_upsert(spark, root), *FACT.columns) == rows(latest_per_key(RawTables.read(spark, root).fact, FACT), *FACT.columns)


@pytest.mark.parametrize("job", ["ingest_fact_files", "ingest_restart_backfill", "bulk_load_files", "files_to_mart", "stream_campaign_daily_totals", "raw_key_update"])
def test_jobs_give_no_row_twice(spark, root, job):
    out = getattr(stateful, job)(spark, root)
    assert out.count() == out.distinct().count()


def test_a_fact_merge_reads_the_touched_months_only(warehouse, capsys):
    hierarchy(warehouse)
    february = (dt.date(2026, 2, 3), *fact(3, 9)[1:])
    load(warehouse, FACT, "f1", fact(3, 4), february)
    warehouse.refresh_staging(FACT, T0)
    late = warehouse.spark.createDataFrame([(*fact(3, 5), "g.csv", 1, T1)], FACT.raw_schema())
    merged = warehouse.merge_rows(FACT, late, T1, "run")
    merged.explain()
    assert "PartitionFilters: [isnotnull(ym" in (plan := capsys.readouterr().out) and "= 2026-01)" in plan
    assert rows(merged, "clicks", "ym") == [(5, "2026-01")]
    load(warehouse, FACT, "f2", fact(3, 5), at=T1)
    warehouse.refresh_staging(FACT, T1)
    assert rows(warehouse.staging(FACT), "clicks", "updated_at") == [(5, T1), (9, T0)]


def test_corrected_rows_reach_staging(warehouse):
    load(warehouse, FACT, "f1", fact(3, 40), fact(3, 4, day=2), (*fact(3, 5, day=3)[:5], None, 7, 0, Decimal("1.00")))
    load(warehouse, FACT, "f2", fact(4, 4), at=T1)
    warehouse.refresh_staging(FACT, T0)
    swap = {"impressions": "clicks", "clicks": "impressions"}
    _, listed = apply_update(warehouse, FACT, "clicks > impressions", swap)
    assert rows(listed, "source_file", "file_row", "column_name", "old_value", "new_value") == [("f1.csv", 1, "clicks", "40", "10"), ("f1.csv", 1, "impressions", "10", "40")]
    assert apply_update(warehouse, FACT, "clicks > impressions", swap)[1].count() == 0
    apply_update(warehouse, FACT, "ad_id = 4", {"date": "date'2026-03-01'"})
    warehouse.refresh_staging(FACT, T1)
    staged = {(r.ad_id, r.date.month, r.date.day): (r.impressions, r.clicks) for r in warehouse.staging(FACT).collect()}
    assert staged == {(3, 1, 1): (40, 10), (3, 1, 2): (10, 4), (3, 1, 3): (None, 7), (4, 3, 1): (10, 4)}
    apply_update(warehouse, FACT, "ad_id = 4", {"date": "null"})
    warehouse.refresh_staging(FACT, T1)
    assert warehouse.staging(FACT).count() == 3
    with pytest.raises(ValueError):
        apply_update(warehouse, FACT, "true", {"loaded_at": "null"})


@pytest.mark.parametrize("step", ["work", "changes", "staged", "_publish"])
def test_a_correction_that_fails_loses_no_row(warehouse, monkeypatch, step):
    load(warehouse, CAMPAIGN, "c1", (1, "Moved", "Search"), (2, "Other", "Social"))
    load(warehouse, CAMPAIGN, "c2", (3, "Third", "Social"))
    publish, record, path = Warehouse._publish, Warehouse._record, Warehouse.path

    def failing(original):
        def stop(self, *args, **more):
            if original is not publish and step not in args[:3]:
                return original(self, *args, **more)
            if original is publish:  # half of the table is gone when the write stops
                self.raw(CAMPAIGN).limit(0).write.mode("overwrite").parquet(path(self, "raw", CAMPAIGN.name, "_batch=c1"))
            raise RuntimeError("stopped")

        return stop

    for original in ([publish] if step == "_publish" else [record, path]):
        monkeypatch.setattr(Warehouse, original.__name__, failing(original))
    with pytest.raises(RuntimeError):
        apply_rekey(warehouse, "Moved", 7)
    monkeypatch.undo()
    apply_rekey(warehouse, "Moved", 7)
    warehouse.refresh_staging(CAMPAIGN, T1)
    assert rows(warehouse.staging(CAMPAIGN), "campaign_id", "campaign_name") == [(2, "Other"), (3, "Third"), (7, "Moved")]


def test_only_affected_months_of_the_mart_are_computed_anew(warehouse):
    hierarchy(warehouse)
    load(warehouse, AD, "a2", (4, 2, "Other ad"))
    in_month = lambda ad, clicks, month: (dt.date(2026, month, 1), *fact(ad, clicks)[1:])
    load(warehouse, FACT, "f1", in_month(3, 1, 1), in_month(4, 2, 2), in_month(3, 3, 3))
    warehouse.daily_refresh(T0)

    def after(spec, batch, *values):
        load(warehouse, spec, batch, *values, at=T1)
        warehouse.refresh_staging(spec, T1)
        months = warehouse.refresh_mart()
        stored = rows(warehouse.mart(), *MART_COLUMNS)
        whole = campaign_daily_mart(*[warehouse.staging(s) for s in (FACT, AD, AD_GROUP, CAMPAIGN)])
        assert stored == rows(whole, *MART_COLUMNS)
        return months

    assert warehouse.refresh_mart() == []
    assert after(FACT, "f2", in_month(4, 9, 2)) == ["2026-02"]
    assert after(AD, "a3", (4, 99, "Orphan now")) == ["2026-02"] and warehouse.mart().count() == 2
    assert after(CAMPAIGN, "c2", (1, "New name", "Search"), (8, "Unused", "Search")) == ["2026-01", "2026-03"]
    assert after(AD_GROUP, "g2", (99, 8, "Found")) == ["2026-02"] and warehouse.mart().count() == 3
