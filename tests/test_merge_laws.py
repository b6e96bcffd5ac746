"""Staging merges: latest row wins, batches commute, replays change nothing."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from spendlens.operators.staging import latest_per_key
from spendlens.plans.warehouse import Warehouse, seed
from spendlens.schemas import FACT, SPECS
from spendlens.session import shared_dir
from spendlens.sources.tables import read_table

NOW = dt.datetime(2027, 1, 9)


def _wh(spark):
    return Warehouse(spark, f"{shared_dir(spark)}/wh-{uuid.uuid4().hex[:8]}")


def _vals(df):
    return sorted(tuple(r) for r in df.select(*FACT.columns).collect())


def test_runs_in_load_order_equal_one_merge(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = {s.name: read_table(spark, root, s.name) for s in SPECS}
    fact = raw[FACT.name]
    cut = fact.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5).alias("m")).first()["m"]
    cut_ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cut)
    wh = _wh(spark)
    seed(wh, {**raw, FACT.name: fact.where(F.col("loaded_at") <= F.lit(cut_ts))})
    assert wh.refresh_staging(FACT, NOW)
    wh.append_batch(wh.raw_path(FACT), fact.where(F.col("loaded_at") > F.lit(cut_ts)), "second")
    assert wh.refresh_staging(FACT, NOW)
    assert not wh.refresh_staging(FACT, NOW)
    assert _vals(wh.staging(FACT)) == _vals(latest_per_key(fact, FACT))


def test_replayed_and_reordered_batches(spark, data_dir):
    fact = read_table(spark, f"{data_dir}/sf0.001", FACT.name)
    late = fact.where(F.year("loaded_at") >= 2024)
    early = fact.where(F.year("loaded_at") < 2024)
    wh = _wh(spark)
    wh.merge_fact_batch(late, NOW, "b1")
    wh.merge_fact_batch(early, NOW, "b2")
    wh.merge_fact_batch(late, NOW, "b1")
    assert _vals(wh.staging(FACT)) == _vals(latest_per_key(fact, FACT))
