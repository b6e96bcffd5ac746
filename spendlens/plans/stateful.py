"""Stateful jobs over a folder of raw tables, each on a warehouse of its own.

The given tables stay as they are. Each function starts a new warehouse in the session's
shared folder from them, runs the job and returns its result table. ``now`` is the time
that the run stamps its rows with; it defaults to the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import changes as C
from spendlens.plans import catalogue
from spendlens.plans.reports import MART_SQL
from spendlens.plans.warehouse import Warehouse, seed
from spendlens.schemas import AD, AD_GROUP, BY_NAME, CAMPAIGN, FACT, SPECS
from spendlens.session import new_work_dir
from spendlens.sources.tables import read_table
from spendlens.streaming import jobs as S


def _clock(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def _raw(spark, root) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, root, s.name) for s in SPECS}


def _feed(root: str, table: str) -> str:
    """A table as a stream's source. Streams take a single file only by a pattern; this one also fits a folder."""
    return f"{root}/{table}.parque[t]"


def _start(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A warehouse with empty tables and the given load log."""
    wh = _warehouse(spark, label)
    seed(wh, {s.name: read_table(spark, root, s.name).limit(0) for s in SPECS}, read_table(spark, root, "load_log"))
    return wh


def _ingest(spark: SparkSession, root: str, spec, now) -> DataFrame:
    wh = _start(spark, root, f"ingest-{spec.prefix}")
    S.ingest_files(spark, wh, _feed(root, "landed_lines"), spec, wh.path("checkpoints", spec.prefix), now=_clock(now))
    return wh.raw(spec)


def ingest_fact_files(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _ingest(spark, root, FACT, now)


def ingest_campaign_files(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _ingest(spark, root, CAMPAIGN, now)


def ingest_ad_group_files(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _ingest(spark, root, AD_GROUP, now)


def ingest_ad_files(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _ingest(spark, root, AD, now)


def ingest_restart_backfill(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Stream the files landed in the first half of the landing days, stop, land the rest, catch up."""
    wh = _start(spark, root, "backfill")
    lines = read_table(spark, root, "landed_lines")
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    landing = wh.path("landing")
    if first is not None:
        early = F.col("landed_at") <= F.lit(first + (last - first) / 2)
        for part in (early, ~early):
            lines.where(part).write.mode("append").parquet(landing)
            S.ingest_files(spark, wh, landing, FACT, wh.path("checkpoints", FACT.prefix), now=_clock(now))
    return wh.raw(FACT)


def bulk_load_files(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Strict batch load, run twice: the second run finds nothing new."""
    wh = _start(spark, root, "bulk")
    lines = read_table(spark, root, "landed_lines")
    wh.load_files(lines, FACT, _clock(now), strict=True)
    wh.load_files(lines, FACT, _clock(now), strict=True)
    return wh.raw(FACT)


def load_csv_folder(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Fill an empty warehouse from a folder of CSV files; return what the load recorded of each file."""
    wh, now = _warehouse(spark, "csv-folder"), _clock(now)
    for spec in SPECS:
        wh.load_csv_files(folder, spec, now)
    return wh.file_results()


def _refresh(spark, root, spec, now) -> DataFrame:
    wh = _warehouse(spark, f"refresh-{spec.level}")
    seed(wh, {spec.name: read_table(spark, root, spec.name)})
    wh.refresh_staging(spec, _clock(now))
    return wh.staging(spec)


def refresh_staging_campaign(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _refresh(spark, root, CAMPAIGN, now)


def refresh_staging_ad_group(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _refresh(spark, root, AD_GROUP, now)


def refresh_staging_ad(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _refresh(spark, root, AD, now)


def refresh_staging_fact(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return _refresh(spark, root, FACT, now)


def daily_refresh(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The mart after a nightly refresh: all merges in hierarchy order, then the rebuild."""
    wh = _warehouse(spark, "daily")
    seed(wh, _raw(spark, root))
    return wh.daily_refresh(_clock(now))


INCREMENTAL_REFRESH_SQL = MART_SQL + "SELECT * FROM mart"


def incremental_refresh(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The mart after two nightly refreshes: the first without the last tenth of the loading time, the second with all rows.

    The second recomputes only months that late facts, renamed campaigns or moved ads touch.
    """
    wh, raw = _warehouse(spark, "incremental"), _raw(spark, root)
    first, last = raw[FACT.name].agg(F.min("loaded_at"), F.max("loaded_at")).first()
    early = F.col("loaded_at") <= F.lit(last and last - (last - first) / 10)
    for batch, part in (("early", early), ("late", ~F.coalesce(early, F.lit(False)))):
        for spec in SPECS:
            wh.append_batch(wh.raw_path(spec), raw[spec.name].select(*spec.raw_schema().names).where(part), batch)
        wh.daily_refresh(_clock(now))
    return wh.mart()


def files_to_mart(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Load every unlogged landed file, then run the nightly refresh."""
    wh = _warehouse(spark, "files-to-mart")
    seed(wh, _raw(spark, root), read_table(spark, root, "load_log"))
    lines = read_table(spark, root, "landed_lines")
    for spec in SPECS:
        wh.load_files(lines, spec, _clock(now))
    return wh.daily_refresh(_clock(now))


def raw_key_update(spark: SparkSession, root: str, match_name: str | None = None, new_id: int | None = None) -> DataFrame:
    """Give the raw campaign rows of one name another id and return the change pairs.

    Without arguments these are the first name and the next free id.
    """
    wh = _warehouse(spark, "rekey")
    seed(wh, {CAMPAIGN.name: read_table(spark, root, CAMPAIGN.name)})
    first = wh.raw(CAMPAIGN).agg(F.min("campaign_name").alias("name"), F.max("campaign_id").alias("top")).first()
    return C.apply_rekey(wh, first["name"] if match_name is None else match_name, (first["top"] or 0) + 1 if new_id is None else new_id)


# Counts that were delivered in each other's column.
SWAPPED = "clicks > impressions", {"impressions": "clicks", "clicks": "impressions"}

RAW_TABLE_CORRECTION_SQL = """
SELECT DISTINCT 'raw_ad_daily' AS table_name, source_file, file_row, unnest(['impressions', 'clicks']) AS column_name,
       unnest([CAST(impressions AS VARCHAR), CAST(clicks AS VARCHAR)]) AS old_value,
       unnest([CAST(clicks AS VARCHAR), CAST(impressions AS VARCHAR)]) AS new_value
FROM raw_ad_daily WHERE clicks > impressions"""


def raw_table_correction(spark: SparkSession, root: str, table_name: str = FACT.name, condition: str = SWAPPED[0], assignments: dict[str, str] = SWAPPED[1]) -> DataFrame:
    """Correct loaded rows of a raw table and list what changed. By default, swapped clicks and impressions are put right."""
    wh = _warehouse(spark, "correction")
    seed(wh, {table_name: read_table(spark, root, table_name)})
    return C.apply_update(wh, BY_NAME[table_name], condition, assignments)[1]


def stream_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Staging facts after all raw fact rows have streamed in."""
    wh = _warehouse(spark, "fact-stream")
    S.upsert_fact_stream(spark, wh, _feed(root, FACT.name), wh.path("checkpoints", "fact-upsert"))
    return wh.staging(FACT)


def stream_campaign_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of each campaign after all raw fact rows have streamed in."""
    wh = _warehouse(spark, "totals-stream")
    raw = _raw(spark, root)
    seed(wh, {**raw, FACT.name: raw[FACT.name].limit(0)})
    S.upsert_fact_stream(spark, wh, _feed(root, FACT.name), wh.path("checkpoints", "totals"), rollup=True)
    return wh.campaign_daily_totals()


def staging_change_pairs_merge(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Staging campaigns after a merge of the raw rows and one of their later changes."""
    wh, now = _warehouse(spark, "changes"), _clock(now)
    wh.append_batch(wh.raw_path(CAMPAIGN), read_table(spark, root, CAMPAIGN.name).select(*CAMPAIGN.raw_schema().fieldNames()), "seed")
    wh.refresh_staging(CAMPAIGN, now)
    C.apply_feed(wh, read_table(spark, root, "campaign_changes"))
    wh.refresh_staging(CAMPAIGN, now)
    return wh.staging(CAMPAIGN)


def warehouse_profile(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Declare the warehouse's tables, fill them by a nightly refresh, and report type, rule, rows and nulls of every column."""
    wh = _warehouse(spark, "profile")
    databases = wh.root.split("/")[-1].replace("-", "_") + "_"
    catalogue.declare(wh, databases)
    seed(wh, _raw(spark, root))
    wh.daily_refresh(_clock(now))
    catalogue.refresh(wh, databases)
    return catalogue.profile(wh, databases)


def report_refresh(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Run the nightly refresh, then publish the data of every report visual from the stored mart."""
    wh, now = _warehouse(spark, "report"), _clock(now)
    seed(wh, _raw(spark, root))
    return wh.publish_report(wh.daily_refresh(now), now)
