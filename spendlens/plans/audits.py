"""Audit and lookup jobs over a folder of raw tables.

Quality checks on the raw deliveries, staging lookups, reconciliation of
staging with the mart, and point-in-time reconstructions. Each job returns
a lazy DataFrame; SQL statements beside the jobs state the same results
independently for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import changes as C
from spendlens.operators import quality as Q
from spendlens.operators.mart import ad_lineage, campaign_daily_mart, changed_ads, lineage_from_raw, mart_from_raw, orphan_facts as _orphans, staging_from_raw
from spendlens.operators.slicers import hierarchy_filter
from spendlens.operators.staging import latest_per_key
from spendlens.plans.reports import MART_SQL
from spendlens.schemas import AD, AD_GROUP, CAMPAIGN, FACT, SPECS
from spendlens.session import saved
from spendlens.sources.tables import RawTables, read_table


def _raw(spark, root) -> RawTables:
    return RawTables.read(spark, root)


def _staging(raw: RawTables) -> dict[str, DataFrame]:
    return staging_from_raw(raw)


# --- raw quality -----------------------------------------------------------

CLICKS_EXCEED_IMPRESSIONS_SQL = "SELECT * FROM raw_ad_daily WHERE clicks > impressions"


def clicks_exceed_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Raw fact rows with more clicks than impressions."""
    return Q.clicks_exceed_impressions(_raw(spark, root).fact)


NOT_NULL_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'raw_campaign' AS table_name, source_file, file_row, 'campaign_id' AS missing_columns
  FROM raw_campaign WHERE campaign_id IS NULL
  UNION ALL
  SELECT 'raw_ad_group', source_file, file_row,
         concat_ws(',', CASE WHEN ad_group_id IS NULL THEN 'ad_group_id' END,
                        CASE WHEN campaign_id IS NULL THEN 'campaign_id' END)
  FROM raw_ad_group WHERE ad_group_id IS NULL OR campaign_id IS NULL
  UNION ALL
  SELECT 'raw_ad', source_file, file_row,
         concat_ws(',', CASE WHEN ad_id IS NULL THEN 'ad_id' END,
                        CASE WHEN ad_group_id IS NULL THEN 'ad_group_id' END)
  FROM raw_ad WHERE ad_id IS NULL OR ad_group_id IS NULL
  UNION ALL
  SELECT 'raw_ad_daily', source_file, file_row,
         concat_ws(',', CASE WHEN date IS NULL THEN 'date' END, CASE WHEN ad_id IS NULL THEN 'ad_id' END,
                        CASE WHEN country IS NULL THEN 'country' END, CASE WHEN city IS NULL THEN 'city' END,
                        CASE WHEN device IS NULL THEN 'device' END)
  FROM raw_ad_daily
  WHERE date IS NULL OR ad_id IS NULL OR country IS NULL OR city IS NULL OR device IS NULL
) t"""


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw records missing a value staging requires."""
    raw = _raw(spark, root)
    return Q.not_null_violations({s.name: raw.by_spec(s) for s in (CAMPAIGN, AD_GROUP, AD, FACT)})


DUPLICATE_FACT_KEYS_SQL = """
SELECT date, ad_id, country, city, device, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS versions
FROM (SELECT date, ad_id, country, city, device, impressions, clicks, conversions, cost, COUNT(*) AS n
      FROM raw_ad_daily
      WHERE date IS NOT NULL AND ad_id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL AND device IS NOT NULL
      GROUP BY ALL) v
GROUP BY date, ad_id, country, city, device HAVING SUM(n) > 1"""


def duplicate_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys delivered more than once."""
    return Q.duplicate_fact_keys(_raw(spark, root).fact)


DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'raw_campaign' AS table_name, campaign_id AS key_id, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS versions
FROM (SELECT campaign_id, campaign_name, channel, COUNT(*) n FROM raw_campaign WHERE campaign_id IS NOT NULL GROUP BY ALL) v
GROUP BY campaign_id HAVING SUM(n) > 1
UNION ALL
SELECT 'raw_ad_group', ad_group_id, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM (SELECT ad_group_id, campaign_id, ad_group_name, COUNT(*) n FROM raw_ad_group WHERE ad_group_id IS NOT NULL GROUP BY ALL) v
GROUP BY ad_group_id HAVING SUM(n) > 1
UNION ALL
SELECT 'raw_ad', ad_id, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM (SELECT ad_id, ad_group_id, ad_name, COUNT(*) n FROM raw_ad WHERE ad_id IS NOT NULL GROUP BY ALL) v
GROUP BY ad_id HAVING SUM(n) > 1"""


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys delivered more than once, per table."""
    raw = _raw(spark, root)
    return Q.duplicate_dimension_keys({s.name: raw.by_spec(s) for s in (CAMPAIGN, AD_GROUP, AD)})


RESTATED_FACT_KEYS_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY date, ad_id, country, city, device
                               ORDER BY loaded_at, source_file, file_row) AS rn_first,
            row_number() OVER (PARTITION BY date, ad_id, country, city, device
                               ORDER BY loaded_at DESC, source_file DESC, file_row DESC) AS rn_last,
            COUNT(*) OVER (PARTITION BY date, ad_id, country, city, device) AS deliveries
  FROM raw_ad_daily
  WHERE date IS NOT NULL AND ad_id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL AND device IS NOT NULL
), v AS (
  SELECT date, ad_id, country, city, device FROM (
    SELECT DISTINCT date, ad_id, country, city, device, impressions, clicks, conversions, cost FROM k) d
  GROUP BY ALL HAVING COUNT(*) > 1
)
SELECT f.date, f.ad_id, f.country, f.city, f.device, CAST(f.deliveries AS BIGINT) AS deliveries,
       f.clicks AS first_clicks, l.clicks AS final_clicks, f.cost AS first_cost, l.cost AS final_cost,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at
FROM v JOIN k f USING (date, ad_id, country, city, device)
JOIN k l ON l.date = f.date AND l.ad_id = f.ad_id AND l.country = f.country AND l.city = f.city AND l.device = f.device
WHERE f.rn_first = 1 AND l.rn_last = 1"""


def restated_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys whose counts were restated, with first and final values."""
    return Q.restated_fact_keys(_raw(spark, root).fact)


HIERARCHY_MOVES_SQL = """
WITH r AS (
  SELECT 'ad_group' AS level, ad_group_id AS id, campaign_id AS parent, loaded_at, source_file, file_row
  FROM raw_ad_group WHERE ad_group_id IS NOT NULL AND campaign_id IS NOT NULL
  UNION ALL
  SELECT 'ad', ad_id, ad_group_id, loaded_at, source_file, file_row
  FROM raw_ad WHERE ad_id IS NOT NULL AND ad_group_id IS NOT NULL
), l AS (
  SELECT *, LAG(parent) OVER (PARTITION BY level, id ORDER BY loaded_at, source_file, file_row) AS prev FROM r
)
SELECT level, id, prev AS from_parent, parent AS to_parent, loaded_at AS moved_at
FROM l WHERE prev IS NOT NULL AND prev <> parent"""


def hierarchy_moves(spark: SparkSession, root: str) -> DataFrame:
    """Ad groups moved between campaigns and ads moved between groups."""
    raw = _raw(spark, root)
    return Q.hierarchy_moves(raw.ad_group, raw.ad)


FILE_QUALITY_REPORT_SQL = """
SELECT f.source_file, MAX(f.loaded_at) AS loaded_at, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(DISTINCT f.file_row) AS BIGINT) AS records,
  CAST(SUM(CASE WHEN f.date IS NULL OR f.ad_id IS NULL OR f.country IS NULL OR f.city IS NULL OR f.device IS NULL
           THEN 1 ELSE 0 END) AS BIGINT) AS null_key_rows,
  CAST(SUM(CASE WHEN f.clicks > f.impressions THEN 1 ELSE 0 END) AS BIGINT) AS clicks_over_impressions,
  CAST(SUM(CASE WHEN f.ad_id IS NOT NULL AND a.ad_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_ad_rows,
  CAST(SUM(CASE WHEN CAST(timezone('UTC', f.loaded_at) AS DATE) - f.date > 3 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  MIN(f.date) AS min_date, MAX(f.date) AS max_date
FROM raw_ad_daily f LEFT JOIN (SELECT DISTINCT ad_id FROM raw_ad WHERE ad_id IS NOT NULL) a ON f.ad_id = a.ad_id
GROUP BY f.source_file"""


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded fact file: counts and the main data problems."""
    raw = _raw(spark, root)
    return Q.file_quality_report(raw.fact, raw.ad)


LATE_ARRIVALS_SQL = """
SELECT strftime(date, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(SUM(CASE WHEN lag > 3 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(SUM(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early_rows,
  CAST(MAX(lag) AS BIGINT) AS max_lag
FROM (SELECT date, CAST(timezone('UTC', loaded_at) AS DATE) - date AS lag FROM raw_ad_daily WHERE date IS NOT NULL) t
GROUP BY 1"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their date performance rows arrive, per month."""
    return Q.late_arrivals(_raw(spark, root).fact)


def dirty_value_variants(spark: SparkSession, root: str) -> DataFrame:
    """Case and space variants of device, country, city and channel."""
    raw = _raw(spark, root)
    return Q.dirty_value_variants(
        {
            "device": raw.fact.select("device"),
            "country": raw.fact.select("country"),
            "city": raw.fact.select("city"),
            "channel": raw.campaign.select("channel"),
        }
    )


# --- staging, orphans and reconciliation -----------------------------------

ORPHAN_FACTS_SQL = MART_SQL + """
SELECT f.*, CASE WHEN a.ad_id IS NULL THEN 'ad' WHEN g.ad_group_id IS NULL THEN 'ad_group' ELSE 'campaign' END AS missing
FROM stg_fact f
LEFT JOIN stg_ad a ON f.ad_id = a.ad_id
LEFT JOIN stg_ad_group g ON a.ad_group_id = g.ad_group_id
LEFT JOIN stg_campaign c ON g.campaign_id = c.campaign_id
WHERE c.campaign_id IS NULL"""


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Staging facts that cannot reach a campaign, with the missing link."""
    st = _staging(_raw(spark, root))
    return _orphans(st["fact"], st["ad"], st["ad_group"], st["campaign"])


MART_RECONCILIATION_SQL = MART_SQL + """
, o AS (
  SELECT f.* FROM stg_fact f
  LEFT JOIN stg_ad a ON f.ad_id = a.ad_id
  LEFT JOIN stg_ad_group g ON a.ad_group_id = g.ad_group_id
  LEFT JOIN stg_campaign c ON g.campaign_id = c.campaign_id
  WHERE c.campaign_id IS NULL
), s AS (
  SELECT strftime(date, '%Y-%m') AS ym, 'staging' AS src, cost AS money, clicks FROM stg_fact
  UNION ALL SELECT strftime(date, '%Y-%m'), 'mart', total_spend, clicks FROM mart
  UNION ALL SELECT strftime(date, '%Y-%m'), 'orphan', cost, clicks FROM o
)
SELECT ym AS year_month,
  CAST(COALESCE(SUM(CASE WHEN src = 'staging' THEN money END), 0) AS DECIMAL(22,2)) AS staging_cost,
  CAST(COALESCE(SUM(CASE WHEN src = 'mart' THEN money END), 0) AS DECIMAL(22,2)) AS mart_spend,
  CAST(COALESCE(SUM(CASE WHEN src = 'orphan' THEN money END), 0) AS DECIMAL(22,2)) AS orphan_cost,
  CAST(COALESCE(SUM(CASE WHEN src = 'staging' THEN clicks END), 0) AS BIGINT) AS staging_clicks,
  CAST(COALESCE(SUM(CASE WHEN src = 'mart' THEN clicks END), 0) AS BIGINT) AS mart_clicks,
  CAST(COALESCE(SUM(CASE WHEN src = 'orphan' THEN clicks END), 0) AS BIGINT) AS orphan_clicks
FROM s GROUP BY ym"""


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month: staging totals against mart plus orphan totals."""
    st = _staging(_raw(spark, root))
    mart = campaign_daily_mart(st["fact"], st["ad"], st["ad_group"], st["campaign"])
    orphans = _orphans(st["fact"], st["ad"], st["ad_group"], st["campaign"])
    return Q.mart_reconciliation(st["fact"], mart, orphans)


def approx_active_ads_by_campaign_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct delivering ads per campaign and month."""
    raw = _raw(spark, root)
    lineage = ad_lineage(
        latest_per_key(raw.ad, AD, values=("ad_group_id",)),
        latest_per_key(raw.ad_group, AD_GROUP, values=("campaign_id",)),
        latest_per_key(raw.campaign, CAMPAIGN, values=()),
    )
    return Q.approx_active_ads(latest_per_key(raw.fact, FACT, values=(), near=("ad_id",), count=raw.fact.count()), lineage)


REPORT_DIMENSIONS_SQL = MART_SQL + """
SELECT 'campaign' AS level, campaign_id AS id, CAST(NULL AS BIGINT) AS parent_id, campaign_name AS name, channel
FROM stg_campaign
UNION ALL SELECT 'ad_group', ad_group_id, campaign_id, ad_group_name, CAST(NULL AS VARCHAR) FROM stg_ad_group
UNION ALL SELECT 'ad', ad_id, ad_group_id, ad_name, CAST(NULL AS VARCHAR) FROM stg_ad"""


def report_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The typed dimension snapshot the reports import."""
    raw = _raw(spark, root)
    null_text = F.lit(None).cast("string")
    camp = latest_per_key(raw.campaign, CAMPAIGN).select(
        F.lit("campaign").alias("level"), F.col("campaign_id").alias("id"),
        F.lit(None).cast("bigint").alias("parent_id"), F.col("campaign_name").alias("name"), "channel",
    )
    grp = latest_per_key(raw.ad_group, AD_GROUP).select(
        F.lit("ad_group").alias("level"), F.col("ad_group_id").alias("id"),
        F.col("campaign_id").alias("parent_id"), F.col("ad_group_name").alias("name"), null_text.alias("channel"),
    )
    ad = latest_per_key(raw.ad, AD).select(
        F.lit("ad").alias("level"), F.col("ad_id").alias("id"),
        F.col("ad_group_id").alias("parent_id"), F.col("ad_name").alias("name"), null_text.alias("channel"),
    )
    return camp.unionByName(grp).unionByName(ad)


# --- lookups ---------------------------------------------------------------

CAMPAIGN_LOOKUP_SQL = MART_SQL + """
SELECT campaign_id, campaign_name, channel FROM stg_campaign
WHERE campaign_id = (SELECT MIN(campaign_id) FROM stg_campaign)"""


def campaign_lookup(spark: SparkSession, root: str, campaign_id: int | None = None) -> DataFrame:
    """The current staging row of one campaign (the lowest id when none is given)."""
    camp = latest_per_key(_raw(spark, root).campaign, CAMPAIGN)
    if campaign_id is None:
        first = camp.agg(F.min("campaign_id").alias("campaign_id"))
        return camp.join(first, "campaign_id", "left_semi").select("campaign_id", "campaign_name", "channel")
    return camp.where(F.col("campaign_id") == F.lit(int(campaign_id))).select(
        "campaign_id", "campaign_name", "channel"
    )


FACT_LOOKUP_BY_AD_SQL = MART_SQL + """
SELECT * FROM stg_fact WHERE ad_id = (SELECT MIN(ad_id) FROM stg_fact)"""


def fact_lookup_by_ad(spark: SparkSession, root: str, ad_id: int | None = None) -> DataFrame:
    """The current staging fact rows of one ad (the lowest id when none is given)."""
    fact = latest_per_key(_raw(spark, root).fact, FACT)
    if ad_id is None:
        first = fact.agg(F.min("ad_id").alias("ad_id"))
        return fact.join(F.broadcast(first), "ad_id", "left_semi").select(*FACT.columns)
    return fact.where(F.col("ad_id") == F.lit(int(ad_id))).select(*FACT.columns)


HIERARCHY_SELECTION_SQL = MART_SQL + """
SELECT a.ad_id, a.ad_group_id, g.campaign_id, a.ad_name
FROM stg_ad a JOIN stg_ad_group g ON a.ad_group_id = g.ad_group_id
WHERE g.campaign_id IN (SELECT MIN(campaign_id) FROM stg_campaign)"""


def hierarchy_selection(spark: SparkSession, root: str, campaign_ids=None) -> DataFrame:
    """Ads under the selected campaigns (the lowest campaign id when none given)."""
    raw = _raw(spark, root)
    groups = latest_per_key(raw.ad_group, AD_GROUP)
    ads = latest_per_key(raw.ad, AD)
    if campaign_ids is None:
        first = latest_per_key(raw.campaign, CAMPAIGN, values=()).agg(F.min("campaign_id").alias("campaign_id"))
        groups = groups.join(F.broadcast(first), "campaign_id", "left_semi")
        return ads.select("ad_id", "ad_group_id", "ad_name").join(
            groups.select("ad_group_id", "campaign_id"), "ad_group_id"
        ).select("ad_id", "ad_group_id", "campaign_id", "ad_name")
    return hierarchy_filter(groups, ads, campaign_ids)


# --- point in time ---------------------------------------------------------

def _moment(raw: RawTables, moment, days_back: int):
    if moment is not None:
        return moment
    latest = raw.fact.agg(F.max("loaded_at").alias("t")).first()["t"]
    return latest - dt.timedelta(days=days_back)


STAGING_FACT_AS_OF_SQL = """
SELECT date, ad_id, country, city, device, impressions, clicks, conversions, cost FROM raw_ad_daily
WHERE date IS NOT NULL AND ad_id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL AND device IS NOT NULL
  AND loaded_at <= (SELECT MAX(loaded_at) - INTERVAL 7 DAY FROM raw_ad_daily)
QUALIFY row_number() OVER (PARTITION BY date, ad_id, country, city, device
        ORDER BY loaded_at DESC, source_file DESC, file_row DESC) = 1"""


def staging_fact_as_of(spark: SparkSession, root: str, as_of_load=None) -> DataFrame:
    """Staging facts as they stood after the loads up to ``as_of_load``.

    Without a moment, a week before the latest load.
    """
    raw = _raw(spark, root)
    moment = _moment(raw, as_of_load, 7)
    return latest_per_key(raw.fact.where(F.col("loaded_at") <= F.lit(moment)), FACT)


def mart_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose mart row differs between two versions, nulls equal."""
    from spendlens.schemas import MART_COLUMNS, MART_KEY

    values = [c for c in MART_COLUMNS if c not in MART_KEY]
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in MART_KEY], F.struct(*values).alias("_old"))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in MART_KEY], F.struct(*values).alias("_new"))
    cond = None
    for k in MART_KEY:
        term = F.col(f"_o_{k}").eqNullSafe(F.col(f"_n_{k}"))
        cond = term if cond is None else cond & term
    both = o.join(n, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"_o_{k}"), F.col(f"_n_{k}")).alias(k) for k in MART_KEY]
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return (
        both.where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(
            *key_cols,
            change.alias("change_type"),
            F.col("_old.clicks").alias("old_clicks"),
            F.col("_new.clicks").alias("new_clicks"),
            F.col("_old.total_spend").alias("old_total_spend"),
            F.col("_new.total_spend").alias("new_total_spend"),
        )
    )


# Numbers that places or ads are given to leave out facts early. They bound what every task gets to know.
FILTER_NUMBERS = 1 << 21


def facts_among(facts: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
    """The facts whose values of ``on`` are in ``wanted``.

    Most others are left out before the join, by a number made from the values, so that few facts
    are shuffled however many are wanted.
    """
    number = F.pmod(F.xxhash64(*on), F.lit(FILTER_NUMBERS)).alias("_number")
    likely = facts.select("*", number).join(F.broadcast(wanted.select(number).distinct()), "_number", "left_semi").drop("_number")
    return likely.join(wanted, on, "left_semi")


def mart_diff_between_loads(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    """What a refresh changed in the mart between two load moments.

    Without moments, the last week: ``t2`` is the latest load and ``t1`` a
    week before it.
    """
    raw = _raw(spark, root)
    if t2 is None:
        t2 = raw.fact.agg(F.max("loaded_at").alias("t")).first()["t"]
    if t1 is None:
        t1 = t2 - dt.timedelta(days=7)
    old, new = raw.loaded_until(t1), raw.loaded_until(t2)
    # Mart rows can differ only where facts were loaded in between, or where ads have facts that now roll up to
    # another campaign or name. All facts of these places are kept, so that their sums are whole.
    place = ["date", "device", "country", "city"]
    loaded = new.fact.where(F.col("loaded_at") > F.lit(t1)).select(*place)
    moved = saved(changed_ads(lineage_from_raw(old), lineage_from_raw(new)), "moved-ads")
    places = saved(loaded.unionByName(facts_among(new.fact, moved, ["ad_id"]).select(*place)).distinct(), "places")
    facts = saved(facts_among(new.fact, places, place), "facts")
    old, new = (replace(r, fact=facts.where(F.col("loaded_at") <= F.lit(t))) for r, t in ((old, t1), (new, t2)))
    return mart_diff(mart_from_raw(old), mart_from_raw(new))


def change_feed_pending(spark: SparkSession, root: str, consumed_through=None, high=None) -> DataFrame:
    """Unconsumed raw campaign changes between two load moments, as inserts."""
    return C.pending_changes(_raw(spark, root).campaign, consumed_through, high)


CHANGE_FEED_PENDING_SQL = """
SELECT campaign_id, campaign_name, channel, source_file, file_row, loaded_at,
       'INSERT' AS action, false AS is_update FROM raw_campaign"""


# --- campaign changes --------------------------------------------------------

def held_back_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that each nightly merge held back, with the missing columns."""
    raw = _raw(spark, root)
    return Q.held_back_rows({s.name: raw.by_spec(s) for s in SPECS})


def net_campaign_changes(spark: SparkSession, root: str, after_change: int | None = None, up_to_change: int | None = None) -> DataFrame:
    """First and last state of every raw campaign row that the changes in a range altered."""
    return C.net_changes(read_table(spark, root, "campaign_changes"), after_change, up_to_change)


def campaign_rekey_impact(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns that the pending changes leave without any raw row, and what the mart loses with them."""
    raw = _raw(spark, root)
    final = C.changed_rows(raw.campaign, read_table(spark, root, "campaign_changes"))
    gone = latest_per_key(raw.campaign, CAMPAIGN, values=("campaign_name",)).join(
        final.select("campaign_id").where("campaign_id is not null").distinct(), "campaign_id", "left_anti"
    )
    row = ["source_file", "file_row"]
    moved = raw.campaign.select("campaign_id", *row).join(gone, "campaign_id", "left_semi").join(
        final.select(*row, F.col("campaign_id").alias("to")), row
    )
    moved = moved.groupBy("campaign_id").agg(F.sort_array(F.collect_set("to")).alias("moved_to"))
    groups = latest_per_key(raw.ad_group, AD_GROUP, values=("campaign_id",)).join(gone, "campaign_id", "left_semi")
    ads = latest_per_key(raw.ad, AD, values=("ad_group_id",)).join(groups, "ad_group_id").select("ad_id", "campaign_id")
    # The filter is on a key column, so it may come before the latest row per key is found.
    facts = latest_per_key(raw.fact.join(ads, "ad_id", "left_semi"), FACT, values=("cost",)).groupBy("ad_id").agg(
        F.count("*").alias("n"), F.sum("cost").alias("cost")
    )
    lost = ads.join(facts, "ad_id", "left").groupBy("campaign_id").agg(
        F.count("*").alias("ads"), F.sum("n").alias("fact_rows"), F.sum("cost").cast("decimal(22,2)").alias("lost_spend")
    )
    counted = gone.join(moved, "campaign_id", "left").join(
        groups.groupBy("campaign_id").agg(F.count("*").alias("ad_groups")), "campaign_id", "left"
    ).join(lost, "campaign_id", "left")
    return counted.select(
        "campaign_id",
        "campaign_name",
        F.coalesce("moved_to", F.array().cast("array<bigint>")).alias("moved_to"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ad_groups", "ads", "fact_rows")],
        "lost_spend",
    )
