"""Report jobs: each reads a folder of raw tables and returns one dataset.

Every job rebuilds the mart from the raw tables as a lazy plan (latest row
per key, hierarchy join, daily rollup) and evaluates its report on top, so a
single Spark plan covers scan to result. The calendar ends at ``as_of``,
which defaults to the day of the latest load.

Beside each job is an equivalent SQL statement over the same tables, used by
the tests as an independent statement of the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import reports as R
from spendlens.operators import time_intel as TI
from spendlens.functions import calendar
from spendlens.operators.mart import mart_from_raw, staging_from_raw
from spendlens.operators.slicers import Slicers, apply_slicers
from spendlens.plans.context import latest_load_date
from spendlens.session import saved
from spendlens.sources.tables import RawTables

# Staging as a full merge defines it, the mart over it, and the report date:
# the shared prefix of the SQL statements below.
MART_SQL = """
WITH stg_campaign AS (
  SELECT campaign_id, campaign_name, channel FROM raw_campaign
  WHERE campaign_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id
          ORDER BY loaded_at DESC, source_file DESC, file_row DESC) = 1
), stg_ad_group AS (
  SELECT ad_group_id, campaign_id, ad_group_name FROM raw_ad_group
  WHERE ad_group_id IS NOT NULL AND campaign_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ad_group_id
          ORDER BY loaded_at DESC, source_file DESC, file_row DESC) = 1
), stg_ad AS (
  SELECT ad_id, ad_group_id, ad_name FROM raw_ad
  WHERE ad_id IS NOT NULL AND ad_group_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ad_id
          ORDER BY loaded_at DESC, source_file DESC, file_row DESC) = 1
), stg_fact AS (
  SELECT date, ad_id, country, city, device, impressions, clicks, conversions, cost
  FROM raw_ad_daily
  WHERE date IS NOT NULL AND ad_id IS NOT NULL AND country IS NOT NULL
    AND city IS NOT NULL AND device IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, ad_id, country, city, device
          ORDER BY loaded_at DESC, source_file DESC, file_row DESC) = 1
), mart AS (
  SELECT f.date, c.campaign_id, c.campaign_name, c.channel, f.device, f.country, f.city,
         CAST(SUM(f.impressions) AS BIGINT) AS impressions,
         CAST(SUM(f.clicks) AS BIGINT) AS clicks,
         CAST(SUM(f.conversions) AS BIGINT) AS conversions,
         CAST(SUM(f.cost) AS DECIMAL(12,2)) AS total_spend
  FROM stg_fact f
  JOIN stg_ad a ON f.ad_id = a.ad_id
  JOIN stg_ad_group g ON a.ad_group_id = g.ad_group_id
  JOIN stg_campaign c ON g.campaign_id = c.campaign_id
  GROUP BY f.date, c.campaign_id, c.campaign_name, c.channel, f.device, f.country, f.city
), params AS (
  SELECT CAST(timezone('UTC', MAX(loaded_at)) AS DATE) AS as_of FROM raw_ad_daily
), cal_mart AS (
  SELECT m.* FROM mart m, params p
  WHERE m.date BETWEEN DATE '2020-01-01' AND p.as_of
)
"""


def _ratio(num: str, den: str) -> str:
    return (
        f"CASE WHEN {num} IS NULL THEN NULL WHEN {den} IS NULL OR {den} = 0 THEN 0.0 "
        f"ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"
    )


def _change(cur: str, prev: str) -> str:
    return (
        f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL "
        f"ELSE (COALESCE(CAST({cur} AS DOUBLE), 0.0) - CAST({prev} AS DOUBLE)) / CAST({prev} AS DOUBLE) END"
    )


def _inputs(spark, root, as_of=None):
    from spendlens.plans.context import report_inputs

    return report_inputs(spark, root, as_of)


# --- mart ----------------------------------------------------------------

REBUILD_CAMPAIGN_DAILY_MART_SQL = MART_SQL + "SELECT * FROM mart"


def rebuild_campaign_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """The daily campaign mart rebuilt in full from the raw tables."""
    mart = mart_from_raw(RawTables.read(spark, root))
    return mart


REPORT_FACT_SQL = MART_SQL + """
SELECT date, campaign_id, campaign_name, channel, device, country, city,
       impressions, clicks, conversions, CAST(total_spend AS DECIMAL(19,4)) AS total_spend
FROM mart"""


def report_fact(spark: SparkSession, root: str) -> DataFrame:
    """The mart as the reporting layer reads it, spend as currency."""
    mart = mart_from_raw(RawTables.read(spark, root))
    return R.report_fact(mart)


MART_WITH_CALENDAR_SQL = MART_SQL + """
SELECT date, campaign_id, campaign_name, channel, device, country, city,
  impressions, clicks, conversions, total_spend,
  CASE WHEN i THEN CAST(year(date) AS BIGINT) END AS year,
  CASE WHEN i THEN 'Q' || CAST(quarter(date) AS VARCHAR) END AS quarter,
  CASE WHEN i THEN CAST(month(date) AS BIGINT) END AS month_number,
  CASE WHEN i THEN strftime(date, '%B') END AS month_name,
  CASE WHEN i THEN CAST(floor((dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) / 7) + 1 AS BIGINT) END AS week_number,
  CASE WHEN i THEN strftime(date, '%A') END AS day_name,
  CASE WHEN i THEN strftime(date, '%Y-%m') END AS year_month,
  CASE WHEN i THEN dayofweek(date) >= 5 END AS is_weekend
FROM (SELECT m.*, m.date BETWEEN DATE '2020-01-01' AND p.as_of AS i FROM mart m, params p) m"""


def mart_with_calendar(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every mart row with its calendar attributes (null outside the calendar)."""
    _, mart, day = _inputs(spark, root, as_of)
    return R.mart_with_calendar(mart, day)


# --- SQL reports -----------------------------------------------------------

CAMPAIGN_SUMMARY_SQL = MART_SQL + """
SELECT campaign_name, CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(conversions) AS BIGINT) AS conversions,
       CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
FROM mart GROUP BY campaign_name ORDER BY spend DESC NULLS FIRST, campaign_name"""


def campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks, conversions and spend per campaign name."""
    mart = mart_from_raw(RawTables.read(spark, root))
    return R.campaign_summary(mart)


CHANNEL_SUMMARY_SQL = MART_SQL + """
SELECT channel, CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
FROM mart GROUP BY channel ORDER BY spend DESC NULLS FIRST, channel"""


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks and spend per channel."""
    mart = mart_from_raw(RawTables.read(spark, root))
    return R.channel_summary(mart)


DAILY_TREND_SQL = MART_SQL + """
SELECT date, CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(conversions) AS BIGINT) AS conversions
FROM mart GROUP BY date ORDER BY date"""


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and conversions per date across all campaigns."""
    mart = mart_from_raw(RawTables.read(spark, root))
    return R.daily_trend(mart)


# --- cards and charts (slicable) -----------------------------------------

def _sliced(spark, root, slicers, as_of=None):
    """The sliced mart. The calendar's end is looked up only for slicers that need it."""
    if slicers is not None and slicers.date_sliced:
        _, mart, day = _inputs(spark, root, as_of)
        return apply_slicers(mart, slicers, day)
    return apply_slicers(mart_from_raw(RawTables.read(spark, root)), slicers)


def sliced_mart(spark: SparkSession, root: str, slicers: Slicers | None = None, as_of=None) -> DataFrame:
    """Mart rows kept by the report slicers (all rows without slicers)."""
    return _sliced(spark, root, slicers, as_of)


SLICED_MART_SQL = MART_SQL + "SELECT * FROM mart"

KPI_TOTALS_SQL = MART_SQL + """
SELECT CAST(SUM(impressions) AS BIGINT) AS total_impressions,
       CAST(SUM(clicks) AS BIGINT) AS total_clicks,
       CAST(SUM(conversions) AS BIGINT) AS total_conversions,
       CAST(SUM(total_spend) AS DECIMAL(22,2)) AS total_spend
FROM mart"""


def kpi_totals(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """One row: total impressions, clicks, conversions and spend."""
    return R.kpi_totals(_sliced(spark, root, slicers))


_TOTALS = """CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(conversions) AS BIGINT) AS conversions, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend"""

KPI_RATIOS_SQL = MART_SQL + f"""
SELECT {_ratio('clicks', 'impressions')} AS ctr, {_ratio('conversions', 'clicks')} AS cvr,
       {_ratio('spend', 'clicks')} AS cpc, {_ratio('spend', 'conversions')} AS cpa
FROM (SELECT {_TOTALS} FROM mart) t"""


def kpi_ratios(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """One row: CTR, CVR, CPC and CPA over the selection."""
    return R.kpi_ratios(_sliced(spark, root, slicers))


MEASURES_BY_CAMPAIGN_SQL = MART_SQL + f"""
SELECT campaign_name, impressions, clicks, conversions, spend,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('conversions', 'clicks')} AS cvr,
       {_ratio('spend', 'clicks')} AS cpc, {_ratio('spend', 'conversions')} AS cpa,
       {_ratio('CAST(spend AS DOUBLE) * 1000', 'impressions')} AS cpm
FROM (SELECT campaign_name, {_TOTALS} FROM mart GROUP BY campaign_name) t"""


def measures_by_campaign(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Nine measures per campaign name."""
    return R.measures_by_campaign(_sliced(spark, root, slicers))


CPM_BY_CHANNEL_DEVICE_SQL = MART_SQL + f"""
SELECT channel, device, impressions, spend, {_ratio('CAST(spend AS DOUBLE) * 1000', 'impressions')} AS cpm
FROM (SELECT channel, device, CAST(SUM(impressions) AS BIGINT) AS impressions,
             CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
      FROM mart GROUP BY channel, device) t"""


def cpm_by_channel_device(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Cost per thousand impressions per channel and device."""
    return R.cpm_by_channel_device(_sliced(spark, root, slicers))


SPEND_BY_CAMPAIGN_SQL = MART_SQL + """
SELECT campaign_name, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
FROM mart GROUP BY campaign_name ORDER BY spend DESC NULLS FIRST, campaign_name"""


def spend_by_campaign(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Spend per campaign name, highest first."""
    return R.spend_by_campaign(_sliced(spark, root, slicers))


CHANNEL_SPEND_SHARE_SQL = MART_SQL + f"""
SELECT channel, spend, {_ratio('spend', 'SUM(spend) OVER ()')} AS share
FROM (SELECT channel, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend FROM mart GROUP BY channel) t"""


def channel_spend_share(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Spend per channel and its share of all spend."""
    return R.channel_spend_share(_sliced(spark, root, slicers))


DEVICE_BREAKDOWN_SQL = MART_SQL + """
SELECT device, CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks
FROM mart GROUP BY device"""


def device_breakdown(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Impressions and clicks per device."""
    return R.device_breakdown(_sliced(spark, root, slicers))


CHANNEL_MONTH_MATRIX_SQL = MART_SQL + """
SELECT channel, CASE WHEN date BETWEEN DATE '2020-01-01' AND p.as_of THEN strftime(date, '%B') END AS month_name,
       CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
FROM mart, params p GROUP BY 1, 2"""


def channel_month_matrix(spark: SparkSession, root: str, slicers: Slicers | None = None, as_of=None) -> DataFrame:
    """Spend by channel and calendar month name, years added together."""
    _, mart, day = _inputs(spark, root, as_of)
    mart = apply_slicers(mart, slicers, day)
    return R.channel_month_matrix(mart, day)


GEO_CONVERSIONS_SQL = MART_SQL + """
SELECT country, city, CAST(SUM(conversions) AS BIGINT) AS conversions FROM mart GROUP BY country, city"""


def geo_conversions(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Conversions per country and city."""
    return R.geo_conversions(_sliced(spark, root, slicers))


GEO_CPA_SQL = MART_SQL + f"""
SELECT country, city, spend, conversions, {_ratio('spend', 'conversions')} AS cpa
FROM (SELECT country, city, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend,
             CAST(SUM(conversions) AS BIGINT) AS conversions FROM mart GROUP BY country, city) t
ORDER BY cpa NULLS FIRST, country NULLS FIRST, city NULLS FIRST"""


def geo_cpa(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Spend and cost per acquisition per country and city, lowest CPA first."""
    return R.geo_cpa(_sliced(spark, root, slicers))


SPEND_CTR_TREND_SQL = MART_SQL + f"""
SELECT date, spend, {_ratio('clicks', 'impressions')} AS ctr
FROM (SELECT date, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
             CAST(SUM(impressions) AS BIGINT) AS impressions FROM mart GROUP BY date) t"""


def spend_ctr_trend(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Daily spend and click-through rate."""
    return R.spend_ctr_trend(_sliced(spark, root, slicers))


CAMPAIGN_SPEND_RANK_SQL = MART_SQL + """
SELECT campaign_name, spend, CAST(dense_rank() OVER (ORDER BY COALESCE(spend, 0) DESC) AS BIGINT) AS spend_rank
FROM (SELECT campaign_name, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend FROM mart GROUP BY campaign_name) t"""


def campaign_spend_rank(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Dense spend rank of campaign names within the selection."""
    return R.campaign_spend_rank(_sliced(spark, root, slicers))


CHANNEL_MONTH_RANKING_SQL = MART_SQL + """
, spends AS (
  SELECT channel, strftime(date, '%Y-%m') AS year_month, campaign_name, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
  FROM cal_mart GROUP BY ALL
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY channel, year_month ORDER BY COALESCE(spend, 0) DESC) AS BIGINT) AS spend_rank FROM spends
)
SELECT r.*, r.spend_rank <= 5 AS is_top_five, b.spend_rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.channel IS NOT DISTINCT FROM r.channel AND b.campaign_name IS NOT DISTINCT FROM r.campaign_name
  AND b.year_month = strftime(CAST(r.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""


def channel_month_ranking(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Which campaigns lead each channel in each month, and where they stood the month before."""
    _, mart, day = _inputs(spark, root, as_of)
    return R.channel_month_ranking(mart, day)


TOP_FIVE_CAMPAIGNS_SQL = MART_SQL + """
SELECT * FROM (
  SELECT campaign_name, spend, CAST(dense_rank() OVER (ORDER BY COALESCE(spend, 0) DESC) AS BIGINT) AS spend_rank
  FROM (SELECT campaign_name, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend FROM mart GROUP BY campaign_name) t
) r WHERE spend_rank <= 5"""


def top_five_campaigns(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Campaign names ranked in the top five by spend, ties included."""
    return R.top_campaigns(_sliced(spark, root, slicers), 5)


CHANNEL_TITLE_SQL = MART_SQL + "SELECT 'All Channels' AS title"


def channel_title(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """The report title naming the selected channel."""
    return R.channel_title(_sliced(spark, root, slicers), slicers)


def campaign_selection_filter(spark: SparkSession, root: str, campaign_ids=None) -> DataFrame:
    """Mart rows of the selected campaigns.

    Without a selection, the campaigns of the first mart date are selected,
    as a report opened on its first page would show them.
    """
    mart = mart_from_raw(RawTables.read(spark, root))
    if campaign_ids is None:
        mart = saved(mart, "mart")  # read three times below
        first = mart.agg(F.min("date").alias("d"))
        # One date, and a few of its campaigns' ids: small beside the mart, which is not shuffled for them.
        chosen = mart.join(F.broadcast(first), mart["date"] == first["d"]).select("campaign_id").distinct()
        return mart.join(F.broadcast(chosen), "campaign_id", "left_semi").select(*mart.columns)
    from spendlens.operators.slicers import campaign_filter

    return campaign_filter(mart, campaign_ids)


CAMPAIGN_SELECTION_FILTER_SQL = MART_SQL + """
SELECT * FROM mart WHERE campaign_id IN (SELECT campaign_id FROM mart WHERE date = (SELECT MIN(date) FROM mart))"""


# --- ranking and scorecard -------------------------------------------------

CAMPAIGN_SCORECARD_SQL = MART_SQL + f"""
, per_name AS (
  SELECT campaign_name,
         CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend,
         CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(impressions) AS BIGINT) AS impressions,
         CAST(SUM(conversions) AS BIGINT) AS conversions,
         CAST(SUM(CASE WHEN date BETWEEN date_trunc('month', p.as_of) AND p.as_of THEN total_spend END) AS DECIMAL(22,2)) AS month_spend,
         CAST(SUM(CASE WHEN date >= DATE '2020-01-01' AND date >= date_trunc('month', p.as_of) - INTERVAL 1 MONTH
                        AND date < date_trunc('month', p.as_of) THEN total_spend END) AS DECIMAL(22,2)) AS prev_month_spend,
         CAST(SUM(CASE WHEN date >= DATE '2020-01-01' AND date BETWEEN date_trunc('year', p.as_of) AND p.as_of
                  THEN total_spend END) AS DECIMAL(22,2)) AS spend_ytd
  FROM mart, params p GROUP BY campaign_name
)
SELECT campaign_name, spend, {_ratio('clicks', 'impressions')} AS ctr, {_ratio('spend', 'conversions')} AS cpa,
       CAST(dense_rank() OVER (ORDER BY COALESCE(spend, 0) DESC) AS BIGINT) AS spend_rank,
       month_spend, prev_month_spend, {_change('month_spend', 'prev_month_spend')} AS spend_mom, spend_ytd
FROM per_name"""


def campaign_scorecard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per campaign name: totals, ratios, rank, month change and YTD spend."""
    _, mart, day = _inputs(spark, root, as_of)
    return R.campaign_scorecard(mart, day)


WEEKDAY_PERFORMANCE_SQL = MART_SQL + f"""
SELECT day_name, is_weekend, active_days, spend, clicks,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('spend', 'clicks')} AS cpc
FROM (SELECT strftime(date, '%A') AS day_name, bool_or(dayofweek(date) >= 5) AS is_weekend,
             CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days,
             CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
             CAST(SUM(impressions) AS BIGINT) AS impressions
      FROM cal_mart GROUP BY 1) t"""


def weekday_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Spend, clicks and click-through by day of week."""
    _, mart, day = _inputs(spark, root, as_of)
    return R.weekday_performance(mart, day)


def executive_summary_page(spark: SparkSession, root: str, slicers: Slicers | None = None) -> DataFrame:
    """Cards, daily trend and spend bar of one page from a single aggregation.

    Grouping sets compute the page totals, the per-date trend and the
    per-campaign bars in one pass over the sliced mart. ``dataset`` names
    the visual each row feeds.
    """
    mart = _sliced(spark, root, slicers)
    return R.executive_summary(mart)


# --- time intelligence -----------------------------------------------------

SPEND_MOM_BY_MONTH_SQL = MART_SQL + f"""
, months AS (
  SELECT CAST(m AS DATE) AS month_start FROM params p,
         unnest(generate_series(DATE '2020-01-01', date_trunc('month', p.as_of), INTERVAL 1 MONTH)) AS t(m)
), totals AS (
  SELECT date_trunc('month', date) AS month_start, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
  FROM cal_mart GROUP BY 1
), series AS (
  SELECT m.month_start, t.spend FROM months m LEFT JOIN totals t ON t.month_start = m.month_start
)
SELECT strftime(month_start, '%Y-%m') AS year_month, spend,
       LAG(spend) OVER (ORDER BY month_start) AS prev_spend,
       {_change('spend', 'LAG(spend) OVER (ORDER BY month_start)')} AS spend_mom
FROM series"""


def spend_mom_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly spend and its change against the month before."""
    _, mart, day = _inputs(spark, root, as_of)
    return TI.month_over_month(spark, mart, day, "total_spend", name="spend")


CLICKS_MOM_BY_MONTH_SQL = MART_SQL + f"""
, months AS (
  SELECT CAST(m AS DATE) AS month_start FROM params p,
         unnest(generate_series(DATE '2020-01-01', date_trunc('month', p.as_of), INTERVAL 1 MONTH)) AS t(m)
), totals AS (
  SELECT date_trunc('month', date) AS month_start, CAST(SUM(clicks) AS BIGINT) AS clicks
  FROM cal_mart GROUP BY 1
), series AS (
  SELECT m.month_start, t.clicks FROM months m LEFT JOIN totals t ON t.month_start = m.month_start
)
SELECT strftime(month_start, '%Y-%m') AS year_month, clicks,
       LAG(clicks) OVER (ORDER BY month_start) AS prev_clicks,
       {_change('clicks', 'LAG(clicks) OVER (ORDER BY month_start)')} AS clicks_mom
FROM series"""


def clicks_mom_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly clicks and their change against the month before."""
    _, mart, day = _inputs(spark, root, as_of)
    return TI.month_over_month(spark, mart, day, "clicks", name="clicks")


SPEND_MOM_BY_CHANNEL_MONTH_SQL = MART_SQL + f"""
, months AS (
  SELECT CAST(m AS DATE) AS month_start FROM params p,
         unnest(generate_series(DATE '2020-01-01', date_trunc('month', p.as_of), INTERVAL 1 MONTH)) AS t(m)
), channels AS (SELECT DISTINCT channel FROM mart
), totals AS (
  SELECT channel, date_trunc('month', date) AS month_start, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend
  FROM cal_mart GROUP BY 1, 2
), series AS (
  SELECT c.channel, m.month_start, t.spend FROM channels c CROSS JOIN months m
  LEFT JOIN totals t ON t.month_start = m.month_start AND t.channel IS NOT DISTINCT FROM c.channel
)
SELECT channel, strftime(month_start, '%Y-%m') AS year_month, spend,
       LAG(spend) OVER (PARTITION BY channel ORDER BY month_start) AS prev_spend,
       {_change('spend', 'LAG(spend) OVER (PARTITION BY channel ORDER BY month_start)')} AS spend_mom
FROM series"""


def spend_mom_by_channel_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly spend change per channel on a gap-free month grid."""
    _, mart, day = _inputs(spark, root, as_of)
    return TI.month_over_month(spark, mart, day, "total_spend", by=["channel"], name="spend")


SPEND_MOM_BY_DAY_SQL = MART_SQL + f"""
, days AS (
  SELECT CAST(d AS DATE) AS date FROM params p,
         unnest(generate_series(DATE '2020-01-01', p.as_of, INTERVAL 1 DAY)) AS t(d)
), totals AS (
  SELECT date, CAST(SUM(total_spend) AS DECIMAL(22,2)) AS spend FROM cal_mart GROUP BY 1
), series AS (SELECT d.date, t.spend FROM days d LEFT JOIN totals t USING (date))
SELECT s.date, s.spend, p.spend AS prev_spend, {_change('s.spend', 'p.spend')} AS spend_mom
FROM series s LEFT JOIN series p ON p.date = CAST(s.date - INTERVAL 1 MONTH AS DATE)"""


def spend_mom_by_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each day's spend against the same day a month earlier."""
    _, mart, day = _inputs(spark, root, as_of)
    return TI.day_over_month(spark, mart, day)


YTD_BY_MONTH_SQL = MART_SQL + """
, months AS (
  SELECT CAST(m AS DATE) AS month_start FROM params p,
         unnest(generate_series(DATE '2020-01-01', date_trunc('month', p.as_of), INTERVAL 1 MONTH)) AS t(m)
), totals AS (
  SELECT date_trunc('month', date) AS month_start, SUM(total_spend) AS s, SUM(clicks) AS c, SUM(conversions) AS v
  FROM cal_mart GROUP BY 1
), series AS (SELECT m.month_start, t.s, t.c, t.v FROM months m LEFT JOIN totals t USING (month_start))
SELECT strftime(month_start, '%Y-%m') AS year_month,
  CAST(SUM(s) OVER w AS DECIMAL(22,2)) AS spend_ytd,
  CAST(SUM(c) OVER w AS BIGINT) AS clicks_ytd,
  CAST(SUM(v) OVER w AS BIGINT) AS conversions_ytd
FROM series
WINDOW w AS (PARTITION BY year(month_start) ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def ytd_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Year-to-date spend, clicks and conversions at each month's end."""
    _, mart, day = _inputs(spark, root, as_of)
    out = TI.year_to_date(spark, mart, day, ["total_spend", "clicks", "conversions"])
    return out.withColumnRenamed("total_spend_ytd", "spend_ytd")


YTD_BY_CAMPAIGN_MONTH_SQL = MART_SQL + """
, months AS (
  SELECT CAST(m AS DATE) AS month_start FROM params p,
         unnest(generate_series(DATE '2020-01-01', date_trunc('month', p.as_of), INTERVAL 1 MONTH)) AS t(m)
), names AS (SELECT DISTINCT campaign_name FROM mart
), totals AS (
  SELECT campaign_name, date_trunc('month', date) AS month_start, SUM(total_spend) AS s
  FROM cal_mart GROUP BY 1, 2
), series AS (
  SELECT n.campaign_name, m.month_start, t.s FROM names n CROSS JOIN months m
  LEFT JOIN totals t ON t.month_start = m.month_start AND t.campaign_name IS NOT DISTINCT FROM n.campaign_name
)
SELECT campaign_name, strftime(month_start, '%Y-%m') AS year_month,
  CAST(SUM(s) OVER (PARTITION BY campaign_name, year(month_start) ORDER BY month_start
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS spend_ytd
FROM series"""


def ytd_by_campaign_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Year-to-date spend per campaign name at every month's end."""
    _, mart, day = _inputs(spark, root, as_of)
    out = TI.year_to_date(spark, mart, day, ["total_spend"], by=["campaign_name"])
    return out.withColumnRenamed("total_spend_ytd", "spend_ytd")


ROLLING_TREND_SQL = MART_SQL + """
, days AS (
  SELECT CAST(d AS DATE) AS date FROM params p,
         unnest(generate_series(DATE '2020-01-01', p.as_of, INTERVAL 1 DAY)) AS t(d)
), totals AS (
  SELECT date, SUM(clicks) AS c, SUM(conversions) AS v FROM cal_mart GROUP BY 1
), series AS (SELECT d.date, t.c, t.v FROM days d LEFT JOIN totals t USING (date))
SELECT date, AVG(CAST(c AS DOUBLE)) OVER w AS clicks_avg_7d, AVG(CAST(v AS DOUBLE)) OVER w AS conversions_avg_7d
FROM series WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def rolling_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Seven-day average daily clicks and conversions for every calendar day."""
    _, mart, day = _inputs(spark, root, as_of)
    out = TI.rolling_average(spark, mart, day, ["clicks", "conversions"])
    return out


TREND_GROUPS = ("campaign_name", "channel", "device", "country")

ROLLING_TREND_BY_GROUP_SQL = MART_SQL + f"""
, daily AS (
  SELECT group_by, group_value, date, SUM(clicks) AS c, SUM(conversions) AS v
  FROM ({" UNION ALL ".join(f"SELECT '{g}' AS group_by, {g} AS group_value, date, clicks, conversions FROM cal_mart" for g in TREND_GROUPS)}) t GROUP BY ALL
), days AS (
  SELECT CAST(d AS DATE) AS date FROM params p, unnest(generate_series(DATE '2020-01-01', p.as_of, INTERVAL 1 DAY)) AS t(d)
)
SELECT x.group_by, x.group_value, d.date, AVG(CAST(c AS DOUBLE)) AS clicks_avg_7d, AVG(CAST(v AS DOUBLE)) AS conversions_avg_7d
FROM days d JOIN daily x ON x.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL HAVING COUNT(c) + COUNT(v) > 0"""


def rolling_trend_by_group(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Seven-day averages of every campaign, channel, device and country."""
    _, mart, day = _inputs(spark, root, as_of)
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("group_by"), F.col(g).alias("group_value")) for g in TREND_GROUPS]))
    split = mart.select("date", "clicks", "conversions", groups.alias("g")).select("g.*", "date", "clicks", "conversions")
    return TI.rolling_average_by(split, day, ["group_by", "group_value"], ["clicks", "conversions"])


SPEND_MOM_CARD_SQL = MART_SQL + f"""
SELECT cur AS current_spend, prev AS previous_spend, {_change('cur', 'prev')} AS spend_mom
FROM (SELECT CAST(SUM(total_spend) AS DECIMAL(22,2)) AS cur,
             CAST(SUM(CASE WHEN date < date_trunc('month', p.as_of) THEN total_spend END) AS DECIMAL(22,2)) AS prev
      FROM cal_mart, params p) t"""


def spend_mom_card(spark: SparkSession, root: str, slicers: Slicers | None = None, as_of=None) -> DataFrame:
    """One card: selected months' spend against the months just before."""
    _, mart, day = _inputs(spark, root, as_of)
    return R.spend_mom_card(spark, mart, day, slicers)


# --- calendar, gaps, drill-down, refresh label ------------------------------

def date_dimension(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The report calendar, one row per day through ``as_of``."""
    return calendar.date_dimension(spark, latest_load_date(RawTables.read(spark, root)) if as_of is None else as_of)


def delivery_gaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Days on which a running campaign has no data at all."""
    _, mart, day = _inputs(spark, root, as_of)
    return R.delivery_gaps(mart, day)


def hierarchy_performance(spark: SparkSession, root: str) -> DataFrame:
    """Totals, ratios and spend share of every campaign, ad group and ad."""
    staging = staging_from_raw(RawTables.read(spark, root))
    return R.hierarchy_performance(staging["fact"], staging["ad"], staging["ad_group"], staging["campaign"])


def report_last_refreshed(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """When the report was refreshed (the clock, without ``now``) and the newest day it covers."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return R.last_refreshed(mart_from_raw(RawTables.read(spark, root)), now)
