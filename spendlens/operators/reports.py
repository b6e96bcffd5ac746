"""Report datasets over the mart: summaries, cards, charts and ranks.

Each function takes mart rows (already sliced where the report is sliced)
and returns the table behind one visual. Groups compare text exactly and a
null is a group of its own. Sums skip nulls and are null when every input
is null. All measures of a visual are computed in one aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.calendar import as_date
from spendlens.functions.measures import (
    base_totals,
    change_ratio,
    count_sum,
    cpa,
    cpc,
    cpm,
    ctr,
    cvr,
    money_sum,
    safe_divide,
)
from spendlens.operators.ranking import dense_ranks
from spendlens.operators.slicers import Slicers, calendar_month_name, in_calendar
from spendlens.operators.time_intel import rolling_average
from spendlens.schemas import CURRENCY, MONEY_TOTAL
from spendlens.session import saved


def _desc_spend_then(key: str):
    return [F.col("spend").desc_nulls_first(), F.col(key).asc_nulls_first()]


def campaign_summary(mart: DataFrame) -> DataFrame:
    """Totals per campaign name, highest spend first."""
    return (
        mart.groupBy("campaign_name")
        .agg(*base_totals())
        .orderBy(*_desc_spend_then("campaign_name"))
    )


def channel_summary(mart: DataFrame) -> DataFrame:
    """Impressions, clicks and spend per channel, highest spend first."""
    return (
        mart.groupBy("channel")
        .agg(
            count_sum("impressions").alias("impressions"),
            count_sum("clicks").alias("clicks"),
            money_sum().alias("spend"),
        )
        .orderBy(*_desc_spend_then("channel"))
    )


def daily_trend(mart: DataFrame) -> DataFrame:
    """Clicks and conversions per mart date, oldest first."""
    return (
        mart.groupBy("date")
        .agg(count_sum("clicks").alias("clicks"), count_sum("conversions").alias("conversions"))
        .orderBy(F.col("date").asc_nulls_first())
    )


def kpi_totals(mart: DataFrame) -> DataFrame:
    """One row with the four totals, also when no row remains."""
    return mart.agg(
        count_sum("impressions").alias("total_impressions"),
        count_sum("clicks").alias("total_clicks"),
        count_sum("conversions").alias("total_conversions"),
        money_sum().alias("total_spend"),
    )


def kpi_ratios(mart: DataFrame) -> DataFrame:
    """One row with CTR, CVR, CPC and CPA over the whole selection."""
    return mart.agg(*base_totals()).select(
        ctr().alias("ctr"), cvr().alias("cvr"), cpc().alias("cpc"), cpa().alias("cpa")
    )


def measures_by_campaign(mart: DataFrame) -> DataFrame:
    """The four totals and five ratios per campaign name."""
    return (
        mart.groupBy("campaign_name")
        .agg(*base_totals())
        .select(
            "campaign_name",
            "impressions",
            "clicks",
            "conversions",
            "spend",
            ctr().alias("ctr"),
            cvr().alias("cvr"),
            cpc().alias("cpc"),
            cpa().alias("cpa"),
            cpm().alias("cpm"),
        )
    )


def cpm_by_channel_device(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy("channel", "device")
        .agg(count_sum("impressions").alias("impressions"), money_sum().alias("spend"))
        .withColumn("cpm", cpm())
    )


def spend_by_campaign(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy("campaign_name")
        .agg(money_sum().alias("spend"))
        .orderBy(*_desc_spend_then("campaign_name"))
    )


def channel_spend_share(mart: DataFrame) -> DataFrame:
    """Spend per channel and its share of the selection's spend.

    The total is a window over the already aggregated channels, a handful
    of rows, so the unpartitioned window never sees mart rows.
    """
    per_channel = mart.groupBy("channel").agg(money_sum().alias("spend"))
    total = F.sum("spend").over(Window.partitionBy())
    return per_channel.withColumn("share", safe_divide(F.col("spend"), total))


def device_breakdown(mart: DataFrame) -> DataFrame:
    return mart.groupBy("device").agg(
        count_sum("impressions").alias("impressions"), count_sum("clicks").alias("clicks")
    )


def channel_month_matrix(mart: DataFrame, as_of) -> DataFrame:
    """Spend by channel and month name; every March of every year adds up."""
    return mart.groupBy(
        "channel", calendar_month_name(F.col("date"), as_of).alias("month_name")
    ).agg(money_sum().alias("spend"))


def geo_conversions(mart: DataFrame) -> DataFrame:
    return mart.groupBy("country", "city").agg(count_sum("conversions").alias("conversions"))


def geo_cpa(mart: DataFrame) -> DataFrame:
    """Spend and CPA per country and city, lowest CPA first."""
    return (
        mart.groupBy("country", "city")
        .agg(money_sum().alias("spend"), count_sum("conversions").alias("conversions"))
        .withColumn("cpa", cpa())
        .orderBy(
            F.col("cpa").asc_nulls_first(),
            F.col("country").asc_nulls_first(),
            F.col("city").asc_nulls_first(),
        )
    )


def spend_ctr_trend(mart: DataFrame) -> DataFrame:
    return (
        mart.groupBy("date")
        .agg(
            money_sum().alias("spend"),
            count_sum("clicks").alias("clicks"),
            count_sum("impressions").alias("impressions"),
        )
        .select("date", "spend", ctr().alias("ctr"))
    )


def _spend_ranked(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rows with ``spend_rank``: the dense rank of ``spend`` among rows alike in ``by``, a null spend ranking as 0.

    The rows are saved first, since ranking reads them more than once.
    """
    amounts = saved(rows.withColumn("_amount", F.coalesce("spend", F.lit(0))), "spend")
    return dense_ranks(amounts, "_amount", by, "spend_rank").drop("_amount")


def campaign_spend_rank(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dense rank of campaign names by spend, also within each group of ``by`` columns."""
    return _spend_ranked(mart.groupBy(*by, "campaign_name").agg(money_sum().alias("spend")), by)


def channel_month_ranking(mart: DataFrame, as_of) -> DataFrame:
    """Campaign names ranked by spend within each channel and month, beside their rank of the month before."""
    months = mart.where(in_calendar(F.col("date"), as_of)).withColumn("year_month", F.date_format("date", "yyyy-MM"))
    ranked = campaign_spend_rank(months, ["channel", "year_month"])
    earlier = Window.partitionBy("channel", "campaign_name").orderBy("year_month")
    month_before = F.date_format(F.add_months(F.to_date("year_month", "yyyy-MM"), -1), "yyyy-MM")
    previous = F.when(F.lag("year_month").over(earlier) == month_before, F.lag("spend_rank").over(earlier))
    return ranked.select("channel", "year_month", "campaign_name", "spend", "spend_rank", (F.col("spend_rank") <= 5).alias("is_top_five"), previous.alias("previous_rank"))


def top_campaigns(mart: DataFrame, n: int = 5) -> DataFrame:
    """Names ranked at most ``n``; ties can admit more than ``n`` names.

    Only the ``n`` highest distinct spends are ranked; the names are joined to them.
    """
    per_name = mart.groupBy("campaign_name").agg(money_sum().alias("spend")).withColumn("_amount", F.coalesce("spend", F.lit(0)))
    highest = per_name.select("_amount").distinct().orderBy(F.desc("_amount")).limit(n)
    ranks = highest.withColumn("spend_rank", F.row_number().over(Window.orderBy(F.desc("_amount"))).cast("bigint"))
    return per_name.join(F.broadcast(ranks), "_amount").select("campaign_name", "spend", "spend_rank")


def channel_title(mart: DataFrame, slicers: Slicers | None) -> DataFrame:
    """'All Channels' unless channels are sliced; else the one channel left or 'Multiple'."""
    if slicers is None or slicers.channel is None:
        return mart.sparkSession.range(1).select(F.lit("All Channels").alias("title"))
    # A null channel is a value here, so count distinct over a null-safe tag.
    tagged = F.when(F.col("channel").isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), "channel"))
    stats = mart.agg(
        F.count_distinct(tagged).alias("n"), F.max("channel").alias("only")
    )
    title = F.when(
        F.col("n") == 1, F.concat(F.lit("Channel: "), F.coalesce(F.col("only"), F.lit("")))
    ).otherwise(F.lit("Channel: Multiple"))
    return stats.select(title.alias("title"))


def report_fact(mart: DataFrame) -> DataFrame:
    """The mart with spend retyped to a four-decimal currency."""
    return mart.withColumn("total_spend", F.col("total_spend").cast(CURRENCY))


def mart_with_calendar(mart: DataFrame, as_of) -> DataFrame:
    """Mart rows with the eight calendar attributes of their date.

    The calendar is a pure function of the date within its bounds, so the
    attributes are computed in place: no join, no row dropped or repeated.
    """
    from spendlens.functions.calendar import CALENDAR_COLUMNS, calendar_attributes

    inside = in_calendar(F.col("date"), as_of)
    attrs = calendar_attributes(F.col("date"))
    return mart.select(*mart.columns, *[F.when(inside, attrs[c]).alias(c) for c in CALENDAR_COLUMNS])


def weekday_performance(mart: DataFrame, as_of) -> DataFrame:
    """Spend, clicks and click-through per day of week, inside the calendar.

    Rows are first summed per date (one row per day), then per weekday, so
    counting active days needs no distinct aggregation over mart rows.
    """
    per_day = (
        mart.where(in_calendar(F.col("date"), as_of))
        .groupBy("date")
        .agg(
            money_sum().alias("spend"),
            count_sum("clicks").alias("clicks"),
            count_sum("impressions").alias("impressions"),
        )
    )
    return (
        per_day.groupBy(F.date_format("date", "EEEE").alias("day_name"))
        .agg(
            F.first(F.dayofweek("date") >= 6).alias("is_weekend"),
            F.count("*").cast("bigint").alias("active_days"),
            F.sum("spend").cast("decimal(22,2)").alias("spend"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("impressions").cast("bigint").alias("impressions"),
        )
        .select(
            "day_name", "is_weekend", "active_days", "spend", "clicks",
            ctr().alias("ctr"), cpc().alias("cpc"),
        )
    )


def campaign_scorecard(mart: DataFrame, as_of) -> DataFrame:
    """One row per campaign name: totals, ratios, rank, this month and YTD.

    All conditional sums come from one aggregation over the mart; names are ranked
    on the per-name result.
    """
    day = as_date(as_of)
    month_start = day.replace(day=1)
    prev_start = (month_start - dt.timedelta(days=1)).replace(day=1)
    year_start = day.replace(month=1, day=1)
    d = F.col("date")
    inside = in_calendar(d, as_of)

    def spend_where(cond):
        return F.sum(F.when(inside & cond, F.col("total_spend"))).cast("decimal(22,2)")

    per_name = mart.groupBy("campaign_name").agg(
        *base_totals(),
        spend_where(d >= F.lit(month_start)).alias("month_spend"),
        spend_where((d >= F.lit(prev_start)) & (d < F.lit(month_start))).alias("prev_month_spend"),
        spend_where(d >= F.lit(year_start)).alias("spend_ytd"),
    )
    return _spend_ranked(per_name).select(
        "campaign_name",
        "spend",
        ctr().alias("ctr"),
        cpa().alias("cpa"),
        "spend_rank",
        "month_spend",
        "prev_month_spend",
        change_ratio(F.col("month_spend"), F.col("prev_month_spend")).alias("spend_mom"),
        "spend_ytd",
    )


def spend_mom_card(spark: SparkSession, mart: DataFrame, as_of, slicers: Slicers | None) -> DataFrame:
    """Spend of the selected months against the months just before them.

    Year and month-name slicers select whole calendar months. A small month
    table flags each month as selected, or as the month before a selected
    one; one broadcast join and one aggregation then give both sums.
    """
    from spendlens.operators.slicers import slicer_predicate
    from spendlens.operators.time_intel import month_grid

    slicers = slicers or Slicers()
    months = month_grid(spark, as_of)
    chosen = slicer_predicate(
        Slicers(year=slicers.year, month_name=slicers.month_name), as_of, date_col="month_start"
    )
    w = Window.orderBy("month_start")
    flags = months.select("month_start", chosen.alias("selected")).select(
        "month_start",
        "selected",
        F.coalesce(F.lead("selected").over(w), F.lit(False)).alias("before_selected"),
    )
    base = mart.where(in_calendar(F.col("date"), as_of)).where(
        slicer_predicate(slicers.without_dates(), as_of)
    )
    joined = base.join(
        F.broadcast(flags), F.trunc(base["date"], "month") == flags["month_start"]
    )
    sums = joined.agg(
        F.sum(F.when(F.col("selected"), F.col("total_spend"))).cast("decimal(22,2)").alias("current_spend"),
        F.sum(F.when(F.col("before_selected"), F.col("total_spend"))).cast("decimal(22,2)").alias("previous_spend"),
    )
    return sums.select(
        "current_spend",
        "previous_spend",
        change_ratio(F.col("current_spend"), F.col("previous_spend")).alias("spend_mom"),
    )


def executive_summary(mart: DataFrame) -> DataFrame:
    """Page totals, the daily trend and spend per campaign in one aggregation.

    ``dataset`` is 'cards' for the single totals row, 'daily_trend' for one
    row per date and 'spend_by_campaign' for one row per campaign name.
    Grouping sets share one scan and one shuffle among the three visuals.
    """
    agg = mart.groupingSets(
        [[], ["date"], ["campaign_name"]],
        "date",
        "campaign_name",
    ).agg(
        F.grouping_id().alias("_gid"),
        *base_totals(),
    )
    dataset = (
        F.when(F.col("_gid") == 3, F.lit("cards"))
        .when(F.col("_gid") == 1, F.lit("daily_trend"))
        .otherwise(F.lit("spend_by_campaign"))
    )
    return agg.select(
        dataset.alias("dataset"),
        "date",
        "campaign_name",
        "impressions",
        "clicks",
        "conversions",
        "spend",
        ctr().alias("ctr"),
        cvr().alias("cvr"),
        cpc().alias("cpc"),
        cpa().alias("cpa"),
    )


def in_utc(moment: dt.datetime) -> dt.datetime:
    """The moment in UTC. One without a zone is in UTC already."""
    return moment if moment.tzinfo is None else moment.astimezone(dt.timezone.utc)


def refresh_label(now: dt.datetime) -> str:
    """The label that tells a report's reader when it was refreshed, in UTC."""
    return f"Last refreshed: {in_utc(now):%d %b %Y %H:%M}"


def last_refreshed(mart: DataFrame, now: dt.datetime) -> DataFrame:
    """One row: the refresh label, and the newest day up to ``now`` that the mart covers."""
    newest = mart.where(F.col("date") <= F.lit(in_utc(now).date())).agg(F.max("date").alias("data_through"))
    return newest.select(F.lit(refresh_label(now)).alias("last_refreshed"), "data_through")


def delivery_gaps(mart: DataFrame, as_of) -> DataFrame:
    """Runs of days without any row between a campaign's first and last day, with the spend just before."""
    days = mart.where(in_calendar(F.col("date"), as_of)).groupBy("campaign_id", "date").agg(
        F.max("campaign_name").alias("campaign_name"), money_sum().alias("spend_before")
    )
    following = F.lead("date").over(Window.partitionBy("campaign_id").orderBy("date"))
    gaps = days.withColumn("_next", following).where(F.datediff("_next", "date") > 1)
    return gaps.select(
        "campaign_id",
        "campaign_name",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).cast("bigint").alias("missing_days"),
        "spend_before",
    )


def hierarchy_performance(fact: DataFrame, ad: DataFrame, ad_group: DataFrame, campaign: DataFrame) -> DataFrame:
    """Totals and ratios of every campaign, ad group and ad with facts, and its share of its parent's spend.

    Facts are first summed per ad. That small table is saved, and all levels come from it.
    """
    sums = [F.sum(c).alias(c) for c in ("impressions", "clicks", "conversions")]
    per_ad = fact.groupBy("ad_id").agg(*sums, F.sum("cost").alias("spend"))
    groups = ad_group.select("ad_group_id", "campaign_id", "ad_group_name")
    per_ad = per_ad.join(ad, "ad_id").join(groups, "ad_group_id").join(campaign.select("campaign_id", "campaign_name"), "campaign_id")
    per_ad = saved(per_ad, "ad-totals")
    everything = per_ad.agg(F.sum("spend").alias("spend")).first()["spend"]

    def level(name: str, parent: str | None) -> DataFrame:
        parent_id = F.max(parent) if parent else F.lit(None).cast("bigint")
        rows = per_ad.groupBy(F.col(f"{name}_id").alias("id")).agg(
            parent_id.alias("parent_id"), F.max(f"{name}_name").alias("name"),
            *[count_sum(c).alias(c) for c in ("impressions", "clicks", "conversions")], money_sum("spend").alias("spend"),
        )
        whole = F.sum("spend").over(Window.partitionBy("parent_id")) if parent else F.lit(everything).cast(MONEY_TOTAL)
        return rows.select(
            F.lit(name).alias("level"), "*", ctr().alias("ctr"), cpa().alias("cpa"), safe_divide(F.col("spend"), whole).alias("spend_share")
        )

    return level("campaign", None).unionByName(level("ad_group", "campaign_id")).unionByName(level("ad", "ad_group_id"))


def page_datasets(mart: DataFrame, as_of) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The data of every visual of the report with its key columns, all from one mart."""
    spark = mart.sparkSession
    return {
        "kpi_totals": (kpi_totals(mart), ()),
        "kpi_ratios": (kpi_ratios(mart), ()),
        "daily_trend": (daily_trend(mart), ("date",)),
        "spend_by_campaign": (spend_by_campaign(mart), ("campaign_name",)),
        "channel_spend_share": (channel_spend_share(mart), ("channel",)),
        "device_breakdown": (device_breakdown(mart), ("device",)),
        "channel_month_matrix": (channel_month_matrix(mart, as_of), ("channel", "month_name")),
        "geo_conversions": (geo_conversions(mart), ("country", "city")),
        "geo_cpa": (geo_cpa(mart), ("country", "city")),
        "spend_ctr_trend": (spend_ctr_trend(mart), ("date",)),
        "rolling_trend": (rolling_average(spark, mart, as_of, ["clicks", "conversions"]), ("date",)),
        "spend_mom_card": (spend_mom_card(spark, mart, as_of, None), ()),
    }


def measures_long(name: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """A dataset in the shape that all share: a row for each of its rows and measures."""
    labels = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in keys]))
    long = rows.select(F.lit(name).alias("dataset"), labels[0].alias("label_1"), labels[1].alias("label_2"), measures.alias("m"))
    return long.select("dataset", "label_1", "label_2", "m.measure", "m.value")
