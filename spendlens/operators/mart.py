"""The daily campaign mart: staging facts rolled up to campaigns.

Facts reach a campaign only through their ad and ad group. The three
dimensions are joined first into one ``ad_id -> campaign`` lookup, so the
large fact side is joined once. The lookup is two numbers an ad and is
broadcast, so that this join needs no shuffle of the facts. Over raw tables,
the facts are shuffled once: the rows of a day and place are brought together,
among which are both the deliveries of each fact and the facts of each mart row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.measures import checked_money
from spendlens.operators.staging import DayParts, latest_per_key, staging_rows, together
from spendlens.schemas import AD, AD_GROUP, CAMPAIGN, FACT, MART_COLUMNS, MART_KEY
from spendlens.sources.tables import RawTables


# Ads whose campaigns are broadcast, at about 60 bytes each. With more, Spark chooses how to join them.
BROADCAST_ADS = 10_000_000


def ad_lineage(ad: DataFrame, ad_group: DataFrame, campaign: DataFrame) -> DataFrame:
    """``ad_id`` with the campaign it rolls up to; ads missing a link drop out."""
    groups = ad_group.select("ad_group_id", "campaign_id")
    attrs = [c for c in ("campaign_name", "channel") if c in campaign.columns]
    camps = campaign.select("campaign_id", *attrs)
    return (
        ad.select("ad_id", "ad_group_id")
        .join(groups, "ad_group_id")
        .join(camps, "campaign_id")
        .select("ad_id", "campaign_id", *attrs)
    )


def looked_up(lineage: DataFrame, ads: int | None) -> DataFrame:
    """The lineage as facts are joined with it: broadcast, unless there are too many ``ads`` or their number isn't known."""
    return F.broadcast(lineage) if ads is not None and ads <= BROADCAST_ADS else lineage


def changed_ads(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ads whose lineage differs between two versions, or is in only one of them."""
    same = reduce(lambda x, y: x & y, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in new.columns])
    return new.alias("n").join(old.alias("o"), "ad_id", "full").where(~same).select("ad_id").distinct()


def campaign_daily_mart(
    fact: DataFrame, ad: DataFrame, ad_group: DataFrame, campaign: DataFrame, month_parts: int | None = None, count: int | None = None,
    ads: int | None = None, near: Sequence[str] = (),
) -> DataFrame:
    """Sum staging facts by date, campaign, device, country and city.

    Facts whose ad, ad group or campaign is missing drop out. A day's spend
    beyond ``decimal(12,2)`` raises an error rather than being truncated.

    With ``month_parts``, each month lies in at most that many partitions, as
    suits a table stored by month. ``count``, the number of facts or more, keeps the partitions of many facts small.
    ``ads`` is the number of ads or more, if known. ``near`` names columns by which the facts of each mart row
    lie together already; they are summed as they lie.
    """
    # The names join the sums, so that the facts are shuffled without them. Facts are brought together before
    # any is added up: few share a row of the mart, and in the order of their ads they take less room.
    lineage = ad_lineage(ad, ad_group, campaign.select("campaign_id"))
    parts = fact.join(looked_up(lineage, ads), "ad_id")
    if not near:
        parts, near = parts.withColumn("_month", F.trunc("date", "month")), ["_month", "campaign_id"]
        if month_parts is not None:
            parts, near = parts.withColumn("_part", F.pmod(F.hash("campaign_id"), F.lit(month_parts))), ["_month", "_part"]
        parts = together(parts, *near, count=count)
    sums = parts.groupBy(*dict.fromkeys([*near, *MART_KEY])).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("cost").alias("total_spend"),
    )
    mart = sums.join(F.broadcast(campaign.select("campaign_id", "campaign_name", "channel")), "campaign_id")
    return mart.select(
        *MART_COLUMNS[:-1], checked_money(F.col("total_spend")).alias("total_spend")
    )


def staging_from_raw(raw: RawTables, now=None) -> dict[str, DataFrame]:
    """The four staging tables as a full merge of the raw tables defines them."""
    return {
        "campaign": staging_rows(raw.campaign, CAMPAIGN, now),
        "ad_group": staging_rows(raw.ad_group, AD_GROUP, now),
        "ad": staging_rows(raw.ad, AD, now),
        "fact": staging_rows(raw.fact, FACT, now),
    }


def lineage_from_raw(raw: RawTables) -> DataFrame:
    """The campaign of each ad, with its name and channel, as the raw tables define it."""
    return ad_lineage(
        latest_per_key(raw.ad, AD, values=("ad_group_id",)),
        latest_per_key(raw.ad_group, AD_GROUP, values=("campaign_id",)),
        latest_per_key(raw.campaign, CAMPAIGN),
    )


def mart_from_raw(raw: RawTables) -> DataFrame:
    """The rebuilt mart over the raw tables, as a lazy plan. Only the facts and ads are counted at once."""
    days = DayParts.of(raw.fact)
    return campaign_daily_mart(
        latest_per_key(days.facts(raw.fact), FACT, near=days.near, count=days.count),
        latest_per_key(raw.ad, AD, values=("ad_group_id",)),
        latest_per_key(raw.ad_group, AD_GROUP, values=("campaign_id",)),
        latest_per_key(raw.campaign, CAMPAIGN),
        ads=raw.ad.count(),
        near=days.near,
    )


def orphan_facts(
    fact: DataFrame, ad: DataFrame, ad_group: DataFrame, campaign: DataFrame
) -> DataFrame:
    """Staging facts the mart join drops, with the first missing link.

    Three left joins walk the hierarchy; the first null parent names the
    missing level. Each dimension is unique on its key, so no fact repeats.
    """
    a = ad.select("ad_id", F.col("ad_group_id").alias("_group"))
    g = ad_group.select(F.col("ad_group_id").alias("_group"), F.col("campaign_id").alias("_camp"), F.lit(True).alias("_has_group"))
    c = campaign.select(F.col("campaign_id").alias("_camp"), F.lit(True).alias("_has_camp"))
    walked = fact.join(a, "ad_id", "left").join(g, "_group", "left").join(c, "_camp", "left")
    missing = (
        F.when(F.col("_group").isNull(), "ad")
        .when(F.col("_has_group").isNull(), "ad_group")
        .when(F.col("_has_camp").isNull(), "campaign")
    )
    return (
        walked.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select(*FACT.columns, "missing")
    )
