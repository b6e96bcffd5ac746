"""Reading and writing the Parquet tables of a warehouse folder.

A warehouse folder holds one Parquet table per name (``NAME.parquet``).
Readers select columns by name so that Catalyst prunes the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlens.schemas import AD, AD_GROUP, CAMPAIGN, FACT


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw tables as loaded, one DataFrame each."""

    campaign: DataFrame
    ad_group: DataFrame
    ad: DataFrame
    fact: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> RawTables:
        return cls(
            campaign=read_table(spark, root, CAMPAIGN.name),
            ad_group=read_table(spark, root, AD_GROUP.name),
            ad=read_table(spark, root, AD.name),
            fact=read_table(spark, root, FACT.name),
        )

    def by_spec(self, spec) -> DataFrame:
        return {
            CAMPAIGN.name: self.campaign,
            AD_GROUP.name: self.ad_group,
            AD.name: self.ad,
            FACT.name: self.fact,
        }[spec.name]

    def loaded_until(self, moment) -> RawTables:
        """The tables as they stood after the loads up to ``moment``."""
        from pyspark.sql import functions as F

        cut = F.col("loaded_at") <= F.lit(moment)
        return RawTables(
            campaign=self.campaign.where(cut),
            ad_group=self.ad_group.where(cut),
            ad=self.ad.where(cut),
            fact=self.fact.where(cut),
        )
