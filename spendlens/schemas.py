"""Table specifications shared by loaders, merges and reports.

One :class:`TableSpec` per raw table drives everything keyed on it: the CSV
field order of its landing files, the staging key, the columns staging
requires, and the landing prefix its loader watches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns every loaded row carries: the file it came from, its record number
# in that file (from 1) and when the file was loaded.
LINEAGE = ("source_file", "file_row", "loaded_at")

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(22, 2)
CURRENCY = T.DecimalType(19, 4)


@dataclass(frozen=True)
class TableSpec:
    """Describes one raw table and the staging table keyed on it."""

    name: str
    level: str
    prefix: str
    fields: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields)

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys)

    @property
    def pipe(self) -> str:
        return f"{self.prefix}_pipe"

    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, t) for n, t in self.fields]
            + [
                T.StructField("source_file", T.StringType()),
                T.StructField("file_row", T.LongType()),
                T.StructField("loaded_at", T.TimestampType()),
            ]
        )

    def staging_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, t) for n, t in self.fields]
            + [T.StructField("updated_at", T.TimestampType())]
        )


CAMPAIGN = TableSpec(
    name="raw_campaign",
    level="campaign",
    prefix="dim_campaign",
    fields=(
        ("campaign_id", T.LongType()),
        ("campaign_name", T.StringType()),
        ("channel", T.StringType()),
    ),
    keys=("campaign_id",),
    required=("campaign_id",),
)

AD_GROUP = TableSpec(
    name="raw_ad_group",
    level="ad_group",
    prefix="dim_ad_group",
    fields=(
        ("ad_group_id", T.LongType()),
        ("campaign_id", T.LongType()),
        ("ad_group_name", T.StringType()),
    ),
    keys=("ad_group_id",),
    required=("ad_group_id", "campaign_id"),
)

AD = TableSpec(
    name="raw_ad",
    level="ad",
    prefix="dim_ad",
    fields=(
        ("ad_id", T.LongType()),
        ("ad_group_id", T.LongType()),
        ("ad_name", T.StringType()),
    ),
    keys=("ad_id",),
    required=("ad_id", "ad_group_id"),
)

FACT = TableSpec(
    name="raw_ad_daily",
    level="fact",
    prefix="fact_ad_performance",
    fields=(
        ("date", T.DateType()),
        ("ad_id", T.LongType()),
        ("country", T.StringType()),
        ("city", T.StringType()),
        ("device", T.StringType()),
        ("impressions", T.LongType()),
        ("clicks", T.LongType()),
        ("conversions", T.LongType()),
        ("cost", MONEY),
    ),
    keys=("date", "ad_id", "country", "city", "device"),
    required=("date", "ad_id", "country", "city", "device"),
)

# Hierarchy order: a merge of a level only makes sense after its parents.
SPECS = (CAMPAIGN, AD_GROUP, AD, FACT)
BY_PREFIX = {s.prefix: s for s in SPECS}
BY_NAME = {s.name: s for s in SPECS}

FACT_KEY = FACT.keys
FACT_MEASURES = ("impressions", "clicks", "conversions", "cost")

MART_KEY = ("date", "campaign_id", "device", "country", "city")
MART_COLUMNS = (
    "date",
    "campaign_id",
    "campaign_name",
    "channel",
    "device",
    "country",
    "city",
    "impressions",
    "clicks",
    "conversions",
    "total_spend",
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("total_spend", MONEY),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FILE_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("first_error_row", T.LongType()),
        T.StructField("first_error_column", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("pipe", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
