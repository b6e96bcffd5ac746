"""Change feed of an append-only raw table, and keyed updates of raw rows.

Raw tables only receive appends, so the changes not yet consumed by a merge
are exactly the rows loaded after the consumed point: each is an insert.
Updating raw rows in place, by any condition, emits the
pair of change rows a change feed shows for an update: the old image as a
delete and the new image as an insert, both flagged as an update.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.schemas import CAMPAIGN, TableSpec
from spendlens.session import saved


def pending_changes(raw: DataFrame, consumed_through=None, high=None) -> DataFrame:
    """Rows loaded after ``consumed_through`` and up to ``high``, as inserts.

    Reading does not move the consumed point; the filter is on the load
    time, which prunes files of a table laid out by load.
    """
    cond = F.lit(True)
    if consumed_through is not None:
        cond = cond & (F.col("loaded_at") > F.lit(consumed_through).cast("timestamp"))
    if high is not None:
        cond = cond & (F.col("loaded_at") <= F.lit(high).cast("timestamp"))
    return raw.where(cond).select(
        *raw.columns, F.lit("INSERT").alias("action"), F.lit(False).alias("is_update")
    )


IMAGE = ("campaign_id", "campaign_name", "channel", "loaded_at")


def _images(feed: DataFrame) -> DataFrame:
    """The feed's images, with their place (`at`): a change's old image comes before its new one."""
    rows = feed.where(F.col("action").isin("DELETE", "INSERT"))
    return rows.select("source_file", "file_row", "change_no", F.struct("change_no", "action", F.struct(*IMAGE).alias("image")).alias("at"))


def net_changes(feed: DataFrame, after=None, up_to=None) -> DataFrame:
    """First and last state of each raw row that the changes in a range altered.

    ``feed`` has numbered DELETE and INSERT images; those with ``after < change_no <= up_to``
    count. A row that ends as it began gives nothing, a new one only an INSERT and a removed
    one only a DELETE.
    """
    images = _images(feed)
    if after is not None:
        images = images.where(F.col("change_no") > after)
    if up_to is not None:
        images = images.where(F.col("change_no") <= up_to)
    ends = images.groupBy("source_file", "file_row").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    old = F.when(F.col("first.action") == "DELETE", F.col("first.image"))
    new = F.when(F.col("last.action") == "INSERT", F.col("last.image"))
    states = ends.select("source_file", "file_row", old.alias("old"), new.alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    pair = F.array(*[F.struct(F.lit(action).alias("action"), F.col(c).alias("image")) for action, c in (("DELETE", "old"), ("INSERT", "new"))])
    out = states.select("source_file", "file_row", both.alias("is_update"), F.explode(pair).alias("row")).where("row.image is not null")
    return out.select("row.image.campaign_id", "row.image.campaign_name", "row.image.channel", "source_file", "file_row", "row.image.loaded_at", "row.action", "is_update")


def changed_rows(raw_campaign: DataFrame, feed: DataFrame) -> DataFrame:
    """The raw campaign rows as all changes of the feed leave them."""
    last = _images(feed).groupBy("source_file", "file_row").agg(F.max("at").alias("last"))
    kept = raw_campaign.join(last, ["source_file", "file_row"], "left_anti")
    new = last.where("last.action = 'INSERT'").select("source_file", "file_row", "last.image.*")
    return kept.unionByName(new, allowMissingColumns=True)


def apply_update(warehouse, spec: TableSpec, condition: Column | str, assignments: dict[str, Column | str]) -> tuple[str, DataFrame]:
    """Change columns of the raw rows for which a condition is true; return the run's id and every changed value.

    All assignments read the row's old values. A condition that is null doesn't hold. Only load batches with a changed row are
    rewritten, and the rows' old and new images wait for the next merge. Repeated deliveries of a row are all changed and listed once.
    """
    unknown = set(assignments) - set(spec.columns)
    if unknown:
        raise ValueError(f"{spec.name} has no such column to change: {sorted(unknown)}")
    warehouse.finish_rewrite(spec)
    expr = lambda x: F.expr(x) if isinstance(x, str) else x
    types = dict(spec.fields)
    hit = F.coalesce(expr(condition), F.lit(False))
    after = {f"_new_{c}": F.when(hit, expr(value).cast(types[c])).otherwise(F.col(c)) for c, value in assignments.items()}
    differs = {c: ~F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in assignments}
    both = warehouse.raw_batches(spec).withColumns(after)
    changed = saved(both.where(reduce(Column.__or__, differs.values(), F.lit(False))), "changed")
    fields = spec.raw_schema().fieldNames()
    new = [F.col(f"_new_{c}").alias(c) if c in assignments else F.col(c) for c in fields]
    pair = [changed.select(*own, F.lit(action).alias("action"), F.lit(True).alias("is_update")) for action, own in (("DELETE", fields), ("INSERT", new))]
    batches = [row[0] for row in changed.select("_batch").distinct().collect()]
    run = warehouse.rewrite_raw(spec, both.where(F.col("_batch").isin(*batches)).select(*new, "_batch"), pair[0].unionByName(pair[1]))
    values = F.array(*[F.when(differ, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(f"_new_{c}").cast("string").alias("new_value"))) for c, differ in differs.items()])
    listed = changed.select(F.lit(spec.name).alias("table_name"), "source_file", "file_row", F.explode(values).alias("v")).where("v is not null")
    return run, listed.select("table_name", "source_file", "file_row", "v.*").distinct()


def apply_rekey(warehouse, match_name: str, new_id: int) -> DataFrame:
    """Give the raw campaign rows of one name another id; return the DELETE and INSERT image of each changed row."""
    run, _ = apply_update(warehouse, CAMPAIGN, F.col("campaign_name") == F.lit(match_name), {"campaign_id": F.lit(new_id)})
    return warehouse.changes().where(F.col("_run") == run).drop("_run")


def apply_feed(warehouse, feed: DataFrame) -> None:
    """Bring a warehouse's raw campaigns to the state that a change feed leaves them in.

    The net changes wait for the next merge. Applying a feed again gives the same table.
    """
    warehouse.finish_rewrite(CAMPAIGN)
    # Changed rows get a batch of their own, so a batch may become empty: the whole table is replaced.
    rows = changed_rows(warehouse.raw_batches(CAMPAIGN), feed).fillna(f"feed-{uuid.uuid4().hex[:12]}", ["_batch"])
    warehouse.rewrite_raw(CAMPAIGN, rows, net_changes(feed), whole=True)
