"""Keyed staging: one current row per key, taken from the raw deliveries.

Raw tables only ever receive appends, so the staging value of a key is the
latest delivered row of that key: greatest ``loaded_at``, then greatest
``source_file``, then greatest ``file_row``. Rows that lack a column staging
requires are held back and listed instead.

The latest row is found with a grouped ``max`` over a struct whose leading
fields are the ordering columns. Spark sorts the rows for it. They are brought
together by key first, so that each is sorted once, in partitions that get smaller
with more of them, and not also in the large parts that the files are read in.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.schemas import LINEAGE, TableSpec

ORDER = LINEAGE[2], LINEAGE[0], LINEAGE[1]  # loaded_at, source_file, file_row


# Rows that one task sorts. More rows are dealt to more tasks, whatever the session's number of shuffle partitions.
TASK_ROWS = 500_000


def together(rows: DataFrame, *near: str, count: int | None = None) -> DataFrame:
    """The rows, those with equal values of ``near`` in one partition; given their ``count``, no partition gets large with it."""
    tasks = 1 + (count or 0) // TASK_ROWS
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *near) if tasks > usual else rows.repartition(*near)


@dataclass(frozen=True)
class DayParts:
    """How facts are dealt to tasks by their day, and a day with more facts than one task sorts in several ``parts``.

    Files hold the facts of few days. So the rows that a task gets from a file come one after the other, with much in
    common, and take little room in a shuffle. A part has all facts of its places and devices on a day, whatever their ad.
    """

    count: int
    parts: int

    near = "date", "_part"

    @classmethod
    def of(cls, facts: DataFrame) -> DayParts:
        """Counts the facts of each day at once."""
        count, most = facts.groupBy("date").count().agg(F.sum("count"), F.max("count")).first()
        return cls(count or 0, 1 + 4 * (most or 0) // TASK_ROWS)  # small, as a task can get several

    def facts(self, facts: DataFrame) -> DataFrame:
        """The facts with their part of the day."""
        return facts.withColumn("_part", F.pmod(F.hash("country", "city", "device"), F.lit(self.parts)))


def has_required(spec: TableSpec) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.required])


def held_back(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows that never reach staging because a required column is null."""
    return raw.where(~has_required(spec))


def latest_per_key(
    raw: DataFrame, spec: TableSpec, keep_lineage: bool = False, values=None, near=None, count: int | None = None
) -> DataFrame:
    """One row per key: the values of its latest delivery, nulls included.

    ``values`` narrows the carried columns to those a caller needs; the
    packed struct is opaque to column pruning, so narrowing here is what
    keeps unused columns out of the shuffle. ``near`` names the key columns
    whose equal values share a partition, all by default; a join or grouping
    by these needs no further shuffle. It may also name columns that follow from the key; they are
    returned too. ``count``, the number of raw rows, keeps
    the partitions of a large table small.
    """
    carried = list(spec.values if values is None else values)
    carried += list(LINEAGE) if keep_lineage else []
    packed = F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in carried if c not in ORDER])
    near = near or spec.keys
    latest = (
        together(raw.where(has_required(spec)), *near, count=count)
        .groupBy(*near, *[k for k in spec.keys if k not in near])
        .agg(F.max(packed).alias("_latest"))
    )
    return latest.select(*spec.keys, *[c for c in near if c not in spec.keys], *[F.col(f"_latest.{c}").alias(c) for c in carried])


def staging_rows(raw: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """The staging table of ``spec`` computed from all raw rows.

    With ``now`` given, ``updated_at`` is stamped on every row.
    """
    cur = latest_per_key(raw, spec)
    cols = [F.col(c) for c in spec.columns]
    if now is not None:
        cols.append(F.lit(now).cast("timestamp").alias("updated_at"))
    return cur.select(*cols)
