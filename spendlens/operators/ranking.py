"""Places and ranks in one order over all rows, without gathering the rows in one task.

A window without partition columns sorts everything in a single task. Here the rows are
dealt to tasks by ranges of the order, each task numbers its own, and the counts of the
ranges before it say where its numbers begin.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.session import saved

# monotonically_increasing_id() holds the partition above this bit and the row's number below it.
_PARTITION_BIT = 33


def positions(rows: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The rows with their place in the order, from 1 and without gaps, as column `name`.

    Rows equal in the whole order stand together in one task, in no set order, so a value that
    many rows share needs a further column after it. The rows are read twice, first
    for a sample of the order; save them before if they are dear to compute.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = saved(ranged.withColumn("_number", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_number", _PARTITION_BIT)
    counts = sorted(numbered.groupBy(part.alias("part")).count().collect())  # one row for each task that had rows
    starts = accumulate((n for _, n in counts), initial=0)
    offsets = rows.sparkSession.createDataFrame([(p, before) for (p, _), before in zip(counts, starts, strict=False)], "_part long, _before long")
    place = F.col("_before") + F.col("_number") - F.shiftleft(F.col("_part"), _PARTITION_BIT) + 1
    return numbered.join(F.broadcast(offsets), part == F.col("_part")).select(*rows.columns, place.alias(name))


def dense_ranks(rows: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """The rows with the dense rank of `value`, highest first, among all rows alike in `by`.

    Equal values share a rank and the next value has the next number. A null value ranks last. Only
    distinct values are put in order, so a value that many rows share costs nothing.
    """
    rows_by = [F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)]
    groups = [f"_by_{i}" for i in range(len(by))]
    levels = positions(rows.select(*rows_by, F.col(value).alias("_value")).distinct(), [*map(F.col, groups), F.desc("_value")], "_place")
    if groups:
        first = levels.groupBy(*groups).agg(F.min("_place").alias("_first"))
        same = [F.col(f"l.{g}").eqNullSafe(F.col(f"f.{g}")) for g in groups]
        levels = levels.alias("l").join(first.alias("f"), same).select("l.*", (F.col("_place") - F.col("_first") + 1).alias("_rank"))
    else:
        levels = levels.withColumnRenamed("_place", "_rank")
    same = [F.col(c).eqNullSafe(F.col(g)) for c, g in [*zip(by, groups, strict=True), (value, "_value")]]
    return rows.join(levels, same).select(*[rows[c] for c in rows.columns], F.col("_rank").alias(name))
