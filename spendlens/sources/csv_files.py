"""CSV files in a landing folder, read as the lines that the record parser takes.

Spark cuts large text files into splits and reads them in many tasks, which gives lines
without numbers. Here each line first gets its place within its split, and the line
counts of the splits before it then make that its number in the file. So a file of any size is
read in parallel, also when its quoted fields hold line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.session import saved

#: What a plain or streaming text source is read with.
OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def _plain(uri: Column) -> Column:
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _below(folder: str, uri: Column) -> Column:
    """A file's path below the landing folder. Spark gives files as encoded addresses."""
    path = F.regexp_replace(_plain(uri), "^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    root = urlsplit(folder).path.rstrip("/") + "/"
    return F.substr(path, F.instr(path, root) + F.lit(len(root)))


def located(text: DataFrame, folder: str) -> DataFrame:
    """Lines of a text source with their file, its time of landing and the split they were read from."""
    meta = F.col("_metadata")
    return text.select(
        _below(folder, meta["file_path"]).alias("path"),
        meta["file_modification_time"].alias("landed_at"),
        meta["file_block_start"].alias("split"),
        F.col("value").alias("line"),
    )


def numbered(lines: DataFrame) -> DataFrame:
    """``located`` lines with their ``line_no`` in the file, from 1.

    The lines are written to the shared folder first. So they are read from the landing area once, and
    places and counts stem from the same reading. A split's lines follow each other in one task.
    """
    rows = saved(lines.withColumn("_place", F.monotonically_increasing_id()), "landed")
    splits = rows.groupBy("path", "split").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("path", "split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(shifts, ["path", "split"]).select("path", "landed_at", (F.col("_place") + F.col("_shift")).cast(T.LongType()).alias("line_no"), "line")


def read_lines(spark: SparkSession, folder: str, locations: Sequence[str] | None = None) -> DataFrame:
    """``path``, ``landed_at``, ``line_no`` and ``line`` of all CSV files below the folder, or of those at the given locations."""
    where = [re.sub(r"([\[\]{}*?\\])", r"\\\1", x) for x in locations] if locations is not None else folder
    return numbered(located(spark.read.options(**OPTIONS).text(where), folder))


def files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``landed_at``, ``size`` and full ``location`` of all CSV files below the folder, without opening them. Files of no bytes are passed over."""
    listing = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.csv").load(folder)
    uri = F.col("_metadata")["file_path"]
    return listing.select(_below(folder, uri).alias("path"), F.col("modificationTime").alias("landed_at"), F.col("length").alias("size"), _plain(uri).alias("location"))
