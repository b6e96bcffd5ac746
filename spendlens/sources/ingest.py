"""Loading landed files into the raw tables, and the landing-area reports.

These functions are pure: they take the landed lines and the load log as
DataFrames and return what a load would record or report on. The jobs that append and log live in
``spendlens.plans.warehouse`` and ``spendlens.streaming.jobs``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.schemas import SPECS, TableSpec
from spendlens.sources import landed as L


def unloaded(lines: DataFrame, load_log: DataFrame) -> DataFrame:
    """Lines of paths not in the load log (paths compared exactly)."""
    done = load_log.select("path").distinct()
    return lines.join(done, "path", "left_anti")


def load_status(loaded: Column, rejected: Column) -> Column:
    return F.when(loaded == 0, F.lit("Load failed")).when(rejected == 0, F.lit("Loaded")).otherwise(F.lit("Partially loaded"))


def file_results(paths: DataFrame, parsed: DataFrame, spec: TableSpec, now) -> DataFrame:
    """What a load made of each file: its records, how many were loaded and rejected, and the first reject.

    ``parsed`` are the typed records of the files at ``paths``; a file without any has a row too.
    """
    rejected = F.when(~F.col("accepted"), F.struct("file_row", "failed_column"))
    counts = parsed.groupBy("path").agg(F.count("*").alias("records"), F.count_if("accepted").alias("rows_loaded"), F.min(rejected).alias("_first"))
    found = paths.select("path").distinct().join(counts, "path", "left").na.fill(0, ["records", "rows_loaded"])
    return found.withColumn("rows_rejected", F.col("records") - F.col("rows_loaded")).select(
        "path",
        F.lit(spec.name).alias("table_name"),
        "records",
        "rows_loaded",
        "rows_rejected",
        F.col("_first.file_row").cast("bigint").alias("first_error_row"),
        F.col("_first.failed_column").alias("first_error_column"),
        load_status(F.col("rows_loaded"), F.col("rows_rejected")).alias("status"),
        F.lit(now).cast("timestamp").alias("loaded_at"),
    )


def parsed_all_layouts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Records of every prefix checked against its own layout.

    Keeps ``path``, ``file_row``, ``line_no``, ``record``, ``failed_column``
    and ``accepted``.
    """
    values = F.transform(L.split_fields(F.col("record")), L.field_value)
    recs = L.records(lines).withColumn("_values", values)
    failed = F.coalesce(*[F.when(F.col("path").startswith(s.prefix + "/"), F.coalesce(L.unclosed_column(s), L.failed_column(F.col("_values"), s, strict))) for s in SPECS])
    known = reduce(Column.__or__, [F.col("path").startswith(s.prefix + "/") for s in SPECS])
    return recs.where(known).select("path", "file_row", "line_no", "record", failed.alias("failed_column")).withColumn("accepted", F.col("failed_column").isNull())


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Every landed record the streaming loaders reject, loaded or not."""
    return parsed_all_layouts(lines).where(~F.col("accepted")).select(
        "path", F.col("file_row").cast("bigint").alias("file_row"), "line_no", "failed_column", "record"
    )


def ingest_backlog(lines: DataFrame, load_log: DataFrame) -> DataFrame:
    """Landed paths not yet in the load log, with age and size."""
    return (
        unloaded(lines, load_log)
        .groupBy("path")
        .agg(F.min("landed_at").alias("landed_at"), F.count("*").cast("bigint").alias("line_count"))
        .select("path", F.substring_index("path", "/", 1).alias("prefix"), "landed_at", "line_count")
    )


def load_history(lines: DataFrame, load_log: DataFrame, now, hours: int = 24) -> DataFrame:
    """Per logged load in the last ``hours``: records seen, loaded and rejected.

    Only the files of the window's log entries are parsed; each file's
    counts are one aggregation, joined back to its log entries.
    """
    t = F.lit(now).cast("timestamp")
    recent = load_log.where(
        (F.col("loaded_at") >= t - F.expr(f"INTERVAL {int(hours)} HOURS")) & (F.col("loaded_at") <= t)
    )
    wanted = lines.join(recent.select("path").distinct(), "path", "left_semi")
    per_file = (
        parsed_all_layouts(wanted)
        .groupBy("path")
        .agg(
            F.count("*").cast("bigint").alias("records"),
            F.sum(F.col("accepted").cast("int")).cast("bigint").alias("rows_loaded"),
        )
    )
    landed_paths = lines.select("path").distinct()
    rows = (
        recent.join(landed_paths, "path", "left_semi")
        .join(per_file, "path", "left")
        .select(
            "path",
            "pipe",
            "loaded_at",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        )
        .withColumn("rows_rejected", F.col("records") - F.col("rows_loaded"))
    )
    return rows.withColumn("status", load_status(F.col("rows_loaded"), F.col("rows_rejected")))
