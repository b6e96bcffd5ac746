"""Landing-area reports: unloaded files, recent load results, rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources import ingest as I
from spendlens.sources.tables import read_table


def _landing(spark, root):
    return read_table(spark, root, "landed_lines"), read_table(spark, root, "load_log")


INGEST_BACKLOG_SQL = """
SELECT path, split_part(path, '/', 1) AS prefix, MIN(landed_at) AS landed_at, CAST(COUNT(*) AS BIGINT) AS line_count
FROM landed_lines WHERE path NOT IN (SELECT path FROM load_log) GROUP BY path"""


def ingest_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Landed files not yet loaded, with their landing time and line count."""
    lines, log = _landing(spark, root)
    return I.ingest_backlog(lines, log)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record the streaming loaders reject, with the failing column."""
    lines, _ = _landing(spark, root)
    return I.ingest_rejects(lines)


def load_history_24h(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Per-file load results for the 24 hours before ``now``.

    Without ``now``, the time of the latest logged load.
    """
    lines, log = _landing(spark, root)
    if now is None:
        now = log.agg(F.max("loaded_at").alias("t")).first()["t"]
    return I.load_history(lines, log, now)
