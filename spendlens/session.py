"""Session settings the jobs are written for, and the shared work folder.

Jobs that keep state (loaded tables, load logs, stream checkpoints, staging)
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be visible to every executor, so it is read from the session.
Only a local session, whose one machine runs everything, gets a temporary
folder when it names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on. Adaptive execution re-plans joins from measured
# sizes (broadcasting a side only when it is small at run time) and splits
# skewed partitions; UTC keeps dates of timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        path = tempfile.mkdtemp(prefix="spendlens-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a folder shared by all executors"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared folder and read them back: they are computed once, and a lost executor costs nothing.

    The files stay until the folder is cleared, since results may still be read from them.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
