"""Stateful jobs on a warehouse folder: loads, staging merges, mart rebuild.

Layout under the warehouse root (a folder shared by the cluster)::

    raw/<raw table>/_batch=<id>/      appended loads, one partition per load batch
    log/planned/_batch=<id>/          paths that a batch load set out to load
    log/results/_batch=<id>/          what the load made of each file
    log/load_log/_batch=<id>/         consumed paths, written last of their batch
    rejects/<prefix>/_batch=<id>/     rejected landed records
    held/<raw table>/_run=<id>/       raw rows held back by a merge
    changes/<raw table>/_run=<id>/    images of changed raw rows, until a merge consumes them
    staging/<table>/[ym=<yyyy-MM>/]   current rows; facts partitioned by month
    mart/ym=<yyyy-MM>/                the daily campaign mart
    lineage/                          the campaign of each ad, as the mart was last computed with
    reports/<dataset>/                data of each report visual
    work/<run id>/...                 staged results before they are published
    state/                            append-only log of staged and published runs

Plain Parquet has no transactions, so every write that replaces data goes
through two steps: the result is computed and written to ``work/`` (reading
only the current tables), recorded as *staged*, then copied over the target
(reading only the staged folder) and recorded as *published* together with
the load batches and changes it consumed. A rerun first republishes a run left staged, so a
failure between the steps never loses or applies a change twice.

Loads write each batch into its own ``_batch`` partition with dynamic
partition overwrite: a replayed batch overwrites its own rows.

Staging rows keep the order key of the raw row that won (``_loaded_at``,
``_source_file``, ``_file_row``), so a merge keeps the later of the stored
and the incoming row and merges commute: batches may arrive in any order and
a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators import reports as R
from spendlens.operators.mart import ad_lineage, campaign_daily_mart, changed_ads
from spendlens.operators.staging import ORDER, has_required, held_back, together
from spendlens.schemas import AD, AD_GROUP, BY_NAME, CAMPAIGN, FACT, FILE_RESULT_SCHEMA, LOAD_LOG_SCHEMA, MART_SCHEMA, SPECS, TableSpec
from spendlens.session import saved
from spendlens.sources import csv_files
from spendlens.sources import ingest as I
from spendlens.sources import landed as L

STATE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("staged_path", T.StringType()),
        T.StructField("consumed", T.ArrayType(T.StringType())),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("whole", T.BooleanType()),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("total_spend", T.DecimalType(22, 2)),
    ]
)

HIDDEN_ORDER = tuple(f"_{c}" for c in ORDER)
STAGING_NAMES = {CAMPAIGN.name: "campaign", AD_GROUP.name: "ad_group", AD.name: "ad", FACT.name: "fact"}


def month_of(col: str = "date"):
    return F.date_format(F.col(col), "yyyy-MM")


# Rows of a month that one task merges and writes. A larger month is split among several.
PART_ROWS = 250_000


def month_parts(rows: DataFrame) -> tuple[int, int]:
    """The number of parts that the largest month of these rows is split into, and the number of all rows."""
    largest, count = rows.groupBy(month_of().alias("ym")).count().agg(F.max("count"), F.sum("count")).first()
    return 1 + (largest or 0) // PART_ROWS, count or 0


# Keys delivered more than once that are broadcast, at about 50 bytes each. With more, all rows of a merge are shuffled.
BROADCAST_KEYS = 15_000_000


def repeated(hashes: DataFrame, count: int) -> DataFrame:
    """The hashes, of a single column, that occur more than once among this ``count``."""
    column = hashes.columns[0]
    return saved(together(hashes, column, count=count).groupBy(column).agg(F.count("*").alias("_n")).where("_n > 1").select(column), "repeated")


# Months or load batches that a task may write at once. Beyond them it sorts its rows.
OPEN_FILES = 100


# Tables are written several times on their way, so they are compressed well.
COMPRESSION = {"compression": "zstd"}


def write_parts(rows: DataFrame, path: str, partition: str, mode: str = "dynamic") -> None:
    """Replace partitions of a table, or with mode ``static`` all of it, without sorting the rows by partition first."""
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FILES)
    try:
        rows.write.mode("overwrite").options(**COMPRESSION, partitionOverwriteMode=mode).partitionBy(partition).parquet(path)
    finally:
        conf.set(setting, before)


def touched_months(rows: DataFrame) -> list[str]:
    """The months that the mergeable ones of these raw fact rows fall in. Only the key columns are read."""
    return [row.ym for row in rows.where(has_required(FACT)).select(month_of().alias("ym")).distinct().collect()]


# State entries of this name list the months that a fact merge touched, until the mart is computed anew for them.
_FACT_MONTHS = "fact_months"


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    # --- paths ---------------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def raw_path(self, spec: TableSpec) -> str:
        return self.path("raw", spec.name)

    def staging_path(self, spec: TableSpec) -> str:
        return self.path("staging", STAGING_NAMES[spec.name])

    # --- reading -------------------------------------------------------------

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        rows = self.written(path, schema)  # a table never written reads as empty
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def written(self, path: str, schema: T.StructType) -> DataFrame | None:
        """The rows under a path, None if nothing was written there yet."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def raw(self, spec: TableSpec) -> DataFrame:
        return self._read(self.raw_path(spec), spec.raw_schema()).select(*spec.raw_schema().fieldNames())

    def load_log(self, exclude_batch: str | None = None) -> DataFrame:
        log = self._read(self.path("log", "load_log"), T.StructType(LOAD_LOG_SCHEMA.fields + [T.StructField("_batch", T.StringType())]))
        if exclude_batch is not None:
            log = log.where(F.col("_batch") != F.lit(exclude_batch))
        return log.select("path", "pipe", "loaded_at")

    def raw_batches(self, spec: TableSpec) -> DataFrame:
        """The raw rows with the load batch (``_batch``) of each."""
        return self._read(self.raw_path(spec), self.stored_schema(spec.name))

    def stored_schema(self, table: str) -> T.StructType:
        """Columns of a table's files, with its partition column."""
        month = T.StructField("ym", T.StringType())
        if table == "mart":
            return T.StructType(MART_SCHEMA.fields + [month])
        if table == "campaign_daily_totals":
            return T.StructType(TOTALS_SCHEMA.fields + [month])
        if table in BY_NAME:
            return T.StructType([*BY_NAME[table].raw_schema().fields, T.StructField("_batch", T.StringType())])
        spec = next(s for s in SPECS if STAGING_NAMES[s.name] == table)
        schema = spec.staging_schema()
        for c, t in zip(HIDDEN_ORDER, (T.TimestampType(), T.StringType(), T.LongType())):
            schema = schema.add(c, t)
        return schema.add(month) if spec is FACT else schema

    def staging_stored(self, spec: TableSpec, months: Sequence[str] | None = None) -> DataFrame:
        """Staging rows with their order keys. With ``months``, no other month's facts are read."""
        rows = self._read(self.staging_path(spec), self.stored_schema(STAGING_NAMES[spec.name]))
        return (rows if months is None else rows.where(F.col("ym").isin(*months))).drop("ym")

    def staging(self, spec: TableSpec, months: Sequence[str] | None = None) -> DataFrame:
        """The current staging table, as its consumers see it."""
        return self.staging_stored(spec, months).select(*spec.staging_schema().fieldNames())

    def mart(self) -> DataFrame:
        df = self._read(self.path("mart"), self.stored_schema("mart"))
        return df.select(*MART_SCHEMA.fieldNames())

    def campaign_daily_totals(self) -> DataFrame:
        return self._read(self.path("campaign_daily_totals"), self.stored_schema("campaign_daily_totals")).drop("ym")

    def state(self) -> DataFrame:
        return self._read(self.path("state"), STATE_SCHEMA)

    def last_state(self, table: str):
        rows = (
            self.state()
            .where(F.col("table") == table)
            .orderBy(F.col("recorded_at").desc(), F.col("status").desc())
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def unconsumed(self, table: str, names: DataFrame) -> list[str]:
        """Those of the load batches or change runs that no published merge of the table has consumed."""
        names = names.toDF("name").distinct()
        done = self.state().where((F.col("table") == table) & (F.col("status") == "published")).select(F.explode("consumed").alias("name"))
        return sorted(row.name for row in names.join(done, "name", "left_anti").collect())

    # --- writing -------------------------------------------------------------

    def _record(self, table: str, run_id: str, status: str, staged: str | None, consumed, whole: bool = False) -> None:
        row = [(table, run_id, status, staged, consumed, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), whole)]
        self.spark.createDataFrame(row, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("state"))

    def append_batch(self, path: str, df: DataFrame, batch: str, column: str = "_batch") -> None:
        """Write ``df`` as partition ``batch``; a replay overwrites it."""
        # Into the partition's own folder: partitionBy would sort all rows by this one value.
        df.write.mode("overwrite").options(**COMPRESSION).parquet(f"{path}/{column}={batch}")

    def _publish(self, table: str, staged: str, target: str, partition: str | None, whole: bool = False) -> None:
        """Copy a staged result over its target, reading only the staged copy.

        Only the partitions present in the staged result are replaced, or
        the ``whole`` target.
        """
        df = self._read(staged, self.stored_schema(table))
        if partition:
            write_parts(df, target, partition, "static" if whole else "dynamic")
        else:
            df.write.mode("overwrite").parquet(target)

    def _finish_staged(self, table: str, target: str, partition: str | None) -> None:
        last = self.last_state(table)
        if last is not None and last["status"] == "staged":
            self._publish(table, last["staged_path"], target, partition, bool(last["whole"]))
            self._record(table, last["run_id"], "published", last["staged_path"], last["consumed"])

    def finish_rewrite(self, spec: TableSpec) -> None:
        """Complete a rewrite of the raw table that a failure cut short."""
        self._finish_staged(spec.name, self.raw_path(spec), "_batch")

    def rewrite_raw(self, spec: TableSpec, rows: DataFrame, images: DataFrame, whole: bool = False) -> str:
        """Replace raw rows, given with their ``_batch``, and keep the changed rows' images for the next merge.

        Batches that ``rows`` lacks stay, unless it is the ``whole`` table. Images without a finished rewrite do no
        harm: a merge takes their keys anew from the raw table, whatever that holds.
        """
        self.finish_rewrite(spec)
        run = uuid.uuid4().hex[:12]
        staged = self.path("work", run, spec.name)
        rows.write.parquet(staged)
        images.write.parquet(self.path("changes", spec.name, f"_run={run}"))
        self._record(spec.name, run, "staged", staged, None, whole)
        self._publish(spec.name, staged, self.raw_path(spec), "_batch", whole)
        self._record(spec.name, run, "published", staged, None)
        return run

    # --- loads ---------------------------------------------------------------

    def load_files(self, lines: DataFrame, spec: TableSpec, now, strict: bool = False, batch: str | None = None) -> str:
        """Load the landed files of ``spec`` that the log lacks.

        Rows, rejects and the consumed paths are written under one batch id. Without
        ``batch``, the paths are recorded before any row is written. A batch that a
        failure left unlogged is first loaded again with the same paths and id, which
        overwrites what it had written; files landed since then go to a batch of their own.
        """
        own = lines.where(F.col("path").startswith(spec.prefix + "/"))
        if batch is not None:
            self._load(own, spec, now, strict, batch)
            return batch
        schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("_batch", T.StringType())])
        planned = self._read(self.path("log", "planned", spec.prefix), schema)
        logged = self._read(self.path("log", "load_log"), schema)
        for (left,) in planned.select("_batch").distinct().join(logged.select("_batch").distinct(), "_batch", "left_anti").collect():
            paths = planned.where(F.col("_batch") == left).select("path")
            self._load(own.join(paths, "path", "left_semi"), spec, now, strict, left)
        todo = I.unloaded(own, self.load_log()).select("path").distinct()
        if todo.isEmpty():
            return ""
        batch = uuid.uuid4().hex[:16]
        self.append_batch(self.path("log", "planned", spec.prefix), todo, batch)
        paths = self._read(self.path("log", "planned", spec.prefix), schema).where(F.col("_batch") == batch).select("path")
        self._load(own.join(paths, "path", "left_semi"), spec, now, strict, batch)
        return batch

    def _load(self, lines: DataFrame, spec: TableSpec, now, strict: bool, batch: str) -> None:
        todo = I.unloaded(L.under_prefix(lines, spec.prefix), self.load_log(exclude_batch=batch))
        # The files are parsed once; rows, rejects and results are all taken from what came of it.
        parsed = saved(L.parse_records(L.records(todo), spec, strict=strict), "parsed")
        self.append_batch(self.raw_path(spec), L.accepted_rows(parsed, spec, now), batch)
        self.append_batch(self.path("rejects", spec.prefix), L.rejected_rows(parsed), batch)
        self.append_batch(self.path("log", "results"), I.file_results(todo, parsed, spec, now), batch)
        # The log comes last: a failure before it leaves the paths unlogged, and the
        # rerun rewrites the same batch.
        results = self._read(self.path("log", "results"), T.StructType([*FILE_RESULT_SCHEMA.fields, T.StructField("_batch", T.StringType())]))
        self.append_batch(self.path("log", "load_log"), results.where(F.col("_batch") == batch).select("path", F.lit(spec.pipe).alias("pipe"), "loaded_at"), batch)

    def load_csv_files(self, folder: str, spec: TableSpec, now, strict: bool = False) -> str:
        """Load the CSV files below ``folder`` that the log lacks; only these are opened."""
        landed = csv_files.files(self.spark, folder).where(F.col("path").startswith(spec.prefix + "/"))
        todo = [row.location for row in I.unloaded(landed, self.load_log()).select("location").collect()]  # names only
        return self.load_files(csv_files.read_lines(self.spark, folder, todo), spec, now, strict) if todo else ""

    def file_results(self, now=None, hours: int = 24) -> DataFrame:
        """What finished loads made of each file, as they recorded it; with ``now``, only those of the hours before it."""
        fields = [*FILE_RESULT_SCHEMA.fields, T.StructField("_batch", T.StringType())]
        done = self._read(self.path("log", "load_log"), T.StructType(fields[-1:])).distinct()
        found = self._read(self.path("log", "results"), T.StructType(fields)).join(done, "_batch", "left_semi").drop("_batch")
        if now is None:
            return found
        moment = F.lit(now).cast("timestamp")
        return found.where(F.col("loaded_at").between(moment - F.expr(f"INTERVAL {int(hours)} HOURS"), moment))

    def merge_fact_batch(self, rows: DataFrame, now, batch: str) -> list[str]:
        """Merge a batch of raw fact rows into staging; return the touched months."""
        self._finish_staged("fact", self.staging_path(FACT), "ym")
        staged = self.path("work", f"stream-{batch}-{uuid.uuid4().hex[:12]}", "fact")
        months = touched_months(rows)
        merged = self.merge_rows(FACT, rows, now, batch, months)
        write_parts(merged, staged, "ym")
        self._record(_FACT_MONTHS, uuid.uuid4().hex[:12], "pending", None, months)
        self._record("fact", batch, "staged", staged, [])
        self._publish("fact", staged, self.staging_path(FACT), "ym")
        self._record("fact", batch, "published", staged, [])
        return months

    # --- staging merges ------------------------------------------------------

    def merge_rows(self, spec: TableSpec, incoming: DataFrame, now, run_id: str, months: Sequence[str] | None = None) -> DataFrame:
        """Staging rows after merging ``incoming`` raw rows (not yet written).

        Per key the row with the greatest order key wins, whether stored or
        incoming. For facts only the months the incoming rows touch, or the given ``months``, are
        returned; other months are left as they are.
        """
        arrived = incoming.where(has_required(spec)).select(
            *spec.keys,
            *spec.values,
            *[F.col(c).alias(h) for c, h in zip(ORDER, HIDDEN_ORDER)],
            F.lit(now).cast("timestamp").alias("updated_at"),
        )
        stored = self.staging_stored(spec, touched_months(incoming) if spec is FACT and months is None else months)
        both = stored.select(*arrived.columns).unionByName(arrived)
        if spec is not FACT:
            return self._latest(together(both, *spec.keys), spec, spec.keys)
        parts, count = month_parts(both)
        both = both.select("*", month_of().alias("ym"), F.xxhash64(*spec.keys).alias("_hash"))
        again = repeated(both.select("_hash"), count)
        few = again.count() <= BROADCAST_KEYS
        if few:
            both = both.join(F.broadcast(again.withColumn("_again", F.lit(True))), "_hash", "left")
        # The rows of a month are brought together as they will be written, so they are shuffled once.
        rows = (both.where("_again") if few else both).withColumn("_part", F.pmod(F.hash("ad_id"), F.lit(parts)))
        latest = self._latest(together(rows, "ym", "_part", count=count), spec, ["ym", "_part"], ["ym"])
        if not few:
            return latest
        # Most facts are delivered once. They stay in the order they were loaded in, which holds few months a file.
        return both.where("_again IS NULL").select(*latest.columns).unionByName(saved(latest, "latest"))

    @staticmethod
    def _latest(rows: DataFrame, spec: TableSpec, near: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
        """The latest of the rows of each key, with the columns ``also``; those of a key lie together by ``near``."""
        # Of equal rows the one merged first stays, so a replay leaves ``updated_at`` as it was.
        order = F.struct(*[F.col(h) for h in HIDDEN_ORDER], (-F.unix_micros("updated_at")).alias("_age"))
        rest = [*spec.values, *HIDDEN_ORDER, "updated_at"]
        # Spark sorts by these columns in turn. An ad's rows of one place follow each other, so they take less room in files.
        order_of_files = ["ad_id", "country", "city", "device"] if spec is FACT else []
        grouped = rows.groupBy(*dict.fromkeys([*near, *order_of_files, *spec.keys]))
        merged = grouped.agg(F.max(F.struct(order.alias("_o"), *[F.col(c) for c in rest])).alias("_m"))
        out = merged.select(*also, *spec.keys, *[F.col(f"_m.{c}").alias(c) for c in rest])
        return out.select(*spec.columns, "updated_at", *HIDDEN_ORDER, *also)

    @staticmethod
    def _by_month(rows: DataFrame) -> DataFrame:
        """Rows of a month are brought together, so that it is written as few files; a large month is split again."""
        return rows.withColumn("ym", month_of()).hint("rebalance", F.col("ym"))

    def _retaken(self, spec: TableSpec, merged: DataFrame, changes: DataFrame, now) -> DataFrame:
        """Merged staging rows with every key that a change touched taken anew from the raw table.

        So a row that got another key leaves the old one, unless other raw rows still have it,
        and a change that was taken back leaves no trace.
        """
        touched = changes.select(*spec.keys).na.drop().distinct()
        rows = self.raw(spec).where(has_required(spec)).join(touched, list(spec.keys), "left_semi")
        packed = F.max(F.struct(*ORDER, *spec.values)).alias("_r")
        latest = rows.groupBy(*spec.keys).agg(packed).select(
            *spec.keys,
            *[F.col(f"_r.{c}").alias(c) for c in spec.values],
            F.lit(now).cast("timestamp").alias("updated_at"),
            *[F.col(f"_r.{c}").alias(h) for c, h in zip(ORDER, HIDDEN_ORDER)],
        )
        columns = [c for c in merged.columns if c != "ym"]
        out = merged.join(touched, list(spec.keys), "left_anti").select(*columns).unionByName(latest.select(*columns))
        return self._by_month(out) if spec is FACT else out

    def refresh_staging(self, spec: TableSpec, now) -> bool:
        """Merge the load batches and changes that no merge has consumed; return whether there were any.

        Rows missing a required column are written to ``held/`` and never reach staging.
        Batches count as consumed only once the merged rows are published.
        """
        table = STAGING_NAMES[spec.name]
        partition = "ym" if spec is FACT else None
        self.finish_rewrite(spec)
        self._finish_staged(table, self.staging_path(spec), partition)
        raw = self.raw_batches(spec)
        batches = self.unconsumed(table, raw.select("_batch"))
        changes = self.written(self.path("changes", spec.name), self._changes_schema(spec))
        runs = [] if changes is None else self.unconsumed(table, changes.select("_run"))
        if not batches and not runs:
            return False
        pending = raw.where(F.col("_batch").isin(*batches)).drop("_batch")
        run_id = uuid.uuid4().hex[:12]
        held_back(pending, spec).write.mode("overwrite").parquet(self.path("held", spec.name, f"_run={run_id}"))
        staged = self.path("work", run_id, table)
        keys = pending.select(*spec.keys)
        if runs:
            changes = changes.where(F.col("_run").isin(*runs))
            keys = keys.unionByName(changes.select(*spec.keys))
        months = touched_months(keys) if spec is FACT else None
        merged = self.merge_rows(spec, pending, now, run_id, months)
        if runs:
            merged = self._retaken(spec, merged, changes, now)
        if partition:
            write_parts(merged, staged, partition)
        else:
            merged.write.mode("overwrite").options(**COMPRESSION).parquet(staged)
        if spec is FACT:
            self._clear_months(table, months, staged, self.staging_path(spec))
            self._record(_FACT_MONTHS, run_id, "pending", None, months)
        consumed = batches + runs
        self._record(table, run_id, "staged", staged, consumed)
        self._publish(table, staged, self.staging_path(spec), partition)
        self._record(table, run_id, "published", staged, consumed)
        return True

    def _clear_months(self, table: str, months: Sequence[str], staged: str, target: str) -> None:
        """Empty those of the computed months that have no row any more; publishing replaces only months that have some."""
        schema = self.stored_schema(table)
        left = {row.ym for row in self._read(staged, schema).select("ym").distinct().collect()}
        stored = {row.ym for row in self._read(target, schema).where(F.col("ym").isin(*months)).select("ym").distinct().collect()}
        for month in stored - left:
            self.spark.createDataFrame([], T.StructType([f for f in schema if f.name != "ym"])).write.mode("overwrite").parquet(f"{target}/ym={month}")

    def _changes_schema(self, spec: TableSpec) -> T.StructType:
        fields = [T.StructField("action", T.StringType()), T.StructField("is_update", T.BooleanType()), T.StructField("_run", T.StringType())]
        return T.StructType(spec.raw_schema().fields + fields)

    def changes(self, spec: TableSpec = CAMPAIGN) -> DataFrame:
        """Images of changed raw rows by the run (``_run``) that changed them."""
        return self._read(self.path("changes", spec.name), self._changes_schema(spec))

    # --- mart ----------------------------------------------------------------

    def refresh_mart(self, whole: bool = False) -> list[str] | None:
        """Bring the mart up to date with staging; return the months computed anew, None for all.

        These are the months of facts merged since the last time, and those with facts of ads that now
        roll up to another campaign, or to one with another name or channel. A ``whole`` refresh, like the
        first, computes every month. The ads' campaigns are kept last, so a run that fails is made up for by the next.
        """
        self._finish_staged("mart", self.path("mart"), "ym")
        entries = self.state().where(F.col("table") == _FACT_MONTHS)
        pending = self.unconsumed("mart", entries.select("run_id"))
        dimensions = self.staging(AD), self.staging(AD_GROUP), self.staging(CAMPAIGN)
        lineage = saved(ad_lineage(*dimensions), "lineage")
        known = self.written(self.path("lineage"), lineage.schema)
        months = None
        if not whole and known is not None:
            moved = self._read(self.staging_path(FACT), self.stored_schema("fact")).join(changed_ads(known, lineage), "ad_id", "left_semi").select("ym")
            merged = entries.where(F.col("run_id").isin(*pending)).select(F.explode("consumed").alias("ym"))
            months = sorted(row.ym for row in moved.unionByName(merged).distinct().collect())
            if not months:
                return months
        run_id = uuid.uuid4().hex[:12]
        staged = self.path("work", run_id, "mart")
        facts = self.staging(FACT, months)
        parts, count = month_parts(facts)
        mart = campaign_daily_mart(facts, *dimensions, month_parts=parts, count=count, ads=dimensions[0].count()).withColumn("ym", month_of())
        write_parts(mart, staged, "ym")
        if months is not None:
            self._clear_months("mart", months, staged, self.path("mart"))
        self._record("mart", run_id, "staged", staged, pending, whole=months is None)
        self._publish("mart", staged, self.path("mart"), "ym", whole=months is None)
        lineage.write.mode("overwrite").parquet(self.path("lineage"))
        self._record("mart", run_id, "published", staged, pending)
        return months

    def daily_refresh(self, now, fail_before: str | None = None) -> DataFrame:
        """Merge campaign, ad group, ad and fact changes in order, then bring the mart up to date.

        A failing step raises and leaves its changes and every later step's
        pending. ``fail_before`` names a step to fail on purpose, for drills.
        """
        for spec in SPECS:
            if fail_before == STAGING_NAMES[spec.name]:
                raise RuntimeError(f"refresh stopped before {fail_before}")
            self.refresh_staging(spec, now)
        if fail_before == "mart":
            raise RuntimeError("refresh stopped before mart")
        # Always: an earlier run or the stream may have merged changes and not come this far.
        self.refresh_mart()
        return self.mart()

    # --- reports -------------------------------------------------------------

    def publish_report(self, mart: DataFrame, now: dt.datetime) -> DataFrame:
        """Write the data of each visual as a table under ``reports/``; return all in one shape, with the refresh label."""
        parts = []
        for name, (rows, keys) in R.page_datasets(mart, R.in_utc(now).date()).items():
            path = self.path("reports", name)
            rows.write.mode("overwrite").parquet(path)
            parts.append(R.measures_long(name, self._read(path, rows.schema), keys))
        return reduce(DataFrame.unionByName, parts).withColumn("last_refreshed", F.lit(R.refresh_label(now)))


def seed(warehouse: Warehouse, raw_tables: dict[str, DataFrame], load_log: DataFrame | None = None) -> None:
    """Start a warehouse from existing raw tables, by name, and an existing load log. Raw tables that aren't given are empty."""
    for spec in SPECS:
        if spec.name in raw_tables:
            warehouse.append_batch(warehouse.raw_path(spec), raw_tables[spec.name].select(*spec.raw_schema().fieldNames()), "seed")
    if load_log is not None:
        warehouse.append_batch(warehouse.path("log", "load_log"), load_log.select("path", "pipe", "loaded_at"), "seed")
