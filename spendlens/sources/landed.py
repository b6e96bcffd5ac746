"""Landed CSV files, read from a table of their lines, as typed records.

The landing area is given as one row per text line (``path``, ``landed_at``,
``line_no``, ``line``). A file is its lines in ``line_no`` order; line 1 is a
header. Fields are comma-separated and optionally quoted with ``"``, where
``""`` is a quote and a line break inside quotes continues the field, so a
record may span lines.

Only a quote at the start of a field opens it; one inside an unquoted field is text.
So record boundaries depend on every earlier line of the file, and one file may hold a
large share of all lines. The lines are therefore cut into blocks of fixed size. Each
block is read for both cases, entered outside or inside quotes, and a window over one
row per block then tells which case holds. No file is ever held by one task.

Typing follows the loaders' rules:

* unquoted ``NULL``, ``null`` or empty give null; quoted ``""`` gives ``''``;
  other text is kept exactly;
* integers accept fractions, rounded half away from zero;
* money is rounded half up to two decimals and must fit ``decimal(12,2)``;
* dates are ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``dd-MMM-yyyy`` and real days;
* a field failing its type rejects the record, naming the first such field.

Streaming loads pad missing trailing fields with null and ignore extra
ones; strict (bulk) loads reject a record with the wrong field count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.schemas import TableSpec

# Lines per block.
BLOCK_LINES = 1 << 16

# The whole fields of a line, each with its comma, and an open quoted field at its end.
_WHOLE_FIELDS = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+'
_OPEN_FIELD = r'"(?:[^"]++|"")*+\z'
# Lines that end inside quotes when they start outside of them, and when they start inside.
OPENS = rf"\A{_WHOLE_FIELDS}{_OPEN_FIELD}"
STAYS_OPEN = rf'\A(?:[^"]++|"")*+(?:\z|"[^,]*+,{_WHOLE_FIELDS}{_OPEN_FIELD})'

# One field: a complete quoted field followed by a comma or the end, or any
# run of characters up to the next comma. Possessive quantifiers keep long
# quoted fields from deep regex backtracking.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"$'

NULL_TOKENS = ("", "NULL", "null")
DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")
MONEY_LIMIT = 10**10


def _open_before(rows: DataFrame, part: list[str], order: str) -> DataFrame:
    """Add `_before_0` and `_before_1`: is a quote open before the row, if `part` is entered outside or inside quotes?

    A row's `_after_0` and `_after_1` say the same of its end. A row with both alike settles
    the state; one that swaps them flips it. So the state is that of the last row that
    settled it, and the flips since.
    """
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flip = (F.col("_after_0") > F.col("_after_1")).cast("int")
    rows = rows.withColumn("_flips", F.sum(flip).over(upto)).withColumn("_flip", flip)
    settled = F.when(F.col("_after_0") == F.col("_after_1"), F.col("_after_0") + F.col("_flips"))
    rows = rows.withColumn("_settled", F.last(settled, ignorenulls=True).over(before))
    flips = F.col("_flips") - F.col("_flip")
    states = {f"_before_{e}": (flips + F.coalesce("_settled", F.lit(e))) % 2 for e in (0, 1)}
    return rows.withColumns(states).drop("_flips", "_flip", "_settled")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip one trailing ``\\r`` and a byte-order mark before line 1."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.select("path", "landed_at", "line_no", text.alias("line"))


def records(lines: DataFrame, block: int = BLOCK_LINES) -> DataFrame:
    """Assemble CSV records from landed lines.

    Returns one row per data record: ``path``, ``landed_at``, ``file_row`` (record
    number from 1), ``line_no`` of its first line, ``record`` (its lines joined by a
    line break) and ``unclosed``. The first record is the header, whatever it holds, and is
    left out. Empty lines at a file's end are not records; one before a filled line is.

    A quote that is still open at the end of its file would make everything after it one
    record. Such a record is ``unclosed``; it keeps its first line only, so that no task gathers the rest.
    """
    cleaned = clean_lines(lines).select(
        "*",
        F.floor(F.col("line_no") / block).alias("_block"),
        F.col("line").rlike(OPENS).cast("int").alias("_after_0"),
        F.col("line").rlike(STAYS_OPEN).cast("int").alias("_after_1"),
    )
    either = _open_before(cleaned, ["path", "_block"], "line_no")
    earlier = Window.partitionBy("path", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    for e in (0, 1):
        either = either.withColumn(f"_start_{e}", (F.col(f"_before_{e}") == 0).cast("long"))
    either = either.withColumns({f"_count_{e}": F.coalesce(F.sum(f"_start_{e}").over(earlier), F.lit(0)) for e in (0, 1)})

    def end(e: int) -> Column:
        after = F.when(F.col(f"_before_{e}") == 0, F.col("_after_0")).otherwise(F.col("_after_1"))
        return F.max_by(after, "line_no").alias(f"_after_{e}")

    filled = F.max(F.when(F.col("line") != "", F.col("line_no"))).alias("_filled")
    blocks = either.groupBy("path", "_block").agg(end(0), end(1), filled, *[F.sum(f"_start_{e}").alias(f"_starts_{e}") for e in (0, 1)])
    across = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.col("_before_0") == 1
    starts = F.when(inside, F.col("_starts_1")).otherwise(F.col("_starts_0"))
    ends_open = F.when(inside, F.col("_after_1")).otherwise(F.col("_after_0")) == 1
    file = Window.partitionBy("path")
    entered = _open_before(blocks, ["path"], "_block").select(
        "path",
        "_block",
        inside.alias("_inside"),
        F.coalesce(F.sum(starts).over(across), F.lit(0)).alias("_offset"),
        F.max("_filled").over(file).alias("_last"),
        F.when(F.max(F.struct("_block", ends_open.alias("open"))).over(file)["open"], F.sum(starts).over(file) - 1).alias("_unclosed"),
    )

    def case(name: str) -> Column:
        return F.when(F.col("_inside"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))

    numbered = either.join(entered, ["path", "_block"]).select(
        "path", "landed_at", "line_no", "line", "_after_0", "_after_1", "_last", "_unclosed",
        case("_before").alias("_open"), case("_start").alias("_start"), (F.col("_offset") + case("_count")).alias("_earlier"),
    )
    numbered = numbered.where("line_no <= _last").withColumn("_rec", F.col("_earlier") + F.col("_start") - 1).where("_rec >= 1")
    unclosed = F.coalesce(F.col("_rec") == F.col("_unclosed"), F.lit(False))

    # A record that opens and closes on one line needs no grouping; only the
    # lines of multi-line records are shuffled together.
    closes = F.when(F.col("_open") == 0, F.col("_after_0")).otherwise(F.col("_after_1")) == 0
    single = numbered.where((F.col("_start") == 1) & (closes | unclosed)).select(
        "path", "landed_at", F.col("_rec").alias("file_row"), "line_no", F.col("line").alias("record"), unclosed.alias("unclosed")
    )
    multi = (
        numbered.where(~((F.col("_start") == 1) & closes) & ~unclosed)
        .groupBy("path", "_rec")
        .agg(
            F.first("landed_at").alias("landed_at"),
            F.min("line_no").alias("line_no"),
            F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
        )
        .select(
            "path",
            "landed_at",
            F.col("_rec").alias("file_row"),
            "line_no",
            F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"),
            F.lit(False).alias("unclosed"),
        )
    )
    return single.unionByName(multi)


def split_fields(record: Column) -> Column:
    """The record's raw field tokens, quotes still on."""
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)


def unclosed_column(spec: TableSpec) -> Column:
    """Name of the field that an unclosed record's open quote stands in, null for other records."""
    before = F.regexp_extract("record", rf'\A({_WHOLE_FIELDS})"', 1)
    names = F.array(*[F.lit(name) for name, _ in spec.fields])
    return F.when(F.col("unclosed"), F.coalesce(F.get(names, F.size(split_fields(before)) - 1), F.lit(spec.fields[-1][0])))


def field_value(token: Column) -> Column:
    """A token's value: unquoted and unescaped, null for the null tokens."""
    inner = F.substring(token, 2, F.greatest(F.length(token) - 2, F.lit(0)))
    return (
        F.when(token.isNull(), F.lit(None).cast("string"))
        .when(token.rlike(QUOTED_PATTERN), F.regexp_replace(inner, '""', '"'))
        .when(token.isin(*NULL_TOKENS), F.lit(None).cast("string"))
        .otherwise(token)
    )


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Parse a field's text into ``dtype``; null when it does not parse."""
    if isinstance(dtype, T.LongType):
        return text.try_cast("decimal(38,0)").try_cast("bigint")
    if isinstance(dtype, T.DecimalType):
        return text.try_cast("decimal(38,2)").try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.coalesce(*[F.try_to_date(text, p) for p in DATE_PATTERNS])
    return text


def parse_records(recs: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Type the records of one table layout.

    Adds the typed columns of ``spec``, ``field_count``, ``failed_column``
    (first field whose text fails its type; ``field count`` for a strict
    count mismatch; the open field of an unclosed record) and ``accepted``.

    The work is layered so every expensive expression runs once per record:
    the split and unquoting produce one array, each field's text is then a
    column, and the typing and failure checks refer to those columns.
    """
    n = len(spec.fields)
    values = recs.select(
        *recs.columns, F.transform(split_fields(F.col("record")), field_value).alias("_vals")
    )
    texts = values.select(
        *recs.columns,
        F.size("_vals").alias("field_count"),
        *[F.get(F.col("_vals"), i).alias(f"_t_{name}") for i, (name, _) in enumerate(spec.fields)],
    )
    typed = texts.select(
        *recs.columns,
        "field_count",
        *[F.col(f"_t_{name}") for name, _ in spec.fields],
        *[typed_value(F.col(f"_t_{name}"), dtype).cast(dtype).alias(name) for name, dtype in spec.fields],
    )
    fails = [
        (name, F.col(f"_t_{name}").isNotNull() & F.col(name).isNull())
        for name, dtype in spec.fields
        if not isinstance(dtype, T.StringType)
    ]
    first_fail = reduce(
        lambda acc, item: acc.when(item[1], F.lit(item[0])), fails, F.when(F.lit(False), F.lit(None))
    )
    if strict:
        first_fail = F.when(F.col("field_count") != n, F.lit("field count")).otherwise(first_fail)
    first_fail = F.coalesce(unclosed_column(spec), first_fail)
    out = typed.select(
        *recs.columns,
        *[F.col(name) for name, _ in spec.fields],
        "field_count",
        first_fail.cast("string").alias("failed_column"),
    )
    return out.withColumn("accepted", F.col("failed_column").isNull())


def failed_column(values: Column, spec: TableSpec, strict: bool = False) -> Column:
    """The first field of a record's values that fails its type, null if all fit."""
    fails = [F.when(F.size(values) != len(spec.fields), F.lit("field count"))] if strict else []
    for i, (name, dtype) in enumerate(spec.fields):
        if not isinstance(dtype, T.StringType):
            text = F.get(values, i)
            fails.append(F.when(text.isNotNull() & typed_value(text, dtype).isNull(), F.lit(name)))
    return F.coalesce(*fails)


def under_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("path").startswith(prefix + "/"))


def accepted_rows(parsed: DataFrame, spec: TableSpec, now) -> DataFrame:
    """Raw-table rows of the accepted records, stamped ``loaded_at = now``."""
    return parsed.where("accepted").select(
        *spec.columns,
        F.col("path").alias("source_file"),
        F.col("file_row").cast("bigint").alias("file_row"),
        F.lit(now).cast("timestamp").alias("loaded_at"),
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select(
        "path", "file_row", "line_no", "failed_column", "record"
    )
