"""Near-duplicate texts by weighted minimum hashing with darts.

A text is a bag of five-word runs. Each run, counted as often as it stands there, is a
region at which an endless row of darts is thrown; the run's hash fixes when each dart
lands and which coordinate of the signature it belongs to. A coordinate keeps its
earliest dart. So two texts agree in a coordinate with a chance equal to the weighted
Jaccard similarity of their bags, and a long text costs hardly more than one look at
each of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.components import components
from spendlens.llm.words import Tokens, mix, steps, windows
from spendlens.session import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, BANDS bands of ROWS coordinates all miss a pair three times in a million.
BANDS, ROWS = 24, 4
COORDINATES = BANDS * ROWS

#: Texts that are compared all with all go in blocks of about so many bytes. Each text counts LEAST_BYTES more, which bounds their number.
BLOCK_BYTES, LEAST_BYTES = 2 << 20, 2 << 10
#: Shared runs that one step of such a comparison works on.
RUNS = 1024

#: Parts in which the copies of one text are dealt to tasks.
SALTS = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each five-word run of each text, other for each time that it stands there, and its text.

    A text of fewer words is one run. One without a word has none.
    """
    tokens = Tokens(texts)
    runs, text = windows(tokens.hashes(), tokens.first, SHINGLE_WORDS)
    key = runs ^ mix(text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    begins = np.append(True, key[order][1:] != key[order][:-1]) if len(key) else np.zeros(0, bool)
    begin = np.flatnonzero(begins)
    turn = np.empty(len(key), np.uint64)
    turn[order] = np.arange(len(key)) - np.repeat(begin, np.diff(np.append(begin, len(key))))
    return mix(runs + turn * _STEP), text


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of COORDINATES dart names for each text, and the size of its bag. A text without a word has zeros."""
    regions, text = bags(texts)
    size = np.bincount(text, minlength=len(texts))
    earliest = np.full(len(texts) * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    # With so many darts in all, one text in a hundred still lacks a coordinate and takes another turn.
    darts = COORDINATES * (log(COORDINATES) + 4.6)
    left = np.arange(len(texts))[size > 0]
    while len(left):
        until = np.zeros(len(texts))
        until[left] = darts / size[left]
        live = np.flatnonzero(until[text] > 0)
        region, owner, time, turn = regions[live], text[live], np.zeros(len(live)), 0
        while len(region):
            turn += 1
            dart = mix(region + _STEP * np.arange(turn, turn + 1, dtype=np.uint64))
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
            hit = time < until[owner]
            region, owner, time, dart = region[hit], owner[hit], time[hit], dart[hit]
            name = mix(dart)
            place = owner * COORDINATES + (name % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(earliest, place, (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (name >> np.uint64(32)))
        left = left[(earliest.reshape(-1, COORDINATES)[left] == np.iinfo(np.uint64).max).any(axis=1)]
        darts *= 2
    names = mix(earliest).reshape(-1, COORDINATES)
    names[size == 0] = 0
    return names, size


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the bags of each pair of texts."""
    (a, text_a), (b, text_b) = bags(left), bags(right)
    size = np.bincount(text_a, minlength=len(left)) + np.bincount(text_b, minlength=len(left))
    key = np.concatenate([a ^ mix(text_a.astype(np.uint64)), b ^ mix(text_b.astype(np.uint64))])
    text = np.concatenate([text_a, text_b])
    order = np.argsort(key)
    shared = np.bincount(text[order][1:][key[order][1:] == key[order][:-1]], minlength=len(left)) if len(key) else np.zeros(len(left))
    return shared / np.maximum(size - shared, 1)


def near(left: pa.Array, right: pa.Array, similarity: float) -> np.ndarray:
    """A matrix that says which texts on the left are similar enough to which on the right.

    It equals `similarities` of all pairs. Runs that only one text has need no look, so the work
    for edited copies of one text hardly exceeds that for its own runs.
    """
    runs, text = bags(pa.concat_arrays([left, right]))
    size = np.bincount(text, minlength=len(left) + len(right))
    _, run, times = np.unique(runs, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    shared = times[run] > 1
    run, text = number[run[shared]], text[shared]
    order = np.argsort(run, kind="stable")
    run, text = run[order], text[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(run[-1]) + 1 if len(run) else 0, RUNS):
        first, last = np.searchsorted(run, (start, start + RUNS))
        held = np.zeros((len(size), RUNS), np.float32)
        held[text[first:last], run[first:last] - start] = 1
        both += held[: len(left)] @ held[len(left) :].T
    return both / np.maximum(size[: len(left), None] + size[None, len(left) :] - both, 1) >= similarity


def _sign(rows: DataFrame) -> DataFrame:
    """`id`, a hash that equal texts share and the text's buckets. Texts without a word have no bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = (2 * np.arange(COORDINATES, dtype=np.uint64) + np.uint64(1)) * _STEP
        for batch in batches:
            for part in steps(batch):
                names, size = signatures(part.column("text"))
                buckets = mix((names * salt).reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)[size > 0]
                first = np.concatenate([[0], np.cumsum((size > 0) * BANDS)])
                columns = [part.column("id"), part.column("copy"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(buckets.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "buckets"])

    return rows.mapInArrow(run, f"id {_type(rows)}, copy string, buckets array<long>")


def _type(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (`a`, `b`) whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                yield part.select(["a", "b"]).filter(pa.array(similarities(part.column("text"), part.column("other")) >= similarity))

    full = pairs.join(texts.select(F.col("id").alias("b"), "text"), "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("other")), "a")
    return full.select("a", "b", "text", "other").mapInArrow(run, f"a {_type(texts)}, b {_type(texts)}")


def _crowded(rows: DataFrame) -> DataFrame:
    """The rows (`bucket`, `id`) of buckets that hold more than one text, with their `size`."""
    size = rows.groupBy("bucket").agg(F.count("*").alias("size"))
    return rows.join(size.where("size > 1"), "bucket")


def _across(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (`a`, `b`) that join all classes of a bucket of which any two texts are similar enough.

    `members` have `bucket`, `id` and the class so far, `label`. Texts outside a bucket's largest
    class are compared with all of the bucket, a block of them with a block of the others at a time.
    Of several buckets with the same members one is enough.
    """
    sized = members.join(texts.groupBy("id").agg(F.sum(F.octet_length("text") + LEAST_BYTES).alias("size")), "id")
    labels = sized.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
    buckets = labels.groupBy("bucket").agg(F.max(F.struct("n", "size", "label")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.sum("ids").alias("ids"), F.count("*").alias("labels"))
    buckets = buckets.where("labels > 1").groupBy("ids", "n").agg(F.min(F.struct("bucket", "main", "size")).alias("one")).select("one.*")
    blocks = lambda size: F.ceil(size / BLOCK_BYTES)
    buckets = buckets.select("bucket", F.col("main.label").alias("main"), blocks(F.col("size") - F.col("main.size")).alias("rows"), blocks(F.col("size")).alias("columns"))
    placed = members.join(buckets, "bucket")
    own, every = lambda count: F.pmod(F.xxhash64("id"), count), lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = placed.where("label != main").select("bucket", "id", F.lit(True).alias("left"), own(F.col("rows")).alias("row"), every("columns").alias("column"))
    right = placed.select("bucket", "id", F.lit(False).alias("left"), every("rows").alias("row"), own(F.col("columns")).alias("column"))

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        left, right = cell.filter(cell["left"]), cell.filter(pc.invert(cell["left"]))
        if not len(left) or not len(right):
            return pa.table({"a": left["id"].slice(0, 0), "b": left["id"].slice(0, 0)})
        alike = near(left["text"].combine_chunks(), right["text"].combine_chunks(), similarity)
        # Each text takes the least number among those that it is linked to, directly or through others.
        least, before = np.arange(len(right)), None
        while before is None or (least != before).any():
            before = least
            across = np.where(alike, least, len(right)).min(axis=1)
            least = np.minimum(least, np.where(alike, across[:, None], len(right)).min(axis=0))
        found = np.flatnonzero(across < len(right))
        moved = np.flatnonzero(least != np.arange(len(right)))
        a = pa.concat_arrays([left["id"].combine_chunks().take(pa.array(found)), right["id"].combine_chunks().take(pa.array(moved))])
        return pa.table({"a": a, "b": right["id"].combine_chunks().take(pa.array(np.concatenate([across[found], least[moved]])))})

    cells = left.unionByName(right).join(texts.select("id", "text"), "id")
    return cells.groupBy("bucket", "row", "column").applyInArrow(run, f"a {_type(texts)}, b {_type(texts)}").where("a != b")


def classes(rows: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each row given: its key and `class_id`.

    Equal texts, and texts linked by a similarity of at least `similarity`, directly or through others,
    have one class, which is named by its least key. A text without a word is near to its exact
    copies only, and a null text to none. Keys may have any type that can be ordered; a repeated key is one
    document of several texts, all in one class. Rows without a key are compared with none and have no class.

    Texts that share a band share a bucket. Each bucket is led by the text that meets most
    others in its buckets, which in a group of edited copies is one close to the original. All
    others are compared with it alone, so the work grows with the number of copies and not with its
    square. Where the others still have several classes, those classes are compared text by text.
    """
    copy = F.concat_ws(" ", F.hex(F.xxhash64("text")), F.hash("text"), F.length("text"))
    source = rows.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = saved(_sign(source.where("id is not null and text is not null").select("id", copy.alias("copy"), "text")), "signatures")
    # Most texts have no copy. Those of one text are spread over SALTS tasks.
    copied = signed.groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("copy", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = signed.select("id", "copy", F.pmod(F.hash("id"), F.lit(SALTS)).alias("salt"))
    firsts = saved(salted.join(copied, ["copy", "salt"], "left").select("id", F.coalesce("first", "id").alias("first")).distinct(), "copies")
    later = firsts.where("id != first").select("id").distinct()
    distinct = signed.join(later, "id", "left_anti").select("id", F.explode("buckets").alias("bucket")).distinct()
    members = saved(_crowded(distinct), "members")
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    texts = saved(source.join(met, "id", "left_semi"), "texts")

    ranked = members.select("bucket", "id").join(met, "id")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("top")).select("bucket", F.col("top.id").alias("leader"))
    led = saved(members.join(leaders, "bucket").where("id != leader").select("bucket", "id", "leader"), "led")
    links = saved(_alike(led.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), texts, similarity), "near")
    labels = components(links)
    led = led.join(labels.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("label"))
    more = saved(_across(led, texts, similarity), "near")
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    named = firsts.join(labels.withColumnRenamed("node", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("class_id"))
    # A key has several classes only if it is repeated with other texts.
    named = named.groupBy("id").agg(F.min("class_id").alias("class_id"))
    return source.select("id").join(named, "id", "left").select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classes(spark.read.parquet(f"{root}/documents.parquet"))
