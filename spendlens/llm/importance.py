"""Importance resampling: draw the documents that read most like a target collection.

Words and runs of up to three words are counted in hashed buckets, once over all documents
and once over the target. A bucket that is more usual in the target than in the corpus has a
gain, and a document weighs as much as its runs gain. Gumbel noise from a hash of the key
makes the highest scores a sample without replacement in proportion to those weights.

A byte table lower-cases ASCII letters and blanks everything that separates words, so a text
is cut by one split. The checksum of a run is continued from that of the run before its last word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.ranking import positions
from spendlens.session import saved

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Hundredths of the documents long enough that are drawn.
PERCENT = 5
SEED = 42
_STEP_BYTES = 1 << 20

_WORD_BYTES = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)}
TABLE = bytes(b if b in _WORD_BYTES else ord(" ") for b in bytes(range(256)).lower())


def _parts(text: bytes) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text, a bounded part at a time. Each part begins with up to two words of the one before, and their number comes first."""
    text, at, lead = text.translate(TABLE), 0, []
    while at < len(text):
        end = text.find(b" ", at + _STEP_BYTES)
        end = len(text) if end < 0 else end
        words = lead + text[at:end].split()
        yield len(lead), words
        at, lead = end, words[-2:]


def features(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of one to three words, a part of the text at a time."""
    for lead, words in _parts((text or "").encode()):
        later = [b" " + word for word in words[1:]]
        one = list(map(crc32, words))
        two = list(map(crc32, later, one))
        three = list(map(crc32, later[1:], two))
        sums = one[lead:] + two[max(lead - 1, 0) :] + three[max(lead - 2, 0) :]
        yield len(words) - lead, np.array(sums, np.int64) % BUCKETS


def bucket_counts(rows: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall in each bucket. Each task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for own in batch.column("text"):
                for _, buckets in features(own.as_py()):
                    total.update(buckets.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.select(F.col(text).alias("text")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more usual each bucket is in the target, with one run added to every bucket."""
    of_corpus, of_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = (float(t + 1) * of_corpus / (float(s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh(rows: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row given: its key, `n_words`, `n_features` and `weight`. A null text counts as empty and weighs nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, batch.num_rows), np.int64)
            for i, own in enumerate(batch.column("text")):
                for words, buckets in features(own.as_py()):
                    found[:, i] += words, len(buckets), gain[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, found)], ["key", "n_words", "n_features", "weight"])

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def draw(weighed: DataFrame, key: str = "doc_id", percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The weighed rows with their noisy `score`, and the `rank` of those drawn: so many hundredths of the rows with enough words.

    Equal scores go by the smaller key. Rows without a key share one hash, and come after all
    others of their score. Repeated rows are drawn on their own.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / F.lit(2.0**32))))
    scored = saved(weighed.withColumn("score", score.cast("long")), "weighed")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    placed = positions(able, [F.desc("score"), F.asc_nulls_last(key), F.col("n_features"), F.col("weight")], "rank")
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def document_sample(spark: SparkSession, root: str) -> DataFrame:
    """Weight and score of every document against the benchmark's texts, and the rank of those drawn."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    gain = gains(bucket_counts(documents), bucket_counts(spark.read.parquet(f"{root}/benchmark.parquet")))
    return draw(weigh(documents, gain)).select("doc_id", "n_features", "weight", "score", "rank")
