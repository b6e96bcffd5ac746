"""Dealing documents into shards that are alike in bytes, tokens and rows.

Equal texts form a group and stay together unless a group would fill much of a shard.
The vectors of many small groups are added up by a hash of the text, so that a bounded
number of vectors describes a table of any size. They are packed in one pass, the
largest first, each where its dot product with the shard's remaining room is highest.
"""

from __future__ import annotations

from itertools import groupby
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.session import saved

#: Small groups are added up in so many vectors for each shard.
VECTORS = 512
#: A group over this share of a shard is packed by itself, in cells of about this share.
LARGE = 1 / 32
#: A group over this share of a shard is parted over several.
WHOLE = 1 / 2

_MEASURES = ("size", "tokens", "rows")


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector. Every measure counts by its share of the total."""
    share = vectors / np.maximum(vectors.sum(axis=0), 1)
    room = np.full((shards, vectors.shape[1]), 1 / shards)
    out = np.zeros(len(vectors), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        out[i] = np.argmax(room @ share[i])
        room[out[i]] -= share[i]
    # What is left uneven in the first measure is evened out by the smallest vectors.
    for i in np.argsort(share[:, 0], kind="stable"):
        least = np.argmax(room[:, 0])
        if room[least, 0] - room[out[i], 0] > share[i, 0] > 0:
            room[out[i]] += share[i]
            room[least] -= share[i]
            out[i] = least
    return out


def deal(rows: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row given: its key, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text's UTF-8 bytes and 1. Slots count the rows of a shard from 0 without a gap.
    A null text is dealt like an empty one. The same rows are always dealt alike.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    facts = rows.select(
        F.col(key).alias("key"),
        F.xxhash64(value).alias("group"),
        (F.octet_length(value) + 1).cast("long").alias("size"),
        F.regexp_count(value, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.crc32(value).alias("text_crc32"),
    )
    facts = saved(facts, "sizes")
    total = facts.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    limits = [max(1, (x or 0) * LARGE / shards) for x in total]
    groups = facts.groupBy("group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    cells = F.ceil(F.greatest(*(F.col(m) / limit for m, limit in zip(_MEASURES, limits, strict=True))))
    # Each has over LARGE of a shard in some measure, so there are 3 * shards / LARGE at most.
    large = [tuple(r) for r in groups.select("group", cells.cast("int").alias("cells")).where("cells > 1").collect()]
    large = F.broadcast(rows.sparkSession.createDataFrame(large, "group long, cells int"))
    placed = facts.join(large, "group", "left").select(
        "key",
        "size",
        "tokens",
        "text_crc32",
        F.when(F.col("cells").isNull(), F.pmod("group", F.lit(VECTORS * shards))).otherwise(F.col("group")).alias("unit"),
        F.when(F.col("cells").isNull(), -1).otherwise(F.pmod(F.xxhash64("key"), "cells")).cast("int").alias("cell"),
    ) 
    vectors = placed.groupBy("unit", "cell").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))

    found = sorted(vectors.collect())
    parcels = []
    for _, own in groupby(found, lambda v: (v["unit"], v["cell"] < 0)):
        own = list(own)
        share = max(sum(v[m] for v in own) / limit for m, limit in zip(_MEASURES, limits, strict=True)) * LARGE
        parts = 1 if share <= WHOLE else min(len(own), 8 * ceil(share / WHOLE))
        parcels += [own[i::parts] for i in range(parts)]
    shard_of = pack(np.array([[sum(v[m] for v in own) for m in _MEASURES] for own in parcels], float).reshape(-1, 3), shards)
    plan, used = [], [0] * shards
    for own, shard in zip(parcels, shard_of.tolist(), strict=True):
        for v in own:
            plan.append((v["unit"], v["cell"], shard, used[shard]))
            used[shard] += v["rows"]
    plan = F.broadcast(rows.sparkSession.createDataFrame(plan, "unit long, cell int, shard int, first long"))  # as few as the vectors
    turn = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("key", "text_crc32", "size"))
    dealt = placed.withColumn("turn", turn).join(plan, ["unit", "cell"])
    return dealt.select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("first") + F.col("turn") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    dealt = deal(spark.read.parquet(f"{root}/documents.parquet"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
