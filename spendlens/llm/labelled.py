"""Bounded samples of labelled texts to learn classifiers from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are not learned from. They are scored whole like all others.
LEARNED_CHARS = 20_000


def held_out(key: str = "doc_id") -> F.Column:
    """A fixed fifth of the keys, whose labels no classifier sees."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pa.Array, list[int]]:
    """At most `rows` texts of each class 0 and 1, picked by a hash of doc_id, in a fixed order.

    Rows without a text or a label are passed over. A doc_id labelled twice counts by its higher label.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64(F.col("doc_id"))
    of_class = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(rows) for k in (0, 1)]
    chosen = F.broadcast(of_class[0].unionAll(of_class[1]))  # 2 * rows small rows at most
    texts = documents.where(F.length("text").between(1, LEARNED_CHARS)).select("doc_id", "text")
    found = sorted(texts.join(chosen, "doc_id").select("doc_id", "text", "label").collect())
    return pa.array([r["text"] for r in found], pa.string()), [r["label"] for r in found]


def boundary(scores: np.ndarray, labels: list[int]) -> float:
    """The log odds halfway between the highest of class 0 and the lowest of class 1, but for one in a hundred of each."""
    odds = np.log(np.clip(scores, 1e-12, 1 - 1e-12) / np.clip(1 - scores, 1e-12, 1))
    known = np.array(labels)
    if len(set(labels)) < 2:
        return 0.0
    return float(np.quantile(odds[known == 0], 0.99) + np.quantile(odds[known == 1], 0.01)) / 2
