"""Text quality: logistic regression on hashed word n-grams, learned by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.labelled import boundary, held_out, sample
from spendlens.llm.words import Tokens, mix, steps

#: Texts of each class that the model is learned from, at most.
LEARNED_ROWS = 3000
BUCKETS = 1 << 20
THRESHOLD = 0.3
#: A small sample is gone through until so many texts have been learned from.
LEAST_TURNS = 6000


@dataclass(frozen=True)
class SparseLogit:
    """Weights by feature bucket; the last one is the bias."""

    weights: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and pairs of tokens, and the text of each.

    Punctuation runs are tokens. A token that follows itself is one feature whatever it is.
    """
    tokens = Tokens(texts, lower=False, marks=True)
    one, text = tokens.hashes(), tokens.text_of()
    within = text[1:] == text[:-1]
    left, right = one[:-1][within], one[1:][within]
    two = mix(left * np.uint64(3) + right)
    two[left == right] = 0
    return (np.concatenate([one, two]) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate([text, text[1:][within]])


def fit(texts: pa.Array, labels: list[int], passes: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> SparseLogit:
    """Learn from texts one at a time. Rates fall by feature, and weights within `l1` stay 0."""
    total, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    buckets, text = features(texts)
    order = np.argsort(text, kind="stable")
    edges = np.searchsorted(text[order], np.arange(len(texts) + 1))
    rows = []
    for start, end in zip(edges, edges[1:], strict=False):
        index, count = np.unique(buckets[order[start:end]], return_counts=True)
        rows.append((np.append(index, BUCKETS), np.append(count / max(1.0, end - start), 1.0) ** 0.5))

    def weights(index: np.ndarray | slice) -> np.ndarray:
        z = total[index]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(squares[index])) / alpha + l2)

    turns = np.random.default_rng(7)
    for _ in range(max(passes, LEAST_TURNS // max(len(rows), 1))):
        for i in turns.permutation(len(rows)):
            index, value = rows[i]
            own = weights(index)
            slope = (1 / (1 + np.exp(-np.clip(own @ value, -30, 30))) - labels[i]) * value
            seen = squares[index]
            total[index] += slope - (np.sqrt(seen + slope**2) - np.sqrt(seen)) / alpha * own
            squares[index] = seen + slope**2
    model = SparseLogit(weights(slice(None)).astype(np.float32))
    if len(texts):
        # Classes part at the threshold, however many texts of each were learned from.
        found = np.concatenate([scores(model, texts.slice(at, 100)) for at in range(0, len(texts), 100)])
        model.weights[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - boundary(found, labels)
    return model


def scores(model: SparseLogit, texts: pa.Array) -> np.ndarray:
    """The chance of label 1 for each text, as a sparse dot product. An empty text has the bias alone."""
    buckets, text = features(texts)
    # A feature's value is the root of its share of the text, so equal features are gathered first.
    order = np.argsort((text.astype(np.uint64) << np.uint64(20)) | buckets.astype(np.uint64))
    buckets, text = buckets[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (buckets[1:] != buckets[:-1]) | (text[1:] != text[:-1])])) if len(text) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(text)))
    size = np.bincount(text, minlength=len(texts))
    value = np.sqrt(count / size[text[first]]) * model.weights[buckets[first]]
    return 1 / (1 + np.exp(-np.clip(np.bincount(text[first], value, len(texts)) + model.weights[-1], -30, 30)))


def score(rows: DataFrame, model: SparseLogit, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row given: its key and `score`, from 0 to 1. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores(model, part.column("text")))], ["key", "score"])

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit(*sample(documents, spark.read.parquet(f"{root}/labels.parquet"), "quality", LEARNED_ROWS))
    found = score(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
