"""Exact nearest vectors by inner product, with two cover trees at a time.

Rows are dealt into blocks. For each pair of a query block and a candidate block, both get
a cover tree: every node holds all its points within a covering radius of its centre. A
pair of nodes is passed over once no point of one can score as high with any query of the
other as the worst of the best scores that these queries have so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
#: Radii shrink by this factor from a node to its children.
BASE = 1.3
LEAF = 64


@dataclass
class CoverTree:
    """Nodes with a centre, a covering radius, their points `begin:end` in `order`, and their children."""

    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    children: list[list[int]]


def cover_tree(points: np.ndarray) -> CoverTree:
    """Build a tree top down. The children's centres cover a node at the next smaller radius and lie further apart than that."""
    order = np.arange(len(points))
    centre, radius, begin, end, children = [], [], [], [], []

    def node(low: int, high: int) -> int:
        own = points[order[low:high]]
        centre.append(order[low])
        radius.append(float(np.sqrt(((own - own[0]) ** 2).sum(axis=1).max())))
        begin.append(low)
        end.append(high)
        children.append([])
        return len(centre) - 1

    open_ = [node(0, len(points))] if len(points) else []
    while open_:
        parent = open_.pop()
        low, high = begin[parent], end[parent]
        if high - low <= LEAF or not radius[parent]:
            continue
        reach = radius[parent] / BASE
        while low < high:
            left = order[low:high]
            near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= reach**2
            order[low:high] = np.concatenate([left[near], left[~near]])
            children[parent].append(node(low, low + int(near.sum())))
            low += int(near.sum())
        open_ += children[parent]
    return CoverTree(order, np.array(centre, np.int64), np.array(radius), np.array(begin, np.int64), np.array(end, np.int64), children)


def best(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best points, ties to the smaller id. Missing ones have the score -inf."""
    top_score = np.full((len(queries), k), -np.inf)
    top_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(points):
        return top_id, top_score
    # Of equal points only the k + 1 smallest ids can be among the best.
    by_id = np.argsort(ids, kind="stable")
    points, ids = np.ascontiguousarray(points[by_id]), ids[by_id]
    same = pd.Series(pd.factorize(pd.Series(list(map(bytes, points))))[0])
    keep = (same.groupby(same).cumcount() <= k).to_numpy()
    points, ids = points[keep], ids[keep]
    tree, asked = cover_tree(points), cover_tree(queries)
    centres, length = points[tree.centre], np.sqrt((points[tree.centre] ** 2).sum(axis=1))

    def bounds(node: int, others: np.ndarray) -> np.ndarray:
        """The highest score that any query of the node can have with any point of each other node."""
        own = queries[asked.centre[node]]
        radius = asked.radius[node]
        return centres[others] @ own + radius * length[others] + tree.radius[others] * (np.sqrt(own @ own) + radius) + 0.5

    open_ = [(0, np.array([0]))]
    while open_:
        node, others = open_.pop()
        rows = asked.order[asked.begin[node] : asked.end[node]]
        others = others[bounds(node, others) >= top_score[rows, -1].min()]
        wide = [i for i in others.tolist() if tree.children[i] and (not asked.children[node] or tree.radius[i] >= asked.radius[node])]
        if wide:
            parts = [np.array(tree.children[i]) for i in wide]
            open_.append((node, np.concatenate([np.setdiff1d(others, wide), *parts])))
            continue
        if asked.children[node]:
            open_ += [(child, others) for child in asked.children[node]]
            continue
        bound = bounds(node, others)
        order = np.argsort(-bound, kind="stable")
        others, bound = others[order], bound[order]
        size = np.cumsum(tree.end[others] - tree.begin[others])
        at = 0
        while at < len(others) and bound[at] >= top_score[rows, -1].min():
            until = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + 1024)))
            own = np.concatenate([tree.order[tree.begin[i] : tree.end[i]] for i in others[at:until].tolist()])
            score = np.where(ids[own] == query_ids[rows][:, None], -np.inf, queries[rows] @ points[own].T)
            score = np.concatenate([top_score[rows], score], axis=1)
            found = np.concatenate([top_id[rows], np.broadcast_to(ids[own], (len(rows), len(own)))], axis=1)
            order = np.lexsort((found, -score))[:, :k]
            top_score[rows], top_id[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)
            at = until
    return top_id, top_score


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows. Shorter ones end with zeros, which leaves inner products as they are."""
    vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), max(1, size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def search(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the k best other rows for each row that `queries` holds for.

    Vectors are arrays of whole numbers. Inner products are exact up to 2**53. Null vectors
    and those with a null component take no part. With fewer than k others, all are returned.
    Rows with the same key are not compared with each other.
    """
    whole = vectors.where(F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    whole = whole.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
    count, asked = whole.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = 1 + count // CANDIDATE_BLOCK, 1 + asked // QUERY_BLOCK
    place = F.xxhash64("id")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Every query block meets every candidate block once.
    candidates = whole.select("id", "vector", F.lit(False).alias("query"), F.pmod(place, F.lit(blocks)).alias("block"), each(query_blocks).alias("query_block"))
    asking = whole.where("query").select("id", "vector", "query", each(blocks).alias("block"), F.pmod(place, F.lit(query_blocks)).alias("query_block"))

    def meet(table: pa.Table) -> pa.Table:
        points = _matrix(table.column("vector"))
        ids, query = table.column("id").to_numpy(), table.column("query").to_numpy()
        found, score = best(points[query], ids[query], points[~query], ids[~query], k)
        real = np.isfinite(score)
        return pa.table({"query_id": np.repeat(ids[query], k)[real.ravel()], "vec_id": found[real], "score": score[real].astype(np.int64)})

    met = candidates.unionByName(asking).groupBy("block", "query_block").applyInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = rows.where(finite).select("vec_id", F.transform(wide, lambda x: F.floor(x * 256)).alias("vector"))
    return search(steps, F.col("vec_id") % 50 == 0, 5)
