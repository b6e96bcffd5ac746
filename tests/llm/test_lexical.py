"""Ranked search agrees with a plain version that scores every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from spendlens.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def plain_search(documents, items, count):
    bags = [(key, Counter(terms(text))) for key, text in documents]
    number = sum(bool(bag) for _, bag in bags)
    total = sum(bag.total() for _, bag in bags)
    having = Counter(term for _, bag in bags for term in bag)
    out = []
    for item, text in set(items):
        found = []
        for key, bag in bags:
            m = 75 + 25 * bag.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * having[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if bag[t])
            if score > 0:
                found.append((-score, key is None, key or 0))
        out += [(item, n, None if missing else key, -score) for n, (score, missing, key) in enumerate(sorted(found)[:count], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells", [1, 200, 4 << 20])
def test_search_agrees_with_scoring_all_documents(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical, "_GRID_CELLS", cells)
    pick = np.random.default_rng(2)
    vocabulary = ["The", "of", "École", "école", "it's", "日本"] + [f"w{i}" for i in range(60)]
    text = lambda size: " ".join(vocabulary[min(int(pick.exponential(8)), 65)] for _ in range(size))
    documents = [(i, text(1 + i % 50)) for i in range(500)] + [(900 + i, "the same text of w3") for i in range(40)]
    documents += [(7, documents[7][1]), (None, "w1 w2"), (None, None), (998, ""), (999, "w5 " * 4000), (997, "--- ...")]
    items = [(i, text(12)) for i in range(15)] + [(3, "w3 w3 text"), (20, None), (21, ""), (22, "unheard"), (23, "THE same"), (23, "THE same"), (24, "w5 " * 3000)]
    rows = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int")
    found = lexical.search(rows, spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(documents, [x for x in items if x[1] is not None], 20)


def test_items_are_answered_in_blocks(spark, monkeypatch, tmp_path):
    documents = [(i, f"word{i % 5} other{i}") for i in range(50)]
    items = [(i, f"word{i}") for i in range(5)]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    monkeypatch.setattr(lexical, "ITEM_BYTES", 11)
    found = lexical.benchmark_matches(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(documents, items, 20)


def test_ranges_that_cannot_win_are_never_opened():
    row, column = np.divmod(np.arange(4 * 4096), 4096)
    value = np.where(column // 64 == 5, 1000 + column % 64, 1)
    treap, opened = lexical.Treap(row, column, value), []
    halved = treap.halved
    treap.halved = lambda ranges, *rest: opened.append(len(ranges.bound)) or halved(ranges, *rest)
    columns, sums = treap.best(np.arange(4), np.ones(4, np.int64), 3, 1, np.arange(4096))
    assert columns.tolist() == [383, 382, 381] and sums.tolist() == [4252, 4248, 4244]
    assert sum(opened) < 400


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical.search(empty, items).count() == 0
    assert lexical.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
