"""Ranked search by words: the best documents for each item of a query set, over all documents.

Each task lays its documents out as a grid, with a row for every word that some item asks
for and a column for every document. A word's share in a document's score, but for the word's weight,
is the cell's impact. A K2-treap holds the grid: it is quartered again and again, only quarters
that hold anything are kept, and each knows its greatest impact.

An item follows the paths of all its rows down together. A range of documents can score no
higher than the sum of its quarters' greatest impacts, so the most promising ranges are
halved first, and those below the scores already found are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.words import Tokens, steps

BEST = 20
#: Text of the items that one pass over the documents answers, at most. A longer single item has its own pass.
ITEM_BYTES = 16 << 20
#: A grid has about so many cells with an impact, or one document more.
_GRID_CELLS = 4 << 20
#: The most promising ranges that are halved at once. Once an item has enough documents, each turn takes twice as many.
_FIRST_RANGES = 32
#: Groups of tasks whose findings are put together before the last comparison.
_MERGED_GROUPS = 256

_HINT = np.uint64((1 << 20) - 1)
#: How many of a cell's quarters stand before one of them, by the bits of the quarters it has.
_BEFORE = np.array([[(mask & ((1 << quarter) - 1)).bit_count() for quarter in range(4)] for mask in range(16)])


@dataclass(frozen=True)
class Items:
    """The words that items ask for, by ascending hash, and each item's words with how often it has them, `first[i]:first[i + 1]` for item i."""

    words: np.ndarray
    first: np.ndarray
    word: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Items:
        tokens = Tokens(pc.ascii_lower(texts), lower=False)
        words, own = np.unique(tokens.hashes(), return_inverse=True)
        pairs, times = np.unique(tokens.text_of() * max(len(words), 1) + own, return_counts=True)
        item, word = np.divmod(pairs, max(len(words), 1))
        return cls(words, np.searchsorted(item, np.arange(len(texts) + 1)), word, times)


@dataclass(frozen=True)
class Corpus:
    """Documents with a word, the words of them all, and how many documents have each word of the items."""

    documents: int
    words: int
    having: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.having.tolist()], np.int64)

    def impacts(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The share of a word in a document of some length, but for the word's weight."""
        measure = 75 + 25 * lengths * self.documents // self.words
        return 1_000_000_000 * times // (1000 * times + 12 * measure)


def _occurrences(words: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' lengths in words, and where the given words stand: text, word and how often."""
    tokens = Tokens(pc.ascii_lower(texts), lower=False)
    hashes = tokens.hashes()
    maybe = np.zeros(1 << 20, bool)
    maybe[words & _HINT] = True
    at = np.flatnonzero(maybe[hashes & _HINT])
    place = np.minimum(np.searchsorted(words, hashes[at]), max(len(words) - 1, 0))
    same = words[place] == hashes[at] if len(at) else np.zeros(0, bool)
    pairs, times = np.unique(tokens.text_of()[at[same]] * max(len(words), 1) + place[same], return_counts=True)
    text, word = np.divmod(pairs, max(len(words), 1))
    return np.diff(tokens.first), text, word, times


def survey(rows: DataFrame, words: np.ndarray, text: str = "text") -> Corpus:
    """Count documents and words over all rows. A task sends one row for each word it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 2, np.int64)  # the last two are documents and words
        for batch in batches:
            for part in steps(batch):
                lengths, _, word, _ = _occurrences(words, part.column("text"))
                total[:-2] += np.bincount(word, minlength=len(words))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["word", "n"])

    total = np.zeros(len(words) + 2, np.int64)
    for word, n in rows.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        total[word] = n
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for size[0] numbers, then those of the next."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _sums(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sums of the first size[0] values, the next size[1], ..."""
    total = np.concatenate([[0], np.cumsum(values)])
    end = np.cumsum(size)
    return total[end] - total[end - size]


@dataclass
class _Ranges:
    """Ranges of documents: `column` counts them at their `level`, `bound` is the highest score they can hold.

    `size` of the item's `term`s occur within a range, each in a `cell` of the treap.
    """

    level: np.ndarray
    column: np.ndarray
    bound: np.ndarray
    size: np.ndarray
    cell: np.ndarray
    term: np.ndarray

    def take(self, own: np.ndarray) -> _Ranges:
        flat = _ranges((np.cumsum(self.size) - self.size)[own], self.size[own])
        return _Ranges(self.level[own], self.column[own], self.bound[own], self.size[own], self.cell[flat], self.term[flat])

    def __add__(self, other: _Ranges) -> _Ranges:
        return _Ranges(*(np.concatenate([getattr(self, f), getattr(other, f)]) for f in self.__dataclass_fields__))


class Treap:
    """A grid's cells by level, from single ones up to the whole: greatest value, quarters with a value, and the first of these."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> None:
        """`row`, `column` and `value` of all cells with a value, each cell once."""
        self.levels = int(max(row.max(), column.max())).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(self.levels):
            code |= (row >> bit & 1) << (2 * bit + 1) | (column >> bit & 1) << (2 * bit)
        order = np.argsort(code)
        code, most = code[order], value[order]
        parts, offset = [(most, np.zeros(len(most), np.int8), np.zeros(len(most), np.int64))], 0
        for _ in range(self.levels):
            begin = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
            quarters = np.bitwise_or.reduceat(np.int8(1) << (code & 3).astype(np.int8), begin)
            most = np.maximum.reduceat(most, begin)
            parts.append((most, quarters, begin + offset))
            offset += len(code)
            code = code[begin] >> 2
        self.most, self.quarters, self.child = (np.concatenate(x) for x in zip(*parts, strict=True))

    def halved(self, ranges: _Ranges, rows: np.ndarray, weights: np.ndarray) -> _Ranges:
        """Both halves of each range, but for those where no term occurs."""
        owner = np.repeat(np.arange(len(ranges.size)), ranges.size)
        above = (rows[ranges.term] >> (ranges.level - 1)[owner] & 1) * 2
        quarters, out = self.quarters[ranges.cell], []
        for half in (0, 1):
            there = np.flatnonzero(quarters >> (above + half) & 1)
            cell = self.child[ranges.cell[there]] + _BEFORE[quarters[there], above[there] + half]
            term, size = ranges.term[there], np.bincount(owner[there], minlength=len(ranges.size))
            bound = _sums(weights[term] * self.most[cell], size)
            some = np.flatnonzero(size)
            out.append(_Ranges((ranges.level - 1)[some], (ranges.column * 2 + half)[some], bound[some], size[some], cell, term))
        return out[0] + out[1]

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int, least: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The `count` columns with the greatest weighted sum of their values in `rows`, and these sums.

        Sums below `least` don't count, and equal ones go by `order`.
        """
        size, one = len(rows), np.zeros(1, np.int64)
        ranges = _Ranges(one + self.levels, one, np.array([weights.sum() * self.most[-1]]), one + size, np.full(size, len(self.most) - 1), np.arange(size))
        columns, sums, turn = one[:0], one[:0], _FIRST_RANGES
        if not self.levels:
            columns, sums, ranges = one, ranges.bound, ranges.take(one[:0])
        while len(ranges.bound):
            if turn >= len(ranges.bound):
                top = np.arange(len(ranges.bound))
            elif len(sums) < count:  # straight down first, for scores to measure the other ranges by
                top = np.lexsort((-ranges.bound, ranges.level))[:turn]
            else:
                top = np.argpartition(-ranges.bound, turn)[:turn]
                turn *= 2
            rest = np.ones(len(ranges.bound), bool)
            rest[top] = False
            halves = self.halved(ranges.take(top), rows, weights)
            single = halves.level == 0
            columns, sums = np.append(columns, halves.column[single]), np.append(sums, halves.bound[single])
            if len(sums) >= count:
                first = np.lexsort((order[columns], -sums))[:count]
                columns, sums = columns[first], sums[first]
                least = max(least, int(sums[-1]))
            ranges = ranges.take(np.flatnonzero(rest & (ranges.bound >= least))) + halves.take(np.flatnonzero(~single & (halves.bound >= least)))
        kept = sums >= least
        return columns[kept], sums[kept]


def _found(items: Items, corpus: Corpus, rows: DataFrame, key: str, text: str, count: int) -> DataFrame:
    """The best documents of each task for each item, which is given by its number."""
    weights = corpus.weights()
    row_of = np.argsort(np.argsort(-corpus.having, kind="stable"))  # words alike in number stand together

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(items.first) - 1, np.int64)

        def answers(keys: pa.ChunkedArray, cells: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            column, word, impact = (np.concatenate(x) for x in zip(*cells, strict=True))
            if not len(column):
                return
            treap = Treap(row_of[word], column, impact)
            order = np.zeros(len(keys), np.int64)
            order[pc.sort_indices(keys).to_numpy()] = np.arange(len(keys))
            present = np.bincount(word, minlength=len(weights)) > 0
            for item in range(len(least)):
                own = slice(items.first[item], items.first[item + 1])
                asked = items.word[own]
                weight = weights[asked] * items.times[own]
                use = present[asked] & (weight > 0)
                if use.any():
                    columns, sums = treap.best(row_of[asked[use]], weight[use], count, int(least[item]), order)
                    if len(sums) == count:
                        least[item] = sums.min()
                    if len(sums):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), item)), keys.take(pa.array(columns)).combine_chunks(), pa.array(sums)], ["item", "key", "score"])

        keys, cells, documents, size = [], [], 0, 0
        for batch in batches:
            for part in steps(batch):
                lengths, document, word, times = _occurrences(items.words, part.column("text"))
                cells.append((document + documents, word, corpus.impacts(times, lengths[document])))
                keys.append(part.column("key"))
                documents, size = documents + part.num_rows, size + len(word)
                if size >= _GRID_CELLS:
                    yield from answers(pa.chunked_array(keys), cells)
                    keys, cells, documents, size = [], [], 0, 0
        if cells:
            yield from answers(pa.chunked_array(keys), cells)

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(search, f"item long, key {chosen.schema['key'].dataType.simpleString()}, score long")


def _blocks(items: DataFrame) -> Iterator[list]:
    """Distinct items with a text, so many at a time as one pass answers."""
    block, size = [], 0
    for row in items.where("text is not null").distinct().toLocalIterator():
        if block and size + len(row.text) > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    if block:
        yield block


def search(rows: DataFrame, items: DataFrame, count: int = BEST, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each item's `count` highest-scoring rows of all, as the item's key, `rank`, the row's key and `score`.

    Equal scores go by ascending key, rows without a key last. Rows that share no word with an item
    never count for it, so an item may have fewer or none. Repeated rows are found on their own;
    an item given twice is answered once, and each different text under one item key separately.
    """
    item_type, key_type = items.schema[item_key].dataType.simpleString(), rows.schema[key].dataType.simpleString()
    out = rows.sparkSession.createDataFrame([], f"item_key {item_type}, rank int, key {key_type}, score long")
    for block in _blocks(items.select(F.col(item_key).alias("item_key"), F.col(item_text).alias("text"))):
        asked = Items.of(pa.array([row.text for row in block]))
        corpus = survey(rows, asked.words, text)
        if not corpus.documents:
            continue
        found = _found(asked, corpus, rows, key, text, count).withColumn("group", F.spark_partition_id() % _MERGED_GROUPS)
        for own in (["item", "group"], ["item"]):
            place = F.row_number().over(Window.partitionBy(*own).orderBy(F.desc("score"), F.asc_nulls_last("key")))
            found = found.withColumn("rank", place).where(F.col("rank") <= count)
        names = rows.sparkSession.createDataFrame([(i, row.item_key) for i, row in enumerate(block)], f"item long, item_key {item_type}")
        out = out.unionByName(found.join(F.broadcast(names), "item").select("item_key", "rank", "key", "score"))  # as many names as the block has items
    return out.withColumnsRenamed({"item_key": item_key, "key": key})


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents most like each benchmark item by its words."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return search(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
