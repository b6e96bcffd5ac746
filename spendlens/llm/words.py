"""Hashing the words of many texts at once, and cutting Arrow batches to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes that one step of a task works on; a longer single text is one step.
STEP_BYTES = 512 << 10

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _WORD, _MARK = 0, 1, 2


def steps(batch: pa.RecordBatch, column: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `size` bytes of text each, in order and without loss."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the len(texts) + 1 offsets between them. A null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.utf8_lower(texts) if lower else texts
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-xorshift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


@lru_cache(maxsize=2)
def _kinds(marks: bool) -> np.ndarray:
    kind = np.full(256, _MARK if marks else _SPACE, np.uint8)
    kind[:33] = kind[127] = _SPACE
    kind[128:] = _WORD
    for first, last in ("09", "AZ", "az"):
        kind[ord(first) : ord(last) + 1] = _WORD
    return kind


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    made = []
    for x in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, x, np.uint64)
        powers[0] = 1
        made.append(np.multiply.accumulate(powers))
    return made[0], made[1]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`total` and `inverse`, with which (total[end] - total[start]) * inverse[start] names data[start:end], wherever it stands."""
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * power[: len(data)], out=total[1:])
    return total, inverse


class Tokens:
    """The tokens of many texts: `start` and `end` in `data`, and `first[i]:first[i + 1]` for text i."""

    def __init__(self, texts: pa.Array, lower: bool = True, marks: bool = False) -> None:
        """Words are runs of letters, digits and non-ASCII bytes; with `marks`, runs of punctuation are tokens too."""
        self.data, self.offsets = text_bytes(texts, lower)
        size = len(self.data)
        if not size:
            self.start = self.end = np.zeros(0, np.int64)
            self.first = np.zeros(len(self.offsets), np.int64)
            return
        kind = _kinds(marks)[self.data]
        edge = np.ones(size + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:size])
        edge[self.offsets] = True
        edges = np.flatnonzero(edge)
        word = kind[edges[:-1]] != _SPACE
        self.start, self.end = edges[:-1][word], edges[1:][word]
        self.first = np.searchsorted(self.start, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, the same wherever it stands."""
        return self.parts(())[0]

    def parts(self, leads: tuple[int, ...]) -> np.ndarray:
        """A row with the hash of each whole token, and one for each lead: the hash of its first bytes, or 0 if it has no more."""
        out = np.zeros((1 + len(leads), len(self.start)), np.uint64)
        at, until, size = 0, 0, out.shape[1]
        while at < size:
            origin = self.start[at]
            until = max(at + 1, int(np.searchsorted(self.end, origin + STEP_BYTES, side="right")))
            total, inverse = prefix_hashes(self.data[origin : self.end[until - 1]])
            start, end = self.start[at:until] - origin, self.end[at:until] - origin
            before, unit = total[start], inverse[start]
            out[0, at:until] = mix((total[end] - before) * unit)
            for row, lead in zip(out[1:], leads, strict=True):
                longer = np.flatnonzero(end - start > lead)
                row[at + longer] = mix((total[start[longer] + lead] - before[longer]) * unit[longer] + np.uint64(lead))
            at = until
        return out

    def text_of(self) -> np.ndarray:
        """The index of the text that each token stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` tokens and the text of each; a shorter text with tokens gives one run of them all."""
    count = np.diff(first)
    size = len(hashes)
    runs = np.zeros(size, np.uint64)
    for i in range(width):
        step = np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1)) % (1 << 64))
        if size > i:
            runs[: size - i] += hashes[i:] * step
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(size) - np.repeat(first[:-1], count)
    whole = place + width <= np.repeat(count, count)
    short = np.flatnonzero((count > 0) & (count < width))
    for i in short:
        at = first[i]
        own = hashes[at : first[i + 1]]
        runs[at] = (own * (np.uint64(2) * np.arange(1, len(own) + 1, dtype=np.uint64) + np.uint64(1))).sum(dtype=np.uint64) + np.uint64(len(own))
        whole[at] = True
    return mix(runs[whole]), text[whole]


def rewritten(rows: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch], text: str = "text") -> DataFrame:
    """Apply `change` to all rows, a bounded batch at a time. Columns stay as they are named and typed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text):
                yield change(part)

    return rows.mapInArrow(run, rows.schema)


def with_column(batch: pa.RecordBatch, name: str, values: Iterable) -> pa.RecordBatch:
    """The batch with other values in one column."""
    at = batch.schema.get_field_index(name)
    return batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
