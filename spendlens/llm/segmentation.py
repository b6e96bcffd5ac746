"""Sampled SentencePiece segmentations of whole texts, and their decoding.

All ways to cut a text into pieces form a lattice. Each segmentation has a chance in
proportion to the product of its pieces' weights. Adding Gumbel noise to the log
chances and taking the k highest gives k distinct samples without replacement.

The search never lists the segmentations. It draws the highest noisy value of the
whole lattice, follows it down, and at each choice draws the highest value among the
ways not taken, given that it is lower. Those values bound what each branch holds, so
the next sample starts at the branch with the highest. Noise depends only on a row's
key, so runs and partitions don't matter.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendlens.llm.words import mix, prefix_hashes, steps, text_bytes

SAMPLES = 2
#: A step's lattice takes about 200 bytes of memory for each byte of text.
_STEP_BYTES = 256 << 10
_DECODED_ROWS = 256
_HINT_BITS = np.uint64((1 << 20) - 1)
#: Gumbel noise made from 53 random bits lies within -3.7 and 37.5, and a choice counts from
#: a rest of 1e-12. So no choice this far behind a text's first one can hold its next sample.
_TOO_FAR = 70.0


@dataclass(frozen=True)
class Pieces:
    """Vocabulary by ascending hash of the piece's bytes, and the ids that stand for single bytes.

    `hints` tells by a hash's low bits whether a piece may begin so (1) and whether one may be that (2).
    `longest` is the longest piece's size in bytes, and `joins` tells whether any piece has a space after another character.
    """

    hints: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    surfaces: list[bytes]
    longest: int
    joins: bool


def load(model_file: str | None = None) -> Pieces:
    """Read a SentencePiece model. It defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.

    A unigram model's scores are log chances. A merge-based model has ranks instead; its
    pieces then get chances by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    surfaces, byte_ids, plain = [], np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            surfaces.append(bytes([int(piece[3:5], 16)]))
            byte_ids[surfaces[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace("▁", " ").encode())
            plain.append(i)
    scores = np.array([model.get_score(i) for i in plain])
    ranked = np.array_equal(scores, np.round(scores))
    weights = 1 / (10 + np.minimum(-scores, len(surfaces))) if ranked else np.exp(scores)
    offsets = np.cumsum([0, *(len(surfaces[i]) for i in plain)])
    total, inverse = prefix_hashes(np.frombuffer(b"".join(surfaces[i] for i in plain), np.uint8))
    hashes = mix((total[offsets[1:]] - total[offsets[:-1]]) * inverse[offsets[:-1]])
    hints = np.zeros(1 << 20, np.uint8)
    longest = int(np.diff(offsets).max())
    for length in range(1, longest + 1):
        begin = offsets[:-1][np.diff(offsets) >= length]
        hints[mix((total[begin + length] - total[begin]) * inverse[begin]) & _HINT_BITS] |= 1
    hints[hashes & _HINT_BITS] |= 2
    order = np.argsort(hashes)
    joins = any(b" " in surfaces[i].lstrip(b" ") for i in plain)
    return Pieces(hints, hashes[order], np.array(plain, np.int32)[order], weights[order], byte_ids, surfaces, longest, joins)


def _spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each that isn't empty with a space before it, and their offsets."""
    texts = pc.fill_null(texts, "")
    return text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")), lower=False)


def _words(data: np.ndarray, offsets: np.ndarray, joins: bool) -> np.ndarray:
    """Where words begin, which no piece crosses: at the first of each run of spaces, or with `joins` only at each text; then the data's end."""
    edge = np.zeros(len(data), bool)
    if not joins:
        edge = data == 32
        edge[1:] &= data[:-1] != 32
    edge[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.append(np.flatnonzero(edge), len(data))


class Lattice:
    """All pieces of the distinct words of some text, as edges between byte places.

    `first[node]:first[node + 1]` are a place's edges, `reach` adds up their chances in that
    order, `target` is where they lead, and `piece` their ids. A word's last place has none.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, words: np.ndarray) -> None:
        total, inverse = prefix_hashes(data)
        begin, end = words[:-1], words[1:]
        self.word, distinct = pd.factorize((total[end] - total[begin]) * inverse[begin])
        one = np.zeros(len(distinct), np.int64)
        one[self.word] = np.arange(len(begin))
        begin, size = begin[one], (end - begin)[one]
        self.start = np.cumsum(size + 1) - size - 1
        node = np.arange((size + 1).sum())
        place = node - np.repeat(self.start, size + 1)
        left = np.repeat(size, size + 1) - place
        at = np.repeat(begin, size + 1) + place
        inner = np.flatnonzero(left)

        value = data[np.minimum(at, len(data) - 1)]
        width = np.where(value < 0xC0, 1, np.where(value < 0xE0, 2, np.where(value < 0xF0, 3, 4)))
        known = np.zeros(len(node), bool)  # places of characters that have a piece of their own
        sources, targets, ids, weights = [], [], [], []
        for length in range(1, pieces.longest + 1):
            inner = inner[left[inner] >= length]
            here = at[inner]
            hashed = mix((total[here + length] - total[here]) * inverse[here])
            hint = pieces.hints[hashed & _HINT_BITS]
            likely = hint > 1
            hashed, source, inner = hashed[likely], inner[likely], inner[hint & 1 > 0]
            found = np.minimum(np.searchsorted(pieces.hashes, hashed), len(pieces.hashes) - 1)
            same = pieces.hashes[found] == hashed
            found, source = found[same], source[same]
            known[source[width[source] == length]] = True
            sources.append(source)
            targets.append(source + length)
            ids.append(pieces.ids[found])
            weights.append(pieces.weights[found])
        strange = np.flatnonzero(~known & (left > 0) & ((value < 0x80) | (value >= 0xC0)))
        for i in range(4):
            own = strange[(i < width[strange]) & (left[strange] > i)] + i
            sources.append(own)
            targets.append(own + 1)
            ids.append(pieces.byte_ids[value[own]])
            weights.append(np.full(len(own), 1e-4))
        source = np.concatenate(sources)
        order = np.argsort(source, kind="stable")
        self.source = source = source[order]
        self.target = target = np.concatenate(targets)[order]
        self.piece = np.concatenate(ids)[order]
        weight = np.log(np.concatenate(weights))[order]

        # Log of the total weight of all ways from each place to its word's end, from the end backwards.
        ahead = np.where(left == 0, 0.0, -np.inf)
        most = int(size.max())
        level = left[source].astype(np.uint16 if most < 1 << 16 else np.int64)
        order = np.argsort(level, kind="stable")
        edges = np.searchsorted(level[order], np.arange(1, most + 2))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if low == high:
                continue
            own = order[low:high]
            place, value = source[own], weight[own] + ahead[target[own]]
            begin = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            top = np.maximum.reduceat(value, begin)
            value = np.exp(value - np.repeat(top, np.diff(np.append(begin, len(own)))))
            ahead[place[begin]] = top + np.log(np.add.reduceat(value, begin))
        self.log = weight + ahead[target] - ahead[source]
        self.chance = np.exp(self.log)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(source, minlength=len(node)))])
        reach = np.cumsum(self.chance)
        self.reach = reach - np.where(self.first[source] > 0, reach[self.first[source] - 1], 0)
        self.ended = left == 0


def _uniform(*parts: np.ndarray | int) -> np.ndarray:
    """Numbers within (0, 1) that depend on all parts."""
    total = np.zeros(1, np.uint64)
    for i, part in enumerate(parts):
        total = total + np.atleast_1d(part).astype(np.uint64) * np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1)) % (1 << 64))
    return ((mix(total) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


@dataclass
class _Path:
    """The edges of one sample of every text, `first[i]:first[i + 1]` for text i, and their words.

    Choices that may hold a later sample stand in `choice` (an index of `edge`), by text. Each has its
    text, the log chance of the way to it, and the chance and highest noisy value of what is not taken.
    """

    first: np.ndarray
    edge: np.ndarray
    word: np.ndarray
    choice: np.ndarray
    text: np.ndarray
    before: np.ndarray
    rest: np.ndarray
    value: np.ndarray


def _walk(lattice: Lattice, node: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled edges from each node to its word's end, and the number of them for each."""
    count, made = np.zeros(len(node), np.int64), []
    live = np.flatnonzero(~lattice.ended[node])
    node = node[live]
    while len(live):
        chance = _uniform(noise[live], len(made))
        edge = lattice.first[node]
        last = lattice.first[node + 1] - 1
        open_ = np.flatnonzero((lattice.reach[edge] < chance) & (edge < last))
        while len(open_):
            edge[open_] += 1
            further = edge[open_]
            open_ = open_[(lattice.reach[further] < chance[open_]) & (further < last[open_])]
        made.append((live, edge))
        count[live] += 1
        node = lattice.target[edge]
        on = ~lattice.ended[node]
        live, node = live[on], node[on]
    begin = np.cumsum(count) - count
    out = np.zeros(count.sum(), np.int64)
    for step, (own, edge) in enumerate(made):
        out[begin[own] + step] = edge
    return out, count


def _truncated(place: np.ndarray, bound: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """A Gumbel value around `place` that is lower than `bound`."""
    with np.errstate(divide="ignore", over="ignore"):
        return place - np.log(np.exp(np.minimum(place - bound, 700)) - np.log(chance))


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for size[0] numbers, then those of the next."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def sample(pieces: Pieces, texts: pa.Array, seeds: np.ndarray, samples: int = SAMPLES) -> list[tuple[np.ndarray, ...]]:
    """For each rank: the texts that have such a sample, the offsets and ids of its pieces, log chance, noisy value; last the value below."""
    data, offsets = _spaced(texts)
    size = len(offsets) - 1
    if not len(data):
        return [(np.arange(size), np.zeros(size + 1, np.int64), np.zeros(0, np.int32), np.zeros(size), np.zeros(size)), (np.full(size, -np.inf),)]
    words = _words(data, offsets, pieces.joins)
    lattice = Lattice(pieces, data, words)
    first_word = np.searchsorted(words[:-1], offsets)
    text_of_word = np.repeat(np.arange(size), np.diff(first_word))
    within = np.arange(len(words) - 1) - first_word[text_of_word]
    start = lattice.start[lattice.word]
    paths: list[_Path] = []
    taken: dict[tuple[int, int], list[int]] = {}
    out = []
    for rank in range(samples + 1):
        # Where each text's next sample leaves an earlier one.
        value = np.full(size, -np.inf) if rank else -np.log(-np.log(_uniform(seeds, 1)))
        source, pivot = np.full(size, -1), np.zeros(size, np.int64)
        for i, path in enumerate(paths):
            order = np.lexsort((path.value, path.text))
            top = order[np.append(np.diff(path.text[order]) > 0, True)] if len(order) else order
            top = top[path.value[top] > value[path.text[top]]]
            better = path.text[top]
            value[better], source[better], pivot[better] = path.value[top], i, top
        if rank == samples:
            out.append((value,))
            break
        own = np.flatnonzero(source >= 0) if rank else np.arange(size)
        node, from_word = start.copy(), first_word[:-1].copy()
        kept, turn, base = np.zeros(size, np.int64), np.full(size, -1), np.zeros(size)
        pick_at, again = _uniform(seeds, 2, rank), _uniform(seeds, 3, rank)
        for i, path in enumerate(paths):
            left = np.flatnonzero(source == i)
            for text in left.tolist():
                choice = int(pivot[text])
                edge = int(path.edge[path.choice[choice]])
                gone = taken.setdefault((i, choice), [edge])
                place = lattice.source[edge]
                ways = [e for e in range(lattice.first[place], lattice.first[place + 1]) if e not in gone]
                chances = lattice.chance[ways].tolist()
                aim, pick = pick_at[text] * sum(chances), 0
                while pick < len(ways) - 1 and aim > chances[pick]:
                    aim -= chances[pick]
                    pick += 1
                turn[text] = ways[pick]
                gone.append(ways[pick])
                path.rest[choice] = sum(chances) - chances[pick] if len(ways) > 1 else 0
            choice = pivot[left]
            at = path.choice[choice]
            kept[left], from_word[left] = at - path.first[left], path.word[at]
            node[path.word[at]] = lattice.target[turn[left]]
            with np.errstate(divide="ignore"):
                base[left] = path.before[choice] + np.log(lattice.chance[turn[left]])
                path.value[choice] = _truncated(path.before[choice] + np.log(np.maximum(path.rest[choice], 0)), value[left], again[left])
        new = _ranges(from_word[own], first_word[1:][own] - from_word[own])
        seed = mix(seeds * np.uint64(31) + np.uint64(rank))[text_of_word[new]]
        walked, count = _walk(lattice, node[new], seed + within[new].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        by_text = np.bincount(text_of_word[new], count, size).astype(np.int64)
        turned = (turn >= 0).astype(np.int64)
        first = np.concatenate([[0], np.cumsum(kept + turned + by_text)])
        edge, word = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int64)
        for i, path in enumerate(paths):
            left = np.flatnonzero(source == i)
            to, back = _ranges(first[left], kept[left]), _ranges(path.first[left], kept[left])
            edge[to], word[to] = path.edge[back], path.word[back]
        at = (first[:-1] + kept)[turn >= 0]
        edge[at], word[at] = turn[turn >= 0], from_word[turn >= 0]
        begin = first[:-1] + kept + turned
        to = _ranges(begin[own], by_text[own]) if rank else slice(None)
        edge[to], word[to] = walked, np.repeat(new, count)

        total = np.concatenate([[0], np.cumsum(lattice.log[edge])])
        owner = np.repeat(np.arange(size), by_text)
        walked_at = np.arange(first[-1]) if not rank else to
        before = total[walked_at] - total[begin][owner]
        near = np.flatnonzero(before > -_TOO_FAR)
        choice, owner, before = walked_at[near], owner[near], before[near] + base[owner[near]]
        rest = 1 - lattice.chance[edge[choice]]
        open_ = rest > 1e-12
        choice, owner, before, rest = choice[open_], owner[open_], before[open_], rest[open_]
        values = _truncated(before + np.log(rest), value[owner], _uniform(seeds[owner], 4, rank, choice - first[owner]))
        paths.append(_Path(first, edge, word, choice, owner, before, rest, values))
        sizes = np.diff(first)[own]
        out.append((own, np.concatenate([[0], np.cumsum(sizes)]), lattice.piece[edge], (total[first[1:]] - total[first[:-1]])[own], value[own]))
    return out


def _texts(pieces: Pieces, ids: pa.ListArray) -> Iterator[str | None]:
    """The text that each list of pieces stands for. Encoding puts a space before a text, which goes."""
    for own in ids:
        joined = b"".join(map(pieces.surfaces.__getitem__, own.values.to_numpy(zero_copy_only=False).tolist())) if own.is_valid else None
        yield None if joined is None else joined[1:].decode("utf-8", "replace")


def encode(rows: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text", samples: int = SAMPLES, decoded: str | None = None) -> DataFrame:
    """Up to `samples` distinct segmentations of each row's whole text, the luckiest first.

    `ids` are the pieces, `log_chance` is the segmentation's own, and `log_inclusion` the log
    of the chance that it is among the samples, given the highest noisy value left out. A
    text with fewer segmentations has all of them. An empty or null text has one without
    pieces. Rows with the same key and text get the same samples. With `decoded`, a column of
    that name holds the text that the pieces decode to, made beside them in the same worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, size=_STEP_BYTES):
                seeds = part.column("seed").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                *ranks, (below,) = sample(pieces, part.column("text"), seeds, samples)
                for rank, (own, first, ids, log, _) in enumerate(ranks, 1):
                    with np.errstate(over="ignore", divide="ignore"):
                        lead = np.minimum(log - below[own], 50)
                        inclusion = np.where(lead < -30, lead, np.log(-np.expm1(-np.exp(lead))))
                    lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
                    columns = [part.column("key").take(pa.array(own)), pa.array(np.full(len(own), rank, np.int32)), lists, pa.array(log), pa.array(inclusion)]
                    names = ["key", "rank", "ids", "log_chance", "log_inclusion"]
                    if decoded:
                        columns.append(pa.array(_texts(pieces, lists), pa.string()))
                        names.append(decoded)
                    yield pa.RecordBatch.from_arrays(columns, names)

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.col(key)).alias("seed"))
    kind = chosen.schema["key"].dataType.simpleString()
    also = f", `{decoded}` string" if decoded else ""
    return chosen.mapInArrow(run, f"key {kind}, rank int, ids array<int>, log_chance double, log_inclusion double{also}").withColumnRenamed("key", key)


def decode(rows: DataFrame, pieces: Pieces, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows with a column for the text of their pieces, exactly as it was encoded. Null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(at, _DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_texts(pieces, part.column(ids)), pa.string())], [*part.schema.names, text])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(text, StringType())]))


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two sampled segmentations of every document. `text_hash` is the xxhash64 of the text that the pieces decode to."""
    found = encode(spark.read.parquet(f"{root}/documents.parquet"), load(), decoded="decoded")
    return found.withColumn("text_hash", F.xxhash64("decoded")).drop("decoded")
