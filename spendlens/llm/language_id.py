"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of a sample of its
text. A text is then cut into phrases, each the longest match that the
automaton allows. The language that needs the fewest phrases, weighed by what
naming a phrase of its sample costs, explains the text best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.words import steps, text_bytes

#: What a language is learned from: this many pieces of this many characters at most.
SAMPLE_PIECES = 64
PIECE_CHARS = 512
#: A text is parsed in stretches of so many bytes; phrases end with a stretch.
STRETCH = 256
UNDETERMINED = "und"

PREDICTION = "lang_pred string, score double, phrases long"


@dataclass(frozen=True)
class LanguageModel:
    """Transitions of all automata in one table; an entry is twice the next row's place, odd where a phrase begins."""

    languages: tuple[str, ...]
    symbols: np.ndarray
    width: int
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def _normal(data: np.ndarray) -> np.ndarray:
    """Bytes of lower-case text with every ASCII non-letter as a space."""
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    return np.where(letter, data, np.uint8(32))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 are the substrings of `symbols`."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                split = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = link[new] = split
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = split
                    state = link[state]
        last = new
    return moves


def build(samples: dict[str, list[str]]) -> LanguageModel:
    """A model of the given texts by language."""
    languages = tuple(sorted(k for k, v in samples.items() if any(v)))
    streams = [_normal(text_bytes(pa.array([" ".join(samples[k])]))[0]) for k in languages]
    seen = np.unique(np.concatenate([np.array([32], np.uint8), *streams]))
    width = len(seen) + 2
    unseen, padding = len(seen), len(seen) + 1
    symbols = np.full(256, unseen, np.int32)
    symbols[seen] = np.arange(len(seen))
    tables, roots, at = [], [], 0
    for stream in streams:
        moves = suffix_automaton(symbols[stream].tolist())
        table = np.full((len(moves), width), -1, np.int64)
        for row, move in zip(table, moves, strict=True):
            row[list(move)] = list(move.values())
        # Where no match goes on, a phrase begins with the symbol at hand.
        start = np.maximum(table[0], 0)
        table = np.where(table < 0, (at + start * width) * 2 + 1, (at + table * width) * 2)
        table[:, padding] = at * 2
        tables.append(table.astype(np.int32).ravel())
        roots.append(at)
        at += table.size
    bits = np.array([np.log2(max(2, len(x))) for x in streams])
    table = np.concatenate(tables) if tables else np.zeros(0, np.int32)
    return LanguageModel(languages, symbols, width, table, np.array(roots, np.int32), bits)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from rows with a text and a language.

    The rows are dealt by their text into SAMPLE_PIECES groups for each language,
    and one piece of PIECE_CHARS characters of each group is learned. So the sample
    is bounded, and copies of one text cannot fill it.
    """
    hashed = F.xxhash64(F.col(text))
    start = 1 + F.pmod(hashed, F.greatest(F.length(text) - PIECE_CHARS, F.lit(1)))
    pieces = (
        labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        .select(F.col(lang).alias("lang"), hashed.alias("order"), F.substr(F.col(text), start.cast("int"), F.lit(PIECE_CHARS)).alias("piece"))
        .groupBy("lang", F.pmod(F.col("order"), F.lit(SAMPLE_PIECES)).alias("part"))
        .agg(F.min(F.struct("order", "piece")).alias("least"))
        .select("lang", "part", "least.piece")
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(pieces.collect(), key=lambda r: (r["lang"], r["part"])):
        samples.setdefault(row["lang"], []).append(row["piece"])
    return build(samples)


def phrase_counts(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Phrases that each text needs in each language."""
    data, offsets = text_bytes(texts)
    data = _normal(data)
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    codes = model.symbols[data[keep]]
    lengths = np.diff(kept)
    stretches = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(texts)), stretches)
    place = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = kept[:-1][text] + place * STRETCH
    end = np.minimum(start + STRETCH, kept[1:][text])
    order = np.argsort(start - end, kind="stable")  # the longest first, so that those still running stand together
    start, size, text = start[order], (end - start)[order], text[order]
    counts = np.zeros((len(model.languages), len(texts)), np.int64)
    if not len(text):
        return counts.T
    state = np.repeat(model.roots[:, None], len(text), axis=1)
    phrases = np.ones(state.shape, np.int32)
    running = np.searchsorted(-size, -np.arange(STRETCH), side="left")
    for i, n in enumerate(running.tolist()):
        if not n:
            break
        entry = model.table.take(state[:, :n] + codes[start[:n] + i])
        phrases[:, :n] += entry & 1
        state[:, :n] = entry >> 1
    for row, own in zip(counts, phrases, strict=True):
        row += np.bincount(text, own, len(texts)).astype(np.int64)
    return counts.T


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([x is not None and (x.isascii() and x.upper() != x.lower() or any(map(str.isalpha, x))) for x in texts.to_pylist()], bool)


def identify(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each text, how sure it is from 0 to 1, and its phrases."""
    known = _has_letter(texts)
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    counts = phrase_counts(model, texts)
    cost = counts * (model.bits / model.bits.max())
    best = cost.argmin(axis=1)
    least = cost[np.arange(len(best)), best]
    score = 1 / np.exp2(np.maximum(least[:, None] - cost, -60)).sum(axis=1)
    names = [model.languages[i] if k else UNDETERMINED for i, k in zip(best.tolist(), known.tolist(), strict=True)]
    return names, np.where(known, score, 0.0), np.where(known, counts[np.arange(len(best)), best], 0)


def predict(rows: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row given: its key, `lang_pred`, `score` and `phrases`.

    A null text and one without a letter get `und` and 0. Of equally good
    languages the first by name counts. Repeated keys stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                names, score, phrases = identify(model, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(names, pa.string()), pa.array(score), pa.array(phrases)], ["key", "lang_pred", "score", "phrases"])

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, {PREDICTION}").withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> F.Column:
    """A fixed quarter of the keys, which language models are not learned from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out()))
    found = predict(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "phrases")
