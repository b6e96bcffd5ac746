"""Toxicity: a small bidirectional gated recurrent network over overlapping windows of a text.

Each token enters with what is known of the word (the sum of the embeddings of the
word and of its first letters, where these tell the classes apart) and with its
spelling (the mean embedding of its byte trigrams). Attention pools the states of a window, and a text scores as its
worst window. Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.labelled import boundary, held_out, sample
from spendlens.llm.words import Tokens, steps

#: Texts of each class that the network is learned from, at most.
LEARNED_ROWS = 1800
#: Words and beginnings of words that are known, at most, and the beginnings' lengths in bytes.
VOCABULARY = 4096
LEADS = (4, 5, 6, 7, 8)
TRIGRAMS = 4096
WORD_SIZE, SPELLING_SIZE, STATE = 4, 2, 8
#: Tokens of a window, and from one window's start to the next.
WINDOW, STRIDE = 48, 32
THRESHOLD = 0.5
#: A small sample is gone through until the weights have changed about so often.
LEAST_TURNS = 120
_SCORED_BYTES = 256 << 10


@dataclass(frozen=True)
class Network:
    """Known words and beginnings by ascending hash, and the weights by name. Row 0 of `word` is for unknown ones."""

    known: np.ndarray
    weights: dict[str, np.ndarray]


def _spelling(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets at every byte, and from where to where each token's own run."""
    data = np.concatenate([tokens.data, np.zeros(2, np.uint8)]).astype(np.uint32)
    codes = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    return codes, tokens.start, np.maximum(tokens.start, tokens.end - 2)


def _spelled(embedding: np.ndarray, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mean trigram embedding of each token; one of under three bytes has 0."""
    out = np.zeros((embedding.shape[1], len(start)), np.float32)
    size = np.maximum(end - start, 1)
    for row, column in zip(out, embedding.T, strict=True):
        total = np.concatenate([[0.0], np.cumsum(column[codes], dtype=np.float64)])
        row[:] = (total[end] - total[start]) / size
    return out


def _word_rows(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The embedding row of each hash."""
    out = np.zeros(hashes.shape, np.int64)
    if len(known):
        maybe = np.zeros(1 << 20, bool)
        maybe[known & np.uint64((1 << 20) - 1)] = True
        at = np.nonzero(maybe[hashes & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        out[at] = np.where(known[place] == hashes[at], place + 1, 0)
    return out


def window_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first token and length of all windows. The last window of a text ends with it."""
    size = np.diff(first)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(place * STRIDE, np.maximum(size - WINDOW, 0)[text])
    return text, first[:-1][text] + start, np.minimum(size[text], WINDOW)


def _gates(a: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep gate, reset gate and candidate state, from the input's and the state's share."""
    gate = np.tanh((a[: 2 * STATE] + u[: 2 * STATE]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
    keep, reset = gate[:STATE], gate[STATE:]
    return keep, reset, np.tanh(a[2 * STATE :] + reset * u[2 * STATE :])


def _states(w: dict[str, np.ndarray], side: str, x: np.ndarray, inside: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction at each step. Steps outside a window leave its state as it is."""
    size = x.shape[0]
    out = np.zeros((size, STATE, x.shape[2]), np.float32)
    state = np.zeros((STATE, x.shape[2]), np.float32)
    ragged = not inside.all()
    for t in range(size) if side == "f" else range(size - 1, -1, -1):
        u = w["u" + side] @ state
        keep, reset, new = _gates(w["w" + side] @ x[t] + w["b" + side], u)
        after = new + keep * (state - new)
        if ragged:
            after = np.where(inside[t], after, state)
        if trace is not None:
            trace.append((t, state, u, keep, reset, new))
        out[t] = state = after
    return out


def _pool(w: dict[str, np.ndarray], states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention by step, pooled state and the chance of label 1 of each window."""
    score = np.where(inside, np.einsum("s,tsn->tn", w["attend"], states), np.float32(-30))
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,tsn->sn", share, states)
    return share, pooled, 1 / (1 + np.exp(-np.clip(w["out"] @ pooled + w["bias"], -30, 30)))


def _learn(w: dict[str, np.ndarray], x: np.ndarray, inside: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Slopes of the mean log loss for the weights and for the inputs."""
    traces: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_states(w, side, x, inside, traces[side]) for side in "fb"], axis=1)
    share, pooled, chance = _pool(w, states, inside)
    error = ((chance - label) / len(label)).astype(np.float32)
    slopes = {"out": pooled @ error, "bias": error.sum(keepdims=True)}
    pull = w["out"][:, None] * error
    by_share = np.einsum("sn,tsn->tn", pull, states)
    by_score = share * (by_share - (share * by_share).sum(axis=0))
    slopes["attend"] = np.einsum("tn,tsn->s", by_score, states)
    by_state = share[:, None] * pull + by_score[:, None] * w["attend"][:, None]
    by_input = np.zeros_like(x)
    for side, own in (("f", by_state[:, :STATE]), ("b", by_state[:, STATE:])):
        back = np.zeros_like(own[0])
        total = {k: np.zeros_like(w[k + side]) for k in "wub"}
        for t, state, u, keep, reset, new in reversed(traces[side]):
            back = back + own[t]
            live = back * inside[t]
            new_slope = live * (1 - keep) * (1 - new**2)
            a = np.concatenate([live * (state - new) * keep * (1 - keep), new_slope * u[2 * STATE :] * reset * (1 - reset), new_slope])
            from_state = np.concatenate([a[: 2 * STATE], new_slope * reset])
            total["w"] += a @ x[t].T
            total["u"] += from_state @ state.T
            total["b"] += a.sum(axis=1, keepdims=True)
            by_input[t] += w["w" + side].T @ a
            back = live * keep + w["u" + side].T @ from_state + back * ~inside[t]
        slopes |= {k + side: v for k, v in total.items()}
    return slopes, by_input


def fit(texts: pa.Array, labels: list[int], passes: int = 3, batch: int = 256, rate: float = 0.01) -> Network:
    """Learn from whole texts that have one label each.

    A word's first embedding is its log odds between the classes. They also pick the
    windows to learn from: the two of each text that they find worst, and one more of a
    text with label 0.
    """
    tokens = Tokens(texts)
    label = np.array(labels, np.float32)
    parts = tokens.parts(LEADS)
    words, row = np.unique(parts, return_inverse=True)
    row = row.reshape(parts.shape).astype(np.int32)
    text, by_class = tokens.text_of(), [np.zeros(len(words), np.int64) for _ in (0, 1)]
    for part in row:
        pairs = np.unique(part.astype(np.int64) * len(texts) + text)
        for k, count in enumerate(by_class):
            count += np.bincount(pairs[label[pairs % max(len(texts), 1)] == k] // max(len(texts), 1), minlength=len(words))
    share = (label.sum() + 1) / (len(label) - label.sum() + 1)
    odds = np.log((by_class[1] + 0.5) / (by_class[0] + 0.5) / share)
    telling = np.abs(odds) * np.sqrt(np.minimum(by_class[0] + by_class[1], 50)) * (by_class[0] + by_class[1] >= 5) * (words > 0)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:VOCABULARY])
    chosen = chosen[telling[chosen] > 0]
    known = words[chosen]

    random = np.random.default_rng(11)
    some = lambda *shape, scale=0.3: (random.standard_normal(shape) * scale).astype(np.float32)
    w = {"word": some(len(known) + 1, WORD_SIZE, scale=0.05), "spelling": some(TRIGRAMS, SPELLING_SIZE, scale=0.05), "attend": some(2 * STATE), "out": some(2 * STATE), "bias": np.full(1, -1, np.float32)}
    w["word"][0], w["word"][1:, 0] = 0, np.clip(odds[chosen], -2, 4) / 2
    for side in "fb":
        w |= {"w" + side: some(3 * STATE, WORD_SIZE + SPELLING_SIZE), "u" + side: some(3 * STATE, STATE), "b" + side: np.zeros((3 * STATE, 1), np.float32)}
    if not len(words):
        return Network(known, w)

    weight = np.zeros(len(words))
    weight[chosen] = np.maximum(odds[chosen], 0)
    total = np.concatenate([[0], np.cumsum(weight[row].max(axis=0))])
    of_text, start, size = window_starts(tokens.first)
    worst = np.lexsort((random.random(len(start)), -(total[start + size] - total[start]), of_text))
    place = np.arange(len(worst)) - np.searchsorted(of_text, of_text)
    pick = worst[place < np.where(label[of_text] > 0, 2, 3)]
    pick = pick[(label[of_text[pick]] == 0) | (total[(start + size)[pick]] > total[start[pick]])]

    # Each distinct word is spelled once in a batch, from where it first stands.
    one, row = np.unique(row[0], return_index=True, return_inverse=True)[1:]
    codes, begin, end = _spelling(tokens)
    begin, end, word_rows = begin[one], end[one], _word_rows(known, parts[:, one])
    first, second = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    turn = 0
    for _ in range(max(passes, LEAST_TURNS * batch // max(len(pick), 1)) if len(pick) else 0):
        order = random.permutation(pick)
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            inside = np.arange(WINDOW)[:, None] < size[own]
            token = row[np.minimum(start[own] + np.arange(WINDOW)[:, None], len(row) - 1)]
            here, index = np.unique(token, return_inverse=True)
            index = index.reshape(token.shape)
            lengths = end[here] - begin[here]
            owner = np.repeat(np.arange(len(here)), lengths)
            code = codes[np.repeat(begin[here] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(owner))]
            spelled = np.stack([np.bincount(owner, column[code], len(here)) / np.maximum(lengths, 1) for column in w["spelling"].T], axis=1)
            inputs = np.concatenate([w["word"][word_rows[:, here]].sum(axis=0), spelled], axis=1).astype(np.float32)
            slopes, by_input = _learn(w, np.ascontiguousarray(inputs[index].transpose(0, 2, 1)), inside, label[of_text[own]])
            by_input = by_input.transpose(0, 2, 1)[inside]
            by_word = np.stack([np.bincount(index[inside], column, len(here)) for column in by_input.T], axis=1)
            slopes["word"] = np.zeros_like(w["word"])
            for rows in word_rows[:, here]:
                np.add.at(slopes["word"], rows, by_word[:, :WORD_SIZE])
            slopes["word"][0] = 0
            by_code = (by_word[:, WORD_SIZE:] / np.maximum(lengths, 1)[:, None])[owner]
            slopes["spelling"] = np.stack([np.bincount(code, column, TRIGRAMS) for column in by_code.T], axis=1)
            turn += 1
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                w[k] -= (rate * first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-6)).astype(np.float32)
    return Network(known, w)


def learn(texts: pa.Array, labels: list[int]) -> Network:
    """Fit to four fifths of the texts, and set the odds by whole texts of the rest.

    A text scores as its worst window, so a long one needs more than the odds of a single window.
    """
    aside = np.arange(len(texts)) % 5 == 4
    model = fit(texts.filter(pa.array(~aside)), [x for x, later in zip(labels, aside, strict=True) if not later])
    rest = texts.filter(pa.array(aside))
    if len(rest):
        found = np.concatenate([scores(model, rest.slice(at, 100)) for at in range(0, len(rest), 100)])
        model.weights["bias"] -= np.float32(boundary(found, [x for x, later in zip(labels, aside, strict=True) if later]))
    return model


def scores(model: Network, texts: pa.Array) -> np.ndarray:
    """The worst window's chance of label 1 for each text. A text without a token has that of a blank window."""
    w = model.weights
    out = np.full(len(texts), 1 / (1 + np.exp(-float(w["bias"][0]))))
    tokens = Tokens(texts)
    text, start, size = window_starts(tokens.first)
    if not len(text):
        return out
    known = np.zeros((WORD_SIZE, len(tokens.start)), np.float32)
    for rows in _word_rows(model.known, tokens.parts(LEADS)):
        at = np.flatnonzero(rows)
        known[:, at] += w["word"].T[:, rows[at]]
    inputs = np.concatenate([known, _spelled(w["spelling"], *_spelling(tokens))])
    worst = np.zeros(len(texts))
    for at in range(0, len(text), 2048):
        own = slice(at, at + 2048)
        index = np.minimum(start[own] + np.arange(WINDOW)[:, None], inputs.shape[1] - 1)
        inside = np.arange(WINDOW)[:, None] < size[own]
        x = np.stack([row[index] for row in inputs], axis=1)
        states = np.concatenate([_states(w, side, x, inside) for side in "fb"], axis=1)
        np.maximum.at(worst, text[own], _pool(w, states, inside)[2])
    return np.where(np.diff(tokens.first) > 0, worst, out)


def score(rows: DataFrame, model: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row given: its key and `score`, from 0 to 1. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, size=_SCORED_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores(model, part.column("text")))], ["key", "score"])

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = learn(*sample(documents, spark.read.parquet(f"{root}/labels.parquet"), "toxic", LEARNED_ROWS))
    found = score(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
