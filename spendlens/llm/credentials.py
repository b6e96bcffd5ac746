"""Secrets in text: fixed patterns, and values that would take many guesses where a credential is named.

The second kind is found by dynamic programming. A value is cut into words, dates,
repeats, keyboard walks and random stretches so that the whole takes the fewest
guesses; one that still takes very many was made by a machine or a careful person.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common_words import COMMON
from spendlens.llm.words import steps

KINDS = ("assign", "access", "hex", "guess")
SHORTEST = {"assign": 8, "access": 16, "hex": 32}
MASK = "[SECRET]"

#: A value counts from this power of ten of guesses.
GUESSES = 10.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: A named value: between quotes, or up to white space or a closing tag. Tags closed before it are passed over.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|credentials?|token|auth|(?:api|access|private)[_-]?key)["']?\s{0,9}(?::|=>?)\s{0,9}(?:</\w{1,20}>\s{0,9}){0,9}+"""
    r"""(?:"(?P<double>(?:\\.|[^"\\\n])*+)"|'(?P<single>(?:\\.|[^'\\\n])*+)'|["']?(?P<bare>(?:(?!</\w)\S){8,}))""",
    re.IGNORECASE | re.ASCII,
)
_TEMPLATE = re.compile(r"\$\{[^{}]*\}|\$\{\{[^{}]*\}\}|(?:<[^<>]*>)+")
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_CONTEXT_NAMES = (*_ASSIGN_NAMES, "passphrase", "passcode", "pwd", "credential", "auth", "api-key", "accesskey", "access_key", "access-key", "privatekey", "private_key", "private-key")

#: Words that people build passwords from, the most common first.
WORDS = (
    "password love admin welcome dragon monkey login master hello freedom whatever princess sunshine shadow "
    "football baseball superman batman secret summer winter spring autumn monday friday january october "
    "michael jordan thomas jessica ashley daniel charlie andrew test user guest root default changeme "
    "example sample token key pass temp demo server database system access private public company "
    "letmein trustno flower cookie cheese orange banana coffee pepper ginger silver golden diamond"
).split()
_RANKS = {word: rank for rank, word in enumerate(dict.fromkeys([*WORDS, *COMMON]), 1)}
_LONGEST_WORD = max(map(len, _RANKS))
_PLAIN = str.maketrans("@4310$5!7", "aaeiossit")
_WALKS = [row for line in ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb") for row in (line, line[::-1])]
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")


class Span(NamedTuple):
    """A finding, in code points with the end exclusive. The secret itself begins at `value`."""

    start: int
    kind: int
    end: int
    value: int


def _random_cost(symbol: str) -> float:
    return 0.0 if symbol == " " else log10(10 if symbol.isdigit() else 26 if symbol.isalpha() else 33)


def _repeated(value: str, unit: int) -> list[int]:
    """For each place, how many characters from there on equal those `unit` further."""
    out = [0] * (len(value) + 1)
    for i in range(len(value) - unit - 1, -1, -1):
        if value[i] == value[i + unit]:
            out[i] = out[i + 1] + 1
    return out


def guess_cost(value: str) -> float:
    """Power of ten of the guesses that the cheapest segmentation takes. An empty value takes none.

    The time grows with the value's length alone, so very long ones are judged whole too.
    """
    size, lower = len(value), value.lower()
    repeats = [_repeated(value, unit) for unit in range(1, min(8, size // 2) + 1)]
    plain = lower.translate(_PLAIN)
    best = [0.0] + [float("inf")] * size
    for i in range(size):
        base = best[i]
        best[i + 1] = min(best[i + 1], base + _random_cost(value[i]))
        for end in range(i + 3, min(size, i + _LONGEST_WORD) + 1):
            if rank := _RANKS.get(lower[i:end]) or _RANKS.get(plain[i:end]):
                changed = value[i:end] not in _RANKS
                best[end] = min(best[end], base + log10(rank + 1) + 0.6 * changed)
        if found := _DATE.match(value, i):
            best[found.end()] = min(best[found.end()], base + (2.1 if found.end() - i == 4 else 4.7))
        for row in _WALKS:
            if (at := row.find(lower[i : i + 3])) >= 0 and i + 3 <= size:
                end = i + 3
                while end < size and at + end - i < len(row) and row[at + end - i] == lower[end]:
                    end += 1
                best[end] = min(best[end], base + log10(40 * (end - i)))
        for unit, repeated in enumerate(repeats, 1):
            end = i + unit + repeated[i] // unit * unit
            if end >= i + max(3, 2 * unit):
                best[end] = min(best[end], base + sum(map(_random_cost, value[i : i + unit])) + log10((end - i) // unit))
    return best[size]


def _named_value(text: str, match: re.Match) -> tuple[int, int]:
    """Start and end of the value of a _CONTEXT match. They are equal if there is none."""
    start, end = match.span(match.lastgroup)
    line = text.rfind("\n", 0, start) + 1
    if match.lastgroup != "bare":
        # In f("Password: ", x, "y") the quote after the name ends a string.
        ends = text[start : start + 1] in tuple(",;)+ ") and text.count(text[start - 1], line, start - 1) % 2
        return start, start if ends else end
    if (quote := text.find('"', start, end)) >= 0 and text.count('"', line, start) % 2:
        end = quote  # The name and its value stand in a string, which ends here.
    unopened: dict[str, int] = {}
    while end > start:
        last = text[end - 1]
        if last in ")]}":
            if last not in unopened:
                unopened[last] = text.count(last, start, end) - text.count("([{"[")]}".index(last)], start, end)
            if unopened[last] <= 0:
                break
            unopened[last] -= 1
        elif last not in ".,;:":
            break
        end -= 1
    return start, end


def find(text: str | None) -> list[Span]:
    """All findings by start, then kind. A null text has none.

    Findings of one kind never overlap. A value found by its guesses is left out where a
    fixed pattern has all of it.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= SHORTEST["assign"]]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= SHORTEST["access"]]
    found += [Span(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if any(name in lower for name in _CONTEXT_NAMES):
        fixed = list(found)
        at = 0
        while m := _CONTEXT.search(text, at):
            start, end = _named_value(text, m)
            value, at = text[start:end], start
            if len(value) < 8 or _TEMPLATE.fullmatch(value) or any(s.value <= start and end <= s.end for s in fixed):
                continue
            if guess_cost(value) >= GUESSES:
                found.append(Span(start, 3, end, start))
                at = end
    return sorted(found)


def masked(text: str | None) -> str | None:
    """The text with every secret value replaced by MASK."""
    out, done = [], 0
    for start, end in sorted((s.value, s.end) for s in find(text)):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row given: its key, counts by kind, a digest of the fixed patterns' findings, and all findings.

    `base_sha256` is taken over `kind:start:end` of the fixed patterns' findings, joined by
    commas. `spans` lists all findings that way. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                all_spans = [find(x) for x in part.column("text").to_pylist()]
                counts = [pa.array([sum(s.kind == k for s in spans) for spans in all_spans], pa.int64()) for k in range(4)]
                digests = [hashlib.sha256(_listed([s for s in spans if s.kind < 3]).encode()).hexdigest() for spans in all_spans]
                yield pa.RecordBatch.from_arrays([part.column("key"), *counts[:3], pa.array(digests), pa.array(map(_listed, all_spans), pa.string()), counts[3]], names)

    names = ["key", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess"]
    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long").withColumnRenamed("key", key)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan(spark.read.parquet(f"{root}/documents.parquet"))
