"""The main text of web pages, told from menus, adverts, comments and the like by a recurrent network.

A page is read once from left to right into its leaves: runs of text between tags that break
a line. Each leaf has a vector of its tag path (element names and the words of their class, id and
role), one of its words, and a few measures. A bidirectional LSTM reads the leaves of the whole page
and labels each of them.

No table says which text is main, so the network learns from a sample of pages that mark it up
themselves, and from pages put together anew from their texts, with the parts and names that sites use.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.words import Tokens, steps

#: Pages that the network is learned from, at most, and their longest size in characters. All pages are labelled whole.
LEARNED_PAGES = 500
LEARNED_CHARS = 50_000
#: Pages put together from their texts.
COMPOSED_PAGES = 1000
PATH_BUCKETS, WORD_BUCKETS, MEASURES, STATE = 256, 64, 5, 16
_STEP_BYTES = 256 << 10

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Elements that don't break a line, those without content, those whose content is no text of the
# page, and those that end when the next of their kind begins.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr link meta param source track".split())
HIDDEN = frozenset("audio canvas datalist iframe math noembed noframes noscript object script select style svg template textarea title video xmp".split())
REPEATED = frozenset("dd dt li option td th tr".split())

# Names that sites give to the parts of a page.
MAIN_NAMES = "article article-body article-text body content entry entry-content main main-content post post-body post-content story story-text text".split()
OUTER_NAMES = "columns container grid layout outer page row site wrap wrapper".split()
PART_NAMES = {
    "nav": "breadcrumb breadcrumbs menu main-menu nav navbar navigation pagination tabs topbar".split(),
    "header": "banner brand header logo masthead site-header site-title top".split(),
    "aside": "aside more-stories most-read popular recommended related sidebar tags trending widget".split(),
    "div": "ad ads advert advertisement alert byline-share consent cookie-banner cookies disclaimer modal notice popup promo share social sponsor sponsored".split(),
    "form": "contact-form login newsletter register search search-form signup subscribe".split(),
    "section": "comment-list comments comments-area discussion disqus reader-comments replies responses".split(),
    "footer": "bottom colophon copyright footer imprint legal site-footer site-info".split(),
}
_PART_WORDS = {"nav", "header", "aside", "form", "footer", "comment"} | {word for names in PART_NAMES.values() for name in names for word in name.split("-")} - {word for name in MAIN_NAMES for word in name.split("-")}
PART_TEXTS = "Home|About us|Contact|Log in|Sign up|Subscribe|Search|Share this|Reply|Report|Read more|Advertisement|Accept all cookies|We use cookies on this site|Privacy policy|Terms of use|All rights reserved|© 2024|Leave a comment|3 comments|Related articles|Follow us|Your e-mail address|Back to top".split("|")


@dataclass
class Paths:
    """Tag paths met so far by number, each with its parent, its own names and the buckets of all names on it."""

    number: dict[tuple[int, str, str], int] = field(default_factory=dict)
    parent: list[int] = field(default_factory=lambda: [-1])
    names: list[list[str]] = field(default_factory=lambda: [[]])
    vectors: list[np.ndarray] = field(default_factory=lambda: [np.zeros(PATH_BUCKETS, np.float32)])

    def below(self, parent: int, tag: str, attributes: str) -> int:
        key = (parent, tag, attributes if "=" in attributes else "")
        if key not in self.number:
            given = " ".join(a or b or c for a, b, c in _NAMES.findall(key[2]))
            names = [f"<{tag}>", *{word.lower() for word in _NAME_WORD.findall(given)}]
            vector = self.vectors[parent].copy()
            vector[[crc32(name.encode()) % PATH_BUCKETS for name in names]] = 1
            self.number[key] = len(self.parent)
            self.parent.append(parent)
            self.names.append(names)
            self.vectors.append(vector)
        return self.number[key]

    def tags(self, path: int) -> set[str]:
        out = set()
        while path > 0:
            out.add(self.names[path][0][1:-1])
            path = self.parent[path]
        return out


def leaves(page: str, paths: Paths) -> Iterator[tuple[int, str, float]]:
    """Path, text and share of linked characters of each run of text, in page order.

    Character references are decoded, and white space within a leaf becomes one space. Time grows with the page's
    size alone: what an open comment, script or tag at the end hides is dropped, as browsers do.
    """
    stack: list[tuple[str, int]] = []
    open_tags: Counter[str] = Counter()
    unclosed: set[str] = set()
    text: list[str] = []
    at = linked = in_link = 0

    def leaf() -> Iterator[tuple[int, str, float]]:
        whole = "".join(text)
        words = " ".join(html.unescape(whole).split())
        if words:
            yield stack[-1][1] if stack else 0, words, min(linked / len(whole), 1)
        text.clear()

    def leave(tag: str) -> None:
        while True:
            name, _ = stack.pop()
            open_tags[name] -= 1
            if name == tag:
                return

    while at < len(page):
        begin = page.find("<", at)
        begin = len(page) if begin < 0 else begin
        if begin > at:
            text.append(page[at:begin])
            linked += (begin - at) * (in_link > 0)
        if begin == len(page):
            break
        found = _TAG.match(page, begin)
        if found is None:
            comment = page.startswith("<!--", begin)
            if not comment and not re.match("[/!?a-zA-Z]", page[begin + 1 : begin + 2]):
                text.append("<")
                at = begin + 1
                continue
            end = page.find("-->" if comment else ">", begin + 2) if comment or page[begin + 1] in "/!?" else -1
            if end < 0:
                break
            at = end + (3 if comment else 1)
            continue
        at, (closing, tag, attributes) = found.end(), found.groups()
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                in_link = not closing
            continue
        if tag in HIDDEN:
            if not closing and tag not in unclosed:
                end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style"):
                    break
                else:
                    unclosed.add(tag)
            continue
        yield from leaf()
        linked = in_link = 0
        if closing:
            if open_tags[tag]:
                leave(tag)
            continue
        if open_tags["p"]:
            leave("p")
        if tag in EMPTY:
            continue
        if tag in REPEATED and stack and stack[-1][0] == tag:
            leave(tag)
        stack.append((tag, paths.below(stack[-1][1] if stack else 0, tag, attributes)))
        open_tags[tag] += 1
    yield from leaf()


def _vectors(paths: Paths, path: list[int], texts: list[str], linked: list[float]) -> np.ndarray:
    """What the network reads of each leaf."""
    tokens = Tokens(pa.array(texts, pa.large_string()))
    size = np.diff(tokens.first)
    bucket = (tokens.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    words = np.bincount(tokens.text_of() * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    words = words / np.maximum(np.sqrt((words**2).sum(axis=1, keepdims=True)), 1)
    chars = np.array([len(x) for x in texts])
    ended = np.array([x[-1] in ".!?:…\"”" for x in texts])
    measures = np.stack([np.log1p(size) / 4, np.log1p(chars) / 6, linked, ended, size == 0], axis=1)
    distinct, own = np.unique(path, return_inverse=True)
    return np.concatenate([np.stack([paths.vectors[i] for i in distinct])[own], words, measures], axis=1, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _turns(first: np.ndarray, backward: bool) -> list[np.ndarray]:
    """The leaves that one direction reads at each turn, the longest pages first. A finished page takes no more turns."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = (first[1:] - 1 if backward else first[:-1])[order], size[order]
    active = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
    return [start[:n] + (-t if backward else t) for t, n in enumerate(active)]


def _read(w: dict[str, np.ndarray], side: str, x: np.ndarray, turns: list[np.ndarray], trace: list | None = None) -> np.ndarray:
    """The state after each leaf in one direction."""
    out = np.zeros((len(x), STATE), np.float32)
    share = x @ w["x" + side] + w["b" + side]
    state = memory = np.zeros((len(turns[0]) if turns else 0, STATE), np.float32)
    for own in turns:
        state, memory = state[: len(own)], memory[: len(own)]
        gates = share[own] + state @ w["h" + side]
        enter, keep, show = np.split(_sigmoid(gates[:, : 3 * STATE]), 3, axis=1)
        new = np.tanh(gates[:, 3 * STATE :])
        after = keep * memory + enter * new
        shown = np.tanh(after)
        if trace is not None:
            trace.append((own, state, memory, enter, keep, show, new, shown))
        state, memory = show * shown, after
        out[own] = state
    return out


def _slopes(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss of all leaves."""
    traces: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_read(w, side, x, _turns(first, side == "b"), traces[side]) for side in "fb"], axis=1)
    error = (_sigmoid(states @ w["out"] + w["bias"]) - label) / np.float32(len(label))
    out = {"out": states.T @ error, "bias": error.sum(keepdims=True)}
    for side, pull in zip("fb", np.split(error[:, None] * w["out"], 2, axis=1), strict=True):
        by_gates = np.zeros((len(x), 4 * STATE), np.float32)
        by_state = by_memory = np.zeros((0, STATE), np.float32)
        total = np.zeros_like(w["h" + side])
        for own, state, memory, enter, keep, show, new, shown in reversed(traces[side]):
            begun = np.zeros((len(own) - len(by_state), STATE), np.float32)  # pages whose last leaf this is
            back = pull[own] + np.concatenate([by_state, begun])
            through = np.concatenate([by_memory, begun]) + back * show * (1 - shown**2)
            gates = np.concatenate([through * new * enter * (1 - enter), through * memory * keep * (1 - keep), back * shown * show * (1 - show), through * enter * (1 - new**2)], axis=1)
            by_gates[own] = gates
            total += state.T @ gates
            by_state, by_memory = gates @ w["h" + side].T, through * keep
        out |= {"x" + side: x.T @ by_gates, "h" + side: total, "b" + side: by_gates.sum(axis=0)}
    return out


def _marked(paths: Paths, path: int) -> bool | None:
    """Whether a page's own elements name a leaf as main text; None if they don't tell."""
    tags = paths.tags(path)
    if tags & {"nav", "header", "footer", "aside", "form"}:
        return False
    return True if tags & {"article", "main"} else None


def _composed(random: np.random.Generator, articles: list[list[str]], others: list[str]) -> tuple[str, set[str]]:
    """A page put together from known texts, and those of them that are its main text."""
    pick = lambda choices: choices[random.integers(len(choices))]

    def part(kind: str) -> str:
        name, own = pick(PART_NAMES[kind]), kind if random.random() < 0.5 else pick(["div", "div", "section"])
        texts = [html.escape(pick(PART_TEXTS) if random.random() < 0.4 else pick(others)) for _ in range(random.integers(1, 6))]
        form = random.random()
        if kind == "nav" or form < 0.2:
            inner = "<ul>" + "".join(f'<li><a href="/">{x[:30]}</a></li>' for x in texts) + "</ul>"
        elif kind == "section":
            inner = "".join(f'<div class="comment"><b>{x[:12]}</b><p>{x}</p></div>' for x in texts)
        else:
            inner = texts[0] if form < 0.5 else "".join(f"<p>{x}</p>" for x in texts)
        return f"<{own}>{inner}</{own}>" if own == kind != "div" and random.random() < 0.5 else f'<{own} {pick(["class", "id"])}="{name}">{inner}</{own}>'

    article = list(pick(articles))
    for i in range(1, len(article)):  # lists, menus and cut words may stand in an article too
        form = random.random()
        if form < 0.06:
            article[i] = pick(others)
        elif form < 0.12:
            article[i] = " | ".join(article[i].split()[: random.integers(1, 40)])
        elif form < 0.18:
            article[i] = article[i].split()[0]
    parts = [f"<h1>{html.escape(article[0])}</h1>"]
    for x in article[1:]:
        tag = pick(["p"] * 12 + ["h2", "blockquote", "li", "div", "pre"])
        parts.append(f"<p><b>{html.escape(x)}<br>" if random.random() < 0.15 else f"<{tag}>{html.escape(x)}</{tag}>")
        if random.random() < 0.06:
            parts.append(part(pick(["div", "aside", "form"])))
    if random.random() < 0.2:
        parts.append(part("section"))
    own = pick(["article", "main", "div", "div", "section"])
    named = own in ("div", "section") or random.random() < 0.5
    body = f'<{own} class="{pick(MAIN_NAMES)}">' if named else f"<{own}>"
    before = [part(kind) for kind in ("div", "header", "nav", "div", "form", "aside") if random.random() < 0.4]
    after = [part(kind) for kind in ("div", "section", "aside", "form", "nav", "footer") if random.random() < 0.4]
    page = "".join([*before, body, *parts, f"</{own}>", *after])
    for _ in range(random.integers(3)):
        page = f'<div class="{pick(OUTER_NAMES)}">{page}</div>'
    return f"<html><body>{page}</body></html>", {" ".join(x.split()) for x in article}


def _composed_labels(paths: Paths, found: list[tuple[int, str, float]], main: set[str]) -> list[bool]:
    """Which leaves are main text. The same text may also stand in another part, which has a name or element of its own above it."""
    out = []
    for path, text, _ in found:
        own = text in main
        while own and path > 0:
            own = not (_PART_WORDS & {*paths.names[path][1:], paths.names[path][0][1:-1]})
            path = paths.parent[path]
        out.append(own)
    return out


def fit(pages: list[str], composed: int = COMPOSED_PAGES, passes: int = 10, batch: int = 40, rate: float = 0.015) -> dict[str, np.ndarray]:
    """Learn from pages that mark up their main text, and from others composed of their texts. Without such pages, made-up words do."""
    random = np.random.default_rng(17)
    paths, known = Paths(), []
    syllables = "ba den for gu il ka lor men no pi ra sel tor um ve win".split()
    invent = lambda size: " ".join("".join(random.choice(syllables, 1 + random.integers(3))) for _ in range(size)).capitalize() + "."
    articles = [[invent(4), *(invent(1 + random.integers(60)) for _ in range(random.integers(1, 12)))] for _ in range(40)]
    others = [invent(1 + random.integers(12)) for _ in range(80)]
    for page in pages:
        found = list(leaves(page, paths))
        labels = [_marked(paths, path) for path, _, _ in found]
        if any(labels):
            known.append((found, [bool(x) for x in labels]))
            articles.append([text for (_, text, _), x in zip(found, labels, strict=True) if x])
            others += [text for (_, text, _), x in zip(found, labels, strict=True) if not x]
    for _ in range(composed):
        page, main = _composed(random, articles, others)
        found = list(leaves(page, paths))
        known.append((found, _composed_labels(paths, found, main)))

    inputs = PATH_BUCKETS + WORD_BUCKETS + MEASURES
    some = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
    w = {"out": some(2 * STATE), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        w |= {"x" + side: some(inputs, 4 * STATE), "h" + side: some(STATE, 4 * STATE), "b" + side: np.zeros(4 * STATE, np.float32)}
    read = [_vectors(paths, *map(list, zip(*found, strict=True))) for found, _ in known]
    mean, square, turn = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for step in range(passes):
        order = random.permutation(len(known))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            first = np.concatenate([[0], np.cumsum([len(read[i]) for i in own])])
            label = np.concatenate([known[i][1] for i in own]).astype(np.float32)
            turn += 1
            for k, slope in _slopes(w, np.concatenate([read[i] for i in own]), first, label).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                w[k] -= (rate * (1 - step / passes) * mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-6)).astype(np.float32)
    return w


def label(w: dict[str, np.ndarray], pages: list[str]) -> list[list[tuple[str, float]]]:
    """The leaves of each page with the chance that they are main text."""
    paths = Paths()
    found = [list(leaves(page, paths)) for page in pages]
    flat = [leaf for own in found for leaf in own]
    if not flat:
        return [[] for _ in pages]
    x = _vectors(paths, *map(list, zip(*flat, strict=True)))
    first = np.concatenate([[0], np.cumsum([len(own) for own in found])])
    states = np.concatenate([_read(w, side, x, _turns(first, side == "b")) for side in "fb"], axis=1)
    chance = _sigmoid(states @ w["out"] + w["bias"]).tolist()
    return [[(text, p) for (_, text, _), p in zip(own, chance[at:], strict=False)] for own, at in zip(found, first.tolist(), strict=False)]


def extract(rows: DataFrame, w: dict[str, np.ndarray], markup: str = "html", name: str = "text") -> DataFrame:
    """The rows with their main text in place of the markup: its blocks in page order, a line each.

    A page without main text, without any text or null has an empty one. Other columns stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "_markup", _STEP_BYTES):
                pages = [x or "" for x in part.column("_markup").to_pylist()]
                texts = ["\n".join(text for text, chance in own if chance >= 0.5) for own in label(w, pages)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], name])

    chosen = rows.select(*[c for c in rows.columns if c not in (markup, name)], F.col(markup).alias("_markup"))
    return chosen.mapInArrow(run, chosen.withColumnRenamed("_markup", name).schema)


def sample(rows: DataFrame, key: str = "page_id", markup: str = "html", count: int = LEARNED_PAGES) -> list[str]:
    """At most `count` pages to learn from, picked by a hash of their key. Repeated ones count once.

    The hashes are picked first, so that tasks send no page that isn't used.
    """
    able = rows.where(F.length(markup).between(1, LEARNED_CHARS)).select(F.xxhash64(key, markup).alias("order"), F.col(markup).alias("page"))
    picked = [row.order for row in able.select("order").distinct().orderBy("order").limit(count).collect()]
    return [row.page for row in sorted(able.where(F.col("order").isin(*picked)).distinct().collect())]


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, fit(sample(pages))).withColumn("n_chars", F.length("text").cast("long"))
