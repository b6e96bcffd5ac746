"""Derived WARC records: metadata and plain text for each captured response.

Both records name the response that they come from, keep its address and date, and carry
its digests. So text can be traced to the capture, and the capture checked.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import steps

RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, content_type string, "
    "source_type string, source_digest string, payload_digest string, block_digest string, length long, block string"
)

_UNSEEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>|<(?:!doctype|\?)[^>]*>", re.IGNORECASE | re.DOTALL)
_BREAK = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|tr|table|section|article|header|footer|nav|main|aside|pre|blockquote|title|head|body|form|option)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"</?[a-z][^>]*>", re.IGNORECASE)
_BLANK = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The text that a reader of an HTML page sees, with a line for each block."""
    page = _TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", page)))
    return _LINES.sub("\n", _BLANK.sub(" ", html.unescape(page).replace("\r", "\n"))).strip()


def split_response(block: bytes) -> tuple[list[str], bytes]:
    """Status line with headers, and payload, of an HTTP message. Without a header all is payload."""
    if not block.startswith(b"HTTP/"):
        return [], block
    head, _, payload = block.partition(b"\r\n\r\n")
    return re.sub(r"\r\n[ \t]+", " ", head.decode("latin-1")).split("\r\n"), payload


def derive(record_id: str, target_uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata and conversion records of a response."""
    block = block or b""
    head, payload = split_response(block)
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head[1:])}
    kind = headers.get("content-type")
    charset = _CHARSET.search(kind or "") or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    readable = kind is None or "html" in kind.lower() or kind.lower().startswith("text/")
    text = "" if not readable else plain_text(page) if kind is None or "html" in kind.lower() else page
    source, content = digest(block), digest(payload)

    title = _TITLE.search(page) if readable else None
    fields = [("http-status", head[0].split(" ", 1)[-1] if head else "")] + [("http-header", line) for line in head[1:]]
    fields += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    for link in dict.fromkeys(html.unescape(next(filter(None, m.groups()), "")) for m in _LINK.finditer(page)) if readable else ():
        try:
            fields.append(("outlink", " ".join(urljoin(target_uri or "", link).split())))
        except ValueError:  # an address that cannot be parsed is kept as it stands
            fields.append(("outlink", " ".join(link.split())))
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields)
    out = []
    for record_type, content_type, own in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", text)):
        data = own.encode("utf-8", "replace")
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {record_type}')}>"
        out.append((name, record_type, record_id, target_uri, date, content_type, kind, source, content, digest(data), len(data), data.decode()))
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """A `metadata` and a `conversion` record for each response.

    Responses have `record_id`, `target_uri`, `date` (as WARC headers write it) and `block` (the
    HTTP message). The metadata lists status, headers, title and links; the conversion is the page's
    plain text, empty for what isn't text. `source_digest` is that of the whole response block,
    `payload_digest` that of its payload. A null block counts as empty, and a response without an
    id is passed over, as nothing could refer to it. The same response always gives the same records.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64() if name == "length" else pa.string()) for name in names])
        for batch in batches:
            for part in steps(batch, "block"):
                rows = [record for response in zip(*(c.to_pylist() for c in part.columns), strict=True) for record in derive(*response)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    chosen = responses.where(F.col("record_id").isNotNull()).select("record_id", "target_uri", "date", F.col("block").cast("binary").alias("block"))
    return chosen.mapInArrow(run, RECORD)


def serialised(records: DataFrame) -> DataFrame:
    """Each record as the bytes (`record`) that a WARC file holds for it."""
    header = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    fields = {"Type": "record_type", "Record-ID": "record_id", "Refers-To": "refers_to", "Target-URI": "target_uri", "Date": "date", "Block-Digest": "block_digest"}
    head = F.concat(F.lit("WARC/1.1\r\n"), *(header(f"WARC-{k}", F.col(v)) for k, v in fields.items()), header("Content-Type", F.col("content_type")), header("Content-Length", F.col("length").cast("string")))
    return records.select("record_id", F.concat(head, F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n")).cast("binary").alias("record"))
