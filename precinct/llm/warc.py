"""Derive metadata and plain-text records from the responses of WARC files.

Every response gives two records: ``metadata`` holds its title, links and HTTP
headers as JSON, ``conversion`` its text.  Both name the response that they
refer to, its address, date and digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.0\r\n"
#: Between a record's end and the next one's header.
BOUNDARY = "\r\n\r\n" + VERSION
RECORD = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
          "source_digest string, block_digest string, content_type string, block string")

_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|svg)\b", re.I)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.I)
            for name in ("script", "style", "noscript", "template", "svg")} | {"": re.compile("-->")}
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|nav|header|footer|"
                    r"blockquote|pre|title|body|head|form|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_SPACE = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile("</title", re.I)
_ANCHOR = re.compile(r"<a\s", re.I)
_HREF = re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r"""\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", re.I | re.M)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def _shown(page: str) -> str:
    """The page with a space for each comment and each element that is not text.
    One that is never closed stays; its end is looked for only once."""
    parts, at, begin, unclosed = [], 0, _HIDDEN.search(page), set()
    while begin:
        name = (begin[1] or "").lower()
        end = None if name in unclosed else _CLOSING[name].search(page, begin.end())
        if end:
            parts += [page[at:begin.start()], " "]
            at = end.end()
        else:
            unclosed.add(name)
        begin = _HIDDEN.search(page, end.end() if end else begin.start() + 1)
    return "".join([*parts, page[at:]])


def _replace_tags(tags: re.Pattern, by: str, page: str) -> str:
    """Replace tags; none begins after the last ``>``, so nothing is searched there."""
    end = page.rfind(">") + 1
    return tags.sub(by, page[:end]) + page[end:]


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block.  The time grows
    with the length of the page, also where tags are left open."""
    text = _replace_tags(_TAG, "", _replace_tags(_BREAK, "\n", _shown(page)))
    return _LINES.sub("\n", _SPACE.sub(" ", html.unescape(text))).strip()


def _title(page: str) -> str:
    begin = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = begin and _TITLE_END.search(page, begin.end())
    return plain_text(page[begin.end():end.start()]) if end else ""


def _links(page: str) -> Iterator[str]:
    """The addresses of the anchors of a page without hidden elements."""
    anchor, end = _ANCHOR.search(page), -1
    while anchor:
        if end < anchor.end():
            end = page.find(">", anchor.end())
            end = len(page) if end < 0 else end
        name = _HREF.search(page, anchor.end() - 1, end)
        value = name and _VALUE.match(page, name.end())
        if value:
            yield html.unescape(next(filter(None, value.groups()), "")).strip()
        anchor = _ANCHOR.search(page, value.end() if value else end)


def _fields(block: str) -> dict[str, str]:
    """Header lines by lower-case name; continued lines are joined."""
    pairs = (line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", block).splitlines())
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _decode(body: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _derived(kind: str, source: dict[str, str], content_type: str, block: str) -> dict[str, str]:
    refers_to = source.get("warc-record-id", "")
    digest = base64.b32encode(hashlib.sha1(block.encode("utf-8", "replace")).digest()).decode()
    return {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>",
            "record_type": kind, "refers_to": refers_to,
            "target_uri": source.get("warc-target-uri", ""), "date": source.get("warc-date", ""),
            "source_digest": source.get("warc-payload-digest") or source.get("warc-block-digest", ""),
            "block_digest": f"sha1:{digest}", "content_type": content_type, "block": block}


def derive(record: bytes) -> list[dict[str, str]]:
    """The derived records of one record; none unless it is a response."""
    head, _, content = record.partition(b"\r\n\r\n")
    source = _fields(head.decode("utf-8", "replace"))
    if source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    content = content[:int(length)] if length.isdigit() else content
    status, _, body = content.partition(b"\r\n\r\n")
    first, _, lines = status.decode("latin-1").partition("\r\n")
    http = _fields(lines)
    page = _decode(body, http.get("content-type", ""))
    base = source.get("warc-target-uri", "")
    links = []
    for link in _links(_shown(page)):
        try:
            links.append(urljoin(base, link))
        except ValueError:
            links.append(link)
    about = {"status": first, "headers": http, "title": _title(page),
             "links": links}
    return [_derived("metadata", source, "application/json", json.dumps(about, ensure_ascii=False)),
            _derived("conversion", source, "text/plain", plain_text(page))]


def _missing(record: bytes) -> int:
    """How many bytes a record has fewer than its header says."""
    end = record.find(b"\r\n\r\n")
    length = _LENGTH.search(record, 0, end + 2) if end >= 0 else None
    return max(0, int(length[1]) - (len(record) - end - 4)) if length else 0


def _whole_records(batches):
    """Join records that were cut at a boundary inside their content.

    Where no number of following parts gives the length that the header states,
    that length is wrong and every part stays a record.
    """
    parts, missing, place = [], 0, None
    for batch in batches:
        records = []
        for record, *here in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if parts and here == place:
                parts.append(record)
                missing -= len(BOUNDARY) + len(record)
            else:
                records += parts
                parts, missing, place = [record], _missing(record), here
            if missing == 0 or (missing == -4 and record.endswith(b"\r\n\r\n")):
                records.append(BOUNDARY.encode().join(parts))
                parts = []
            elif missing < 0:
                records += parts
                parts = []
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])
    yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["record"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, uncompressed or gzipped, as ``record`` (bytes
    from the first header on).

    Records are told apart by the line that begins the next one, so that large
    files are split.  A page that holds such a line itself is put together again
    by its ``Content-Length``, unless it also lies across two splits of its file.
    """
    lines = spark.read.text(path, lineSep=BOUNDARY)
    return lines.select(F.col("value").cast("binary").alias("record"), "_metadata.file_path",
                        "_metadata.file_block_start").mapInArrow(_whole_records, "record binary")


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses among ``record``.

    Null and malformed records give none; missing headers give empty fields, and
    a response without a page gives an empty text.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]
    schema = pa.schema([(name, pa.string()) for name in names])

    def run(batches):
        for batch in batches:
            rows = [new for record in batch.column(0) if record.is_valid
                    for new in derive(record.as_py().removeprefix(VERSION.encode()))]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return records.select("record").mapInArrow(run, RECORD)


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files."""
    head = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in (
        ("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"),
        ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"),
        ("WARC-Source-Digest", "source_digest"), ("WARC-Block-Digest", "block_digest"),
        ("Content-Type", "content_type"))]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block"))
    text = F.concat(F.lit(VERSION), F.concat_ws("\r\n", *head, length), F.lit("\r\n\r\n"), "block")
    records.select(text.alias("value")).write.text(path, lineSep="\r\n\r\n")
