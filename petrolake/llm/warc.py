"""Derive WARC metadata and plain-text conversion records from response records."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, block_digest string, source_digest string, record string"
#: What follows each record in a file.
RECORD_END = "\r\n\r\n"

#: What a tag starts with, and its name.
_TAG_START = re.compile(r"<(?:(/?[A-Za-z][^\s/>]*)|[!?])")
#: Elements whose content is not shown, and what closes them.
_UNSEEN = {name: re.compile(f"</{name}", re.I) for name in ("script", "style", "template", "noscript")}
_BLOCKS = (
    "address article aside blockquote dd div dl dt footer h1 h2 h3 h4 h5 h6 header li main nav ol p pre section table title tr ul"
).split()
#: What stands for a tag in the text.
_SHOWN_AS = {"br": "\n", "hr": "\n", "/td": " ", "/th": " "} | {slash + name: "\n" for name in _BLOCKS for slash in ("", "/")}
_HREF = re.compile(r"\shref\s*=\s*[\"']?[^\"'\s>]", re.I)


@dataclass
class Page:
    """What a page shows."""

    text: str
    title: str | None
    links: int


def _lines(shown: str) -> str:
    lines = (" ".join(line.split()) for line in html.unescape(shown).split("\n"))
    return "\n".join(filter(None, lines))


def read_page(page: str) -> Page:
    """Text of a page, one line per block, its title and its number of links.

    Reads from tag to tag and never looks twice at the same place, so the time
    grows with the page's length whatever it holds.  A comment, or an element
    that is not shown, goes on to the end of the page if nothing closes it.
    """
    shown: list[str] = []
    at, links, title_from, title = 0, 0, None, None
    while tag := _TAG_START.search(page, at):
        shown.append(page[at : tag.start()])
        comment = page.startswith("<!--", tag.start())
        end = page.find("-->" if comment else ">", tag.end())
        if end < 0:  # no later tag ends either
            at = len(page) if comment else tag.start()
            break
        at = end + (3 if comment else 1)
        name = (tag[1] or "").lower()
        shown.append(_SHOWN_AS.get(name, ""))
        if name == "a":
            links += _HREF.search(page, tag.end(), end) is not None
        elif name == "title" and title is None and title_from is None:
            title_from = len(shown)
        elif name == "/title" and title is None and title_from is not None:
            title = _lines("".join(shown[title_from:-1])).replace("\n", " ")
        elif name in _UNSEEN:
            closing = _UNSEEN[name].search(page, at)
            at = closing.start() if closing else len(page)
    shown.append(page[at:])
    return Page(_lines("".join(shown)), title, links)


def digest(data: str) -> str:
    """Labelled SHA-1 in base 32, as WARC files usually have it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data.encode("utf-8", "replace")).digest()).decode()


def split_http(block: str) -> tuple[list[str], str]:
    """Header lines, status line first, and body of an HTTP message; a block without a status line is all body."""
    if not block.startswith("HTTP/"):
        return [], block
    head, _, body = block.partition("\r\n\r\n")
    return head.split("\r\n"), body


def _record(kind: str, source, content_type: str, block: str, source_digest: str) -> tuple:
    """One row of ``RECORDS``; its id follows from the source's id and the type, so a repeated run gives the same one."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source.record_id}')}>"
    own_digest = digest(block)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.warc_date,
        "WARC-Target-URI": source.target_uri,
        "WARC-Refers-To": source.record_id,
        "WARC-Refers-To-Target-URI": source.target_uri,
        "WARC-Refers-To-Date": source.warc_date,
        "WARC-Block-Digest": own_digest,
        "Content-Type": content_type,
        "Content-Length": len(block.encode("utf-8", "replace")),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return record_id, kind, source.record_id, source.target_uri, source.warc_date, own_digest, source_digest, f"WARC/1.1\r\n{head}\r\n{block}"


def derive_records(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response record.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``,
    ``payload_digest`` and ``block`` (the HTTP message), all strings.  Both
    results refer to the response and keep its address and date.  The metadata
    block lists the response's HTTP headers, its digest (computed if missing),
    the title, the number of links and the id of the conversion; the conversion
    block is the page's plain text.  NULL fields are left out of the headers
    and a NULL block counts as empty.  Rows without a record id cannot be
    referred to and give no records.  Repeated rows give repeated records.
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for source in batch.astype(object).where(batch.notna(), None).itertuples():
                headers, page = split_http(source.block or "")
                source_digest = source.payload_digest or digest(page)
                seen = read_page(page)
                text = _record("conversion", source, "text/plain; charset=utf-8", seen.text, source_digest)
                fields = [f"http-{'header' if k else 'status'}: {line}" for k, line in enumerate(headers)]
                fields += [f"source-payload-digest: {source_digest}", f"conversion-record: {text[0]}", f"outlinks: {seen.links}"]
                fields += [f"title: {seen.title}"] if seen.title is not None else []
                about = _record("metadata", source, "application/warc-fields", "".join(f"{x}\r\n" for x in fields), source_digest)
                out += [about, text]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RECORDS.split(", ")])

    wanted = ("record_id", "target_uri", "warc_date", "payload_digest", "block")
    return responses.select(*wanted).where(F.col("record_id").isNotNull()).mapInPandas(derive, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files, one per partition."""
    records.select("record").write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
