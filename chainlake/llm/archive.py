"""Derive metadata and plain-text records from web archive responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.tables import read
from chainlake.llm.words import slices

#: Elements whose content is not text, and comments.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: Elements that begin a new line.
BLOCKS = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]"
                    r"|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Links of this form need no more than the site in front.
SITE, ROOTED = re.compile(r"https?://[^/?#]+"), re.compile(r"/[^/.?#;\s][^.?#;\s]*")
SPACE = re.compile(r"[^\S\n]+")

FIELDS = ("warc_type string, record_id string, refers_to string, target_uri string, source_digest string, "
          "block_digest string, record string")


def plain_text(shown: str) -> str:
    """The text of a page without its hidden elements, one line for each block element."""
    text = BLOCKS.sub("\n", shown)
    text = html.unescape(TAG.sub("", text))
    return "\n".join(line for line in map(str.strip, SPACE.sub(" ", text).split("\n")) if line)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _identity(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def _clean(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def _record(kind: str, own: str, source: str, uri: str, source_digest: str, created: str,
            content_type: str, block: str) -> tuple:
    body = block.encode()
    block_digest = digest(body)
    head = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Date": created, "WARC-Refers-To": source,
            "WARC-Target-URI": _clean(uri), "WARC-Source-Payload-Digest": source_digest,
            "WARC-Block-Digest": block_digest, "Content-Type": content_type, "Content-Length": str(len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    return kind, own, source, uri, source_digest, block_digest, f"WARC/1.1\r\n{lines}\r\n{block}"


def _derive(created: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pages in slices(batches, "payload"):
            rows, owner = [], []
            columns = (batch.column(name).to_pylist() for name in ("record_id", "target_uri", "headers"))
            for i, (payload, source, uri, headers) in enumerate(zip(pages, *columns)):
                payload, uri = payload or b"", uri or ""
                page, payload_digest = payload.decode("utf-8", "replace"), digest(payload)
                source = source or _identity("response", uri, payload_digest)
                title, language = TITLE.search(page), LANGUAGE.search(page)
                shown, links = HIDDEN.sub(" ", page), []
                site = SITE.match(uri)
                for found in LINK.finditer(shown):
                    href = html.unescape(next((g for g in found.groups() if g is not None), "")).strip()
                    if site and ROOTED.fullmatch(href):
                        links.append(site[0] + href)
                        continue
                    try:
                        links.append(urljoin(uri, href))
                    except ValueError:
                        links.append(href)
                about = {"source-headers": dict(headers or []), "payload-digest": payload_digest,
                         "payload-length": len(payload),
                         "title": _clean(html.unescape(TAG.sub("", title[1]))) if title else None,
                         "language": language[1] if language else None, "links": list(dict.fromkeys(links))}
                owner += [i, i]
                rows.append(_record("metadata", _identity("metadata", source), source, uri, payload_digest, created,
                                    "application/json", json.dumps(about, ensure_ascii=False)))
                rows.append(_record("conversion", _identity("conversion", source), source, uri, payload_digest,
                                    created, "text/plain; charset=utf-8", plain_text(shown)))
            derived = {name.split()[0]: pa.array([row[k] for row in rows], pa.string())
                       for k, name in enumerate(FIELDS.split(", "))}
            yield pa.record_batch({"page_id": batch.column("page_id").take(pa.array(owner, pa.int64())), **derived})

    return run


def derivative_records(responses: DataFrame, created: datetime | None = None) -> DataFrame:
    """One ``metadata`` and one ``conversion`` record for each response.

    ``responses`` holds ``page_id``, ``target_uri`` and ``payload`` and may
    hold ``record_id`` and ``headers`` (a map).  Both records refer to the
    response's id and repeat its URI and payload digest; the metadata record
    also lists its headers, title, language and absolute links.  A response
    without an id gets one made of its URI and payload.  A null payload is an
    empty page.  ``record`` is the whole record without its closing blank lines.
    """
    moment = (created or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    absent = {"record_id": F.lit(None).cast("string"), "headers": F.lit(None).cast("map<string,string>")}
    for name, value in absent.items():
        if name not in responses.columns:
            responses = responses.withColumn(name, value)
    source = responses.select("page_id", "record_id", "target_uri", "headers", "payload")
    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(_derive(moment), f"page_id {kind}, {FIELDS}")


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed archive files."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and plain-text records of all crawled pages."""
    pages = read(spark, root, "pages")
    return derivative_records(pages.select(
        "page_id", F.col("url").alias("target_uri"), F.col("html").alias("payload")))
