"""Web archives: writing page captures as WARC files and assembling them again.

A capture is written as three records that name each other through
``WARC-Concurrent-To``: the request, the response (or a revisit when the same
payload is archived under another page) and a metadata record.  Records are
plain text lines to Spark's text writer, so archives go through its commit
protocol to any file system.  Reading parses whole archive files in tasks and
then joins the records of a capture by their identifiers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read
from strata.session import new_run_dir

CRLF = "\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
_BATCH_BYTES = 16 << 20

RECORD_SCHEMA = """record_id string, type string, uri string, date string, concurrent_to array<string>,
    refers_to string, payload_digest string, payload_bytes long, fields map<string,string>, payload binary"""


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``data``: every five hex digits are four base32 digits."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, content_type: str, block: Column, date: str, *headers: Column) -> Column:
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind,
             F.lit(f"{CRLF}WARC-Date: {date}{CRLF}WARC-Record-ID: "), record_id,
             F.lit(f"{CRLF}Content-Type: {content_type}{CRLF}Content-Length: "),
             F.octet_length(block).cast("string"), F.lit(CRLF), *headers, F.lit(CRLF), block]
    return F.concat(*lines)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def write_captures(pages: DataFrame, path: str, dedupe_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id, url, html``) as gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``dedupe_bytes`` bytes the one
    with the greatest ``page_id`` is written as a response and the others as
    revisits that refer to it.  A null html is an empty payload; a null url
    leaves the target header out, and blanks or control characters in urls
    are percent-encoded.  Rows that repeat a page and its payload are all
    written, with equal identifiers.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest, size = base32_sha1(F.col("html").cast("binary")), F.octet_length("html")
    narrow = pages.select("page_id", digest.alias("digest"), size.alias("size"))
    owners = (narrow.where(F.col("size") >= dedupe_bytes).groupBy("digest", "size")
                    .agg(F.max("page_id").alias("owner")))
    rows = (pages.withColumns({"digest": digest, "size": size}).join(owners, ["digest", "size"], "left")
                 .withColumn("revisit", F.coalesce(F.col("owner") != F.col("page_id"), F.lit(False))))

    def urn(page: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(page).cast("string"), F.lit("")),
                        F.lit(":"), F.col("digest"), F.lit(f":{kind}>"))

    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    target, own = _header("WARC-Target-URI", url), urn("page_id", "response")
    concurrent = _header("WARC-Concurrent-To", own)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF + CRLF))
    host = F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1), F.lit(""))
    asked = F.coalesce(F.nullif(F.regexp_extract(url, r"^\w+://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    request = F.concat(F.lit("GET "), asked, F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF + CRLF))
    notes = F.concat(_header("page-id", F.col("page_id").cast("string")),
                     F.when(F.col("revisit"), _header("refers-to-page-id", F.col("owner").cast("string")))
                      .otherwise(""))
    revisit = F.when(F.col("revisit"), F.concat(
        F.lit(f"WARC-Profile: {IDENTICAL_PAYLOAD}{CRLF}"), _header("WARC-Refers-To", urn("owner", "response")))
    ).otherwise("")
    records = F.array(
        _record("request", urn("page_id", "request"), "application/http;msgtype=request", request, date,
                target, concurrent),
        _record(F.when(F.col("revisit"), "revisit").otherwise("response"), own,
                "application/http;msgtype=response",
                F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("html"))), date,
                target, _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), revisit),
        _record("metadata", urn("page_id", "metadata"), "application/warc-fields", notes, date, target, concurrent))
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", CRLF + CRLF)
         .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(lines: bytes) -> list[tuple[str, str]]:
    split = (line.partition(":") for line in lines.decode("utf-8", "replace").split(CRLF) if ":" in line)
    return [(name.strip().lower(), value.strip()) for name, _, value in split]


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, gzipped or plain, as rows of ``RECORD_SCHEMA``."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = b""
        while (line := stream.readline()).strip():
            head += line
        pairs = _fields(head)
        headers = dict(pairs)
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        kind, fields, payload, size = headers["warc-type"], {}, None, None
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        if kind in ("response", "revisit", "request"):
            http, _, body = block.partition(b"\r\n\r\n")
            fields = dict(_fields(http.partition(b"\r\n")[2]))
            if kind == "response":
                payload, size = body, len(body)
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            elif kind == "revisit" and fields.get("content-length", "").isdigit():
                size = int(fields["content-length"])
        elif headers.get("content-type") == "application/warc-fields":
            fields = dict(_fields(block))
        else:
            payload, size = block, length
        yield (headers["warc-record-id"], kind, headers.get("warc-target-uri"), headers.get("warc-date"),
               [v for k, v in pairs if k == "warc-concurrent-to"], headers.get("warc-refers-to"),
               digest, size, fields, payload)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["record_id", "type", "uri", "date", "concurrent_to", "refers_to", "payload_digest", "payload_bytes",
             "fields", "payload"]
    rows, held = [], 0

    def frame() -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    for batch in batches:
        for content in batch["content"]:
            for row in parse_archive(content):
                rows.append(row)
                held += 1000 + len(row[-1] or b"")
                if held > _BATCH_BYTES:
                    yield frame()
                    rows, held = [], 0
    if rows:
        yield frame()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files in ``path``.

    A file is parsed as a whole by one task, so archives should be rotated at
    a few hundred MB, as crawlers do.  Payload digests and sizes of responses
    are computed from the payload; those of revisits come from their headers.
    A file that is cut short raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture from the records of :func:`read_records`.

    Requests and metadata belong to the response or revisit that they name in
    ``WARC-Concurrent-To``, or that names them.  Columns: ``record_id``,
    ``uri``, ``date``, ``request`` (its HTTP fields), ``response`` (type,
    payload and its size and digest, HTTP fields, ``refers_to``) and
    ``metadata`` (the fields of all its metadata records).  A request or
    metadata record without a response makes a capture with a null response;
    repeated responses each keep the shared request.
    """
    main = F.col("type").isin("response", "revisit")
    side = records.where(F.col("type").isin("request", "metadata")).select("record_id", "type", "concurrent_to", "fields")
    named = side.select("record_id", "type", "fields", F.explode_outer("concurrent_to").alias("capture"))
    naming = records.where(main).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("by"))
    linked = (named.join(naming, "record_id", "left")
                   .select(F.coalesce("by", "capture", "record_id").alias("record_id"), "type", "fields"))
    of = lambda kind: F.when(F.col("type") == kind, F.col("fields"))
    sides = linked.groupBy("record_id").agg(
        F.first(of("request"), ignorenulls=True).alias("request"),
        F.collect_list(of("metadata")).alias("metadata"))
    responses = records.where(main).select("record_id", "uri", "date", F.struct(
        "type", "payload_bytes", "payload_digest", "refers_to", "fields", "payload").alias("response"))
    return responses.join(sides, "record_id", "full")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages``, read the archives back and report every page's capture.

    Archives go to a new folder under the session's work folder.
    """
    path = new_run_dir(spark, "warc")
    write_captures(read(spark, data_dir, "pages"), path)
    note = lambda name: F.element_at(F.element_at("metadata", 1), name).cast("long")
    return assemble_captures(read_records(spark, path)).select(
        note("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), note("refers-to-page-id").alias("refers_to"), "uri")
