"""WARC archives: writing captures as request, response and metadata records, and assembling them again."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import sized_broadcast
from .components import written
from .texts import blank, small_batches, tasks_for

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 64_000_000              # an archive is closed once it holds this much payload
MANIFEST = "name string, records long"
RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
           "payload_digest string, payload binary, fields map<string,string>")


def _record(kind: str, record_id: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that archives can be read from any record."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>"]
    lines += [f"{k}: {v}" for k, v in headers.items() if v is not None] + [f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def _urn(capture: str, kind: str) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}/{capture}')}"


def capture_records(row: dict, at: str) -> bytes:
    """The response or revisit record of a capture, with its request and metadata records."""
    payload, digest, uri = row["payload"], row["digest"], re.sub(r"[\x00-\x20\x7F]", "%20", row["url"]) or "about:blank"
    path = "/" + uri.split("//")[-1].partition("/")[2].partition("#")[0]
    own = _urn(row["capture"], "response")
    common = {"WARC-Target-URI": uri, "WARC-Date": at}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = common | {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if row["original"] is None:
        out = _record("response", own, headers, http + payload)
    else:
        out = _record("revisit", own, headers | {"WARC-Profile": REVISIT_PROFILE,
                                                 "WARC-Refers-To": f"<{_urn(row['original'], 'response')}>"}, http)
    beside = common | {"WARC-Concurrent-To": f"<{own}>"}
    out += _record("request", _urn(row["capture"], "request"),
                   beside | {"Content-Type": "application/http; msgtype=request"},
                   f"GET {path} HTTP/1.1\r\nHost: {uri.split('//')[-1].partition('/')[0]}\r\n\r\n".encode())
    fields = f"page-id: {'' if row['page_id'] is None else row['page_id']}\r\npayload-bytes: {len(payload)}\r\n"
    return out + _record("metadata", _urn(row["capture"], "metadata"),
                         beside | {"Content-Type": "application/warc-fields"}, fields.encode())


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit_bytes: int = 1000) -> None:
    """Write a capture for each page to gzipped WARC files in ``folder``, a URI all executors can write to.

    Of captures with equal payloads of at least ``least_revisit_bytes``, that with the largest
    id is a response and the others are revisits that refer to it; smaller payloads are always
    stored. Null payloads and URLs count as empty. Rows that repeat an id are captures of their
    own; if URL and payload are repeated too, so are the record ids. Payloads are compared by SHA-1, and only digests are shuffled to find equal
    ones. The table ``folder/manifest`` lists the files of successful tasks; others are never read.
    """
    small_batches(pages.sparkSession)
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit("")).cast("binary")
    captures = (pages.select(pages[id_col].cast("long").alias("page_id"),
                             F.coalesce(pages[url_col].cast("string"), F.lit("")).alias("url"), payload.alias("payload"))
                .withColumn("digest", F.sha1("payload"))
                .withColumn("capture", F.concat_ws("/", "page_id", "digest", "url")))
    originals = (captures.where(F.length("payload") >= least_revisit_bytes)
                 .groupBy("digest").agg(F.max(F.struct("page_id", "capture")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select("digest", F.col("first.capture").alias("original")))
    # A short table of digests, broadcast when small: else the pages are shuffled on theirs.
    captures = (captures.join(sized_broadcast(written(originals, "originals")), "digest", "left")
                .withColumn("original", F.when(F.col("original") != F.col("capture"), F.col("original"))))
    target, at = f"{folder.rstrip('/')}/archives", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        out, name, held, records = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, held, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(capture_records(row, at))
                held, records = held + len(row["payload"]), records + 3
                if held >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [records]})

    (captures.select("page_id", "url", "payload", "digest", "capture", "original").mapInArrow(write, MANIFEST)
     .write.parquet(f"{folder.rstrip('/')}/manifest"))


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-cased names) and block of each record of a gzipped archive, read piece by piece."""
    member, data = zlib.decompressobj(31), []
    for chunk in chunks:
        while chunk:
            data.append(member.decompress(chunk))
            chunk = member.unused_data
            if not member.eof:
                break
            head, _, rest = b"".join(data).partition(b"\r\n\r\n")
            lines = [line.partition(": ") for line in head.decode().split("\r\n")[1:]]
            headers = {name.lower(): value for name, _, value in lines}
            yield headers, rest[:int(headers["content-length"])]
            member, data = zlib.decompressobj(31), []


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest in ``folder`` lists."""
    target = f"{folder.rstrip('/')}/archives"
    small_batches(spark)

    def rows(name: str) -> Iterator[dict]:
        store, root = fs.FileSystem.from_uri(target)
        with store.open_input_stream(f"{root}/{name}", compression=None) as f:
            for headers, block in parse_records(iter(lambda: f.read(1 << 20), b"")):
                kind = headers["warc-type"]
                lines = block.decode().split("\r\n") if kind == "metadata" else []
                yield {"record_id": headers["warc-record-id"].strip("<>"), "type": kind,
                       "concurrent_to": headers.get("warc-concurrent-to", "").strip("<>") or None,
                       "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
                       "uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
                       "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2] or None,
                       "payload": block.partition(b"\r\n\r\n")[2] if kind == "response" else None,
                       "fields": [(k, v) for k, _, v in (line.partition(": ") for line in lines) if k]}

    schema = pa.schema([(c, pa.string()) for c in ("record_id", "type", "concurrent_to", "refers_to", "uri", "date",
                                                   "payload_digest")]
                       + [("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                held: list[dict] = []
                for row in rows(name):
                    held.append(row)
                    if len(held) == 512:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("name")
    return manifest.repartition(tasks_for(manifest)).mapInArrow(read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit record with its request and metadata.

    Requests and metadata are joined to the record they name as concurrent. A capture without
    one has null there; a request or metadata record without its capture is left out.
    ``payload_digest`` and ``payload_bytes`` are those of the payload of a response; a revisit has
    no payload of its own, so they are read from its header and its metadata.
    """
    captures = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", "type", "refers_to", "uri", "date", "payload", F.length("payload").cast("long").alias("stored_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"))
    beside = (records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
              .groupBy(F.col("concurrent_to").alias("record_id"))
              .agg(*(F.max(F.when(F.col("type") == kind, F.struct("record_id", "uri", "date", F.map_entries("fields")
                                                                    .alias("entries")))).alias(kind)
                     for kind in ("request", "metadata"))))
    return (captures.join(beside, "record_id", "left")
            .withColumn("fields", F.map_from_entries("metadata.entries"))
            .select("record_id", "type", "refers_to", "uri", "date", "payload_digest",
                    F.coalesce("stored_bytes", F.col("fields")["payload-bytes"].cast("long")).alias("payload_bytes"),
                    "payload", "fields",
                    F.struct("request.record_id", "request.uri", "request.date").alias("request"),
                    F.struct("metadata.record_id", "metadata.date").alias("metadata")))
