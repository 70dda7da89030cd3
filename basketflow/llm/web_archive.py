"""Web pages kept as WARC archives, and archives read back as one nested row per capture.

Writing gives each page three records: the response with its payload, the request,
and metadata; the latter two name the response they belong to in WARC-Concurrent-To.
Of pages with one payload only the last is stored in full; the others become revisit
records that refer to it and repeat its digest and HTTP headers.

Reading splits the files into records, then assembles transactions: responses and
revisits are joined with the request and metadata that name them. Archives are
gzip files, so each is read by one task from its start, and a payload that itself
quotes an archive is put together again by the declared record lengths.

Defined results: a null payload is empty; a null address leaves its header out; an
archive without a request or metadata for a capture gives null there, and of several
the smallest record id counts. Fully repeated rows are captures of their own. An
empty table gives an empty archive, and no captures.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
SPLIT = END + "WARC/"
SALTS = 1024

RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "digest string, headers string, payload_bytes long, payload binary"
)


def base32(hex_sha1: Column) -> Column:
    """A SHA-1 digest of 40 hexadecimal digits in upper-case base 32."""
    parts = [F.lpad(F.conv(F.substring(hex_sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(row_id: Column, kind: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.url_encode(row_id.cast("string")), F.lit("")), F.lit(f":{kind}"))


def row_id(uri: Column) -> Column:
    """The identifier inside a record's name; null where the page had none."""
    found = F.regexp_extract(uri, "^urn:page:([^:]+):", 1)
    return F.when(found != "", F.url_decode(found))


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` (id, url, payload) with ``digest`` and, where payloads repeat, the largest ``original`` id.

    A payload's copies are spread over ``SALTS`` keys, so that no task holds them all.
    """
    keyed = pages.withColumn("digest", F.unhex(F.sha1("payload"))).withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    parts = keyed.groupBy("digest", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    repeated = parts.groupBy("digest").agg(F.max("id").alias("original"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
    originals = repeated.where("n > 1").select("digest", "original", F.explode("salts").alias("salt"))
    return keyed.join(originals, ["digest", "salt"], "left").drop("salt")


def _record(kind: Column | str, uri: Column, headers: list[tuple[str, Column]], content_type: str, block: Column, date: str) -> Column:
    """One record without its closing blank line; headers that are null are left out."""
    fields = [
        ("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", F.concat(F.lit("<"), uri, F.lit(">"))),
        ("WARC-Date", F.lit(date)), *headers, ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write ``pages`` as gzip WARC files to the new folder ``path``."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    plain = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20]+", "%20").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    )
    found = with_originals(plain)
    revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    own, target = record_uri(F.col("id"), "response"), ("WARC-Target-URI", F.col("url"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END)
    )
    named = F.concat(F.lit("<"), own, F.lit(">"))
    host = F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/?#]*)", 1)
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), own,
        [
            target, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.hex("digest")))),
            ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), record_uri(F.col("original"), "response"), F.lit(">")))),
            ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ],
        "application/http; msgtype=response", F.when(revisit, http).otherwise(F.concat(http, "payload")), date,
    )
    request = _record(
        "request", record_uri(F.col("id"), "request"), [target, ("WARC-Concurrent-To", named)], "application/http; msgtype=request",
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END)), date,
    )
    metadata = _record(
        "metadata", record_uri(F.col("id"), "metadata"), [target, ("WARC-Concurrent-To", named)], "application/warc-fields",
        F.concat(F.lit("charset: UTF-8\r\npayload-length: "), F.octet_length("payload").cast("string"), F.lit("\r\n")), date,
    )
    records = found.select(F.explode(F.array(response, request, metadata)).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.decode("latin-1").lower(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(record: bytes) -> tuple | None:
    """The columns of ``RECORD``; null for records that belong to no capture."""
    head, _, block = record.partition(END.encode())
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit", "request", "metadata"):
        return None
    uri = {name: fields.get(f"warc-{name}", "").strip("<>") or None for name in ("record-id", "concurrent-to", "refers-to", "target-uri")}
    headers, payload = block, b""
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, payload = block.partition(END.encode())
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, len(payload)
    if kind == "revisit":
        size = int(_fields(headers).get("content-length", 0))
    elif kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (kind, *uri.values(), fields.get("warc-date"), digest, headers.decode("utf-8", "replace"), size, payload if kind == "response" else None)


def whole_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
    """Records from (file, text between two ``SPLIT`` marks) in file order, without their version line.

    A record whose declared length goes on behind a mark takes the next piece as well.
    """
    file, held, length = None, b"", 0
    for name, piece in pieces:
        if name != file:
            if held:
                raise ValueError(f"{file} ends inside a record")
            file, piece = name, piece.removeprefix(b"WARC/")
        held = held + SPLIT.encode() + piece if held else piece
        if not length:
            head = held.partition(END.encode())[0]
            length = len(head) + len(END) + int(_fields(head).get("content-length", 0))
        if len(held) >= length:
            yield held[:length].partition(b"\r\n")[2]
            held, length = b"", 0
    if held:
        raise ValueError(f"{file} ends inside a record")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    pieces = ((f, v) for batch in batches for f, v in zip(batch.column("file").to_pylist(), batch.column("value").to_pylist()))
    rows, size = [], 0
    for record in whole_records(pieces):
        row = parse_record(record)
        if row:
            rows.append(row)
            size += len(record)
        if size > 16 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives under ``path``, with its payload."""
    pieces = spark.read.option("lineSep", SPLIT).text(path)
    return pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")).mapInArrow(_parse, RECORD)


def captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: the response or revisit, and the ``request`` and ``metadata`` that name it.

    A revisit has no payload; ``refers_to`` names the record that holds it.
    """
    records = read_records(spark, path)
    details = F.struct("record_id", "date", "headers")
    companions = records.where(F.col("type").isin("request", "metadata")).groupBy(F.col("concurrent_to").alias("record_id")).agg(
        *[F.min(F.when(F.col("type") == kind, details)).alias(kind) for kind in ("request", "metadata")]
    )
    own = records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")
    return own.join(companions, "record_id", "left")
