"""Web archives: writing pages as WARC records and reading them back.

An archive is a row of gzip members, one for each record. Archives are written
by Spark's own writer, so any store works and a lost executor's files are
written anew. The reader goes through an archive member by member with
incremental decompression, frames each record by its content length and checks
the payload against its digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import shared_dir

RECORDS_PER_ARCHIVE = 5_000   # keeps an archive small enough for one task's memory
READ_AT_ONCE = 1 << 16
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(key: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A gzip member with one record: a response, or a revisit of the response ``original``.

    The member ends in a zero byte. That is the top byte of its length, so a
    record of 16 MB or more is followed by an empty member.
    """
    head = HTTP_HEAD % len(payload)
    block = head + payload if original is None else head
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    member = gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def gzip_members(archive: bytes) -> Iterator[bytes | None]:
    """The content of each non-empty member in turn; None once where the archive is damaged, which ends it."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member, parts = zlib.decompressobj(wbits=31), []
        try:
            while not member.eof and at < len(view):
                step = view[at:at + READ_AT_ONCE]
                parts.append(member.decompress(step))
                at += len(step) - len(member.unused_data)
        except zlib.error:
            yield None
            return
        if not member.eof:
            yield None
            return
        if content := b"".join(parts):
            yield content


def read_record(content: bytes) -> dict:
    """A record's fields (names in lower case), its ``payload``, and whether it is ``intact``."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = fields.get("content-length", "")
    length = int(size) if size.isascii() and size.isdigit() else -1
    block = rest[:max(0, length)]
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
    framed = version.startswith("WARC/") and len(block) == length and rest[length:] == b"\r\n\r\n"
    said = fields.get("warc-payload-digest")
    checked = fields.get("warc-type") == "revisit" or said in (None, f"sha1:{payload_digest(payload)}")
    return {"fields": fields, "payload": payload, "intact": framed and checked}


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` to new archives below ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is the response and the others are revisits of it. NULL html
    is an empty payload. Rows with a NULL id, and rows that repeat the id of a
    response, are responses.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    known = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n"))
    records = rows.join(known, "digest", "left").select(
        "id", "url", "payload", F.when(F.col("id") < F.col("last"), F.col("last")).alias("original"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch.astype({"id": "Int64", "original": "Int64"})
            yield pd.DataFrame({"member": [
                record_member(*(None if x is pd.NA else int(x) for x in row[:1]), row[1], row[2],
                              None if row[3] is pd.NA else int(row[3]))[:-1]
                for row in whole.itertuples(index=False, name=None)]})

    # The text writer ends each row with the zero byte that was cut off.
    (records.mapInPandas(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives in the folder ``path``.

    ``record_id, record_type, uri, refers_to, payload_bytes, payload_digest,
    intact, payload``. Length and digest are those of the full payload, also
    for revisits. A damaged archive is read up to the damage, which is one row
    with ``intact`` false and nothing else.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for content in gzip_members(archive):
                    if content is None:
                        rows.append((None, None, None, None, None, None, False, None))
                    else:
                        record = read_record(content)
                        get = record["fields"].get
                        length = get("x-payload-length") if get("warc-type") == "revisit" else len(record["payload"])
                        rows.append((get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"),
                                     None if length is None else int(length),
                                     (get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                                     record["intact"], record["payload"] if with_payload else None))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    names = ["record_id", "record_type", "uri", "refers_to", "payload_bytes", "payload_digest", "intact", "payload"]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(read, "record_id string, record_type string, uri string, refers_to string, "
                                   "payload_bytes long, payload_digest string, intact boolean, payload binary")


def archive_pages(pages: DataFrame, **columns: str) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and return what reading them gives."""
    path = f"{shared_dir(pages.sparkSession)}/archives/{uuid.uuid4().hex}"
    write_archives(pages, path, **columns)
    return read_archives(pages.sparkSession, path, with_payload=False)
