"""Web archives: write pages as WARC records, make single-stream gzip files seekable, read them back.

An archive compressed as one gzip stream can only be read from its start. The normaliser inflates
such a stream once, writes every record as a gzip member of its own, and puts an index of
record offsets beside the file, so that any record can then be read alone.

Archives lie in any file system that pyarrow can open by its URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.components import cut_lineage
from kpiflow.session import checkpoint_root

#: Bytes of records, before compression, after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20

WRITTEN = "archive string, records long"
INDEXED = "archive string, index string, records long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def archive_per_task(archives: DataFrame) -> DataFrame:
    """Deal archives out by number: their names are so short that Spark would put them all into one task."""
    return archives.repartition(max(archives.count(), 1), "archive")


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def record_id(page_id: int) -> str:
    """A record's URI, which holds the page id."""
    return f"<urn:uuid:{uuid.UUID(int=(0x7761726370616765 << 64) | (page_id & (1 << 64) - 1))}>"


def page_of(record: str) -> int:
    low = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def make_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if `original` has the same one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, refers = "response", ""
    if original is None:
        block += payload
    else:
        kind = "revisit"
        refers = ("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                  f"WARC-Refers-To: {record_id(original)}\r\n")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id(page_id)}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{refers}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode().split("\r\n")[1:])}


def parse_record(record: bytes) -> dict:
    """A record's page, payload and how it refers to another; a response's digest is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
    return {"page_id": page_of(fields["warc-record-id"]), "url": fields["warc-target-uri"],
            "payload_bytes": int(headers(http)["content-length"]), "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": page_of(fields["warc-refers-to"]) if revisit else None,
            "payload": None if revisit else payload}


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add `original`: for a page whose payload a larger page id has too, the largest such id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.where(F.length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    shared = (keys.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = keys.join(shared, "digest").where("page_id < original").select("page_id", "original")
    return pages.join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url and html as WARC files, each one gzip stream; returns the files written.

    Of pages with equal payloads of at least `least_bytes`, that of the largest page id is a
    response and the others revisit it. A null html is an empty payload. File names are new
    in each attempt of a task and only complete files are returned, so a lost executor
    leaves at most a file that nothing refers to. Page ids must be unique; other columns are
    ignored.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        out, name, records, size, deflate = None, "", 0, 0, None
        for batch in batches:
            for page, url, html, original in batch.itertuples(index=False):
                if out is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, deflate = store.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(6, wbits=31)
                record = make_record(page, url, (html or "").encode(), None if pd.isna(original) else int(original), date)
                out.write(deflate.compress(record))
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})
                    out = None
        if out is not None:
            out.write(deflate.flush())
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})

    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    rows = with_originals(own, least_bytes).select("page_id", "url", "html", F.col("original").cast("string"))
    return cut_lineage(rows.mapInPandas(write, WRITTEN))


def inflated_records(stream) -> Iterator[bytes]:
    """The records of a gzip file of one or many members, holding one record at a time."""
    inflate, held, need = zlib.decompressobj(wbits=31), bytearray(), None
    while data := stream.read(READ_BYTES):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(wbits=31)
            while True:
                if need is None:
                    at = held.find(b"\r\n\r\n")
                    if at < 0:
                        break
                    need = at + 4 + int(headers(bytes(held[:at]))["content-length"]) + 4
                if len(held) < need:
                    break
                yield bytes(held[:need])
                del held[:need]
                need = None
    if held:
        raise ValueError("the archive ends within a record")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a gzip member per record, each with an index file of offsets beside it.

    `archives` names a file per row in its column archive. The index has a line per record:
    offset, length and record id. Returns the new files, their indexes and record counts.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, path = file_system(folder)
        target.create_dir(path, recursive=True)
        for batch in batches:
            for archive in batch["archive"]:
                store, source = file_system(archive)
                name, offset, records = f"records-{uuid.uuid4().hex}.warc.gz", 0, 0
                with (store.open_input_stream(source, compression=None) as stream,
                      target.open_output_stream(f"{path}/{name}", compression=None) as out,
                      target.open_output_stream(f"{path}/{name}.idx", compression=None) as index):
                    for record in inflated_records(stream):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        own = headers(record[: record.find(b"\r\n\r\n")])["warc-record-id"]
                        index.write(f"{offset} {len(member)} {own}\n".encode())
                        offset, records = offset + len(member), records + 1
                yield pd.DataFrame({"archive": [f"{folder}/{name}"], "index": [f"{folder}/{name}.idx"],
                                    "records": [records]})

    return cut_lineage(archive_per_task(archives.select("archive")).mapInPandas(rewrite, INDEXED))


def read_archives(indexed: DataFrame) -> DataFrame:
    """All records of normalised archives, each read alone at the offset that the index gives."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, index in zip(batch["archive"], batch["index"]):
                store, path = file_system(archive)
                held, size = [], 0
                with store.open_input_file(path) as records, store.open_input_stream(file_system(index)[1], compression=None) as lines:
                    for line in lines.read().splitlines():
                        offset, length, _ = line.split(b" ", 2)
                        records.seek(int(offset))
                        held.append(parse_record(gzip.decompress(records.read(int(length)))))
                        size += held[-1]["payload_bytes"]
                        if size >= READ_BYTES * 16:
                            yield _frame(held)
                            held, size = [], 0
                if held:
                    yield _frame(held)

    return archive_per_task(indexed.select("archive", "index")).mapInPandas(read, RECORDS)


def _frame(records: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(records).astype({"refers_to": "Int64"})


def archived_pages(spark, source_dir: str) -> DataFrame:
    """Archive the pages table, normalise the archives and list their records."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    written = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), f"{folder}/streams")
    return read_archives(normalise_archives(written, f"{folder}/records")).drop("payload", "url")
