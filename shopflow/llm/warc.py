"""Web archives (WARC 1.1, one gzip member per record) written and read by Spark tasks.

The writer puts pages in id order, in shards of about equal payload. The same pages
give the same files, byte for byte, however they were partitioned before. A task
writes a file under a temporary name, starts the next one when it has reached its
compressed size, and renames it when it is whole. A file counts once the
manifest lists it, and the manifest is written last.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A page whose payload is shorter is always stored whole.
LEAST_REVISITED = 1000
SHARD_BYTES = 256 << 20
FILE_BYTES = 64 << 20
ID_RANGES = 4096

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a shared folder, given as a path or URI."""
    local = re.sub(r"\Afile:/+", "/", folder)
    return pa.fs.FileSystem.from_uri(folder) if "://" in local else (pa.fs.LocalFileSystem(), local)


def record_bytes(page: dict, date: str) -> bytes:
    """One compressed record. Headers and digests are made from the page alone."""
    payload = (page["html"] or "").encode()
    refers_to = page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(page["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, one record in memory at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not rest and not (rest := stream.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, block[: int(headers["Content-Length"])]


def find_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload another page holds for them.

    Of the pages whose payloads are equal and at least :data:`LEAST_REVISITED` bytes
    long, the one with the largest id holds the payload.
    """
    html = F.coalesce("html", F.lit(""))
    long = pages.where(F.octet_length(html) >= LEAST_REVISITED).select("page_id", F.sha1(html).alias("digest"))
    held = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return long.join(held, "digest").where("page_id <> refers_to").select("page_id", "refers_to")


def _shards(pages: DataFrame, rows: DataFrame, shard_bytes: int) -> DataFrame:
    """``rows`` with a ``shard``: ranges of page ids with about ``shard_bytes`` of payload, the same on every run."""
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    span = (high - low + 1) if low is not None else 1
    at = F.floor((F.col("page_id") - (low or 0)) * (ID_RANGES / span)).cast("int").alias("range")
    sizes = pages.groupBy(at).agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    shards = sizes.select("range", F.floor(before / shard_bytes).cast("int").alias("shard"))
    return rows.select("*", at).join(F.broadcast(shards), "range").drop("range")  # at most ID_RANGES rows


def write_archives(
    pages: DataFrame, folder: str, date: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``pages`` (unique ``page_id``, ``url``, ``html``) to archives in a shared folder.

    Returns the manifest, which is also stored there: ``file, shard, records,
    bytes, sha1``. ``date`` goes into every record. A null payload counts as empty
    and a null address as ``about:blank``; other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        files.create_dir(path, recursive=True)
        out, made, shard, part, noted = None, [], None, 0, {}

        def close() -> None:
            out.close()
            name = f"pages-{shard:06d}-{part:04d}.warc.gz"
            files.move(temporary, f"{path}/{name}")
            made.append({"file": name, "shard": shard, "records": records, "bytes": size, "sha1": digest.hexdigest()})

        for batch in batches:
            for page in batch.to_pylist():
                if page["refers_to"] is not None:  # a note on the page that follows
                    noted = {page["page_id"]: page["refers_to"]}
                    continue
                page["refers_to"] = noted.get(page["page_id"])
                if out and (page["shard"] != shard or size >= file_bytes):
                    close()
                    part, out = part + 1, None
                if page["shard"] != shard:
                    shard, part = page["shard"], 0
                if not out:
                    temporary = f"{path}/.writing-{uuid.uuid4().hex}"
                    out, records, size, digest = files.open_output_stream(temporary, compression=None), 0, 0, hashlib.sha1()
                record = record_bytes(page, date)
                out.write(record)
                digest.update(record)
                records, size = records + 1, size + len(record)
        if out:
            close()
        kinds = [("file", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())]
        yield pa.RecordBatch.from_pylist(made, pa.schema(kinds))

    notes = find_revisits(pages).selectExpr("page_id", "null AS url", "null AS html", "refers_to")
    rows = notes.union(pages.selectExpr("page_id", "url", "html", "null AS refers_to"))
    ordered = _shards(pages, rows, shard_bytes).repartition("shard").sortWithinPartitions("shard", "page_id", F.isnull("refers_to"))
    manifest = ordered.mapInArrow(write, "file string, shard int, records bigint, bytes bigint, sha1 string")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` lists.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``;
    the payload of a revisit is null, its length and digest are those of the
    page it refers to. A payload that does not match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, held = [], 0
            with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for headers, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    whole = headers["WARC-Type"] == "response"
                    if whole and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: {headers['WARC-Record-ID']} doesn't match its digest")
                    number = [
                        int(headers[x].removeprefix("<urn:page:").removesuffix(">")) if x in headers else None
                        for x in ("WARC-Record-ID", "WARC-Refers-To")
                    ]
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append((number[0], headers["WARC-Target-URI"], headers["WARC-Type"], number[1], length, digest, payload if whole else None))
                    held += len(payload)
                    if held > 4 << 20:
                        yield _records(rows)
                        rows, held = [], 0
            yield _records(rows)

    listed = spark.read.parquet(f"{folder}/manifest").select("file").repartition("file")
    return listed.mapInArrow(
        read,
        "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary",
    )


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)
