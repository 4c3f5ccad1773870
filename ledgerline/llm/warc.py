"""Web archives: a deterministic sharded writer and a reader.

Records are dealt to shards by fixed ranges of a hash of their id and sorted
within, so the same pages always give the same files.  Each shard's task
writes gzip members under temporary names and starts a new file when one
reaches its size.  The manifest lists what the successful attempts wrote; only
those files are renamed, and readers follow the manifest, so a lost executor or
a repeated attempt leaves nothing that is ever read.

Of pages with an equal payload that is large enough, the one with the largest
id keeps it as a ``response`` and the others point there as ``revisit``.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
LEAST_SHARED = 1000
MOST_TASKS = 20_000
DATE = "1970-01-01T00:00:00Z"

MANIFEST = "shard int, file int, temporary string, name string, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload string")


def payloads(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, payload_bytes`` of each page; a null page has an empty payload."""
    html = F.coalesce("html", F.lit(""))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        F.sha1(F.encode(html, "UTF-8")).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))


def revisits(rows: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """``page_id, digest, refers_to`` of the payloads that another record holds.

    Rows without an id neither refer nor are referred to.
    """
    shared = rows.filter((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull()).select(
        "page_id", "digest", "payload_bytes")
    last = shared.groupBy("digest", "payload_bytes").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to").drop("least")
    return shared.join(last, ["digest", "payload_bytes"]).filter("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                  date: str = DATE) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``) to ``folder``; return the manifest.

    ``folder`` must be new.  It may be any location that Arrow can write to
    from all executors.
    """
    rows = payloads(pages)
    pointers = cut_lineage(revisits(rows), "revisits")
    total = rows.agg(F.coalesce(F.sum("payload_bytes"), F.lit(0))).first()[0]
    shards = total // shard_bytes + 1
    # A page's pointer travels as a row of its own that sorts just before the page.
    none = F.lit(None)
    marked = pointers.select("page_id", none.cast("string").alias("url"), none.cast("string").alias("html"), "digest",
                             none.cast("long").alias("payload_bytes"), "refers_to")
    order = F.xxhash64("page_id")
    dealt = rows.withColumn("refers_to", none.cast("long")).unionByName(marked).withColumn("place", order).withColumn(
        "shard", F.floor((F.col("place") / 2.0**64 + 0.5) * shards).cast("int")).withColumn(
        "shard", F.least("shard", F.lit(shards - 1)))
    files = dealt.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "place", "page_id", "digest", F.col("refers_to").desc_nulls_last(), "url").mapInArrow(
        _writer(folder, file_bytes, date), MANIFEST)
    manifest = cut_lineage(files, "manifest")
    # Renaming is safe to repeat: a file that has its final name already stays.
    cut_lineage(_spread(manifest).mapInArrow(_committer(folder), MANIFEST), "committed")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def _spread(manifest: DataFrame) -> DataFrame:
    """The manifest with one file to a task, or several from ``MOST_TASKS`` files on.

    The manifest itself is tiny, so Spark would hand all of it to one task if
    the number of partitions were left open.
    """
    tasks = max(1, min(manifest.count(), MOST_TASKS))
    return manifest.repartitionById(tasks, F.expr(f"cast(pmod(shard + file, {tasks}) as int)"))


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _record(row: dict, refers_to: int | None, date: str) -> bytes:
    """One archive record as a gzip member of its own."""
    payload = row["html"].encode()
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row["page_id"]}/{row["digest"]}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
        "X-Page-ID": "" if row["page_id"] is None else str(row["page_id"]),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["X-Refers-To-Page-ID"] = str(refers_to)
    if row["url"] is None:
        del headers["WARC-Target-URI"]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _place(folder)
        system.create_dir(f"{root}/temporary", recursive=True)
        done, out, pointer, shard = [], None, None, None

        def finish() -> None:
            out.stream.close()
            done.append((shard, number, out.path, f"{shard:05d}-{number:05d}.warc.gz", out.records, out.bytes,
                         out.sha256.hexdigest()))

        number = 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["html"] is None:
                    pointer = row
                    continue
                if out and (out.bytes >= file_bytes or row["shard"] != shard):
                    finish()
                    number, out = (number + 1 if row["shard"] == shard else 0), None
                shard = row["shard"]
                same = pointer and (pointer["page_id"], pointer["digest"]) == (row["page_id"], row["digest"])
                out = out or _File(system, f"{root}/temporary/{uuid.uuid4().hex}")
                out.add(_record(row, pointer["refers_to"] if same else None, date))
        if out:
            finish()
        if done:
            names = [f.split()[0] for f in MANIFEST.split(", ")]
            types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    return write


class _File:
    """A file being written, with its running size and digest."""

    def __init__(self, system: fs.FileSystem, path: str) -> None:
        self.path, self.stream = path, system.open_output_stream(path, compression=None)
        self.records, self.bytes, self.sha256 = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        self.stream.write(data)
        self.sha256.update(data)
        self.records += 1
        self.bytes += len(data)


def _committer(folder: str):
    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _place(folder)
        for batch in batches:
            for file in batch.to_pylist():
                final = f"{root}/{file['name']}"
                if system.get_file_info(final).type == fs.FileType.NotFound:
                    system.move(file["temporary"], final)
            yield batch

    return commit


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the manifest's files, one row each, with columns ``RECORDS``.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the
    full payload also for a revisit, whose ``payload`` is null.  A response
    whose payload does not match its digest is an error.
    """
    return _spread(manifest).mapInArrow(_reader(folder), RECORDS)


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _place(folder)
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size > 16 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return read


def _members(stream: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The uncompressed gzip members of a stream, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(chunk):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def _headers(stream: BytesIO) -> dict[str, str]:
    stream.readline()
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _parsed(record: bytes) -> tuple:
    stream = BytesIO(record)
    warc = _headers(stream)
    block = BytesIO(stream.read(int(warc["content-length"])))
    http = _headers(block)
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    payload = None
    if warc["warc-type"] == "response":
        data = block.read()
        if hashlib.sha1(data).hexdigest() != digest:
            raise ValueError(f"record {warc['warc-record-id']} does not match its digest")
        payload = data.decode()
    number = lambda name: int(warc[name]) if warc.get(name) else None
    return (number("x-page-id"), warc.get("warc-target-uri"), int(http["content-length"]), digest, warc["warc-type"],
            number("x-refers-to-page-id"), payload)
