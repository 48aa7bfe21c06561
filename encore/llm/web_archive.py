"""Web archives of pages as dictionary-compressed WARC files, written and read by Spark tasks.

A file starts with a skippable Zstandard frame that holds a dictionary built
from its own records; each record after it is a frame of its own. Of pages with
equal payloads one is stored as a response and the others as revisits of it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import settled
from encore.session import run_dir
from encore.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
# Bytes of a file's first records that its dictionary is built from.
SAMPLE_BYTES = 3 << 20
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAME_PAYLOAD_LEAST = 0


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder named by path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", location))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record with the response headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {CAPTURED}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary, or the end of the joined records where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8, steps=1).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


class ArchiveWriter:
    """Writes records to ``out``, holding back the first ones until the dictionary is built."""

    def __init__(self, out):
        self.out, self.held, self.size, self.compressor = out, [], 0, None

    def add(self, record: bytes) -> None:
        if self.compressor:
            self.out.write(self.compressor.compress(record))
            return
        self.held.append(record)
        self.size += len(record)
        if self.size >= SAMPLE_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.compressor is None:
            dictionary = build_dictionary(self.held)
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            self.compressor = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(dictionary))
            for record in self.held:
                self.out.write(self.compressor.compress(record))
            self.held = []


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an open archive file."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(source.read(size))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while lines.readline():
        headers = {}
        while (line := lines.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, lines.read(int(headers["Content-Length"]))
        lines.read(4)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archives every row of ``pages(page_id, url, html)`` under ``folder``; returns the list of files.

    Equal payloads are stored once, with the largest page_id. A null html is an
    empty payload. Rows without a page_id are responses, and so is every row that
    repeats the largest page_id of its payload. A task that is run again writes new files, and only files of
    tasks that completed are listed.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.when(F.octet_length("html") >= SAME_PAYLOAD_LEAST, F.sha1("html")))
    digests = pages.where("page_id is not null and digest is not null").select("page_id", "digest")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.distinct().join(kept, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, count, writer, out = f"{path}/pages-{uuid.uuid4().hex}.warc.zst", 0, None, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if writer is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(name)
                    writer = ArchiveWriter(out)
                writer.add(warc_record(row[0], row[1], row[2].encode("utf-8", "replace"), row[3]))
                count += 1
        if writer:
            writer.flush()
            out.close()
            yield pa.record_batch({"path": [name], "records": [count]})

    files = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return settled(files.mapInArrow(write, "path string, records long"), folder, "files")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and payload of every record in ``files(path)``.

    A response's size and digest are taken from the payload as read; a revisit
    has no payload (null) and carries those of the page it refers to.
    """

    def page(urn: str | None) -> int | None:
        number = (urn or "")[len("<urn:page:") : -1]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(path) as source:
                for headers, block in read_records(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    known = (int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"][5:])
                    kind = headers["WARC-Type"]
                    if kind == "response":
                        known = (len(payload), payload_digest(payload))
                    own = (page(headers["WARC-Record-ID"]), *known, kind, page(headers.get("WARC-Refers-To")))
                    rows.append((*own, payload if kind == "response" else None))
                    size += len(payload)
                    if size >= 1 << 24:
                        yield pa.record_batch(dict(zip(schema.names, map(pa.array, zip(*rows), schema.types))))
                        rows, size = [], 0
            if rows:
                yield pa.record_batch(dict(zip(schema.names, map(pa.array, zip(*rows), schema.types))))

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()])))
    spread = files.select("path").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the whole pages table and reports each record as read back."""
    folder = run_dir(spark, "web-archive")
    files = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(files, folder).drop("payload")
