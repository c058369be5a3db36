"""Web archives (WARC) with one Zstandard frame for each record and a shared dictionary.

Small pages compress badly alone, so a dictionary is built from a sample of the
records and stands in a skippable frame at the head of every archive file;
readers find it there and can then open any record by itself. A page whose
payload another page also has is written as a revisit of that page.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import new_work_root
from statline.sources.tables import read_table

# Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Pages that the dictionary is built from, at most; every page is archived.
SAMPLE_PAGES = 1000
LEVEL = 3
# Payload bytes after which a task starts a new archive file.
FILE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of the samples' common strings; their own bytes if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, digest: str) -> bytes:
    """One WARC record. With ``original`` it is a revisit, which holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    target = "".join(c for c in url or "" if c > " ")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target or 'about:blank'}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines += [f"WARC-Refers-To: {record_id(original)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) below ``folder``.

    ``folder`` is a URI or path that all executors reach. Of equal payloads the
    largest page_id is the response, and rows that tie on it are all responses;
    a null html counts as empty. Returns the archives' names, one row for each.
    """
    spark = pages.sparkSession
    sample = pages.where(F.length("html") > 0).select(F.col("html").cast("binary").alias("body")).limit(SAMPLE_PAGES)
    dictionary = spark.sparkContext.broadcast(build_dictionary([r.body[: 16 << 10] for r in sample.toLocalIterator()]))

    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keyed = keyed.withColumn("digest", F.sha1("payload"))
    # The few payloads that repeat, each with its response; counted before the shuffle.
    repeated = (
        keyed.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("holders"))
        .where("holders > 1")
        .select("digest", "original")
        .checkpoint(eager=True)
    )
    named = keyed.join(repeated, "digest", "left").withColumn(
        "original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    )

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        trained = zstandard.ZstdCompressionDict(dictionary.value)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
        out, name, size = None, "", 0
        for part in parts:
            for page_id, url, payload, digest, original in zip(
                *(part[c] for c in ("page_id", "url", "payload", "digest", "original")), strict=True
            ):
                if out is None:
                    # a name of its own for every attempt: files of a lost task are never listed
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out, size = store.open_output_stream(f"{base}/{name}"), 0
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.value)) + dictionary.value)
                body = payload.as_py()
                bare = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                out.write(packer.compress(record(page_id.as_py(), url.as_py(), body, original.as_py(), bare)))
                size += len(body)
                if size > FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    columns = named.select("page_id", "url", "payload", "digest", "original")
    return columns.mapInArrow(write, "archive string").checkpoint(eager=True)


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive file, read a frame at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    trained = zstandard.ZstdCompressionDict(stream.read(size))
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    waiting = b""
    while waiting or (waiting := stream.read(1 << 20)):
        frame, pieces = unpacker.decompressobj(), []
        while True:
            pieces.append(frame.decompress(waiting))
            if frame.eof:
                waiting = frame.unused_data
                break
            if not (waiting := stream.read(1 << 20)):
                raise ValueError("the archive ends within a record")
        head, _, block = b"".join(pieces).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, block[: int(headers["Content-Length"])]


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the named archives: page_id, url, payload_bytes, payload_digest,
    record_type and refers_to. The payload of a response is checked against its digest."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = schema.replace(",", "").split()[::2]

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number not in ("", "unknown") else None

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for part in parts:
            for name in part["archive"].to_pylist():
                rows = []
                with store.open_input_stream(f"{base}/{name}") as stream:
                    for headers, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = headers["WARC-Type"]
                        size = int(http.rsplit(b"Content-Length: ", 1)[1])
                        if kind == "response" and (
                            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
                        ):
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {name}")
                        rows.append(
                            (page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, kind, page(headers.get("WARC-Refers-To")))
                        )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(values, pa.string() if name in ("url", "payload_digest", "record_type") else pa.int64())
                        for name, values in zip(names, zip(*rows, strict=True), strict=True)
                    ],
                    names,
                )

    return archives.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: one row for each page."""
    folder = new_work_root(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    archives = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
