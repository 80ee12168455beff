"""Write web pages as Zstandard-compressed WARC archives with an embedded dictionary, and read them back.

Every archive trains a dictionary on its own records, stores it in a leading
skippable frame and compresses each record as a frame of its own, so a record
can be fetched alone and small records still compress well. Pages whose payload
is archived elsewhere become revisit records without a body.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .arrow import prepare, slices
from .tables import stored

DICTIONARY_FRAME = 0x184D2A5D
RECORD = "urn:x-page:"


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, n_bytes: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def archive_bytes(records: list[bytes], dictionary_size: int = 65_536, sample_bytes: int = 2_000_000) -> bytes:
    """The records as one archive. Too few or too uniform records to train on go without a dictionary."""
    step = max(1, sum(map(len, records)) // sample_bytes)
    try:
        trained = zstandard.train_dictionary(dictionary_size, records[::step]) if len(records) > 7 else None
    except zstandard.ZstdError:
        trained = None
    out = io.BytesIO()
    if trained:
        raw = trained.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained) if trained else zstandard.ZstdCompressor(level=3)
    for record in records:
        out.write(compressor.compress(record))
    return out.getvalue()


def archive_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(WARC headers, record body) of every record of an archive."""
    trained, start = None, 0
    if data[:4] == struct.pack("<I", DICTIONARY_FRAME):
        start = 8 + struct.unpack_from("<I", data, 4)[0]
        trained = zstandard.ZstdCompressionDict(data[8:start])
    reader = zstandard.ZstdDecompressor(dict_data=trained) if trained else zstandard.ZstdDecompressor()
    stream = io.BufferedReader(reader.stream_reader(io.BytesIO(data[start:]), read_across_frames=True))
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def write_archives(
    pages: DataFrame, min_revisit_bytes: int = 1000, archive_size: int = 16_000_000, date: str = "2025-01-01T00:00:00Z", folder: str | None = None
) -> DataFrame:
    """Archive (page_id, url, html) rows and return the list of archives: (path, n_records, n_bytes).

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the largest page_id is a response and the others revisit it. Null
    html is an empty payload. A task holds about ``archive_size`` bytes of
    records at a time. Files go to ``folder`` (by default a new one in the
    shared folder), under names of their own for every attempt; the returned
    list names those of the attempts that succeeded.
    """
    spark = pages.sparkSession
    prepare(spark)
    target = folder or run_dir(spark, "warc")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marks = stored(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n_bytes")), "warc_digests")
    shared = (
        marks.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    revisits = stored(
        marks.join(shared, "digest").where("page_id < original").select(F.col("page_id").alias("revisit"), "original").distinct(), "warc_revisits"
    )
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")).join(revisits, F.col("page_id") == F.col("revisit"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pa.fs.FileSystem.from_uri(target)
        files.create_dir(path, recursive=True)
        records: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            data = archive_bytes(records)
            with files.open_output_stream(f"{path}/{name}") as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"path": [f"{target}/{name}"], "n_records": [len(records)], "n_bytes": [len(data)]})

        for batch in slices(batches, "payload"):
            for r in batch.to_pylist():
                records.append(record_bytes(r["page_id"], r["url"], r["payload"], r["digest"], len(r["payload"]), r["original"], date))
                size += len(records[-1])
                if size >= archive_size:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    return stored(rows.select("page_id", "url", "payload", "digest", "original").mapInArrow(run, "path string, n_records bigint, n_bytes bigint"), "warc_archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives named in ``path``.

    Returns page_id, payload_bytes, payload_digest (lower-case hex SHA-1),
    record_type and refers_to. The digest of a response is computed anew from
    its payload, and a difference from the stored one is an error.
    """
    prepare(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                files, path = pa.fs.FileSystem.from_uri(uri)
                with files.open_input_stream(path) as source:
                    data = source.read()
                out = []
                for headers, body in archive_records(data):
                    http, _, payload = body.partition(b"\r\n\r\n")
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    kind = headers["WARC-Type"]
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{uri}: payload of {headers['WARC-Record-ID']} does not match its digest")
                    refers = headers.get("WARC-Refers-To")
                    number = lambda x: int(x.strip("<>").removeprefix(RECORD))
                    out.append((number(headers["WARC-Record-ID"]), int(http.rpartition(b"Content-Length: ")[2]), digest, kind, number(refers) if refers else None))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                )

    # One task per archive: the list is short, but each entry is megabytes of work.
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
