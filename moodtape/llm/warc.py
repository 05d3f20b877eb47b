"""Read and write WARC 1.1 archives using Zstandard compression with a shared dictionary.

Each record is a separate frame, so it can be read independently. A dictionary trained on the
records offsets the poor compression ratio of small frames. It is stored in a skippable frame at the
start of each ``.warc.zst`` file, following the IIPC's Zstandard specification for WARC.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    make_valid_utf8,
    sha2,
    xxhash64,
)

from moodtape.execution import Materializer, working_tables
from moodtape.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    rows_to_columns,
)
from moodtape.llm.documents import whole_text
from moodtape.llm.sampling import sample_by_hash
from moodtape.operators.skew import join_lookup
from moodtape.sinks.files import Folder

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 * 2**20
DICTIONARY_BYTES = 110 * 2**10
SAMPLE_RECORDS = 2000
SAMPLE_RECORD_BYTES = 16 * 2**10

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
_READ_BYTES = 8 * 2**20
_INDEX_COLUMNS = {
    "page_id": "long",
    "archive": "string",
    "offset": "long",
    "size": "long",
}
_RECORD_COLUMNS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = ARCHIVE_BYTES,
    sample_size: int = SAMPLE_RECORDS,
) -> DataFrame:
    """Write one WARC record per row to a new directory and return the record index.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least 100
    bytes are deduplicated: the smallest ``page_id`` gets a response record and the others get
    revisit records. Rows that share that id or have a null id are also written as responses. A null
    ``url`` is written as ``about:blank``, and invalid UTF-8 is replaced with U+FFFD.

    The dictionary is trained on prefixes of ``sample_size`` records, sampled by hash. Each task
    writes files of about ``archive_bytes``. The index (``page_id``, ``archive``, ``offset``,
    ``size``) is committed last, as ``_index``, and references only files from successful tasks.
    """
    spark = pages.sparkSession
    payload = whole_text("html").cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("payload_bytes"),
    )
    with working_tables(spark) as persist:
        digests = persist(payloads.drop("payload"))
        dictionary = _train_dictionary(payloads, digests, fetched_at, sample_size)
        write_partition = partial(
            _write_partition,
            folder=Folder(spark, path),
            dictionary=dictionary,
            fetched_at=fetched_at,
            archive_bytes=archive_bytes,
        )
        records = payloads.join(
            _find_revisits(digests, persist), ["page_id", "digest"], "left"
        )
        map_partitions(records, write_partition, _to_ddl(_INDEX_COLUMNS)).write.parquet(
            f"{path}/_index/records"
        )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of each record's archive file, offset and size."""
    return spark.read.schema(_to_ddl(_INDEX_COLUMNS)).parquet(f"{path}/_index/records")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the indexed archives, streaming each file in a single task.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit record,
    ``payload`` is null and ``refers_to`` is the id of the original response. The job fails if a
    response doesn't match its digest or a file is missing records.
    """
    folder = Folder(spark, path)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_archive(folder, entry["archive"], entry["count"])

    archives = read_index(spark, path).groupBy("archive").count()
    return map_partitions(
        archives.repartition(max(archives.count(), 1)),
        read_partition,
        _to_ddl(_RECORD_COLUMNS),
    )


def parse_archive(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (lowercase keys) and content block from a ``.warc.zst`` file."""
    magic, size = _SKIPPABLE_HEADER.unpack(stream.read(_SKIPPABLE_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = stream.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    reader = io.BufferedReader(
        decompressor.stream_reader(stream, read_across_frames=True)
    )
    while version := reader.readline():
        headers = _parse_header_fields(iter(lambda: reader.readline().rstrip(), b""))
        block = reader.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or reader.read(4) != b"\r\n\r\n":
            raise ValueError("the archive holds a record that is malformed or cut off")
        yield headers, block


def _read_archive(folder: Folder, name: str, n_expected: int) -> Iterator[Columns]:
    records, buffered_bytes, n_read = [], 0, 0
    with folder.open(name) as stream:
        for n_read, (headers, block) in enumerate(parse_archive(stream), start=1):
            records.append(_record_to_row(headers, block))
            if (buffered_bytes := buffered_bytes + len(block)) > _READ_BYTES:
                yield rows_to_columns(records, _RECORD_COLUMNS)
                records, buffered_bytes = [], 0
    if n_read != n_expected:
        raise ValueError(f"{name} is cut off: it has {n_read} of {n_expected} records")
    yield rows_to_columns(records, _RECORD_COLUMNS)


def _find_revisits(digests: DataFrame, persist: Materializer) -> DataFrame:
    """Find the ``original`` for each page with a duplicate payload, using only the digests."""
    eligible = digests.filter(col("payload_bytes") >= MIN_REVISIT_BYTES).dropna(
        subset="page_id"
    )
    first = F.min(F.struct("page_id", "url")).alias("original")
    last = F.max("page_id").alias("last")
    originals = persist(
        eligible.groupBy("digest").agg(first, last).filter("last > original.page_id")
    )
    revisits = join_lookup(eligible, originals, ["digest"]).filter(
        "page_id > original.page_id"
    )
    return persist(revisits.select("page_id", "digest", "original").distinct())


def _train_dictionary(
    payloads: DataFrame, digests: DataFrame, fetched_at: str, sample_size: int
) -> bytes:
    def extract_prefixes(chunk: pa.RecordBatch) -> Columns:
        records = (_serialize_record(page, fetched_at) for page in chunk.to_pylist())
        return {"sample": [record[:SAMPLE_RECORD_BYTES] for record in records]}

    sample_key = xxhash64("page_id", "url", "digest").alias("lot")
    sampled_keys = sample_by_hash(digests.select(sample_key), sample_size, "lot")
    sampled_pages = payloads.select("*", sample_key).join(
        broadcast(sampled_keys), "lot", "semi"
    )
    prefixes = map_chunks(
        sampled_pages, extract_prefixes, "sample binary", "payload"
    ).distinct()
    samples = sorted(prefixes.toArrow()["sample"].to_pylist())
    if not samples:
        return b""
    # Zstandard training fails with too few samples, so repeat them to get at least 32.
    samples *= -(-32 // len(samples))
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()


def _write_partition(
    batches: Batches,
    folder: Folder,
    dictionary: bytes,
    fetched_at: str,
    archive_bytes: int,
) -> Iterator[Columns]:
    compressed_dict = zstandard.compress(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    pages = (
        page for chunk in iter_chunks(batches, "payload") for page in chunk.to_pylist()
    )
    while True:
        content = bytearray(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        entries = []
        for page in pages:
            frame = compressor.compress(_serialize_record(page, fetched_at))
            entries.append((page["page_id"], len(content), len(frame)))
            content += frame
            if len(content) >= archive_bytes:
                break
        if not entries:
            return
        # Name the file by its content hash so task retries are idempotent.
        name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        folder.write(name, content)
        index_columns = rows_to_columns(entries, ("page_id", "offset", "size"))
        yield {**index_columns, "archive": [name] * len(entries)}


def _serialize_record(page: dict[str, Any], fetched_at: str) -> bytes:
    def encode_uri(row: dict[str, Any]) -> str:
        return quote(row["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")

    def build_record_id(row: dict[str, Any]) -> str:
        name = f"{encode_uri(row)} {row['page_id']} {page['digest']} {fetched_at}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page.get("original")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": fetched_at,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _record_to_row(headers: dict[str, str], block: bytes) -> tuple:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    record_type = headers["warc-type"]
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if record_type == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {headers['warc-record-id']} doesn't match its digest")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    size = int(_parse_header_fields(http_header.split(b"\r\n")[1:])["content-length"])
    stored_payload = payload if record_type == "response" else None
    return (
        page_id,
        headers["warc-target-uri"],
        record_type,
        refers_to,
        size,
        digest,
        stored_payload,
    )


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
