"""Write web pages as WARC 1.1 archives and read them back, on the executors.

Each record is a separate gzip member, so an index can address it by offset and length. Payloads are deduplicated:
the page with the smallest id stores the payload in a `response`, and the others get a `revisit` that refers to it.

Every task attempt writes uniquely named files. The *manifest*, a table committed by Spark, lists only the files from
successful attempts, so orphaned files from a lost executor are never read.
"""

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    isnotnull,
    lit,
    sha2,
    struct,
    timestamp_seconds,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterworks import storage
from meterworks.llm.frames import configure_session, stored
from meterworks.operators.joins import lookup_join
from meterworks.session import get_fixed_partition_count
from meterworks.sources.crawl import open_file_system

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 2**30

# Fixed by the WARC standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_WARC_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_MISSING_URL_PLACEHOLDER = "urn:x-page:no-url"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**15
_BATCH_BYTES = 8 * 2**20
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return (
        _MISSING_URL_PLACEHOLDER
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _serialize_record(page: dict, crawl: str) -> bytes:
    payload = page["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": f"<urn:x-page:{crawl}:{page['page_id']}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if original := page["original"]:
        fields |= {
            "WARC-Type": REVISIT,
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:x-page:{crawl}:{original['page_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _write_partition(
    folder: str, crawl: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = open_file_system(folder)
    records = (
        _serialize_record(page, crawl)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc.gz"
        count = 0
        size = 0
        fs.create_dir(base_path)
        with fs.open_output_stream(
            f"{base_path}/{name}", compression=None, buffer_size=2**20
        ) as archive:
            for record in itertools.chain([first_record], records):
                count, size = count + 1, size + archive.write(record)
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [f"{folder}/{name}"], "records": [count], "size_bytes": [size]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`, `captured_at`) and return the manifest.

    Archives go to `<folder>/archives`, and the manifest (`archive`, `records`, `size_bytes`) to `<folder>/manifest`,
    which must not exist. Payloads under `min_revisit_bytes` are never deduplicated. Null html becomes an empty
    payload, a null timestamp becomes the Unix epoch, and spaces and control characters in URLs are percent-encoded.
    Rows with a null id are dropped; duplicate rows are all written, with the same record type. Rows that share only
    their id are deduplicated independently, each by its own payload.
    """
    spark = configure_session(pages.sparkSession)
    valid_pages = pages.where(isnotnull("page_id")).select(
        "page_id",
        "url",
        date_format(
            coalesce("captured_at", timestamp_seconds(lit(0))), _WARC_DATE_FORMAT
        ).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    dedup_candidates = valid_pages.where(F.length("payload") >= min_revisit_bytes)
    digest = unhex(sha2("payload", 256)).alias("digest")
    version = xxhash64("payload").alias("version")
    digests = stored(dedup_candidates.select("page_id", version, "url", "date", digest))
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    shared_digests = lookup_join(
        digests, id_ranges.where(col("first") < col("last")), ["digest"]
    )
    original = struct("page_id", "url", "date").alias("original")
    originals = digests.select(col("page_id").alias("first"), "version", original)
    duplicates = shared_digests.where(col("page_id") > col("first")).select(
        "page_id", "version", "first"
    )
    grouped_duplicates = duplicates.join(originals, ["first", "version"]).groupBy(
        "page_id", "version"
    )
    revisits = stored(grouped_duplicates.agg(F.min("original").alias("original")))

    write = partial(
        _write_partition,
        storage.qualify_path(spark, f"{folder}/archives"),
        uuid.uuid4().hex,
        archive_bytes,
    )
    records = (
        valid_pages.select("*", version)
        .join(revisits, ["page_id", "version"], "left")
        .drop("version")
    )
    manifest = records.mapInArrow(
        write, "archive string, records long, size_bytes long"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(
        storage.escape_glob(f"{folder}/manifest")
    )


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut short")
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, b"".join(parts)
        offset += length


def _parse_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(r"<urn:x-page:\w+:(-?\d+)>", record_id)
    return int(match[1]) if match else None


def _parse_capture(record: bytes) -> dict | None:
    fields, body = _parse_headers_and_body(record)
    if fields["warc-type"] not in (RESPONSE, REVISIT):
        return None
    headers, payload = _parse_headers_and_body(body[: int(fields["content-length"])])
    algorithm, _, expected = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == RESPONSE:
        size, digest = len(payload), _digest(payload)
        if algorithm == "sha1" and expected != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not have its stated digest"
            )
    else:
        size = int(headers["content-length"]) if "content-length" in headers else None
        digest = expected
        payload = None
    return {
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": (
            None
            if fields["warc-target-uri"] == _MISSING_URL_PLACEHOLDER
            else fields["warc-target-uri"]
        ),
        "captured_at": datetime.fromisoformat(
            fields["warc-date"].removesuffix("Z")
        ).replace(tzinfo=timezone.utc),
        "record_type": fields["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload": payload,
    }


def _read_archive(archive: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    fs, path = open_file_system(archive)
    captures, buffered_bytes = [], 0
    with fs.open_input_stream(path, compression=None, buffer_size=2**20) as stream:
        for offset, length, record in _iter_gzip_members(stream):
            if capture := _parse_capture(record):
                captures.append(
                    capture | {"archive": archive, "offset": offset, "length": length}
                )
                buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(captures, schema)
                captures, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(captures, schema)


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in (
        archive for batch in batches for archive in batch["archive"].to_pylist()
    ):
        try:
            yield from _read_archive(archive, schema)
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"{archive} is damaged: {error}") from error


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read one row per response or revisit from the files in the `archive` column, skipping other record types.

    Each row has the page's id, URL and timestamp, its `record_type`, the size and base32 SHA-1 of its full payload,
    the page that a revisit `refers_to`, and the record's location. A response's digest is computed from the bytes
    read. A corrupt archive fails the job with an error that names the file.
    """
    schema = (
        _CAPTURE_SCHEMA
        if with_payload
        else _CAPTURE_SCHEMA.remove(_CAPTURE_SCHEMA.get_field_index("payload"))
    )
    archives = manifest.select("archive").repartition(
        get_fixed_partition_count(manifest.sparkSession), "archive"
    )
    return archives.mapInArrow(
        partial(_read_partition, schema), from_arrow_schema(schema)
    )
