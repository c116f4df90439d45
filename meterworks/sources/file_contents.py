"""Distributed readers for the contents of listed files.

Spark's built-in file scans keep the file list on the driver, skip names starting with `_` or `.`, mishandle some
other names, and strip byte order marks. Here the files are rows of a DataFrame from the `crawl` module, so any name
is supported and filtering that DataFrame controls which files are opened.
"""

import codecs
import io
import re
import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from meterworks import storage
from meterworks.session import get_fixed_partition_count, materialize
from meterworks.sources.crawl import open_file_system

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 4 * 2**20
# Opening a file costs about as much as reading this many bytes of it.
_OPEN_COST_BYTES = 2**14

# Leading byte signatures for detecting an XML document's encoding (XML 1.0, appendix F), longest first.
_XML_SIGNATURES = {
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_XML_ENCODING_PATTERN = rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)["']"""
_INVALID_XML_CHAR = "\N{SUBSTITUTE}"


def decode_text(data: bytes) -> str:
    """Decode as UTF-8, substituting the replacement character for invalid bytes."""
    return data.decode(errors="replace")


def decode_xml(data: bytes) -> str:
    """Decode XML using its byte order mark, falling back to its declared encoding and then UTF-8.

    Undecodable bytes are replaced with a character that is illegal in XML, so the parser reports their position.
    """
    encoding_match = re.match(_XML_ENCODING_PATTERN, data)
    detected_encodings = (
        name
        for signature, name in _XML_SIGNATURES.items()
        if data.startswith(signature)
    )
    encoding = next(
        detected_encodings, encoding_match[1].decode() if encoding_match else "utf-8"
    )
    try:
        return data.decode(encoding)
    except UnicodeDecodeError:
        return data.decode(encoding, "replace").replace(
            "\N{REPLACEMENT CHARACTER}", _INVALID_XML_CHAR
        )
    except (LookupError, UnicodeError):
        return _INVALID_XML_CHAR + decode_text(data)


def _get_max_partition_bytes(df: DataFrame) -> int:
    return df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _repartition_by_size(df: DataFrame, size_column: str, *keys: str) -> DataFrame:
    """Repartition files or splits so each task reads about as many bytes as a Spark file scan task."""
    total_bytes = df.agg(F.sum(col(size_column) + _OPEN_COST_BYTES)).first()[0] or 0
    return df.repartition(
        max(
            get_fixed_partition_count(df.sparkSession),
            total_bytes // _get_max_partition_bytes(df),
        ),
        *keys,
    )


def with_content(
    files_df: DataFrame, root: str, decode: Callable[[bytes], str] = decode_text
) -> DataFrame:
    """Add each file's full text as `content`. A file is not opened if the column is pruned or its row filtered out."""
    location = storage.qualify_path(files_df.sparkSession, root)

    @arrow_udf("string")
    def read_files(paths: pa.Array) -> pa.Array:
        file_system, base_path = open_file_system(location)

        def read_file(path: str) -> str:
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as file:
                return decode(file.read())

        return pa.array(map(read_file, paths.to_pylist()), pa.string())

    return _repartition_by_size(files_df, "size_bytes", "path").withColumn(
        "content", read_files("path")
    )


def _read_line_chunks(
    file: io.BufferedReader, start: int, length: int
) -> Iterator[bytes]:
    """Yield chunks of whole lines: those following a line feed in the split, plus the first line if `start` is 0."""
    file.seek(start)
    if start:
        file.readline()
    while (remaining_bytes := start + length - file.tell()) >= 0:
        if not (
            chunk := file.read(min(remaining_bytes, _CHUNK_BYTES)) + file.readline()
        ):
            return
        yield chunk


def _with_line_offsets(splits_df: DataFrame, location: str) -> DataFrame:
    """Add each split's line offset within its file as `lines_before`. Only files with multiple splits are read."""

    @arrow_udf("long")
    def count_lines(paths: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        file_system, base_path = open_file_system(location)

        def count_split_lines(path: str, start: int, length: int) -> int:
            with io.BufferedReader(
                file_system.open_input_file(f"{base_path}/{path}")
            ) as file:
                return sum(
                    chunk.count(b"\n")
                    for chunk in _read_line_chunks(file, start, length)
                )

        return pa.array(
            map(
                count_split_lines,
                paths.to_pylist(),
                starts.to_pylist(),
                lengths.to_pylist(),
            ),
            pa.int64(),
        )

    is_whole_file = col("length") == col("size_bytes") - 1
    single_split_df = splits_df.filter(is_whole_file).withColumn("lines_before", lit(0))
    multi_split_df = splits_df.filter(~is_whole_file)
    if multi_split_df.isEmpty():
        return single_split_df
    line_counts_df = _repartition_by_size(
        multi_split_df, "length", "path", "start"
    ).withColumn("own", count_lines("path", "start", "length"))
    line_offset = F.sum("own").over(Window.partitionBy("path").orderBy("start")) - col(
        "own"
    )
    return single_split_df.unionByName(
        materialize(line_counts_df.withColumn("lines_before", line_offset).drop("own"))
    )


def _read_splits(
    location: str, keep_returns: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk of each split, with its `lines` and its line offset within the split (`passed`)."""
    file_system, base_path = open_file_system(location)

    def build_batch(splits: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
        row_indices, line_offsets, lines = map(pa.array, zip(*chunks))
        return (
            splits.take(row_indices)
            .append_column("passed", line_offsets)
            .append_column("lines", lines)
        )

    for splits in batches:
        chunks, buffered_bytes = [], 0
        for row_index, split in enumerate(
            splits.select(["path", "start", "length"]).to_pylist()
        ):
            with io.BufferedReader(
                file_system.open_input_file(f"{base_path}/{split['path']}")
            ) as file:
                line_offset = 0
                for chunk in _read_line_chunks(file, split["start"], split["length"]):
                    text = decode_text(
                        chunk if keep_returns else chunk.replace(b"\r\n", b"\n")
                    )
                    lines = text.removesuffix("\n").split("\n")
                    chunks.append((row_index, line_offset, lines))
                    line_offset, buffered_bytes = line_offset + len(
                        lines
                    ), buffered_bytes + len(chunk)
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield build_batch(splits, chunks)
                        chunks, buffered_bytes = [], 0
        if chunks:
            yield build_batch(splits, chunks)


def read_lines(
    files_df: DataFrame, root: str, numbered: bool = False, keep_returns: bool = False
) -> DataFrame:
    """Explode each file into one row per `line`, stripping LF or CRLF. If `numbered`, add a 1-based `line_no`.

    Large files are split across tasks. Lines are numbered where they are read, so no text is shuffled. Lines
    appended since the listing are left for the next run.
    """
    location = storage.qualify_path(files_df.sparkSession, root)
    split_bytes = _get_max_partition_bytes(files_df)
    last_byte = col("size_bytes") - 1
    # With a literal size, Spark constant-folds this before filtering, so it must also be valid for an empty file.
    start_offsets = sequence(lit(0), greatest(last_byte, lit(0)), lit(split_bytes))
    splits_df = (
        files_df.filter(last_byte >= 0)
        .withColumn("start", explode(start_offsets))
        .withColumn("length", least(last_byte - col("start"), lit(split_bytes)))
    )
    repartitioned_df = _repartition_by_size(
        _with_line_offsets(splits_df, location) if numbered else splits_df,
        "length",
        "path",
        "start",
    )
    chunks_df = repartitioned_df.mapInArrow(
        partial(_read_splits, location, keep_returns),
        f"{repartitioned_df.schema.toNullable().toDDL()}, passed long, lines array<string>",
    )
    lines_df = chunks_df.select("*", posexplode("lines").alias("index", "line"))
    line_no = (col("lines_before") + col("passed") + col("index") + 1).alias("line_no")
    return lines_df.select(*files_df.columns, "line", *[line_no] * numbered)
