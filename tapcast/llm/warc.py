"""Write web pages as WARC files (ISO 28500), and split stored WARC files into hashed records."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    substr,
)

from tapcast.llm.corpus import materialize
from tapcast.operators.layout import repartition_by_keys
from tapcast.sources.workspace import exists, create_empty_df, qualify_path

FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
RECORD_SCHEMA = (
    "file string, offset long, length long, digest binary, target_uri string"
)

_READ_BYTES = 1 << 20
_HEADER_BYTES = 4096
_INFLATE_BYTES = 1024
_LINE_END_BYTES = 32
_WARC_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_START_PATTERN = re.compile(rb"\x1f\x8b\x08")
_TARGET_URI_PATTERN = re.compile(rb"WARC-Target-URI: ?", re.IGNORECASE)


def write_warc(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write each page (page_id, url, html) as a resource record and return a manifest (file, n_records, n_bytes).

    Each record is a separate gzip member. Each task writes its own partition and names completed files by content
    hash, so task retries are idempotent. `captured_at` is the record timestamp in UTC. Null html is written as an
    empty body and a null url as `about:blank`. Rows are not deduplicated, and other columns are ignored.
    """
    uri = quote(qualify_path(pages.sparkSession, directory), safe="/:@")
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = (
            _build_gzip_record(**page, date=date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_record in records:
            fs.create_dir(root)
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            digest = hashlib.sha256()
            record_count = 0
            with fs.open_output_stream(temp_path, compression=None) as out:
                for record in chain([first_record], records):
                    out.write(record)
                    digest.update(record)
                    record_count += 1
                    if (size := out.tell()) >= file_bytes:
                        break
            filename = f"{digest.hexdigest()[:32]}.warc.gz"
            fs.move(temp_path, f"{root}/{filename}")
            yield pa.record_batch(
                {"file": [filename], "n_records": [record_count], "n_bytes": [size]}
            )

    records_df = pages.select(
        concat_ws("/", "page_id", monotonically_increasing_id()).alias("identity"),
        coalesce("url", lit("about:blank")).cast("binary").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("html"),
    )
    return materialize(
        records_df.mapInArrow(
            write_partition, "file string, n_records long, n_bytes long"
        )
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the non-empty WARC files under a directory as file (relative path), uri and size.

    Returns an empty DataFrame if the directory does not exist.
    """
    if not exists(spark, directory):
        return create_empty_df(spark, "file string, uri string, size long")
    files_df = spark.read.load(
        directory,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    relative_path = substr(path, lit(len(qualify_path(spark, directory)) + 2))
    return files_df.select(relative_path, "_metadata.file_path", "length").toDF(
        "file", "uri", "size"
    )


def hash_records(
    spark: SparkSession, directory: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return a `RECORD_SCHEMA` row for each WARC record under a directory, with the SHA-256 of its stored bytes.

    A record spans from one recognisable start marker to the next, regardless of the length in its header. Every
    byte therefore belongs to exactly one record, corruption stays local, and files of any size can be read in
    splits with little memory. A record with a corrupt start marker is merged into the previous record.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = {
            "file": pa.string(),
            "offset": pa.int64(),
            "length": pa.int64(),
            "digest": pa.binary(),
        }
        record_type = pa.struct(fields | {"target_uri": pa.string()})
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, path = FileSystem.from_uri(split["uri"])
            with fs.open_input_file(path) as file:
                records = _iter_split_records(
                    file,
                    path.endswith(".gz"),
                    split["start"],
                    split["start"] + split_bytes,
                )
                rows = pa.array(
                    [(split["file"], *record) for record in records], record_type
                )
            yield pa.RecordBatch.from_struct_array(rows)

    split_offsets = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits_df = (
        list_files(spark, directory)
        .filter("size > 0")
        .withColumn("start", split_offsets)
    )
    return repartition_by_keys(splits_df, ["file", "start"]).mapInArrow(
        read_splits, RECORD_SCHEMA
    )


def _build_gzip_record(identity: str, url: bytes, html: bytes, date: str) -> bytes:
    target_uri = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {identity}')}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(html)}\r\n\r\n"
    )
    return zlib.compress(header.encode() + html + b"\r\n\r\n", level=1, wbits=31)


def _iter_split_records(
    file: pa.NativeFile, gzipped: bool, start: int, stop: int
) -> Iterator[tuple]:
    """Yield the offset, length, digest and target URI of each record that starts within `start:stop`."""
    size = file.size()
    record_start = None
    target_uri = None
    digest = hashlib.sha256()
    for position in range(start, size, _READ_BYTES):
        data = file.read_at(min(_READ_BYTES + _HEADER_BYTES, size - position), position)
        consumed = 0
        for offset, next_target_uri in _find_record_starts(
            file, gzipped, position, data
        ).items():
            if record_start is not None:
                digest.update(data[consumed:offset])
                yield record_start, position + offset - record_start, digest.digest(), target_uri
            if position + offset >= stop:
                return
            record_start = position + offset
            target_uri = next_target_uri
            digest = hashlib.sha256()
            consumed = offset
        if record_start is None and position + _READ_BYTES >= stop:
            return
        digest.update(data[consumed:_READ_BYTES])
    if record_start is not None:
        yield record_start, size - record_start, digest.digest(), target_uri


def _find_record_starts(
    file: pa.NativeFile, gzipped: bool, position: int, data: bytes
) -> dict[int, str | None]:
    """Map each record's start offset within `data` (read at `position`) to its target URI, in offset order."""
    starts = {0: None} if position == 0 else {}
    for match in (_GZIP_START_PATTERN if gzipped else _WARC_START_PATTERN).finditer(
        data
    ):
        head = data[match.start() : match.start() + _HEADER_BYTES]
        if match.start() < _READ_BYTES and (
            not gzipped or _WARC_START_PATTERN.match(next(_inflate([head], 16), b""))
        ):
            offsets = range(
                position + match.start() + len(head), file.size(), _HEADER_BYTES
            )
            chunks = chain(
                [head],
                (
                    file.read_at(min(_HEADER_BYTES, offsets.stop - pos), pos)
                    for pos in offsets
                ),
            )
            starts[match.start()] = _target(
                _inflate(chunks, _INFLATE_BYTES) if gzipped else chunks
            )
    return starts


def _target(chunks: Iterable[bytes]) -> str | None:
    """Parse a record's full target URI.

    Returns None if the header ends, is truncated or runs into the next record before the URI is read.
    """
    line, is_first_line = bytearray(), True
    for fragment in (
        fragment for chunk in chunks for fragment in chunk.splitlines(keepends=True)
    ):
        line += fragment
        uri_match = _TARGET_URI_PATTERN.match(line)
        if line.endswith(b"\r\n"):
            if uri_match:
                return line[uri_match.end() : -2].decode(errors="replace")
            if line == b"\r\n" or (
                not is_first_line and _WARC_START_PATTERN.search(line)
            ):
                break
            line, is_first_line = bytearray(), False
        elif not uri_match:
            # Only the start and end of other lines are needed, and a corrupt line can be as long as the file.
            del line[_LINE_END_BYTES:-_LINE_END_BYTES]
    return None


def _inflate(compressed_chunks: Iterable[bytes], chunk_size: int) -> Iterator[bytes]:
    """Decompress one gzip member in chunks of at most `chunk_size` bytes, stopping silently on corrupt data."""
    decompressor = zlib.decompressobj(wbits=31)
    with suppress(zlib.error):
        for data in compressed_chunks:
            while not decompressor.eof and (
                chunk := decompressor.decompress(data, chunk_size)
            ):
                yield chunk
                data = decompressor.unconsumed_tail
            if decompressor.eof:
                return
