"""Write web pages as WARC 1.1 archives and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore only lists the candidate records in its split, along with the offset where the next
record must begin. Pointer jumping from offset 0, first within splits and then across them, identifies
the chain of real records. Each split is then read from its first offset on that chain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph.llm.frames import (
    discard,
    explode_slices,
    broadcast_if_small,
    slice_count,
    snapshot,
    text_bytes,
)
from kithgraph.sources.files import publish_directory, resolve_hadoop_path

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
RECORD_SCHEMA = "path string, offset long, headers map<string,string>, http_headers map<string,string>, payload binary"
READABLE_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")

_RECORD_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_MAGIC = re.compile(re.escape(GZIP_MAGIC))
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in upper-case base32, the format used for WARC digests."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(
            F.concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive the id of its original response without a lookup."""
    md5_hex = F.md5(F.concat_ws(" ", F.col(id_col).cast("string"), "digest"))
    return F.regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize header lines and the trailing blank line as bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", F.lit(first_line + "\r\n"), *lines, F.lit("\r\n")).cast(
        "binary"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory, one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response and the others as revisits of it. Ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID``
    fields. Only digests are shuffled, unless there are too many duplicated payloads to broadcast.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and line breaks in a url are
    percent-encoded. Duplicate rows produce identical records. A page with a null id has no ``Page-ID`` and is
    never the target of a revisit. Pages are never split across records, an empty input produces an archive
    with no records, and other columns are ignored. The directory is published atomically.
    """
    payloads = pages.select("page_id", "url", text_bytes("html")).withColumn(
        "digest", base32_sha1(F.col("html"))
    )
    originals = snapshot(
        payloads.where(F.length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = F.col("original_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original_id")
    )
    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("html"),
        },
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "html"))
    uri = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": (date or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original_id")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original_id")),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.length("block"),
    }
    blocks = payloads.join(broadcast_if_small(originals), "digest", "left").withColumn(
        "block", block
    )
    records = blocks.select(
        F.concat(_header("WARC/1.1", fields), "block").cast("string")
    )
    publish_directory(
        pages.sparkSession,
        output_dir,
        lambda staging_dir: records.write.text(
            staging_dir, "none", RECORD_END.decode()
        ),
    )
    discard(originals)


class _FileSplit:
    """A byte range of an archive, buffered in memory. Reads may extend past the end of the range."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._compressed = (
            file.read_at(min(len(GZIP_MAGIC), self._size), 0) == GZIP_MAGIC
        )
        self._held = file.read_at(min(end + (1 << 16), self._size) - start, start)

    def _read(self, offset: int, length: int) -> bytes:
        length = max(0, min(length, self._size - offset))
        if offset + length <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + length]
        return self._file.read_at(length, offset) if length else b""

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for everything in the range that looks like a complete record."""
        for match in (_MEMBER_MAGIC if self._compressed else _RECORD_MAGIC).finditer(
            self._held
        ):
            offset = self._start + match.start()
            if offset < self._end and (next_offset := self.successor(offset)):
                yield offset, next_offset

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or ``None`` if no complete record starts there."""
        if self._compressed:
            return self._inflate(offset, None)
        read_size = 1 << 11
        while header_match := _HEADER_LINES.match(
            buffer := self._read(offset, read_size)
        ):
            if buffer.startswith(b"\r\n", header_match.end()):
                length_match = _CONTENT_LENGTH.search(buffer, 0, header_match.end())
                block_end = length_match and offset + header_match.end() + 2 + int(
                    length_match[1]
                )
                return (
                    block_end + 4
                    if length_match and self._read(block_end, 4) == RECORD_END
                    else None
                )
            if len(buffer) < read_size or b"\n" in buffer[header_match.end() :]:
                break
            read_size *= 4
        return None

    def _inflate(self, offset: int, parts: list[bytes] | None) -> int | None:
        """Return the end offset of the gzip member at ``offset``, appending its content to ``parts`` if given."""
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof and (chunk := self._read(offset, 1 << 14)):
            try:
                content = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if parts is not None:
                parts.append(content)
            offset += len(chunk)
        return offset - len(decompressor.unused_data) if decompressor.eof else None

    def record(self, offset: int) -> tuple[bytes, int] | None:
        """Return the bytes of the record at ``offset`` and the next offset, or ``None`` if it is invalid."""
        if not self._compressed:
            next_offset = self.successor(offset)
            return next_offset and (
                self._read(offset, next_offset - offset),
                next_offset,
            )
        parts: list[bytes] = []
        next_offset = self._inflate(offset, parts)
        content = b"".join(parts)
        return (
            (content, next_offset)
            if next_offset and _RECORD_MAGIC.match(content)
            else None
        )


@contextmanager
def _open_split(path: str, start: int, end: int) -> Iterator[_FileSplit]:
    file_system, location = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
    )
    with file_system.open_input_file(location) as file:
        yield _FileSplit(file, start, end)


def _find_candidate_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record with its ``successor`` and ``exit`` offsets.

    ``exit`` is the first offset on the candidate's chain that is not a candidate in the same split.
    """
    for path, size, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with _open_split(path, start, end) as split:
            offsets, successors = (
                np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
            )
        successor_idx = np.minimum(
            np.searchsorted(offsets, successors), len(offsets) - 1
        )
        tail_idx = np.where(
            offsets[successor_idx] == successors, successor_idx, np.arange(len(offsets))
        )
        while not np.array_equal(next_tail_idx := tail_idx[tail_idx], tail_idx):
            tail_idx = next_tail_idx
        paths = pa.repeat(path, len(offsets))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "exit": successors[tail_idx],
            }
        )


def _fields(header: bytes) -> list[tuple[str, str]]:
    """Parse the fields after a header's first line, lower-casing names and keeping the first value of each."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), value.strip(" \t"))
    return list(fields.items())


def _parse_record(record: bytes) -> dict:
    header, _, block = record.partition(RECORD_END)
    headers = _fields(header)
    http_headers = None
    payload = block.removesuffix(RECORD_END)
    if dict(headers).get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
        http_headers = _fields(http_header)
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


def _read_chain(path: str, offset: int, end: int, strict: bool) -> Iterator[dict]:
    """Yield the records from a verified offset to the end of its split."""
    with _open_split(path, offset, end) as split:
        while offset < end and (result := split.record(offset)):
            yield {"path": path, "offset": offset, **_parse_record(result[0])}
            offset = result[1]
    if strict and offset < end:
        raise ValueError(f"{path} has no whole WARC record at offset {offset}.")


def _find_split_entry_offsets(
    files: DataFrame, split_bytes: int, split_count: int, max_splits_per_file: int
) -> DataFrame:
    """Return ``(path, offset)`` wherever the record chain from offset 0 enters a split, ends or breaks."""
    splits = files.withColumn("split", explode_slices(F.col("splits"))).selectExpr(
        "path",
        "size",
        f"split * {split_bytes} AS start",
        f"least((split + 1) * {split_bytes}, size) AS end",
    )
    file_starts = files.select("path", F.lit(0).cast("long").alias("offset"))
    candidates = snapshot(
        splits.repartition(split_count).mapInArrow(
            _find_candidate_records,
            "path string, offset long, successor long, exit long",
        )
    )
    targets = file_starts.union(candidates.rows.select("path", "exit")).distinct()
    pointers = candidates.rows.join(targets, ["path", "offset"], "left_semi").select(
        "path", "offset", "exit"
    )
    state = snapshot(pointers.withColumn("reached", F.col("offset") == 0))
    discard(candidates)
    for _ in range((max_splits_per_file - 1).bit_length()):
        pointers = state.rows
        next_pointers = pointers.select(
            "path", F.col("offset").alias("exit"), F.col("exit").alias("beyond")
        )
        advanced_pointers = pointers.join(
            next_pointers, ["path", "exit"], "left"
        ).selectExpr("path", "offset", "coalesce(beyond, exit) AS exit", "reached")
        reached_offsets = pointers.where("reached").selectExpr(
            "path", "exit AS offset", "NULL AS exit", "reached"
        )
        merged = (
            advanced_pointers.union(reached_offsets)
            .groupBy("path", "offset")
            .agg(F.max("exit").alias("exit"), F.max("reached").alias("reached"))
        )
        previous_state, state = state, snapshot(merged)
        discard(previous_state)
    return file_starts.union(
        state.rows.where("reached AND offset > 0").select("path", "offset")
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the WARC archives at ``path``, which may be uncompressed or gzipped per record.

    Each row has the file's ``path``, the record's ``offset``, its ``headers`` and ``http_headers`` as
    maps keyed by lower-cased name, and its ``payload`` (the record block without any HTTP header).
    Records embedded in payloads are not returned. A corrupt or truncated file fails the read, or, with
    ``strict=False``, is read up to the last complete record before the damage. Empty files yield no records.

    Executors seek in the files through PyArrow, so the path must use one of ``READABLE_SCHEMES``. Other
    schemes are rejected before any task starts. Azure blobs can be read via ``abfss``, but not ``wasbs``.
    """
    scheme = (
        urlsplit(path).scheme
        or resolve_hadoop_path(spark, path)[0].getUri().getScheme()
    )
    if scheme not in READABLE_SCHEMES:
        raise ValueError(
            f"Archives cannot be read from {scheme} paths, only from {', '.join(READABLE_SCHEMES)}."
        )
    file_sizes = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("path", F.col("length").alias("size"))
    )
    files = snapshot(
        file_sizes.withColumn("splits", slice_count(F.col("size"), split_bytes)),
        total=F.sum("splits"),
        most=F.max("splits"),
    )
    split_count = files.metrics["total"] or 1
    entry_offsets = _find_split_entry_offsets(
        files.rows, split_bytes, split_count, files.metrics["most"] or 1
    ).join(files.rows, "path")
    byte_ranges = entry_offsets.where("offset < size").selectExpr(
        "path", "offset", f"least((offset div {split_bytes} + 1) * {split_bytes}, size)"
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(
                list(_read_chain(*byte_range, strict)), arrow_schema
            )

    return byte_ranges.repartition(split_count).mapInArrow(read_ranges, schema)


def extract_pages(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, with the fields stored by :func:`write_archives`.

    For a response, ``payload_bytes`` and ``payload_digest`` are computed from the payload. For a
    revisit, they are read from the headers and ``payload`` is null.
    """
    headers = F.col("headers")
    is_revisit = F.col("headers")["warc-type"] == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].try_cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(base32_sha1(F.col("payload")))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
