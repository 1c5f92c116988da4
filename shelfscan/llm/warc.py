"""Write pages as WARC 1.1 archives and read archives of any size in parallel.

Each record is a separate gzip member. A read task is assigned a byte range of a file, finds the first member in it,
and reads every record that starts in the range, even if it ends beyond it. Archives must be on storage that is shared
by all executors and supported by Arrow.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha1, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscan.llm.tables import low_disk_usage, text_or_empty
from shelfscan.operators.joins import skew_join
from shelfscan.operators.sizes import broadcast_if_small
from shelfscan.sources import paths
from shelfscan.sources.scratch import materialize

# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 8 * 2**20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# An archive nested in a payload can look like valid members if deflate stores it uncompressed. A stored block holds
# at most this many bytes, so a longer chain of members must belong to the outer file.
_STORED_BLOCK_BYTES = 65_535

_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 2**22

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when there is no complete, valid record at an offset where one is expected."""


class _GzipMember(NamedTuple):
    fields: dict[str, str]
    block: bytes
    end: int


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Map Hadoop's s3a scheme to Arrow's s3 scheme.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="%/:@=+,;&")))


def _record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest.hex()} {url!r}').urn}>"
    )


def _encode_target_uri(url: str | None) -> str | None:
    return (
        None
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha1(payload).digest()
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
    warc_header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], stem: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to a hidden temporary file, then move it to its final path once complete."""
    uri = f"{stem}-{TaskContext.get().partitionId():05d}.warc.gz"
    file_system, path = _resolve_uri(uri)
    output_dir, n_records = path.rpartition("/")[0], 0
    temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(output_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        for batch in batches:
            for page in batch.to_pylist():
                stream.write(
                    zlib.compress(_serialize_record(page, date), level, _GZIP_FORMAT)
                )
            n_records += len(batch)
        length = stream.tell()
    file_system.move(temp_path, path)
    yield pa.record_batch({"path": [uri], "length": [length], "n_records": [n_records]})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one record per page to new archives in `output_dir` and return their `path`, `length` and `n_records`.

    `date` is the capture timestamp, e.g. `2025-06-01T00:00:00Z`. The payload is the UTF-8 HTML, or empty if null.
    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the greatest (`page_id`, `url`) becomes
    the response record and the others become revisit records. Nulls sort lowest, and duplicate rows produce duplicate
    records. A null id or URL is omitted from the header, and spaces and control characters in URLs are
    percent-encoded. Even a very large page is a single record, held fully in memory by both writer and reader. Empty
    input produces no archives, and other columns are ignored.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256: the format records SHA-1, but that is vulnerable to crafted collisions.
    hashed_payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    page_key = struct("page_id", "url")
    groups = hashed_payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    stem = f"{paths.qualify_path(spark, output_dir)}/pages-{uuid.uuid4().hex[:12]}"
    with low_disk_usage(spark):
        originals = groups.agg(
            F.max(page_key).alias("original"), count("*").alias("count")
        ).where("count > 1")
        records = hashed_payloads.join(
            broadcast_if_small(materialize(originals, "originals")), "digest", "left"
        ).select(
            "page_id",
            "url",
            "payload",
            when(page_key != col("original"), col("original")).alias("original"),
        )
        write_partition = partial(_write_part, stem=stem, date=date, level=level)
        return materialize(
            records.mapInArrow(
                write_partition, "path string, length bigint, n_records bigint"
            ),
            "archives",
        )


class _ArchiveReader:
    """Buffered reader for the gzip members of an open archive."""

    def __init__(self, file: pa.NativeFile, uri: str):
        self._file = file
        self._uri = uri
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def _read(self, offset: int, n_bytes: int) -> bytes:
        if offset < self._buffer_start or min(
            offset + n_bytes, self._size
        ) > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(max(n_bytes, _READ_BYTES), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + n_bytes
        ]

    def member_at(self, offset: int) -> _GzipMember:
        """Decode the member at `offset`, validating its CRC, WARC header and declared content length."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        parts = []
        end = offset
        try:
            while not decompressor.eof and (
                compressed := self._read(end, _INFLATE_BYTES)
            ):
                parts.append(decompressor.decompress(compressed))
                end += len(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"{self._uri} at byte {offset}: {error}"
            ) from error
        header, _, body = b"".join(parts).partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        is_complete = decompressor.eof and fields.get("content-length") == str(
            len(body) - len(_BLANK_LINE)
        )
        if not (is_complete and version.startswith("WARC/") and "warc-type" in fields):
            raise CorruptArchiveError(
                f"{self._uri} at byte {offset}: the member is not one whole WARC record"
            )
        return _GzipMember(
            fields, body[: -len(_BLANK_LINE)], end - len(decompressor.unused_data)
        )

    def check_chain(self, offset: int) -> None:
        """Raise unless consecutive valid members from `offset` reach EOF or span more than one stored block."""
        limit = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < limit:
            offset = self.member_at(offset).end

    def first_member(self, start: int, end: int) -> int | None:
        """Return the offset of the first top-level record that starts in the range, or None if there is none."""
        for block_start in range(start, end, _READ_BYTES):
            block = self._read(
                block_start, min(_READ_BYTES, end - block_start) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(_GZIP_MAGIC, block):
                try:
                    self.check_chain(block_start + match.start())
                except CorruptArchiveError:
                    continue
                return block_start + match.start()
        return None


def _member_to_row(uri: str, offset: int, member: _GzipMember) -> dict:
    fields = member.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "path": uri,
        "offset": offset,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "payload": member.block.partition(_BLANK_LINE)[2] if is_http else member.block,
    }


def _records_in_range(uri: str, start: int, end: int) -> Iterator[dict]:
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as file:
        reader = _ArchiveReader(file, uri)
        offset = reader.first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end:
            member = reader.member_at(offset)
            yield _member_to_row(uri, offset, member)
            offset = member.end
        # Validate ahead: the next split would mistake corruption at its start for the middle of a record and skip it.
        reader.check_chain(offset)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for row in _records_in_range(split["path"], split["start"], split["end"]):
            rows.append(row)
            buffered_bytes += len(row["payload"]) + len(row["path"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` and `length` of the `.warc.gz` files in `input_dir` without opening them."""
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("path"), "length")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every record in `archives` (`path`, `length`) exactly once, in splits of `split_bytes`.

    Each row has `path`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, `date`, `page_id` and `payload`
    (the record block without any HTTP header). Corrupt data raises `CorruptArchiveError` in the task.
    """
    splits = archives.where("length > 0").selectExpr(
        "path",
        "length",
        f"explode(sequence(0L, length - 1, {split_bytes:d}L)) AS start",
    )
    splits = splits.selectExpr(
        "path", "start", f"least(start + {split_bytes:d}, length) AS end"
    )
    total_bytes = archives.select(F.sum("length")).first()[0] or 0
    n_partitions = total_bytes // max(split_bytes, _READ_BYTES) + 1
    return splits.repartitionByRange(n_partitions, "path", "start").mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. The size and
    hex SHA-1 digest are computed from the payload as read. A revisit inherits both from the response it references,
    with that response's page id as `refers_to`; all three are null if the response is missing from `records`.
    """
    payload_stats = [
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    ]
    captures = records.where("record_type IN ('response', 'revisit')")
    index = materialize(
        captures.select(
            "page_id", "url", "record_type", "record_id", "refers_to", *payload_stats
        ),
        "index",
    )
    responses = index.where("record_type = 'response'")
    revisits = index.where("record_type = 'revisit'")
    originals = responses.selectExpr(
        "record_id AS named", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    resolved = revisits.selectExpr(
        "page_id", "url", "record_type", "refers_to AS named"
    )
    resolved = skew_join(resolved, originals.distinct(), "named")
    combined = resolved.unionByName(
        responses.drop("refers_to"), allowMissingColumns=True
    )
    return combined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
