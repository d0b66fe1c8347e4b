"""Read and write web pages as WARC archives compressed with a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame containing a dictionary trained on the file's own records.
Each record is a separate frame, which allows random access by offset while the dictionary captures shared markup.

Tasks stream the archives through Arrow file systems because Spark's writers cannot set file names. Spark then commits
the archive listing, and a manifest is written last to mark the directory as complete.
"""

from __future__ import annotations

import io
import math
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, sha2, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from moodstream.llm.batches import batches_to_rows
from moodstream.llm.frames import text_or_empty, total_bytes
from moodstream.operators.skew import aggregate_for_skew_join
from moodstream.session import distribute_package
from moodstream.sources import artefacts
from moodstream.sources.folders import Folder

ARTEFACT_KIND = "complete set of archives"
LISTING_FILE = "archives.parquet"
LISTING_SCHEMA = "name string, n_records long"
SUFFIX = ".warc.zst"
# Zstandard and WARC format constants.
SKIPPABLE_HEADER = struct.Struct("<II")
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 1 << 20
SAMPLED_RECORD_BYTES = 16 << 10
MIN_TRAINING_SAMPLES = 8  # Minimum required by the Zstandard dictionary trainer
MIN_ARCHIVE_BYTES = 4 << 20
BUFFER_BYTES = 4 << 20
READ_CHUNK_BYTES = 16 << 10
RECORD_BATCH_BYTES = 8 << 20
RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("page_id", pa.int64()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


class _Page(NamedTuple):
    """A page to write or, if ``refers_to`` is set, a marker flagging the matching rows that follow as revisits."""

    page_id: int | None
    digest: str
    refers_to: int | None
    url: str | None
    payload: bytes | None


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a response and the
    others are revisits of it. Smaller payloads are always responses. Pages are hash-partitioned into archives
    of at most roughly ``archive_bytes`` uncompressed, with enough partitions to use all cores. Files are committed
    atomically, and task retries are idempotent.

    Null html becomes an empty payload, long html is never truncated, and a null url becomes ``about:blank``. A page
    with a null id is a response that no revisit refers to. Duplicate rows are all written, with the same record type.
    Other columns are ignored regardless of their names. Empty input produces no archives.
    """
    spark = pages.sparkSession
    output_dir = Folder(pages.sparkSession, path)
    distribute_package(spark)
    output_dir.create_new()
    uri = output_dir.uri
    n_bytes = total_bytes(pages, "html")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // MIN_ARCHIVE_BYTES
    )
    n_archives = max(1, parallelism, math.ceil(n_bytes / archive_bytes))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _serialise_records(map(_Page._make, batches_to_rows(batches)), date)
        if first_record := next(records, None):
            (fs, root), name = (
                _resolve_file_system(uri),
                f"{TaskContext.get().partitionId():08d}{SUFFIX}",
            )
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=BUFFER_BYTES
            ) as archive:
                n_records = compress_records(
                    chain([first_record], records), archive, level
                )
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"name": [name], "n_records": [n_records]})

    df = _with_payload_metadata(pages).unionByName(
        _find_revisits(_with_payload_metadata(pages), min_revisit_bytes),
        allowMissingColumns=True,
    )
    partition_key = xxhash64("page_id", "digest")
    partitioned_df = df.select(*_Page._fields).repartition(n_archives, partition_key)
    sorted_df = partitioned_df.sortWithinPartitions(
        partition_key, "page_id", "digest", desc("refers_to"), "url"
    )
    sorted_df.mapInArrow(write_partition, LISTING_SCHEMA).hint(
        "rebalance"
    ).write.parquet(f"{path}/{LISTING_FILE}")
    artefacts.publish(spark, path, ARTEFACT_KIND, {"captured_at": date})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_archives`` as one row per record. Each archive is streamed by a single task.

    ``archive`` and ``offset`` locate the record's frame. ``payload_bytes`` and ``payload_digest`` are the
    declared size and digest of the full payload; ``payload`` is the stored content, which is null for a revisit.
    A partially written directory is rejected. A missing file, a missing record or a corrupt frame fails the job.
    """
    artefacts.read(spark, path, ARTEFACT_KIND)
    distribute_package(spark)
    uri = Folder(spark, path).uri
    listing = spark.read.schema(LISTING_SCHEMA).parquet(f"{path}/{LISTING_FILE}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), buffer, n_bytes = _resolve_file_system(uri), [], 0
        for name, n_remaining in batches_to_rows(batches):
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{name}"), BUFFER_BYTES
            ) as archive:
                for offset, record in decompress_records(archive):
                    buffer.append(
                        {
                            "archive": f"{uri}/{name}",
                            "offset": offset,
                            **_parse_record(record),
                        }
                    )
                    n_bytes, n_remaining = n_bytes + len(record), n_remaining - 1
                    if n_bytes > RECORD_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                        buffer, n_bytes = [], 0
            if n_remaining:
                raise ValueError(
                    f"{name} does not hold the number of records that were written to it."
                )
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    return listing.repartition(max(1, listing.count())).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def compress_records(
    records: Iterable[bytes], archive: BinaryIO, level: int = 3
) -> int:
    """Write a dictionary trained on the first records, then every compressed record. Return the record count."""
    records = iter(records)
    buffer = []
    sampled_bytes = 0
    buffered_bytes = 0
    while (
        sampled_bytes < SAMPLE_BYTES
        and buffered_bytes < RECORD_BATCH_BYTES
        and (record := next(records, None))
    ):
        buffer.append(record)
        sampled_bytes = sampled_bytes + min(len(record), SAMPLED_RECORD_BYTES)
        buffered_bytes = buffered_bytes + len(record)
    if not buffer:
        return 0
    dictionary = _train_dictionary(
        [record[:SAMPLED_RECORD_BYTES] for record in buffer], level
    )
    compressed_dict = zstandard.ZstdCompressor(level).compress(dictionary.as_bytes())
    archive.write(
        SKIPPABLE_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    n_records = 0
    for record in chain(buffer, records):
        archive.write(compressor.compress(record))
        n_records += 1
    return n_records


def decompress_records(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the frame offset and decompressed bytes of each record in an open archive."""
    decompressor = zstandard.ZstdDecompressor()
    while header := archive.read(SKIPPABLE_HEADER.size):
        magic, size = SKIPPABLE_HEADER.unpack(header.ljust(SKIPPABLE_HEADER.size))
        if magic in SKIPPABLE_MAGICS:
            content = archive.read(size)
            if magic == DICTIONARY_FRAME_MAGIC:
                if content.startswith(zstandard.FRAME_HEADER):
                    content = (
                        zstandard.ZstdDecompressor().decompressobj().decompress(content)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            continue
        frame = decompressor.decompressobj()
        start = archive.tell() - len(header)
        chunks = [frame.decompress(header)]
        while not frame.eof:
            if not (chunk := archive.read(READ_CHUNK_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {start}."
                )
            chunks.append(frame.decompress(chunk))
        archive.seek(-len(frame.unused_data), io.SEEK_CUR)
        yield start, b"".join(chunks)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _with_payload_metadata(pages: DataFrame) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    return pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        length(payload).cast("long").alias("size"),
        sha2(payload, 256).alias("digest"),
    )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, digest, refers_to`` per revisit. Only digests are compared, so payloads are shuffled once."""
    candidates = (
        pages.where(col("size") >= min_revisit_bytes)
        .select("page_id", "digest")
        .distinct()
    )
    originals = aggregate_for_skew_join(
        candidates, "digest", F.min("page_id").alias("refers_to")
    )
    return candidates.join(originals, "digest").where(col("page_id") > col("refers_to"))


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating the samples if there are too few for the trainer."""
    samples = samples * math.ceil(MIN_TRAINING_SAMPLES / len(samples))
    size = max(1024, min(DICTIONARY_BYTES, sum(map(len, samples)) // 10))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _serialise_records(pages: Iterable[_Page], date: str) -> Iterator[bytes]:
    revisit_targets = {}
    for page in pages:
        if page.refers_to is None:
            yield _serialise_record(
                page, revisit_targets.get((page.page_id, page.digest)), date
            )
        else:
            revisit_targets = {(page.page_id, page.digest): page.refers_to}


def _serialise_record(page: _Page, refers_to: int | None, date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}"
    is_revisit = refers_to is not None
    block = http_header.encode() + BLANK_LINE + (b"" if is_revisit else page.payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or "about:blank", URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, page.digest) if is_revisit else None,
        "Page-ID": page.page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    block = body[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = _split_header(block) if is_http else ({}, block)
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "page_id": _get_int_field(fields, "page-id"),
        "refers_to": _get_int_field(fields, "refers-to-page-id"),
        "payload_bytes": (
            _get_int_field(http_fields, "content-length")
            if is_revisit
            else len(payload)
        ),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
        "payload": None if is_revisit else payload,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
