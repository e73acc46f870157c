"""Read and write WARC 1.1 archives as seekable Zstandard bundles with deduplicated payloads.

Each task groups its records into independent frames and appends a seek table to each bundle. A Parquet index maps every
record id to its bundle, frame and offset within that frame, so a record lookup reads only one frame.

    <folder>/bundles/<sha1 of the file>.warc.zst
    <folder>/index/

Bundles are content-addressed and published by rename, so task retries are idempotent. Spark commits the index, and
only indexed records are part of the archive. Tasks access the folder through PyArrow filesystems.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tacitrec.core.scratch import stage_table
from tacitrec.llm.lookups import LookupTable
from tacitrec.llm.seekable import SeekableReader, build_seek_table
from tacitrec.llm.texts import iter_text_chunks

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)

# Constants defined by the WARC standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"


@dataclass(frozen=True)
class BundleConfig:
    """Settings for packing records into frames and bundles.

    Attributes:
        frame_bytes: uncompressed size at which a frame is closed. Smaller frames seek faster but compress worse.
        bundle_bytes: compressed size at which a bundle is closed.
        least_revisit_bytes: minimum payload size for deduplication. Smaller payloads are always stored in full.
    """

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 26
    least_revisit_bytes: int = 0
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    bundling: BundleConfig = BundleConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with one record per row, storing duplicate payloads as revisit records.

    Among duplicates, the row with the largest id stores the payload. Null ids rank lowest, and ties go to the larger
    record id. Fully duplicated rows produce duplicate records. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and invalid URL characters are percent-encoded. Payloads are never split across frames. Empty input
    produces an empty archive. Other columns are ignored.
    """
    records = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        make_valid_utf8(url_column).alias("url"),
        coalesce(col(html_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    records = records.withColumn("record_id", _record_id("page_id", "url", "digest"))
    candidates = records.where(length("payload") >= bundling.least_revisit_bytes)
    groups = candidates.groupBy("digest").agg(
        F.max(struct("page_id", "record_id")).alias("original"), count("*")
    )
    duplicate_digests = groups.where("`count(1)` > 1").selectExpr(
        "digest", "original.record_id AS original_id"
    )
    records = LookupTable.of(duplicate_digests, "originals").onto(
        records, "digest", "left"
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundle_dir = _get_bundle_dir_uri(pages.sparkSession, folder)
    index = records.mapInArrow(
        partial(_write_bundles, bundle_dir, bundling, date),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(posixpath.join(folder, "index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``bundle`` and ``frame``, and its ``offset`` and ``length`` in that frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        posixpath.join(folder, "index")
    )


def read_records(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose ``record_id`` is in ``record_ids``, skipping unneeded frames.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, and either a response's
    ``payload``, which is verified against its digest, or the ``original_id`` that a revisit references.
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    # Index rows are far smaller than the records they reference, so Spark must not coalesce these partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_index = (
        index.drop("record_id")
        .repartition(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
    )
    return sorted_index.mapInArrow(
        partial(_read_frames, _get_bundle_dir_uri(spark, folder)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id``, full ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per record.

    A revisit takes ``refers_to`` and its size from the response it references, if that response is in ``records``.
    """
    headers = records.withColumn("size", length("payload").cast("bigint")).drop(
        "payload", "url"
    )
    headers = stage_table(headers, "record-headers").table
    referenced_ids = (
        headers.where("original_id IS NOT NULL")
        .selectExpr("original_id AS record_id")
        .distinct()
    )
    originals = headers.join(referenced_ids, "record_id", "left_semi").selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "size AS original_size"
    )
    revisits = LookupTable.of(originals.distinct(), "originals").onto(
        headers.where("size IS NULL"), "original_id", "left"
    )
    resolved = headers.where("size IS NOT NULL").unionByName(
        revisits, allowMissingColumns=True
    )
    size_expr = "coalesce(size, original_size) AS payload_bytes"
    return resolved.selectExpr(
        "page_id", size_expr, "payload_digest", "record_type", "refers_to"
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID from the given columns, so record ids are stable across task retries."""
    hex_digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _get_bundle_dir_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the bundle directory, so PyArrow and Spark resolve the same location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder, "bundles")
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def _serialize_record(row: dict, date: str) -> bytes:
    is_revisit = row["original_id"] not in (None, row["record_id"])
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(row["payload"])
    )
    block = http_header + _BLANK_LINE + (b"" if is_revisit else row["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{row['original_id']}>" if is_revisit else None,
        "WARC-Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "original_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }


# A frame's uncompressed content and the index entries for its records.
_Frame = tuple[bytearray, list[dict]]


def _iter_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int, date: str
) -> Iterator[_Frame]:
    content, entries = bytearray(), []
    for batch in batches:
        for row in chain.from_iterable(
            batch[chunk].to_pylist() for chunk in iter_text_chunks(batch["payload"])
        ):
            record = _serialize_record(row, date)
            entries.append(
                {
                    "record_id": row["record_id"],
                    "offset": len(content),
                    "length": len(record),
                }
            )
            content += record
            if len(content) >= frame_bytes:
                yield content, entries
                content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    folder: str, bundling: BundleConfig, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frames = _iter_frames(batches, bundling.frame_bytes, date)
    for first_frame in frames:
        yield _write_bundle(folder, bundling, chain([first_frame], frames))


def _write_bundle(
    folder: str, bundling: BundleConfig, frames: Iterable[_Frame]
) -> pa.RecordBatch:
    """Write frames until the bundle is full, and return the index entries for its records."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    temp_path = posixpath.join(path, f"_draft-{uuid.uuid4().hex}")
    compressor = zstandard.ZstdCompressor(bundling.level, write_checksum=True)
    sizes, index, digest = [], [], hashlib.sha1()
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        for content, entries in frames:
            compressed = compressor.compress(content)
            file.write(compressed)
            digest.update(compressed)
            index.append(
                pa.RecordBatch.from_pylist(
                    [{**entry, "frame": len(sizes)} for entry in entries], _INDEX_SCHEMA
                )
            )
            sizes.append((len(compressed), len(content)))
            if file.tell() >= bundling.bundle_bytes:
                break
        file.write(build_seek_table(sizes))
    filename = f"{digest.hexdigest()}.warc.zst"
    filesystem.move(temp_path, posixpath.join(path, filename))
    entries = pa.concat_batches(index)
    return entries.set_column(
        _INDEX_SCHEMA.get_field_index("bundle"),
        "bundle",
        pa.repeat(filename, len(entries)),
    )


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(posixpath.join(path, bundle)) as file:
            reader = SeekableReader(file)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                records = [
                    _parse_record(
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
