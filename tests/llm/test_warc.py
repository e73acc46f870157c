"""Tests for WARC archives: round trips, standard Zstandard compatibility and random access."""

import io
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from tacitrec.llm import warc
from tacitrec.llm.queries import SCHEMAS
from tacitrec.llm.seekable import SeekableReader
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import prose, with_conflicting_columns

SMALL_BUNDLE_CONFIG = warc.BundleConfig(frame_bytes=2000, bundle_bytes=3000)


def write(spark, rows, folder, bundle_config=SMALL_BUNDLE_CONFIG):
    warc.write_archive(
        with_conflicting_columns(table(spark, rows, SCHEMAS["pages"]).coalesce(2)),
        folder,
        bundle_config,
    )


def test_round_trips_edge_case_pages_and_deduplicates_payloads(
    spark, folder, any_limits
):
    long_text = prose(0, 100_000, "fr")
    header_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        (1, "http://a/ é\r\nX: y", header_like_text),
        (2, None, None),
        (3, "u", ""),
        (4, "u", long_text),
        (5, "v", long_text),
    ]
    write(
        spark,
        [*pages, (None, "u", long_text), (6, "u", "x"), (6, "u", "x")],
        f"{folder} with blanks",
    )
    records_df = warc.read_records(spark, f"{folder} with blanks")
    assert collect_sorted_rows(
        records_df.filter("page_id IN (1, 2, 5)"), "page_id", "url", "payload"
    ) == [
        (1, "http://a/%20%C3%A9%0D%0AX:%20y", header_like_text.encode()),
        (2, "about:blank", None),
        (5, "v", long_text.encode()),
    ]
    assert collect_sorted_rows(
        warc.resolve_revisits(records_df).drop("payload_digest")
    ) == [
        (None, len(long_text.encode()), "revisit", 5),
        (1, len(header_like_text.encode()), "response", None),
        (2, 0, "revisit", 3),
        (3, 0, "response", None),
        (4, len(long_text.encode()), "revisit", 5),
        (5, len(long_text.encode()), "response", None),
        *[(6, 1, "response", None)] * 2,
    ]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, folder):
    write(
        spark,
        [(n, "u", "ab" * (1 + n // 2)) for n in range(4)],
        folder,
        warc.BundleConfig(least_revisit_bytes=4),
    )
    assert collect_sorted_rows(
        warc.read_records(spark, folder).filter("record_type = 'revisit'"), "page_id"
    ) == [(2,)]


def test_bundles_are_valid_zstandard_and_support_single_frame_reads(spark, folder):
    write(spark, [(n, f"http://a/{n}", prose(n)) for n in range(80)], folder)
    bundle_paths = list(Path(folder, "bundles").iterdir())
    reader = zstandard.ZstdDecompressor().stream_reader
    streams = (
        reader(io.BytesIO(path.read_bytes()), read_across_frames=True)
        for path in bundle_paths
    )
    assert (
        len(bundle_paths) > 2
        and sum(stream.read().count(b"WARC/1.1\r\n") for stream in streams) == 80
    )

    selected_df = warc.read_index(spark, folder).filter("frame = 1 AND offset > 0")
    index_entry = selected_df.first()
    with pa.OSFile(f"{folder}/bundles/{index_entry['bundle']}") as file:
        record = SeekableReader(file).frame(1)[index_entry["offset"] :][
            : index_entry["length"]
        ]
    assert (
        record.startswith(b"WARC/1.1\r\n")
        and index_entry["record_id"].encode() in record
    )

    # Deliberately corrupt the first frame of every bundle.
    for path in bundle_paths:
        path.write_bytes(bytes(20) + path.read_bytes()[20:])
    assert collect_sorted_rows(
        warc.read_records(spark, folder, selected_df), "record_id"
    ) == collect_sorted_rows(selected_df, "record_id")
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_records(spark, folder).collect()


def test_empty_input_writes_empty_archive(spark, folder):
    write(spark, [], folder)
    assert warc.resolve_revisits(warc.read_records(spark, folder)).collect() == []
