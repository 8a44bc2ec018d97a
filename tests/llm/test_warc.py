"""Test that WARC archives round-trip at any split size. All pages are synthetic and any corruption is deliberate."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from draftlens.llm import warc
from draftlens.llm.corpus import SCHEMAS
from draftlens.llm.warc_records import ByteRange, compress_record
from tests.builders import RUN_TIME, frame, rows_of
from tests.llm.builders import prose


def read_in_ranges(data, size):
    ranges = (
        ByteRange(pa.BufferReader(data), pos, min(pos + size, len(data)))
        for pos in range(0, len(data), size)
    )
    return [record.block for byte_range in ranges for record in byte_range.records()]


def test_pages_round_trip_with_revisits_referring_to_highest_id(
    spark, as_if_large, tmp_path
):
    rng = random.Random(1)
    htmls = [
        None,
        "",
        "a" * 999,
        "a" * 999,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(rng, 9_000),
        *["é" * 500] * 40,
    ]
    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)],
    )
    manifest = warc.write_archives(pages_df, str(tmp_path), RUN_TIME)
    (tmp_path / "shard-of-a-lost-attempt.warc.gz").write_bytes(b"half")
    records_df = warc.read_archives(
        spark, str(tmp_path), split_bytes=4_000
    ).checkpoint()
    assert (
        records_df.filter("record_type = 'revisit' AND payload IS NULL").count() == 39
    )

    columns = (
        warc.page_id("record_id"),
        "payload",
        "payload_bytes",
        "payload_digest",
        warc.page_id("refers_to"),
    )
    payloads = [(html or "").encode() for html in htmls]
    assert rows_of(warc.resolve_revisits(records_df).select(*columns)) == [
        (
            i,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            45 if 6 <= i < 45 else None,
        )
        for i, payload in enumerate(payloads)
    ]
    decompressed = b"".join(
        gzip.decompress((tmp_path / row.file).read_bytes())
        for row in manifest.collect()
    )
    assert decompressed.count(b"\r\nWARC-Date: 2026-03-02T06:00:00Z\r\n") == len(htmls)


def test_handles_edge_case_ids_and_urls_and_column_collisions(spark, tmp_path):
    rows = [
        (-1, None, "a"),
        (-1, None, "a"),
        (None, "u", "b"),
        (2, "http://é/ x\r\nWARC-Type: y", "c"),
    ]
    warc.write_archives(
        frame(spark, SCHEMAS["pages"], rows).withColumn("payload", lit(1)),
        str(tmp_path),
    )
    assert rows_of(warc.read_archives(spark, str(tmp_path)), "url", "record_type") == [
        ("http://%C3%A9/%20x%0D%0AWARC-Type:%20y", "response"),
        ("urn:x-page:-1", "response"),
    ]


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_archives(frame(spark, SCHEMAS["pages"], []), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


def test_reads_third_party_archive(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "a crawl+1.warc.gz").write_bytes(gzip.compress(record) * 3)
    records_df = warc.read_archives(
        spark, str(tmp_path), warc.list_archives(spark, str(tmp_path)), split_bytes=100
    )
    assert rows_of(records_df, "record_type", "payload") == [("resource", b"hi")] * 3


@pytest.mark.parametrize("size", [97, 1_000, 70_000, 10**7])
def test_each_record_is_read_once_when_payloads_contain_nested_archives(size):
    rng = random.Random(2)
    nested = [compress_record({}, rng.randbytes(3_000)) for _ in range(30)]
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"not a record"),
        nested[0],
        b"x",
        b"".join(nested),
        nested[1],
    ]
    records = (
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
        for block in blocks
    )
    assert (
        read_in_ranges(
            b"".join(gzip.compress(record, compresslevel=0) for record in records), size
        )
        == blocks
    )


def test_byte_range_can_end_at_any_offset():
    blocks = [b"one", b"two", b"three"]
    data = b"".join(compress_record({}, block) for block in blocks)
    assert all(read_in_ranges(data, size) == blocks for size in range(1, len(data) + 1))


@pytest.mark.parametrize("size", [50, 333, 10**6])
def test_truncated_gzip_member_always_raises(size):
    members = [
        compress_record({}, random.Random(seed).randbytes(100)) for seed in range(5)
    ]
    for truncated_index in range(5):
        data = b"".join(
            member[:-9] if i == truncated_index else member
            for i, member in enumerate(members)
        )
        with pytest.raises(ValueError, match="damaged"):
            read_in_ranges(data, size)
