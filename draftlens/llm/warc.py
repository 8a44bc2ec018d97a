"""WARC archives: a writer that deduplicates payloads, and a reader that splits files of any size across tasks."""

import base64
import hashlib
import string
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, replace, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from draftlens.llm import corpus
from draftlens.llm.batches import CHUNK_BYTES, Batches, chunks
from draftlens.llm.shards import (
    create_shard,
    new_folder,
    repartition_per_row,
    open_shard,
    write_manifest,
    read_manifest,
)
from draftlens.llm.warc_records import ByteRange, Record, compress_record
from draftlens.operators.skew import skew_aware_join, broadcast_if_small
from draftlens.sources.storage import Location, materialize_table

SPLIT_BYTES = 8 << 20
MIN_REVISIT_BYTES = 1000

_RECORD_ID_PREFIX = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page (page_id, url, html) and one file per partition, and return the manifest (file, size).

    Among identical payloads of at least `min_revisit_bytes`, the highest page_id is written as the response and the
    others as revisit records referring to it. A null html becomes an empty payload. A null or empty url is replaced by
    the record id, and characters not allowed in a header are percent-encoded. Other columns are ignored, and ids are
    handled as in `deduplicate_by_id`. Very long pages are not split, and empty input gives an empty manifest.
    """
    payload = corpus.text_or_empty("html").cast("binary").alias("payload")
    pages = corpus.deduplicate_by_id(pages.select("page_id", "url", payload), "page_id")
    large_pages = pages.where(length("payload") >= min_revisit_bytes)
    digests = materialize_table(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = materialize_table(
        skew_aware_join(digests, originals, ["digest"])
        .where("page_id != original")
        .drop("digest")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, new_folder(pages.sparkSession, path), date
    )
    records = pages.join(broadcast_if_small(revisits), "page_id", "left")
    return write_manifest(
        records.mapInArrow(write_partition, "file string, size bigint"), path
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, size) for each `.warc.gz` file in a folder written by another tool."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files.selectExpr("substring_index(path, '/', -1) AS file", "length AS size")


def read_archives(
    spark: SparkSession,
    path: str,
    files: DataFrame | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all records from `files` (by default, those in the folder's manifest), with one task per `split_bytes`.

    No index is needed: each task locates the first record in its own byte range. `payload` is the record block without
    HTTP headers, and `payload_digest` is its hex SHA-1. Revisit records have no payload and take their size and digest
    from their headers. A corrupt archive fails the job.
    """
    files = (read_manifest(spark, path) if files is None else files).where("size > 0")
    splits = files.selectExpr(
        "file", f"explode(sequence(0, size - 1, {split_bytes})) AS start"
    )
    read_partition = partial(_read_ranges, Location(spark, path).arrow_uri, split_bytes)
    return repartition_per_row(splits).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response in the materialized `records`, or null if that is missing."""
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to", "payload"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload")
    resolved = skew_aware_join(revisits, responses, ["refers_to"], "left")
    return records.where("NOT record_type <=> 'revisit'").unionByName(resolved)


def page_id(record_id: str) -> Column:
    """Extract the page_id from a column of record ids generated by `write_archives`."""
    return replace(record_id, lit(_RECORD_ID_PREFIX)).try_cast("bigint")


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in chunks(batches, "payload")
    )
    if (first := next(pages, None)) is None:
        return
    with create_shard(folder, ".warc.gz") as (name, stream):
        size = sum(
            stream.write(_build_page_record(date, **page))
            for page in chain([first], pages)
        )
    yield pa.record_batch({"file": [name], "size": [size]})


def _build_page_record(
    date: str, page_id: int, url: str | None, payload: bytes, original: int | None
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID_PREFIX}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation)
            if url
            else f"{_RECORD_ID_PREFIX}{page_id}"
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return compress_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_RECORD_ID_PREFIX}{original}>",
    }
    return compress_record(headers | revisit_headers, http_headers.encode())


def _read_ranges(folder: str, split_bytes: int, batches: Batches) -> Batches:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_shard(folder, split["file"]) as file:
            rows, buffered_bytes = [], 0
            for record in ByteRange(
                file, split["start"], min(split["start"] + split_bytes, file.size())
            ).records():
                rows.append(_record_to_row(split["file"], record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(file: str, record: Record) -> dict:
    def get_header(name: str) -> str | None:
        value = record.headers.get(name)
        return (
            value[1:-1]
            if value and value.startswith("<") and value.endswith(">")
            else value
        )

    http_headers, payload = b"", record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = record.block.partition(b"\r\n\r\n")
    if get_header("warc-type") == "revisit":
        content_length = (
            http_headers.lower()
            .partition(b"\r\ncontent-length:")[2]
            .partition(b"\r\n")[0]
            .strip()
        )
        size = int(content_length) if content_length.isdigit() else None
        payload = None
        digest = _parse_digest(get_header("warc-payload-digest") or "")
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    fields = map(
        get_header,
        (
            "warc-type",
            "warc-record-id",
            "warc-refers-to",
            "warc-target-uri",
            "warc-date",
        ),
    )
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            (file, record.offset, *fields, size, digest, payload),
            strict=True,
        )
    )


def _parse_digest(digest_header: str) -> str | None:
    """Parse a SHA-1 digest header into hex. Archives encode the digest in base32 or, less often, in hex."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
