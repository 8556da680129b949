"""Write pages to WARC archives and read them back, reassembling segmented records.

A large response may be split into a first record and continuation records, possibly across files.
The reader decodes unsegmented records without a shuffle. Only segments are shuffled: they are
grouped by origin id, sorted by segment number, and validated against the total length.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    length,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from payment_insights.concurrency import run_concurrently
from payment_insights.llm import warc_records
from payment_insights.llm.common.columns import null_to_empty
from payment_insights.llm.common.raw_files import read_file_chunks, open_files
from payment_insights.llm.warc_records import MalformedRecordError, parse_int_field
from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.locations import Location
from payment_insights.sources.scratch import discarding_shuffles, stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 1024**2

_CAPTURE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {"origin_id": pa.string(), "number": pa.int64(), "segment": pa.binary()}
)
_CAPTURE_OR_SEGMENT_SCHEMA = pa.unify_schemas([_CAPTURE_SCHEMA, _SEGMENT_SCHEMA])


@dataclass(frozen=True)
class ArchiveLayout:
    """Deduplication and size settings for writing archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id
    is stored in full, and the others become revisit records. `chunk_bytes` is the HTTP chunk size,
    and responses are split into segments of `segment_bytes`. Together, `segment_bytes` and
    `file_records` bound the file size.
    """

    min_revisit_bytes: int = 0
    chunk_bytes: int = 4096
    segment_bytes: int = 8192
    file_records: int = 10_000

    def __post_init__(self) -> None:
        if min(self.chunk_bytes, self.segment_bytes, self.file_records) < 1:
            raise ValueError("chunks, segments and files must have a positive size")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one capture per row of `pages` (`page_id`, `url`, `html`) to a new directory.

    Files are `.warc.gz`, compressed per record and dated `captured_at` (default: now). Writes use
    Spark's commit protocol, so executor loss leaves no duplicate or partial records.

    Null HTML becomes an empty payload, and large HTML is segmented. A null or empty URL is written
    as `about:blank`; spaces and control characters are percent-encoded. Null ids rank lowest, and
    ties are broken by URL. Duplicate rows are each written, as identical records. Other columns are
    ignored. Empty input produces a directory with no records.
    """
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = null_to_empty("html").cast("binary")
    url = make_valid_utf8("url").alias("url")
    page = struct(col("page_id").cast("long").alias("id"), url)
    df = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals = (
        df.where(length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            {"line": line}
            for batch in batches
            for row in batch.to_pylist()
            for record in _page_to_records(row, layout, warc_date)
            for line in _compressed_lines(record)
        )
        return _batch_rows(lines, pa.schema({"line": pa.binary()}))

    df = null_safe_join(df, stage(originals), ["content"], "left")
    lines = df.mapInArrow(serialize, "line binary").select(col("line").cast("string"))
    with discarding_shuffles(pages.sparkSession):
        lines.write.option("maxRecordsPerFile", layout.file_records).text(
            output_dir, lineSep="\0"
        )
    _rename_part_files(Location(pages.sparkSession, output_dir))


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `input_dir` into one row per response or revisit.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `payload`, `payload_bytes`,
    `payload_digest`, `refers_to` and `problem`. Size and digest are computed from the bytes read. A
    revisit gets the original response's payload, and that response's page id in `refers_to`. If
    `with_payloads` is false, payloads are validated and measured but returned as null. Files are
    streamed and can be any size, but each capture must fit in memory and within 2 GB.

    Corrupt data doesn't fail the read. A capture with a missing segment, a length or digest mismatch,
    invalid framing or an unresolved revisit has `problem` set and a null payload. A file that can't
    be read to the end adds one extra such row. A record stored twice produces two rows, and the
    result is empty if there are no files.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for path, stream in open_files(batches)
            for row in _parse_archive_file(path, stream, with_payloads)
        )
        return _batch_rows(rows, _CAPTURE_OR_SEGMENT_SCHEMA)

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            capture
            for batch in batches
            for segment_group in batch.to_pylist()
            for capture in [_reassemble_segments(segment_group, with_payloads)]
            * max(segment_group["copies"], 1)
        )
        return _batch_rows(rows, _CAPTURE_SCHEMA)

    chunks = read_file_chunks(spark, input_dir, ".warc.gz").union(
        read_file_chunks(spark, input_dir, ".warc")
    )
    records = stage(
        chunks.mapInArrow(parse, from_arrow_schema(_CAPTURE_OR_SEGMENT_SCHEMA))
    )
    sorted_segments = sort_array(collect_set(struct("number", "segment")))["segment"]
    reassembled = stage(
        records.where(col("segment").isNotNull())
        .groupBy("origin_id")
        .agg(
            sorted_segments.alias("segments"),
            count_if(col("number") == 1).alias("copies"),
        )
        .mapInArrow(reassemble, from_arrow_schema(_CAPTURE_SCHEMA))
    )
    unsegmented = records.where(col("segment").isNull()).select(_CAPTURE_SCHEMA.names)
    return _resolve_revisits(unsegmented.union(reassembled))


def _page_to_records(
    row: dict, layout: ArchiveLayout, warc_date: str
) -> Iterator[bytes]:
    def build_record_id(page: dict, segment_number: int = 1) -> str:
        name = repr((page["id"], page["url"], row["content"], segment_number))
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"

    def build_target_uri(page: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7F]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        )

    page = row["page"]
    original = row["original"] or row["page"]
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": build_target_uri(page)}
    first_record_fields = {
        "WARC-Record-ID": build_record_id(page),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(row['payload'])}",
        "Page-ID": page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original != page:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
        }
        fields = {"WARC-Type": "revisit", **first_record_fields, **revisit_fields}
        yield warc_records.format_record(fields, warc_records.http_head())
        return

    response = warc_records.http_response(row["payload"], layout.chunk_bytes)
    offsets = range(0, len(response), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        fields = {"WARC-Type": "response", **first_record_fields}
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": build_record_id(page, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": first_record_fields["WARC-Record-ID"],
                "WARC-Segment-Total-Length": (
                    len(response) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_records.format_record(
            fields, response[offset : offset + layout.segment_bytes]
        )


def _compressed_lines(record: bytes) -> Iterator[bytes]:
    """Compress a record into gzip members, dropping the last byte of each.

    Spark has no raw binary writer, but its text writer passes bytes through and appends a separator
    to each row. A gzip member ends with its four-byte uncompressed size, whose last byte is zero
    below 16 MiB. A NUL separator restores that byte, so the file is a valid sequence of members.
    """
    max_member_bytes = 2**24 - 1
    for offset in range(0, len(record), max_member_bytes):
        yield gzip.compress(
            record[offset : offset + max_member_bytes], compresslevel=1, mtime=0
        )[:-1]


def _rename_part_files(output_dir: Location) -> None:
    """Rename part files to `.warc.gz` concurrently, since each rename blocks on the file system."""

    def rename(name: str) -> None:
        (output_dir / name).move_to(output_dir / f"{name.removesuffix('.txt')}.warc.gz")

    run_concurrently(
        output_dir.spark, (partial(rename, name) for name in output_dir.names())
    )


def _parse_archive_file(
    path: str, stream: io.BufferedReader, with_payloads: bool
) -> Iterator[dict]:
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for fields, block in warc_records.parse_records(stream):
            if "warc-segment-number" in fields:
                yield {
                    "origin_id": fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    ),
                    "number": parse_int_field(fields, "warc-segment-number"),
                    "segment": warc_records.format_record(fields, block),
                }
            elif fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(fields, block, with_payloads)
    except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": f"{path} is unreadable from here on: {error}"}


def _reassemble_segments(segment_group: dict, with_payloads: bool) -> dict:
    segments = list(
        warc_records.parse_records(io.BytesIO(b"".join(segment_group["segments"])))
    )
    segment_numbers = [
        parse_int_field(fields, "warc-segment-number") for fields, _ in segments
    ]
    block = b"".join(segment_block for _, segment_block in segments)
    total_length = segments[-1][0].get("warc-segment-total-length")
    fields = {**segments[0][0], "warc-record-id": segment_group["origin_id"]}
    if segment_numbers != list(range(1, len(segments) + 1)) or total_length is None:
        return _extract_metadata(fields) | {
            "problem": "segments are missing or contradict each other"
        }
    if total_length.lstrip("0") != str(len(block)):
        return _extract_metadata(fields) | {
            "problem": "the segments don't add up to their total length"
        }
    return _parse_capture(fields, block, with_payloads)


def _extract_metadata(fields: dict[str, str]) -> dict:
    try:
        page_id = parse_int_field(fields, "page-id")
    except MalformedRecordError:
        page_id = None
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": page_id,
        "url": fields.get("warc-target-uri"),
        "original_id": fields.get("warc-refers-to"),
    }


def _parse_capture(fields: dict[str, str], block: bytes, with_payloads: bool) -> dict:
    capture = _extract_metadata(fields)
    if capture["record_type"] == "revisit":
        return capture
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_records.http_payload(block) if is_http else block
    except MalformedRecordError as error:
        return capture | {"problem": str(error)}
    digest = warc_records.payload_digest(payload)
    declared_digest = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    if declared_digest and declared_digest[1] != digest:
        return capture | {"problem": "the payload doesn't match its digest"}
    return capture | {
        "payload": payload if with_payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    responses = captures.where(~is_revisit)
    revisits = captures.where(is_revisit).drop(*payload_cols)
    originals = (
        responses.where(col("problem").isNull())
        .select("record_id", "page_id", *payload_cols)
        .toDF("original_id", "refers_to", *payload_cols)
        .join(revisits.select("original_id").distinct(), "original_id")
        .dropDuplicates(["original_id"])
    )
    unresolved_error = when(
        col("payload_digest").isNull(), "the revisited response is missing"
    )
    resolved = null_safe_join(revisits, originals, ["original_id"], "left")
    return responses.unionByName(
        resolved.withColumn("problem", unresolved_error), allowMissingColumns=True
    ).select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        *payload_cols,
        "refers_to",
        "problem",
    )


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, flushing each batch once it reaches `_BATCH_BYTES`."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes | str)
        )
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
