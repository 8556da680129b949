"""Tests for WARC archive round trips and per-record corruption reporting."""

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from payment_insights.llm.common.raw_files import read_file_chunks, open_files
from payment_insights.llm.warc import ArchiveLayout, read_archives, write_archives
from payment_insights.llm.warc_records import (
    MalformedRecordError,
    http_payload,
    http_response,
)
from tests.llm import plain
from tests.llm.corpora import TextGenerator, collect_by_id, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(record_type, record_id, block, *extra_headers):
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    headers += ["Content-Type:\r\n application/http", f"content-length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, block, total=None):
    def make_continuation(number, part, *extra_headers):
        segment_headers = [
            f"WARC-Segment-Origin-ID: <{record_id}>",
            f"WARC-Segment-Number: {number}",
        ]
        return record(
            "continuation",
            f"{record_id}-{number}",
            part,
            *segment_headers,
            *extra_headers,
        )

    parts = [block[offset : offset + 5] for offset in range(0, len(block), 5)]
    return [
        record("response", record_id, parts[0], "WARC-Segment-Number: 1"),
        *(
            make_continuation(number, part)
            for number, part in enumerate(parts[1:-1], 2)
        ),
        make_continuation(
            len(parts), parts[-1], f"WARC-Segment-Total-Length: {total or len(block)}"
        ),
    ]


def test_pages_round_trip_byte_for_byte(spark, output_dir):
    long_text = TextGenerator().prose(400)
    framing = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0"
    htmls = [
        long_text,
        None,
        "",
        framing,
        long_text,
        "é",
        "é",
        long_text,
        framing + "x",
    ]
    pages = [
        (2**40 + n, f"http://a.test/{n} é\r\nX: y", html)
        for n, html in enumerate(htmls)
    ]
    layout = ArchiveLayout(
        min_revisit_bytes=2, chunk_bytes=7, segment_bytes=100, file_records=9
    )
    write_archives(create_df(spark, pages, PAGES_SCHEMA), output_dir, layout)

    captures_df = read_archives(spark, output_dir)
    result = collect_by_id(
        captures_df.select("page_id", *set(captures_df.columns) - {"page_id"})
    )
    revisits = {0: 7, 4: 7, 5: 6}
    for n, (page_id, _, html) in enumerate(pages):
        row = result[page_id]
        payload = (html or "").encode()
        assert (row.payload, row.payload_bytes, row.problem) == (
            payload,
            len(payload),
            None,
        )
        assert row.payload_digest == plain.sha1_base32(payload)
        assert row.url == f"http://a.test/{n}%20é%0D%0AX:%20y"
        expected = (
            ("revisit", 2**40 + revisits[n]) if n in revisits else ("response", None)
        )
        assert (row.record_type, row.refers_to) == expected

    files = list(Path(output_dir).glob("*.warc.gz"))
    assert len(files) > 5
    for content in map(Path.read_bytes, files):
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            record_bytes = decompressor.decompress(content)
            content = decompressor.unused_data
            assert (
                record_bytes.startswith(b"WARC/1.1\r\nWARC-Type: ") and decompressor.eof
            )
            assert record_bytes.count(b"\r\nWARC-Record-ID: ") == 1


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # Synthetic records; all responses except "whole" and "plain" are intentionally corrupt.
    response = (
        CHUNKED_RESPONSE_HEADER
        + b"4;note=x\r\nWiki\r\n0A\r\npedia in\r\n\r\n0\r\nExpires: never\r\n\r\n"
    )
    records = [
        *make_segmented_records("whole", response),
        make_segmented_records("whole", response)[3],
        record("response", "plain", b"HTTP/1.0 200 OK\r\n\r\n4\r\nWiki"),
        record("request", "ignored", b"GET / HTTP/1.1\r\n\r\n"),
        *make_segmented_records("gap", response)[::2],
        *make_segmented_records("headless", response)[1:],
        *make_segmented_records("endless", response)[:-1],
        *make_segmented_records("short", response, total=999),
        record(
            "response", "chunks", CHUNKED_RESPONSE_HEADER + b"9\r\nWiki\r\n0\r\n\r\n"
        ),
        record(
            "response",
            "digest",
            response,
            f"WARC-Payload-Digest: sha1:{plain.sha1_base32(b'')}",
        ),
        record("revisit", "orphan", b"", "WARC-Refers-To: <gap>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(reversed(records[::2])))
    truncated = gzip.compress(record("response", "lost", response))[:-20]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + truncated
    )

    result = collect_by_id(read_archives(spark, str(tmp_path)))
    assert result.pop("<whole>").payload == b"Wikipedia in\r\n"
    assert result.pop("<plain>").payload == b"4\r\nWiki"
    assert all(row.payload is None for row in result.values())
    assert "b.warc.gz is unreadable" in result.pop(None).problem
    assert {key: row.problem for key, row in result.items()} == {
        "<gap>": "segments are missing or contradict each other",
        "<headless>": "segments are missing or contradict each other",
        "<endless>": "segments are missing or contradict each other",
        "<short>": "the segments don't add up to their total length",
        "<chunks>": "the chunked framing is broken",
        "<digest>": "the payload doesn't match its digest",
        "<orphan>": "the revisited response is missing",
    }


def test_corruption_does_not_affect_earlier_records_or_other_files(spark, tmp_path):
    # Synthetic files; all but the last are intentionally corrupt or empty.
    def make_valid_record(name):
        return record("response", name, b"HTTP/1.0 200 OK\r\n\r\n" + name.encode())

    bad_length_header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 2**62
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(
            make_valid_record("a") + bad_length_header + make_valid_record("lost")
        )
    )
    (tmp_path / "b.warc").write_bytes(
        make_valid_record("b") + b"junk\r\n" * 500 + make_valid_record("lost")
    )
    (tmp_path / "c.warc.gz").write_bytes(b"\x1f\x8b")
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "d.warc").write_bytes(gzip.compress(make_valid_record("d")))

    rows = read_archives(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in rows if not row.problem) == [b"a", b"b", b"d"]
    corrupt_files = sorted(
        Path(row.problem.split()[0]).name for row in rows if row.problem
    )
    assert corrupt_files == ["a.warc.gz", "b.warc", "c.warc.gz"]


@pytest.mark.parametrize("suffix", [".warc", ".warc.gz"])
def test_files_larger_than_a_partition_are_streamed_losslessly(suffix, spark, tmp_path):
    rng = random.Random(3)
    contents = [rng.randbytes(2_000_000), bytes(rng.choices(b"\r\r\nx", k=1_000_000))]
    contents += [b"\r\n", b"\r", b"x", b"x\r\n", b"\r\n\r\nx\r\n\r\n"]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}{suffix}").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")

    def compute_digests(batches):
        for _, stream in open_files(batches):
            yield pa.record_batch({"digest": [hashlib.sha1(stream.read()).hexdigest()]})

    chunks_df = read_file_chunks(session, str(tmp_path), suffix)
    digests = [
        row.digest
        for row in chunks_df.mapInArrow(compute_digests, "digest string").collect()
    ]
    assert sorted(digests) == sorted(
        hashlib.sha1(content).hexdigest() for content in contents
    )
    assert chunks_df.filter("length(piece) > 500000").isEmpty()


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    response = http_response(payload, chunk_bytes)
    assert http_payload(response) == payload
    with pytest.raises(MalformedRecordError):
        http_payload(response[:-5])
