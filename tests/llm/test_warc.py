"""Tests for writing and reading WARC archives, using synthetic pages and deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from shelfscore.llm.queries import archived_pages
from shelfscore.llm.tables import PAGES
from shelfscore.llm.warc import page_inventory, read_warc, write_warc
from shelfscore.llm.warc_records import (
    format_record,
    gzip_member,
    labelled_sha1,
    read_records,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, data_folder, make_df, collect_rows

INVENTORY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "status",
)
OTHER_DIGEST = f"SHA-256:{hashlib.sha256(b'body').hexdigest()}"


def expected_inventory(pages, min_revisit_bytes=0):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = {
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        }
        canonical_id = min(matching_ids - {None}, default=None)
        is_revisit = len(payload) >= min_revisit_bytes and canonical_id not in (
            None,
            page_id,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", canonical_id) if is_revisit else ("response", None)),
                "ok",
            )
        )
    return rows


def make_warc_record(payload, **headers):
    fields = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": labelled_sha1(payload),
    } | headers
    return format_record(fields, payload)


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    pages = [
        (page_id, f"http://example.com/{page_id}", "<p>é</p>")
        for page_id in range(60, 20, -1)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "http://example.com/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\0"),
    ]
    pages += [
        (None, "u", "<p>é</p>"),
        (None, "u", "alone"),
        (4, "u", "twice"),
        (4, "u", "twice"),
        (5, "u", "twice"),
    ]
    pages += [(6, "u", "x" * (17 << 20))]
    folder = tmp_path / "crawl 1"
    write_warc(with_clashing_columns(make_df(spark, pages, PAGES.schema)), str(folder))

    records = read_warc(spark, str(folder))
    assert_same_rows(
        page_inventory(records).select(*INVENTORY_COLUMNS), expected_inventory(pages)
    )
    (header_injection_row,) = collect_rows(
        records.filter("headers['page-id'] = 3").select(
            "headers.warc-target-uri", "payload"
        )
    )
    assert header_injection_row == (
        "http://example.com/a%20b%0D%0AWARC-Type:%20x",
        b"\r\n\r\nWARC/1.1\r\n\0",
    )
    summary_exprs = "file", "offset", "status", "md5(payload)"
    assert_same_rows(
        read_warc(spark, str(folder), stream_above=0).selectExpr(*summary_exprs),
        records.selectExpr(*summary_exprs),
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(pages)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(
        make_df(spark, pages, PAGES.schema), str(tmp_path / "out"), min_revisit_bytes=3
    )
    inventory = page_inventory(read_warc(spark, str(tmp_path / "out")))
    assert_same_rows(inventory.select(*INVENTORY_COLUMNS), expected_inventory(pages, 3))


def test_splits_large_partition_into_files_near_target_size(spark, tmp_path):
    pages = [
        (page_id, "u", random.Random(page_id).randbytes(300).hex())
        for page_id in range(1000)
    ]
    write_warc(
        make_df(spark, pages, PAGES.schema).coalesce(1),
        str(tmp_path / "out"),
        file_bytes=100_000,
    )
    sizes = [file.stat().st_size for file in (tmp_path / "out").glob("*.warc.gz")]
    assert len(sizes) > 5 and max(sizes) < 130_000
    inventory = page_inventory(read_warc(spark, str(tmp_path / "out")))
    assert_same_rows(inventory.select(*INVENTORY_COLUMNS), expected_inventory(pages))


def test_empty_input_round_trip(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES.schema), str(tmp_path / "out"))
    assert collect_rows(page_inventory(read_warc(spark, str(tmp_path / "out")))) == []


def test_generated_pages_round_trip(spark):
    folder = data_folder("sf0.01")
    expected = expected_inventory(collect_rows(PAGES.load(spark, folder)))
    assert_same_rows(archived_pages(spark, folder).select(*INVENTORY_COLUMNS), expected)


@pytest.mark.parametrize(
    "member, status",
    [
        (
            gzip_member(
                make_warc_record(b"body", **{"WARC-Payload-Digest": OTHER_DIGEST})
            ),
            "ok",
        ),
        (
            gzip_member(make_warc_record(b"body").replace(b"body", b"bodY")),
            "bad_block_digest",
        ),
        (
            gzip_member(
                make_warc_record(
                    b"body", **{"WARC-Payload-Digest": labelled_sha1(b"other")}
                )
            ),
            "bad_payload_digest",
        ),
        (
            gzip_member(make_warc_record(b"body").replace(b"Length: 4", b"Length: 3")),
            "bad_length",
        ),
        (gzip_member(make_warc_record(b"body") * 2), "bad_length"),
        (gzip_member(b"no record"), "bad_header"),
        (gzip_member(make_warc_record(b"body"))[:-30], "bad_gzip"),
        (b"noise \x1f\x8b\x08 more noise", "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_adjacent_records(member, status):
    large_payload = random.Random(0).randbytes(100_000)
    first_member = gzip_member(make_warc_record(large_payload))
    records = list(
        read_records(
            io.BytesIO(first_member + member + gzip_member(make_warc_record(b"last")))
        )
    )
    offsets = [0, len(first_member), len(first_member) + len(member)]
    assert [(record.offset, record.status) for record in records] == list(
        zip(offsets, ["ok", status, "ok"])
    )
    assert (records[0].payload, records[2].payload) == (large_payload, b"last")


@pytest.mark.parametrize(
    "start, status",
    [(make_warc_record(b"body"), "bad_length"), (b"", "bad_header")],
    ids=["long", "bare"],
)
def test_does_not_buffer_decompressed_data_beyond_declared_length(start, status):
    archive = io.BytesIO(
        gzip_member(start + bytes(64 << 20)) + gzip_member(make_warc_record(b"last"))
    )
    tracemalloc.start()
    statuses = [record.status for record in read_records(archive)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert statuses == [status, "ok"] and peak_bytes < 8 << 20


@pytest.mark.parametrize("beyond", range(-5, 6))
def test_records_ending_near_decompression_chunk_boundary(beyond):
    overhead = len(make_warc_record(bytes(2_000_000))) - 2_000_000
    record_bytes = make_warc_record(bytes((2 << 20) + beyond - overhead))
    archive = (
        gzip_member(record_bytes)
        + gzip_member(record_bytes + b"x")
        + gzip_member(record_bytes)[:-1]
    )
    assert [record.status for record in read_records(io.BytesIO(archive))] == [
        "ok",
        "bad_length",
        "bad_gzip",
    ]


def test_revisit_without_response_is_marked_dangling(spark, tmp_path):
    revisit = make_warc_record(
        b"",
        **{"WARC-Type": "revisit", "WARC-Refers-To": "<urn:uuid:gone>", "Page-ID": "9"},
    )
    (tmp_path / "one.warc.gz").write_bytes(gzip_member(revisit))
    inventory = page_inventory(read_warc(spark, str(tmp_path)))
    assert collect_rows(inventory.select("page_id", "refers_to", "status")) == [
        (9, None, "dangling_revisit")
    ]
