"""Tests for WARC writing, reading and recovery. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
from base64 import b32encode
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpus import generate_text, run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, fail_first_task_attempt, create_df, values
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc import build_page_index, read_archives, write_archives
from tillhouse.llm.warc_salvage import salvage_records

PAGE_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [
    generate_text(word_count, word_count).encode()
    for word_count in (0, 30, 4000, 12, 200)
]


def record(payload):
    digest = b32encode(hashlib.sha1(payload).digest())
    return (
        b"WARC/1.0\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (digest, len(payload), payload)
    )


def recover_entries(content, max_record_bytes=2**20):
    entries = list(salvage_records(pa.BufferReader(content), max_record_bytes))
    spans = sorted({(entry.offset, entry.offset + entry.length) for entry in entries})
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(content),
    ]
    return entries


@settings(deadline=None, database=None, max_examples=300)
@given(
    some.booleans(),
    some.integers(0, 4),
    some.floats(0, 0.999),
    some.binary(max_size=20),
)
def test_truncated_record_does_not_affect_other_records(
    compressed, truncated_index, keep_fraction, junk
):
    records = [
        gzip.compress(record(payload)) if compressed else record(payload)
        for payload in PAYLOADS
    ]
    records[truncated_index] = (
        records[truncated_index][: int(keep_fraction * len(records[truncated_index]))]
        + junk
    )
    recovered = [
        entry.payload
        for entry in recover_entries(b"".join(records))
        if not entry.problem
    ]
    assert recovered in (
        PAYLOADS,
        PAYLOADS[:truncated_index] + PAYLOADS[truncated_index + 1 :],
    )


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"\0" * (2**13 - 3), "no_version_line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong_digest"),
        (record(b"abc").replace(b": 3", b": 9"), "wrong_length"),
        (record(b"abc").replace(b": 3", b": x"), "bad_header"),
        (record(b"abc").replace(b": 3", b": 999999999"), "truncated"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "bad_gzip_member"),
        (gzip.compress(record(bytes(2**21))), "oversized"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_corruption_reason(damaged, problem):
    first, gap, last = recover_entries(record(b"first") + damaged + record(b"last"))
    assert (first.payload, last.payload) == (b"first", b"last")
    assert (gap.offset, gap.length, gap.problem) == (
        first.length,
        len(damaged),
        problem,
    )


def test_reads_multi_record_gzip_member_with_record_embedded_in_payload():
    payloads = [b"one", record(b"quoted")]
    assert [
        entry.payload
        for entry in recover_entries(gzip.compress(b"".join(map(record, payloads))))
    ] == payloads


def test_size_limit_applies_per_record_not_per_gzip_member():
    payloads = PAYLOADS * 200
    content = b"".join(map(record, [*payloads, bytes(2**22), b"last"]))
    actual = [
        entry.problem or entry.payload
        for entry in recover_entries(gzip.compress(content, 1))
    ]
    assert actual == [*payloads, "oversized", b"last"]


def test_corrupt_record_does_not_affect_others_in_same_gzip_member():
    content = (
        record(b"first") + record(b"abc").replace(b": 3", b": 40") + record(b"last")
    )
    actual = [
        entry.problem or entry.payload
        for entry in recover_entries(gzip.compress(content))
    ]
    assert actual == [b"first", "wrong_length", b"last"]


@pytest.mark.parametrize(
    "cut, junk, kept, problem",
    [(50, b"", 4, "truncated"), (8, bytes(8), 5, "bad_gzip_member")],
)
def test_recovers_records_preceding_corruption_in_gzip_member(cut, junk, kept, problem):
    content = gzip.compress(b"".join(map(record, PAYLOADS)))[:-cut] + junk
    assert [entry.problem or entry.payload for entry in recover_entries(content)] == [
        *PAYLOADS[:kept],
        problem,
    ]


def test_job_fails_when_page_cannot_be_read_back(spark, tmp_path):
    create_df(
        spark, [(1, None, "short"), (2, None, "long" * 999)], PAGE_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with patch(
        "tillhouse.llm.queries.read_archives", lambda *args: read_archives(*args, 2000)
    ):
        with pytest.raises(Exception, match="has a gap at byte .*oversized"):
            archived_pages(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trip_stores_large_duplicates_as_revisit_records(
    spark, tmp_path, compressed
):
    large_html, small_html = "é" * 500, "x" * 999
    original_id_by_page = {
        (1, "http://a.example/", large_html): 9,
        (None, None, large_html): 9,
        (9, "http://b.example/a b\r\nWARC-Type: forged", large_html): None,
        (3, None, small_html): None,
        (4, None, small_html): None,
        (5, "", None): None,
        (6, "", ""): None,
        (7, "", "\r\n\r\nWARC/1.1\r\n" + generate_text(500_000, 1)): None,
    }
    rows = [*original_id_by_page, *list(original_id_by_page)[:3]]
    archive_dir = str(tmp_path / "a folder")
    write_archives(
        with_conflicting_columns(
            fail_first_task_attempt(create_df(spark, rows, PAGE_SCHEMA))
        ),
        archive_dir,
        gzip=compressed,
    )
    entries_df = read_archives(spark, archive_dir)
    payloads = {row: (row[2] or "").encode() for row in rows}
    assert values(entries_df, "problem", "payload") == Counter(
        (None, b"" if original_id_by_page[row] else payloads[row]) for row in rows
    )
    assert values(build_page_index(entries_df)) == Counter(
        (
            row[0],
            len(payloads[row]),
            hashlib.sha1(payloads[row]).hexdigest(),
            "revisit" if original_id_by_page[row] else "response",
            original_id_by_page[row],
        )
        for row in rows
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, [], PAGE_SCHEMA), archive_dir)


def test_corrupt_file_returns_gaps_alongside_recovered_records(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"junk" + record(b"kept"))
    actual = values(read_archives(spark, str(tmp_path)), "offset", "problem", "payload")
    assert actual == Counter([(0, "no_version_line", None), (4, None, b"kept")])


def test_empty_input_round_trips_to_empty_index(spark, tmp_path):
    assert write_archives(
        create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert build_page_index(read_archives(spark, str(tmp_path / "none"))).isEmpty()


def test_archived_pages_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        archived_pages(spark, data_dir),
        run_reference_sql(data_dir, "pages", "archived_pages"),
    )
