"""Tests for WARC reading and writing. Pages and records are synthetic, and some are deliberately corrupted."""

import gzip
import io
import random

import pytest
from pyspark.errors import PythonException

from lapsewatch.llm import frames, warc_records
from lapsewatch.llm.queries import archived_pages
from lapsewatch.llm.warc import read_warc, restore_pages, write_warc
from lapsewatch.llm.warc_records import sha1_base32, encode_record, read_records
from tests.llm.corpus import (
    assert_matches_statement,
    random_text,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

WARC_LIKE_BODY = "<p>é😀</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://example.org/a", WARC_LIKE_BODY),
    (-3, "http://example.org/b", WARC_LIKE_BODY),
    (-3, "http://example.org/b", WARC_LIKE_BODY),
    (None, "http://example.org/c", WARC_LIKE_BODY),
    (None, "http://example.org/d", "only here"),
    (7, None, None),
    (8, "http://example.org/x y\r\nWARC-Type: forged", ""),
    (9, "http://example.org/long", random_text(1, 300_000)),
]
HTTP_BLOCK = b"HTTP/1.1 200 OK\r\n\r\nbody"
HEADER_FIELDS = {
    "Content-Type": "application/http",
    "WARC-Payload-Digest": f"sha1:{sha1_base32(b'body')}",
}
VALID_RECORD = encode_record(HEADER_FIELDS, HTTP_BLOCK)


def read_record_errors(data, max_bytes=1 << 20):
    return [record.problem for record in read_records(io.BytesIO(data), max_bytes)]


def mutate_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_sample_pages_match_sql(spark, sample_dir):
    assert_matches_statement(
        archived_pages(spark, sample_dir), "archived_pages", sample_dir
    )


@pytest.mark.parametrize("pages", [PAGES, []])
def test_edge_case_pages_match_sql(spark, tmp_path, pages):
    data_dir = write_corpus(spark, tmp_path, pages=pages)
    assert_matches_statement(
        archived_pages(spark, data_dir), "archived_pages", data_dir
    )


def test_round_trip_preserves_pages(spark, tmp_path):
    output_dir = tmp_path / "with space"
    pages_df = with_clashing_columns(
        table(spark, "pages", PAGES), "payload", "first", "shared"
    )
    assert write_warc(pages_df, str(output_dir), min_revisit_bytes=1) == len(PAGES)
    records_df = read_warc(spark, str(output_dir))
    assert_same_rows(
        restore_pages(records_df).drop("url"),
        [(page_id, html or "") for page_id, _, html in PAGES],
    )

    by_url = {row.url: row for row in records_df.collect()}
    assert {url for url, row in by_url.items() if row.record_type != "response"} == {
        PAGES[0][1],
        PAGES[3][1],
    }
    assert by_url[PAGES[0][1]].fields["warc-refers-to"] == by_url[PAGES[1][1]].record_id
    for row in by_url.values():
        member = (output_dir / row.file.rpartition("/")[2]).read_bytes()[row.offset :]
        assert (
            row.record_id.encode() in gzip.decompress(member).partition(b"\r\n\r\n")[0]
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_skewed_payload_is_deduplicated_and_distributed_across_tasks(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    write_warc(
        table(spark, "pages", [(page_id, None, "not found") for page_id in range(800)]),
        str(tmp_path),
    )
    records_df = read_warc(spark, str(tmp_path))
    assert_same_rows(records_df.groupBy("refers_to").count(), [(None, 1), (0, 799)])
    assert (
        max(row["count"] for row in records_df.groupBy("file").count().collect()) < 500
    )


@pytest.mark.parametrize("read_bytes", [1, 7, len(VALID_RECORD), 1 << 14])
def test_reads_gzip_members_across_buffer_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    records = list(read_records(io.BytesIO(VALID_RECORD * 3), 1 << 20))
    assert [(record.offset, record.payload) for record in records] == [
        (n * len(VALID_RECORD), b"body") for n in range(3)
    ]


def test_reports_record_errors_and_continues_reading():
    assert read_record_errors(mutate_record(b"body", b"bodz") + VALID_RECORD) == [
        "wrong block digest",
        None,
    ]
    assert read_record_errors(
        encode_record(HEADER_FIELDS, HTTP_BLOCK + b"!") + VALID_RECORD
    ) == ["wrong payload digest", None]
    assert read_record_errors(
        mutate_record(b"Length: 23", b"Length: 22") + VALID_RECORD
    ) == ["wrong content length", None]
    assert read_record_errors(gzip.compress(b"plain") + VALID_RECORD) == [
        "not a WARC record",
        None,
    ]
    assert read_record_errors(
        encode_record({}, random.Random(0).randbytes(99_000)) + VALID_RECORD, 1000
    ) == ["too long", None]
    assert read_record_errors(VALID_RECORD + VALID_RECORD[:-5]) == [
        None,
        "truncated gzip member",
    ]
    assert read_record_errors(VALID_RECORD + VALID_RECORD[:-8] + bytes(8)) == [
        None,
        "damaged gzip member",
    ]


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        VALID_RECORD + mutate_record(b"body", b"bodz")
    )
    lenient_df = read_warc(spark, str(tmp_path), strict=False)
    assert [row.problem for row in lenient_df.collect()] == [None, "wrong block digest"]
    with pytest.raises(
        PythonException, match=f"at byte {len(VALID_RECORD)}: wrong block digest"
    ):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("read_bytes", [7, 1 << 14])
def test_corrupt_gzip_member_does_not_affect_other_records(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    truncated = [VALID_RECORD[:i] for i in range(1, len(VALID_RECORD))]
    bit_flipped = [
        VALID_RECORD[:i] + bytes([VALID_RECORD[i] ^ 0xFF]) + VALID_RECORD[i + 1 :]
        for i in range(10, len(VALID_RECORD))
    ]
    fake_gzip_headers = b"junk\x1f\x8b\x08" * 5000 + gzip.compress(b"no record")
    for corrupted in (*truncated, *bit_flipped, fake_gzip_headers):
        records = list(
            read_records(
                io.BytesIO(VALID_RECORD + corrupted + VALID_RECORD * 2), 1 << 20
            )
        )
        assert [record.payload for record in records] == [
            b"body",
            None,
            b"body",
            b"body",
        ]
        assert records[1].problem and records[2].offset == len(VALID_RECORD + corrupted)


def test_lenient_read_resumes_after_truncated_record(spark, tmp_path):
    large_record = encode_record({}, random.Random(0).randbytes(3_000_000))
    (tmp_path / "crawl.warc.gz").write_bytes(
        VALID_RECORD + large_record[:2_500_000] + VALID_RECORD + VALID_RECORD[:20]
    )
    records = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [row.problem is None for row in records] == [True, False, True, False]
