"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from filmstrata.llm import warc_records
from filmstrata.llm.warc import (
    extract_archived_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)
from filmstrata.llm.warc_records import read_record_batches
from tests.compare import rows_of
from tests.llm.samples import with_clashing_columns
from tests.rows import feb_timestamp, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_BODY = b"2;note=x\r\n<p\r\nA\r\n>hello</p>\r\n0\r\nExpires: never\r\n\r\n"


def make_crawler_record(
    payload=b"<p>hello</p>",
    length_error=0,
    http_field=b"Server: test",
    digested=b"<p>hello</p>",
):
    """Build a gzipped, crawler-style WARC/1.0 record with a folded header and a Base32 SHA-1 digest."""
    block = b"HTTP/1.1 200 OK\r\n" + http_field + b"\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(digested).digest()).decode()
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(block) + length_error}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", mtime=0)


def parse_warc_records(content):
    return [
        row
        for batch in read_record_batches(io.BytesIO(content), "test", strict=False)
        for row in batch.to_pylist()
    ]


def test_pages_round_trip_with_large_duplicates_as_revisits(
    spark, tmp_path, either_join
):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b"
    texts = (
        ["é" * 50] * 3
        + ["x" * 99] * 2
        + [None, "", fake_header, random.Random(0).randbytes(400_000).hex()]
    )
    rows = [(i - 1, f"http://site.example/{i}", html) for i, html in enumerate(texts)]

    written_count = write_archives(
        with_clashing_columns(make_df(spark, rows[::-1], PAGES_SCHEMA)).repartition(3),
        str(tmp_path),
    )

    def make_expected_row(page_id, url, html):
        payload = (html or "").encode()
        stored_fields = (
            ("revisit", -1, None)
            if page_id in (0, 1)
            else ("response", None, html or "")
        )
        return (
            page_id,
            url,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *stored_fields,
        )

    assert written_count == len(rows)
    assert rows_of(extract_archived_pages(read_archives(spark, str(tmp_path)))) == [
        make_expected_row(*row) for row in rows
    ]


def test_resolve_revisits_restores_html_when_response_exists(
    spark, tmp_path, either_join
):
    rows = [
        (page_id, "u", html)
        for page_id, html in enumerate(
            ["a" * 100, "b" * 200, "c"] * 3 + ["a" * 100] * 300
        )
    ]
    write_archives(make_df(spark, rows, PAGES_SCHEMA), str(tmp_path))
    pages = extract_archived_pages(read_archives(spark, str(tmp_path)))

    assert rows_of(resolve_revisits(pages).select("page_id", "url", "html")) == rows
    assert rows_of(
        resolve_revisits(pages.where("page_id = 4")).select("page_id", "html")
    ) == [(4, None)]


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    write_archives(
        make_df(spark, [(7, "http://site.example/", "é")], PAGES_SCHEMA),
        str(tmp_path),
        feb_timestamp(1),
    )

    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\né".encode()
    [archive] = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nWARC-Date: 2024-02-01T00:00:00Z\r\n"
        "WARC-Target-URI: http://site.example/\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256('é'.encode()).hexdigest()}\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
        f"{block.decode()}\r\n\r\n"
    )


def test_edge_case_ids_and_urls_do_not_corrupt_headers(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (1, None, "b"),
        (2, "http://a.example/\r\nWARC-Type: x", "c"),
        (None, "u", "d"),
    ]

    write_archives(make_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "some"))

    assert rows_of(
        extract_archived_pages(read_archives(spark, str(tmp_path / "some"))).select(
            "page_id", "url", "html"
        )
    ) == [
        (1, "urn:page:1", "b"),
        (2, "http://a.example/WARC-Type: x", "c"),
    ]
    assert write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize("read_bytes", [1, 7, len(make_crawler_record()), 65_536])
def test_finds_gzip_members_across_read_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "_READ_BYTES", read_bytes)

    records = parse_warc_records(make_crawler_record() * 3)

    assert [(row["offset"], row["payload"], row["fault"]) for row in records] == [
        (i * len(make_crawler_record()), b"<p>hello</p>", None) for i in range(3)
    ]


def test_truncated_archive_yields_complete_records_then_fault():
    member = make_crawler_record()

    for length in range(1, len(member)):
        assert [
            bool(row["fault"]) for row in parse_warc_records(member + member[:length])
        ] == [False, True]


@pytest.mark.parametrize("read_bytes", [1, 7, 65_536])
def test_corruption_at_any_offset_affects_only_that_record(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "_READ_BYTES", read_bytes)
    member = make_crawler_record()
    gzip_header_bytes = 10
    truncated = [member[:offset] for offset in range(1, len(member))]
    bit_flipped = [
        member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :]
        for offset in range(gzip_header_bytes, len(member))
    ]

    for corrupt in [*truncated, *bit_flipped, b"\x1f\x8b\x08 junk" * 9]:
        records = parse_warc_records(member + corrupt + member + member)

        assert [(row["offset"], bool(row["fault"])) for row in records] == [
            (0, False),
            (len(member), True),
            (len(member + corrupt), False),
            (len(member + corrupt + member), False),
        ]


def test_invalid_digests_and_lengths_raise_or_report_faults(spark, tmp_path):
    members = [
        make_crawler_record(b"<p>jello</p>"),
        make_crawler_record(length_error=1),
        gzip.compress(b"?"),
        make_crawler_record(),
    ]
    (tmp_path / "a crawl.warc.gz").write_bytes(b"".join(members) + b"not gzip")

    assert [
        fault
        for _, fault in rows_of(
            read_archives(spark, str(tmp_path), False).select("offset", "fault")
        )
    ] == [
        "warc-payload-digest does not match",
        "the record does not end where its length says",
        "there is no WARC header with a length",
        None,
        "the gzip member is broken or cut off",
    ]
    with pytest.raises(PythonException, match="a crawl.warc.gz at byte 0"):
        read_archives(spark, str(tmp_path)).collect()


def test_reads_archives_recursively_with_duplicate_file_names(spark, tmp_path):
    names = ["a.warc.gz", "day=1/a.warc.gz", "segments/é 100%/a.warc.gz"]
    for name in [*names, "segments/notes.txt"]:
        path = tmp_path / "the crawl" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(make_crawler_record())

    records = read_archives(spark, f"{tmp_path}/the crawl/")

    assert rows_of(records.select("file", "payload")) == [
        (name, b"<p>hello</p>") for name in names
    ]


@pytest.mark.parametrize(
    ("body", "digested", "payload"),
    [
        (CHUNKED_BODY, b"<p>hello</p>", b"<p>hello</p>"),
        (CHUNKED_BODY, CHUNKED_BODY, b"<p>hello</p>"),
        (CHUNKED_BODY, b"<p>jello</p>", None),
        *(
            [body] * 3
            for body in (
                b"<p>hello</p>",
                CHUNKED_BODY[:20],
                b"FFFFFFFFFFFFFFFF\r\nx",
                b"",
            )
        ),
    ],
)
def test_decodes_chunked_body_and_accepts_raw_or_decoded_digest(
    body, digested, payload
):
    [record] = parse_warc_records(
        make_crawler_record(
            body, http_field=b"Transfer-Encoding: Chunked", digested=digested
        )
    )

    assert (record["payload"], bool(record["fault"])) == (payload, payload is None)


def test_oversized_content_length_is_reported_as_fault():
    invalid_member = gzip.compress(
        b"WARC/1.1\r\nContent-Length: " + b"9" * 5_000 + b"\r\n\r\n"
    )

    assert [
        bool(row["fault"])
        for row in parse_warc_records(invalid_member + make_crawler_record())
    ] == [True, False]
