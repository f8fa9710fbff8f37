"""Tests for WACZ write/read round trips and compatibility with third-party packages."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from ledgerfold.llm import web_archives
from ledgerfold.llm.zip_directory import read_members
from tests.llm.corpus import generate_long_text
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def build_uncompressed_record(url, body):
    block = b"HTTP/1.0 200 OK\r\n\r\n" + body
    headers = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n {url}\r\nContent-Type: application/http\r\n"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_third_party_package(path, archive_method=zipfile.ZIP_STORED, indexed=True):
    """Write a package with one plain WARC, one gzipped WARC and an optional multi-member gzip index."""
    index_lines = [gzip.compress(b'!meta 0 {"format": "cdxj-gzip-1.0"}\n')]
    with zipfile.ZipFile(path, "w") as package:
        for name, compress in (("a.warc", bytes), ("b.warc.gz", gzip.compress)):
            archive = b""
            for url in (f"http://example.com/{name}/{i}" for i in range(3)):
                record = compress(build_uncompressed_record(url, url.encode()))
                entry = {
                    "url": url,
                    "filename": name,
                    "offset": str(len(archive)),
                    "length": str(len(record)),
                }
                index_lines.append(
                    gzip.compress(f"com,example)/ 2020 {json.dumps(entry)}\n".encode())
                )
                archive += record
            package.writestr(f"archive/{name}", archive, archive_method)
        if indexed:
            package.writestr("indexes/index.cdx.gz", b"".join(index_lines))


@pytest.mark.parametrize("zip64", [False, True])
def test_read_members_locates_entries_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"first": b"x" * 500, "größe/empty": b"", "last": b"PK\x05\x06" * 9}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and more than a record's length after it"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == zip64
    members = read_members(pa.BufferReader(data))
    assert {
        member.name: data[member.start : member.start + member.length]
        for member in members
    } == contents


@pytest.mark.parametrize(
    "data", [b"", b"no archive at all, only some text", b"PK\x05\x06"]
)
def test_read_members_rejects_invalid_zip_files(data):
    with pytest.raises(ValueError, match="no end of a central directory"):
        list(read_members(pa.BufferReader(data)))


def test_round_trip_with_revisits_across_multiple_packages(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # The URL of page 8 and the HTML of page 9 deliberately mimic WARC record syntax.
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        generate_long_text(),
        "a",
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    urls = [
        *(f"https://www.example.org/{page_id}" for page_id in range(7)),
        None,
        "http://é/a b\r\nWARC-Type: x",
        "",
    ]
    rows = list(zip(range(10), urls, htmls))
    pages_df = (
        spark.createDataFrame(rows + rows[2:3], PAGES_SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS revisit")
        .coalesce(2)
    )
    packages_df = web_archives.write_packages(
        pages_df, str(tmp_path), package_bytes=700
    )
    records_df = web_archives.read_records(
        web_archives.read_index(packages_df), split_bytes=300
    )

    def expected_capture(page_id):
        payload = (htmls[page_id] or "").encode()
        origin = ("revisit", 2) if page_id < 2 else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *origin

    assert collect_tuples(web_archives.describe_captures(records_df)) == sorted(
        map(expected_capture, [*range(10), 2])
    )
    stored_pages = {
        int(row.page_id): (row.url, row.payload.decode())
        for row in records_df.collect()
    }
    assert (stored_pages[0], stored_pages[7]) == (
        (urls[0], ""),
        ("urn:page:7", htmls[7]),
    )
    assert packages_df.count() > 2
    assert all(
        zipfile.ZipFile(path).testzip() is None for (path,) in packages_df.collect()
    )


def test_reads_only_selected_records_from_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "my crawl.wacz")
    index_df = web_archives.read_index(web_archives.find_packages(spark, str(tmp_path)))
    expected_urls = [f"http://example.com/{name}/1" for name in ("a.warc", "b.warc.gz")]
    records_df = web_archives.read_records(index_df.where("url LIKE '%/1'"))
    assert collect_tuples(records_df, "url", "payload") == [
        (url, url.encode()) for url in expected_urls
    ]


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"indexed": False}, "has no index"),
        ({"archive_method": 8}, "not a stored member"),
    ],
)
def test_read_index_fails_on_missing_index_or_deflated_archive(
    spark, tmp_path, options, complaint
):
    write_third_party_package(tmp_path / "crawl.wacz", **options)
    with pytest.raises(Exception, match=complaint):
        web_archives.read_index(
            web_archives.find_packages(spark, str(tmp_path))
        ).collect()
