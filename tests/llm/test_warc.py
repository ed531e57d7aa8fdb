"""Tests for WARC round trips through the capture index. Pages and corrupted records are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from spendcast.llm.capture_index import search_shard, surt_key
from spendcast.llm.warc import WebArchive
from spendcast.llm.warc_records import Page, decode_record, encode_record
from tests.comparing import rows_of
from tests.llm.corpora import make_random_text, table

PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (n, f"https://{'abc'[n % 3]}.example.com/{n}", make_random_text(n, 20))
        for n in range(100)
    ),
    *((n, "http://example.org/hot", "<p>the same</p>") for n in range(100, 200)),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://example.net/a b\r\nWARC-Type: revisit",
        "ü😀\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    *[(203, "http://example.net/twice", make_random_text(1, 100_000))] * 2,
    (None, "http://example.net/no-id", "<p>the same</p>"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    web_archive = WebArchive(str(tmp_path_factory.mktemp("web archive")))
    web_archive.write(
        table(spark, PAGES, PAGE_SCHEMA),
        min_revisit_bytes=1,
        file_bytes=10_000,
        block_lines=4,
    )
    return web_archive


def test_round_trip_returns_every_page_exactly_once(spark, archive):
    expected = []
    for page_id, _, html in sorted(
        PAGES, key=lambda page: -1 if page[0] is None else page[0]
    ):
        payload = (html or "").encode()
        is_revisit = html == "<p>the same</p>" and page_id != 199
        record = ("revisit", 199, None) if is_revisit else ("response", None, payload)
        digest = b32encode(sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record))
    records = archive.read(archive.find(table(spark, PAGES, PAGE_SCHEMA)))
    columns = "page_id payload_bytes payload_digest record_type refers_to payload"
    assert rows_of(records, *columns.split()) == expected


@pytest.mark.parametrize(
    ("urls", "prefix", "page_ids"),
    [
        (
            ["HTTP://www.B.example.com:80/1/#top", "http://example.com/missing"],
            False,
            [1],
        ),
        (
            ["c.example.com", "example.org/h"],
            True,
            [*range(2, 100, 3), *range(100, 200)],
        ),
    ],
)
def test_exact_and_prefix_url_lookups(spark, archive, urls, prefix, page_ids):
    captures_df = archive.find(
        table(spark, [(url,) for url in urls], "url string"), prefix
    )
    assert rows_of(archive.read(captures_df, payloads=False), "page_id") == [
        (n,) for n in page_ids
    ]


def test_lookup_reads_only_the_block_containing_the_key(archive):
    def read_index_entries(path):
        return [line.split(" ") for line in path.read_text().splitlines()]

    paths = Path(archive.location, "index").glob("*.idx")
    path = next(
        p
        for p in paths
        if all(row[0].startswith("com,") for row in read_index_entries(p))
    )
    block_index = read_index_entries(path)
    content = path.with_suffix(".cdx.gz").read_bytes()
    read_offsets = []
    file = SimpleNamespace(
        read_at=lambda size, offset: read_offsets.append(offset)
        or content[offset : offset + size]
    )
    key = block_index[2][0]
    assert [
        capture[0] for capture in search_shard(file, block_index, [(key, key)])
    ] == [key]
    assert read_offsets == [int(block_index[2][2])]


def test_files_are_standard_warc_and_sequentially_readable(archive):
    paths = list(Path(archive.location, "records").glob("*.warc.gz"))
    headers = []
    for path in paths:
        with gzip.open(path) as file:
            while version := file.readline():
                lines = iter(file.readline, b"\r\n")
                headers.append(
                    dict(line.decode()[:-2].split(": ", 1) for line in lines)
                )
                block = file.read(int(headers[-1]["Content-Length"]))
                assert (
                    version + block[:8] + file.read(4)
                    == b"WARC/1.1\r\nHTTP/1.1\r\n\r\n"
                )
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert len(paths) > 3 and len(headers) == len(PAGES)
    assert {
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    } < response_ids


def test_surt_key_canonicalizes_url_and_reverses_host(spark):
    url = lit("https://me@www.Blog.Example.com:8080/A/?z=1&b=2#top")
    assert (
        spark.range(1).select(surt_key(url)).first()[0]
        == "com,example,blog:8080)/a?b=2&z=1"
    )


def test_decode_rejects_corrupted_payload():
    record = gzip.decompress(
        encode_record(Page(1, "u"), b"right", "2024-01-01T00:00:00Z")
    )
    with pytest.raises(ValueError, match="damaged"):
        decode_record(gzip.compress(record.replace(b"right", b"wrong")))


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    empty_archive = WebArchive(str(tmp_path))
    empty_archive.write(table(spark, [], PAGE_SCHEMA))
    assert (
        rows_of(
            empty_archive.read(empty_archive.find(table(spark, PAGES, PAGE_SCHEMA)))
        )
        == []
    )
    with pytest.raises(FileExistsError):
        empty_archive.write(table(spark, PAGES, PAGE_SCHEMA))
