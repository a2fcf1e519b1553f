import gzip
import re
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest
from pyspark.sql.functions import col

from fairstars.llm import queries
from fairstars.llm.capture_index import find_captures, url_key, write_index
from fairstars.llm.warc import _parse_record, read_records, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    generate_text,
    read_sample_rows,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


def make_urls_df(spark, *urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://www.Example.com/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user:word@blog.example.com:80": "com,example,blog)/",
        "http://example.com:8080/a b": "com,example:8080)/a%20b",
        "example.org?q": "org,example)/?q",
        "no\nurl": "no%20url)/",
        None: ")/",
    }
    assert_rows(
        make_urls_df(spark, *expected_keys).withColumn("key", url_key(col("url"))),
        expected_keys.items(),
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(strained, tmp_path):
    # The last text is a synthetic payload that mimics a WARC record boundary.
    texts = [
        *EDGE_CASE_TEXTS[2:],
        generate_text(200_000, 1),
        "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
    ]
    originals = [(i, f"http://example.com/{i}", text) for i, text in enumerate(texts)]
    originals += [
        (50, None, "no url"),
        (51, "http://é.example/\r\nWARC-Type: x", "odd url"),
        (None, "", "no id"),
    ]
    originals += [(52, "http://example.com/again", "repeated row")] * 2
    duplicates = [(100 + i, "http://hot.example/", "same") for i in range(60)]
    pages = with_conflicting_columns(
        make_df(
            strained,
            [*originals, *duplicates, (200, "a", None), (201, "b", "")],
            PAGE_SCHEMA,
        )
    )
    write_archives(pages, str(tmp_path))

    def make_response_row(page_id, html):
        return (
            page_id,
            len(html.encode()),
            digest(html),
            "response",
            None,
            html.encode(),
        )

    expected = [
        make_response_row(page_id, html)
        for page_id, _, html in [*originals, duplicates[-1], (201, "b", "")]
    ]
    expected += [
        (page_id, 4, digest(html), "revisit", 159, None)
        for page_id, _, html in duplicates[:-1]
    ]
    expected += [(200, 0, digest(None), "revisit", 201, None)]
    assert_rows(
        read_records(find_captures(pages, str(tmp_path)), str(tmp_path)).drop("url"),
        expected,
    )


def test_archives_are_valid_warc_and_revisits_reference_original(spark, tmp_path):
    rows = [
        (1, "http://a.example/", "long enough"),
        (2, "http://b.example/", "long enough"),
    ]
    rows += [(3, "c", "x"), (4, "d", "x")]
    date = datetime(2024, 1, 2, tzinfo=timezone.utc)
    write_archives(
        make_df(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=2,
        captured_at=date,
    )
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(tmp_path.glob("archives/*.warc.gz"))
    )
    records = []
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        records.append(fields | {"whole": content[: len(header) + length + 8]})
        content = rest[length + 4 :]
    assert [record["WARC-Type"] for record in records] == [
        "revisit",
        "response",
        "response",
        "response",
    ]
    assert records[0]["WARC-Refers-To"] == records[1]["WARC-Record-ID"]
    assert {record["WARC-Date"] for record in records} == {"2024-01-02T00:00:00Z"}
    with pytest.raises(ValueError, match="digest"):
        # Deliberately corrupt the payload so that it no longer matches its digest.
        _parse_record(records[1]["whole"].replace(b"enough", b"ENOUGH"))


def test_index_lookup_reads_only_candidate_blocks(strained, tmp_path):
    captures = [(f"example,site)/{i:03d}", "f", i, 1) for i in range(100)]
    hot_key_captures = [("example,site)/050", "g", i, 1) for i in range(100)]
    entries = make_df(
        strained,
        captures + hot_key_captures,
        "key string, file string, offset long, length long",
    )
    write_index(entries, str(tmp_path), lines_per_block=4)
    lookup_urls = make_urls_df(
        strained,
        "site.example/050",
        "SITE.example/050",
        "site.example/099",
        "site.example/0501",
        "a",
        "z.z",
    )
    # Deliberately corrupt the first block, which none of these lookups should read.
    first_part = min(tmp_path.glob("index/*.cdxj.gz"))
    first_part.write_bytes(bytes(20) + first_part.read_bytes()[20:])
    assert_rows(
        find_captures(lookup_urls, str(tmp_path)),
        [captures[50], captures[99], *hot_key_captures],
    )
    assert (
        sum(
            b"/050 " in index_file.read_bytes()
            for index_file in tmp_path.glob("index/*.idx")
        )
        > 1
    )


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_records(
        find_captures(make_urls_df(spark, "a"), str(tmp_path)), str(tmp_path)
    ).isEmpty()


def test_sample_pages_match_reference_sql(spark):
    digests = {
        page_id: digest(html)
        for page_id, html in read_sample_rows("pages", "page_id", "html")
    }
    expected = [
        (page_id, size, digests[page_id], *rest)
        for page_id, size, *rest in run_reference_query("revisits", "pages")
    ]
    assert_rows(queries.web_archive_round_trip(spark, SAMPLE_DIR).drop("url"), expected)
