"""Tests for lossless WARC round trips and file format compatibility with other tools."""

from __future__ import annotations

import hashlib
import io
import random
from pathlib import Path

import pytest
import zstandard

from moodtape.llm import queries, warc
from moodtape.llm.documents import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import pages, generate_text


def test_payloads_round_trip_and_duplicates_become_revisit_records(
    spark, scattered, tmp_path
):
    html_100b = "é" * 50
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    responses = [
        (2, html_100b),
        *enumerate([html_100b, "x" * 99, "x" * 99, None, "", warc_like], start=2),
    ]
    responses += [(8, generate_text(random.Random(1), 200_000)), (None, html_100b)]
    revisits = [(page_id, html_100b) for page_id in (*range(10, 300), 299)]
    urls = {5: None, 7: "http://example.com/é a\r\nPage-ID: 0"}
    input_rows = [
        (n, urls.get(n, f"http://{n}.example"), html)
        for n, html in revisits + responses
    ]
    warc.write_archives(pages(spark, input_rows), f"{tmp_path}/an archive")

    def make_record(page_id, html, refers_to=None) -> tuple:
        payload = (html or "").encode()
        record_type, stored = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored,
        )

    actual = warc.read_archives(spark, f"{tmp_path}/an archive").toArrow()
    expected = [make_record(*row) for row in responses[:-1]] + [
        make_record(*row, 2) for row in revisits
    ]
    assert rows(actual.drop_columns("url")) == [*expected, make_record(None, html_100b)]
    actual_urls = dict(rows(actual.select(["page_id", "url"])))
    assert actual_urls[5] == "about:blank"
    assert actual_urls[7] == "http://example.com/%C3%A9%20a%0D%0APage-ID:%200"


def test_each_record_is_a_zstd_frame_using_the_embedded_dictionary(
    spark, sample_dir, tmp_path
):
    sample = read_corpus_table(spark, sample_dir, "pages")
    index = rows(warc.write_archives(sample, str(tmp_path), archive_bytes=150_000))
    html = dict(rows(sample.select("page_id", "html")))
    assert len(index) == len(html) and len({name for _, name, *_ in index}) > 1

    size_without_dict = 0
    for page_id, name, offset, size in index:
        content = Path(tmp_path, name).read_bytes()
        assert content[:4] == bytes.fromhex("5d2a4d18")
        dict_data = zstandard.decompress(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dict_data)
        )
        record = decompressor.decompress(
            content[offset : offset + size], allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(f"\r\n\r\n{html[page_id]}\r\n\r\n".encode())
        size_without_dict += len(zstandard.compress(record))
    assert sum(row[3] for row in index) < 0.75 * size_without_dict

    with pytest.raises(ValueError, match="dictionary frame"):
        list(warc.parse_archive(io.BytesIO(content[offset:])))
    Path(tmp_path, name).write_bytes(content[:-20])
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_archives_single_page_and_sample_data(spark, sample_dir, tmp_path):
    warc.write_archives(pages(spark, [(1, None, None)]), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 1
    assert rows(queries.archived_pages(spark, sample_dir)) == [
        (
            page_id,
            len(html.encode()),
            hashlib.sha256(html.encode()).hexdigest(),
            "response",
            None,
        )
        for page_id, _, html in rows(read_corpus_table(spark, sample_dir, "pages"))
    ]


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    bad_utf8 = "cast(x'61FF' AS string)"
    page = spark.range(1).selectExpr(
        "id AS page_id", f"{bad_utf8} AS url", f"{bad_utf8} AS html"
    )
    warc.write_archives(page, f"{tmp_path}/archives")
    records = warc.read_archives(spark, f"{tmp_path}/archives")
    assert rows(records.select("url", "payload")) == [
        ("a%EF%BF%BD", "a\ufffd".encode())
    ]
