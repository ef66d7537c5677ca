"""Tests for round-tripping pages through WARC archives and rejecting malformed input."""

import base64
import gzip
import hashlib
import io

import pytest

from takeup.llm import warc
from takeup.llm.warc_records import decode_records
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic payload and URL that mimic WARC record framing.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
HEADER_INJECTION_URL = "http://example.org/a b\r\nWARC-Type: revisit"


def _digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def _read_pages(spark, archive_dir):
    return warc.list_pages(
        warc.assemble_captures(warc.read_records(spark, str(archive_dir)))
    )


def test_deduplication_skips_small_payloads_and_handles_skew_without_broadcast(
    spark, tmp_path, no_broadcast
):
    rows = [
        (i, f"http://example.org/{i}", "four" if i % 3 else "two") for i in range(30)
    ]
    warc.write_archives(
        table(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=4
    )
    expected = [(i, 29 if i % 3 and i < 29 else None) for i in range(30)]
    assert (
        sorted(_read_pages(spark, tmp_path).select("page_id", "refers_to").collect())
        == expected
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert warc.write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert _read_pages(spark, tmp_path).collect() == []


def _build_record(record_type, record_id, *links):
    headers = [
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To:\r\n <{link}>" for link in links),
    ]
    headers += [f"WARC-Record-ID: <{record_id}>"] if record_id else []
    return "\r\n".join(
        ["WARC/1.0", *headers, "Content-Length: 2", "", "hi", "", ""]
    ).encode()


# Synthetic, deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        _build_record("response", "a")[:-5],
        _build_record("response", "a")[:20],
        _build_record("response", "a").replace(b"Length: 2", b"Length: 1"),
        _build_record("response", "a").replace(b"Length: 2", b"Length: -2"),
        b"<html>\r\n\r\n",
    ],
)
def test_malformed_record_framing_raises(content):
    with pytest.raises(ValueError, match="record"):
        list(decode_records(io.BytesIO(_build_record("request", "fine") + content)))


def test_corrupt_or_missing_archive_error_includes_path(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(_build_record("response", "a"))[:-12]
    )
    with pytest.raises(Exception, match="broken archive .*cut.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()
    with pytest.raises(FileNotFoundError, match="absent"):
        warc.read_records(spark, str(tmp_path / "absent"))
