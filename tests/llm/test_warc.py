"""Tests for lossless WARC round trips and payloads that look like WARC records."""

import base64
import gzip
import hashlib
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from kithgraph.llm import queries, warc
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, extra_headers: bytes = b"") -> bytes:
    """Build a synthetic WARC resource record."""
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%scontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (extra_headers, len(block), block)
    )


def get_expected_pages(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        is_revisit = (
            canonical_id is not None
            and page_id != canonical_id
            and len(payload) >= min_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", canonical_id) if is_revisit else ("response", None)),
            )
        )
    return expected


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts, min_bytes):
    embedded_records = (record(b"inner") * 3).decode()
    htmls = [
        None,
        "",
        "é\0\r\n\r\n",
        embedded_records,
        f"\r\n\r\n{embedded_records}",
        embedded_records,
        "abc",
        "abc",
        generate_text(0, 20_000),
        "WARC/1.1\r\n" * 99,
    ]
    rows = [(20 - n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        rows[8],
        (None, None, "abc"),
        (None, "x" * 9_000, "own"),
        (30, "a\r\nContent-Length: 1", "broken url"),
    ]
    archive_dir = str(tmp_path / "an archive")
    warc.write_archives(
        with_conflicting_columns(
            table(spark, rows, PAGES_SCHEMA), "digest", "block", "copies"
        ),
        archive_dir,
        min_bytes,
    )
    pages = warc.extract_pages(
        warc.read_archives(spark, archive_dir, split_bytes=20_000)
    ).cache()
    assert_rows(pages.drop("url", "payload"), get_expected_pages(rows, min_bytes))
    payloads = {
        bytes(row.payload) for row in pages.filter("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for _, _, html in rows}
    assert {"about:blank", "a%0D%0AContent-Length: 1"} < {
        row.url for row in pages.collect()
    }


@pytest.mark.parametrize(
    "compress",
    [bytes, lambda content: gzip.compress(content, 0)],
    ids=["plain", "gzip"],
)
def test_reads_only_top_level_records(spark, tmp_path, compress):
    embedded_record = compress(record(b"quoted"))
    unterminated_record = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nxy"
    blocks = [
        embedded_record * 20,
        b"plain",
        unterminated_record,
        b"",
        record(embedded_record),
        *(b"%d" % n * n for n in range(25)),
    ]
    records = [
        compress(record(block, b"X-Folded: one\r\n two\r\n")) for block in blocks
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").write_bytes(b"")
    actual = warc.read_archives(spark, str(tmp_path), split_bytes=211)
    expected = zip(
        accumulate(map(len, records), initial=0), blocks, ["one two"] * len(blocks)
    )
    assert_rows(actual.selectExpr("offset", "payload", "headers['x-folded']"), expected)


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"quoted") + b"lost")[:-6]
    )
    with pytest.raises(PythonException, match="no whole WARC record at offset"):
        warc.read_archives(spark, str(tmp_path)).collect()
    assert_rows(
        warc.read_archives(spark, str(tmp_path), strict=False).select("payload"),
        [(b"whole",)],
    )


def test_unsupported_uri_scheme_fails_fast(spark):
    with pytest.raises(ValueError, match="from wasbs paths"):
        warc.read_archives(spark, "wasbs://crawl@example.invalid/archives")


def test_empty_table_produces_empty_archive(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archive"))
    assert warc.read_archives(spark, str(tmp_path / "archive")).count() == 0
