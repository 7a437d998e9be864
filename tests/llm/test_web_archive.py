"""Tests for round-tripping pages through WACZ archives and reading third-party archives."""

import gzip
import io
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from backthen.llm import queries, web_archive, zip_directory
from backthen.llm.zip_directory import ArchiveError
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, prose, write_tables
from tests.sql_support import assert_matches_sql
from tests.support import as_multiset


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    # The third body embeds a fake WARC record to catch readers that scan for record headers.
    bodies = ["é" * 500, "x" * 999, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"] * 3
    bodies += [prose(rng, 300)] * 30 + [prose(rng, 300) for _ in range(20)]
    bodies += EDGE_CASE_TEXTS * 2 + [prose(rng, 1000) * 600]
    rows = [
        (n - 5, f"https://www.example.org/{n}", body) for n, body in enumerate(bodies)
    ]
    edge_cases = [
        (None, None, "é" * 500),
        (900, "a b\r\nWARC-Type: revisit", "é"),
        (901, "", "y" * 2000),
    ]
    return rows + edge_cases + [edge_cases[-1], rows[10]]


def expected_records(pages: list[tuple]) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            n for n, _, other_html in pages if other_html == html and n is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        records.append(
            (
                page_id,
                payload,
                *(("revisit", canonical_id) if is_revisit else ("response", None)),
            )
        )
    return records


def build_archive(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (data, compression) in members.items():
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def test_payloads_round_trip_through_standard_archives(table, tmp_path, pages):
    pages_df = table(f"{SCHEMAS['pages']}, digest int", [(*page, 1) for page in pages])
    output_dir = tmp_path / "with space 100%"
    archives_df = web_archive.write_archives(
        pages_df, str(output_dir), package_bytes=20_000
    )
    index_df = web_archive.read_index(archives_df)
    records_df = web_archive.resolve_revisits(web_archive.read_records(index_df))
    actual_df = records_df.select("page_id", "payload", "record_type", "refers_to")
    assert as_multiset(actual_df) == as_multiset(expected_records(pages))
    single_record_df = web_archive.read_records(
        index_df.filter("url = 'https://www.example.org/45'")
    )
    assert as_multiset(single_record_df.select("page_id", "payload")) == as_multiset(
        [(40, pages[45][2].encode())]
    )

    files = list(Path(output_dir).glob("*.wacz"))
    assert len(files) > 1
    for file in files:
        with zipfile.ZipFile(file) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    (output_dir / "left-by-a-lost-task.wacz").write_bytes(files[0].read_bytes())
    assert web_archive.list_archives(table.spark, str(output_dir)).count() == len(files)
    with pytest.raises(FileExistsError):
        web_archive.write_archives(pages_df, str(output_dir))


def test_summary_uses_resolved_payload_for_revisits(spark, tmp_path, pages):
    input_dir = write_tables(tmp_path, pages=pages)
    actual = queries.archive_round_trip(spark, input_dir).toArrow()
    assert_matches_sql(actual, queries.ARCHIVE_ROUND_TRIP_SQL, input_dir)


def test_reads_third_party_zip64_archive_with_gzipped_index(
    spark, tmp_path, monkeypatch
):
    def build_record(record_type: str, block: bytes) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    def build_index_entry(filename: str, offset: int, record: bytes) -> bytes:
        location = {
            "filename": filename,
            "offset": str(offset),
            "length": str(len(record)),
        }
        return gzip.compress(f"org,example)/ 2020 {json.dumps(location)}\n".encode())

    warcinfo = build_record("warcinfo", b"unlisted")
    uncompressed = build_record("resource", b"a\r\n\r\nb")
    compressed = gzip.compress(build_record("metadata", b"c"))
    index = build_index_entry(
        "één.warc", len(warcinfo), uncompressed
    ) + build_index_entry("two.warc.gz", 0, compressed)
    members = {
        "indexes/index.cdx.gz": (
            gzip.compress(b"!meta 0 {}\n") + index,
            zipfile.ZIP_DEFLATED,
        ),
        "archive/één.warc": (warcinfo + uncompressed, zipfile.ZIP_STORED),
        "archive/two.warc.gz": (compressed, zipfile.ZIP_STORED),
    }
    with monkeypatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 10)
        content = build_archive(members, comment=b"PK\x05\x06" + bytes(30))
    assert b"PK\x06\x06" in content
    (tmp_path / "foreign.wacz").write_bytes(content)
    index = web_archive.read_index(web_archive.list_archives(spark, str(tmp_path)))
    records_df = web_archive.read_records(index).select("record_type", "payload")
    assert as_multiset(records_df) == as_multiset(
        [("resource", b"a\r\n\r\nb"), ("metadata", b"c")]
    )


def test_reads_directory_exceeding_classic_zip_member_limit():
    contents = {str(n): (b"%d" % n, zipfile.ZIP_STORED) for n in range(66_000)}
    file = pa.BufferReader(build_archive(contents))
    members = list(zip_directory.read_directory(file))
    assert len(members) == 66_000
    assert b"".join(zip_directory.read_member(file, members[-1])) == b"65999"


def test_corrupt_archive_raises_archive_error():
    # Deliberately truncate or corrupt a valid archive.
    intact = build_archive({"a": (b"content", zipfile.ZIP_STORED)})
    for corrupted in (
        b"",
        intact[:-1],
        intact[10:],
        intact.replace(b"content", b"CONTENT"),
    ):
        file = pa.BufferReader(corrupted)
        with pytest.raises(ArchiveError):
            list(zip_directory.read_member(file, *zip_directory.read_directory(file)))


def test_error_names_archive_that_does_not_support_range_reads(spark, tmp_path):
    members = {
        "a.warc": (b"", zipfile.ZIP_DEFLATED),
        "a.cdxj": (b"", zipfile.ZIP_STORED),
    }
    (tmp_path / "deflated.wacz").write_bytes(build_archive(members))
    with pytest.raises(
        PythonException, match="deflated.wacz: a WARC member is compressed"
    ):
        web_archive.read_index(
            web_archive.list_archives(spark, str(tmp_path))
        ).collect()
