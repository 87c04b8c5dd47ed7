"""Tests for WARC archiving. All pages and records are synthetic, including the malformed ones."""

import gzip
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import to_multiset, create_documents_df
from tillbook.llm import warc

SCHEMA = "page_id long, url string, html string"
AT_THE_LIMIT, SHORT = "é" * 50, "x" * 99
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 30_000
)
PAGES = [
    (7, "https://example.org/copy", AT_THE_LIMIT),
    (3, "https://example.org/first", AT_THE_LIMIT),
    (None, "https://example.org/no-id", AT_THE_LIMIT),
    (4, None, SHORT),
    (5, "https://example.org/a b\r\nWARC-Type: revisit", SHORT),
    (6, "", None),
    (8, "https://example.org/long", WARC_LIKE_PAYLOAD),
    (8, "https://example.org/long", WARC_LIKE_PAYLOAD),
]
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type:warcinfo\r\nX-Odd:  spacing \r\ncontent-length: 5\r\n\r\n\xff\x00\r\n\xfe\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\n\xff\x00\r\n\xfe\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "pages [1]"
    warc.archive_pages(
        create_documents_df(spark, PAGES, SCHEMA),
        str(archive_dir),
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    return archive_dir


def test_pages_are_archived_as_response_or_revisit_records(spark, archive):
    fields = map(warc.header_field, ["Page-ID", "WARC-Type", "Refers-To-Page-ID"])
    expected = [
        (
            page_id and str(page_id),
            *(("revisit", "3") if page_id in (7, None) else ("response", None)),
            payload,
        )
        for page_id, _, html in PAGES
        for payload in [(html or "").encode()]
    ]
    assert to_multiset(
        warc.read_archive(spark, str(archive)).select(*fields, "payload")
    ) == to_multiset(expected)


def test_payloads_are_deduplicated(archive):
    stored_payloads = pq.read_table(archive / "payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for *_, html in PAGES}
    )


def test_records_are_well_formed_and_revisits_reference_original_response(
    spark, archive
):
    headers = {}
    for (record,) in warc.read_archive(spark, str(archive)).select("record").collect():
        header, _, block = record.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Date"] == "2024-05-06T00:00:00Z"
        headers[fields["Page-ID"]] = fields
    assert (
        headers["7"]["WARC-Refers-To"]
        == headers["3"]["WARC-Record-ID"]
        != headers["7"]["WARC-Record-ID"]
    )


def test_records_round_trip_through_warc_files(spark, archive, tmp_path):
    records_df = warc.read_archive(spark, str(archive)).select("record")
    warc.write_warc_files(records_df, str(tmp_path / "files"), records_per_file=3)
    warc.archive_records(
        warc.read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    assert to_multiset(
        warc.read_archive(spark, str(tmp_path / "again")).select("record")
    ) == to_multiset(records_df)


def test_external_records_are_rebuilt_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    warc.archive_records(
        warc.read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert to_multiset(
        warc.read_archive(spark, str(tmp_path / "out")).select("record")
    ) == to_multiset(zip(EXTERNAL_RECORDS * 2))
    assert pq.read_table(tmp_path / "out/payloads").num_rows == 2


def test_truncated_record_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_RECORDS[1][:-6])
    with pytest.raises(Exception, match="does not end where its header says"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_corrupt_payload_raises(spark, archive, tmp_path):
    payloads = pq.read_table(archive / "payloads")
    pq.write_to_dataset(pq.read_table(archive / "headers"), tmp_path / "headers")
    pq.write_to_dataset(
        payloads.set_column(1, "payload", pa.array([b"rot"] * len(payloads))),
        tmp_path / "payloads",
    )
    with pytest.raises(Exception, match="no intact payload"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_round_trip(spark, tmp_path):
    warc.archive_pages(create_documents_df(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
