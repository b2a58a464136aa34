import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import col

from cardsift.llm import warc
from cardsift.llm.tables import PAGES
from cardsift.llm.warc import records, source
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, mount_directory, get_executed_plan

# Synthetic page bodies. FORGED embeds a fake WARC record header.
LARGE = "é" * 500
SMALL = "é" * 499
FORGED = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def make_warc_record(
    record_type, uri, block, content_type="text/plain", compress=False
):
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": uri,
        "Content-Type": content_type,
    }
    return records.format_record(headers, block, compress)


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_deduplicates_large_payloads_as_revisits(
    spark, tmp_path, no_broadcast, compress
):
    pages = [
        (1, "http://a/1", LARGE, "revisit", 9),
        (9, "http://a/9", LARGE, "response", None),
        (9, "http://a/9", LARGE, "response", None),
        (None, "http://a/", LARGE, "revisit", 9),
        (2, None, SMALL, "response", None),
        (3, "http://a/\r\nWARC-Type: revisit", SMALL, "response", None),
        (4, "http://a/4", None, "response", None),
        (5, "http://a/5", "", "response", None),
        (6, "http://a/6", FORGED, "response", None),
        (7, "http://a/7", "long " * 600_000, "response", None),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES.schema, [page[:3] for page in pages])
    )
    warc.archive_pages(
        pages_df, str(tmp_path / "a b"), compress=compress, fileBytes=1000
    )
    payloads = [(html or "").encode() for _, _, html, _, _ in pages]
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
        )
        for (page_id, _, _, record_type, original_id), payload in zip(pages, payloads)
    ]
    assert_same_rows(
        warc.read_archived_pages(spark, str(tmp_path / "a b")).drop("url"), expected
    )


@pytest.mark.parametrize("compress", [True, False])
def test_record_with_very_long_header_round_trips(compress):
    uri = "http://a/" + "x" * 2**25
    file = io.BufferedReader(
        io.BytesIO(make_warc_record("resource", uri, b"text", compress=compress))
    )
    (record,) = records.read_records(file, lambda headers: True)
    assert (record.headers["warc-target-uri"] == uri, record.payload) == (True, b"text")


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.archive_pages(make_df(spark, PAGES.schema, []), str(tmp_path / "none"))
    assert warc.read_archived_pages(spark, str(tmp_path / "none")).isEmpty()


def test_header_filters_are_pushed_down(spark, tmp_path):
    raw_records = [
        make_warc_record("warcinfo", None, b"i"),
        make_warc_record("request", "http://a/", b"q"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(raw_records) + make_warc_record("resource", "b", b"r"))
    )
    (tmp_path / "notes.txt").write_text("no archive")

    def read_payloads(condition):
        filtered_df = warc.read_warc(spark, str(tmp_path), partitionBytes=1).filter(
            condition
        )
        assert "Filter (" not in get_executed_plan(filtered_df).split("BatchScan")[0]
        return sorted(row.payload for row in filtered_df.collect())

    assert read_payloads(col("record_type").isin("request", "resource")) == [
        b"q"
    ] * 3 + [b"r"]
    assert read_payloads(~col("target_uri").startswith("http")) == [b"r"]
    assert (
        read_payloads(col("target_uri").isNull() & (col("content_length") < 2))
        == [b"i"] * 3
    )


def test_filtered_out_payloads_are_not_decompressed():
    noise = b"".join(
        hashlib.sha1(bytes([n, m])).digest() for n in range(256) for m in range(20)
    )
    skipped_record = bytearray(make_warc_record("request", "a", noise, compress=True))
    # Corrupt the gzip CRC, which is only detectable by decompressing the whole record.
    skipped_record[-6] ^= 1
    archive = bytes(skipped_record) + make_warc_record(
        "response", "b", b"kept", compress=True
    )
    responses = records.read_records(
        io.BytesIO(archive), lambda headers: headers["warc-type"] == "response"
    )
    assert [(record.offset, record.payload) for record in responses] == [
        (len(skipped_record), b"kept")
    ]
    with pytest.raises(Exception, match="incorrect data check"):
        list(records.read_records(io.BytesIO(archive), bool))


def test_compressed_records_are_valid_gzip():
    compressed = make_warc_record("resource", "a", b"b", compress=True)
    assert gzip.decompress(compressed) == make_warc_record("resource", "a", b"b")


def test_parses_http_headers_and_decodes_chunked_body():
    block = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\nX: a\r\n b\r\n\r\n"
    block += b"2\r\nhi\r\n1\r\n!\r\n0\r\n\r\n"
    (record,) = records.read_records(
        io.BytesIO(make_warc_record("response", "a", block, "application/http")), bool
    )
    assert (record.http_status, record.http_headers["x"], record.payload) == (
        404,
        "a b",
        b"hi!",
    )


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("wanted", [True, False])
def test_truncated_file_raises(compress, wanted):
    truncated = make_warc_record(
        "resource", "a", bytes(range(256)) * 40, compress=compress
    )[:-20]
    with pytest.raises(records.MalformedArchive):
        list(records.read_records(io.BytesIO(truncated), lambda _: wanted))


def test_archives_round_trip_through_mount_without_leaking_credentials_in_plan(
    spark, tmp_path, monkeypatch
):
    def locate_with_credentials(*args, locate=source.locate):
        # Dummy secret key for this test.
        return locate(*args)[0], {"secret_key": "open-sesame"}

    monkeypatch.setattr(source, "locate", locate_with_credentials)
    archive_dir = f"{mount_directory(spark, tmp_path)}/new/crawl"
    warc.archive_pages(
        make_df(spark, PAGES.schema, [(1, "http://a/1", SMALL)]), archive_dir
    )
    result_df = warc.read_archived_pages(spark, archive_dir)
    assert_same_rows(result_df.select("page_id", "payload_bytes"), [(1, 998)])
    assert list(tmp_path.glob("new/crawl/*.warc.gz"))
    assert "open-sesame" not in result_df._jdf.queryExecution().toString()
