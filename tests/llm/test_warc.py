"""Tests for reading and writing WARC web archives."""

import gzip
import hashlib
import io
import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from tests.comparing import collect_tuples
from tests.llm.corpus import LONG_TEXT, sort_rows, with_conflicting_columns
from tests.test_query_plans import get_query_plan
from tripmart.llm import warc, warc_records
from tripmart.llm.page_archives import archive_pages, read_archived_pages
from tripmart.operators.frames import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type: str, block: bytes, *headers: str) -> bytes:
    """Build a synthetic WARC record."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_http_record(
    record_type: str, uri: str, http_head: str, body: bytes = b""
) -> bytes:
    headers = (
        f"WARC-Target-URI: {uri}",
        f"Content-Type: application/http; msgtype={record_type}",
    )
    return record(record_type, f"{http_head}\r\n\r\n".encode() + body, *headers)


GZIPPED_BODY = gzip.compress(b"unpacked")
CHUNKED_BODY = b"2;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
    GZIPPED_BODY[:2],
    len(GZIPPED_BODY) - 2,
    GZIPPED_BODY[2:],
)
CHUNKED_GZIP_HEADERS = (
    "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
)
CRAWL_RECORDS = [
    record("warcinfo", b"software: test", "X-Note: one", "\ttwo", "X-Note: three"),
    make_http_record("request", "http://a.example/", "GET / HTTP/1.1"),
    make_http_record(
        "response", "http://a.example/", CHUNKED_GZIP_HEADERS, CHUNKED_BODY
    ),
    make_http_record(
        "response",
        "http://b.example/",
        "HTTP/1.1 404 Not Found",
        record("resource", b"inner"),
    ),
    make_http_record(
        "response", "http://c.example/", CHUNKED_GZIP_HEADERS, b"already decoded"
    ),
]
EXPECTED_RECORDS = [
    ("warcinfo", None, b"software: test", "one two, three"),
    ("request", None, b"", None),
    ("response", 200, b"unpacked", None),
    ("response", 404, record("resource", b"inner"), None),
    ("response", 200, b"already decoded", None),
]
LAYOUTS = {
    "plain.warc": b"".join(CRAWL_RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(CRAWL_RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, CRAWL_RECORDS)),
}


@pytest.fixture
def crawl(tmp_path):
    for name, data in {
        **LAYOUTS,
        "draft.warc.gz.open": b"half",
        "empty.warc": b"",
    }.items():
        (tmp_path / name).write_bytes(data)
    return tmp_path


def read_directly(path, schema: str, *filters) -> list[tuple]:
    reader = warc.WarcReader(str(path), StructType.fromDDL(schema))
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_decodes_payloads_for_every_layout(spark, crawl):
    df = warc.read_warc(spark, str(crawl))
    actual = df.select(
        "record_type", "http_status", "payload", df.headers["x-note"]
    ).collect()
    assert sort_rows(actual) == sort_rows(EXPECTED_RECORDS * len(LAYOUTS))


def test_only_header_predicates_are_pushed_down(spark, crawl):
    condition = (
        "record_type = 'response' AND target_uri > 'http://b' AND http_status = 200"
    )
    filtered_df = warc.read_warc(spark, str(crawl / "plain.warc"), where=condition)
    assert collect_tuples(filtered_df, "payload") == [(b"already decoded",)]
    (post_scan_filter,) = [
        line for line in get_query_plan(filtered_df).splitlines() if " Filter " in line
    ]
    assert "http_status" in post_scan_filter and "record_type" not in post_scan_filter


@pytest.mark.parametrize(
    "read", [warc.read_warc, lambda spark, path: spark.read.load(path, "warc")]
)
def test_filters_do_not_leak_between_uses_of_same_dataframe(spark, crawl, read):
    warc.register(spark)
    df = read(spark, str(crawl / "plain.warc")).select("record_type")
    requests, responses = (
        df.filter(df.record_type == record_type)
        for record_type in ("request", "response")
    )
    assert sorted(requests.union(responses).collect()) == [
        ("request",),
        *[("response",)] * 3,
    ]
    assert df.count() == len(CRAWL_RECORDS)


def test_downstream_filter_does_not_change_pushed_filter(spark, crawl):
    df = warc.read_warc(
        spark, str(crawl / "plain.warc"), where="record_type = 'response'"
    )
    assert df.union(df.filter("target_uri > 'http://c'")).count() == 3 + 1


@pytest.mark.parametrize(
    ("condition", "hosts"),
    [
        (datasource.StringContains(("target_uri",), "//a"), "aa"),
        (
            datasource.Not(datasource.EqualTo(("target_uri",), "http://a.example/")),
            "bc",
        ),
        (datasource.In(("target_uri",), ("http://c.example/", None)), "c"),
        (
            datasource.Not(datasource.In(("target_uri",), ("http://c.example/", None))),
            "",
        ),
        (datasource.IsNull(("x_note",)), "aabc"),
    ],
)
def test_pushed_predicates_use_sql_null_semantics_for_missing_headers(
    spark, crawl, condition, hosts
):
    actual = read_directly(crawl / "plain.warc", "target_uri string", condition)
    assert actual == [(f"http://{host}.example/",) for host in hosts]


def test_pruned_and_filtered_payloads_are_not_decoded(spark, crawl, monkeypatch):
    decoded = []
    monkeypatch.setattr(warc_records, "_decode", lambda body, _: decoded.append(body))
    read_directly(crawl, "http_status int")
    read_directly(
        crawl, "payload binary", datasource.EqualTo(("record_type",), "warcinfo")
    )
    assert decoded == [b"software: test"] * len(LAYOUTS)


@pytest.mark.parametrize("framing", [31, 15, -15], ids=["gzip", "zlib", "bare"])
def test_payload_is_decompressed_unless_truncated_or_oversized(
    spark, tmp_path, monkeypatch, framing
):
    monkeypatch.setattr(warc_records, "MAX_INFLATED_BYTES", 1000)
    at_limit, oversized = (
        zlib.compress(bytes(size), wbits=framing) for size in (1000, 1001)
    )
    http_head = "HTTP/1.1 200 OK\r\nContent-Encoding: deflate"
    bodies = [at_limit, at_limit[:-2], oversized]
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_http_record("response", "a:", http_head, b) for b in bodies)
    )
    assert read_directly(tmp_path, "payload binary") == [
        (bytes(1000),),
        (at_limit[:-2],),
        (oversized,),
    ]


def test_gzip_member_with_declared_length_is_skipped_without_decompression():
    member = warc_records.serialize_record(
        [("WARC-Type", "resource")], LONG_TEXT.encode()
    )
    # Deliberately corrupt the end of the first gzip member.
    archive = member[:-1000] + bytes(1000) + member
    records = warc_records.read_records(io.BufferedReader(io.BytesIO(archive)))
    next(records)
    assert next(records).content(with_payload=True).payload == LONG_TEXT.encode()


@pytest.mark.parametrize(
    "data", [b"<html>", CRAWL_RECORDS[0][:-9], LAYOUTS["whole.warc.gz"][:-30]]
)
def test_corrupt_archive_raises_error_with_filename(spark, tmp_path, data):
    (tmp_path / "cut.warc").write_bytes(data)
    with pytest.raises(ValueError, match="cut.warc is damaged"):
        read_directly(tmp_path, "record_type string")


def test_files_are_packed_into_partitions_by_size(spark, tmp_path):
    for i, size in enumerate([250, 60, 40, 30, 30, 30]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    partitions = warc.WarcReader(
        str(tmp_path), StructType(), partition_bytes=100
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [1, 2, 3]


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        *(
            (page_id, f"http://{page_id}.example/", large_html)
            for page_id in (1, 9, 9, 5, None)
        ),
        *((page_id, None, small_html) for page_id in (2, 3)),
        (4, "http://a.example/\r\nWARC-Type: revisit", None),
        (6, "", ""),
        (7, "http://long.example/", f"\r\n\r\nWARC/1.1\r\n{LONG_TEXT}"),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, PAGES_SCHEMA).coalesce(2),
        "payload",
        "original",
    )
    archive_pages(pages_df, str(tmp_path), fetched_at=datetime(2025, 1, 2, tzinfo=UTC))

    def make_expected_row(page_id, payload):
        is_revisit = payload == large_html.encode() and page_id != 9
        type_and_original_id = ("revisit", 9) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_original_id,
        )

    assert sort_rows(read_archived_pages(spark, str(tmp_path)).collect()) == sort_rows(
        make_expected_row(page_id, (html or "").encode()) for page_id, _, html in pages
    )
    references = read_directly(
        tmp_path, "page_id string, record_id string, refers_to string"
    )
    assert {refers_to for *_, refers_to in references if refers_to} == {
        record_id for page_id, record_id, _ in references if page_id == "9"
    }
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_bytes.count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") == len(pages)
    assert archive_bytes.count(large_html.encode()) == 2


def test_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(
        create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
    )
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_files_roll_over_and_failed_write_commits_nothing(spark, tmp_path):
    warc.register(spark)
    df = spark.range(6, numPartitions=2).selectExpr("id", "string(id) AS record_id")
    failing_df = df.filter("assert_true(id < 5) IS NULL").drop("id")
    with pytest.raises(PySparkException):
        warc.write_warc(failing_df, str(tmp_path))
    df.drop("id").write.save(str(tmp_path), "warc", "append", partitionBytes=1)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 6
    assert sorted(read_directly(tmp_path, "record_id string")) == [
        (str(n),) for n in range(6)
    ]


def test_archives_pages_from_thread_without_active_session(spark, tmp_path):
    pages_df = create_small_dataframe(
        spark, [(1, "https://example.org/", "<p>one</p>")], PAGES_SCHEMA
    )
    with ThreadPoolExecutor(1) as pool:
        pool.submit(archive_pages, pages_df, str(tmp_path)).result()
    assert collect_tuples(
        read_archived_pages(spark, str(tmp_path)), "page_id", "payload_bytes"
    ) == [(1, 10)]
