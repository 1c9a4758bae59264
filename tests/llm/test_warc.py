"""Archives written and read back. The pages and the damaged records are made up for the tests."""

import gzip
import hashlib
import io
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.datasource import EqualTo, StringEndsWith
from pyspark.sql.types import StructType

from clientela.llm import queries
from clientela.llm.warc_pages import archive_pages, restore_pages
from clientela.llm.warc_records import parse_http_message, pack_record, read_records
from clientela.llm.warc_source import WarcReader, read_warc
from tests.support import assert_same_rows, tuples

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *((page_id, f"http://{page_id}.example/", LARGE) for page_id in (3, 7, 7, 5, None)),
    *((page_id, None, SMALL) for page_id in (10, 11)),
    (12, "http://a.example/\r\nWARC-Type: revisit", None),
    (13, "", ""),
    (14, "http://città.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (15, "http://long.example/", "long " * 400_000),
]


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr("*", "1 AS payload", "2 AS copies")


def build_expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        yield page_id, payload, *(
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )


def make_external_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


EXTERNAL_RECORDS = [
    make_external_record("warcinfo", b"software: none", "X-Note: folded", "\tline"),
    make_external_record(
        "request", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: http://a.example/"
    ),
    make_external_record(
        "response",
        b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nno\r\n1;x\r\nt\r\n0\r\n\r\n",
        "WARC-Target-URI: http://b.example/",
        "Content-Type: application/http;msgtype=response",
    ),
    make_external_record("metadata", b""),
]


def test_query_matches_source_pages(spark, sample_dir, sample):
    rows = list(zip(*sample["pages"].to_pydict().values()))
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *rest)
        for page_id, payload, *rest in build_expected_records(rows)
    ]
    assert_same_rows(tuples(queries.round_trip_pages(spark, sample_dir)), expected)


@pytest.mark.parametrize("rows", [PAGES, []])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, rows):
    folder = str(tmp_path / "più pagine")
    archive_pages(pages(spark, rows), folder, file_bytes=600)
    columns = "page_id", "payload", "record_type", "refers_to"
    restored = tuples(restore_pages(spark, folder), *columns)
    assert_same_rows(restored, build_expected_records(rows))
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(folder).iterdir()
    )
    assert content.count(LARGE.encode()) == (2 if rows else 0)


def test_reads_uncompressed_and_single_or_multi_member_gzip_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    responses_df = read_warc(spark, str(tmp_path), "record_type = 'response'")
    assert (
        tuples(responses_df, "record_index", "http_status", "payload")
        == [(2, 404, b"not")] * 3
    )
    first_record = read_warc(spark, str(tmp_path / "plain.warc")).first()
    assert (first_record.headers["x-note"], first_record.payload) == (
        "folded line",
        b"software: none",
    )


def test_filter_pushdown_follows_sql_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    for condition, expected in {
        "target_uri <> 'http://a.example/'": [2],
        "NOT target_uri <=> 'http://a.example/' AND content_length > 0": [0, 2],
        "record_type NOT IN ('request', 'warcinfo') AND target_uri IS NULL": [3],
        "record_type LIKE 're%' AND http_status IS NULL": [1],
    }.items():
        actual = read_warc(spark, str(tmp_path), condition).collect()
        assert [row.record_index for row in actual] == expected, condition


def test_loaded_archive_is_reusable_across_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    requests_df = records_df.filter("record_type = 'request'")
    trailing_df = records_df.filter("record_index > 1")
    assert (
        requests_df.count(),
        records_df.count(),
        requests_df.union(trailing_df).count(),
    ) == (1, 4, 3)


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    noise = b"".join(hashlib.sha256(bytes([byte])).digest() for byte in range(256)) * 20
    corrupt_record = bytearray(pack_record({"WARC-Type": "resource"}, noise, level=0))
    corrupt_record[20_000:] = b"\xff" * (len(corrupt_record) - 20_000)
    valid_record = pack_record({"WARC-Type": "metadata"}, b"wanted", level=6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    metadata_df = read_warc(spark, str(tmp_path), "record_type = 'metadata'")
    assert tuples(metadata_df, "payload") == [(b"wanted",)]
    assert read_warc(spark, str(tmp_path), columns=["record_type"]).count() == 2
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_files_are_pruned_and_partitioned_by_size(tmp_path):
    sizes = {"a.warc": 90, "b.warc": 50, "c.warc": 40, "d.warc.gz": 70, "e.txt": 9}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(StructType(), {"path": str(tmp_path), "partitionBytes": "100"})
    unsupported_filter = EqualTo(("http_status",), 200)
    assert reader.pushFilters(
        [StringEndsWith(("path",), ".warc"), unsupported_filter]
    ) == [unsupported_filter]
    partition_files = [
        [Path(path).stem for path in partition.value]
        for partition in reader.partitions()
    ]
    assert partition_files == [["a"], ["b", "c"]]


@pytest.mark.parametrize(
    "content", [EXTERNAL_RECORDS[0][:-9], pack_record({}, b"block", 6)[:-1], b"<html>"]
)
def test_truncated_or_non_warc_file_raises_even_if_no_block_is_read(content):
    with pytest.raises((EOFError, ValueError)):
        list(read_records(io.BytesIO(content)))


def test_body_mislabeled_as_chunked_is_returned_unchanged():
    assert parse_http_message(b"HTTP/1.1 200\nTransfer-Encoding: chunked\n\n<p>") == (
        200,
        b"<p>",
    )
