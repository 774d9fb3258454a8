"""Tests for ZIP-packaged web archive round trips and for reading ZIP files written by the standard library."""

import base64
import gzip
import hashlib
import io
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from forecourt.llm.warc_records import parse_record
from forecourt.llm.web_archive import (
    describe_captures,
    find_packages,
    read_index,
    read_records,
    write_packages,
)
from forecourt.llm.zip_directory import list_members, iter_member_lines
from tests.llm.corpora import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content, compression in members:
            package.writestr(name, content, compression)
    return buffer.getvalue()


def make_third_party_package(compression):
    line = (
        b'x)/ 20240101000000 {"url": "x", "filename": "a.warc", "offset": "3", "length": "%d"}'
        % len(WARC_RESOURCE_RECORD)
    )
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(line)
    return make_zip(
        [
            ("archive/a.warc", b"pad" + WARC_RESOURCE_RECORD, compression),
            ("indexes/i.cdx.gz", index, zipfile.ZIP_STORED),
        ]
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_lists_and_reads_zip_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    lines = [str(n).encode() * 9 for n in range(20_000)]
    members = [
        ("é.txt", b"\n".join(lines), zipfile.ZIP_STORED),
        ("b", b"\n".join(lines), zipfile.ZIP_DEFLATED),
    ]
    content = make_zip(
        [*members, ("c", b"tiny", zipfile.ZIP_STORED)],
        comment=b"PK\x05\x06 in a comment is no end",
    )
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    lines_by_member = {
        member.name: list(iter_member_lines(file, member))
        for member in list_members(file)
    }
    assert lines_by_member == {"é.txt": lines, "b": lines, "c": [b"tiny"]}


# The corruption is synthetic.
@pytest.mark.parametrize("damage", [slice(0), slice(-5), slice(5, None)])
def test_rejects_corrupt_package(damage):
    with pytest.raises(ValueError):
        list(
            list_members(
                pa.BufferReader(make_third_party_package(zipfile.ZIP_STORED)[damage])
            )
        )


@pytest.mark.parametrize(
    "record",
    [
        b"x",
        WARC_RESOURCE_RECORD[:-6],
        WARC_RESOURCE_RECORD.replace(
            b"\r\n", b"\r\nWARC-Payload-Digest: sha1:A\r\n", 1
        ),
    ],
)
def test_rejects_corrupt_record(record):
    with pytest.raises(ValueError):
        parse_record(record)


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_round_trip(spark, tmp_path, no_broadcast, min_revisit_bytes):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\0"
    large_html = random.Random(12).randbytes(1_500_000).hex()
    rows = [
        (1, "http://a.test/ b\r\nWARC-Type: x", warc_like_html),
        (2, None, None),
        (3, "", ""),
        (-4, "u", large_html),
    ]
    rows += [
        (9, "u", warc_like_html),
        (None, "v", warc_like_html),
        (5, "u", "same"),
        (5, "u", "same"),
    ]
    refers_to = {1: 9, None: 9} | ({} if min_revisit_bytes else {2: 3})
    archive_dir = str(tmp_path / "my archives")
    write_packages(make_df(spark, rows, PAGES_SCHEMA), archive_dir, min_revisit_bytes)
    records_df = read_records(
        read_index(find_packages(spark, archive_dir)), task_bytes=100_000
    )

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    payload_rows = records_df.filter(col("payload").isNotNull()).collect()
    expected_responses = Counter(page for page in payloads if page[0] not in refers_to)
    assert (
        Counter((row.page_id, bytes(row.payload)) for row in payload_rows)
        == expected_responses
    )
    assert Counter(
        tuple(row)[:5] for row in describe_captures(records_df).collect()
    ) == Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, payload in payloads
    )
    assert all(
        zipfile.ZipFile(package).testzip() is None for package in tmp_path.glob("*/*")
    )
    with pytest.raises(FileExistsError):
        write_packages(make_df(spark, rows, PAGES_SCHEMA), archive_dir)


def test_retried_task_writes_one_complete_package(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("made-up loss of an executor")

    pages_df = spark.range(100, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    write_packages(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), str(tmp_path)
    )
    records_df = read_records(read_index(find_packages(spark, str(tmp_path))))
    assert sorted(row.page_id for row in records_df.collect()) == list(range(100))


def test_reads_third_party_package_unless_warc_is_deflated(spark, tmp_path):
    (tmp_path / "stored.zip").write_bytes(make_third_party_package(zipfile.ZIP_STORED))
    (record,) = read_records(read_index(find_packages(spark, str(tmp_path)))).collect()
    assert (record.record_type, record.page_id, record.payload) == (
        "resource",
        None,
        b"hello",
    )
    (tmp_path / "deflated.zip").write_bytes(
        make_third_party_package(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(Exception, match="no stored member a.warc"):
        read_index(find_packages(spark, str(tmp_path)))


def test_empty_input_produces_no_captures(spark, tmp_path):
    packages = write_packages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert describe_captures(read_records(read_index(packages))).isEmpty()
