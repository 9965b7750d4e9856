"""ARC and WARC tests using synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, collect_sorted_rows
from wattfold.llm.arc import convert_arc, parse_arc
from wattfold.llm.archives import read_archives
from wattfold.llm.warc import parse_warc

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload resembles a header line, so the parser must use the declared length to find its end.
HEADER_LIKE_PAYLOAD = (
    b"\n\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 5\n\x00\xff"
)


def make_arc_record(header: bytes, block: bytes) -> bytes:
    return b"%b %d\n%b\n" % (header, len(block), block)


ARC_V1 = b"".join(
    [
        make_arc_record(
            b"filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL\n"
        ),
        make_arc_record(
            b"http://a.example/a b 192.0.2.1 19961104142103 text/html; charset=x",
            HTTP + HEADER_LIKE_PAYLOAD,
        ),
        make_arc_record(
            b"dns:a.example 192.0.2.53 199611041421 text/dns", b"a.example. A 192.0.2.1"
        ),
        make_arc_record(b"ftp://a.example/\xe9 0.0.0.0 19961104142105 no-type", b""),
    ]
)
ARC_V2_RECORDS = [
    make_arc_record(
        b"filedesc://two.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\n",
    ),
    make_arc_record(
        b"http://b.example/ 192.0.2.2 20010101000001 text/html 200 abc - 90 two.arc",
        HTTP + HEADER_LIKE_PAYLOAD,
    ),
]
ARC_V2_GZIPPED = b"".join(map(gzip.compress, ARC_V2_RECORDS))


def make_archives_df(spark, *contents: bytes | None):
    rows = [(f"file{i}", content) for i, content in enumerate(contents)]
    return with_clashing_columns(make_df(spark, "path string, content binary", rows))


def test_arc_v1_and_v2_parse_to_equivalent_records(spark):
    records = parse_arc(
        make_archives_df(spark, ARC_V1, ARC_V2_GZIPPED, None, b"")
    ).toArrow()
    assert collect_sorted_rows(
        records, "date", "record_type", "target_uri", "ip_address", "payload"
    ) == [
        ("1996-09-23T14:21:03Z", "warcinfo", None, None, b"1 0 Test\nURL\n"),
        (
            "1996-11-04T14:21:00Z",
            "response",
            "dns:a.example",
            "192.0.2.53",
            b"a.example. A 192.0.2.1",
        ),
        (
            "1996-11-04T14:21:03Z",
            "response",
            "http://a.example/a%20b",
            "192.0.2.1",
            HEADER_LIKE_PAYLOAD,
        ),
        ("1996-11-04T14:21:05Z", "resource", "ftp://a.example/%E9", None, b""),
        ("2001-01-01T00:00:00Z", "warcinfo", None, None, b"2 0 Test\n"),
        (
            "2001-01-01T00:00:01Z",
            "response",
            "http://b.example/",
            "192.0.2.2",
            HEADER_LIKE_PAYLOAD,
        ),
    ]
    assert len(set(collect_sorted_rows(records, "record_id"))) == 6
    reparsed_df = parse_arc(
        make_archives_df(spark, b"".join(ARC_V2_RECORDS), gzip.compress(ARC_V1))
    )
    assert collect_sorted_rows(reparsed_df, "record_id") == collect_sorted_rows(
        records, "record_id"
    )


def test_conversion_deduplicates_payloads(spark, tmp_path):
    large_record = make_arc_record(
        b"http://c.example/ - 20020101000000 text/html", HTTP + b"x" * 2**24
    )
    archives_df = make_archives_df(spark, ARC_V2_GZIPPED, ARC_V1 + large_record)
    assert collect_sorted_rows(convert_arc(archives_df, str(tmp_path / "warc"))) == []
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.warc.gz")
    )
    assert warc_bytes.count(b"WARC/1.0\r\nWARC-Type: ") == 7 and warc_bytes.endswith(
        b"\r\n\r\n"
    )

    records = parse_warc(read_archives(spark, str(tmp_path / "warc"))).collect()
    assert {row.problem for row in records} == {None}
    by_uri = {row.target_uri: row for row in records}
    original = by_uri["http://a.example/a%20b"]
    revisit = by_uri["http://b.example/"]
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest()).decode()
    )
    assert original.payload_digest == revisit.payload_digest == digest
    assert (original.record_type, original.payload) == ("response", HEADER_LIKE_PAYLOAD)
    assert (revisit.record_type, revisit.payload) == ("revisit", b"")
    assert (revisit.refers_to, revisit.http_header) == (original.record_id, HTTP)
    assert len(by_uri["http://c.example/"].payload) == 2**24

    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc(make_archives_df(spark, ARC_V2_GZIPPED), str(tmp_path / "warc"))


def test_conversion_reports_corruption_and_keeps_readable_records(spark, tmp_path):
    malformed_arc = ARC_V2_RECORDS[0] + b"not a header\nnor this\n" + ARC_V2_RECORDS[1]
    truncated_arc = b"http://d.example/ - 20020101000000 text/plain 999999999999\nshort"
    output_dir = str(tmp_path / "warc")
    problems_df = convert_arc(
        make_archives_df(spark, malformed_arc, truncated_arc, ARC_V2_GZIPPED[:-30]),
        output_dir,
    )
    assert collect_sorted_rows(problems_df, "archive", "offset", "problem") == [
        ("file0", len(ARC_V2_RECORDS[0]), "unreadable header"),
        ("file1", 0, "truncated"),
        ("file2", None, "damaged compression"),
    ]
    records_df = parse_warc(read_archives(spark, output_dir)).filter(
        "record_type <> 'warcinfo'"
    )
    expected = [
        ("http://b.example/", None, HEADER_LIKE_PAYLOAD),
        ("http://d.example/", "unspecified", b"short"),
    ]
    assert (
        collect_sorted_rows(records_df, "target_uri", "truncated", "payload")
        == expected
    )


def test_parse_warc_detects_corrupt_records(spark):
    header = (
        b"WARC/1.1\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha1:%b\r\n"
        % (b"A" * 32)
    )
    content = b"junk\n" + header + b"Content-Length: 2\r\n\r\nab\r\n\r\n"
    content += header + b"Content-Length: 9\r\n\r\nab"
    expected = [
        ("truncated", "resource"),
        ("unreadable header", None),
        ("wrong block digest", "resource"),
    ]
    assert (
        collect_sorted_rows(
            parse_warc(make_archives_df(spark, content)), "problem", "record_type"
        )
        == expected
    )


def test_no_archives(spark, tmp_path):
    assert (
        collect_sorted_rows(
            convert_arc(make_archives_df(spark), str(tmp_path / "warc"))
        )
        == []
    )
    assert (
        collect_sorted_rows(parse_warc(read_archives(spark, str(tmp_path / "warc"))))
        == []
    )
