"""Conversion of legacy ARC web archives, versions 1 and 2, to WARC.

An ARC file is a version block followed by records. Each record has a version-specific header line
and a content block of the declared length. ARC lacks fields that WARC requires, so record IDs, ISO
timestamps, record types and digests are generated deterministically.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.llm.archives import parse_archives, read_up_to
from wattfold.llm.tasks import join_annotations, materialize, unpack_row
from wattfold.llm.warc import (
    HTTP_RESPONSE,
    IDENTICAL_PAYLOAD,
    RECORD_SCHEMA,
    sha1_digest,
    split_http,
    write_warc,
)

# Old crawlers left spaces in URLs and content types, so anchor the match on the date between them.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>[-.:0-9A-Fa-f]+) (?P<date>\d{8,17}) (?P<mime>\S.*?) "
)
_LENGTH_PATTERN = rb"(?P<length>\d{1,18})\r?\n?"
HEADER_PATTERNS = {
    # URL IP-address Archive-date Content-type Archive-length
    1: re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN),
    # URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Length
    2: re.compile(
        _HEADER_PREFIX_PATTERN + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ " + _LENGTH_PATTERN
    ),
}
VERSION_BLOCK = b"filedesc://"
_MAX_HEADER_BYTES = 2**20
_INVALID_URI_BYTES = re.compile(rb"[^\x21-\x7e]")


def convert_arc(
    archives_df: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert ARC files, given as (path, content) rows, to WARC files in a new `output_dir`.

    Payloads are deduplicated; see `mark_revisits` for the last two parameters. Corrupt records do
    not fail the job and are returned as (archive, offset, target_uri, problem) rows.
    """
    records_df = materialize(parse_arc(archives_df))
    parsed_df = records_df.filter(F.col("record_type").isNotNull())
    write_warc(mark_revisits(parsed_df, precedence, min_revisit_bytes), output_dir)
    corrupt_df = records_df.filter(F.col("problem").isNotNull())
    return corrupt_df.select("archive", "offset", "target_uri", "problem")


def parse_arc(archives_df: DataFrame) -> DataFrame:
    """Parse ARC files, given as (path, content) rows, into equivalent WARC records.

    Files may be plain, gzipped or concatenated; null or empty files yield no records. A version
    block becomes `warcinfo`, an HTTP or DNS response becomes `response`, and anything else becomes
    `resource`. The record ID is a name-based UUID derived from the version block, uncompressed
    `offset`, header line and digest, so a duplicate file yields duplicate records with the same IDs.

    Records shorter than their declared length are kept and marked truncated. A run of invalid
    header lines yields one row with only an offset and a `problem`; parsing resumes at the next
    valid header.
    """
    schema = f"offset long, {RECORD_SCHEMA}, payload_bytes long, payload_sha256 binary"
    return parse_archives(archives_df, _parse_records, schema)


def mark_revisits(
    records_df: DataFrame, precedence: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Replace responses with duplicate payloads by empty revisit records referencing the original.

    The original is the first record ordered by `precedence` (nulls last), date and record ID, all
    ascending. Truncated payloads and those under `min_bytes` are unchanged. `records_df`, the
    output of `parse_arc`, is scanned three times. Only the payloads of duplicate responses and a
    small number of others are shuffled.
    """
    is_eligible = (F.col("record_type") == "response") & F.col("truncated").isNull()
    is_eligible &= F.col("payload_bytes") >= min_bytes
    # Deduplicate on SHA-256 because published SHA-1 collisions appear in crawl data.
    dedup_key = F.when(is_eligible, F.col("payload_sha256"))
    sort_keys = [] if precedence is None else [precedence.isNull(), precedence]
    original_id = F.min(F.struct(*sort_keys, "date", "record_id"))["record_id"].alias(
        "original"
    )
    grouped = records_df.filter(is_eligible).groupBy(dedup_key.alias("key"))
    originals_df = (
        grouped.agg(original_id, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    annotated_df = join_annotations(records_df, dedup_key, materialize(originals_df))

    updates = {
        "record_type": F.lit("revisit"),
        "refers_to": F.col("original"),
        "profile": F.lit(IDENTICAL_PAYLOAD),
        "payload": F.lit(b""),
    }
    is_duplicate = F.col("original") != F.col("row.record_id")
    row = F.col("row")
    columns = {
        name: F.when(is_duplicate, value).otherwise(row[name])
        for name, value in updates.items()
    }
    return unpack_row(annotated_df, **columns)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version = 1
    warcinfo_id = None
    offset = 0
    is_resyncing = False
    while line := stream.readline(_MAX_HEADER_BYTES):
        is_version_block = line.startswith(VERSION_BLOCK)
        if is_version_block:
            version = 2 if HEADER_PATTERNS[2].fullmatch(line) else 1
        header = HEADER_PATTERNS[version].fullmatch(line)
        if header and (date := _to_iso_timestamp(header["date"].decode())):
            record = _to_warc_record(header, read_up_to(stream, int(header["length"])))
            warcinfo_id = None if is_version_block else warcinfo_id
            uuid_name = (
                f"{warcinfo_id} {offset} {line.hex()} {record['payload_digest']}"
            )
            record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
            record |= {"record_id": record_id, "date": date, "warcinfo_id": warcinfo_id}
            if is_version_block:
                record |= dict.fromkeys(("target_uri", "ip_address", "payload_digest"))
                record["record_type"], warcinfo_id = "warcinfo", record_id
            is_resyncing = False
            yield record | {"offset": offset}
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"offset": offset, "problem": "unreadable header"}
        offset = stream.tell()


def _to_iso_timestamp(digits: str) -> str | None:
    """Convert YYYYMMDDhhmmss in GMT to ISO 8601. Some crawlers wrote fewer or more digits."""
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError:
        return None


def _to_warc_record(header: re.Match, block: bytes) -> dict:
    url = header["url"]
    mime = header["mime"].decode("latin-1")
    ip = header["ip"].decode()
    is_http = block.startswith(b"HTTP/")
    http_header, payload = split_http(block) if is_http else (b"", block)
    record = {
        "record_type": "response" if is_http or url.startswith(b"dns:") else "resource",
        "target_uri": _INVALID_URI_BYTES.sub(
            lambda match: b"%%%02X" % match[0][0], url
        ).decode(),
        "ip_address": None if ip in ("-", "0.0.0.0") else ip,
        "payload_digest": sha1_digest(payload),
        "content_type": HTTP_RESPONSE if is_http else mime if "/" in mime else None,
        "http_header": http_header,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).digest(),
    }
    if len(block) < int(header["length"]):
        record |= {"truncated": "unspecified", "problem": "truncated"}
    return record
