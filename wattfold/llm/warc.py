"""Read and write WARC 1.0 (ISO 28500) archives as DataFrames with one row per record."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from wattfold.llm.archives import gzip_member, parse_archives, read_up_to, write_members
from wattfold.llm.arrays import weighted_slices
from wattfold.llm.tasks import ColumnBatches, map_batches
from wattfold.llm.text import byte_lengths

# Column name -> WARC header field name.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# A record's content block is its optional HTTP header followed by its payload.
RECORD_COLUMNS = (*HEADER_FIELDS, "http_header", "payload")
RECORD_SCHEMA = ", ".join(
    f"{name} {'string' if name in HEADER_FIELDS else 'binary'}"
    for name in RECORD_COLUMNS
)
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header, including the trailing blank line, and its payload."""
    header_end = match.end() if (match := _BLANK_LINE.search(block)) else len(block)
    return block[:header_end], block[header_end:]


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 2_000,
    gzip_level: int = 3,
) -> None:
    """Write rows with `RECORD_COLUMNS` to `.warc.gz` files in `output_dir`, which must not exist.

    Null fields are omitted, control characters in fields are percent-encoded, and a null header or
    payload is treated as empty. Length and block digest are computed. Other columns are ignored.
    """

    def compress_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for row_slice in weighted_slices(byte_lengths(batch["payload"]) + 1, 2**22):
            yield (
                [
                    gzip_member(_serialize_record(row), gzip_level)
                    for row in batch[row_slice].to_pylist()
                ],
            )

    members = map_batches(
        records.select(*RECORD_COLUMNS), compress_batch, "member binary"
    )
    write_members(members, output_dir, ".warc.gz", records_per_file)


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC files given as (path, content) into records with `archive` and `problem` columns.

    `problem` is null unless a record is truncated or its block digest does not match. Unparseable
    bytes produce one row containing only a problem, and parsing resumes at the next record.
    """
    return parse_archives(archives, _parse_records, RECORD_SCHEMA)


def _serialize_record(record: dict) -> bytes:
    block = (record["http_header"] or b"") + (record["payload"] or b"")
    header_lines = [
        f"{field}: {_CONTROL.sub(lambda match: f'%{ord(match[0]):02X}', record[name])}"
        for name, field in HEADER_FIELDS.items()
        if record[name] is not None
    ]
    header_lines += [
        f"WARC-Block-Digest: {sha1_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.0", *header_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    for line in stream:
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        if re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            is_resyncing = False
            yield _record(fields, read_up_to(stream, int(fields["content-length"])))
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"problem": "unreadable header"}


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the blank line, lowercasing names and joining continuation lines."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip()
    return fields


def _record(fields: dict[str, str], block: bytes) -> dict:
    record = {name: fields.get(field.lower()) for name, field in HEADER_FIELDS.items()}
    is_http = fields.get("content-type", "").startswith("application/http")
    record["http_header"], record["payload"] = (
        split_http(block) if is_http else (b"", block)
    )
    expected_digest = fields.get("warc-block-digest", "")
    if len(block) < int(fields["content-length"]):
        record["problem"] = "truncated"
    elif re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != sha1_digest(block):
        record["problem"] = "wrong block digest"
    return record
