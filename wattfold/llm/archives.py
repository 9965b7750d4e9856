"""Archive I/O using Spark's built-in file sources, with files read as (path, content) rows."""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattfold.llm.tasks import ColumnBatches, map_batches
from wattfold.sources.folder import Folder

_CHUNK_BYTES = 2**22


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in a directory as a (path, content) row. Each file must fit in task memory."""
    return spark.read.format("binaryFile").load(input_dir).select("path", "content")


def parse_archives(
    archives_df: DataFrame, parse: Callable[[BinaryIO], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `parse` to each plain or gzipped archive and return the records as rows of `schema`.

    Adds `archive` and `problem` columns. A decompression error stops parsing of that archive and
    emits an error row. Null or empty archives yield no records.
    """
    schema = f"archive string, {schema}, problem string"
    column_names = StructType.fromDDL(schema).names

    def parse_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].fill_null(b"")
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            records, flushed_offset = [], 0
            try:
                for record in parse(stream):
                    records.append(record | {"archive": path})
                    if stream.tell() - flushed_offset > _CHUNK_BYTES:
                        yield [
                            [record.get(name) for record in records]
                            for name in column_names
                        ]
                        records, flushed_offset = [], stream.tell()
            except (EOFError, gzip.BadGzipFile, zlib.error):
                records.append({"archive": path, "problem": "damaged compression"})
            yield [[record.get(name) for record in records] for name in column_names]

    return map_batches(archives_df.select("path", "content"), parse_batch, schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member so that readers can seek to it.

    The result always ends in a zero byte. A member's last byte is the most significant byte of its
    uncompressed size; when that is nonzero (16 MiB or more), an empty member is appended.
    """
    member = zlib.compress(record, level, wbits=31)
    return member if member.endswith(b"\0") else member + zlib.compress(b"", wbits=31)


def write_members(
    members_df: DataFrame, output_dir: str, suffix: str, records_per_file: int
) -> None:
    """Concatenate the `gzip_member` values in column `member` into files in a new directory.

    Spark has no binary sink, but its text sink writes bytes unchanged with a separator after each
    row. Using the member's trailing zero byte as that separator reproduces the member exactly,
    while Spark handles task retries and file system support.
    """
    trimmed_member = (
        F.col("member").substr(F.lit(1), F.length("member") - 1).cast("string")
    )
    writer = members_df.select(trimmed_member).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    folder = Folder(members_df.sparkSession, output_dir)
    for name in folder.matching("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + suffix)
