"""Tracking of unprocessed input rows for incremental jobs.

Timestamps are unreliable for this because rows can arrive late. New data is instead tracked by
file for a data directory, and by commit for a store's raw table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.session import create_summary_df
from wattfold.sources.inputs import literal_path, get_input_table
from wattfold.sources.schemas import input_schema
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker

_COLUMNS = "batch bigint, input string, path string, revision string"
_LAST_BATCH = "last_batch"
_FIRST_BATCH = "first_batch"


@dataclass(frozen=True)
class Batch:
    """The new rows of each input, or all rows for a full refresh if `starts_over` is set."""

    number: int
    starts_over: bool
    frames: Sequence[DataFrame]


class ArrivalTracker:
    """Track new data in the `inputs` of a data directory or store as numbered batches.

    Each batch is logged before it is yielded, so it is replayed with the same rows after a restart.
    The next batch is a full refresh if previously yielded rows have been updated or deleted, or if
    the source directory has changed.
    """

    def __init__(self, store: Store, name: str, data_dir: str, inputs: Sequence[str]):
        self._spark = store.spark
        self._data_dir = str(data_dir).rstrip("/")
        self._log = store.state(f"{name}_arrivals", TableLayout(), _COLUMNS)
        self._tables = {
            name: get_input_table(store.spark, data_dir, name) for name in inputs
        }

    def after(self, last_processed: int | None) -> Iterator[Batch]:
        """Yield the batches after `last_processed`. Process each before requesting the next."""
        last_logged = self._log.position(_LAST_BATCH)
        if last_logged is not None and last_logged != last_processed:
            yield self._batch(
                self._log.read().filter(F.col("batch") == last_logged).collect()
            )
        if (
            entries := self._record(0 if last_logged is None else last_logged + 1)
        ) is not None:
            yield self._batch(entries)

    def _record(self, batch_id: int) -> list[tuple] | None:
        """Log new data as batch `batch_id` and return its entries, or None if nothing changed."""
        tables = {name: table for name, table in self._tables.items() if table}
        versions = {name: table.version() for name, table in tables.items()}
        appended = {
            name: table.appended_between(
                self._log.position(table.path), versions[name].number
            )
            for name, table in tables.items()
        }
        markers = [
            ProgressMarker(_LAST_BATCH, batch_id),
            ProgressMarker(self._data_dir, batch_id),
        ]
        markers += [
            ProgressMarker(table.path, versions[name].number)
            for name, table in tables.items()
        ]
        is_new_source = self._log.position(self._data_dir) != batch_id - 1
        files = self._files()
        new_files = (
            None if is_new_source or None in appended.values() else self._added(files)
        )
        if new_files is None:
            new_files = files.collect()
            appended = {name: version.folders for name, version in versions.items()}
            markers.append(ProgressMarker(_FIRST_BATCH, batch_id))
        elif not new_files and not any(appended.values()):
            return None
        entries = [(batch_id, *file) for file in new_files]
        entries += [
            (batch_id, name, folder, None)
            for name in tables
            for folder in appended[name]
        ]
        self._log.append(create_summary_df(self._spark, entries, _COLUMNS), *markers)
        return entries

    def _added(self, files: DataFrame) -> list[tuple] | None:
        """Return the `files` not yet logged, or None if a logged file was modified or deleted."""
        since_refresh = F.col("batch") >= self._log.position(_FIRST_BATCH)
        logged_files = (
            self._log.read()
            .filter(since_refresh & F.isnotnull("revision"))
            .drop("batch")
        )
        # Order matters: a file modified between the two anti joins must not be treated as new.
        new_files = files.join(logged_files, files.columns, "left_anti").collect()
        return (
            new_files
            if logged_files.join(files, files.columns, "left_anti").isEmpty()
            else None
        )

    def _files(self) -> DataFrame:
        """List (input, path, revision) for the data directory files that a scan would discover."""
        revision = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
        files = create_summary_df(self._spark, [], _COLUMNS).drop("batch")
        for name in (name for name, table in self._tables.items() if not table):
            listing = self._spark.read.format("binaryFile").load(
                literal_path(self._path_of(name))
            )
            files = files.union(listing.select(F.lit(name), "path", revision))
        return files

    def _batch(self, entries: Sequence[tuple]) -> Batch:
        frames = []
        for name, table in self._tables.items():
            schema = input_schema(name)
            paths = [path for _, input_name, path, _ in entries if input_name == name]
            if table:
                frames.append(table.read_folders(paths).select(schema.names))
            else:
                # Set `basePath` for partition discovery on directories like `city=Austin`.
                is_directory = any(f"/{name}.parquet/" in path for path in paths)
                options = {"basePath": self._path_of(name)} if is_directory else {}
                reader = self._spark.read.schema(schema).options(**options)
                frames.append(reader.parquet(*map(literal_path, paths)))
        batch_id = self._log.position(_LAST_BATCH)
        return Batch(batch_id, batch_id == self._log.position(_FIRST_BATCH), frames)

    def _path_of(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
