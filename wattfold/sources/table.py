"""A versioned Parquet table with atomic commits.

Appending to or overwriting a Parquet folder in place exposes partial results to readers and leaves
them behind if the job fails. Instead, each write goes to a new folder and is committed by a small,
numbered manifest that lists the table's folders:

    data/<tier>-<write id>/utc_day=2025-11-02/*.parquet
    versions/7.json

Files are never deleted, so previously read DataFrames remain valid. Writers apply tiered compaction
to each day partition, so its folder count grows logarithmically with its number of commits.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattfold.functions.temporal import utc_day
from wattfold.operators.frames import union_by_name, time_range
from wattfold.operators.ranking import first_per_key
from wattfold.sources.folder import NO_SUCCESS_FILE_OPTIONS, Folder

# Partition value for rows without a date. It sorts after every date.
UNDATED_PARTITION = "undated"
# Number of folders in the same day and tier that triggers compaction into one next-tier folder.
FOLDERS_PER_TIER = 8
_DAY_COLUMN = "utc_day"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Raised on a conflict with a concurrent writer. Nothing was committed; retry the write."""


class ProgressMarker(NamedTuple):
    """A writer's position, such as a streaming batch ID.

    Committed atomically with the data so that a restarted job can skip completed writes.
    """

    writer: str
    position: int


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning (UTC day of `day_of`) and sort order (`order_by`, then timestamp).

    If `weight` is set, rows that differ only in that column can be merged by summing their weights.
    """

    day_of: str | None = None
    order_by: Sequence[str] = ()
    newest_first: bool = False
    weight: str | None = None

    def day(self) -> Column:
        return day_partition(self.day_of) if self.day_of else F.lit(UNDATED_PARTITION)

    def order(self) -> list[Column | str]:
        sort_fn = F.desc if self.newest_first else F.asc
        return [*self.order_by, *([sort_fn(self.day_of)] if self.day_of else [])]

    def net(self, df: DataFrame) -> DataFrame:
        if not self.weight:
            return df
        grouped = df.groupBy(df.drop(self.weight).columns)
        return grouped.agg(F.sum(self.weight).alias(self.weight)).filter(
            F.col(self.weight) != 0
        )


def day_partition(ts: Column | str) -> Column:
    """Return the day partition value for the timestamp `ts`."""
    return F.coalesce(utc_day(ts).cast("string"), F.lit(UNDATED_PARTITION))


def collect_day_partitions(df: DataFrame, day: Column) -> set[str]:
    """Collect the distinct `day` partition values in `df`. The result is small: one value per day."""
    return {row[0] for row in df.select(day).distinct().collect()}


def get_earliest_partition(df: DataFrame, ts: str = "ts") -> str | None:
    """Return the earliest day partition in `df`, or None if it is empty."""
    return df.agg(utc_day(F.min(ts)).cast("string")).first()[0]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a committed table snapshot. Version 0 is the table before its first commit.

    `edits` counts the commits that may have changed data, which excludes compactions.
    """

    number: int = 0
    edits: int = 0
    schema: dict | None = None
    layout: dict = field(default_factory=dict)
    folders: Sequence[str] = ()
    marks: Mapping[str, int] = field(default_factory=dict)

    def folders_of(self, days: Collection[str] | None) -> list[str]:
        return [
            folder
            for folder in self.folders
            if days is None or _parse_day_partition(folder) in days
        ]


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not committed, and so not yet visible to readers."""

    folders: Sequence[str]
    rows: DataFrame


class Table:
    """A versioned table at `path`. `layout` and `schema` default to those of the latest commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout | None = None,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._layout = layout
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._seen = TableVersion()

    @property
    def layout(self) -> TableLayout:
        return self._layout or TableLayout(**self.version().layout)

    def version(self) -> TableVersion:
        """Return the latest version, using exponential search to avoid listing a long history."""
        number, step = self._seen.number, 1
        if not self._folder.has(_get_version_path(number or 1)):
            number = max(self._version_numbers(), default=0)
        while step:
            if self._folder.has(_get_version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = self._load(number)
        return self._seen

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version().number > 0

    def days(self, since: str = "") -> list[str]:
        """List the partitions on or after `since` in order, with `UNDATED_PARTITION` last."""
        return sorted(
            {
                day
                for day in map(_parse_day_partition, self.version().folders)
                if day >= since
            }
        )

    def scattered_days(self) -> list[str]:
        """List the partitions that are fragmented across multiple folders."""
        folder_counts = Counter(map(_parse_day_partition, self.version().folders))
        return sorted(day for day, count in folder_counts.items() if count > 1)

    def days_touched(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that writing `df` would affect."""
        existing_days = set(self.days())
        if existing_days and self.layout.day_of:
            return existing_days & collect_day_partitions(df, self.layout.day())
        return existing_days

    def position(self, writer: str) -> int | None:
        """Return the last position committed by `writer`, if any."""
        return self.version().marks.get(writer)

    def has_applied(self, *marks: ProgressMarker | None) -> bool:
        """Return whether all `marks` are committed; False if none are given or any is None."""
        if not (marks and all(marks)):
            return False
        committed = self.version().marks
        return all(
            writer in committed and committed[writer] >= position
            for writer, position in marks
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions in `days`."""
        version = self.version()
        return self._scan(version.folders_of(days), self._schema_at(version))

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows in the time range [`start`, `end`), pruning partitions outside it."""
        first_day = start.astimezone(UTC).date().isoformat()
        last_day = (end.astimezone(UTC) - timedelta.resolution).date().isoformat()
        ts = F.col(self.layout.day_of)
        days = [day for day in self.days(first_day) if day <= last_day]
        return self.read(days).filter((ts >= start) & (ts < end))

    def changes_since(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of folders changed since `version_number`, as (removed, added)."""
        latest = self.version()
        before = set(self._load(version_number).folders)
        after = set(latest.folders)
        schema = self._schema_at(latest)
        return self._scan(before - after, schema), self._scan(after - before, schema)

    def appended_between(self, start: int | None, end: int) -> list[str] | None:
        """List the folders appended in versions (`start`, `end`], including any compacted since.

        Return None if the changes were not append-only, or if the history is unknown or expired.
        """
        if (
            start is None
            or start > end
            or not self._folder.has(_get_version_path(start))
        ):
            return None
        previous, appended = self._load(start), []
        for current in map(self._load, range(start + 1, end + 1)):
            if current.edits > previous.edits:
                if set(previous.folders) - set(current.folders):
                    return None
                appended += sorted(set(current.folders) - set(previous.folders))
            previous = current
        return appended if all(map(self._folder.has, appended)) else None

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, such as those returned by `appended_between`."""
        return self._scan(folders, self._schema_at(self.version()))

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        base = self.version()
        if not base.number:
            self._commit(base, StagedWrite([], self._scan([], self._schema_at(base))))

    def stage(
        self, df: DataFrame, clustered: bool = False, tier: int = 0
    ) -> StagedWrite:
        """Write `df` in the table's layout without committing, so that it can be validated first.

        Each file is sorted. `clustered` also sorts across a day's files, co-locating each entity's
        rows for map-side aggregation downstream, at the cost of an extra pass over `df`.
        """
        schema = self._schema or df.schema
        layout = self.layout
        day = utc_day(layout.day_of) if layout.day_of else F.lit(UNDATED_PARTITION)
        rows = df.select(*schema.names, day.alias(_DAY_COLUMN))
        sort_cols = [_DAY_COLUMN, *layout.order()]
        if clustered:
            # Salt with the input partition ID to avoid skew from large numbers of identical rows.
            rows = rows.withColumn("_origin", F.spark_partition_id())
            rows = rows.repartitionByRange(*sort_cols, "_origin").drop("_origin")
        else:
            # Unlike repartitioning by day, rebalancing splits large days into evenly sized files.
            rows = rows.hint("rebalance", *([_DAY_COLUMN] if layout.day_of else []))
        write_dir = f"data/{tier}-{uuid.uuid4().hex}"
        writer = rows.sortWithinPartitions(*sort_cols).write.partitionBy(_DAY_COLUMN)
        writer.options(**NO_SUCCESS_FILE_OPTIONS).parquet(f"{self.path}/{write_dir}")
        folders = self._folder.matching(f"{write_dir}/{_DAY_COLUMN}=*")
        return StagedWrite(folders, self._scan(folders, schema))

    def append(
        self, rows: DataFrame | StagedWrite, *marks: ProgressMarker | None
    ) -> DataFrame:
        """Append `rows` without deduplication and return the written rows.

        This is a no-op if all `marks` are already committed.
        """
        if self.has_applied(*marks):
            return self.read(days=())
        staged = self._staged(rows)
        if staged.folders or any(marks) or not self.exists():
            self._merge_full_tiers()
            base = self.version()
            if self.has_applied(*marks):
                raise ConcurrentWriteError(
                    f"another run has added the same rows to {self.path}"
                )
            self._commit(base, staged, *marks)
        return staged.rows

    def replace(self, rows: DataFrame | StagedWrite) -> DataFrame:
        """Overwrite the entire table with `rows` and return the written rows."""
        staged = self._staged(rows)
        base = self.version()
        self._commit(base, staged, drop=base.folders)
        return staged.rows

    def rewrite(
        self,
        days: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        *marks: ProgressMarker,
    ) -> None:
        """Rewrite the partitions in `days` with `transform`, unless all `marks` are committed.

        If the table has no commits and no declared schema, `transform` receives an empty DataFrame
        with no columns.
        """
        if self.has_applied(*marks):
            return
        base = self.version()
        old_folders = base.folders_of(days)
        schema = self._schema_at(base) if base.number else self._schema or StructType()
        self._commit(
            base,
            self.stage(transform(self._scan(old_folders, schema))),
            *marks,
            drop=old_folders,
        )

    def insert_if_absent(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        probe: Sequence[str] = (),
        mark: ProgressMarker | None = None,
        dated: DataFrame | None = None,
    ) -> DataFrame:
        """Insert and return the rows whose key is not in the table. Existing rows never change.

        Rows are deduplicated by key, keeping the first by `order_by`. Key comparison is null-safe.
        `keys` must include the layout's timestamp column, because only affected partitions are read.

        When `df` is much smaller than those partitions, set `probe` to non-null key columns to
        filter existing rows with a semi join before the shuffle. `mark` is committed with any
        inserted rows. `dated` is an optional summary of `df` covering the same days, used to find
        the affected partitions without an extra pass over `df`.
        """
        self._merge_full_tiers()
        base = self.version()
        existing_keys = df.select(*keys).filter(F.lit(False))
        if folders := base.folders_of(
            self.days_touched(df if dated is None else dated)
        ):
            existing_keys = self._scan(folders, self._schema_at(base)).select(*keys)
            if probe:
                in_range = F.col(self.layout.day_of).between(
                    *time_range(df, self.layout.day_of)
                )
                existing_keys = existing_keys.filter(in_range).join(
                    df, [*probe], "left_semi"
                )
        candidates = union_by_name(
            df.withColumn("_is_new", F.lit(True)),
            existing_keys.withColumn("_is_new", F.lit(False)),
        )
        deduplicated = first_per_key(candidates, keys, ["_is_new", *order_by])
        staged = self.stage(deduplicated.filter("_is_new").drop("_is_new"))
        if staged.folders or not base.number:
            self._commit(base, staged, mark)
        return staged.rows

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`, rewriting only the affected partitions.

        `df` is evaluated multiple times and must have unique, non-null keys.
        """
        self.rewrite(
            self.days_touched(df),
            lambda existing: union_by_name(existing.join(df, [*keys], "anti"), df),
        )

    def compact(self) -> list[str]:
        """Compact each fragmented partition into one clustered folder and return those partitions.

        Safe to run concurrently with appends and inserts.
        """
        days, base = self.scattered_days(), self.version()
        if old_folders := base.folders_of(days):
            self._merge(base, old_folders, clustered=True)
        return days

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders for a retention job to expire by age."""
        unused = set(self._folder.matching(f"data/*/{_DAY_COLUMN}=*")) - set(
            self.version().folders
        )
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def superseded_versions(self) -> list[str]:
        """List all manifests except the latest, in the order a retention job should expire them."""
        return [
            f"{self.path}/{_get_version_path(number)}"
            for number in self._version_numbers()[:-1]
        ]

    def _version_numbers(self) -> list[int]:
        paths = self._folder.matching(_get_version_path("[0-9]*"))
        return sorted(
            int(path.rpartition("/")[2].removesuffix(".json")) for path in paths
        )

    def _merge_full_tiers(self) -> None:
        """Compact full tiers to limit the folder count. Each row is rewritten once per tier."""
        with suppress(ConcurrentWriteError):
            while True:
                base = self.version()
                group_keys = {
                    folder: (_parse_tier(folder), _parse_day_partition(folder))
                    for folder in base.folders
                }
                counts = Counter(group_keys.values())
                candidates = [
                    folder
                    for folder in group_keys
                    if counts[group_keys[folder]] >= FOLDERS_PER_TIER
                ]
                if not candidates:
                    return
                min_tier = min(map(_parse_tier, candidates))
                self._merge(
                    base,
                    [
                        folder
                        for folder in candidates
                        if _parse_tier(folder) == min_tier
                    ],
                )

    def _merge(
        self, base: TableVersion, folders: list[str], clustered: bool = False
    ) -> None:
        rows = self.layout.net(self._scan(folders, self._schema_at(base)))
        staged = self.stage(
            rows, clustered=clustered, tier=max(map(_parse_tier, folders)) + 1
        )
        self._commit(base, staged, drop=folders, edits_rows=False)

    def _load(self, version_number: int) -> TableVersion:
        if not version_number:
            return TableVersion()
        return TableVersion(
            **json.loads(self._folder.read_text(_get_version_path(version_number)))
        )

    def _staged(self, rows: DataFrame | StagedWrite) -> StagedWrite:
        return rows if isinstance(rows, StagedWrite) else self.stage(rows)

    def _schema_at(self, version: TableVersion) -> StructType:
        if self._schema is None and version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._schema or StructType.fromJson(version.schema)

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(1).select(*null_cols).filter(F.lit(False))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _commit(
        self,
        base: TableVersion,
        staged: StagedWrite,
        *marks: ProgressMarker | None,
        drop: Collection[str] = (),
        edits_rows: bool = True,
    ) -> None:
        latest, dropped = self.version(), set(drop)
        version = TableVersion(
            number=latest.number + 1,
            edits=latest.edits + int(edits_rows),
            schema=(self._schema or staged.rows.schema).jsonValue(),
            layout=asdict(self.layout),
            folders=[
                *(name for name in latest.folders if name not in dropped),
                *staged.folders,
            ],
            marks={**latest.marks, **dict(filter(None, marks))},
        )
        has_conflict = (edits_rows and latest.edits != base.edits) or dropped - set(
            latest.folders
        )
        manifest_path = _get_version_path(version.number)
        manifest_json = json.dumps(asdict(version))
        if has_conflict or not self._folder.write_new_text(
            manifest_path, manifest_json
        ):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")


def _get_version_path(version_number: int | str) -> str:
    return f"versions/{version_number}.json"


def _parse_tier(folder: str) -> int:
    return int(folder.split("/")[1].rpartition("-")[0] or 0)


def _parse_day_partition(folder: str) -> str:
    day = folder.rpartition("=")[2]
    return UNDATED_PARTITION if day == _NULL_PARTITION_VALUE else day
