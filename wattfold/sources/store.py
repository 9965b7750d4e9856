"""Access to all tables written by jobs, stored under a single root directory."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattfold.session import new_scratch_path
from wattfold.sources.folder import Folder
from wattfold.sources.schemas import RAW_TABLES, RawTable
from wattfold.sources.table import TableLayout, Table


class Store:
    """A collection of tables under `root`, which must be accessible to all executors.

    `raw/` holds ingested history, `marts/` holds published tables, `state/` holds incremental job
    state persisted between runs, `quarantine/` holds rejected input and `checkpoints/` holds
    streaming checkpoints.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the store at `root`, defaulting to a new store in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def raw(self, table: RawTable) -> Table:
        """Return a raw table with its declared layout and schema."""
        return Table(
            self.spark, f"{self.root}/raw/{table.name}", table.layout, table.schema
        )

    def raw_named(self, name: str) -> Table:
        """Return a raw table by name (e.g. `cities`), using its last committed layout and schema."""
        return Table(self.spark, f"{self.root}/raw/{name}")

    def scan_raw(self) -> dict[str, DataFrame]:
        """Read the current snapshots of the four raw tables, keyed by table name."""
        return {table.name: self.raw(table).read() for table in RAW_TABLES}

    def mart(
        self, name: str, layout: TableLayout | None = None, schema: str | None = None
    ) -> Table:
        """Return a mart table. Only `name` is required for reading."""
        return Table(self.spark, f"{self.root}/marts/{name}", layout, schema)

    def mart_names(self) -> list[str]:
        """List the names of all published marts."""
        names = Folder(self.spark, f"{self.root}/marts").matching("*")
        return [name for name in names if self.mart(name).exists()]

    def state(self, name: str, layout: TableLayout, schema: str | None = None) -> Table:
        """Return an incremental job's internal state table."""
        return Table(self.spark, f"{self.root}/state/{name}", layout, schema)

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table, which holds rejected rows and their `reason`."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")

    def tables(self) -> list[Table]:
        """List the existing tables across all layers."""
        names = Folder(self.spark, self.root).matching("*/*")
        tables = (Table(self.spark, f"{self.root}/{name}") for name in names)
        return [table for table in tables if table.exists()]

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream `name`."""
        return f"{self.root}/checkpoints/{name}"

    def materialize(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite the mart `name`, register a temp view of the same name and return its rows."""
        mart_df = self.mart(name, layout).replace(df)
        mart_df.createOrReplaceTempView(name)
        return mart_df

    def set_aside(self, name: str, rejected: DataFrame, keys: Sequence[str]) -> None:
        """Quarantine rejected rows, skipping those whose `keys` are already quarantined."""
        self.quarantine(name).insert_if_absent(rejected, keys)
