"""Streaming alerts for changes in a region's strain level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.operators.frames import union_by_name
from wattfold.operators.series import series_window
from wattfold.plans.grid.strain import (
    level_changes,
    region_strain_totals,
    strain_from_totals,
)
from wattfold.sources.inputs import stream_input
from wattfold.sources.ledger import StateTable
from wattfold.sources.store import Store
from wattfold.sources.table import (
    TableLayout,
    ProgressMarker,
    day_partition,
    get_earliest_partition,
)
from wattfold.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)


class StrainAlertStream:
    """Emit an alert whenever a region's strain level differs from its previous time bucket.

    Late data can add, move or retract alerts. Buckets are partitioned by the day of `next_bucket`,
    so reading from a batch's earliest day onward also includes each region's preceding bucket,
    regardless of its age. Only changed buckets and alerts are written.
    """

    name = "strain_alerts"

    def __init__(self, store: Store):
        self.store = store
        self.buckets = StateTable(
            store,
            f"{self.name}_buckets",
            TableLayout("next_bucket", order_by=("region",)),
            "region string, bucket timestamp, ratio_sum double, ratio_rows bigint,"
            " next_bucket timestamp",
        )
        self.alerts = StateTable(
            store,
            self.name,
            TableLayout("bucket", order_by=("region",)),
            "region string, bucket timestamp, previous_level string, strain_level string,"
            " strain_ratio double",
        )

    def start(
        self, grid: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the stream."""
        projected = grid.select("ts", "region", "load_mw", "capacity_mw")
        return start_stream(self.store, self.name, projected, self._write, trigger)

    def read(self) -> DataFrame:
        """Return the alerts as of the latest batch."""
        return self.alerts.read()

    def _write(self, grid: DataFrame, mark: ProgressMarker) -> None:
        first_day = get_earliest_partition(grid)
        if not first_day:
            return

        def merge_bucket_totals(existing: DataFrame) -> DataFrame:
            next_bucket = F.lead("bucket").over(
                series_window("region").orderBy("bucket")
            )
            return (
                union_by_name(existing, region_strain_totals(grid))
                .groupBy("region", "bucket")
                .agg(
                    F.sum("ratio_sum").alias("ratio_sum"),
                    F.sum("ratio_rows").alias("ratio_rows"),
                )
                .withColumn("next_bucket", next_bucket)
            )

        regions = grid.select("region")
        self.buckets.revise(
            regions, self.buckets.table.days(since=first_day), merge_bucket_totals, mark
        )
        recent_buckets = self.buckets.read_keys(
            regions, self.buckets.table.days(since=first_day)
        )
        alerts = level_changes(strain_from_totals(recent_buckets)).filter(
            day_partition("bucket") >= first_day
        )
        days = self.alerts.table.days(since=first_day)
        self.alerts.revise(
            regions, days, lambda existing: alerts.select(existing.columns), mark
        )


def run_stream_strain_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process all available grid data and return each region's strain level changes."""
    job = StrainAlertStream(Store.open(spark, store_dir))
    job.start(stream_input(spark, data_dir, "grid_conditions"), AVAILABLE_NOW_TRIGGER)
    return job.read()
