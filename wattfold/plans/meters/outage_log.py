"""An incrementally maintained log of meter status events that handles out-of-order arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.frames import union_by_name
from wattfold.plans.meters.outages import (
    METER_KEYS,
    METER_TS_KEYS,
    extract_outages,
    get_status_events,
    with_recovery,
)
from wattfold.sources.ledger import StateTable
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker, get_earliest_partition

_COLUMNS = "meter_id string, ts timestamp, is_online boolean, is_offline boolean, recovered_ts timestamp"


class OutageLog(StateTable):
    """State table of status events, each with the meter's next online timestamp.

    Rows are partitioned by recovery date, and stay in the undated partition until they have one.
    An event can only affect rows that recover after it, so a batch reads only its own meters in
    partitions from its earliest event onward, and writes only the changed rows.
    """

    def __init__(self, store: Store, name: str):
        super().__init__(
            store, name, TableLayout("recovered_ts", order_by=("meter_id",)), _COLUMNS
        )

    def add(self, events: DataFrame, marker: ProgressMarker) -> None:
        """Merge events into the log idempotently."""
        new_events = get_status_events(events)

        def merge_events(existing: DataFrame) -> DataFrame:
            flags = (
                F.bool_or(name).alias(name) for name in ("is_online", "is_offline")
            )
            return with_recovery(
                union_by_name(existing, new_events).groupBy(METER_TS_KEYS).agg(*flags)
            )

        if first_day := get_earliest_partition(new_events):
            self.revise(
                new_events.select(METER_KEYS),
                self.table.days(since=first_day),
                merge_events,
                marker,
            )

    def switches_from(self, day: str) -> DataFrame:
        """Read status events from `day` onward, plus enough history for each meter's initial state."""
        return self.read(self.table.days(since=day))

    def outages(self) -> DataFrame:
        """Return open and closed outages, matching the output of `pair_outages`."""
        return extract_outages(self.read())
