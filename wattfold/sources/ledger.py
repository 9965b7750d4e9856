"""A merge-on-read table updated by appending deltas, so write cost scales with the change size.

An outdated row is retracted by appending it with weight -1, and its replacement is appended with
weight +1. Both reads and compactions sum the weights, so compaction eventually removes the deltas.
"""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.membership import bloom_prefilter
from wattfold.session import cached
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker


class StateTable:
    """A state table of distinct rows."""

    def __init__(
        self, store: Store, name: str, layout: TableLayout, columns: str | None = None
    ):
        weighted_layout = replace(layout, weight="weight")
        self.table = store.state(
            name, weighted_layout, columns and f"{columns}, weight bigint"
        )
        self._net = weighted_layout.net

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current rows. Only day partitions with uncompacted deltas are shuffled."""
        days = set(self.table.days() if days is None else days)
        uncompacted_days = days & set(self.table.scattered_days())
        compacted_df = self.table.read(days - uncompacted_days)
        return union_by_name(
            compacted_df, self._net(self.table.read(uncompacted_days))
        ).drop("weight")

    def read_keys(
        self, keys: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match `keys`, using all of its columns as join keys."""
        distinct_keys = keys.distinct()
        candidates = bloom_prefilter(self.table.read(days), distinct_keys, keys.columns)
        return self._net(
            lookup_join(candidates, distinct_keys, keys.columns, "left_semi")
        ).drop("weight")

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows retracted and the rows added since table version `version`."""
        removed_df, added_df = self.table.changes_since(version)
        changes = self._net(
            union_by_name(added_df, removed_df.withColumn("weight", -F.col("weight")))
        )
        return tuple(
            changes.filter(predicate).drop("weight")
            for predicate in ("weight < 0", "weight > 0")
        )

    def revise(
        self,
        keys: DataFrame,
        days: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        *markers: ProgressMarker,
    ) -> None:
        """Replace the rows matching `keys` in `days` with `transform(rows)`, writing only deltas.

        This is a no-op if all `markers` have already been applied.
        """
        if not days:
            self.table.rewrite(
                (),
                lambda empty_df: _with_weight(transform(empty_df.drop("weight")), 1),
                *markers,
            )
        elif not self.table.has_applied(*markers):
            with cached(self.read_keys(keys, days)) as current_df:
                deltas = self._net(
                    union_by_name(
                        _with_weight(transform(current_df), 1),
                        _with_weight(current_df, -1),
                    )
                )
                self.table.append(deltas, *markers)

    def clear(self, *markers: ProgressMarker) -> None:
        """Delete all rows, unless all `markers` have already been applied."""
        if self.table.exists():
            self.table.rewrite(
                self.table.days(), lambda df: df.filter(F.lit(False)), *markers
            )


def _with_weight(df: DataFrame, weight: int) -> DataFrame:
    return df.withColumn("weight", F.lit(weight).cast("long"))
