"""Common definition shared by the three marts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from wattfold.operators.frames import union_by_name
from wattfold.operators.ordered import AggFunction
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout


@dataclass(frozen=True)
class Mart:
    """A mart defined by mergeable partial aggregates and the measures derived from them.

    Full rebuilds, incremental merges and streaming all use the same aggregates, which keeps their
    results consistent. `fact_count` names the aggregate that counts fact rows; a key only appears
    in the mart if it has any.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    layout: TableLayout
    folds: Mapping[str, AggFunction]
    fact_count: str
    measures: Callable[..., dict[str, Column]]

    def fold(
        self, *partial_aggs: DataFrame, also: tuple[Column, ...] = ()
    ) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.folds.items()
        )
        return union_by_name(*partial_aggs).groupBy(*self.keys).agg(*agg_exprs, *also)

    def finish(
        self, aggregates: DataFrame, *also: Column, **measure_kwargs
    ) -> DataFrame:
        """Compute the mart's output columns from one row of aggregates per key."""
        measures = (
            expr.alias(name) for name, expr in self.measures(**measure_kwargs).items()
        )
        return aggregates.select(*self.keys, *measures, *also)

    def publish(self, store: Store, df: DataFrame) -> DataFrame:
        """Overwrite the mart table with `df` and return its contents."""
        return store.materialize(self.name, df, self.layout)
