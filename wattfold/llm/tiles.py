"""Tiled pairwise comparison within groups of any size, without shuffling individual pairs.

Each group is hash-partitioned into bounded slices, and each pair of slices forms a tile: a bounded
unit of work for one task. A tile emits one row per linked member with its link count and local
connected component. These are merged into the counts and components of the full graph.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.llm.tasks import materialize
from wattfold.operators.components import connected_components
from wattfold.operators.frames import lookup_join, union_by_name

TILE_COLUMNS = ("group", "low", "high")
_NULL_ID_SENTINEL = 2**63 - 1


def replicate_to_tiles(
    members: DataFrame, rows_per_slice: int | Column, slice_hash: Column
) -> DataFrame:
    """Replicate each row of `members` to every tile of its `group` that includes its slice.

    Adds `slice`, assigned by `slice_hash`, and the tile's two slices `low` <= `high`. Each pair of
    rows in a group is compared in exactly one tile, or skipped if `visitor` is true for both.
    `rows_per_slice` may be an aggregate over the group.
    """
    is_probe = F.col("visitor")
    num_reference_rows = F.count_if(~is_probe)
    num_probe_rows = F.count_if(is_probe)
    sizes = members.groupBy("group").agg(
        F.ceil(num_reference_rows / rows_per_slice).alias("home"),
        F.ceil(num_probe_rows / rows_per_slice).alias("away"),
        F.count("*").alias("rows"),
    )
    sizes = materialize(sizes.filter("home > 0 AND rows > 1").drop("rows"))
    reference_slices, probe_slices, row_slice, other_slice = map(
        F.col, ("home", "away", "slice", "other")
    )
    # Slices of probe (`visitor`) rows are numbered after those of the reference rows.
    slice_id = F.when(
        is_probe, reference_slices + F.pmod(slice_hash, probe_slices)
    ).otherwise(F.pmod(slice_hash, reference_slices))
    return (
        lookup_join(members, sizes, ["group"])
        .withColumn("slice", slice_id)
        .withColumn(
            "last",
            F.when(is_probe, reference_slices).otherwise(
                reference_slices + probe_slices
            )
            - 1,
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .withColumns(
            {
                "low": F.least(row_slice, other_slice),
                "high": F.greatest(row_slice, other_slice),
            }
        )
        .drop("home", "away", "last", "other", "visitor")
    )


def tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two slices and whether they are the same slice."""
    slices = tile["slice"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(slices == low), np.flatnonzero(slices == high), low == high


def make_node(first_id: Column, key: Column) -> Column:
    """Build the graph node for an item and its duplicates. Nodes sort by id, with nulls last."""
    return F.struct(
        F.coalesce(first_id.cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        key.alias("key"),
    )


def get_node_id(node: Column) -> Column:
    """Return the minimum id among the duplicates that a node represents."""
    return F.nullif(node["id"], F.lit(_NULL_ID_SENTINEL))


def summary_schema(tiles: DataFrame) -> str:
    """Return the DDL schema of the `LinkSummary` rows for these tiles."""
    node = tiles.schema["node"].dataType.simpleString()
    return f"node {node}, root {node}, links long"


class LinkSummary:
    """Tracks each row's link count and union-find root for a tile with `node` and `copies`."""

    def __init__(self, tile: pa.RecordBatch):
        # Rooting at the minimum id keeps a dense group's tiles consistent, saving iterations later.
        by_id = np.argsort(tile["node"].field("id").to_numpy(), kind="stable")
        self._nodes = tile["node"].take(by_id)
        self._copies = tile["copies"].to_numpy()[by_id]
        self._ranks = np.argsort(by_id)
        self._roots = np.arange(len(tile))
        self._links = np.zeros(len(tile), np.int64)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add a link between rows `a[i]` and `b[i]` for each i."""
        a, b = self._ranks[a], self._ranks[b]
        np.add.at(self._links, a, self._copies[b])
        np.add.at(self._links, b, self._copies[a])
        while (roots_differ := self._roots[a] != self._roots[b]).any():
            a = self._roots[a[roots_differ]]
            b = self._roots[b[roots_differ]]
            np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def rows(self) -> Sequence:
        """Return (node, root, links) for linked rows, where `links` sums the neighbours' `copies`."""
        linked = np.flatnonzero(self._links)
        return (
            self._nodes.take(linked),
            self._nodes.take(self._roots[linked]),
            self._links[linked],
        )


def link_classes(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return (key, n_links, class_id, leads) for each item that has a duplicate or a link.

    `items` must have `node` and `copies`. `class_id` is the minimum id in the item's connected
    component, and `leads` marks the component's root item, which holds that id.
    """
    summaries = materialize(summaries)
    node_stats = union_by_name(
        items.filter("copies > 1").select("node", (F.col("copies") - 1).alias("links")),
        summaries.drop("root"),
        connected_components(summaries.drop("links")),
    )
    root = F.coalesce(F.min("root"), F.col("node"))
    components = node_stats.groupBy("node").agg(
        F.sum("links").alias("n_links"), root.alias("root")
    )
    return materialize(
        components.select(
            "node.key",
            "n_links",
            get_node_id(F.col("root")).alias("class_id"),
            (F.col("root") == F.col("node")).alias("leads"),
        )
    )
