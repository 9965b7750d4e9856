"""Near-duplicate embedding detection by a pigeonhole join over subspaces, with no false negatives.

For unit vectors, cosine >= t implies a squared distance of at most 2 - 2t. If the coordinates are
split into blocks, at least one block holds no more than its proportional share of that distance
budget. Each block is therefore range-joined independently, and the union of the candidate pairs is
verified on the full vectors.

A rotation first spreads the variance evenly over the blocks. The range join is a grid join: each
vector is assigned to one cell per block and replicated to the higher neighbouring cells in range.
Dense cells are split into tiles (see `tiles`), which are sorted and swept along one more axis. A
pair is owned by the first block that finds it, so pairs are never shuffled.

Only quantized codes of one byte per coordinate are sent to the cells, with the budget increased to
cover rounding error. A full vector is fetched only for tiles where its code is close to another.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.llm.tasks import ColumnBatches, map_batches, map_groups, materialize
from wattfold.llm.text import flatten_bytes
from wattfold.llm.tiles import (
    TILE_COLUMNS,
    LinkSummary,
    replicate_to_tiles,
    link_classes,
    make_node,
    summary_schema,
    tile_sides,
)
from wattfold.operators.frames import lookup_join

# Approximate total number of vector components per slice.
VALUES_PER_SLICE = 2**19
# A label's grid gains an axis each time its row count doubles beyond this threshold.
CELL_ROWS = 4096
# Quantization steps for a coordinate of average magnitude. Squared distances between codes are
# integers that float32 represents exactly, so every task agrees on which block owns a pair.
_QUANTIZATION_SCALE = 32
# Rounding adds at most one step to a coordinate difference; the rest covers floating-point error.
_ROUNDING_MARGIN = 1.001
_VALUES_PER_STEP = 2**19
# Columns that identify a vector's assignment to a tile.
_TILE_ASSIGNMENT_COLUMNS = ("key", "block", "slice", *TILE_COLUMNS)


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    block_dimensions: int = 8,
    slice_numbers: int = VALUES_PER_SLICE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two rows are linked if they have the same label and dimension and their cosine similarity, in
    double precision, is at least `min_cosine`. `component_id` is the minimum id in the connected
    component, and `kept` flags the rows with that id. A row has no links if its label is null, or
    if its vector is null, empty, zero or has a null or non-finite element. Duplicate rows link to
    each other. A row with a null id is linked like any other, but kept only if every id in its
    component is null. Other columns are ignored. The last three parameters affect only the
    execution plan, never the result.
    """
    if not 0 < min_cosine < 1 or block_dimensions not in (1, 2, 4, 8, 16):
        raise ValueError(
            "min_cosine must be between 0 and 1, block_dimensions 1, 2, 4, 8 or 16"
        )
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(field), "label", vector).alias(field)
        for field in ("upper", "lower")
    )
    key = F.when(is_valid, F.struct(*hashes)).alias("key")
    keyed = vectors.select("vec_id", "label", vector, key)
    unique_vectors = materialize(
        keyed.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            make_node(F.min("vec_id"), F.col("key")).alias("node"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first(vector).alias("embedding"),
        )
    )

    blocks = _BlockQuantizer(min_cosine, block_dimensions)
    slice_rows = F.ceil(slice_numbers / F.max(F.length("code")))
    tiles = replicate_to_tiles(
        _place(unique_vectors, blocks, cell_rows), slice_rows, F.xxhash64("key")
    )
    assignment_schema = (
        tiles.select(*_TILE_ASSIGNMENT_COLUMNS).schema.toNullable().toDDL()
    )
    candidates = materialize(
        map_groups(
            tiles, TILE_COLUMNS, partial(_prefilter_tile, blocks), assignment_schema
        )
    )
    vector_tiles = lookup_join(candidates, unique_vectors.drop("label"), ["key"])
    links = map_groups(
        vector_tiles,
        TILE_COLUMNS,
        partial(_link_similar_vectors, blocks),
        summary_schema(vector_tiles),
    )
    joined = lookup_join(
        keyed.select("vec_id", "key"),
        link_classes(unique_vectors, links),
        ["key"],
        "left",
    )
    component_id = F.coalesce("class_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _BlockQuantizer:
    min_cosine: float
    dimensions: int

    def budget(self, num_dims: int) -> int:
        """Return the squared-distance budget of linked codes, prorated to `num_dims` dimensions."""
        return int(
            num_dims
            * (
                _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.min_cosine)
                + _ROUNDING_MARGIN
            )
            ** 2
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors to int8. Clipping never increases a distance."""
        num_rows, num_dims = vectors.shape
        padded_dims = max(self.dimensions, 1 << (num_dims - 1).bit_length())
        signs = [
            (xxhash.xxh32_intdigest(b"", seed=axis) & 2) - 1 for axis in range(num_dims)
        ]
        # Unlike sum, cumsum adds in the same order regardless of the batch shape.
        norms = np.sqrt(np.cumsum(vectors * vectors, axis=1)[:, -1:])
        rotated = np.zeros((padded_dims, num_rows))
        rotated[:num_dims] = (vectors / norms * signs).T
        # The Walsh-Hadamard transform rotates the vectors and scales them by sqrt(padded_dims).
        for level in range(padded_dims.bit_length() - 1):
            upper, lower = rotated.reshape(2**level, 2, -1).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
        return np.clip(np.round(rotated.T * _QUANTIZATION_SCALE), -127, 127).astype(
            np.int8, order="C"
        )


def _place(vectors: DataFrame, blocks: _BlockQuantizer, cell_rows: int) -> DataFrame:
    """Emit each `code` once per block and grid cell (`group`), flagging replicas as `visitor`."""
    required_axes = F.ceil(F.log2(F.count("*") / cell_rows))
    num_axes = F.greatest(
        F.lit(1), F.least(required_axes, F.lit(min(blocks.dimensions, 8)))
    )
    grids = materialize(vectors.groupBy("label").agg(num_axes.alias("axes")))
    # Only vectors with the same label and dimension can be linked.
    group_key = F.xxhash64("label", F.size("embedding")).alias("kind")
    with_axes = lookup_join(vectors, grids, ["label"]).select(
        "key", group_key, "embedding", "axes"
    )
    cells_field = "cells array<struct<block int, cell long, visitor boolean>>"
    schema = (
        f"key struct<upper long, lower long>, kind long, code binary, {cells_field}"
    )
    assignments = map_batches(with_axes, partial(_find_cells, blocks), schema)
    assignments = assignments.select("key", "kind", "code", F.inline("cells"))
    return assignments.withColumn("group", F.xxhash64("kind", "block", "cell")).drop(
        "kind", "cell"
    )


def _find_cells(blocks: _BlockQuantizer, batch: pa.RecordBatch) -> ColumnBatches:
    shapes = np.column_stack([pc.list_value_length(batch["embedding"]), batch["axes"]])
    for num_dims, num_axes in np.unique(shapes, axis=0).tolist():
        shape_group = batch.filter((shapes == (num_dims, num_axes)).all(axis=1))
        step = max(1, _VALUES_PER_STEP // (num_dims << num_axes))
        for start in range(0, len(shape_group), step):
            chunk = shape_group[start : start + step]
            codes = blocks.encode(_to_scaled_matrix(chunk["embedding"]))
            grid_coords = codes.reshape(len(chunk), -1, blocks.dimensions)[
                :, :, :num_axes
            ]
            cells = _cells_in_range(grid_coords, blocks.budget(blocks.dimensions))
            yield chunk["key"], chunk["kind"], [code.tobytes() for code in codes], cells


def _cells_in_range(coordinates: np.ndarray, budget: int) -> pa.ListArray:
    """Return each row's home cells and the higher neighbouring cells within range.

    `coordinates` has shape (row, block, axis). A cell is twice as wide as the search radius, so on
    each axis only the nearer boundary can be in range. A neighbour is higher if the first boundary
    is crossed in the positive direction, so exactly one of any two cells is the higher one.
    """
    num_rows, _, num_axes = coordinates.shape
    width = 2 * math.ceil(math.sqrt(budget)) + 2
    home_cells, local_coords = np.divmod(coordinates.astype(np.int64), width)
    direction = np.where(2 * local_coords < width, -1, 1)
    crossed = (np.arange(2**num_axes)[:, None] >> np.arange(num_axes)) & 1
    in_range = np.minimum(local_coords, width - local_coords) ** 2 @ crossed.T <= budget
    in_range[:, :, 1:] &= direction[:, :, crossed[1:].argmax(axis=1)] > 0
    row, block, axis_mask = np.nonzero(in_range)
    cells = home_cells[row, block] + direction[row, block] * crossed[axis_mask]
    # Pack one byte per axis. Ids of cells 256 apart collide, which only causes extra comparisons.
    cell_ids = ((cells & 255) << 8 * np.arange(num_axes)).sum(axis=1)
    fields = {
        "block": block.astype(np.int32),
        "cell": cell_ids,
        "visitor": axis_mask > 0,
    }
    offsets = np.searchsorted(row, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _prefilter_tile(blocks: _BlockQuantizer, tile: pa.RecordBatch) -> ColumnBatches:
    """Yield the tile assignments of the codes that appear in a candidate pair."""
    codes = flatten_bytes(tile["code"])[0].view(np.int8).reshape(len(tile), -1)
    is_candidate = np.zeros(len(tile), bool)
    for pairs in _find_candidate_pairs(blocks, tile, codes):
        is_candidate[pairs] = True
    yield tile.select(_TILE_ASSIGNMENT_COLUMNS).filter(is_candidate).columns


def _link_similar_vectors(
    blocks: _BlockQuantizer, tile: pa.RecordBatch
) -> ColumnBatches:
    """Verify candidate pairs by exact cosine similarity and yield the tile's link summary.

    Recomputing the candidate pairs is cheaper than shuffling them from the prefilter stage.
    """
    vectors = _to_scaled_matrix(tile["embedding"])
    norms = np.sqrt(_row_dots(vectors, vectors))
    summary = LinkSummary(tile)
    for a, b in _find_candidate_pairs(blocks, tile, blocks.encode(vectors)):
        is_similar = (
            _row_dots(vectors[a], vectors[b]) / (norms[a] * norms[b])
            >= blocks.min_cosine
        )
        summary.add(a[is_similar], b[is_similar])
    yield summary.rows()


def _find_candidate_pairs(
    blocks: _BlockQuantizer, tile: pa.RecordBatch, codes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the pairs within the total budget whose first in-range block is the tile's block."""
    block = tile["block"][0].as_py()
    budget = blocks.budget(blocks.dimensions)
    points = codes.reshape(len(tile), -1, blocks.dimensions).astype(np.float32)
    for block_pairs in _pairs_in_range(tile, points[:, block].copy(), budget):
        num_chunks = 1 + block_pairs.shape[1] * codes.shape[1] // _VALUES_PER_STEP
        for pairs in np.array_split(block_pairs, num_chunks, axis=1):
            diffs = points[pairs[0]] - points[pairs[1]]
            sq_distances = _row_dots(diffs, diffs)
            is_close = sq_distances.sum(axis=1, dtype=np.float64) <= blocks.budget(
                codes.shape[1]
            )
            yield pairs[:, is_close & (sq_distances[:, :block] > budget).all(axis=1)]


def _pairs_in_range(
    tile: pa.RecordBatch, points: np.ndarray, budget: int
) -> Iterator[np.ndarray]:
    """Yield the tile's row pairs whose `points` have a squared distance of at most `budget`."""
    sweep_coords = points[:, -1]
    sq_norms = _row_dots(points, points)
    radius = math.sqrt(budget) + 1
    left, right, is_same_slice = tile_sides(tile)
    left, right = (
        rows[np.argsort(sweep_coords[rows], kind="stable")] for rows in (left, right)
    )
    # Augment each side with two columns so the dot product of two rows is their squared distance.
    ones = np.ones_like(sq_norms)
    left_matrix = np.column_stack([-2 * points, sq_norms, ones])
    right_matrix = np.column_stack([points, ones, sq_norms])[right]
    right_coords = sweep_coords[right]
    step = 1 + _VALUES_PER_STEP // len(tile)
    for start in range(0, len(left), step):
        chunk = left[start : start + step]
        first, last = np.searchsorted(
            right_coords, sweep_coords[chunk[[0, -1]]] + [-radius, radius]
        )
        window = slice(start if is_same_slice else first, last)
        sq_distances = left_matrix[chunk] @ right_matrix[window].T
        a, b = np.divmod(
            np.flatnonzero(sq_distances <= budget), max(1, sq_distances.shape[1])
        )
        yield np.stack([chunk[a], right[window][b]])[:, (a < b) | (not is_same_slice)]


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _row_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", a, b)
