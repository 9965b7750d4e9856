"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated, and each distinct text gets a MinHash signature.
2. Texts that share an LSH band become a candidate pair, assigned to the first band they share.
3. Candidates are compared on their signatures alone, a few values at a time, and pruned as soon as
   the posterior probability of reaching the threshold falls below the tolerance.
4. Texts are fetched only for the remaining pairs, which are then verified exactly.

Steps 3 and 4 run in tiles (see `tiles`), so buckets are never capped and pairs are never shuffled.
A group of distinct but similar texts still takes quadratic work, spread over many tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.llm.arrays import lengths_to_offsets
from wattfold.llm.minhash import Similarity, prune_pairs
from wattfold.llm.tasks import (
    ColumnBatches,
    join_annotations,
    map_groups,
    materialize,
    unpack_row,
    with_fields,
)
from wattfold.llm.text import text_slices
from wattfold.llm.tiles import (
    TILE_COLUMNS,
    LinkSummary,
    replicate_to_tiles,
    get_node_id,
    link_classes,
    make_node,
    summary_schema,
    tile_sides,
)
from wattfold.operators.frames import lookup_join
from wattfold.operators.membership import bloom_prefilter

SLICE_ROWS = 256
# A signature is about an eighth the size of a text, so a slice holds eight times as many of them.
_SIGNATURES_PER_ROW = 8
_PAIRS_PER_STEP = 2**16
# When sizing slices, a text counts as one row plus its byte length divided by this value.
_BYTES_PER_ROW = 2**13


def jaccard_classes(
    docs: DataFrame, similarity: Similarity = Similarity(), slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return (doc_id, class_id, n_links) for each row, based on `doc_id` and the full `text`.

    `n_links` counts the other similar rows, including identical texts and duplicate rows, and
    `class_id` is the minimum id in the connected component. A text that is null or has no words has
    no links. A row with a null id is linked like any other; its class takes the id of another
    member, or null if there is none. Other columns are ignored.
    """
    sketches, texts = _sketch_texts(docs, similarity)
    classes = _compute_classes(docs, texts, similarity, slice_rows)
    return lookup_join(
        sketches.select("doc_id", "key"), classes, ["key"], "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Keep the row with the minimum id in each class of `jaccard_classes`, unchanged.

    Ties on id are broken by a digest of the text and then by the other columns, and only one copy
    of a duplicate row is kept. Rows with no words belong to no group and are all kept.
    """
    _, texts = _sketch_texts(docs, similarity)
    annotated = join_annotations(
        docs, _text_key(), _compute_classes(docs, texts, similarity, slice_rows)
    )
    canonical = annotated.filter(
        F.col("leads") & F.col("row.doc_id").eqNullSafe(F.col("class_id"))
    )
    deduplicated = canonical.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unpack_row(
        annotated.filter(F.col("leads").isNull())
        .select("row")
        .union(deduplicated.select("row"))
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return (left_id, right_id, jaccard) for each similar pair of distinct texts.

    Each text is identified by its minimum id. Unlike `jaccard_classes`, the output grows
    quadratically with the size of a near-duplicate group.
    """
    _, texts = _sketch_texts(docs, similarity)
    tiles = _build_text_tiles(docs, texts, similarity, slice_rows)
    required = similarity.required_matches()
    node_type = tiles.schema["node"].dataType.simpleString()

    def find_pairs(tile: pa.RecordBatch) -> ColumnBatches:
        a, b, jaccard = _verify_pairs(similarity, required, tile)
        yield tile["node"].take(a), tile["node"].take(b), jaccard

    return map_groups(
        tiles,
        ("low", "high"),
        find_pairs,
        f"a {node_type}, b {node_type}, jaccard double",
    ).select(
        get_node_id(F.least("a", "b")).alias("left_id"),
        get_node_id(F.greatest("a", "b")).alias("right_id"),
        "jaccard",
    )


def _text_key() -> Column:
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16)


def _sketch_texts(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches with id and text `key`, and one row per distinct text with words."""

    def compute_signatures(batch: pa.Array) -> ColumnBatches:
        return ((similarity.signatures(texts),) for texts in text_slices(batch, 2**19))

    num_bytes = F.octet_length("text").alias("bytes")
    keyed = docs.select("doc_id", "text", _text_key().alias("key"), num_bytes)
    sketches = materialize(
        with_fields(keyed, "text", compute_signatures, "signature array<long>").drop(
            "text"
        )
    )
    grouped = sketches.filter(F.size("signature") > 0).groupBy("key")
    return sketches, materialize(
        grouped.agg(
            make_node(F.min("doc_id"), F.col("key")).alias("node"),
            F.count("*").alias("copies"),
            F.first("bytes").alias("bytes"),
            F.first("signature").alias("signature"),
        )
    )


def _compute_classes(
    docs: DataFrame, texts: DataFrame, similarity: Similarity, slice_rows: int
) -> DataFrame:
    tiles = _build_text_tiles(docs, texts, similarity, slice_rows)
    required = similarity.required_matches()

    def summarize_links(tile: pa.RecordBatch) -> ColumnBatches:
        a, b, _ = _verify_pairs(similarity, required, tile)
        summary = LinkSummary(tile)
        summary.add(a, b)
        yield summary.rows()

    return link_classes(
        texts,
        map_groups(tiles, ("low", "high"), summarize_links, summary_schema(tiles)),
    )


def _find_candidates(texts: DataFrame, slice_rows: int) -> DataFrame:
    """Return the texts that share a band with another, with their `buckets` and shard (`shelf`).

    A bucket's id is derived from its members, so bands that match the same texts collapse into one
    bucket. A shard is a bounded set of texts that are co-located for verification. Texts are
    sharded by the minimum key hash across their buckets (`mate`), so most pairs fall within one
    shard and a text is fetched once.
    """
    key_hash = F.xxhash64("key").alias("tag")
    bands = texts.select(key_hash, F.posexplode("signature"))
    bands = bands.select(
        "tag", F.col("pos").alias("band"), F.col("col").alias("values")
    )
    bucket_stats = bands.groupBy("band", "values").agg(
        F.count("*").alias("size"),
        F.bit_xor("tag").alias("group"),
        F.min("tag").alias("mate"),
    )
    buckets = F.collect_list(F.struct("group", "band")).alias("buckets")
    memberships = (
        lookup_join(bands, bucket_stats.filter("size > 1"), ["band", "values"])
        .groupBy("tag", "group", "mate")
        .agg(F.min("band").alias("band"))
        .groupBy("tag")
        .agg(buckets, F.min("mate").alias("mate"))
    )
    members = materialize(texts.select("*", key_hash).join(memberships, "tag"))

    weighted_rows = F.sum(1 + F.col("bytes") / _BYTES_PER_ROW)
    shard_counts = members.groupBy("mate").agg(
        F.ceil(weighted_rows / slice_rows).alias("shelves")
    )
    shard_id = F.xxhash64("mate", F.pmod("tag", "shelves"))
    return lookup_join(members, materialize(shard_counts), ["mate"]).withColumn(
        "shelf", shard_id
    )


def _build_text_tiles(
    docs: DataFrame, texts: DataFrame, similarity: Similarity, slice_rows: int
) -> DataFrame:
    """Build a tile per shard pair, holding only the texts in pairs that pass pruning."""
    candidates = _find_candidates(texts, slice_rows)
    members = candidates.select(
        F.inline("buckets"), "key", "shelf", "signature", F.lit(False).alias("visitor")
    )
    candidate_shards = map_groups(
        replicate_to_tiles(
            members, slice_rows * _SIGNATURES_PER_ROW, F.xxhash64("key")
        ),
        TILE_COLUMNS,
        partial(_find_candidate_shards, similarity.required_matches()),
        "key binary, partners array<long>",
    )
    partner_shards = F.array_distinct(F.flatten(F.collect_set("partners")))
    to_verify = candidate_shards.groupBy("key").agg(partner_shards.alias("partners"))
    to_verify = candidates.select("key", "node", "copies", "signature", "shelf").join(
        to_verify, "key"
    )
    to_verify = materialize(to_verify)

    candidate_texts = bloom_prefilter(
        docs.select(_text_key().alias("key"), "text"), to_verify, ["key"]
    )
    candidate_texts = (
        candidate_texts.groupBy("key")
        .agg(F.first("text").alias("text"))
        .join(to_verify, "key")
    )
    return candidate_texts.withColumn("partner", F.explode("partners")).select(
        F.least("shelf", "partner").alias("low"),
        F.greatest("shelf", "partner").alias("high"),
        F.col("shelf").alias("slice"),
        *("node", "copies", "signature", "text"),
    )


def _prune_tile_pairs(
    required: list[int], tile: pa.RecordBatch, band: int
) -> np.ndarray:
    """Return the row pairs that pass pruning, excluding those that share a band before `band`."""
    left, right, is_same_slice = tile_sides(tile)
    is_candidate = (left[:, None] < right) | (not is_same_slice)
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    for earlier_band in signatures.T[:band]:
        is_candidate &= earlier_band[left, None] != earlier_band[right]
    pair_chunks = [np.zeros((2, 0), np.int32)]
    step = 1 + _PAIRS_PER_STEP // len(tile)
    for start in range(0, len(left), step):
        a, b = np.nonzero(is_candidate[start : start + step])
        pair_chunks.append(
            np.int32(prune_pairs(signatures, left[start + a], right[b], required))
        )
    return np.concatenate(pair_chunks, axis=1)


def _find_candidate_shards(required: list[int], tile: pa.RecordBatch) -> ColumnBatches:
    """For each text in a bucket's tile, yield the shards that contain a candidate match."""
    a, b = _prune_tile_pairs(required, tile, tile["band"].to_numpy().min())
    shards, shard_idx = np.unique(tile["shelf"].to_numpy(), return_inverse=True)
    has_candidate = np.zeros((len(tile), len(shards)), bool)
    has_candidate[a, shard_idx[b]] = has_candidate[b, shard_idx[a]] = True
    counts = has_candidate.sum(axis=1)
    offsets = lengths_to_offsets(counts[counts > 0]).astype(np.int32)
    partner_shards = pa.ListArray.from_arrays(
        offsets, shards[np.nonzero(has_candidate)[1]]
    )
    yield tile["key"].filter(counts > 0), partner_shards


def _verify_pairs(
    similarity: Similarity, required: list[int], tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that meet the threshold, with their exact Jaccard similarity.

    Pruning again is cheaper than shuffling the pairs left after the first pruning pass.
    """
    a, b = _prune_tile_pairs(required, tile, 0)
    jaccard = similarity.exact(tile["text"], a, b)
    is_similar = jaccard >= similarity.threshold
    return a[is_similar], b[is_similar], jaccard[is_similar]
