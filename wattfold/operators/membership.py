"""A Bloom filter built from DataFrame operations, used to avoid shuffling unmatched rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.session import truncate_lineage

# The filter has at most 2**20 rows of two longs regardless of key count, which bounds the broadcast
# size. The false positive rate is 5% at 10 million keys and 40% at 30 million.
ADDRESS_BITS = 20
BITS_PER_KEY = 3
# Up to this many keys are broadcast directly, without a Bloom filter.
MAX_BROADCAST_KEYS = 2**18


def with_may_match(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `may_match`, true for all rows whose `keys` occur in `other_df` and for false positives.

    `df` is not shuffled. The keys must have the same types on both sides. A saturated filter gives
    more false positives, which slows the subsequent exact join but never drops a matching row.
    """
    word_index, mask = _bloom_word_and_mask(keys)
    bloom_filter = other_df.groupBy(word_index.alias("_address")).agg(
        F.bit_or(mask).alias("_word")
    )
    return (
        df.withColumn("_address", word_index)
        .join(F.broadcast(bloom_filter), "_address", "left")
        .withColumn("may_match", F.col("_word").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_address", "_word")
    )


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `df` whose `keys` occur in `other_df`, plus any false positives."""
    return with_may_match(df, other_df, keys).filter("may_match").drop("may_match")


def bloom_anti_join(df: DataFrame, other_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return exactly the rows of `df` whose `keys` are not in `other_df`, a materialized table.

    The exact join runs eagerly and the filter's false positives are materialized. Each read of the
    result then scans `df` once without shuffling it.
    """
    if other_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(other_df.select(keys)), keys, "left_anti").select(
            df.columns
        )
    probed = with_may_match(df, other_df, keys)
    false_positives = lookup_join(
        probed.filter("may_match"), other_df.select(keys).distinct(), keys, "anti"
    )
    return union_by_name(
        probed.filter("NOT may_match"), truncate_lineage(false_positives)
    ).select(df.columns)


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = F.xxhash64(*keys)
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - ADDRESS_BITS)
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
