"""Detect hot keys, which have too many rows for a single task.

Splitting a key across tasks requires extra shuffles, so operators do it only for hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.spyhop.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

_NUM_BUCKETS = 2**16


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the number of rows per key that is always allowed in a single task, from the session config."""
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches all rows of every hot key, or None if there are no hot keys.

    A single scan of the key columns counts the rows in each of 65,536 hash buckets, so neither the shuffle nor the
    collected result grows with key cardinality. A bucket is hot if its row count exceeds twice the average by more
    than `spark.spyhop.hotKeyRows`. Small keys that hash to a hot bucket also match, which is harmless.
    """
    threshold = get_hot_key_threshold(df)
    bucket_sql = (
        f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {_NUM_BUCKETS})"
    )
    bucket_sizes = dict(
        df.groupBy(F.expr(bucket_sql))
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )
    size_limit = threshold + 2 * sum(bucket_sizes.values()) / _NUM_BUCKETS
    hot_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size > size_limit
    )
    return (
        F.expr(f"{bucket_sql} IN ({', '.join(map(str, hot_buckets))})")
        if hot_buckets
        else None
    )


def apply_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small_keys: Callable[[DataFrame], DataFrame],
    transform_hot_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply separate implementations of the same transformation to small and hot keys, and union the results."""
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return transform_small_keys(df)
    return transform_small_keys(df.filter(~is_hot)).unionByName(
        transform_hot_keys(df.filter(is_hot))
    )
