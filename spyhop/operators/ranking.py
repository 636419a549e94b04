"""Global row numbers and ranks without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize

Ordering = Sequence[Column | str]

# monotonically_increasing_id() stores the row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def sort_without_recompute(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small DataFrame that is expensive to compute.

    `orderBy` reads its input twice, first to sample range boundaries. Shuffling beforehand lets the second read
    reuse the shuffle output.
    """
    return df.repartition(F.xxhash64(*df.columns)).orderBy(*order_by)


def with_row_number(df: DataFrame, order_by: Ordering, output_col: str) -> DataFrame:
    """Add a global 1-based row number, ordered by `order_by`.

    Rows are range-partitioned, sorted and numbered within each partition. Only the row count of each partition
    is collected to the driver, to compute the partition offsets.
    """
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(
                    _PARTITION_OFFSET_MASK
                ),
            }
        )
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place"
    )
    return indexed.withColumn(output_col, row_number).drop("_range", "_place")


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`. Large groups can span multiple tasks."""
    numbered = _with_group_start(
        with_row_number(df, [*keys, *order_by], output_col), keys, output_col
    )
    return numbered.withColumn(
        output_col, F.col(output_col) - F.col("_start") + 1
    ).drop("_start")


def with_descending_rank(
    df: DataFrame, score_col: str, tiebreak_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows with a strictly greater `score_col`.

    `tiebreak_col` does not affect ranks; it lets many rows with the same score spread across multiple tasks.
    """
    numbered = _with_group_start(
        with_row_number(df, [F.desc(score_col), tiebreak_col], output_col),
        [score_col],
        output_col,
    )
    return numbered.withColumn(output_col, F.col("_start")).drop("_start")


def _with_group_start(
    numbered: DataFrame, keys: Sequence[str], row_number_col: str
) -> DataFrame:
    group_starts = numbered.groupBy(*keys).agg(F.min(row_number_col).alias("_start"))
    return join_lookup(numbered, group_starts, keys, match_nulls=True)
