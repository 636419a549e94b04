"""Exact interpolated percentiles that never collect a large group's values into a single task."""

from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.skew import apply_by_key_size
from spyhop.operators.timelines import with_running_aggregates

# Log-scale histogram bins per factor of e. A bin is about 0.1% wide, and all decimal(28,12) values fit in 76,000 bins.
_HISTOGRAM_RESOLUTION = 1024

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group percentiles of a decimal column, interpolated linearly at zero-based rank q * (n - 1).

    Returns `keys`, `value_count` and one exact decimal column per entry of `quantiles`. Rows with a null key
    or value are ignored. Spark's built-in `percentile` uses doubles and holds an entire group in memory.
    """
    ranks = {
        name: f"({_to_decimal_literal(quantile)} * (value_count - 1))"
        for name, quantile in quantiles.items()
    }
    values = df.select(*keys, F.col(value_col).alias("_value")).dropna()
    bounding_values = apply_by_key_size(
        values,
        keys,
        partial(_select_by_sorting, keys=keys, ranks=ranks.values()),
        partial(_select_by_histogram, keys=keys, ranks=ranks.values()),
    )
    percentiles = (_interpolate(rank).alias(name) for name, rank in ranks.items())
    return bounding_values.groupBy(*keys, "value_count").agg(*percentiles)


def _select_by_sorting(
    values: DataFrame, keys: Sequence[str], ranks: Collection[str]
) -> DataFrame:
    """Select the values adjacent to the target ranks, each with its inclusive cumulative count in `_up_to`."""
    # Sorting is fastest when the 8-byte sort prefix differs. Many slugs share a prefix, so sort by a hash first.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy("_value")
    numbered = values.withColumns(
        {
            "_up_to": F.row_number().over(window),
            "value_count": F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        }
    )
    return numbered.filter(_contains_rank_sql(ranks, "_up_to - 1", "1"))


def _select_by_histogram(
    values: DataFrame, keys: Sequence[str], ranks: Collection[str]
) -> DataFrame:
    """Select the values around the target ranks for hot keys, sorting only the histogram bins that contain them."""
    values = values.withColumn(
        "_cell",
        F.expr(f"floor(signum(_value) * log1p(abs(_value)) * {_HISTOGRAM_RESOLUTION})"),
    )
    bin_window = Window.partitionBy(*keys).orderBy("_cell")
    target_bins = materialize(
        values.groupBy(*keys, "_cell")
        .agg(F.count("*").alias("_in_cell"))
        .withColumns(
            {
                "_before_cell": F.sum("_in_cell").over(bin_window) - F.col("_in_cell"),
                "value_count": F.sum("_in_cell").over(
                    bin_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
        )
        .filter(_contains_rank_sql(ranks, "_before_cell", "_in_cell"))
    )
    distinct_values = materialize(
        join_lookup(values, target_bins, [*keys, "_cell"])
        .groupBy(*keys, "_cell", "_value", "_before_cell", "value_count")
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = with_running_aggregates(
        distinct_values,
        [*keys, "_cell"],
        ["_value"],
        _within_cell=(F.sum, F.col("_copies")),
    )
    return cumulative_counts.selectExpr(
        *keys, "_value", "_before_cell + _within_cell AS _up_to", "value_count"
    )


def _to_decimal_literal(quantile: float) -> str:
    decimal_value = Decimal(str(quantile))
    if not 0 <= decimal_value <= 1 or decimal_value != round(decimal_value, 6):
        raise ValueError(
            f"a quantile lies between 0 and 1 and has at most six decimals, unlike {quantile}"
        )
    return f"{decimal_value:.6f}"


def _contains_rank_sql(ranks: Collection[str], start: str, length: str) -> str:
    """Build a SQL predicate for whether [`start`, `start` + `length`) contains a target rank's floor or ceiling."""
    return " OR ".join(
        f"({rank} > {start} - 1 AND {rank} < {start} + {length})" for rank in ranks
    )


def _interpolate(rank: str) -> Column:
    lower = f"min(IF(_up_to > floor({rank}), _value, NULL))"
    upper = f"min(IF(_up_to > ceil({rank}), _value, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * cast({rank} % 1 AS decimal(6,6))")
