"""Order-dependent operations on each key's history: running aggregates, as-of joins, lags and validity periods.

A window partitioned by wallet or market sorts each key's entire history in a single task. That is the cheapest plan
for nearly all keys, so these operators use it by default. The rows of hot keys are instead numbered by a distributed
sort and split into equal-sized slices, regardless of their distribution over time. Each slice is processed
independently, with one extra row that carries over the preceding state. Null keys form a group like any other.

Pass only the required columns, since the rows of hot keys are materialized in full.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spyhop.operators.ranking import with_row_number
from spyhop.operators.skew import apply_by_key_size, get_hot_key_threshold

# An aggregate function (F.sum, F.min or F.max) and its input column.
Measure = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure with its running aggregate per key, ordered by `order_by`, current row included."""
    aggregates = {name: agg_func(name) for name, (agg_func, _) in measures.items()}

    def transform_small_keys(small_rows: DataFrame) -> DataFrame:
        return _with_cumulative_columns(
            small_rows, aggregates, Window.partitionBy(*keys).orderBy(*order_by)
        )

    def transform_hot_keys(hot_rows: DataFrame) -> DataFrame:
        sliced = _with_slice_id(hot_rows, keys, order_by)
        slice_totals = sliced.groupBy(*keys, "_slice").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        carry_over_rows = _with_cumulative_columns(
            slice_totals,
            aggregates,
            Window.partitionBy(*keys).orderBy("_slice"),
            up_to=-1,
        )
        # A carry-over row has a null `_number`, so it sorts first in its slice.
        seeded = sliced.unionByName(carry_over_rows, allowMissingColumns=True)
        running = _with_cumulative_columns(
            seeded, aggregates, Window.partitionBy("_slice", *keys).orderBy("_number")
        )
        return running.filter("_number IS NOT NULL").drop("_number", "_slice")

    with_measures = rows.withColumns(
        {name: values for name, (_, values) in measures.items()}
    )
    return apply_by_key_size(
        with_measures, keys, transform_small_keys, transform_hot_keys
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, or null for its first row."""
    lag_expr = F.lag(F.struct(*columns))

    def transform_small_keys(small_rows: DataFrame) -> DataFrame:
        return small_rows.withColumn(
            "previous", lag_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    def transform_hot_keys(hot_rows: DataFrame) -> DataFrame:
        # Copy the last row of each slice into the next one so that the lag works across slice boundaries.
        next_slice = f"(_number + 1) DIV {get_hot_key_threshold(rows)}"
        return (
            _with_slice_id(hot_rows, keys, order_by)
            .withColumn("_visited", F.expr(f"explode(sequence(_slice, {next_slice}))"))
            .withColumn(
                "previous",
                lag_expr.over(Window.partitionBy("_visited", *keys).orderBy("_number")),
            )
            .filter("_visited = _slice")
            .drop("_number", "_slice", "_visited")
        )

    return apply_by_key_size(rows, keys, transform_small_keys, transform_hot_keys)


def join_as_of(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    state_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each probe row to the latest `history` row for its key at or before `as_of`, or null if there is none.

    `state_cols` lists the history columns to return in the struct `output_col`. It starts with the history's
    timestamp, followed by any tie-breakers (the greatest value wins). Null keys never match. Probes and history
    are unioned into one timeline, so the work is linear and no row pairs are generated.
    """
    changes = history.dropna(subset=[*keys, state_cols[0]]).select(
        *keys,
        F.col(state_cols[0]).alias("_at"),
        F.struct(*state_cols).alias(output_col),
        F.lit(False).alias("_is_probe"),
    )
    timeline = probes.withColumns({"_at": as_of, "_is_probe": F.lit(True)}).unionByName(
        changes, allowMissingColumns=True
    )
    forward_filled = with_running_aggregates(
        timeline, keys, ["_at", "_is_probe"], **{output_col: (F.max, F.col(output_col))}
    )
    return forward_filled.filter("_is_probe").drop("_at", "_is_probe")


def find_unchanged_periods(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Collapse each run of consecutive rows with equal `state_cols` into one period, using null-safe equality.

    `order_by` must start with a time column. Returns `keys`, `period_no` (1-based), `state_cols`, `valid_from`,
    `valid_to` (the start of the next period, null for the last) and `length`.
    """
    lagged = with_previous(
        rows.select(*keys, *order_by, *state_cols), keys, order_by, state_cols
    )
    flagged = lagged.withColumn(
        "_starts", ~F.col("previous").eqNullSafe(F.struct(*state_cols))
    ).drop("previous")
    numbered = with_running_aggregates(
        flagged, keys, order_by, period_no=(F.sum, F.col("_starts").cast("long"))
    )

    # Copy the first row of each period into the previous period to supply its `valid_to`.
    timestamp = F.col(order_by[0])
    in_period = F.expr("_back = 0")
    return (
        numbered.withColumn(
            "_back", F.expr("explode(sequence(0, int(_starts AND period_no > 1)))")
        )
        .groupBy(*keys, F.expr("period_no - _back AS period_no"))
        .agg(
            *(
                F.max(F.when(in_period, F.col(column))).alias(column)
                for column in state_cols
            ),
            F.min(timestamp).alias("valid_from"),
            F.max(F.when(~in_period, timestamp)).alias("valid_to"),
            F.count_if(in_period).alias("length"),
        )
    )


def _with_slice_id(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # The row hash is a tie-breaker, so that many rows with equal `order_by` values can spread across tasks.
    numbered = with_row_number(
        rows, [*keys, *order_by, F.xxhash64(*rows.columns)], "_number"
    )
    return numbered.withColumn(
        "_slice", F.expr(f"_number DIV {get_hot_key_threshold(rows)}")
    )


def _with_cumulative_columns(
    rows: DataFrame,
    aggregates: Mapping[str, Column],
    window: WindowSpec,
    up_to: int = 0,
) -> DataFrame:
    frame = window.rowsBetween(Window.unboundedPreceding, up_to)
    return rows.withColumns(
        {name: expr.over(frame) for name, expr in aggregates.items()}
    )
