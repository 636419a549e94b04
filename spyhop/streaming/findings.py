"""Detection logic and result tables for the three trade monitors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.functions.money import TOTAL_TYPE, cast_to_double, total
from spyhop.functions.times import DAY, MINUTE, floor_time, add_seconds, time_bucket
from spyhop.functions.trades import (
    HAS_TIMESTAMP,
    POSITION_KEY,
    HAS_SIZE_AND_PRICE,
    trade_value,
)
from spyhop.operators.joins import split_by_keys
from spyhop.operators.lineage import materialize
from spyhop.sources.tables import Store
from spyhop.streaming.runtime import ResultTable

WINDOW_SECONDS = 5 * MINUTE
BURST_GAP_SECONDS = 30 * MINUTE

_WHALE_KEY = ("proxy_wallet", "market_id", "market_created_at", "side", "outcome")
_WHALE_SCHEMA = (
    "proxy_wallet string, market_id string, market_created_at timestamp, side string, outcome string, "
    "market_slug string, user_position_volume double, position_market_share_percent double, trades bigint, "
    "last_trade_time timestamp"
)

WINDOW_KEY = ("condition_id", "window_start")
_WINDOW_SCHEMA = (
    "condition_id string, window_start timestamp, low_price_0 decimal(9,6), low_price_1 decimal(9,6), "
    "shares_0 double, shares_1 double, gap double"
)

_BURST_KEY = (*POSITION_KEY, "burst_end", "filed_under")
_BURST_SCHEMA = (
    "proxy_wallet string, slug string, side string, outcome string, burst_start timestamp, burst_end timestamp, "
    f"trades bigint, burst_value {TOTAL_TYPE}, largest_value {TOTAL_TYPE}, filed_under timestamp"
)
_LONG_BURST_PARTITION = "1970-01-01"


def position_table(store: Store) -> ResultTable:
    return ResultTable(
        store,
        "whale_positions",
        _WHALE_SCHEMA,
        _WHALE_KEY,
        "market_created_at",
        "month",
    )


def window_table(store: Store) -> ResultTable:
    return ResultTable(
        store, "arbitrage_windows", _WINDOW_SCHEMA, WINDOW_KEY, "window_start", "day"
    )


def burst_table(store: Store) -> ResultTable:
    return ResultTable(
        store, "order_bursts", _BURST_SCHEMA, _BURST_KEY, "filed_under", "day"
    )


def aggregate_price_windows(trades: DataFrame, window_seconds: int) -> DataFrame:
    """Compute each outcome's lowest buy price and the `gap` to the payout per market and window. Supports streaming."""
    return (
        trades.filter(
            f"side = 'BUY' AND outcome_index IN (0, 1) AND {HAS_TIMESTAMP} AND size > 0 AND price > 0"
        )
        .groupBy("condition_id", F.window("trade_time", f"{window_seconds} seconds"))
        .agg(
            *(
                F.expr(
                    f"min(IF(outcome_index = {index}, price, NULL)) AS low_price_{index}"
                )
                for index in (0, 1)
            ),
            *(
                F.expr(
                    f"sum(IF(outcome_index = {index}, size, NULL)) AS shares_{index}"
                )
                for index in (0, 1)
            ),
        )
        .selectExpr(
            "*", "window.start AS window_start", "1 - low_price_0 - low_price_1 AS gap"
        )
    )


def drop_isolated_trades(trades: DataFrame, gap_seconds: int) -> DataFrame:
    """Filter out most trades that cannot be in a burst because no trade of the same position is within the gap.

    Each trade is counted in every day bucket within the gap of it, so a trade that is alone in its own day's bucket
    has no neighbour. Only hashes are shuffled for this count, and a hash collision just keeps an extra trade.
    """

    def hash_position_day(day: Column) -> Column:
        return F.xxhash64(*POSITION_KEY, day).alias("position_day")

    gap_bounds = (
        add_seconds("trade_time", seconds) for seconds in (-gap_seconds, gap_seconds)
    )
    position_days = trades.withColumn(
        "day", explode_time_buckets(*gap_bounds, DAY)
    ).select(hash_position_day(F.col("day")))
    multi_trade_keys = materialize(
        position_days.groupBy("position_day").count().filter("count > 1").drop("count")
    )
    keyed_trades = trades.select("*", hash_position_day(floor_time("trade_time", DAY)))
    _, candidates = split_by_keys(keyed_trades, multi_trade_keys, ["position_day"])
    return candidates.drop("position_day")


def build_burst_fragments(trades: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate trades per position and time bucket. A bucket is as wide as the gap, so it never spans two bursts."""
    return (
        trades.filter(f"slug IS NOT NULL AND {HAS_SIZE_AND_PRICE} AND {HAS_TIMESTAMP}")
        .groupBy(*POSITION_KEY, time_bucket("trade_time", gap_seconds).alias("slot"))
        .agg(
            F.min("trade_time").alias("burst_start"),
            F.max("trade_time").alias("burst_end"),
            F.count("*").alias("trades"),
            total(trade_value()).alias("burst_value"),
            F.max(trade_value()).alias("largest_value"),
        )
        .drop("slot")
    )


def merge_burst_fragments(fragments: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each position's fragments or existing bursts, merging those at most `gap_seconds` apart.

    Bursts are partitioned by end time unless they last over a day. Those rare long bursts share one sentinel
    partition, so they can be found without scanning all later days.
    """
    # Skew is bounded by the time range, since a position has at most a row or two per time bucket.
    position_window = Window.partitionBy(*POSITION_KEY).orderBy(
        "burst_start", "burst_end"
    )
    max_previous_end = F.max("burst_end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_long = F.col("burst_end") > add_seconds("burst_start", DAY)
    return (
        fragments.withColumn(
            "after_pause",
            F.col("burst_start") > add_seconds(max_previous_end, gap_seconds),
        )
        .withColumn("burst", F.count_if("after_pause").over(position_window))
        .groupBy(*POSITION_KEY, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("trades").alias("trades"),
            total("burst_value").alias("burst_value"),
            F.max("largest_value").alias("largest_value"),
        )
        .withColumn(
            "filed_under",
            F.when(is_long, F.timestamp_seconds(F.lit(0))).otherwise(
                F.col("burst_end")
            ),
        )
        .drop("burst")
    )


def explode_time_buckets(
    start: Column | str, end: Column | str, seconds: int
) -> Column:
    """Explode the range from `start` to `end` into the start time of each `seconds`-long bucket it overlaps."""
    buckets = F.sequence(time_bucket(start, seconds), time_bucket(end, seconds))
    return F.explode(
        F.transform(buckets, lambda bucket: F.timestamp_seconds(bucket * seconds))
    )


def read_candidate_bursts(
    bursts: ResultTable, intervals: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Read every partition that could hold a burst overlapping the `start` to `end` range of a row in `intervals`."""
    days = intervals.select(
        explode_time_buckets(start, add_seconds(end, DAY), DAY).alias("filed_under")
    )
    return bursts.read(bursts.table.partitions_of(days) | {_LONG_BURST_PARTITION})


def read_reportable_bursts(bursts: ResultTable) -> DataFrame:
    return cast_to_double(
        bursts.read().filter("trades >= 2").drop("filed_under"),
        "burst_value",
        "largest_value",
    )
