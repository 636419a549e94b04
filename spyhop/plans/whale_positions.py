"""Whale positions: a wallet's traded value on one side and outcome of a market, relative to the market's volume.

Sides are never netted, and a null side or outcome forms a separate position. A position joins to every `markets` row
with the same slug and a positive volume. That volume is the first ingested value, so shares can exceed 100%.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spyhop.defaults import REPORT_END, REPORT_START, WHALE_SHARE_PERCENT
from spyhop.functions.money import (
    TOTAL_TYPE,
    cast_to_double,
    decimal_literal,
    exceeds_percent,
    safe_ratio,
    total,
)
from spyhop.functions.trades import (
    HAS_TIMESTAMP,
    POSITION_KEY,
    HAS_SIZE_AND_PRICE,
    filter_by_time_range,
    trade_value,
)
from spyhop.operators.joins import join_lookup, split_by_keys
from spyhop.operators.lineage import materialize
from spyhop.operators.ranking import sort_without_recompute
from spyhop.operators.timelines import with_running_aggregates
from spyhop.plans.wallets import get_latest_profiles
from spyhop.sources.tables import read_markets, read_trades

SWEEP_PERCENTS = (1, 2, 5, 10, 25, 50)

# Estimate used to size the whale wallet filter. It does not affect results.
_WHALES_PER_MARKET = 4


def aggregate_positions(trades: DataFrame) -> DataFrame:
    """Compute the exact `user_position_volume`, `trades` and `last_trade_time` per position. Supports streaming."""
    return (
        trades.filter(HAS_SIZE_AND_PRICE)
        .groupBy(*POSITION_KEY)
        .agg(
            total(trade_value()).alias("user_position_volume"),
            F.count("*").alias("trades"),
            F.max("trade_time").alias("last_trade_time"),
        )
    )


def join_with_markets(positions: DataFrame, markets: DataFrame) -> DataFrame:
    """Join each position to every market with the same slug and a positive `total_market_volume`."""
    market_volumes = markets.filter("volume_num > 0").selectExpr(
        "market_slug AS slug",
        "market_slug",
        "market_id",
        "created_at AS market_created_at",
        "question AS market_name",
        "volume_num AS total_market_volume",
    )
    return join_lookup(positions, market_volumes, "slug")


def market_share_percent() -> Column:
    """Return a joined position's volume as a percentage of its market's volume, for display."""
    return safe_ratio("user_position_volume", "total_market_volume", 100).alias(
        "position_market_share_percent"
    )


def exceeds_share(percent: Column) -> Column:
    """Return whether a joined position is strictly above `percent` of its market's volume."""
    return exceeds_percent("user_position_volume", "total_market_volume", percent)


def position_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
) -> DataFrame:
    """List every position built in a time range, regardless of size."""
    return cast_to_double(
        aggregate_positions(
            filter_by_time_range(read_trades(spark, data_dir), start, end)
        ),
        "user_position_volume",
    )


def report_whale_positions(
    trades: DataFrame,
    markets: DataFrame,
    start: datetime,
    end: datetime,
    min_share_percent: float = WHALE_SHARE_PERCENT,
) -> DataFrame:
    """Return positions in the time range that are strictly above `min_share_percent`, sorted by descending share.

    Name and pseudonym come from the wallet's latest trade overall, even if it is outside the time range.
    """
    # The join below drops null wallets. Applying the same filter here lets both branches reuse one scan and shuffle.
    positions = aggregate_positions(
        filter_by_time_range(trades, start, end).filter("proxy_wallet IS NOT NULL")
    )
    whales = join_with_markets(positions, markets).filter(
        exceeds_share(decimal_literal(min_share_percent))
    )
    _, candidate_trades = split_by_keys(
        trades, whales, ["proxy_wallet"], _WHALES_PER_MARKET * markets.count()
    )
    enriched = join_lookup(
        whales, get_latest_profiles(candidate_trades), "proxy_wallet"
    ).select(
        "proxy_wallet",
        "name",
        "pseudonym",
        "market_name",
        "market_slug",
        "side",
        "outcome",
        "user_position_volume",
        "total_market_volume",
        market_share_percent(),
    )
    report = cast_to_double(enriched, "user_position_volume", "total_market_volume")
    return sort_without_recompute(
        report, F.desc("position_market_share_percent"), F.desc("user_position_volume")
    )


def whale_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    min_share_percent: float = WHALE_SHARE_PERCENT,
) -> DataFrame:
    """List positions built in a time range that exceed a share of their market's volume, with wallet profiles."""
    trades = read_trades(spark, data_dir)
    markets = read_markets(spark, data_dir)
    return report_whale_positions(trades, markets, start, end, min_share_percent)


def find_share_crossings(
    trades: DataFrame,
    markets: DataFrame,
    min_share_percent: float = WHALE_SHARE_PERCENT,
) -> DataFrame:
    """Find the first timestamp at which cumulative volume exceeds the share threshold, per position and market.

    Trades with the same timestamp are applied together. Negative sizes can bring `final_volume` back below the
    threshold.
    """
    increments = materialize(
        trades.filter(f"{HAS_SIZE_AND_PRICE} AND {HAS_TIMESTAMP} AND slug IS NOT NULL")
        .groupBy(*POSITION_KEY, "trade_time")
        .agg(
            total(trade_value()).alias("step_volume"), F.count("*").alias("step_trades")
        )
    )
    running_aggs = {
        "volume_so_far": (F.sum, F.col("step_volume")),
        "trades_so_far": (F.sum, F.col("step_trades")),
    }
    running_totals = with_running_aggregates(
        increments, POSITION_KEY, ["trade_time"], **running_aggs
    ).withColumn("volume_so_far", F.col("volume_so_far").cast(TOTAL_TYPE))
    group_cols = (
        "proxy_wallet",
        "market_id",
        "market_created_at",
        "side",
        "outcome",
        "market_slug",
    )
    is_above_threshold = exceeds_percent(
        "volume_so_far", "total_market_volume", decimal_literal(min_share_percent)
    )
    time_if_above = F.when(is_above_threshold, F.col("trade_time"))
    return (
        join_with_markets(running_totals, markets)
        .groupBy(*group_cols)
        .agg(
            F.min(time_if_above).alias("crossed_at"),
            F.min_by("volume_so_far", time_if_above)
            .cast("double")
            .alias("volume_at_crossing"),
            F.min_by("trades_so_far", time_if_above).alias("trades_at_crossing"),
            total("step_volume").cast("double").alias("final_volume"),
        )
        .filter("crossed_at IS NOT NULL")
    )


def whale_position_crossings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share_percent: float = WHALE_SHARE_PERCENT,
) -> DataFrame:
    """Find when each position first exceeded a share of its market's volume."""
    return find_share_crossings(
        read_trades(spark, data_dir), read_markets(spark, data_dir), min_share_percent
    )


def sweep_share_thresholds(
    trades: DataFrame, markets: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Aggregate the positions strictly above each threshold in `percents`. Thresholds with no matches report zeros."""
    threshold_col = F.explode(F.lit(sorted(set(percents)))).alias("min_share_percent")
    above_threshold = (
        join_with_markets(aggregate_positions(trades), markets)
        .select("*", threshold_col)
        .filter(exceeds_share(F.col("min_share_percent")))
    )
    return (
        above_threshold.unionByName(
            trades.sparkSession.range(1).select(threshold_col), allowMissingColumns=True
        )
        .groupBy("min_share_percent")
        .agg(
            F.count("slug").alias("positions"),
            F.count_distinct("proxy_wallet").alias("wallets"),
            F.count_distinct("slug").alias("markets"),
            total("user_position_volume").cast("double").alias("position_volume"),
        )
    )


def whale_share_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    percents: tuple[int, ...] = SWEEP_PERCENTS,
) -> DataFrame:
    """Count the whale positions that each share threshold would report, to help tune the threshold."""
    trades = filter_by_time_range(read_trades(spark, data_dir), start, end)
    return sweep_share_thresholds(trades, read_markets(spark, data_dir), percents)


def measure_concentration(trades: DataFrame) -> DataFrame:
    """Compute each slug's top-1 and top-10 wallet volume shares and its Herfindahl-Hirschman index."""
    wallet_volumes = (
        trades.filter("slug IS NOT NULL AND size > 0 AND price > 0")
        .groupBy("slug", "proxy_wallet")
        .agg(total(trade_value()).alias("stake"))
    )
    market_totals = wallet_volumes.groupBy("slug").agg(
        F.count("*").alias("wallets"),
        total("stake").alias("traded_value"),
        F.expr("sum(double(stake) * double(stake)) AS squares"),
    )
    # Spark pushes the rank limit below the shuffle, so each task emits at most ten rows per slug.
    rank_window = Window.partitionBy("slug").orderBy(F.desc("stake"), "proxy_wallet")
    top_wallets = (
        wallet_volumes.withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 10")
        .groupBy("slug")
        .agg(
            F.min_by("proxy_wallet", "place").alias("top_wallet"),
            F.max("stake").alias("top_stake"),
            total("stake").alias("top_ten_stake"),
        )
    )
    return market_totals.join(top_wallets, "slug").select(
        "slug",
        "wallets",
        F.col("traded_value").cast("double"),
        "top_wallet",
        safe_ratio("top_stake", "traded_value").alias("top_share"),
        safe_ratio("top_ten_stake", "traded_value").alias("top_ten_share"),
        F.expr("squares / (double(traded_value) * double(traded_value)) AS herfindahl"),
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each market's trading volume is among its largest wallets."""
    return measure_concentration(read_trades(spark, data_dir))
