"""Single-pass approximate metrics for dashboards that refresh often and tolerate a small, known error."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spyhop.functions.money import decimal_literal
from spyhop.functions.times import utc_date
from spyhop.functions.trades import HAS_TIMESTAMP, HAS_SIZE_AND_PRICE, trade_value
from spyhop.operators.joins import join_lookup
from spyhop.sources.tables import read_trades

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error is at most 0.1% of a market's trade count.
_RANK_ACCURACY = 1000

# 2^13 registers, which gives distinct counts a standard error of about 1%.
_HLL_PRECISION = 13


def estimate_value_percentiles(trades: DataFrame) -> DataFrame:
    """Estimate trade value percentiles per slug with a mergeable sketch that stays small at any trade count."""
    estimates = F.percentile_approx(
        trade_value().cast("double"), list(_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        trades.filter(f"{HAS_SIZE_AND_PRICE} AND slug IS NOT NULL")
        .groupBy("slug")
        .agg(
            F.count("*").alias("trades"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_market_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's median, 90th and 99th percentile of trade value in a single pass."""
    return estimate_value_percentiles(read_trades(spark, data_dir))


def estimate_active_wallets(trades: DataFrame) -> DataFrame:
    """Estimate distinct wallets per event for each UTC day and for the seven days ending on it.

    The weekly count merges the daily HyperLogLog sketches, so each trade is read only once.
    """
    trailing_week = (
        Window.partitionBy("event_slug")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(-6, 0)
    )
    # Hash the wallet first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("proxy_wallet"), _HLL_PRECISION)
    return (
        trades.filter(f"event_slug IS NOT NULL AND {HAS_TIMESTAMP}")
        .groupBy("event_slug", utc_date("trade_time").alias("trade_date"))
        .agg(F.count("*").alias("trades"), sketch.alias("wallets"))
        .select(
            "event_slug",
            "trade_date",
            "trades",
            F.hll_sketch_estimate("wallets").alias("day_wallets"),
            F.hll_sketch_estimate(F.hll_union_agg("wallets").over(trailing_week)).alias(
                "week_wallets"
            ),
        )
    )


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct wallets trade in each event per day and over the trailing week."""
    return estimate_active_wallets(read_trades(spark, data_dir))


def find_heavy_hitter_wallets(trades: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find the wallets that placed at least `min_percent` of each UTC day's trades.

    With partial aggregation, exact counts shuffle about as little data as a frequent-items sketch would, so
    `estimated_trades` is exact despite its name.
    """
    dated_trades = trades.filter(HAS_TIMESTAMP).select(
        utc_date("trade_time").alias("trade_date"), "proxy_wallet"
    )
    wallet_counts = dated_trades.groupBy("trade_date", "proxy_wallet").agg(
        F.count("*").alias("estimated_trades")
    )
    daily_counts = dated_trades.groupBy("trade_date").agg(
        F.count("*").alias("day_trades")
    )
    return join_lookup(wallet_counts, daily_counts, "trade_date").filter(
        F.col("estimated_trades") * 100
        >= F.col("day_trades") * decimal_literal(min_percent)
    )


def approx_heavy_wallets(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find the wallets that place a large share of each day's trades, such as market makers and bots."""
    return find_heavy_hitter_wallets(read_trades(spark, data_dir), min_percent)
