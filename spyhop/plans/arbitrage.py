"""Arbitrage gaps: the payout of 1 minus the summed prices of mutually exclusive, exhaustive outcomes.

A positive gap means that buying all of the outcomes costs less than their guaranteed payout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.functions.money import cast_to_double, decimal_literal
from spyhop.functions.times import MINUTE, add_seconds, time_bucket
from spyhop.functions.trades import HAS_TIMESTAMP, TRADE_KEY
from spyhop.operators.joins import join_lookup
from spyhop.operators.timelines import join_as_of
from spyhop.plans.prices import last_prices
from spyhop.sources.tables import read_markets, read_trades


def compute_current_gaps(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the arbitrage gap of each open market from the last prices of its two outcomes.

    A market is open if at least one of its rows has `closed` set to false and none has it set to true.
    """
    open_markets = (
        markets.groupBy("condition_id")
        .agg(F.bool_or("closed").alias("closed"))
        .filter("NOT closed")
    )
    quote_columns = [
        F.expr(
            f"max(last_{field}) FILTER (WHERE outcome_index = {index}) AS {field}_{index}"
        )
        for index in (0, 1)
        for field in ("price", "time")
    ]
    return (
        last_prices(
            trades.filter("outcome_index IN (0, 1)"), ["condition_id", "outcome_index"]
        )
        .groupBy("condition_id")
        .agg(*quote_columns)
        .filter("price_0 IS NOT NULL AND price_1 IS NOT NULL")
        .join(open_markets, "condition_id", "semi")
        .withColumn("gap", F.expr("double(1 - price_0 - price_1)"))
    )


def arbitrage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the last prices of each open market's two outcomes are from summing to 1."""
    return compute_current_gaps(
        read_trades(spark, data_dir), read_markets(spark, data_dir)
    )


def find_historical_gaps(
    trades: DataFrame, min_gap: float = 0.02, within_seconds: int = MINUTE
) -> DataFrame:
    """Find trades whose absolute gap against the latest trade on the other outcome exceeds `min_gap`.

    The other trade must be at most `within_seconds` older. Trades with the same timestamp can match each other.
    """
    quotes = trades.filter(
        f"price IS NOT NULL AND {HAS_TIMESTAMP} AND outcome_index IN (0, 1)"
    ).select(*TRADE_KEY, "outcome_index", "price")
    # Only recent trades can match, so a busy market can be partitioned into slightly overlapping time buckets.
    bucket_seconds = 10 * max(within_seconds, 1)
    bucket = time_bucket("trade_time", bucket_seconds)
    covered_buckets = F.sequence(
        bucket, time_bucket(add_seconds("trade_time", within_seconds), bucket_seconds)
    )
    probes = quotes.withColumns(
        {"wanted_index": 1 - F.col("outcome_index"), "slot": bucket}
    )
    history = quotes.withColumnRenamed("outcome_index", "wanted_index").withColumn(
        "slot", F.explode(covered_buckets)
    )
    state_columns = ["trade_time", "transaction_hash", "proxy_wallet", "price"]
    gaps = (
        join_as_of(
            probes,
            history,
            ["slot", "condition_id", "wanted_index"],
            F.col("trade_time"),
            state_columns,
            "other",
        )
        .selectExpr(
            *quotes.columns,
            "other.trade_time AS other_time",
            "other.price AS other_price",
            "1 - price - other.price AS gap",
        )
        .filter(
            (F.col("trade_time") <= add_seconds("other_time", within_seconds))
            & (F.abs("gap") > decimal_literal(min_gap))
        )
    )
    return cast_to_double(gaps, "gap")


def arbitrage_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    min_gap: float = 0.02,
    within_seconds: int = MINUTE,
) -> DataFrame:
    """Find all cases where a market's two outcomes traded close in time at prices not summing to 1."""
    return find_historical_gaps(read_trades(spark, data_dir), min_gap, within_seconds)


def compute_group_gaps(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Sum the last prices of the first outcomes in each group of mutually exclusive markets.

    The gap is null unless every market in the group has traded.
    """
    members = (
        markets.filter("neg_risk AND neg_risk_market_id != '' AND condition_id != ''")
        .select("neg_risk_market_id", "condition_id")
        .distinct()
    )
    prices = last_prices(trades.filter("outcome_index = 0"), ["condition_id"])
    return (
        join_lookup(members, prices, "condition_id", "left")
        .groupBy("neg_risk_market_id")
        .agg(
            F.count("*").alias("members"),
            F.count("last_price").alias("priced_members"),
            F.sum("last_price").cast("double").alias("price_sum"),
            F.min("last_time").alias("oldest_price_time"),
            F.expr(
                "IF(count(last_price) = count(*), double(1 - sum(last_price)), NULL) AS gap"
            ),
        )
        .filter("members >= 2")
    )


def exclusive_group_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the prices in each group of mutually exclusive markets are from summing to 1."""
    return compute_group_gaps(
        read_trades(spark, data_dir), read_markets(spark, data_dir)
    )
