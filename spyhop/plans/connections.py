"""Relationships between wallets: copy trading, lockstep trading and connections to known insiders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    seconds_between,
    time_bucket,
)
from spyhop.functions.trades import HAS_TIMESTAMP
from spyhop.operators.encounters import find_repeated_cooccurrences
from spyhop.operators.graphs.reach import find_nearest_sources
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.lockstep import find_lockstep_groups
from spyhop.plans.whale_trades import filter_whales, compute_whale_thresholds
from spyhop.sources.tables import read_reviews, read_trades

MIN_MARKETS = 3

_BET_KEY = ("slug", "side", "outcome")
_SIMULTANEOUS_TRADE_KEY = ("condition_id", "asset", "side", "trade_time")


def find_followers(
    trades: DataFrame, within_seconds: int = MINUTE, min_markets: int = MIN_MARKETS
) -> DataFrame:
    """Find wallet pairs where one followed the other's whale trades in at least `min_markets` slugs.

    A following trade has the same slug, side and outcome, and occurs strictly later by at most `within_seconds`.
    """
    is_comparable = f"{HAS_TIMESTAMP} AND slug IS NOT NULL AND side IS NOT NULL AND outcome IS NOT NULL"
    bucket = time_bucket("trade_time", within_seconds)
    whales = materialize(
        filter_whales(trades, compute_whale_thresholds(trades))
        .groupBy(
            F.col("proxy_wallet").alias("leader_wallet"),
            *_BET_KEY,
            "timestamp",
            "trade_time",
        )
        .agg(F.count("*").alias("whale_trades"))
    )
    # A following trade always falls in the same time bucket as the whale trade or in the next one.
    leader_trades = whales.filter(is_comparable).withColumn(
        "slot", F.explode(F.array(bucket, bucket + 1))
    )
    follower_trades = trades.filter(is_comparable).select(
        F.expr("proxy_wallet AS follower_wallet"),
        *_BET_KEY,
        bucket.alias("slot"),
        F.expr("trade_time AS copied_at"),
    )

    bucket_key = (*_BET_KEY, "slot")
    pair_key = ("leader_wallet", "follower_wallet")
    cooccurrences = find_repeated_cooccurrences(
        leader_trades.selectExpr(
            "leader_wallet AS party",
            *bucket_key,
            "unix_micros(trade_time) + 1 AS since",
            f"unix_micros(trade_time) + {within_seconds * MICROS_PER_SECOND} AS until",
        ),
        follower_trades.selectExpr(
            "follower_wallet AS party",
            *bucket_key,
            "unix_micros(copied_at) AS since",
            "unix_micros(copied_at) AS until",
        ),
        venue=bucket_key[0],
        detail=bucket_key[1:],
        min_venues=min_markets,
    ).toDF(*pair_key, *bucket_key)

    candidates = join_lookup(
        cooccurrences, leader_trades, ["leader_wallet", *bucket_key]
    )
    pair_stats = (
        join_lookup(
            follower_trades.distinct(), candidates, ["follower_wallet", *bucket_key]
        )
        .filter(
            F.expr("copied_at > trade_time")
            & (F.col("copied_at") <= add_seconds("trade_time", within_seconds))
        )
        .groupBy(*pair_key, *_BET_KEY, "timestamp", "trade_time", "whale_trades")
        .agg(
            seconds_between("trade_time", F.min("copied_at"))
            .cast("double")
            .alias("delay")
        )
        .groupBy(*pair_key)
        .agg(
            F.sum("whale_trades").alias("followed_trades"),
            F.count_distinct("slug").alias("markets"),
            F.expr(
                "sum(delay * whale_trades) / sum(whale_trades) AS mean_delay_seconds"
            ),
        )
        .filter(F.col("markets") >= min_markets)
    )
    leader_totals = whales.groupBy("leader_wallet").agg(
        F.sum("whale_trades").alias("leader_whale_trades")
    )
    return join_lookup(pair_stats, leader_totals, "leader_wallet")


def whale_followers(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = MINUTE,
    min_markets: int = MIN_MARKETS,
) -> DataFrame:
    """Find wallets that repeatedly copy a whale's trades within a short window, one minute by default."""
    return find_followers(read_trades(spark, data_dir), within_seconds, min_markets)


def find_rings(trades: DataFrame, min_markets: int = MIN_MARKETS) -> DataFrame:
    """Assign each linked wallet to a ring, which is its connected component in the graph of linked wallets.

    Two wallets are linked if they traded the same token and side simultaneously in at least `min_markets` markets.
    """
    wallet_activity = trades.filter(
        f"asset IS NOT NULL AND side IS NOT NULL AND {HAS_TIMESTAMP}"
    ).selectExpr("proxy_wallet AS party", *_SIMULTANEOUS_TRADE_KEY)
    rings = find_lockstep_groups(
        wallet_activity,
        _SIMULTANEOUS_TRADE_KEY[0],
        _SIMULTANEOUS_TRADE_KEY[1:],
        min_markets,
    )
    return rings.toDF("proxy_wallet", "ring_id", "ring_size", "links")


def wallet_rings(
    spark: SparkSession, data_dir: str, *, min_markets: int = MIN_MARKETS
) -> DataFrame:
    """Find groups of wallets that trade in lockstep and may belong to a single whale or insider."""
    return find_rings(read_trades(spark, data_dir), min_markets)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `insider` and `reviewed_at` from each wallet's latest review with a non-null verdict."""
    return (
        reviews.filter("proxy_wallet IS NOT NULL AND insider IS NOT NULL")
        .groupBy("proxy_wallet")
        .agg(F.max(F.struct("reviewed_at", "review_id", "insider")).alias("newest"))
        .select("proxy_wallet", "newest.insider", "newest.reviewed_at")
    )


def trace_insider_contacts(trades: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find each wallet's nearest analyst-confirmed insider and the number of shared-transaction hops to it."""
    insider_verdicts = get_latest_verdicts(reviews).filter("insider")
    insiders = join_lookup(trades, insider_verdicts, "proxy_wallet", "semi").selectExpr(
        "proxy_wallet AS node"
    )
    wallet_transactions = trades.selectExpr(
        "proxy_wallet AS node", "transaction_hash AS `group`"
    )
    return find_nearest_sources(insiders, wallet_transactions).toDF(
        "proxy_wallet", "hops", "nearest_insider"
    )


def insider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how closely each wallet is connected to a known insider through shared transactions."""
    return trace_insider_contacts(
        read_trades(spark, data_dir), read_reviews(spark, data_dir)
    )
