"""Whale trades: trades whose value is strictly above a high percentile of the trade values in their market.

Markets are identified by exact slug match. Trades with a null slug, size or price are excluded. Thresholds are
computed over the full history, including zero and negative values, so they do not depend on the report period.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spyhop.defaults import REPORT_END, REPORT_START, WHALE_QUANTILE
from spyhop.entities import TRADES
from spyhop.functions.money import cast_to_double, safe_ratio, total
from spyhop.functions.times import utc_date
from spyhop.functions.trades import (
    HAS_TIMESTAMP,
    HAS_SIZE_AND_PRICE,
    TRADE_KEY,
    filter_by_time_range,
    signed_amount,
    trade_value,
)
from spyhop.ingest.records import get_accepted_records, validate_feed
from spyhop.operators.joins import join_lookup, semi_join, anti_join, split_by_keys
from spyhop.operators.lineage import materialize
from spyhop.operators.percentiles import exact_percentiles
from spyhop.operators.ranking import sort_without_recompute, with_descending_rank
from spyhop.operators.timelines import join_as_of
from spyhop.operators.upsert import upsert
from spyhop.sources.tables import read_events, read_markets, read_pages, read_trades


def compute_whale_thresholds(
    trades: DataFrame, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """Compute the priced trade count (`trades`) and the exact decimal `market_whale_threshold` for each slug.

    The result is materialized so that Spark has size statistics when deciding whether to broadcast it.
    """
    trade_values = trades.filter(f"{HAS_SIZE_AND_PRICE} AND slug IS NOT NULL").select(
        "slug", trade_value().alias("trade_value")
    )
    thresholds = exact_percentiles(
        trade_values, ["slug"], "trade_value", {"market_whale_threshold": quantile}
    )
    return materialize(thresholds.withColumnRenamed("value_count", "trades"))


def flag_whales(trades: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `trade_value` and a non-null `is_whale` flag to every trade."""
    return (
        join_lookup(trades, thresholds.drop("trades"), "slug", "left")
        .withColumn("trade_value", trade_value())
        .withColumn(
            "is_whale", F.expr("(trade_value > market_whale_threshold) IS TRUE")
        )
    )


def filter_whales(trades: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return only the whale trades, with their `trade_value` and `market_whale_threshold`."""
    priced_trades = trades.filter(HAS_SIZE_AND_PRICE).withColumn(
        "trade_value", trade_value()
    )
    return join_lookup(priced_trades, thresholds.drop("trades"), "slug").filter(
        "trade_value > market_whale_threshold"
    )


def market_thresholds(
    spark: SparkSession, data_dir: str, *, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """List the trade value above which a trade counts as a whale trade in each market."""
    return cast_to_double(
        compute_whale_thresholds(read_trades(spark, data_dir), quantile),
        "market_whale_threshold",
    )


def report_whale_trades(
    trades: DataFrame,
    markets: DataFrame,
    start: datetime,
    end: datetime,
    quantile: float = WHALE_QUANTILE,
) -> DataFrame:
    """Return the whale trades in a period with their market's question, newest first.

    This is an inner join on slug: trades with no matching market are dropped, and duplicate slugs duplicate trades.
    """
    market_names = markets.selectExpr("market_slug", "question AS market_name")
    whales = filter_whales(
        filter_by_time_range(trades, start, end),
        compute_whale_thresholds(trades, quantile),
    )
    report = whales.join(market_names, F.expr("slug = market_slug")).select(
        "trade_time",
        "proxy_wallet",
        "side",
        "trade_value",
        "market_whale_threshold",
        "market_name",
        "market_slug",
    )
    return sort_without_recompute(
        cast_to_double(report, "trade_value", "market_whale_threshold"),
        F.desc("trade_time"),
    )


def whale_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    quantile: float = WHALE_QUANTILE,
) -> DataFrame:
    """List the trades in a period whose value exceeds their market's all-time 90th percentile."""
    return report_whale_trades(
        read_trades(spark, data_dir),
        read_markets(spark, data_dir),
        start,
        end,
        quantile,
    )


def rank_whale_wallets(
    trades: DataFrame, start: datetime, end: datetime, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """Rank wallets by whale trade value in a period. Ties share a rank; `top_slug` ties go to the smallest slug."""
    wallet_totals = (
        filter_whales(
            filter_by_time_range(trades, start, end),
            compute_whale_thresholds(trades, quantile),
        )
        .groupBy("proxy_wallet", "slug")
        .agg(F.count("*").alias("trades"), total("trade_value").alias("value"))
        .groupBy("proxy_wallet")
        .agg(
            F.sum("trades").alias("whale_trades"),
            total("value").alias("whale_value"),
            F.count("*").alias("markets"),
            F.expr("min_by(slug, (-value, slug)) AS top_slug"),
        )
    )
    ranked = with_descending_rank(
        wallet_totals, "whale_value", "proxy_wallet", "whale_rank"
    )
    return cast_to_double(ranked, "whale_value").select(
        "proxy_wallet", "whale_rank", *wallet_totals.columns[1:]
    )


def whale_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    quantile: float = WHALE_QUANTILE,
) -> DataFrame:
    """Rank all wallets by the value of their whale trades in a period."""
    return rank_whale_wallets(read_trades(spark, data_dir), start, end, quantile)


def compute_daily_whale_flows(
    trades: DataFrame, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """Compute the net flow (buy value minus sell value) of whale and non-whale trades per slug, outcome and day."""
    valid_trades = trades.filter(
        f"{HAS_SIZE_AND_PRICE} AND {HAS_TIMESTAMP} AND slug IS NOT NULL AND side IN ('BUY', 'SELL')"
    )
    flow_exprs = {
        "whale_bought": F.expr("IF(is_whale AND side = 'BUY', trade_value, NULL)"),
        "whale_sold": F.expr("IF(is_whale AND side = 'SELL', trade_value, NULL)"),
        "whale_net": signed_amount("IF(is_whale, trade_value, NULL)"),
        "crowd_net": signed_amount("IF(is_whale, NULL, trade_value)"),
    }
    # The window runs over one row per day, so high-volume markets do not cause skew.
    cumulative_window = Window.partitionBy("slug", "outcome").orderBy("trade_date")
    daily_flows = (
        flag_whales(valid_trades, compute_whale_thresholds(trades, quantile))
        .groupBy("slug", "outcome", utc_date("trade_time").alias("trade_date"))
        .agg(*(total(amount).alias(name) for name, amount in flow_exprs.items()))
        .withColumn("whale_net_to_date", F.sum("whale_net").over(cumulative_window))
    )
    return cast_to_double(daily_flows, *flow_exprs, "whale_net_to_date")


def whale_flow_daily(
    spark: SparkSession, data_dir: str, *, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """Report the daily net flow of whale and non-whale trades for each outcome."""
    return compute_daily_whale_flows(read_trades(spark, data_dir), quantile)


def find_whales_by_trailing_window(
    trades: DataFrame,
    days: int = 7,
    quantile: float = WHALE_QUANTILE,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Return trades above their slug's percentile over the previous `days` UTC dates, keeping the `carried` columns."""
    if days < 1:
        raise ValueError(f"the history needs at least one day, not {days}")
    trade_values = trades.filter(
        f"{HAS_SIZE_AND_PRICE} AND {HAS_TIMESTAMP} AND slug IS NOT NULL"
    ).select(
        *TRADE_KEY,
        *carried,
        "slug",
        trade_value().alias("trade_value"),
        utc_date("trade_time").alias("day"),
    )
    trailing_values = trade_values.selectExpr(
        "slug", "trade_value", "day", f"explode(sequence(1, {days})) AS age"
    ).withColumn("day", F.date_add("day", "age"))
    thresholds = exact_percentiles(
        trailing_values,
        ["slug", "day"],
        "trade_value",
        {"trailing_threshold": quantile},
    )
    whales = (
        join_lookup(trade_values, thresholds, ["slug", "day"])
        .filter("trade_value > trailing_threshold")
        .selectExpr(
            *TRADE_KEY,
            "slug",
            "trade_value",
            "trailing_threshold",
            "value_count AS history_trades",
            *carried,
        )
    )
    return cast_to_double(whales, "trade_value", "trailing_threshold")


def whale_trades_trailing(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    quantile: float = WHALE_QUANTILE,
) -> DataFrame:
    """Find whale trades using thresholds from prior days only, so later trades never change earlier results."""
    return find_whales_by_trailing_window(read_trades(spark, data_dir), days, quantile)


def get_values_before_and_after_upsert(
    trades: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each trade's slug with its `old_value` and `new_value`, before and after upserting `records`.

    Only trades that may match a record are shuffled and materialized. The rest are scanned directly from the source.
    """

    def select_values(df: DataFrame, *aliases: str) -> DataFrame:
        return df.select(
            *TRADE_KEY, "slug", *(trade_value().alias(alias) for alias in aliases)
        )

    unmatched, candidates = split_by_keys(
        trades.select(*TRADE_KEY, "slug", "size", "price"), records, TRADE_KEY
    )
    matched = materialize(semi_join(candidates, records, TRADE_KEY))
    unchanged = select_values(
        anti_join(candidates, matched, TRADE_KEY), "new_value", "old_value"
    )
    upserted = select_values(upsert(matched, records, TRADES), "new_value").join(
        select_values(matched, "old_value").drop("slug"), list(TRADE_KEY), "left"
    )
    return materialize(upserted.unionByName(unchanged)).unionByName(
        select_values(unmatched, "new_value", "old_value")
    )


def compare_whale_status(
    trades: DataFrame, records: DataFrame, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """Return the trades whose whale status changes when `records` are upserted."""
    trade_values = get_values_before_and_after_upsert(trades, records)
    old_thresholds, new_thresholds = (
        exact_percentiles(
            trade_values, ["slug"], f"{prefix}_value", {f"{prefix}_threshold": quantile}
        )
        for prefix in ("old", "new")
    )
    thresholds = materialize(
        old_thresholds.join(new_thresholds, "slug", "full").drop("value_count")
    )
    value_columns = ("old_value", "new_value", "old_threshold", "new_threshold")
    status_changes = (
        join_lookup(trade_values, thresholds, "slug")
        .withColumn("is_whale", F.expr("(new_value > new_threshold) IS TRUE"))
        .filter("is_whale != ((old_value > old_threshold) IS TRUE)")
        .selectExpr(
            *TRADE_KEY,
            "slug",
            "IF(is_whale, 'gained', 'lost') AS whale_change",
            *value_columns,
        )
    )
    return cast_to_double(status_changes, *value_columns)


def whale_status_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    quantile: float = WHALE_QUANTILE,
    pages_dir: str | None = None,
) -> DataFrame:
    """List the trades that gain or lose whale status after a load, since new trades shift existing thresholds."""
    records = get_accepted_records(
        validate_feed(read_pages(spark, data_dir, pages_dir), TRADES), TRADES
    )
    return compare_whale_status(read_trades(spark, data_dir), records, quantile)


def join_whales_with_liquidity(
    trades: DataFrame, events: DataFrame, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """As-of join each whale trade to its event's latest snapshot at or before the trade. Ties go to the highest id."""
    whales = filter_whales(trades, compute_whale_thresholds(trades, quantile)).select(
        *TRADE_KEY, "event_slug", "trade_value"
    )
    snapshots = events.withColumnRenamed("slug", "event_slug")
    snapshot_columns = ["created_at", "id", "liquidity"]
    joined = join_as_of(
        whales,
        snapshots,
        ["event_slug"],
        F.col("trade_time"),
        snapshot_columns,
        "snapshot",
    ).select(
        *whales.columns,
        F.col("snapshot.created_at").alias("snapshot_at"),
        "snapshot.liquidity",
        safe_ratio("trade_value", "snapshot.liquidity", 100).alias("liquidity_percent"),
    )
    return cast_to_double(joined, "trade_value")


def whale_trades_vs_liquidity(
    spark: SparkSession, data_dir: str, *, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """Compare each whale trade with its event's last known liquidity at the time of the trade."""
    return join_whales_with_liquidity(
        read_trades(spark, data_dir), read_events(spark, data_dir), quantile
    )
