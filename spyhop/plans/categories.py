"""Markets and trades by category. Only events have a category, so markets are linked to events through trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities import MARKETS, TRADES
from spyhop.folders import resolve_output_location
from spyhop.functions.money import total
from spyhop.functions.trades import (
    HAS_SIZE_AND_PRICE,
    TRADE_KEY,
    last_trade,
    trade_value,
)
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, collect_aggregates
from spyhop.operators.ranking import with_group_row_number, with_row_number
from spyhop.sources.outputs import refresh_table
from spyhop.sources.tables import read_events, read_markets, read_trades

UNKNOWN = "unknown"
EXCLUDED_CATEGORIES = ("crypto", "sports")
KEPT_TRADE_COLUMNS = (*TRADE_KEY, "slug", "event_slug", "category")

# Broadcast categories up to this size, as the other join side is far larger. Assume 40 bytes of overhead per row.
_BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES_SQL = "40 + octet_length(concat_ws('', event_slug, category))"


def with_category(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add the trimmed, lowercase `category` of each row's `event_slug`.

    Only the slug's latest snapshot is used. If there is no snapshot or it has no category, the value is `unknown`.
    """
    categories = events.groupBy(F.col("slug").alias("event_slug")).agg(
        F.expr(
            "nullif(lower(trim(max_by(category, (created_at, id)))), '') AS category"
        )
    )
    categories = materialize(categories)
    if (
        collect_aggregates(categories, size=F.sum(F.expr(_ROW_BYTES_SQL))).size or 0
    ) <= _BROADCAST_BYTES:
        categories = F.broadcast(categories)
    return join_lookup(df, categories, "event_slug", "left").fillna(
        UNKNOWN, ["category"]
    )


def drop_categories(
    trades: DataFrame, events: DataFrame, excluded: Sequence[str]
) -> DataFrame:
    """Add `category` to the trades and filter out those in the `excluded` categories."""
    return with_category(trades, events).filter(
        ~F.col("category").isin(*(name.strip().lower() for name in excluded))
    )


def exclude_crypto_sports(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded: tuple[str, ...] = EXCLUDED_CATEGORIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a `trades` table without the excluded categories, and return the remaining trades."""
    trades = read_trades(spark, data_dir).select(*TRADES.columns)
    filtered_trades = drop_categories(trades, read_events(spark, data_dir), excluded)
    return refresh_table(
        filtered_trades, resolve_output_location(spark, output_dir), TRADES.table
    ).select(*KEPT_TRADE_COLUMNS)


def rank_markets(markets: DataFrame, trades: DataFrame, events: DataFrame) -> DataFrame:
    """Rank each market by volume, overall and within the category of its latest trade with an `event_slug`."""
    latest_events = (
        trades.filter("event_slug IS NOT NULL")
        .groupBy("condition_id")
        .agg(last_trade("event_slug")["event_slug"].alias("event_slug"))
    )
    categorized = with_category(
        join_lookup(markets, latest_events, "condition_id", "left"), events
    ).select(*MARKETS.keys, "market_slug", "category", "volume_num")
    ranked = with_row_number(
        categorized, [F.desc_nulls_last("volume_num"), *MARKETS.keys], "overall_rank"
    )
    return with_group_row_number(
        ranked, ["category"], ["overall_rank"], "category_rank"
    )


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by volume, overall and within their category, to prioritize monitoring."""
    return rank_markets(
        read_markets(spark, data_dir),
        read_trades(spark, data_dir),
        read_events(spark, data_dir),
    )


def roll_up_trading(trades: DataFrame, events: DataFrame) -> DataFrame:
    """Roll up priced trades to four levels. `level` distinguishes subtotal nulls from nulls in the source data."""
    wallet_totals = (
        trades.filter(HAS_SIZE_AND_PRICE)
        .groupBy("event_slug", "slug", "proxy_wallet")
        .agg(F.count("*").alias("trades"), total(trade_value()).alias("value"))
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'market' WHEN 1 THEN 'event' WHEN 3 THEN 'category' ELSE 'total' END"
    return (
        with_category(wallet_totals, events)
        .rollup("category", "event_slug", "slug")
        .agg(
            F.expr(level_sql).alias("level"),
            F.sum("trades").alias("trades"),
            F.count_distinct("proxy_wallet").alias("wallets"),
            total("value").cast("double").alias("traded_value"),
        )
        .select(
            "level",
            "category",
            "event_slug",
            "slug",
            "trades",
            "wallets",
            "traded_value",
        )
    )


def event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading activity by market, event and category, with a grand total."""
    return roll_up_trading(read_trades(spark, data_dir), read_events(spark, data_dir))
