"""Wallet profiles, trading activity and profit and loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.functions.money import TOTAL_TYPE, cast_to_double, safe_ratio, total
from spyhop.functions.trades import (
    HAS_TIMESTAMP,
    IS_VALID_FILL,
    HOLDING_KEY,
    WALLET_TRADE_ORDER,
    last_trade,
    signed_amount,
    trade_value,
)
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.timelines import find_unchanged_periods, with_running_aggregates
from spyhop.plans.prices import TOKEN_KEY, last_prices, settled_tokens
from spyhop.sources.tables import read_markets, read_trades

# Enough precision for any sum of sizes, while leaving room to multiply by a price without rounding.
_SHARE_TOTAL_TYPE = "decimal(26,6)"


def get_latest_profiles(trades: DataFrame) -> DataFrame:
    """Return the name and pseudonym from each wallet's latest trade, even if they are null."""
    latest_trades = trades.groupBy("proxy_wallet").agg(
        last_trade("name", "pseudonym").alias("newest")
    )
    return latest_trades.select("proxy_wallet", "newest.name", "newest.pseudonym")


def latest_wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and pseudonym that each wallet last traded under."""
    return get_latest_profiles(read_trades(spark, data_dir))


def summarize_wallets(trades: DataFrame) -> DataFrame:
    """Return each wallet's latest profile and lifetime activity. `first_trade_time` ignores trades with no timestamp."""
    activity = trades.groupBy("proxy_wallet").agg(
        last_trade("name", "pseudonym", "bio").alias("newest"),
        F.expr(f"min(trade_time) FILTER (WHERE {HAS_TIMESTAMP}) AS first_trade_time"),
        F.count("*").alias("trades"),
        total(trade_value()).alias("traded_value"),
        F.max(trade_value()).alias("largest_value"),
    )
    # Aggregate separately: a distinct count in the aggregation above would shuffle one profile per wallet and market.
    market_counts = trades.groupBy("proxy_wallet").agg(
        F.count_distinct("condition_id").alias("markets")
    )
    activity = join_lookup(activity, market_counts, "proxy_wallet", match_nulls=True)
    return cast_to_double(activity, "traded_value", "largest_value").selectExpr(
        "proxy_wallet",
        "newest.name",
        "newest.pseudonym",
        "newest.bio",
        "first_trade_time",
        "newest.trade_time AS last_trade_time",
        "trades",
        "markets",
        "traded_value",
        "largest_value",
    )


def wallet_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every wallet with its latest profile and lifetime activity, for looking up whales."""
    return summarize_wallets(read_trades(spark, data_dir))


def build_name_periods(trades: DataFrame) -> DataFrame:
    """Group each wallet's consecutive timestamped trades into periods with the same name and pseudonym."""
    periods = find_unchanged_periods(
        trades.filter(HAS_TIMESTAMP),
        ["proxy_wallet"],
        WALLET_TRADE_ORDER,
        ["name", "pseudonym"],
    )
    return periods.withColumnRenamed("length", "trades")


def wallet_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each wallet's name history, so that whales can be tracked across renames."""
    return build_name_periods(read_trades(spark, data_dir))


def mark_to_market(trades: DataFrame, all_trades: DataFrame) -> DataFrame:
    """Compute profit per wallet and token as net cash flow plus net shares valued at the last price in `all_trades`.

    `net_shares` can be negative when the buys predate the stored history.
    """
    fills = trades.filter(IS_VALID_FILL)
    prices = last_prices(all_trades.filter(IS_VALID_FILL), ["asset"]).drop("last_time")
    holdings = fills.groupBy(*HOLDING_KEY).agg(
        F.count("*").alias("trades"),
        F.sum(signed_amount("size")).cast(_SHARE_TOTAL_TYPE).alias("net_shares"),
        total(-signed_amount("size * price")).alias("net_cash"),
    )
    valued_holdings = join_lookup(holdings, prices, "asset").withColumn(
        "profit", F.expr(f"net_cash + cast(net_shares * last_price AS {TOTAL_TYPE})")
    )
    return cast_to_double(valued_holdings, "net_shares", "net_cash", "profit")


def wallet_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each wallet's buys and sells per outcome token, and mark the remaining shares to the last price."""
    trades = read_trades(spark, data_dir)
    return mark_to_market(trades, trades)


def match_trades_fifo(trades: DataFrame) -> DataFrame:
    """Compute FIFO realized profit for each wallet and token with at least one sell.

    Shares sold in excess of inventory stay unmatched and are never offset against later buys. Matching uses
    running aggregates instead of a queue of lots: inventory before a trade is the running balance minus its
    running minimum, and a sell is matched up to that inventory. If M shares are matched in total, they are the
    first M shares bought.
    """
    fills = trades.filter(f"{IS_VALID_FILL} AND {HAS_TIMESTAMP}").select(
        *HOLDING_KEY,
        *WALLET_TRADE_ORDER,
        "price",
        F.expr("IF(side = 'BUY', size, 0) AS bought"),
        F.expr("IF(side = 'SELL', size, 0) AS sold"),
    )
    running_aggs = {
        "bought_so_far": (F.sum, F.col("bought")),
        "sold_so_far": (F.sum, F.col("sold")),
    }
    ledger = materialize(
        with_running_aggregates(fills, HOLDING_KEY, WALLET_TRADE_ORDER, **running_aggs)
        .withColumns(
            {name: F.col(name).cast(_SHARE_TOTAL_TYPE) for name in running_aggs}
        )
        .withColumn(
            "balance_before",
            F.expr(
                f"cast(bought_so_far - bought - sold_so_far + sold AS {_SHARE_TOTAL_TYPE})"
            ),
        )
    )

    sell_totals = materialize(
        with_running_aggregates(
            ledger,
            HOLDING_KEY,
            WALLET_TRADE_ORDER,
            lowest_balance=(F.min, F.col("balance_before")),
        )
        .filter("sold > 0")
        .withColumn("matched", F.expr("least(sold, balance_before - lowest_balance)"))
        .groupBy(*HOLDING_KEY)
        .agg(
            F.sum("matched").cast(_SHARE_TOTAL_TYPE).alias("matched_shares"),
            F.expr("sum(sold - matched) AS unmatched_shares"),
            total(F.expr("matched * price")).alias("proceeds"),
        )
    )

    metric_cols = (
        "matched_shares",
        "unmatched_shares",
        "realized_profit",
        "open_shares",
        "open_cost",
    )
    holdings = (
        join_lookup(ledger, sell_totals, HOLDING_KEY)
        .withColumn(
            "open", F.expr("least(bought, greatest(bought_so_far - matched_shares, 0))")
        )
        .groupBy(*sell_totals.columns)
        .agg(
            total(F.expr("(bought - open) * price")).alias("matched_cost"),
            F.sum("open").alias("open_shares"),
            total(F.expr("open * price")).alias("open_cost"),
        )
        .withColumn("realized_profit", F.expr("proceeds - matched_cost"))
    )
    return cast_to_double(holdings.select(*HOLDING_KEY, *metric_cols), *metric_cols)


def realized_profit_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's realized profit by matching sells to buys in FIFO order."""
    return match_trades_fifo(read_trades(spark, data_dir))


def score_bets(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Compare each wallet's wins on settled tokens with the expected wins implied by its entry prices.

    A bet is all of a wallet's buys of one token. Its implied probability is their size-weighted average price.
    """
    bets = (
        trades.filter("side = 'BUY' AND size > 0 AND price > 0 AND price < 1")
        .groupBy("proxy_wallet", *TOKEN_KEY)
        .agg(total(trade_value()).alias("cost"), total("size").alias("shares"))
        .withColumn("chance", safe_ratio("cost", "shares"))
    )
    return (
        join_lookup(bets, settled_tokens(trades, markets), TOKEN_KEY)
        .groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("bets"),
            F.count_if("won").alias("wins"),
            F.sum("chance").alias("expected_wins"),
            F.expr("count_if(won) / sum(chance) AS win_ratio"),
            F.expr("sqrt(sum(chance * (1 - chance))) AS wins_stddev"),
        )
    )


def wallet_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual and expected wins per wallet, to find those that win more often than their entry prices imply."""
    return score_bets(read_trades(spark, data_dir), read_markets(spark, data_dir))
