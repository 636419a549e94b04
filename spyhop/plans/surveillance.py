"""Trade surveillance for wallet and market patterns that may indicate insider trading or manipulation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spyhop.functions.money import (
    TOTAL_TYPE,
    cast_to_double,
    decimal_literal,
    safe_ratio,
    total,
)
from spyhop.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    add_seconds,
    seconds_between,
)
from spyhop.functions.trades import (
    HAS_TIMESTAMP,
    IS_VALID_FILL,
    HOLDING_KEY,
    WALLET_TRADE_ORDER,
    IS_VALID_QUOTE,
    TRADE_KEY,
    TRADE_ORDER,
    trade_value,
)
from spyhop.operators.joins import join_lookup
from spyhop.operators.timelines import join_as_of, with_previous
from spyhop.plans.whale_trades import (
    flag_whales,
    filter_whales,
    compute_whale_thresholds,
)
from spyhop.sources.tables import read_trades

SHARP_RISE_THRESHOLD = 0.2


def with_later_price(
    df: DataFrame, trades: DataFrame, within_seconds: int = DAY
) -> DataFrame:
    """Add `later_time` and `later_price` from the token's last trade in the window after each row, or nulls if none."""
    quotes = trades.filter(f"{IS_VALID_QUOTE} AND {HAS_TIMESTAMP}")
    window_end = add_seconds("trade_time", within_seconds)
    return (
        join_as_of(df, quotes, ["asset"], window_end, [*TRADE_ORDER, "price"], "later")
        .withColumn("later", F.expr("IF(later.trade_time > trade_time, later, NULL)"))
        .selectExpr(
            *df.columns, "later.trade_time AS later_time", "later.price AS later_price"
        )
    )


def find_well_timed_buys(
    trades: DataFrame,
    thresholds: DataFrame,
    min_rise: float = SHARP_RISE_THRESHOLD,
    within_seconds: int = DAY,
) -> DataFrame:
    """Find whale buys where the token's last price in the following window is at least `min_rise` higher."""
    buys = filter_whales(
        trades.filter(f"side = 'BUY' AND {IS_VALID_QUOTE} AND {HAS_TIMESTAMP}"),
        thresholds,
    )
    output_cols = (*TRADE_KEY, "slug", "asset", "price", "trade_value")
    flagged_buys = (
        with_later_price(buys.select(*output_cols, "size"), trades, within_seconds)
        .withColumn("price_rise", F.expr("later_price - price"))
        .filter(F.col("price_rise") >= decimal_literal(min_rise))
        .selectExpr(
            *output_cols,
            "later_time",
            "later_price",
            "price_rise",
            "size * price_rise AS paper_gain",
        )
    )
    return cast_to_double(flagged_buys, "trade_value", "price_rise", "paper_gain")


def whale_buys_before_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    min_rise: float = SHARP_RISE_THRESHOLD,
    within_seconds: int = DAY,
) -> DataFrame:
    """Flag possible insider trades: whale buys followed by a sharp price rise, within a day by default."""
    trades = read_trades(spark, data_dir)
    return find_well_timed_buys(
        trades, compute_whale_thresholds(trades), min_rise, within_seconds
    )


def find_early_bets(trades: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Aggregate each wallet's whale buys soon after its first trade. Zero `later_trades` suggests a burner wallet."""
    timestamped_trades = trades.filter(HAS_TIMESTAMP)
    first_seen = timestamped_trades.groupBy("proxy_wallet").agg(
        F.min("trade_time").alias("first_trade_time")
    )
    is_early = F.col("trade_time") <= add_seconds("first_trade_time", within_seconds)
    is_early_bet = is_early & F.expr("is_whale AND side = 'BUY'")
    return (
        join_lookup(
            flag_whales(timestamped_trades, compute_whale_thresholds(trades)),
            first_seen,
            "proxy_wallet",
        )
        .groupBy("proxy_wallet", "first_trade_time")
        .agg(
            F.count_if(is_early_bet).alias("early_bets"),
            total(F.when(is_early_bet, F.col("trade_value")))
            .cast("double")
            .alias("early_value"),
            F.count_distinct(F.when(is_early_bet, F.col("slug"))).alias(
                "early_markets"
            ),
            F.count_if(~is_early).alias("later_trades"),
        )
        .filter("early_bets > 0")
    )


def fresh_wallet_bets(
    spark: SparkSession, data_dir: str, *, within_seconds: int = DAY
) -> DataFrame:
    """Flag wallets that place whale buys soon after their first trade, within a day by default."""
    return find_early_bets(read_trades(spark, data_dir), within_seconds)


def find_round_trips(trades: DataFrame, within_seconds: int = 10 * MINUTE) -> DataFrame:
    """Find buys where the wallet's next fill in that token is a sell of the same size within `within_seconds`."""
    fill_cols = (*WALLET_TRADE_ORDER, "side", "size", "price")
    fills = trades.filter(f"{IS_VALID_FILL} AND {HAS_TIMESTAMP}").select(
        *HOLDING_KEY, *fill_cols
    )
    return (
        with_previous(fills, HOLDING_KEY, WALLET_TRADE_ORDER, fill_cols)
        .withColumn("held", seconds_between("previous.trade_time", "trade_time"))
        .filter(
            f"previous.side = 'BUY' AND side = 'SELL' AND size = previous.size AND held <= {within_seconds}"
        )
        .selectExpr(
            "previous.trade_time",
            "proxy_wallet",
            "previous.condition_id",
            "previous.transaction_hash",
            "asset",
            "size",
            "previous.price AS buy_price",
            "transaction_hash AS sell_hash",
            "price AS sell_price",
            "bigint(floor(held)) AS held_seconds",
            "double(size * (price - previous.price)) AS profit",
        )
    )


def wash_round_trips(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Flag possible wash trades: buys sold in full within minutes, which inflate volumes and positions."""
    return find_round_trips(read_trades(spark, data_dir), within_seconds)


def find_spikes(trades: DataFrame, min_prior_trades: int = 10) -> DataFrame:
    """Find UTC hours where a slug's traded value exceeds its prior 24-hour total, given enough prior trades."""
    # The window runs over hourly aggregates, so high-volume markets do not cause partition skew.
    prior_day_window = (
        Window.partitionBy("slug")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-DAY, -HOUR)
    )
    spikes = (
        trades.filter(
            f"slug IS NOT NULL AND {HAS_TIMESTAMP} AND size > 0 AND price > 0"
        )
        .groupBy("slug", floor_time("trade_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("proxy_wallet").alias("wallets"),
            total(trade_value()).alias("traded_value"),
        )
        .withColumns(
            {
                "prior_trades": F.sum("trades").over(prior_day_window),
                "prior_value": F.sum("traded_value")
                .over(prior_day_window)
                .cast(TOTAL_TYPE),
            }
        )
        .filter(f"prior_trades >= {min_prior_trades} AND traded_value > prior_value")
        .withColumn("spike_ratio", safe_ratio("traded_value", "prior_value"))
    )
    return cast_to_double(spikes, "traded_value", "prior_value")


def volume_spikes(
    spark: SparkSession, data_dir: str, *, min_prior_trades: int = 10
) -> DataFrame:
    """Flag hours in which a market's volume exceeds the previous 24 hours combined, a sign of news or a leak."""
    return find_spikes(read_trades(spark, data_dir), min_prior_trades)
