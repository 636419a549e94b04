"""Backtest of a copy-trading strategy that copies each whale purchase at the next price and holds to resolution."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.defaults import WHALE_QUANTILE
from spyhop.folders import resolve_output_location
from spyhop.functions.trades import HAS_TIMESTAMP, TRADE_KEY, first_trade
from spyhop.operators.joins import join_lookup, split_by_keys
from spyhop.operators.lineage import materialize
from spyhop.operators.timelines import join_as_of
from spyhop.plans.prices import TOKEN_KEY, without_idle_tie_breaks
from spyhop.plans.whale_trades import find_whales_by_trailing_window
from spyhop.sources.outputs import refresh_table
from spyhop.sources.tables import read_results, read_trades

logger = logging.getLogger(__name__)


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return `resolved_at` and `winning_asset` from each market's latest result. Voided markets have no winner."""
    latest_result = F.max(F.struct("resolved_at", "result_id", "winning_asset")).alias(
        "newest"
    )
    return (
        results.groupBy("condition_id")
        .agg(latest_result)
        .select("condition_id", "newest.*")
        .drop("result_id")
    )


def backtest_whale_copying(
    trades: DataFrame,
    results: DataFrame,
    days: int = 7,
    quantile: float = WHALE_QUANTILE,
) -> DataFrame:
    """Simulate copying each whale purchase with a stake of 1, and return the entry, `status` and `profit`.

    To avoid look-ahead bias, whale thresholds use only the `days` before the day of the trade. The entry is the
    token's first trade priced between 0 and 1 after the purchase was both made and fetched, and before resolution.
    The status is `won`, `lost`, `void` (the market was cancelled), `open` (unresolved) or `unfilled` (no entry).
    """
    whales = find_whales_by_trailing_window(
        trades, days, quantile, carried=("side", "asset", "price", "created_at")
    )
    signals = whales.filter("side = 'BUY' AND asset IS NOT NULL").selectExpr(
        *TRADE_KEY,
        "asset",
        "price AS whale_price",
        "unix_micros(greatest(trade_time, created_at)) AS seen",
    )
    signals = materialize(signals)
    _, candidate_trades = split_by_keys(
        trades.filter(f"{HAS_TIMESTAMP} AND price > 0 AND price < 1"),
        signals,
        TOKEN_KEY,
    )
    quotes = (
        without_idle_tie_breaks(candidate_trades, TOKEN_KEY)
        .groupBy(*TOKEN_KEY, "trade_time")
        .agg(first_trade("price")["price"].alias("price"))
        .withColumn("countdown", -F.unix_micros("trade_time"))
    )
    # Timestamps are negated so that the backward as-of join finds the next trade instead of the previous one.
    state_columns = ["countdown", "trade_time", "price"]
    entries = join_as_of(
        signals,
        materialize(quotes),
        TOKEN_KEY,
        -F.col("seen") - 1,
        state_columns,
        "entry",
    )
    status_sql = """
        CASE WHEN entry IS NULL THEN 'unfilled' WHEN resolved_at IS NULL THEN 'open'
             WHEN winning_asset IS NULL THEN 'void' WHEN winning_asset = asset THEN 'won' ELSE 'lost' END
    """
    profit_sql = "CASE status WHEN 'won' THEN 1 / double(entry.price) - 1 WHEN 'lost' THEN -1 WHEN 'void' THEN 0 END"
    return (
        join_lookup(entries, get_latest_results(results), "condition_id", "left")
        .withColumn("entry", F.expr("IF(entry.trade_time >= resolved_at, NULL, entry)"))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *TRADE_KEY,
            "asset",
            "whale_price",
            "entry.trade_time AS entry_time",
            "entry.price AS entry_price",
            "status",
            f"{profit_sql} AS profit",
        )
    )


def whale_copy_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    quantile: float = WHALE_QUANTILE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest copying whale purchases at the next price and holding them until the market resolves.

    The total stake, profit and win rate of the won and lost trades are written to `copy_totals` in `output_dir`.
    """
    copy_trades = materialize(
        backtest_whale_copying(
            read_trades(spark, data_dir), read_results(spark, data_dir), days, quantile
        )
    )
    totals = copy_trades.filter("status IN ('won', 'lost')").selectExpr(
        "count(*) AS stake",
        "coalesce(sum(profit), 0) AS profit",
        "avg(int(status = 'won')) AS win_share",
    )
    logger.info(
        "copying whales: %s",
        refresh_table(
            totals, resolve_output_location(spark, output_dir), "copy_totals"
        ).first(),
    )
    return copy_trades
