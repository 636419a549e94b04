"""Keys, predicates and column expressions shared by all trade reports."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.entities import TRADES
from spyhop.functions.times import as_utc, is_on_dates, utc_date

TRADE_KEY = TRADES.keys
POSITION_KEY = ("proxy_wallet", "slug", "side", "outcome")
HOLDING_KEY = ("proxy_wallet", "asset")

# Sort by time, with the remaining key columns as tie-breakers, so the order is deterministic.
TRADE_ORDER = ("trade_time", "transaction_hash", "condition_id", "proxy_wallet")
WALLET_TRADE_ORDER = TRADE_ORDER[:-1]

HAS_SIZE_AND_PRICE = "size IS NOT NULL AND price IS NOT NULL"
# Trades without a timestamp are stored with the epoch as a placeholder `trade_time`.
HAS_TIMESTAMP = "timestamp IS NOT NULL"
# A trade that provides a price for an outcome token.
IS_VALID_QUOTE = "asset IS NOT NULL AND price IS NOT NULL"
# A valid quote that also buys or sells a known, positive number of shares.
IS_VALID_FILL = f"{IS_VALID_QUOTE} AND size > 0 AND side IN ('BUY', 'SELL')"


def trade_value() -> Column:
    """Return size times price as an exact decimal, or null if either is null."""
    return F.expr("size * price")


def signed_amount(amount: str) -> Column:
    """Return the SQL expression `amount` as is for buys and negated for sells."""
    return F.expr(f"IF(side = 'BUY', {amount}, -({amount}))")


def first_trade(*columns: str) -> Column:
    """Aggregate function: return a struct of the key and `columns` of the group's first trade by `TRADE_ORDER`."""
    return F.min(F.struct(*TRADE_ORDER, *columns))


def last_trade(*columns: str) -> Column:
    """Aggregate function: return a struct of the key and `columns` of the group's last trade by `TRADE_ORDER`."""
    return F.max(F.struct(*TRADE_ORDER, *columns))


def filter_by_time_range(
    trades: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return trades from `start` to `end`, both inclusive. Prunes partitions if the table is partitioned by date."""
    start, end = as_utc(start), as_utc(end)
    if TRADES.partition_name in trades.columns:
        trades = trades.filter(
            F.col(TRADES.partition_name).between(start.date(), end.date())
        )
    return trades.filter(F.col("trade_time").between(start, end))


def filter_by_dates(trades: DataFrame, dates: Collection[str]) -> DataFrame:
    """Return trades on the given UTC dates (ISO strings). Prunes partitions if the table is partitioned by date."""
    is_partitioned = TRADES.partition_name in trades.columns
    trade_date = (
        F.col(TRADES.partition_name) if is_partitioned else utc_date("trade_time")
    )
    return trades.filter(is_on_dates(trade_date, dates))
