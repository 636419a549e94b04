"""Refresh the derived dashboard tables after a load."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.concurrency import run_concurrently
from spyhop.defaults import RUN_TIME
from spyhop.entities import EVENTS, TRADES
from spyhop.functions.times import HOUR, floor_time
from spyhop.ingest.loading import load_pages
from spyhop.ingest.records import get_accepted_records, filter_pages_by_entity
from spyhop.operators.joins import split_by_keys
from spyhop.operators.lineage import materialize
from spyhop.plans.categories import (
    EXCLUDED_CATEGORIES,
    KEPT_TRADE_COLUMNS,
    drop_categories,
)
from spyhop.plans.events import MAIN_EVENT_COLUMNS, get_latest_snapshots
from spyhop.plans.prices import hourly_candles
from spyhop.plans.wallets import summarize_wallets
from spyhop.sources.outputs import get_current_output_path, refresh_table
from spyhop.sources.tables import Store, read_pages

# Maps each derived table to its key columns and the function that computes it from trades and event snapshots.
_DERIVED_TABLES = {
    "wallet_directory": (
        ("proxy_wallet",),
        lambda trades, events: summarize_wallets(trades),
    ),
    "price_candles": (
        ("asset", "hour_start"),
        lambda trades, events: hourly_candles(trades),
    ),
    "latest_event_snapshots": (
        ("id",),
        lambda trades, events: get_latest_snapshots(events).select(*MAIN_EVENT_COLUMNS),
    ),
    "exclude_crypto_sports": (
        TRADES.keys,
        lambda trades, events: drop_categories(
            trades, events, EXCLUDED_CATEGORIES
        ).select(*KEPT_TRADE_COLUMNS),
    ),
}
# Aggregate tables in which each row depends only on the trades with its key.
_SUMMARY_TABLES = ("wallet_directory", "price_candles")


def refresh_derived_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = RUN_TIME,
) -> DataFrame:
    """Load trades and events, refresh the four dashboard tables, and return change counts for each.

    The tables are named after the jobs `wallet_directory`, `price_candles`, `latest_event_snapshots` and
    `exclude_crypto_sports`. A late trade or a changed category can affect any existing row, so each table is fully
    recomputed and replaced atomically. A table missing from the store is first initialized from the pre-load data.
    Newly initialized wallet and candle tables are updated incrementally, for only the keys that the load affects.
    """
    store = Store(spark, data_dir, store_dir)
    existing_paths = {
        name: get_current_output_path(spark, store.location, name)
        for name in _DERIVED_TABLES
    }

    def rebuild_table(name: str) -> DataFrame:
        return refresh_table(
            _DERIVED_TABLES[name][1](store.read(TRADES), store.read(EVENTS)),
            store.location,
            name,
        )

    def read_or_build_table(name: str) -> DataFrame:
        return (
            spark.read.parquet(existing_paths[name])
            if existing_paths[name]
            else rebuild_table(name)
        )

    before = run_concurrently(
        spark, [partial(read_or_build_table, name) for name in _DERIVED_TABLES]
    )
    pages = filter_pages_by_entity(
        read_pages(spark, data_dir, pages_dir), TRADES, EVENTS
    )
    records = get_accepted_records(
        load_pages(store, pages, [TRADES, EVENTS], run_time), TRADES
    )

    def update_table(name: str, before_df: DataFrame) -> DataFrame:
        if existing_paths[name] or name not in _SUMMARY_TABLES:
            return rebuild_table(name)
        return refresh_table(
            _update_summary_incrementally(name, before_df, store, records),
            store.location,
            name,
        )

    after = run_concurrently(
        spark,
        [
            partial(update_table, *table)
            for table in zip(_DERIVED_TABLES, before, strict=True)
        ],
    )
    return reduce(
        DataFrame.union, map(_count_differences, _DERIVED_TABLES, before, after)
    )


def _update_summary_incrementally(
    name: str, summary: DataFrame, store: Store, records: DataFrame
) -> DataFrame:
    """Recompute the rows of `summary` that `records` may affect. The summary must otherwise be up to date."""
    keys, compute = _DERIVED_TABLES[name]
    trades = store.read(TRADES).withColumn("hour_start", floor_time("trade_time", HOUR))
    # Take the affected keys from the stored trades, because an upsert keeps the stored asset even if the record differs.
    _, upserted_trades = split_by_keys(trades, records, TRADES.keys)
    affected_keys = materialize(upserted_trades.select(*keys))
    (unaffected_rows, _), (_, affected_trades) = (
        split_by_keys(df, affected_keys, keys) for df in (summary, trades)
    )
    return unaffected_rows.unionByName(compute(affected_trades, store.read(EVENTS)))


def _count_differences(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key_hash = _hash_columns(_DERIVED_TABLES[name][0]).alias("key")
    row_hash = _hash_columns(after.columns)
    old_hashes = before.select(key_hash, row_hash.alias("old"))
    new_hashes = after.select(key_hash, row_hash.alias("new"))
    return old_hashes.join(new_hashes, "key", "full").selectExpr(
        f"'{name}' AS table_name",
        "count(old) AS rows_before",
        "count(new) AS rows_after",
        "count_if(old IS NULL) AS added",
        "count_if(new IS NULL) AS removed",
        "count_if(old != new) AS changed",
    )


def _hash_columns(columns: Sequence[str]) -> Column:
    """Return the first 128 bits of the SHA-256 of `columns`, so they can be compared without shuffling their values."""
    serialized = F.to_json(
        F.struct(*columns),
        {"timestampFormat": "G yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32))
