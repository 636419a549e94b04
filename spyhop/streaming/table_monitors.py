"""Incremental monitors on the tables written by batch loads and streams, including corrected records.

Each refresh reads the changes since the previous one, recomputes the findings they can affect, and writes the
difference together with the source versions it has processed. It is safe to interrupt and rerun at any time.
The first refresh computes all findings directly and skips change detection.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.concurrency import run_concurrently
from spyhop.defaults import RUN_TIME, WHALE_SHARE_PERCENT
from spyhop.entities import MARKETS, TRADES
from spyhop.functions.money import decimal_literal
from spyhop.functions.times import DAY, floor_time, add_seconds
from spyhop.ingest.records import filter_pages_by_entity
from spyhop.operators.joins import join_lookup, semi_join
from spyhop.operators.lineage import materialize
from spyhop.plans.whale_positions import (
    exceeds_share,
    market_share_percent,
    join_with_markets,
    aggregate_positions,
)
from spyhop.sources.keyed_table import KeyedTable
from spyhop.sources.tables import Store
from spyhop.streaming import findings
from spyhop.streaming.loading import stream_into_store
from spyhop.streaming.runtime import ResultTable, read_page_stream

_FINDING_COLUMNS = (
    *(
        "monitor",
        "proxy_wallet",
        "market_id",
        "market_created_at",
        "slug",
        "side",
        "outcome",
    ),
    *("burst_start", "burst_end", "condition_id", "window_start", "trades", "amount"),
)
_POSITION_COLUMNS = ("slug", "side", "outcome", "size", "price")


def refresh_positions(
    source: Store, whales: ResultTable, min_share_percent: float
) -> None:
    """Recompute the positions of wallets with changed trades, and all positions in changed markets."""
    trades = source.view(TRADES, *_POSITION_COLUMNS)
    markets = source.view(MARKETS, "market_slug", "question", "volume_num")
    processed_versions, current_versions = _get_source_versions(whales, trades, markets)
    if processed_versions == current_versions:
        return
    current_markets = markets.read() if markets.exists() else source.read(MARKETS)

    def find_whale_positions(df: DataFrame) -> DataFrame:
        joined = join_with_markets(aggregate_positions(df), current_markets)
        return joined.filter(exceeds_share(decimal_literal(min_share_percent))).select(
            "*", market_share_percent()
        )

    if not any(processed_versions.values()):
        whales.update(
            find_whale_positions(trades.read()), F.lit(True), current_versions
        )
        return
    changed_wallets = materialize(
        _read_new_changes(trades, processed_versions)
        .selectExpr("proxy_wallet", "true AS new_trades")
        .distinct()
    )
    changed_markets = materialize(
        semi_join(
            current_markets,
            _read_new_changes(markets, processed_versions),
            MARKETS.keys,
        )
    )

    def filter_affected(df: DataFrame, **market_key: str) -> DataFrame:
        keys = changed_markets.selectExpr(
            *(f"{column} AS {alias}" for alias, column in market_key.items()),
            "true AS new_market",
        )
        flagged = join_lookup(df, changed_wallets, "proxy_wallet", "left")
        flagged = join_lookup(flagged, keys.distinct(), list(market_key), "left")
        return flagged.filter("new_trades OR new_market").drop(
            "new_trades", "new_market"
        )

    recomputed = find_whale_positions(
        filter_affected(trades.read(), slug="market_slug")
    )
    filter_affected_positions = partial(
        filter_affected, market_id="market_id", market_created_at="created_at"
    )
    whales.replace(
        filter_affected_positions(whales.read()),
        filter_affected_positions(recomputed),
        current_versions,
    )


def refresh_windows(source: Store, gaps: ResultTable, window_seconds: int) -> None:
    """Recompute the windows that contain a changed trade, reading only their daily partitions."""
    trades = source.view(TRADES, "side", "outcome_index", "size", "price", "timestamp")
    processed_versions, current_versions = _get_source_versions(gaps, trades)
    if processed_versions == current_versions:
        return

    def find_gaps(df: DataFrame) -> DataFrame:
        return findings.aggregate_price_windows(df, window_seconds).filter("gap > 0")

    if not any(processed_versions.values()):
        gaps.update(find_gaps(trades.read()), F.lit(True), current_versions)
        return
    window_start = floor_time("trade_time", window_seconds).alias("window_start")
    changed_windows = materialize(
        _read_new_changes(trades, processed_versions)
        .select("condition_id", window_start)
        .distinct()
    )
    window_days = findings.explode_time_buckets(
        "window_start", add_seconds("window_start", window_seconds - 1), DAY
    )
    partitions = trades.partitions_of(
        changed_windows.select(window_days.alias("trade_time"))
    )
    affected_trades = semi_join(
        trades.read(partitions).select("*", window_start),
        changed_windows,
        findings.WINDOW_KEY,
    )
    existing_gaps = semi_join(
        gaps.read(partitions), changed_windows, findings.WINDOW_KEY
    )
    gaps.replace(existing_gaps, find_gaps(affected_trades), current_versions)


def refresh_bursts(source: Store, bursts: ResultTable, gap_seconds: int) -> None:
    """Recompute a wallet's bursts around each of its changed trades.

    An affected burst can only extend beyond the time slots adjacent to a change where a stored burst already did.
    It is therefore enough to read those slots and the time ranges of the stored bursts that overlap them.
    """
    trades = source.view(TRADES, *_POSITION_COLUMNS, "timestamp")
    processed_versions, current_versions = _get_source_versions(bursts, trades)
    if processed_versions == current_versions:
        return

    def find_bursts(df: DataFrame) -> DataFrame:
        return findings.merge_burst_fragments(
            findings.build_burst_fragments(df, gap_seconds), gap_seconds
        ).filter("trades >= 2")

    if not any(processed_versions.values()):
        bursts.update(
            find_bursts(findings.drop_isolated_trades(trades.read(), gap_seconds)),
            F.lit(True),
            current_versions,
        )
        return
    join_keys = ["proxy_wallet", "slot"]
    time_bounds = (
        add_seconds("trade_time", seconds) for seconds in (-gap_seconds, gap_seconds)
    )
    affected_slots = _read_new_changes(trades, processed_versions).select(
        "proxy_wallet",
        findings.explode_time_buckets(*time_bounds, gap_seconds).alias("slot"),
    )
    affected_slots = materialize(affected_slots.distinct())

    def explode_slots(bursts_df: DataFrame) -> DataFrame:
        return bursts_df.withColumn(
            "slot",
            findings.explode_time_buckets("burst_start", "burst_end", gap_seconds),
        )

    def filter_overlapping(bursts_df: DataFrame) -> DataFrame:
        return (
            semi_join(explode_slots(bursts_df), affected_slots, join_keys)
            .drop("slot")
            .distinct()
        )

    slot_bounds = F.col("slot"), add_seconds("slot", gap_seconds - 1)
    existing_bursts = materialize(
        filter_overlapping(
            findings.read_candidate_bursts(bursts, affected_slots, *slot_bounds)
        )
    )
    slots_to_read = materialize(
        affected_slots.union(
            explode_slots(existing_bursts).select(*join_keys)
        ).distinct()
    )
    partitions = trades.partitions_of(
        slots_to_read.select(
            findings.explode_time_buckets(*slot_bounds, DAY).alias("trade_time")
        )
    )
    trades_with_slot = trades.read(partitions).withColumn(
        "slot", floor_time("trade_time", gap_seconds)
    )
    affected_trades = semi_join(trades_with_slot, slots_to_read, join_keys)
    bursts.replace(
        existing_bursts,
        filter_overlapping(find_bursts(affected_trades)),
        current_versions,
    )


def stream_load_and_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share_percent: float = WHALE_SHARE_PERCENT,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = RUN_TIME,
    follow: bool = False,
) -> DataFrame:
    """Load trades and markets as pages arrive, and keep whale positions, bursts and arbitrage gaps up to date.

    Previously stored trades are included, and a correction can update, split or retract a finding. Returns the
    findings of all three monitors, with a position's volume, a burst's value or a window's gap as `amount`.
    """
    store = Store(spark, data_dir, store_dir)
    whales = findings.position_table(store)
    bursts = findings.burst_table(store)
    gaps = findings.window_table(store)
    refresh_tasks = [
        partial(refresh_positions, store, whales, min_share_percent),
        partial(refresh_bursts, store, bursts, findings.BURST_GAP_SECONDS),
        partial(refresh_windows, store, gaps, findings.WINDOW_SECONDS),
    ]
    refresh_all = partial(run_concurrently, spark, refresh_tasks)
    pages = filter_pages_by_entity(
        read_page_stream(spark, data_dir, pages_dir), TRADES, MARKETS
    )
    stream_into_store(
        pages, store, [TRADES, MARKETS], run_time, follow, after_batch=refresh_all
    )
    # Refresh once more in case the stream produced no micro-batches.
    refresh_all()

    finding_dfs = [
        whales.read().selectExpr(
            "*",
            "'position' AS monitor",
            "market_slug AS slug",
            "user_position_volume AS amount",
        ),
        findings.read_reportable_bursts(bursts).selectExpr(
            "*", "'burst' AS monitor", "burst_value AS amount"
        ),
        gaps.read().selectExpr("*", "'gap' AS monitor", "gap AS amount"),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), finding_dfs
    ).select(*_FINDING_COLUMNS)


def _get_source_versions(
    result_table: ResultTable, *tables: KeyedTable
) -> tuple[dict[str, int], dict[str, int]]:
    """Pin `tables` for reading and return the versions `result_table` last processed and the pinned versions."""
    progress = result_table.table.progress()
    current_versions = {table.layout.name: table.hold() for table in tables}
    return {name: progress.get(name, 0) for name in current_versions}, current_versions


def _read_new_changes(
    table: KeyedTable, processed_versions: Mapping[str, int]
) -> DataFrame:
    return table.written_since(processed_versions[table.layout.name])
