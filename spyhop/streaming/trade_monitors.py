"""Streaming trade monitors that read from one of two sources.

If `data_dir` is a store, they incrementally read the trades table written by its loads. Otherwise, or if
`trades_dir` is given, they read an append-only directory of Parquet files containing cleaned trades.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.defaults import WHALE_SHARE_PERCENT
from spyhop.entities import TRADES
from spyhop.functions.money import decimal_literal
from spyhop.functions.times import add_seconds
from spyhop.functions.trades import POSITION_KEY
from spyhop.operators.joins import semi_join
from spyhop.operators.lineage import materialize
from spyhop.plans.whale_positions import (
    exceeds_share,
    market_share_percent,
    join_with_markets,
    aggregate_positions,
)
from spyhop.sources.keyed_table import Progress
from spyhop.sources.tables import Store, entity_layout, read_markets
from spyhop.streaming import findings
from spyhop.streaming.runtime import (
    run_aggregate,
    run_repeatedly,
    run_stream,
    read_trade_stream,
)
from spyhop.streaming.table_monitors import (
    refresh_bursts,
    refresh_positions,
    refresh_windows,
)


def stream_whale_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share_percent: float = WHALE_SHARE_PERCENT,
    trades_dir: str | None = None,
    store_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a table of positions above a share of their market's volume, deleting those that no longer qualify."""
    store = Store(spark, data_dir, store_dir)
    whales = findings.position_table(store)

    def update_positions(changed_positions: DataFrame, progress: Progress) -> None:
        joined = join_with_markets(
            changed_positions, read_markets(spark, data_dir)
        ).select("*", market_share_percent())
        whales.update(
            joined, exceeds_share(decimal_literal(min_share_percent)), progress
        )

    if source := _get_store_if_loaded(spark, data_dir, trades_dir):
        run_repeatedly(
            spark, partial(refresh_positions, source, whales, min_share_percent), follow
        )
    else:
        positions = aggregate_positions(
            read_trade_stream(spark, data_dir, trades_dir).filter("slug IS NOT NULL")
        )
        run_aggregate(positions, store, "whale_positions", update_positions, follow)
    return whales.read()


def stream_arbitrage_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: int = findings.WINDOW_SECONDS,
    trades_dir: str | None = None,
    store_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Detect five-minute windows in which both outcomes of a market were bought for less than the payout."""
    store = Store(spark, data_dir, store_dir)
    gaps = findings.window_table(store)

    def update_gaps(changed_windows: DataFrame, progress: Progress) -> None:
        # Minimum prices can only decrease, so a positive gap stays positive and never needs deleting.
        gaps.update(changed_windows.filter("gap > 0"), F.lit(True), progress)

    if source := _get_store_if_loaded(spark, data_dir, trades_dir):
        run_repeatedly(
            spark, partial(refresh_windows, source, gaps, window_seconds), follow
        )
    else:
        windows = findings.aggregate_price_windows(
            read_trade_stream(spark, data_dir, trades_dir), window_seconds
        )
        run_aggregate(windows, store, "arbitrage_windows", update_gaps, follow)
    return gaps.read()


def stream_order_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = findings.BURST_GAP_SECONDS,
    trades_dir: str | None = None,
    store_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Detect whales who split a large order, by sessionizing a position's closely spaced trades into bursts.

    Without a watermark, Spark's session windows rewrite all sessions in every micro-batch. With a file source, the
    result table therefore holds the state, including single trades that a late-arriving trade may turn into a burst.
    """
    store = Store(spark, data_dir, store_dir)
    bursts = findings.burst_table(store)

    def update_bursts(trades: DataFrame, progress: Progress) -> None:
        fragments = materialize(findings.build_burst_fragments(trades, gap_seconds))
        time_bounds = add_seconds("burst_start", -gap_seconds), add_seconds(
            "burst_end", gap_seconds
        )
        candidates = semi_join(
            findings.read_candidate_bursts(bursts, fragments, *time_bounds),
            fragments,
            POSITION_KEY,
        )
        merged = findings.merge_burst_fragments(
            candidates.drop("filed_under").unionByName(fragments), gap_seconds
        )
        bursts.replace(candidates, merged, progress)

    if source := _get_store_if_loaded(spark, data_dir, trades_dir):
        run_repeatedly(
            spark, partial(refresh_bursts, source, bursts, gap_seconds), follow
        )
    else:
        run_stream(
            read_trade_stream(spark, data_dir, trades_dir),
            store,
            "order_bursts",
            update_bursts,
            follow,
        )
    return findings.read_reportable_bursts(bursts)


def _get_store_if_loaded(
    spark: SparkSession, data_dir: str, trades_dir: str | None
) -> Store | None:
    source = Store(spark, data_dir, data_dir)
    return (
        source
        if not trades_dir and source.table(entity_layout(TRADES)).exists()
        else None
    )
