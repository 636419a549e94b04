"""Re-exports every job in the library. A job takes `(spark, data_dir)` and options, and returns a DataFrame."""

from spyhop.ingest.derived import refresh_derived_tables
from spyhop.ingest.exports import (
    backfill_from_exports,
    export_markets_csv,
    export_trades_csv,
    import_markets_csv,
    import_trades_csv,
)
from spyhop.ingest.loading import (
    feed_to_whale_positions,
    feed_to_whale_trades,
    ingest_all_feeds,
    ingest_events,
    ingest_markets,
    ingest_tags,
    ingest_trades,
    refresh_market_volumes,
)
from spyhop.ingest.maintenance import compact_store
from spyhop.ingest.polling import live_feed_poll, ordered_trade_pages, paged_feed_scan
from spyhop.ingest.reports import (
    classify_conflicts,
    feed_schema_drift,
    ingest_progress,
    normalize_events,
    normalize_markets,
    normalize_tags,
    normalize_trades,
    quarantine_rejects,
    unwrap_pages,
    write_receipts,
)
from spyhop.models.insiders import insider_classifier, score_wallets
from spyhop.models.segments import wallet_segments
from spyhop.plans.arbitrage import (
    arbitrage_gaps,
    arbitrage_moments,
    exclusive_group_gaps,
)
from spyhop.plans.backtest import whale_copy_backtest
from spyhop.plans.case_files import insider_case_files
from spyhop.plans.categories import event_rollup, exclude_crypto_sports, market_ranking
from spyhop.plans.connections import insider_reach, wallet_rings, whale_followers
from spyhop.plans.estimates import (
    approx_active_wallets,
    approx_heavy_wallets,
    approx_market_thresholds,
)
from spyhop.plans.events import (
    event_hierarchy,
    event_status_history,
    event_volume_changes,
    latest_event_snapshots,
    tag_volume,
)
from spyhop.plans.network import (
    similar_markets,
    slug_network_communities,
    slug_network_components,
    slug_network_edges,
    slug_network_rank,
)
from spyhop.plans.quality import (
    ingest_lag,
    market_outcome_tokens,
    trade_link_audit,
    volume_reconciliation,
)
from spyhop.plans.sentiment import market_sentiment
from spyhop.plans.surveillance import (
    fresh_wallet_bets,
    volume_spikes,
    wash_round_trips,
    whale_buys_before_moves,
)
from spyhop.plans.wallets import (
    latest_wallet_profiles,
    realized_profit_fifo,
    wallet_directory,
    wallet_name_history,
    wallet_profit,
    wallet_win_rates,
)
from spyhop.plans.whale_positions import (
    market_concentration,
    position_volumes,
    whale_position_crossings,
    whale_positions,
    whale_share_sweep,
)
from spyhop.plans.whale_trades import (
    market_thresholds,
    whale_flow_daily,
    whale_leaderboard,
    whale_status_changes,
    whale_trades,
    whale_trades_trailing,
    whale_trades_vs_liquidity,
)
from spyhop.streaming.feed_monitors import stream_hourly_volume, stream_whale_alerts
from spyhop.streaming.loading import stream_ingest_all_feeds, stream_ingest_trades
from spyhop.streaming.table_monitors import stream_load_and_monitor
from spyhop.streaming.trade_monitors import (
    stream_arbitrage_windows,
    stream_order_bursts,
    stream_whale_positions,
)

__all__ = [
    "approx_active_wallets",
    "approx_heavy_wallets",
    "approx_market_thresholds",
    "arbitrage_gaps",
    "arbitrage_moments",
    "backfill_from_exports",
    "classify_conflicts",
    "compact_store",
    "event_hierarchy",
    "event_rollup",
    "event_status_history",
    "event_volume_changes",
    "exclude_crypto_sports",
    "exclusive_group_gaps",
    "export_markets_csv",
    "export_trades_csv",
    "feed_schema_drift",
    "feed_to_whale_positions",
    "feed_to_whale_trades",
    "fresh_wallet_bets",
    "import_markets_csv",
    "import_trades_csv",
    "ingest_all_feeds",
    "ingest_events",
    "ingest_lag",
    "ingest_markets",
    "ingest_progress",
    "ingest_tags",
    "ingest_trades",
    "insider_case_files",
    "insider_classifier",
    "insider_reach",
    "latest_event_snapshots",
    "latest_wallet_profiles",
    "live_feed_poll",
    "market_concentration",
    "market_outcome_tokens",
    "market_ranking",
    "market_sentiment",
    "market_thresholds",
    "normalize_events",
    "normalize_markets",
    "normalize_tags",
    "normalize_trades",
    "ordered_trade_pages",
    "paged_feed_scan",
    "position_volumes",
    "quarantine_rejects",
    "realized_profit_fifo",
    "refresh_derived_tables",
    "refresh_market_volumes",
    "score_wallets",
    "similar_markets",
    "slug_network_communities",
    "slug_network_components",
    "slug_network_edges",
    "slug_network_rank",
    "stream_arbitrage_windows",
    "stream_hourly_volume",
    "stream_ingest_all_feeds",
    "stream_ingest_trades",
    "stream_load_and_monitor",
    "stream_order_bursts",
    "stream_whale_alerts",
    "stream_whale_positions",
    "tag_volume",
    "trade_link_audit",
    "unwrap_pages",
    "volume_reconciliation",
    "volume_spikes",
    "wallet_directory",
    "wallet_name_history",
    "wallet_profit",
    "wallet_rings",
    "wallet_segments",
    "wallet_win_rates",
    "wash_round_trips",
    "whale_buys_before_moves",
    "whale_copy_backtest",
    "whale_flow_daily",
    "whale_followers",
    "whale_leaderboard",
    "whale_position_crossings",
    "whale_positions",
    "whale_share_sweep",
    "whale_status_changes",
    "whale_trades",
    "whale_trades_trailing",
    "whale_trades_vs_liquidity",
    "write_receipts",
]
