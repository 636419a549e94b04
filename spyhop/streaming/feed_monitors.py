"""Streaming monitors on the raw trade feed, which may contain duplicate deliveries and late corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.defaults import WHALE_QUANTILE
from spyhop.entities import TRADES
from spyhop.functions.money import total
from spyhop.functions.times import HOUR, floor_time
from spyhop.functions.trades import TRADE_KEY, filter_by_dates, trade_value
from spyhop.ingest.records import get_accepted_records, validate_feed
from spyhop.operators.joins import semi_join, anti_join
from spyhop.operators.lineage import materialize
from spyhop.operators.upsert import to_changes
from spyhop.plans.whale_trades import filter_whales, compute_whale_thresholds
from spyhop.sources.keyed_table import Progress
from spyhop.sources.tables import Store, entity_layout, read_trades
from spyhop.streaming.runtime import ResultTable, read_page_stream, run_stream

_ALERT_KEY = (*TRADE_KEY, "slug")
_ALERT_SCHEMA = (
    "trade_time timestamp, proxy_wallet string, condition_id string, transaction_hash string, slug string, "
    "trade_value double, market_whale_threshold double"
)

_HOUR_KEY = ("slug", "hour_start")
_HOUR_SCHEMA = "slug string, hour_start timestamp, trades bigint, traded_value double, largest_value double"
_FEED_TRADES = TRADES.narrowed("feed_trade_values", "slug", "size", "price")


def stream_whale_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    quantile: float = WHALE_QUANTILE,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Emit one alert as soon as a trade that is not already stored exceeds its market's whale threshold.

    Thresholds are computed once, on the job's first run against a store. Later corrections never retract an alert.
    """
    store = Store(spark, data_dir, store_dir)
    alerts = ResultTable(
        store, "whale_alerts", _ALERT_SCHEMA, _ALERT_KEY, "trade_time", "day"
    )
    stored_trades = read_trades(spark, data_dir)
    thresholds = store.written_once(
        f"alert_thresholds_{quantile}",
        lambda: compute_whale_thresholds(stored_trades, quantile),
    )

    def emit_alerts(pages: DataFrame, progress: Progress) -> None:
        records = get_accepted_records(
            validate_feed(pages, TRADES, stop_at_end=False), TRADES
        )
        whales = materialize(
            filter_whales(records, thresholds)
            .groupBy(*_ALERT_KEY)
            .agg(
                F.min_by("trade_value", "arrival").alias("trade_value"),
                F.max("market_whale_threshold").alias("market_whale_threshold"),
            )
        )
        partitions = alerts.table.partitions_of(whales)
        existing_trades = semi_join(
            filter_by_dates(stored_trades, partitions), whales, TRADE_KEY
        )
        existing_alerts = semi_join(alerts.read(partitions), whales, _ALERT_KEY)
        new_alerts = anti_join(
            anti_join(whales, existing_trades, TRADE_KEY), existing_alerts, _ALERT_KEY
        )
        alerts.update(new_alerts, F.lit(True), progress)

    run_stream(
        read_page_stream(spark, data_dir, pages_dir),
        store,
        "whale_alerts",
        emit_alerts,
        follow,
    )
    return alerts.read()


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain hourly volume per market from the feed alone, counting each trade once with its latest correction.

    A correction can lower an hour's largest trade, and a late-arriving first delivery can move a trade to another
    slug. A running aggregate cannot retract either, so each batch recomputes the affected hours and writes only
    the rows that changed.
    """
    store = Store(spark, data_dir, store_dir)
    trades = store.table(entity_layout(_FEED_TRADES))
    hourly_volume = ResultTable(
        store, "hourly_volume", _HOUR_SCHEMA, _HOUR_KEY, "hour_start", "day"
    )
    hour_start = floor_time("trade_time", HOUR).alias("hour_start")

    def update_hourly_volume(pages: DataFrame, progress: Progress) -> None:
        records = get_accepted_records(
            validate_feed(pages, TRADES, stop_at_end=False), TRADES
        )
        trades.append(
            to_changes(records.select(*_FEED_TRADES.columns, "arrival")), progress
        )

        partitions = trades.partitions_of(records)
        trade_values = (
            trades.read(partitions)
            .filter("slug IS NOT NULL")
            .select("slug", hour_start, trade_value().alias("value"))
        )
        affected_hours = materialize(records.select(hour_start).distinct())
        totals = (
            semi_join(
                trade_values.filter("value IS NOT NULL"), affected_hours, ["hour_start"]
            )
            .groupBy(*_HOUR_KEY)
            .agg(
                F.count("*").alias("trades"),
                total("value").alias("traded_value"),
                F.max("value").alias("largest_value"),
            )
        )
        hourly_volume.replace(
            semi_join(hourly_volume.read(partitions), affected_hours, ["hour_start"]),
            totals,
            progress,
        )

    run_stream(
        read_page_stream(spark, data_dir, pages_dir),
        store,
        "hourly_volume",
        update_hourly_volume,
        follow,
    )
    return hourly_volume.read()
