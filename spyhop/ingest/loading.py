"""Batch loads of landed feed pages into a store.

All jobs read pages from `pages_dir` (by default the `feed_pages` table in `data_dir`) and write to `store_dir`,
whose tables are initialized from those in `data_dir`. Each table is updated atomically and upserts are
idempotent, so an interrupted load can safely be rerun.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop import defaults
from spyhop.concurrency import run_concurrently
from spyhop.entities import (
    EVENTS,
    FEEDS,
    MARKETS,
    TAGS,
    TRADES,
    Entity,
    get_entities_for_feeds,
)
from spyhop.ingest.records import (
    get_accepted_records,
    count_records_per_page,
    filter_pages_by_entity,
    get_rejected_records,
    validate_pages,
)
from spyhop.plans.whale_positions import report_whale_positions
from spyhop.plans.whale_trades import report_whale_trades
from spyhop.sources.keyed_table import TableLayout
from spyhop.sources.tables import Store, read_pages

_QUARANTINE_KEY = ("fetched_at", "page_id", "record_pos")

QUARANTINE = TableLayout(
    name="quarantine",
    schema=(
        "page_id bigint, record_pos int, entity string, reason string, record_id string, context string, "
        "payload string, fetched_at timestamp"
    ),
    keys=_QUARANTINE_KEY,
    fold=lambda df: df.dropDuplicates(list(_QUARANTINE_KEY)),
    time_column="fetched_at",
    partition_name="fetched_date",
)


def load_pages(
    store: Store,
    pages: DataFrame,
    entities: Sequence[Entity],
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert the accepted records of `pages`, quarantine the rest, and return the validation results."""
    validated = validate_pages(pages, entities)
    upserts = [
        partial(store.upsert, entity, get_accepted_records(validated, entity), run_time)
        for entity in entities
    ]
    run_concurrently(
        store.spark,
        [
            *upserts,
            partial(store.table(QUARANTINE).merge, get_rejected_records(validated)),
        ],
    )
    return validated


def ingest_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the trade feed and return the full table. On a key conflict, only size and price are updated."""
    return _load_into_store(spark, data_dir, pages_dir, store_dir, None, TRADES).read(
        TRADES
    )


def ingest_markets(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = defaults.RUN_TIME,
) -> DataFrame:
    """Load the market feed and return the full table. On a key conflict, only the status flags are updated."""
    return _load_into_store(
        spark, data_dir, pages_dir, store_dir, run_time, MARKETS
    ).read(MARKETS)


def ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = defaults.RUN_TIME,
) -> DataFrame:
    """Load the event feed and return the full table. Every fetch of an event adds a snapshot."""
    return _load_into_store(
        spark, data_dir, pages_dir, store_dir, run_time, EVENTS
    ).read(EVENTS)


def ingest_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = defaults.RUN_TIME,
) -> DataFrame:
    """Load the tag feed and return the full table. On a key conflict, the label and editorial fields are updated."""
    return _load_into_store(spark, data_dir, pages_dir, store_dir, run_time, TAGS).read(
        TAGS
    )


def ingest_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: tuple[str, ...] = FEEDS,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = defaults.RUN_TIME,
) -> DataFrame:
    """Load pages from multiple feeds in one pass, and return page and record counts per entity.

    Pages of known feeds outside `feeds` are skipped. Pages of unknown entities are quarantined.
    """
    entities = get_entities_for_feeds(feeds)
    store = Store(spark, data_dir, store_dir)
    pages = read_pages(spark, data_dir, pages_dir)
    pages = pages.filter(F.col("entity").isin(*feeds) | ~F.col("entity").isin(*FEEDS))

    def read_signed_rows(sign: int) -> list[DataFrame]:
        return [
            store.read(entity).selectExpr(
                f"'{entity.feed}' AS entity", f"{sign} AS sign"
            )
            for entity in entities
        ]

    before_load = read_signed_rows(-1)
    validated = load_pages(store, pages, entities, run_time)
    table_counts = (
        reduce(DataFrame.union, before_load + read_signed_rows(1))
        .groupBy("entity")
        .agg(
            F.sum("sign").alias("inserted"),
            F.count_if(F.expr("sign > 0")).alias("table_rows"),
        )
    )
    return summarize_load(count_records_per_page(validated), table_counts)


def summarize_load(page_counts: DataFrame, table_counts: DataFrame) -> DataFrame:
    """Return one row per entity, combining its per-page counts with its table's `inserted` and `table_rows`."""
    totals = page_counts.groupBy("entity").agg(
        F.count("*").alias("pages"),
        F.count_if(F.expr("status = 'failed'")).alias("failed_pages"),
        F.count_if(F.expr("status = 'past_end'")).alias("past_end_pages"),
        F.sum("received").alias("received"),
        F.sum("rejected").alias("rejected"),
    )
    return (
        totals.join(table_counts, "entity", "left")
        .fillna(0, ["inserted", "table_rows"])
        .select(
            *totals.columns,
            "inserted",
            F.expr("received - rejected - inserted AS updated"),
            F.when(F.col("entity").isin(*FEEDS), F.col("table_rows")).alias(
                "table_rows"
            ),
        )
    )


def refresh_market_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    refreshed: tuple[str, ...] = ("volume_num", "liquidity"),
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = defaults.RUN_TIME,
) -> DataFrame:
    """Load the market feed, also overwriting the `refreshed` columns, and return the markets that changed.

    A regular load keeps the volume a market had when first seen, which inflates position shares over time.
    """
    store = Store(spark, data_dir, store_dir)
    before_load = store.read(MARKETS)
    pages = filter_pages_by_entity(read_pages(spark, data_dir, pages_dir), MARKETS)
    load_pages(store, pages, [MARKETS.also_overwriting(*refreshed)], run_time)

    old = before_load.selectExpr(
        *MARKETS.keys, "market_slug", *(f"{name} AS old_{name}" for name in refreshed)
    )
    new = store.read(MARKETS).selectExpr(
        *MARKETS.keys, *(f"{name} AS new_{name}" for name in refreshed)
    )
    return (
        old.join(new, list(MARKETS.keys))
        .filter(
            " OR ".join(
                ["false", *(f"NOT old_{name} <=> new_{name}" for name in refreshed)]
            )
        )
        .select(
            *MARKETS.keys,
            "market_slug",
            *(f"{prefix}_{name}" for name in refreshed for prefix in ("old", "new")),
        )
    )


def feed_to_whale_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = defaults.LOAD_REPORT_START,
    end: datetime = defaults.LOAD_REPORT_END,
    quantile: float = defaults.WHALE_QUANTILE,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = defaults.RUN_TIME,
) -> DataFrame:
    """Load the trade and market feeds, then report whale trades against the updated history."""
    store = _load_into_store(
        spark, data_dir, pages_dir, store_dir, run_time, TRADES, MARKETS
    )
    return report_whale_trades(
        store.entity_table(TRADES).scan(), store.read(MARKETS), start, end, quantile
    )


def feed_to_whale_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = defaults.LOAD_REPORT_START,
    end: datetime = defaults.LOAD_REPORT_END,
    min_share_percent: float = defaults.STRICT_WHALE_SHARE_PERCENT,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = defaults.RUN_TIME,
) -> DataFrame:
    """Load the trade and market feeds, then report whale positions on the updated tables."""
    store = _load_into_store(
        spark, data_dir, pages_dir, store_dir, run_time, TRADES, MARKETS
    )
    trades = store.entity_table(TRADES).scan()
    return report_whale_positions(
        trades, store.read(MARKETS), start, end, min_share_percent
    )


def _load_into_store(
    spark: SparkSession,
    data_dir: str,
    pages_dir: str | None,
    store_dir: str | None,
    run_time: datetime | None,
    *entities: Entity,
) -> Store:
    store = Store(spark, data_dir, store_dir)
    load_pages(
        store,
        filter_pages_by_entity(read_pages(spark, data_dir, pages_dir), *entities),
        entities,
        run_time,
    )
    return store
