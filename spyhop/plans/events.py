"""Reports on events, which group markets. The events table holds one snapshot per event and fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities import EVENTS
from spyhop.folders import resolve_output_location
from spyhop.functions import variants
from spyhop.functions.money import cast_to_double, total
from spyhop.functions.trades import HAS_SIZE_AND_PRICE, trade_value
from spyhop.ingest.records import validate_records, filter_pages_by_entity
from spyhop.operators.graphs.forests import resolve_forest
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.timelines import (
    find_unchanged_periods,
    with_previous,
    with_running_aggregates,
)
from spyhop.operators.upsert import arrival
from spyhop.sources.outputs import refresh_table
from spyhop.sources.pages import classify_pages
from spyhop.sources.tables import read_events, read_pages, read_tags, read_trades

STATUS_FLAGS = ("active", "closed", "archived", "featured")
MAIN_EVENT_COLUMNS = (
    "id",
    "slug",
    "title",
    "category",
    "active",
    "closed",
    "archived",
    "end_date",
    "liquidity",
    "volume",
    "open_interest",
    "first_seen",
    "last_seen",
    "snapshots",
)


def get_latest_snapshots(events: DataFrame) -> DataFrame:
    """Return the latest snapshot per id, including its nulls, with `first_seen`, `last_seen` and `snapshots`."""
    columns = [name for name in EVENTS.columns if name in events.columns]
    return (
        events.groupBy("id")
        .agg(
            F.max_by(F.struct(*columns), "created_at").alias("newest"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.count("*").alias("snapshots"),
        )
        .select("newest.*", "first_seen", "last_seen", "snapshots")
    )


def latest_event_snapshots(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the latest snapshot of each event to the `current_events` table and return its main columns."""
    current_events = get_latest_snapshots(read_events(spark, data_dir))
    return refresh_table(
        current_events, resolve_output_location(spark, output_dir), "current_events"
    ).select(*MAIN_EVENT_COLUMNS)


def build_status_periods(events: DataFrame) -> DataFrame:
    """Collapse each event's consecutive snapshots with the same status flags into one period."""
    return find_unchanged_periods(
        events, ["id"], ["created_at"], STATUS_FLAGS
    ).withColumnRenamed("length", "snapshots")


def event_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn snapshots into periods of unchanged status, showing when events were featured, closed or archived."""
    return build_status_periods(read_events(spark, data_dir))


def reconcile_volume_growth(events: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare the volume change between consecutive snapshots with the trades collected in that interval.

    An interval's total is the running total at its end minus the running total at its start. This takes a
    single pass over the trades, regardless of how many intervals an event has or how they overlap.
    """
    reported_volumes = events.filter("volume IS NOT NULL").select(
        "id", "created_at", "slug", "volume"
    )
    intervals = (
        with_previous(
            reported_volumes, ["id"], ["created_at"], ["created_at", "volume"]
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "id",
            "created_at",
            "slug",
            "previous.created_at AS previous_at",
            "volume - previous.volume AS volume_change",
        )
    )
    boundaries = intervals.selectExpr(
        "*", "stack(2, previous_at, false, created_at, true) AS (time, is_end)"
    )
    trade_totals = (
        trades.filter(f"{HAS_SIZE_AND_PRICE} AND event_slug IS NOT NULL")
        .groupBy(F.col("event_slug").alias("slug"), F.col("trade_time").alias("time"))
        .agg(F.count("*").alias("trades"), total(trade_value()).alias("value"))
    )
    timeline = materialize(
        boundaries.unionByName(trade_totals, allowMissingColumns=True)
    )
    aggregates = {
        "trades_so_far": (F.sum, F.coalesce("trades", F.lit(0))),
        "value_so_far": (F.sum, F.col("value")),
    }
    reconciled = (
        # Trades have a null `is_end`, so they sort before a snapshot with the same timestamp.
        with_running_aggregates(timeline, ["slug"], ["time", "is_end"], **aggregates)
        .filter("is_end IS NOT NULL")
        .groupBy(*intervals.columns)
        .agg(
            F.expr("sum(IF(is_end, trades_so_far, -trades_so_far)) AS trades"),
            total(F.expr("IF(is_end, value_so_far, -value_so_far)")).alias(
                "traded_value"
            ),
        )
        .withColumn("unexplained", F.expr("volume_change - traded_value"))
    )
    return cast_to_double(reconciled, "volume_change", "traded_value", "unexplained")


def event_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each event's reported volume growth against the collected trades to detect missing trades."""
    return reconcile_volume_growth(
        read_events(spark, data_dir), read_trades(spark, data_dir)
    )


def resolve_parents(events: DataFrame) -> DataFrame:
    """Compute each event's root, depth, descendant count and subtree volume from the latest snapshots.

    An event whose parent is null or unknown is a root. An event that never reaches a root is flagged `in_cycle`.
    """
    current_events = get_latest_snapshots(
        events.select("id", "created_at", "parent_event", "volume")
    )
    forest = resolve_forest(
        current_events.selectExpr(
            "id AS node", "parent_event AS parent", "volume AS amount"
        )
    )
    return forest.selectExpr(
        "node AS id",
        "root AS root_id",
        "depth",
        "descendants",
        "double(tree_amount) AS tree_volume",
        "in_cycle",
    )


def event_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every event to its top-level parent and sum the volume of its subtree."""
    return resolve_parents(read_events(spark, data_dir))


def extract_event_tags(pages: DataFrame) -> DataFrame:
    """Extract the distinct (`event_slug`, `tag_id`) pairs from each slug's latest valid record.

    The pairs are read from the raw pages because no table stores them.
    """
    tags_sql = "try_variant_get(record, '$.tags', 'array<variant>')"
    tag_id_sql = variants.to_id_string("try_variant_get(tag, '$.id', 'variant')")
    tagged_records = materialize(
        validate_records(
            classify_pages(filter_pages_by_entity(pages, EVENTS)), [EVENTS]
        ).select(
            F.expr(f"IF(reason IS NULL, {EVENTS.feed}.slug, NULL) AS event_slug"),
            F.expr(
                f"array_distinct(array_compact(transform({tags_sql}, tag -> {tag_id_sql}))) AS tag_ids"
            ),
            arrival("fetched_at", "page_id", "record_pos").alias("arrival"),
        )
    )
    return (
        tagged_records.filter("event_slug IS NOT NULL")
        .groupBy("event_slug")
        .agg(F.max_by("tag_ids", "arrival").alias("tag_ids"))
        .select("event_slug", F.explode("tag_ids").alias("tag_id"))
    )


def aggregate_by_tag(
    event_tags: DataFrame, tags: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return the latest label, event count and priced-trade totals for each tag in `event_tags`."""
    wallet_totals = (
        trades.filter(HAS_SIZE_AND_PRICE)
        .groupBy("event_slug", "proxy_wallet")
        .agg(F.count("*").alias("trades"), total(trade_value()).alias("value"))
    )
    tag_totals = (
        join_lookup(wallet_totals, event_tags, "event_slug")
        .groupBy("tag_id")
        .agg(
            F.sum("trades").alias("trades"),
            F.count_distinct("proxy_wallet").alias("wallets"),
            total("value").cast("double").alias("traded_value"),
        )
    )
    labels = tags.groupBy(F.col("id").alias("tag_id")).agg(
        F.max_by("label", "created_at").alias("label")
    )
    return (
        event_tags.groupBy("tag_id")
        .agg(F.count("*").alias("events"))
        .join(labels, "tag_id", "left")
        .join(tag_totals, "tag_id", "left")
        .select("tag_id", "label", "events", "trades", "wallets", "traded_value")
        .fillna(0)
    )


def tag_volume(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Join tags to trades through the raw event feed, and aggregate trading activity by tag."""
    event_tags = extract_event_tags(read_pages(spark, data_dir, pages_dir))
    return aggregate_by_tag(
        event_tags, read_tags(spark, data_dir), read_trades(spark, data_dir)
    )
