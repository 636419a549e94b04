"""Reports that preview how landed pages would be loaded, without modifying any entity table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities import ENTITIES, EVENTS, MARKETS, TAGS, TRADES, Entity
from spyhop.functions import variants
from spyhop.ingest.loading import QUARANTINE
from spyhop.ingest.records import (
    get_accepted_records,
    count_records_per_page,
    filter_pages_by_entity,
    get_rejected_records,
    validate_feed,
    validate_pages,
)
from spyhop.operators.joins import join_lookup, semi_join, anti_join
from spyhop.operators.lineage import materialize
from spyhop.operators.timelines import with_running_aggregates
from spyhop.sources.pages import PAGE_COLUMNS, classify_pages
from spyhop.sources.tables import Store, read_entity, read_pages, read_trades

_JSON_TYPES = ("null", "text", "number", "boolean", "nested")


def unwrap_pages(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Return the JSON of every record that a load reads, valid or not, with its page and position."""
    return (
        classify_pages(read_pages(spark, data_dir, pages_dir))
        .selectExpr(
            *PAGE_COLUMNS,
            "posexplode(IF(status = 'read', records, NULL)) AS (record_pos, record)",
        )
        .withColumn("record", F.expr(variants.to_json_string("record")))
    )


def normalize_trades(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Return every accepted trade record as a typed row, before deduplication by key."""
    return get_records_with_lineage(read_pages(spark, data_dir, pages_dir), TRADES)


def normalize_markets(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Return every accepted market record as a typed row, before deduplication by key."""
    return get_records_with_lineage(read_pages(spark, data_dir, pages_dir), MARKETS)


def normalize_events(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Return every accepted event record as a typed row, before deduplication by key."""
    return get_records_with_lineage(read_pages(spark, data_dir, pages_dir), EVENTS)


def normalize_tags(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Return every accepted tag record as a typed row, before deduplication by key."""
    return get_records_with_lineage(read_pages(spark, data_dir, pages_dir), TAGS)


def get_records_with_lineage(pages: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's accepted records with their source page and position."""
    records = get_accepted_records(validate_feed(pages, entity), entity)
    return records.select(
        F.expr("arrival.source_id AS page_id"),
        F.expr("int(arrival.place) AS record_pos"),
        *entity.columns,
    )


def ingest_progress(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Report each page's status and record counts, with a running total of accepted records per entity."""
    page_counts = count_records_per_page(
        validate_pages(read_pages(spark, data_dir, pages_dir), ENTITIES)
    )
    with_accepted = page_counts.withColumn("accepted", F.expr("received - rejected"))
    running_aggs = {"running_accepted": (F.sum, F.col("accepted"))}
    return with_running_aggregates(
        with_accepted, ["entity"], ["fetched_at", "page_id"], **running_aggs
    ).select(
        "page_id",
        "entity",
        "poll_id",
        "page_offset",
        "status",
        "received",
        "accepted",
        "rejected",
        *running_aggs,
    )


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Quarantine rejected records and failed pages with their JSON, and return all quarantined records."""
    quarantine = Store(spark, data_dir, store_dir).table(QUARANTINE)
    quarantine.merge(
        get_rejected_records(
            validate_pages(read_pages(spark, data_dir, pages_dir), ENTITIES)
        )
    )
    return (
        quarantine.read().filter("record_pos IS NOT NULL").drop("payload", "fetched_at")
    )


def write_receipts(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Report whether a load would insert, update or reject each record, and the id it would be written under."""
    validated = validate_pages(read_pages(spark, data_dir, pages_dir), ENTITIES)
    inserts = reduce(
        DataFrame.union,
        (
            _find_inserted_records(
                get_accepted_records(validated, entity),
                read_entity(spark, data_dir, entity),
                entity,
            )
            for entity in ENTITIES
        ),
    )
    return (
        validated.filter("record_pos IS NOT NULL")
        .join(inserts, ["page_id", "record_pos"], "left")
        .selectExpr(
            "page_id",
            "record_pos",
            "entity",
            "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN inserts THEN 'inserted' ELSE 'updated' END AS action",
            "IF(reason IS NULL, record_id, NULL) AS written_id",
        )
    )


def _find_inserted_records(
    records: DataFrame, existing: DataFrame, entity: Entity
) -> DataFrame:
    """Return the page and position of the first record for each key that is not in `existing`."""
    matched = semi_join(existing, records, entity.keys)
    first_arrivals = (
        anti_join(records, matched, entity.keys)
        .groupBy(*entity.keys)
        .agg(F.min("arrival").alias("at"))
    )
    return first_arrivals.selectExpr(
        "at.source_id AS page_id", "int(at.place) AS record_pos", "true AS inserts"
    )


def classify_conflicts(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Preview a trade load by classifying each key as new, unchanged or corrected.

    The key excludes side, token and outcome, so different fills of one transaction collapse into one row.
    `mixed_fills` flags the keys where that happens.
    """
    records = get_accepted_records(
        validate_feed(read_pages(spark, data_dir, pages_dir), TRADES), TRADES
    )
    existing = semi_join(read_trades(spark, data_dir), records, TRADES.keys)
    is_existing = F.col("arrival").isNull()
    size_and_price = F.struct("size", "price")
    fill_attributes = F.struct("side", "asset", "outcome")
    per_key = (
        records.unionByName(existing, allowMissingColumns=True)
        .groupBy(*TRADES.keys)
        .agg(
            F.count("arrival").alias("deliveries"),
            F.max(F.when(is_existing, size_and_price)).alias("old"),
            F.max_by(size_and_price, "arrival").alias("new"),
            (F.min(fill_attributes) != F.max(fill_attributes)).alias("mixed_fills"),
        )
    )
    return per_key.selectExpr(
        *TRADES.keys,
        "CASE WHEN old IS NULL THEN 'new' WHEN old = new THEN 'unchanged' ELSE 'corrected' END AS status",
        "deliveries",
        *(
            f"{prefix}.{name} AS {prefix}_{name}"
            for prefix in ("old", "new")
            for name in ("size", "price")
        ),
        "mixed_fills",
    )


def feed_schema_drift(
    spark: SparkSession, data_dir: str, *, pages_dir: str | None = None
) -> DataFrame:
    """Report the keys observed in each feed, their JSON types, and whether they are mapped to a column."""
    key_values = (
        classify_pages(
            filter_pages_by_entity(read_pages(spark, data_dir, pages_dir), *ENTITIES),
            stop_at_end=False,
        )
        .selectExpr("entity", "fetched_at", "explode_outer(records) AS record")
        .selectExpr(
            "entity",
            "fetched_at",
            "try_cast(record AS map<string, variant>) AS members",
        )
        .selectExpr("*", "members IS NOT NULL AS is_object")
        .selectExpr(
            "entity",
            "fetched_at",
            "is_object",
            "posexplode_outer(members) AS (place, feed_key, value)",
        )
        .withColumn("json_type", F.expr(variants.json_type("value")))
    )
    # Each object is counted once: at its first key, or under a null key if it has none.
    key_stats = materialize(
        key_values.groupBy("entity", "feed_key").agg(
            F.count_if(F.expr("is_object AND coalesce(place, 0) = 0")).alias("objects"),
            F.count("*").alias("present"),
            *(
                F.count_if(F.col("json_type") == name).alias(f"{name}_values")
                for name in _JSON_TYPES
            ),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    object_counts = key_stats.groupBy("entity").agg(
        F.sum("objects").alias("entity_objects")
    )
    mapped_keys = [
        f"('{entity.feed}', '{key}')" for entity in ENTITIES for key in entity.feed_keys
    ]
    return join_lookup(
        key_stats.filter("feed_key IS NOT NULL"), object_counts, "entity"
    ).selectExpr(
        "entity",
        "feed_key",
        f"(entity, feed_key) IN ({', '.join(mapped_keys)}) AS mapped",
        "present",
        "entity_objects - present AS absent",
        *(f"{name}_values" for name in _JSON_TYPES),
        "first_seen",
        "last_seen",
    )
