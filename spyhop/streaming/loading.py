"""Streaming ingestion of feed pages into a store.

Each micro-batch only appends its own records, tagged with their arrival order, and never reads the target table.
That metadata determines which record is first and last, so late or duplicate pages still give the correct result.
For the same reason, a stream that has lost its checkpoint can safely reprocess all pages.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.concurrency import run_concurrently
from spyhop.defaults import RUN_TIME
from spyhop.entities import ENTITIES, TRADES, Entity
from spyhop.ingest.loading import QUARANTINE, summarize_load
from spyhop.ingest.records import (
    get_accepted_records,
    count_records_per_page,
    filter_pages_by_entity,
    get_rejected_records,
    validate_pages,
)
from spyhop.operators.upsert import to_changes
from spyhop.sources.keyed_table import TableLayout, Progress
from spyhop.sources.tables import Store
from spyhop.streaming.runtime import read_page_stream, run_stream

PAGE_LOG_LAYOUT = TableLayout(
    name="page_log",
    schema=(
        "page_id bigint, entity string, poll_id bigint, page_offset bigint, fetched_at timestamp, "
        "status string, received bigint, rejected bigint"
    ),
    keys=("fetched_at", "page_id"),
    fold=lambda rows: rows.dropDuplicates(["page_id"]),
    time_column="fetched_at",
    partition_name="fetched_date",
)


def stream_into_store(
    pages: DataFrame,
    store: Store,
    entities: Sequence[Entity],
    run_time: datetime | None,
    follow: bool,
    after_batch: Callable[[], object] = lambda: None,
) -> None:
    """Ingest a stream of pages into the tables of `entities`, the quarantine table and the page log."""
    checkpoint_name = "load_" + "_".join(entity.feed for entity in entities)
    tables = run_concurrently(
        store.spark, [partial(store.entity_table, entity) for entity in entities]
    )

    def load_batch(batch_pages: DataFrame, progress: Progress) -> None:
        validated = validate_pages(batch_pages, entities, stop_at_end=False)
        changes = [
            (store.table(QUARANTINE), get_rejected_records(validated)),
            (store.table(PAGE_LOG_LAYOUT), count_records_per_page(validated)),
        ]
        for entity, table in zip(entities, tables, strict=True):
            changes.append(
                (table, to_changes(get_accepted_records(validated, entity), run_time))
            )
        run_concurrently(
            store.spark,
            [partial(table.append, rows, progress) for table, rows in changes],
        )
        after_batch()

    run_stream(pages, store, checkpoint_name, load_batch, follow)


def stream_ingest_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest incoming feed pages into the trades table, resuming from the checkpoint after a restart."""
    store = Store(spark, data_dir, store_dir)
    stream_into_store(
        filter_pages_by_entity(read_page_stream(spark, data_dir, pages_dir), TRADES),
        store,
        [TRADES],
        None,
        follow,
    )
    return store.read(TRADES)


def stream_ingest_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_dir: str | None = None,
    store_dir: str | None = None,
    run_time: datetime | None = RUN_TIME,
    follow: bool = False,
) -> DataFrame:
    """Ingest one stream of mixed pages into all four entity tables and return cumulative load counts per entity."""
    store = Store(spark, data_dir, store_dir)
    stream_into_store(
        read_page_stream(spark, data_dir, pages_dir), store, ENTITIES, run_time, follow
    )

    # `first_arrival` is non-null only for rows inserted by a stream.
    row_counts = reduce(
        DataFrame.union,
        (
            store.view(entity)
            .read()
            .selectExpr(
                f"'{entity.feed}' AS entity",
                "count(first_arrival) AS inserted",
                "count(*) AS table_rows",
            )
            for entity in ENTITIES
        ),
    )
    summary = summarize_load(store.table(PAGE_LOG_LAYOUT).read(), row_counts)
    return summary.withColumn("pages", F.expr("pages - failed_pages")).drop(
        "failed_pages", "past_end_pages"
    )
