"""Read the tables in a data directory, always with an explicit schema.

Each table is stored as `<name>.parquet`. The four entity tables may instead be keyed tables maintained by the load
jobs, so every report can also run directly against a store.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spyhop.entities import EVENTS, MARKETS, TAGS, TRADES, Entity
from spyhop.folders import Folder, resolve_output_location
from spyhop.operators.joins import semi_join
from spyhop.operators.lineage import materialize
from spyhop.operators.upsert import (
    ARRIVAL_METADATA_COLUMNS,
    mark_as_baseline,
    preview_upsert,
    fold_arrivals,
    upsert,
)
from spyhop.sources.keyed_table import KeyedTable, TableLayout, empty_dataframe
from spyhop.sources.outputs import get_current_output_path, refresh_table

PAGE_SCHEMA = "page_id bigint, entity string, poll_id bigint, page_offset bigint, fetched_at timestamp, body string"
REVIEW_SCHEMA = (
    "review_id bigint, proxy_wallet string, reviewed_at timestamp, insider boolean"
)
EXPORT_SCHEMA = "export_id bigint, exported_at timestamp, content string"
RESULT_SCHEMA = (
    "result_id bigint, condition_id string, winning_asset string, resolved_at timestamp"
)
POST_SCHEMA = "post_id bigint, posted_at timestamp, author string, slug string, outcome string, text string"
SENTIMENT_WORD_SCHEMA = "word string, weight int"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read the named plain Parquet table, falling back to the current version of a job output with that name."""
    plain_path = table_path(data_dir, name)
    output_path = (
        None
        if Folder(spark, plain_path).exists()
        else get_current_output_path(spark, data_dir, name)
    )
    return spark.read.schema(schema).parquet(output_path or plain_path)


def pages_path(data_dir: str, pages_dir: str | None = None) -> str:
    """Return the landing path for feed pages: `pages_dir` if given, otherwise the `feed_pages` table in `data_dir`."""
    return str(pages_dir) if pages_dir else table_path(data_dir, "feed_pages")


def entity_layout(entity: Entity) -> TableLayout:
    metadata_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in ARRIVAL_METADATA_COLUMNS.items()
    )
    return TableLayout(
        name=entity.table,
        schema=f"{entity.schema}, {metadata_schema}",
        keys=entity.keys,
        fold=partial(fold_arrivals, entity=entity),
        time_column=entity.time_column,
        partition_name=entity.partition_name,
        partition_unit=entity.partition_unit,
        keeps_lone_rows=True,
    )


def read_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's table. Keyed tables retain their partition column to allow partition pruning."""
    table = KeyedTable(spark, data_dir, entity_layout(entity))
    if table.exists():
        return table.scan().drop(*ARRIVAL_METADATA_COLUMNS)
    return read_table(spark, data_dir, entity.table, entity.schema)


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entity(spark, data_dir, TRADES)


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entity(spark, data_dir, MARKETS)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entity(spark, data_dir, EVENTS)


def read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entity(spark, data_dir, TAGS)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_reviews", REVIEW_SCHEMA)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_results", RESULT_SCHEMA)


def read_pages(
    spark: SparkSession, data_dir: str, pages_dir: str | None = None
) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(pages_path(data_dir, pages_dir))


class Store:
    """A directory of keyed tables that jobs write to.

    An entity table missing from the store is initialized from `data_dir`, or starts empty if it has no rows there.
    Without a `store_dir`, the store uses scratch space. `data_dir` and `store_dir` may be the same directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.location = resolve_output_location(spark, store_dir)

    def table(self, layout: TableLayout) -> KeyedTable:
        return KeyedTable(self.spark, self.location, layout)

    def entity_table(self, entity: Entity) -> KeyedTable:
        """Return the entity's table, creating it from its initial rows if it does not exist."""
        table = self.table(entity_layout(entity))
        if not table.exists():
            table.create_from(self._starting_rows(entity), mark_as_baseline)
        return table

    def view(self, entity: Entity, *columns: str) -> KeyedTable:
        """Return a projection for reading the entity's key and `columns`. Pending changes merge only those columns."""
        return self.table(entity_layout(entity.narrowed(entity.table, *columns)))

    def read(self, entity: Entity) -> DataFrame:
        """Return a snapshot of the entity's current rows. Later writes do not affect the returned DataFrame."""
        table = self.table(entity_layout(entity))
        return (
            table.read().select(*entity.columns)
            if table.exists()
            else self._starting_rows(entity)
        )

    def upsert(
        self, entity: Entity, records: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Upsert `records`, which must have an `arrival` column, at a cost proportional to what they change.

        No-op records are dropped, new keys are appended as new files, and only partitions containing an updated row
        are rewritten.
        """
        table = self.table(entity_layout(entity))
        if not table.exists():
            initial_rows = self._starting_rows(entity)
            table.create_from(
                initial_rows,
                lambda rows: mark_as_baseline(upsert(rows, records, entity, run_time)),
            )
            return
        changes = materialize(
            preview_upsert(
                table.read(table.partitions_of(records)), records, entity, run_time
            )
        )
        if not changes.isEmpty():
            changed_records = semi_join(records, changes, entity.keys)
            apply_upsert = partial(
                upsert, records=changed_records, entity=entity, run_time=run_time
            )
            table.rewrite(
                table.partitions_of(changes.filter("NOT is_new")), apply_upsert
            )

    def written_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and persist a table on first use, then reuse it unchanged in every later run on this store."""
        output_path = get_current_output_path(self.spark, self.location, name)
        return (
            self.spark.read.parquet(output_path)
            if output_path
            else refresh_table(compute(), self.location, name)
        )

    def _starting_rows(self, entity: Entity) -> DataFrame:
        is_plain = Folder(self.spark, table_path(self.data_dir, entity.table)).exists()
        is_keyed = KeyedTable(self.spark, self.data_dir, entity_layout(entity)).exists()
        if (
            is_plain
            or is_keyed
            or get_current_output_path(self.spark, self.data_dir, entity.table)
        ):
            return read_entity(self.spark, self.data_dir, entity).select(
                *entity.columns
            )
        return empty_dataframe(self.spark, entity.schema)
