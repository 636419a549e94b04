"""Shared runtime for streaming jobs: file sources, micro-batch execution and result tables."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spyhop.defaults import POLL_SECONDS
from spyhop.entities import TRADES
from spyhop.folders import Folder, scratch_scope
from spyhop.operators.lineage import materialize
from spyhop.session import temporary_settings
from spyhop.sources.keyed_table import TableLayout, Progress
from spyhop.sources.tables import PAGE_SCHEMA, Store, pages_path, table_path

logger = logging.getLogger(__name__)

# Cap the batch size so that a catch-up batch after a long outage can finish in one attempt.
MAX_BATCH_BYTES = 64 * 2**30

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLLING_TRIGGER = {"processingTime": f"{POLL_SECONDS:g} seconds"}

BatchAction = Callable[[DataFrame, Progress], None]


def read_page_stream(
    spark: SparkSession, data_dir: str, pages_dir: str | None = None
) -> DataFrame:
    return _read_file_stream(spark, pages_path(data_dir, pages_dir), PAGE_SCHEMA)


def read_trade_stream(
    spark: SparkSession, data_dir: str, trades_dir: str | None = None
) -> DataFrame:
    """Stream trades from an append-only Parquet directory, which must not contain duplicate trades."""
    return _read_file_stream(
        spark, str(trades_dir or table_path(data_dir, TRADES.table)), TRADES.schema
    )


def _read_file_stream(spark: SparkSession, location: str, schema: str) -> DataFrame:
    if Folder(spark, location).is_file():
        # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
        parent, separator, name = location.rpartition("/")
        location = f"{parent}{separator}{{{name}}}"
    # The default maxFileAge would skip files more than a week older than the newest file seen.
    options = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(location)


def run_stream(
    stream: DataFrame, store: Store, name: str, apply_batch: BatchAction, follow: bool
) -> None:
    """Call `apply_batch` on each micro-batch. A batch may be replayed after a restart.

    A batch is identified by both checkpoint ID and batch ID, because batch IDs restart at 0 with a new checkpoint.
    """
    checkpoint = Folder(store.spark, f"{store.location}/checkpoints/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(
                batch_df, {json.loads(checkpoint.read("metadata"))["id"]: batch_id}
            )
        logger.info("%s applied batch %d", name, batch_id)

    trigger = _POLLING_TRIGGER if follow else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # Default to RocksDB, as state with no watermark would outgrow the heap. A query copies these settings at startup.
    with temporary_settings(
        store.spark,
        (
            {}
            if store.spark.conf.get(_STATE_PROVIDER_SETTING, None)
            else _ROCKSDB_STATE_SETTINGS
        ),
    ):
        query = writer.option("checkpointLocation", checkpoint.location).start()
    _await_termination(query)


def run_repeatedly(
    spark: SparkSession, refresh: Callable[[], None], follow: bool
) -> None:
    """Call `refresh` once or, with `follow`, repeatedly until stopped. `refresh` must track its own progress."""

    def run_refresh(*_) -> None:
        with scratch_scope():
            refresh()

    if follow:
        writer = (
            spark.readStream.format("rate")
            .load()
            .writeStream.foreachBatch(run_refresh)
            .trigger(**_POLLING_TRIGGER)
        )
        _await_termination(
            writer.option(
                "checkpointLocation", Folder.scratch(spark, "ticks").location
            ).start()
        )
    else:
        run_refresh()


def run_aggregate(
    aggregate: DataFrame,
    store: Store,
    name: str,
    apply_changes: BatchAction,
    follow: bool,
) -> None:
    """Run a streaming aggregation with `run_stream`, passing each micro-batch's updated groups to `apply_changes`.

    Spark commits the aggregation state only if the batch is fully consumed. Materializing the batch first guarantees
    this, even when `apply_changes` skips a replayed batch. The batch is read back in the store's session because
    Spark disables adaptive query execution, and therefore skew handling, in a stateful stream's session.
    """

    def materialize_and_apply(updated_groups: DataFrame, progress: Progress) -> None:
        apply_changes(materialize(updated_groups, reader=store.spark), progress)

    run_stream(aggregate, store, name, materialize_and_apply, follow)


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


class ResultTable:
    """A table in which each micro-batch upserts or deletes the rows of the keys it affects.

    It is partitioned by the UTC `partition_unit` (`day` or `month`) of `time_column`, which must be one of the `keys`.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: tuple[str, ...],
        time_column: str,
        partition_unit: str,
    ):
        def get_current_rows(rows: DataFrame) -> DataFrame:
            latest_per_key = rows.groupBy(*keys).agg(
                F.max_by(F.struct(*rows.columns), "revision").alias("newest")
            )
            return latest_per_key.select("newest.*").filter("is_listed")

        stored_schema = f"{schema}, is_listed boolean, revision bigint"
        self.table = store.table(
            TableLayout(
                name,
                stored_schema,
                keys,
                get_current_rows,
                time_column,
                partition_unit,
                partition_unit,
            )
        )
        self._fields = StructType.fromDDL(schema)

    def update(self, rows: DataFrame, is_listed: Column, progress: Progress) -> None:
        """Write one row per affected key, idempotently per batch. Rows that are not `is_listed` act as tombstones."""
        if self.table.progress().keys() - progress.keys():
            raise RuntimeError(
                f"{self.table.layout.name} was written from another checkpoint or source, and would count trades "
                "twice; restore that checkpoint or choose a new store_dir"
            )
        metadata_columns = (
            is_listed.alias("is_listed"),
            F.lit(self.table.version()).cast("long").alias("revision"),
        )
        self.table.append(
            rows.select(*self._typed_columns(), *metadata_columns), progress
        )

    def replace(
        self, existing_rows: DataFrame, new_rows: DataFrame, progress: Progress
    ) -> None:
        """Replace `existing_rows` with `new_rows`, writing only the differences."""
        key = F.struct(*self.table.layout.keys).alias("key")
        old = existing_rows.select(key, F.struct(*self._typed_columns()).alias("old"))
        new = new_rows.select(key, F.struct(*self._typed_columns()).alias("new"))
        differences = old.join(new, "key", "full").filter("NOT old <=> new")
        changes = differences.withColumn("latest", F.coalesce("new", "old"))
        self.update(
            changes.select("latest.*", "new"), F.col("new").isNotNull(), progress
        )

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        return self.table.read(partitions).select(*self._fields.names)

    def _typed_columns(self) -> list[Column]:
        return [
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in self._fields
        ]
