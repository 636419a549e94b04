"""Jobs that import CSV exports, backfill the store from them, and write new ones.

The import jobs read the files under `csv_dir`. If it is not given, they unpack the files archived in the data
directory's `trade_exports` or `market_exports` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.concurrency import run_concurrently
from spyhop.entities import TRADES
from spyhop.folders import resolve_output_location
from spyhop.operators.joins import split_by_keys
from spyhop.operators.lineage import materialize
from spyhop.operators.upsert import arrival
from spyhop.sources.csv_files import (
    MARKET_CSV_LAYOUT,
    TRADE_CSV_LAYOUT,
    CsvLayout,
    read_csv,
    unpack_archive,
    write_csv,
)
from spyhop.sources.keyed_table import TableLayout
from spyhop.sources.outputs import refresh_table
from spyhop.sources.tables import EXPORT_SCHEMA, Store, read_entity, table_path

_QUARANTINE_KEY = ("exported_at", "export_id", "raw")

EXPORT_QUARANTINE = TableLayout(
    name="export_quarantine",
    schema="exported_at timestamp, export_id bigint, raw string, file string, reason string, copies bigint",
    keys=_QUARANTINE_KEY,
    fold=lambda df: df.dropDuplicates(list(_QUARANTINE_KEY)),
    time_column="exported_at",
    partition_name="exported_month",
    partition_unit="month",
)


def import_trades_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read trade exports into the typed table `imported_trades`, quarantining invalid records."""
    return _import_csv(spark, data_dir, csv_dir, output_dir, TRADE_CSV_LAYOUT)


def import_markets_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read market exports into the typed table `imported_markets`, quarantining invalid records."""
    return _import_csv(spark, data_dir, csv_dir, output_dir, MARKET_CSV_LAYOUT)


def backfill_from_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the stored trades from a legacy collector's exports, and return the trades found in those exports.

    Records are upserted in order of export time, export id and position in the file. `was_stored` indicates whether
    a trade existed before the backfill, and `records` counts its occurrences in the exports.
    """
    has_null_key = " OR ".join(
        f"{name} IS NULL" for name in (*TRADES.keys, "created_at")
    )
    exported = _read_exports(spark, data_dir, csv_dir, TRADE_CSV_LAYOUT).withColumn(
        "reason", F.expr(f"coalesce(reason, IF({has_null_key}, 'null_key', NULL))")
    )
    records = exported.filter("reason IS NULL").withColumn(
        "arrival", arrival("exported_at", "export_id", "place")
    )

    store = Store(spark, data_dir, store_dir)
    _, stored_before = split_by_keys(store.read(TRADES), records, TRADES.keys)
    run_concurrently(
        spark,
        [
            partial(store.upsert, TRADES, records),
            partial(_quarantine_invalid_rows, store, exported),
        ],
    )
    _, stored_after = split_by_keys(store.read(TRADES), records, TRADES.keys)

    backfill_stats = (
        records.selectExpr(*TRADES.keys, "false AS is_stored")
        .union(stored_before.selectExpr(*TRADES.keys, "true AS is_stored"))
        .groupBy(*TRADES.keys)
        .agg(
            F.bool_or("is_stored").alias("was_stored"),
            F.count_if(~F.col("is_stored")).alias("records"),
        )
        .filter("records > 0")
    )
    return stored_after.join(backfill_stats, list(TRADES.keys)).select(
        *TRADES.columns, "was_stored", "records"
    )


def export_trades_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all trades as CSV files to `trades_csv`, and return the rows read back from those files."""
    return _export_csv(spark, data_dir, output_dir, TRADE_CSV_LAYOUT)


def export_markets_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all markets as CSV files to `markets_csv`, and return the rows read back from those files."""
    return _export_csv(spark, data_dir, output_dir, MARKET_CSV_LAYOUT)


def _read_exports(
    spark: SparkSession, data_dir: str, csv_dir: str | None, layout: CsvLayout
) -> DataFrame:
    if csv_dir is None:
        archive = spark.read.schema(EXPORT_SCHEMA).parquet(
            table_path(data_dir, layout.archive_table)
        )
        csv_dir = unpack_archive(archive)
    return materialize(read_csv(spark, csv_dir, layout))


def _quarantine_invalid_rows(store: Store, exported: DataFrame) -> None:
    invalid_groups = exported.filter("reason IS NOT NULL").groupBy(
        *_QUARANTINE_KEY, "file", "reason"
    )
    store.table(EXPORT_QUARANTINE).merge(
        invalid_groups.agg(F.count("*").alias("copies"))
    )


def _import_csv(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None,
    output_dir: str | None,
    layout: CsvLayout,
) -> DataFrame:
    exported = _read_exports(spark, data_dir, csv_dir, layout)
    store = Store(spark, data_dir, output_dir)
    _quarantine_invalid_rows(store, exported)
    valid_df = exported.filter("reason IS NULL").select(
        "export_id", *layout.entity.columns
    )
    return refresh_table(valid_df, store.location, f"imported_{layout.entity.table}")


def _export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None, layout: CsvLayout
) -> DataFrame:
    export_dir = (
        f"{resolve_output_location(spark, output_dir)}/{layout.entity.table}_csv"
    )
    write_csv(read_entity(spark, data_dir, layout.entity), export_dir, layout)
    return read_csv(spark, export_dir, layout).select(*layout.entity.columns)
