"""Materialize intermediate results to shared storage so that they survive executor loss."""

from pyspark.sql import Column, DataFrame, Row, SparkSession

from spyhop.folders import Folder
from spyhop.session import parquet_writer


def write_and_read(
    rows: DataFrame, location: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` as a new Parquet table and return a scan of it. An existing table is never overwritten."""
    rows.write.parquet(location)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once and truncate their lineage, reading them back in the `reader` session if one is given.

    Writing a table is preferred to `checkpoint()` because it gives the planner accurate size statistics and
    allows column pruning downstream.
    """
    return write_and_read(
        rows, f"{Folder.scratch(rows.sparkSession, 'step').location}/rows", reader
    )


def materialize_wide(rows: DataFrame, row_group_rows: int) -> DataFrame:
    """Materialize text-heavy rows with the compression of stored tables and at most `row_group_rows` per row group.

    A Parquet reader decodes at most one row group at a time, and a row group cannot be split across tasks.
    """
    location = f"{Folder.scratch(rows.sparkSession, 'step').location}/rows"
    parquet_writer(rows).option(
        "parquet.block.row.count.limit", row_group_rows
    ).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a file scan if it has so few partitions that at least half of the cores would be idle."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> Row:
    """Compute the named aggregates over all `rows` and return them as a single row."""
    return rows.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()
