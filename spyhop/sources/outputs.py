"""Versioned job outputs that are fully recomputed on every run and published under a stable name.

Each run writes a new version to `<name>.versions`, which replaces the previous version once the write completes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spyhop.folders import Folder
from spyhop.session import parquet_writer
from spyhop.sources.versions import TableVersions

_UNPARTITIONED = "whole"


def refresh_output(
    spark: SparkSession, output_dir: str, name: str, write: Callable[[str], None]
) -> str:
    """Call `write` with a new path, commit it as the current version of `name`, and return the path."""
    folder = Folder(spark, f"{output_dir}/{name}.versions")
    versions = TableVersions(folder)
    version = versions.begin("output")
    write((folder / version).location)
    versions.commit({_UNPARTITIONED: [version]}, [], {})
    return (folder / version).location


def refresh_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `rows` as the current version of the Parquet table `name` and read it back."""
    location = refresh_output(
        rows.sparkSession, output_dir, name, parquet_writer(rows).parquet
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def get_current_output_path(
    spark: SparkSession, output_dir: str, name: str
) -> str | None:
    """Return the path of the current version of `name`, or None if there is none."""
    folder = Folder(spark, f"{output_dir}/{name}.versions")
    return next(
        (
            (folder / version).location
            for version in TableVersions(folder).partitions.get(_UNPARTITIONED, [])
        ),
        None,
    )
