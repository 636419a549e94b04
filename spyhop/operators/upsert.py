"""Set-based upserts that give the same result as applying records one at a time in arrival order."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.entities import Entity
from spyhop.functions.times import as_utc
from spyhop.operators.joins import split_by_keys, split_by_duplicate_keys

# The time a page or file was received, its id, and the record's position within it.
_ARRIVAL_TYPE = "struct<received_at: timestamp, source_id: bigint, place: bigint>"

# Metadata about the records merged into a row. All three are null in a baseline row, which precedes every record.
ARRIVAL_METADATA_COLUMNS = {
    "first_arrival": _ARRIVAL_TYPE,
    "last_arrival": _ARRIVAL_TYPE,
    "loaded_at": "timestamp",
}

MergeFunction = Callable[[DataFrame], DataFrame]


def arrival(received_at: str, source_id: str, position: str) -> Column:
    """Build the sort key that orders records by arrival."""
    return F.struct(received_at, source_id, position).cast(_ARRIVAL_TYPE)


def to_changes(records: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Convert records with an `arrival` column into input for `fold_arrivals`. `run_time` defaults to now."""
    loaded_at = F.lit(as_utc(run_time)) if run_time else F.current_timestamp()
    metadata = {
        "first_arrival": F.col("arrival"),
        "last_arrival": F.col("arrival"),
        "loaded_at": loaded_at,
    }
    return records.withColumns(metadata).drop("arrival")


def mark_as_baseline(rows: DataFrame) -> DataFrame:
    """Set the arrival metadata to null so that the rows sort before any record they are merged with."""
    return rows.withColumns(
        {
            name: F.lit(None).cast(sql_type)
            for name, sql_type in ARRIVAL_METADATA_COLUMNS.items()
        }
    )


def fold_arrivals(rows: DataFrame, entity: Entity) -> DataFrame:
    """Merge rows into one per key, taking mutable columns from the last arrival and all others from the first.

    `rows` holds the entity's key, the arrival metadata and any of the entity's other columns. The result keeps the
    metadata and can be merged again. The merge is order-independent and idempotent, so a stream can process pages
    in any order. It is a plain aggregate, so hot keys are reduced by partial aggregation before the shuffle.
    """
    value_columns = [
        name
        for name in entity.columns
        if name in rows.columns and name not in entity.keys
    ]
    mutable_columns = [name for name in value_columns if name in entity.mutable]
    immutable_columns = [name for name in value_columns if name not in entity.mutable]

    # Wrap the ordering column in a struct so that a null arrival sorts first instead of being skipped.
    merged = (
        rows.groupBy(*entity.keys)
        .agg(
            F.min_by(
                F.struct("first_arrival", *immutable_columns), F.struct("first_arrival")
            ).alias("_first"),
            F.max_by(
                F.struct("last_arrival", *mutable_columns), F.struct("last_arrival")
            ).alias("_last"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .select(*entity.keys, "_first.*", "_last.*", "loaded_at")
    )
    if entity.touched in immutable_columns:
        updated_at = F.expr(
            f"IF(first_arrival <=> last_arrival, {entity.touched}, loaded_at)"
        )
        merged = merged.withColumn(entity.touched, updated_at)
    return merged.select(*rows.columns)


def merge_changes(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    fold: MergeFunction,
    keeps_lone_rows: bool = False,
) -> DataFrame:
    """Merge `changes` into `stored` using `fold`. Nearly all rows with no change bypass the merge and its shuffle.

    Set `keeps_lone_rows` if `fold` leaves single-row groups unchanged. Changes that are the only version of their
    key then bypass it too.
    """
    passthrough, affected = split_by_keys(stored, changes, keys)
    if keeps_lone_rows:
        unique_changes, changes = split_by_duplicate_keys(changes, affected, keys)
        passthrough = passthrough.unionByName(unique_changes)
    return passthrough.unionByName(fold(affected.unionByName(changes)))


def upsert(
    stored: DataFrame,
    records: DataFrame,
    entity: Entity,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert `records`, which must have an `arrival` column, into the `stored` rows.

    New keys are inserted. For existing keys, the entity's mutable columns are overwritten, even with null, and
    the row's update timestamp is set to `run_time`. The result has the columns of `stored`.
    """
    columns = [name for name in entity.columns if name in stored.columns]
    passthrough, affected = split_by_keys(stored, records, entity.keys)
    unique_changes, changes = split_by_duplicate_keys(
        to_changes(records.select(*columns, "arrival"), run_time), affected, entity.keys
    )
    merged = fold_arrivals(
        mark_as_baseline(affected.select(*columns)).unionByName(changes), entity
    )
    return passthrough.unionByName(
        mark_as_baseline(unique_changes.unionByName(merged)).select(*stored.columns)
    )


def preview_upsert(
    stored: DataFrame,
    records: DataFrame,
    entity: Entity,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the keys that `upsert` would insert (`is_new`) or change, reading only keys and overwritten columns."""
    overwritten_columns = [
        *entity.mutable,
        *([entity.touched] if entity.touched else []),
    ]
    changes = to_changes(records, run_time)
    if entity.touched:
        changes = changes.withColumn(entity.touched, F.col("loaded_at"))
    columns = [
        *entity.keys,
        F.struct(*overwritten_columns).alias("terms"),
        "last_arrival",
    ]
    _, affected = split_by_keys(stored, records, entity.keys)
    return (
        mark_as_baseline(affected)
        .select(*columns)
        .unionByName(changes.select(*columns))
        .groupBy(*entity.keys)
        .agg(
            F.expr("max(terms) FILTER (WHERE last_arrival IS NULL) AS old"),
            F.expr("max_by(terms, last_arrival) AS new"),
        )
        .filter("new IS NOT NULL AND NOT old <=> new")
        .select(*entity.keys, F.col("old").isNull().alias("is_new"))
    )
