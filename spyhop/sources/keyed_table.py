"""An updatable table on plain Parquet, following the append, reconcile and compact pattern.

Batch jobs insert rows as new files and rewrite the partitions that contain updated rows (copy-on-write).
Streams append their changes, which are merged at read time until they are compacted (merge-on-read).
Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.folders import Folder
from spyhop.functions.times import is_on_dates, utc_date
from spyhop.operators.lineage import collect_aggregates
from spyhop.operators.upsert import MergeFunction, merge_changes
from spyhop.session import parquet_writer, temporary_settings
from spyhop.sources.versions import TableVersions, parse_version_number

# Number of appends that triggers a compaction. Higher values make writes cheaper and reads more expensive.
COMPACTION_SETTING = "spark.spyhop.compactAfter"
_DEFAULT_COMPACT_AFTER = 100

# A copy task keeps one file open per partition, and falls back to sorting its remaining rows at the writer limit.
# Decoded rows take ten times their on-disk size, so small splits keep that sort from spilling.
_COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.files.maxPartitionBytes": "32m",
}
# Each open file buffers one row group in memory.
_COPY_ROW_GROUP_BYTES = 4 * 2**20
# Settings are session-wide, so only one copy may run at a time.
_COPY_LOCK = Lock()
# A copy that would average fewer rows per file than this is shuffled by partition first.
_MIN_FILE_ROWS = 500
_GATHERED, _COPIED = "rows", "copied-rows"

# The last committed position of each change source, such as a stream's checkpoint mapped to its batch id.
Progress = Mapping[str, int]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, keys and partitioning. `fold` merges all versions of each key into its current row.

    The table is partitioned by the UTC `partition_unit` of `time_column`, which must be one of the `keys`
    so that a row never changes partition. Set `keeps_lone_rows` only if `fold` is a no-op for single-version keys.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    fold: MergeFunction
    time_column: str
    partition_name: str
    partition_unit: str = "day"
    keeps_lone_rows: bool = False


class KeyedTable:
    """A table with one row per key. Partitions are named by their ISO date."""

    def __init__(self, spark: SparkSession, store_dir: str, layout: TableLayout):
        self.layout = layout
        self._spark = spark
        self._folder = Folder(spark, f"{store_dir}/{layout.name}")
        self._held: TableVersions | None = None
        self._compact_after = int(
            spark.conf.get(COMPACTION_SETTING, str(_DEFAULT_COMPACT_AFTER))
        )

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._versions().number

    def progress(self) -> Progress:
        """Return the last committed position of each source of appended changes."""
        return self._versions().progress

    def hold(self) -> int:
        """Pin subsequent reads to the current snapshot, ignoring later writes, and return its version."""
        self._held = TableVersions(self._folder)
        return self._held.number

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows with their partition column, optionally limited to the given partitions."""
        versions = self._versions()
        base_partitions = {
            name
            for name in versions.partitions
            if partitions is None or name in partitions
        }

        def read_base_partitions(names: set[str]) -> DataFrame:
            return self._read_folders(
                [
                    folder
                    for name in sorted(names)
                    for folder in versions.partitions[name]
                ]
            )

        if not versions.changes:
            return read_base_partitions(base_partitions)
        changes = self._read_folders(versions.changes)
        if partitions is not None:
            changes = changes.filter(
                is_on_dates(F.col(self.layout.partition_name), partitions)
            )
        if not base_partitions:
            return self._fold(changes)

        changed_partitions = self.partitions_of(changes)
        base_df = read_base_partitions(base_partitions & changed_partitions)
        merged_df = merge_changes(
            base_df, changes, self.layout.keys, self._fold, self.layout.keeps_lone_rows
        )
        return read_base_partitions(base_partitions - changed_partitions).unionByName(
            merged_df
        )

    def written_since(self, version: int) -> DataFrame:
        """Return rows covering every key inserted or updated after `version`. Unchanged keys may be included."""
        versions = self._versions()
        base_folders = [
            folder for folders in versions.partitions.values() for folder in folders
        ]
        base_df, changes = (
            self._read_folders(
                [folder for folder in folders if parse_version_number(folder) > version]
            )
            for folders in (base_folders, versions.changes)
        )
        return base_df.unionByName(changes)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the result of `scan` without the partition column."""
        return self.scan(partitions).drop(self.layout.partition_name)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`. These are dates, so the result stays small."""
        partition_values = self._with_partition(df).select(
            F.col(self.layout.partition_name).cast("string")
        )
        return {name for (name,) in partition_values.distinct().collect()}

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`, whose keys must be unique."""
        self._require_absent()
        self.replace(df)

    def create_from(
        self, source: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Create the table from `transform(source)`, where `source` is a potentially very large file scan.

        Each task writes the rows it reads without a shuffle, unless that would produce many small files.
        A partition may therefore contain one file per task until it is rewritten or compacted.
        """
        self._require_absent()
        settings = {
            key: self._spark.conf.get(key, value)
            for key, value in _COPY_SETTINGS.items()
        }
        with _COPY_LOCK, temporary_settings(self._spark, settings):
            with_task_id = self._with_partition(source).withColumn(
                "_task", F.spark_partition_id()
            )
            rows_per_file = with_task_id.groupBy(
                "_task", self.layout.partition_name
            ).count()
            can_skip_shuffle = (
                collect_aggregates(rows_per_file, rows=F.avg("count")).rows or 0
            ) >= _MIN_FILE_ROWS
            self._write_partitions(
                transform(source), (), _COPIED if can_skip_shuffle else _GATHERED
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, whose keys must be unique."""
        self._write_partitions(df, self._versions().partitions)

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite `partitions` with `transform` applied to their rows. Output rows in other partitions are appended.

        Partitions with pending changes or many appended folders are also rewritten, which compacts them.
        """
        versions = self._versions()
        partitions = {*partitions, *self._unsettled(versions, self._compact_after)}
        self._write_partitions(transform(self.read(partitions)), partitions)

    def merge(self, changes: DataFrame) -> None:
        """Merge `changes` immediately by rewriting the affected partitions."""
        keys = self.layout.keys
        merge_fn = self.layout.fold
        if not self.exists():
            self.create(merge_fn(changes))
        elif changed_partitions := self.partitions_of(changes):
            self.rewrite(
                changed_partitions,
                lambda df: merge_changes(
                    df, changes, keys, merge_fn, self.layout.keeps_lone_rows
                ),
            )

    def append(self, changes: DataFrame, progress: Progress) -> None:
        """Append `changes` without reading the table. Does nothing if `progress` has already been committed."""
        versions = self._versions()
        if all(
            versions.progress.get(source, -1) >= position
            for source, position in progress.items()
        ):
            return
        target = versions.begin("changes")
        parquet_writer(self._with_partition(changes)).parquet(
            (self._folder / target).location
        )
        versions.commit(
            versions.partitions,
            [*versions.changes, target],
            {**versions.progress, **progress},
        )
        if len(versions.changes) + 1 >= self._compact_after:
            self.rewrite((), lambda df: df)

    def compact(self) -> None:
        """Compact all pending changes and appended files, so that a read is a plain scan of one folder per partition."""
        versions = self._versions()
        copied_partitions = {
            name
            for name, folders in versions.partitions.items()
            if _COPIED in folders[0]
        }
        if partitions_to_compact := copied_partitions | self._unsettled(versions, 2):
            self._write_partitions(
                self.read(partitions_to_compact), partitions_to_compact
            )

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self._folder.location} already holds a table")

    def _versions(self) -> TableVersions:
        return self._held or TableVersions(self._folder)

    def _unsettled(self, versions: TableVersions, min_folders: int) -> set[str]:
        fragmented = {
            name
            for name, folders in versions.partitions.items()
            if len(folders) >= max(min_folders, 2)
        }
        return fragmented | (
            self.partitions_of(self._read_folders(versions.changes))
            if versions.changes
            else set()
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return self._with_partition(
            self.layout.fold(df.drop(self.layout.partition_name))
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partition_date = utc_date(self.layout.time_column, self.layout.partition_unit)
        return df.withColumn(self.layout.partition_name, partition_date)

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        schema = f"{self.layout.schema}, {self.layout.partition_name} date"
        if not folders:
            return empty_dataframe(self._spark, schema)
        paths = [f"{self._folder.location}/{folder}" for folder in folders]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder.location)
            .parquet(*paths)
            .drop("version")
        )

    def _write_partitions(
        self,
        df: DataFrame,
        replaced_partitions: Collection[str],
        write_kind: str = _GATHERED,
    ) -> None:
        versions = self._versions()
        partition_column = self.layout.partition_name
        version = versions.begin(write_kind)
        target = self._folder / version
        df = self._with_partition(df)
        if write_kind == _GATHERED:
            # Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
            # Sort explicitly, since Spark skips its implicit sort while the copy settings are active.
            df = df.hint("rebalance", partition_column).sortWithinPartitions(
                partition_column
            )
        options = (
            {"parquet.block.size": _COPY_ROW_GROUP_BYTES}
            if write_kind == _COPIED
            else {}
        )
        parquet_writer(df).options(**options).partitionBy(partition_column).parquet(
            target.location
        )
        partitions = {
            day: folders
            for day, folders in versions.partitions.items()
            if day not in replaced_partitions
        }
        for (folder,) in target.find(f"{partition_column}=*"):
            day = folder.partition("=")[2]
            partitions[day] = [*partitions.get(day, []), f"{version}/{folder}"]
        versions.commit(partitions, [], versions.progress)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
