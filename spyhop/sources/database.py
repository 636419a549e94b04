"""Publish entity tables to a relational database over JDBC for dashboards to query.

Executors write to a staging table, which is applied to the target table in one transaction, so readers never see a
truncated or partially written table. Statements use standard SQL with double-quoted identifiers, as supported by
PostgreSQL 15. The JDBC jar must also be on the classpath of the submitting process.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities import TIMESTAMP, Entity
from spyhop.folders import Folder
from spyhop.session import is_local

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.spyhop.jdbc"

_JDBC_BATCH_SIZE = 2000
_MAX_WRITE_ATTEMPTS = 3

# The unique index is on a hash of the key, since databases differ in how they index case, trailing spaces and long text.
_KEY_DIGEST = "key_digest"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `connections` limits the number of concurrent connections per table."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Read `spark.spyhop.jdbc.url`, `.user`, `.password`, `.driver` and `.connections`.

        A local session without a URL gets a throwaway embedded Derby database, which only that process
        can see. Executors on other machines could not reach it, so a cluster must name a real one.
        """
        setting_names = ("url", "connections", "user", "password", "driver")
        settings = {
            name: value
            for name in setting_names
            if (value := spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None))
        }
        url = settings.pop("url", None) or _embedded_url(spark)
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    def holds(self, spark: SparkSession, entity: Entity) -> bool:
        """Return whether the entity's table exists."""
        with closing(self._connect(spark)) as connection:
            metadata = connection.getMetaData()
            table_name = (
                entity.table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else entity.table
            )
            return metadata.getTables(
                None, connection.getSchema(), table_name, None
            ).next()

    def publish(self, rows: DataFrame, entity: Entity) -> None:
        """Create the entity's table with a unique key, or overwrite its contents, preserving indexes and grants."""
        spark = rows.sparkSession
        table = entity.table
        columns = _format_column_list([*entity.columns, _KEY_DIGEST])
        with self._staged(rows, entity) as staging_table:
            create_statements = [
                f"CREATE TABLE {table} AS SELECT {columns} FROM {staging_table} WITH NO DATA",
                f"CREATE UNIQUE INDEX {table}_key ON {table} ({_format_column_list([_KEY_DIGEST])})",
            ]
            setup_statements = (
                [f"DELETE FROM {table}"]
                if self.holds(spark, entity)
                else create_statements
            )
            self._transact(
                spark,
                *setup_statements,
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )

    def merge(self, changes: DataFrame, entity: Entity) -> None:
        """Upsert `changes`, which must have one row per key: insert new keys and update mutable columns of the rest.

        Updated rows take their update timestamp from `loaded_at`. Rows not in `changes` are left untouched.
        """
        columns = [*entity.columns, _KEY_DIGEST]
        update_mapping = {name: name for name in entity.mutable} | (
            {entity.touched: "loaded_at"} if entity.touched else {}
        )
        assignments = ", ".join(
            f'"{target}" = sent."{source}"' for target, source in update_mapping.items()
        )
        with self._staged(changes, entity, "loaded_at") as staging_table:
            statement = f"""
                MERGE INTO {entity.table} kept USING {staging_table} sent ON kept."{_KEY_DIGEST}" = sent."{_KEY_DIGEST}"
                WHEN MATCHED THEN UPDATE SET {assignments}
                WHEN NOT MATCHED THEN INSERT ({_format_column_list(columns)}) VALUES ({_format_column_list(columns, "sent.")})
            """
            self._transact(changes.sparkSession, statement)

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Read the entity's table in parallel, range-partitioned on `created_at`."""
        bounds_query = f'SELECT min("created_at") AS low, max("created_at") AS high FROM {entity.table}'
        bounds = self._query(spark, bounds_query)
        lower_bound, upper_bound = bounds.select(
            *(F.col(name).cast("string") for name in bounds.columns)
        ).first()
        reader = spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn="created_at",
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.jdbc(self.url, entity.table, properties=self.properties).select(
            *entity.columns
        )

    def _query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.read.jdbc(self.url, f"({sql}) answer", properties=self.properties)

    @contextmanager
    def _staged(self, rows: DataFrame, entity: Entity, *extra: str) -> Iterator[str]:
        """Write `rows` to a new staging table, yield its name, and drop it on exit.

        Each task commits independently, so losing an executor just after its commit produces duplicate rows.
        A row count check detects this and the write is retried.
        """
        spark = rows.sparkSession
        expected_count = rows.count()
        staging_table = f"{entity.table}_{uuid.uuid4().hex}"
        key_columns = (
            F.unix_micros(name) if entity.field(name).kind == TIMESTAMP else F.col(name)
            for name in entity.keys
        )
        digest = F.sha2(
            F.to_json(F.array(*(column.cast("string") for column in key_columns))), 256
        )
        writer = rows.select(
            *entity.columns, *extra, digest.alias(_KEY_DIGEST)
        ).write.options(
            batchsize=_JDBC_BATCH_SIZE,
            numPartitions=self.connections,
            createTableColumnTypes=f"{_KEY_DIGEST} CHAR(64)",
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, staging_table, properties=self.properties)
            try:
                (written_count,) = self._query(
                    spark, f"SELECT count(*) AS n FROM {staging_table}"
                ).first()
                if written_count == expected_count:
                    yield staging_table
                    return
            finally:
                self._transact(spark, f"DROP TABLE {staging_table}")
            logger.warning(
                "%s held %d rows instead of %d",
                staging_table,
                written_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not stage {entity.table} in {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)


def _format_column_list(columns: list[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in columns)


def _embedded_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}.url to a database that all executors can reach"
        )
    # Derby treats a path starting with "//" as a network address; `uri` normalizes "file:///" to a single slash.
    folder = Folder.scratch(spark, "database").uri().removeprefix("file:")
    # Derby would otherwise write its log to the working directory.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/dashboards;create=true"
