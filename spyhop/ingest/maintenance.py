"""Store maintenance. Run it only while no other job is writing to the store."""

from pyspark.sql import DataFrame, SparkSession

from spyhop.entities import ENTITIES
from spyhop.folders import Folder
from spyhop.ingest.loading import QUARANTINE
from spyhop.sources.keyed_table import KeyedTable
from spyhop.sources.tables import entity_layout
from spyhop.sources.versions import TableVersions


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact streaming appends in the entity and quarantine tables, and list the obsolete folders.

    Nothing is deleted here. New readers no longer need the listed folders, so delete them once the reports
    that were already running have finished.
    """
    for layout in (*map(entity_layout, ENTITIES), QUARANTINE):
        KeyedTable(spark, store_dir, layout).compact()

    store_root = Folder(spark, store_dir)
    tables = sorted({table for table, _ in store_root.find("*/version=*")})
    obsolete_folders = [
        (table, f"{store_root.location}/{table}/{folder}")
        for table in tables
        for folder in TableVersions(store_root / table).obsolete()
    ]
    return spark.createDataFrame(
        obsolete_folders, "table_name string, obsolete_folder string"
    )
