"""Tests for job execution: scan pruning, skew handling and storage of intermediate results."""

import re
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spyhop import jobs
from spyhop.entities import MARKETS, TAGS, TRADES
from spyhop.folders import Folder, scratch_scope
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, repartition_if_small
from spyhop.sources import database
from spyhop.sources.database import Database
from spyhop.sources.tables import Store, read_tags
from tests.support.rows import assert_same_rows, load, run_reference_sql


def get_executed_plan(df):
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["whale_trades", "whale_positions"])
def test_reports_on_a_store_prune_partitions_and_columns(
    spark, awkward_dir, tmp_path, sql_settings, name
):
    sql_settings({"spark.sql.maxMetadataStringLength": "2000"})
    for entity in (TRADES, MARKETS):
        Store(spark, awkward_dir, tmp_path).entity_table(entity)

    report_df = getattr(jobs, name)(spark, tmp_path)
    plan = get_executed_plan(report_df)

    assert re.search(r"PartitionFilters: \[[^]]*trade_date#\d+ >= 2025-02-01", plan)
    assert "GreaterThanOrEqual(trade_time" in plan
    assert not re.search(r"ReadSchema: .*(bio|description|icon):", plan)
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)
    assert_same_rows(report_df, run_reference_sql(name, awkward_dir))


def test_whale_positions_scan_trades_once_for_sums_and_once_for_names(
    spark, awkward_dir, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(jobs.whale_positions(spark, awkward_dir))
    assert len(re.findall(r"FileScan .*/trades\.parquet", plan)) == 2


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, sql_settings):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key_expr = "IF(id % 3 = 0, 'hot', string(id % 999)) AS key"
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(key_expr, "hash(id) AS value")
    means_df = facts_df.groupBy("key").agg(F.avg("value").alias("mean"))
    above_mean_df = (
        join_lookup(facts_df, means_df, "key")
        .filter("value > mean")
        .groupBy("key")
        .count()
    )
    assert "skew=true" in get_executed_plan(above_mean_df)


def test_repartitions_only_scans_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        materialize(spark.range(0, 1000, 1, num_partitions))
        for num_partitions in (1, 2 * cores)
    )
    assert repartition_if_small(small_df).rdd.getNumPartitions() == cores
    assert repartition_if_small(large_df) is large_df


def test_intermediate_results_are_written_to_checkpoint_dir(
    spark, tmp_path, sql_settings
):
    sql_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    sql_settings({"spark.checkpoint.dir": str(tmp_path)})
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(path.startswith(tmp_path.as_uri()) for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Folder.scratch(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_folder = Folder.scratch(spark, "test")
    with scratch_scope():
        inner_folder = Folder.scratch(spark, "test")
        assert inner_folder.exists()
    assert outer_folder.exists() and not inner_folder.exists()


def test_publish_fails_on_row_count_mismatch(spark, awkward_dir, monkeypatch):
    tags_df = read_tags(spark, awkward_dir)
    monkeypatch.setattr(tags_df, "count", lambda: 1)
    with pytest.raises(RuntimeError, match="market_tags"):
        Database.from_session(spark).publish(tags_df, TAGS)


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_embedded_database_accepts_plain_paths_and_file_uris(
    spark, awkward_dir, tmp_path, sql_settings, prefix
):
    sql_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    sql_settings({"spark.checkpoint.dir": f"{prefix}{tmp_path}"})
    embedded_db = Database.from_session(spark)
    assert not embedded_db.holds(spark, TAGS)
    embedded_db.publish(read_tags(spark, awkward_dir), TAGS)
    assert_same_rows(embedded_db.read(spark, TAGS), load(awkward_dir, "market_tags"))
    assert len(list(tmp_path.glob("spyhop-database-*/dashboards"))) == 1


def test_database_requires_jdbc_url_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda spark: False)
    with pytest.raises(RuntimeError, match="spark.spyhop.jdbc.url"):
        Database.from_session(spark)
