"""Test that keyed tables commit atomically, tolerate failed writes, and never require file deletion."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spyhop import jobs
from spyhop.folders import Folder
from spyhop.sources.keyed_table import COMPACTION_SETTING, KeyedTable, TableLayout
from spyhop.sources.versions import TableVersions
from tests.support.rows import time_at, collect_values

BALANCES_LAYOUT = TableLayout(
    name="balances",
    schema="time timestamp, amount bigint",
    keys=("time",),
    fold=lambda df: df.groupBy("time")
    .agg(F.sum("amount").alias("amount"))
    .filter("amount != 0"),
    time_column="time",
    partition_name="day",
)


@pytest.fixture
def amounts(spark):
    """Return a factory that builds a DataFrame from a mapping of day offset to amount."""
    return lambda by_day: spark.createDataFrame(
        [(time_at(day * 86_400), n) for day, n in by_day.items()],
        BALANCES_LAYOUT.schema,
    )


@pytest.fixture
def table(spark, tmp_path, amounts, sql_settings):
    sql_settings({COMPACTION_SETTING: "3"})
    balances = KeyedTable(spark, tmp_path / "store", BALANCES_LAYOUT)
    balances.create(amounts({0: 10, 1: 20}))
    return balances


def collect_amounts(df):
    return collect_values(df.orderBy("time"), "amount")


def test_append_is_immediately_visible_and_ignores_replayed_batch(table, amounts):
    for _ in range(2):
        table.append(amounts({1: 1, 2: 5}), {"stream": 1})
    assert collect_amounts(table.read()) == [10, 21, 5]
    assert collect_amounts(table.read({"2025-03-02"})) == [21]
    assert collect_amounts(table.read(set())) == []


def test_appends_trigger_compaction_at_threshold(table, amounts):
    for batch_id in (0, 1, 2, 2):
        table.append(amounts({1: 1}), {"stream": batch_id})
    assert collect_amounts(table.read()) == [10, 23]
    assert not [path for path in table.read().inputFiles() if "-changes-" in path]


def test_merge_applies_pending_changes_in_other_partitions(table, amounts):
    table.append(amounts({0: 1}), {"stream": 0})
    table.merge(amounts({1: 2}))
    assert collect_amounts(table.read()) == [11, 22]


def test_emptied_partition_stays_empty(table, amounts):
    table.merge(amounts({0: -10}))
    assert collect_amounts(table.read()) == [20]


def test_write_failure_before_commit_leaves_table_unchanged(
    table, amounts, monkeypatch
):
    def fail_commit(*_):
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableVersions, "commit", staticmethod(fail_commit))
        table.merge(amounts({0: 5}))
    assert collect_amounts(table.read()) == [10, 20]
    table.merge(amounts({0: 5}))
    assert collect_amounts(table.read()) == [15, 20]


def test_reads_have_snapshot_isolation(table, amounts):
    snapshot_df = table.read()
    table.merge(amounts({0: 5}))
    assert collect_amounts(snapshot_df) == [10, 20]


def test_table_cannot_be_created_twice(table, amounts):
    with pytest.raises(FileExistsError):
        table.create(amounts({0: 1}))


def test_reads_do_not_depend_on_obsolete_folders(spark, tmp_path, table, amounts):
    for batch_id in range(4):
        table.append(amounts({1: 1}), {"stream": batch_id})
    obsolete_paths = set(
        map(
            Path,
            collect_values(
                jobs.compact_store(spark, tmp_path / "store"), "obsolete_folder"
            ),
        )
    )
    assert sum(map(Path.is_dir, obsolete_paths)) == 4 and all(
        path.exists() for path in obsolete_paths
    )

    def skip_obsolete(parent, names):
        return [name for name in names if Path(parent, name) in obsolete_paths]

    shutil.copytree(tmp_path / "store", tmp_path / "trimmed", ignore=skip_obsolete)
    assert collect_amounts(
        KeyedTable(spark, tmp_path / "trimmed", BALANCES_LAYOUT).read()
    ) == [10, 24]


def test_append_and_read_do_not_list_earlier_versions(table, amounts, monkeypatch):
    monkeypatch.delattr(Folder, "find")
    table.append(amounts({1: 1}), {"stream": 0})
    assert collect_amounts(table.read()) == [10, 21]


@pytest.mark.parametrize("hint", [b"", b"1", b"99"])
def test_resolves_latest_version_despite_incorrect_hint(
    spark, tmp_path, table, amounts, hint
):
    table.append(amounts({1: 1}), {"stream": 0})
    Folder(spark, tmp_path / "store/balances/_commits").write("newest", hint)
    assert table.version() == 2


def test_concurrent_commit_of_same_version_fails(spark, tmp_path):
    first_writer, second_writer = (
        TableVersions(Folder(spark, tmp_path)) for _ in range(2)
    )
    first_writer.commit({}, [], {})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, [], {})
