"""Tests that jobs minimize shuffles and writes of a large trades table, even with automatic broadcast joins disabled."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spyhop import jobs
from spyhop.entities import ENTITIES, TRADES
from spyhop.functions.times import DAY
from spyhop.ingest import derived
from spyhop.operators import joins, upsert
from spyhop.sources.csv_files import TRADE_CSV_LAYOUT, write_csv
from spyhop.sources.pages import classify_pages, parse_pages
from spyhop.sources.tables import Store, read_pages, read_trades
from spyhop.streaming import findings
from tests.support.rows import (
    time_at,
    make_event,
    make_market,
    page,
    collect_rows,
    make_trade,
    make_trade_record,
    collect_values,
    write_tables,
)

STORED_ROW_COUNT = 2000


class WriteRecorder:
    """Records the query plan of every Parquet write and the maximum row count of any single write."""

    def __init__(self):
        self.plans, self.most_rows = [], 0

    def shuffles(self, result, *columns):
        """Return the input columns of each shuffle that includes all `columns`, in the recorded writes or `result`."""
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)",
            "".join([*self.plans, get_formatted_plan(result)]),
        )
        return [
            names
            for line in inputs
            if (names := set(re.findall(r"(\w+)#", line))) >= set(columns)
        ]


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def writes(monkeypatch, sql_settings):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    recorder = WriteRecorder()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, location):
        recorder.plans.append(get_formatted_plan(writer._df))
        original_parquet(writer, location)
        fragments = pq.ParquetDataset(location, partitioning=None).fragments
        recorder.most_rows = max(
            recorder.most_rows, sum(fragment.count_rows() for fragment in fragments)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorder


@pytest.fixture
def tables(tmp_path):
    """Write two days of small trades and a feed page that updates one to a large size and inserts a new large trade."""
    existing_trades = [
        make_trade(
            transaction_hash=f"t{n}", trade_time=time_at(n % 2 * DAY), event_slug="e"
        )
        for n in range(STORED_ROW_COUNT)
    ]
    sizes = {"t0": 100, "new": 200}
    feed_page = page(
        [
            make_trade_record(transactionHash=tx_hash, size=size, outcome="Yes")
            for tx_hash, size in sizes.items()
        ]
    )
    dimension_tables = {
        "markets": [make_market(volume_num=10)],
        "market_events": [make_event(slug="e", category="Politics")],
    }
    return write_tables(
        tmp_path / "data",
        trades=existing_trades,
        feed_pages=[feed_page],
        **dimension_tables,
    )


@pytest.fixture
def mostly_new(tmp_path):
    """Write a feed page that inserts 90 trades, then updates one of them and the only existing trade."""
    sizes = [*((f"new{n}", 2) for n in range(90)), ("new0", 3), ("old", 4)]
    feed_page = page(
        [
            make_trade_record(transactionHash=tx_hash, size=size)
            for tx_hash, size in sizes
        ]
    )
    return write_tables(
        tmp_path / "data",
        trades=[make_trade(transaction_hash="old")],
        feed_pages=[feed_page],
    )


@pytest.fixture
def folded(monkeypatch):
    """Record the input row count of each `fold_arrivals` call, forcing duplicate key detection even on small loads."""
    counts, original_merge = [], upsert.fold_arrivals

    def merge_spy(df, entity):
        counts.append(df.count())
        return original_merge(df, entity)

    monkeypatch.setattr(joins, "_FEW_ROWS", 0, raising=False)
    monkeypatch.setattr(upsert, "fold_arrivals", merge_spy)
    monkeypatch.setattr("spyhop.sources.tables.fold_arrivals", merge_spy)
    return counts


@pytest.mark.parametrize(("max_bitmaps", "most_foreign"), [(100, 1_000), (1, 30_000)])
def test_split_by_keys_has_no_false_negatives(
    spark, monkeypatch, max_bitmaps, most_foreign
):
    monkeypatch.setattr(joins, "_MAX_BITMAPS", max_bitmaps)
    df = spark.range(50_000).selectExpr("id", "nullif(string(id), '0') AS key")
    splits = joins.split_by_keys(df, df.filter("id % 5 = 0"), ["key"])
    unmatched_ids, candidate_ids = (
        collect_values(split_df, "id") for split_df in splits
    )
    assert sorted(unmatched_ids + candidate_ids) == list(range(50_000))
    assert all(row_id % 5 for row_id in unmatched_ids)
    assert len(candidate_ids) - 10_000 < most_foreign


def test_load_does_not_shuffle_unchanged_trades(spark, tables, writes):
    result = jobs.ingest_trades(spark, tables)
    assert sorted(collect_values(result, "size")) == [1] * (STORED_ROW_COUNT - 1) + [
        100,
        200,
    ]
    assert not writes.shuffles(result, "bio")


@pytest.mark.parametrize(("rows", "files"), [(STORED_ROW_COUNT, 4), (40, 2)])
def test_table_copy_defers_compaction_only_for_large_files(
    spark, tables, tmp_path, sql_settings, rows, files
):
    sql_settings({"spark.sql.files.minPartitionNum": "2"})
    read_trades(spark, tables).limit(rows).repartition(2).write.parquet(
        str(tmp_path / "trades.parquet")
    )
    table = Store(spark, tmp_path).entity_table(TRADES)
    assert len(table.read().inputFiles()) == files
    table.compact()
    assert (len(table.read().inputFiles()), table.read().count()) == (2, rows)


def test_streaming_load_does_not_shuffle_unchanged_trades(spark, tables, writes):
    result = jobs.stream_ingest_trades(spark, tables)
    assert sorted(collect_values(result, "size")) == [1] * (STORED_ROW_COUNT - 1) + [
        100,
        200,
    ]
    assert not writes.shuffles(result, "bio")


def test_initial_monitor_refresh_skips_change_lookup(spark, tables, writes):
    result = jobs.stream_load_and_monitor(spark, tables)
    assert sorted(collect_values(result, "monitor", "trades")) == [
        ("burst", 1000),
        ("burst", 1001),
        ("position", 2001),
    ]
    assert not writes.shuffles(result, "size", "price")
    assert not [plan for plan in writes.plans if "is_listed" in plan and "bio#" in plan]


def test_adjacent_trades_across_midnight_are_not_isolated(spark, tmp_path):
    times = [time_at(DAY / 2 - 1800), time_at(DAY / 2), time_at(5 * DAY)]
    trades_df = read_trades(
        spark,
        write_tables(tmp_path, trades=[make_trade(trade_time=time) for time in times]),
    )
    assert (
        sorted(
            collect_values(findings.drop_isolated_trades(trades_df, 1800), "trade_time")
        )
        == times[:2]
    )


def test_diff_detects_microsecond_and_null_to_empty_changes(spark):
    before_df, after_df = (
        spark.createDataFrame(rows, "id string, title string, last_seen timestamp")
        for rows in (
            [("a", None, time_at()), ("b", "", time_at()), (None, "", None)],
            [("a", "", time_at()), ("b", "", time_at(0.000001)), (None, "", None)],
        )
    )
    (counts,) = collect_rows(
        derived._count_differences("latest_event_snapshots", before_df, after_df)
    )
    assert (counts["added"], counts["removed"], counts["changed"]) == (0, 0, 2)


def test_position_report_after_load_does_not_shuffle_full_trade_rows(
    spark, tables, writes
):
    result = jobs.feed_to_whale_positions(spark, tables, start=time_at(), end=time_at())
    assert collect_values(result, "user_position_volume") == [649.5]
    assert not writes.shuffles(result, "bio")


def test_trade_report_after_load_does_not_shuffle_full_trade_rows(
    spark, tables, writes
):
    result = jobs.feed_to_whale_trades(spark, tables, start=time_at(), end=time_at())
    assert sorted(collect_values(result, "trade_value")) == [50, 100]
    assert not writes.shuffles(result, "bio")


def test_status_changes_write_only_affected_trades(spark, tables, writes):
    result = jobs.whale_status_changes(spark, tables)
    assert sorted(collect_values(result, "transaction_hash", "whale_change")) == [
        ("new", "gained"),
        ("t0", "gained"),
    ]
    assert writes.most_rows < STORED_ROW_COUNT / 10


def test_streaming_load_summary_reads_only_key_columns(spark, tables, writes):
    result = jobs.stream_ingest_all_feeds(spark, tables)
    assert collect_values(result, "inserted", "updated", "table_rows") == [
        (1, 1, STORED_ROW_COUNT + 1)
    ]
    assert "bio#" not in get_formatted_plan(result)
    assert not writes.shuffles(result, "bio")


def test_backfill_shuffles_only_exported_trades(spark, tables, tmp_path, writes):
    write_csv(
        read_trades(spark, tables).filter("transaction_hash = 't0'"),
        str(tmp_path / "csv"),
        TRADE_CSV_LAYOUT,
    )
    result = jobs.backfill_from_exports(spark, tables, csv_dir=tmp_path / "csv")
    assert len(writes.shuffles(result, "bio")) == 1
    assert get_formatted_plan(result).count("BroadcastHashJoin LeftSemi") == 2
    assert collect_values(result, "transaction_hash", "was_stored", "records") == [
        ("t0", True, 1)
    ]


def test_backtest_does_not_shuffle_raw_quotes(spark, tmp_path, writes):
    rows = [make_trade(), make_trade(trade_time=time_at(DAY), size=100)]
    rows += [
        make_trade(trade_time=time_at(DAY + 1), price=price)
        for price in (0.25, 0.125, 0.375)
    ]
    result = jobs.whale_copy_backtest(spark, write_tables(tmp_path, trades=rows))
    assert collect_values(result, "entry_price", "status") == [(0.25, "open")]
    assert all(
        "trade_value" in columns
        for columns in writes.shuffles(result, "transaction_hash", "price")
    )


def test_table_copy_does_not_sort_trades(spark, tables, writes):
    assert Store(spark, tables).entity_table(TRADES).read().count() == STORED_ROW_COUNT
    (plan,) = writes.plans
    assert ") Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_table_copy_keeps_all_trades_when_partitions_exceed_writer_limit(
    spark, tmp_path
):
    template_df = read_trades(
        spark, write_tables(tmp_path / "one", trades=[make_trade()])
    ).drop("trade_time")
    times_df = spark.range(24_000).selectExpr(
        f"timestamp_seconds(id % 40 * {DAY} + id) AS trade_time"
    )
    times_df.crossJoin(template_df).coalesce(1).write.parquet(
        str(tmp_path / "trades.parquet")
    )
    copied_df = Store(spark, tmp_path).entity_table(TRADES).scan()
    assert (
        collect_values(copied_df.groupBy("trade_date").count(), "count") == [600] * 40
    )
    assert ["copied" in file for file in copied_df.inputFiles()] == [True] * 40


def test_parsed_pages_are_written_compressed_in_small_row_groups(spark, tables):
    pages_df = (
        read_pages(spark, tables)
        .drop("page_id")
        .selectExpr("*", "explode(sequence(1L, 600L)) AS page_id")
    )
    (file,) = parse_pages(pages_df).inputFiles()
    metadata = pq.read_metadata(urlparse(file).path)
    row_groups = [metadata.row_group(index) for index in range(metadata.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [256, 256, 88]
    assert row_groups[0].column(0).compression == "ZSTD"


def test_streaming_load_merges_only_duplicate_keys(spark, mostly_new, folded):
    assert sorted(
        collect_values(jobs.stream_ingest_trades(spark, mostly_new), "size")
    ) == [2] * 89 + [3, 4]
    assert folded == [4]


def test_pending_changes_read_the_same_when_unique_keys_skip_merge(
    spark, awkward_dir, tmp_path, monkeypatch
):
    jobs.stream_ingest_all_feeds(spark, awkward_dir, store_dir=tmp_path)
    store = Store(spark, awkward_dir, tmp_path)

    def collect_tables():
        return [
            sorted(store.entity_table(entity).scan().toJSON().collect())
            for entity in ENTITIES
        ]

    fully_merged = collect_tables()
    monkeypatch.setattr(joins, "_FEW_ROWS", 0)
    assert collect_tables() == fully_merged


def test_load_merges_only_duplicate_keys(spark, mostly_new, folded):
    assert sorted(collect_values(jobs.ingest_trades(spark, mostly_new), "size")) == [
        2
    ] * 89 + [3, 4]
    assert folded == [4]


@pytest.mark.parametrize("load", [jobs.ingest_trades, jobs.ingest_markets])
def test_load_result_is_unchanged_when_unique_keys_skip_merge(
    spark, awkward_dir, monkeypatch, load
):
    fully_merged = sorted(load(spark, awkward_dir).toJSON().collect())
    monkeypatch.setattr(joins, "_FEW_ROWS", 0)
    assert sorted(load(spark, awkward_dir).toJSON().collect()) == fully_merged


def test_position_report_looks_up_names_without_shuffling_trades(
    spark, tmp_path, writes
):
    existing_trades = [
        make_trade(size=100, name="first"),
        make_trade(proxy_wallet="minnow", name="other"),
    ]
    feed_page = page(
        [
            make_trade_record(
                proxyWallet=existing_trades[0]["proxy_wallet"],
                timestamp=int(time_at(DAY).timestamp()),
                name="new",
            )
        ]
    )
    data_dir = write_tables(
        tmp_path,
        trades=existing_trades,
        feed_pages=[feed_page],
        markets=[make_market(volume_num=10)],
    )
    result = jobs.feed_to_whale_positions(
        spark, data_dir, start=time_at(), end=time_at()
    )
    assert not WriteRecorder().shuffles(result, "transaction_hash", "pseudonym")
    assert collect_values(result, "name", "user_position_volume") == [("new", 50)]


def test_regular_pages_skip_duplicate_and_end_of_poll_join(
    spark, tmp_path, monkeypatch
):
    pages = [page([make_trade_record()]) for _ in range(20)]
    pages += [
        pages[0],
        page([make_trade_record()], poll_id=pages[1]["poll_id"], page_offset=100),
    ]
    pages_df = read_pages(spark, write_tables(tmp_path, feed_pages=pages))
    join_input_counts = []
    original_join = type(pages_df).join

    def join_spy(df, other, on, how):
        if "records" in df.columns and "fate" in other.columns:
            join_input_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(pages_df), "join", join_spy)
    assert (
        sorted(collect_values(classify_pages(pages_df), "status"))
        == ["past_end"] + ["read"] * 20
    )
    assert join_input_counts == [2]
