"""Streaming jobs match the batch result regardless of input batching, ordering, duplicates or failures."""

import random
import shutil
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from spyhop import jobs
from spyhop.entities import ENTITIES, TRADES
from spyhop.sources.keyed_table import COMPACTION_SETTING, KeyedTable
from spyhop.sources.tables import Store
from tests.support import naive_feed
from tests.support.naive_feed import get_primary_key, compute_trade_value
from tests.support.rows import (
    assert_same_rows,
    time_at,
    write_landing_file,
    load,
    make_market,
    page,
    collect_rows,
    run_reference_sql,
    make_trade,
    make_trade_record,
    collect_values,
    write_tables,
)

SOURCE_OPTIONS = {"feed_pages": "pages_dir", "trades": "trades_dir"}


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the landing directory and run the job on all available input, reusing the same store."""

    def run(job, data_dir, table, rows):
        source_options = {
            SOURCE_OPTIONS[table]: write_landing_file(tmp_path / "landing", table, rows)
        }
        return job(spark, data_dir, store_dir=tmp_path / "store", **source_options)

    return run


@pytest.fixture
def deliver_roughly(deliver, monkeypatch, sql_settings):
    """Deliver a table in three shuffled batches. The second batch fails once, after its write and compaction."""
    sql_settings({COMPACTION_SETTING: "2"})
    original_append = KeyedTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise ConnectionError("stopped for the test")

    def run(job, data_dir, table):
        rows = load(data_dir, table)
        random.Random(5).shuffle(rows)
        deliver(job, data_dir, table, rows[0::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(KeyedTable, "append", append_and_crash)
            deliver(job, data_dir, table, rows[1::3])
        return deliver(job, data_dir, table, rows[2::3])

    return run


def get_expected_stream_records(data_dir, entity=TRADES):
    return naive_feed.get_valid_rows(
        load(data_dir, "feed_pages"), entity, stop_at_end=False
    )


def build_expected_stream_table(data_dir, entity=TRADES):
    return naive_feed.upsert_records(
        load(data_dir, entity.table),
        get_expected_stream_records(data_dir, entity),
        entity,
    )


def test_trade_stream_in_one_batch(spark, data_dir):
    assert_same_rows(
        jobs.stream_ingest_trades(spark, data_dir),
        build_expected_stream_table(data_dir),
    )


def test_all_feeds_stream_matches_reference(spark, data_dir, deliver_roughly, tmp_path):
    summary_df = deliver_roughly(jobs.stream_ingest_all_feeds, data_dir, "feed_pages")

    expected = naive_feed.build_load_summary(data_dir, stop_at_end=False)
    for row in expected:
        row["pages"] -= row.pop("failed_pages") + row.pop("past_end_pages")
    assert_same_rows(summary_df, expected)
    jobs.compact_store(spark, tmp_path / "store")
    for entity in ENTITIES:
        assert_same_rows(
            Store(spark, tmp_path, tmp_path / "store").read(entity),
            build_expected_stream_table(data_dir, entity),
        )


def test_whale_alerts(data_dir, deliver_roughly):
    existing_trades = load(data_dir, "trades")
    existing_keys = {get_primary_key(row, TRADES) for row in existing_trades}
    thresholds = naive_feed.compute_whale_thresholds(existing_trades)
    qualifying_values = defaultdict(set)
    for row in get_expected_stream_records(data_dir):
        value = compute_trade_value(row)
        threshold = thresholds.get(row["slug"])
        if (
            get_primary_key(row, TRADES) not in existing_keys
            and None not in (value, threshold)
            and value > threshold
        ):
            qualifying_values[get_primary_key(row, TRADES), row["slug"]].add(
                float(value)
            )

    alerts = collect_rows(
        deliver_roughly(jobs.stream_whale_alerts, data_dir, "feed_pages")
    )

    assert sorted(
        (get_primary_key(row, TRADES), row["slug"]) for row in alerts
    ) == sorted(qualifying_values)
    for row in alerts:
        assert (
            row["trade_value"]
            in qualifying_values[get_primary_key(row, TRADES), row["slug"]]
        )
        assert row["market_whale_threshold"] == pytest.approx(
            float(thresholds[row["slug"]])
        )


def test_hourly_volume(data_dir, deliver_roughly):
    values_by_market_hour = defaultdict(list)
    for row in naive_feed.upsert_records(
        [], get_expected_stream_records(data_dir), TRADES
    ):
        if row["slug"] is not None and compute_trade_value(row) is not None:
            values_by_market_hour[
                row["slug"], row["trade_time"].replace(minute=0, second=0)
            ].append(compute_trade_value(row))
    expected = [
        {"slug": slug, "hour_start": hour, "trades": len(values)}
        | {"traded_value": float(sum(values)), "largest_value": float(max(values))}
        for (slug, hour), values in values_by_market_hour.items()
    ]
    assert_same_rows(
        deliver_roughly(jobs.stream_hourly_volume, data_dir, "feed_pages"), expected
    )


def test_late_arriving_first_version_moves_trade_to_original_market(deliver, tmp_path):
    def run_hourly_volume(record, fetched_at):
        pages = [page([record], fetched_at=fetched_at)]
        return collect_values(
            deliver(jobs.stream_hourly_volume, tmp_path, "feed_pages", pages),
            "slug",
            "largest_value",
        )

    assert run_hourly_volume(
        make_trade_record(slug="renamed", size=10), time_at(60)
    ) == [("renamed", 5)]
    assert run_hourly_volume(
        make_trade_record(slug="original", size=90), time_at(30)
    ) == [("original", 5)]
    assert run_hourly_volume(make_trade_record(size=None), time_at(90)) == []


@pytest.mark.parametrize(
    "name",
    ["stream_whale_positions", "stream_order_bursts", "stream_arbitrage_windows"],
)
def test_trade_monitors_match_reference_sql(awkward_dir, deliver_roughly, name):
    assert_same_rows(
        deliver_roughly(getattr(jobs, name), awkward_dir, "trades"),
        run_reference_sql(name, awkward_dir),
    )


def test_position_is_removed_when_it_no_longer_exceeds_threshold(deliver, tmp_path):
    data_dir = write_tables(tmp_path / "data", markets=[make_market(volume_num=1000)])

    def run_whale_positions(size):
        positions_df = deliver(
            jobs.stream_whale_positions,
            data_dir,
            "trades",
            [make_trade(size=size, side=None)],
        )
        return collect_values(positions_df, "user_position_volume")

    assert [run_whale_positions(size) for size in (30, -10)] == [[15], []]


def test_aggregation_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path
):
    jobs.stream_arbitrage_windows(
        spark, write_tables(tmp_path, trades=[make_trade()]), store_dir=tmp_path
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/arbitrage_windows/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.stream_hourly_volume(spark, tmp_path)


def test_late_trade_merges_two_bursts_across_midnight(deliver, tmp_path):
    midnight = 12 * 3600

    def run_order_bursts(*offsets_seconds):
        trades = [
            make_trade(trade_time=time_at(midnight + offset))
            for offset in offsets_seconds
        ]
        bursts_df = deliver(jobs.stream_order_bursts, tmp_path, "trades", trades)
        return sorted(collect_values(bursts_df, "burst_start", "burst_end", "trades"))

    assert len(run_order_bursts(-1900, -1700, 1900, 2000)) == 2
    assert run_order_bursts(100) == [
        (time_at(midnight - 1900), time_at(midnight + 2000), 5)
    ]


def test_follow_mode_ingests_new_pages_until_stopped(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 90
        while not (tmp_path / f"checkpoints/load_trades/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    pages_dir = write_landing_file(
        tmp_path / "landing", "feed_pages", [page([make_trade_record(size=1)])]
    )
    with ThreadPoolExecutor(1) as pool:
        options = {"pages_dir": pages_dir, "store_dir": tmp_path, "follow": True}
        future = pool.submit(jobs.stream_ingest_trades, spark, tmp_path, **options)
        try:
            wait_for_batch(0)
            write_landing_file(
                tmp_path / "landing", "feed_pages", [page([make_trade_record(size=2)])]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_values(future.result(), "size") == [2]


def test_store_without_checkpoints_reloads_all_data_or_raises(spark, tmp_path):
    def run_jobs(store_dir):
        options = {"pages_dir": tmp_path / "landing", "store_dir": store_dir}
        yield jobs.stream_ingest_trades(spark, tmp_path, **options).count()
        yield jobs.stream_hourly_volume(spark, tmp_path, **options).count()

    write_landing_file(
        tmp_path / "landing", "feed_pages", [page([make_trade_record()])]
    )
    assert list(run_jobs(tmp_path / "store")) == [1, 1]
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    write_landing_file(
        tmp_path / "landing",
        "feed_pages",
        [page([make_trade_record(transactionHash="other")])],
    )

    copied_store_counts = run_jobs(tmp_path / "copy")
    assert next(copied_store_counts) == 2
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        next(copied_store_counts)


def test_late_trade_reads_only_nearby_partitions_and_updates_multi_day_burst(
    deliver, tmp_path, monkeypatch
):
    deliver(
        jobs.stream_order_bursts,
        tmp_path,
        "trades",
        [make_trade(trade_time=time_at(1800 * step)) for step in range(480)],
    )
    original_read = KeyedTable.read
    requested_days = []
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table, days=None: requested_days.append(days)
        or original_read(table, days),
    )

    bursts_df = deliver(
        jobs.stream_order_bursts,
        tmp_path,
        "trades",
        [make_trade(trade_time=time_at(60))],
    )

    assert collect_values(bursts_df, "trades") == [481]
    assert requested_days[0] == {"1970-01-01", "2025-03-01", "2025-03-02"}
