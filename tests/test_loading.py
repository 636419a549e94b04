"""Test that batch loads produce the same tables as upserting records sequentially."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from spyhop import defaults, jobs
from spyhop.entities import ENTITIES, EVENTS, MARKETS, TRADES
from spyhop.ingest.loading import QUARANTINE
from spyhop.sources.tables import Store, read_trades
from tests.support import naive_feed
from tests.support.rows import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    write_landing_file,
    load,
    make_market,
    page,
    collect_rows,
    make_trade,
    make_trade_record,
    collect_values,
    write_tables,
)


def build_expected_table(data_dir, entity):
    records = naive_feed.get_valid_rows(load(data_dir, "feed_pages"), entity)
    return naive_feed.upsert_records(load(data_dir, entity.table), records, entity)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.feed)
def test_load_matches_sequential_upserts_in_arrival_order(spark, data_dir, entity):
    assert_same_rows(
        getattr(jobs, f"ingest_{entity.feed}")(spark, data_dir),
        build_expected_table(data_dir, entity),
    )


def test_multi_feed_load_populates_all_tables_and_reconciles_record_counts(
    spark, data_dir, tmp_path
):
    summary_df = jobs.ingest_all_feeds(spark, data_dir, store_dir=tmp_path)

    assert_same_rows(summary_df, naive_feed.build_load_summary(data_dir))
    store = Store(spark, tmp_path, tmp_path)
    for entity in ENTITIES:
        assert_same_rows(store.read(entity), build_expected_table(data_dir, entity))
    expected_rejects = sum(
        row["rejected"] + row["failed_pages"]
        for row in naive_feed.build_load_summary(data_dir)
    )
    assert store.table(QUARANTINE).read().count() == expected_rejects


def test_load_can_be_retried_after_failure_between_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = Store.upsert

    def fail_on_events(store, entity, *args):
        if entity is EVENTS:
            raise ConnectionError("stopped for the test")
        original_upsert(store, entity, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "upsert", fail_on_events)
        jobs.ingest_all_feeds(
            spark, awkward_dir, feeds=("trades", "events"), store_dir=tmp_path
        )
    summary = collect_rows(
        jobs.ingest_all_feeds(
            spark, awkward_dir, feeds=("trades", "events"), store_dir=tmp_path
        )
    )

    store = Store(spark, tmp_path, tmp_path)
    for entity in (TRADES, EVENTS):
        assert_same_rows(store.read(entity), build_expected_table(awkward_dir, entity))
    assert store.table(QUARANTINE).read().count() == sum(
        row["rejected"] + row["failed_pages"] for row in summary
    )
    assert not {"markets", "tags"} & {row["entity"] for row in summary}


def test_incremental_load_rewrites_only_affected_partitions(spark, tmp_path):
    existing_trades = [
        make_trade(transaction_hash="tx", size=10, price=0.4),
        make_trade(trade_time=time_at(86_400)),
    ]
    data_dir = write_tables(tmp_path / "data", trades=existing_trades)
    store_dir = tmp_path / "store"
    jobs.ingest_trades(spark, data_dir, store_dir=store_dir)

    pages_dir = write_landing_file(
        tmp_path / "pages",
        "feed_pages",
        [page([make_trade_record(side="SELL", size=None)], fetched_at=time_at(9))],
    )
    jobs.ingest_trades(spark, data_dir, pages_dir=pages_dir, store_dir=store_dir)

    trades_df = read_trades(spark, store_dir).orderBy("trade_time")
    assert collect_values(trades_df, "side", "size", "price", "created_at") == [
        ("BUY", None, Decimal("0.5"), BASE_TIME),
        ("BUY", 1, Decimal("0.5"), time_at(86_400)),
    ]
    assert [path.name for path in store_dir.glob("trades/version=00000002-*/*=*")] == [
        "trade_date=2025-03-01"
    ]


def test_initial_load_supports_missing_table_and_wall_clock_run_time(spark, tmp_path):
    tag = {"id": 7, "createdAt": "2025-03-01"}
    records = [
        tag | {"label": "old", "forceHide": False},
        tag | {"label": "new", "forceHide": True},
    ]
    pages_dir = write_landing_file(
        tmp_path / "pages", "feed_pages", [page(records, entity="tags")]
    )
    started_at = datetime.now(UTC)

    (row,) = collect_rows(
        jobs.ingest_tags(
            spark, tmp_path, pages_dir=pages_dir, store_dir=tmp_path, run_time=None
        )
    )

    assert (row["id"], row["label"], row["force_hide"]) == ("7", "new", False)
    assert started_at <= row["updated_at"] <= datetime.now(UTC)


def test_defaults_fill_missing_keys_but_not_nulls(spark, tmp_path):
    records = [
        {"id": 1},
        {
            "id": 2,
            "active": None,
            "commentsEnabled": None,
            "title": "",
            "subEvents": [],
        },
    ]
    data_dir = write_tables(tmp_path, feed_pages=[page(records, entity="events")])
    events_df = jobs.ingest_events(spark, data_dir).orderBy("id")
    assert collect_values(
        events_df, "title", "active", "comments_enabled", "creation_date", "sub_events"
    ) == [
        ("Event 1", False, True, BASE_TIME, None),
        ("Event 2", None, None, BASE_TIME, None),
    ]


def test_refresh_returns_existing_markets_with_changed_metrics(
    spark, data_dir, tmp_path
):
    refresh_entity = MARKETS.also_overwriting("volume_num", "liquidity")
    refreshed_by_key = {
        naive_feed.get_primary_key(row, MARKETS): row
        for row in build_expected_table(data_dir, refresh_entity)
    }
    expected = []
    for old in load(data_dir, "markets"):
        new = refreshed_by_key[naive_feed.get_primary_key(old, MARKETS)]
        metrics = {
            f"{prefix}_{name}": row[name]
            for name in ("volume_num", "liquidity")
            for prefix, row in (("old", old), ("new", new))
        }
        if (old["volume_num"], old["liquidity"]) != (
            new["volume_num"],
            new["liquidity"],
        ):
            expected.append(
                {name: old[name] for name in (*MARKETS.keys, "market_slug")} | metrics
            )

    assert_same_rows(
        jobs.refresh_market_volumes(spark, data_dir, store_dir=tmp_path), expected
    )
    assert jobs.refresh_market_volumes(spark, data_dir, store_dir=tmp_path).isEmpty()


def test_regular_load_preserves_existing_volume(spark, tmp_path):
    incoming_record = {
        "id": "m1",
        "createdAt": "2025-03-01T14:00:00+02:00",
        "closed": True,
        "volumeNum": 900,
    }
    existing_market = make_market(market_id="m1", active=True, volume_num=100)
    data_dir = write_tables(
        tmp_path,
        markets=[existing_market],
        feed_pages=[page([incoming_record], entity="markets")],
    )
    markets_df = jobs.ingest_markets(spark, data_dir)
    assert collect_values(
        markets_df, "active", "closed", "volume_num", "updated_at"
    ) == [(False, True, 100, defaults.RUN_TIME)]


def test_primary_key_cannot_be_made_mutable():
    with pytest.raises(ValueError, match="market_id"):
        MARKETS.also_overwriting("market_id")


@pytest.mark.parametrize(
    ("combined", "report", "options"),
    [
        (jobs.feed_to_whale_trades, jobs.whale_trades, {}),
        (jobs.feed_to_whale_positions, jobs.whale_positions, {"min_share_percent": 10}),
    ],
)
def test_end_to_end_job_matches_report_on_loaded_tables(
    spark, data_dir, tmp_path, combined, report, options
):
    loaded_dir = write_tables(
        tmp_path,
        trades=build_expected_table(data_dir, TRADES),
        markets=build_expected_table(data_dir, MARKETS),
    )
    expected_df = report(
        spark,
        loaded_dir,
        start=datetime(2025, 3, 25),
        end=datetime(2025, 4, 15),
        **options,
    )
    assert_same_rows(combined(spark, data_dir), collect_rows(expected_df))


def test_redelivery_is_noop_and_late_trade_only_appends_a_file(spark, tmp_path):
    def ingest_and_list_files(**overrides):
        pages_dir = write_landing_file(
            tmp_path / "pages", "feed_pages", [page([make_trade_record(**overrides)])]
        )
        return set(
            jobs.ingest_trades(
                spark, tmp_path, pages_dir=pages_dir, store_dir=tmp_path
            ).inputFiles()
        )

    initial_files = ingest_and_list_files()
    assert ingest_and_list_files(side="SELL") == initial_files
    (added_file,) = ingest_and_list_files(transactionHash="late") ^ initial_files
    assert collect_values(spark.read.parquet(added_file), "transaction_hash") == [
        "late"
    ]
    assert not ingest_and_list_files(size=7) & {*initial_files, added_file}
    assert sorted(
        collect_values(read_trades(spark, tmp_path), "transaction_hash", "size")
    ) == [("late", 1), ("tx", 7)]
