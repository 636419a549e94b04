"""Jobs write all columns, even when they return only a subset, and overwrite their output on rerun."""

import pytest

from spyhop import jobs
from tests.support.rows import (
    assert_same_rows,
    time_at,
    make_event,
    load,
    collect_rows,
    make_trade,
    collect_values,
    write_tables,
)


def test_filtered_trades_keep_all_columns_and_are_valid_report_input(spark, tmp_path):
    trades = [
        make_trade(proxy_wallet=name, event_slug=name, bio="kept whole")
        for name in ("coins", "storms", "unheard of")
    ]
    events = [
        make_event(id="1", slug="coins", category="Crypto"),
        make_event(id="2", slug="storms", category=" WEATHER "),
    ]
    data_dir = write_tables(tmp_path / "all", trades=trades, market_events=events)

    jobs.exclude_crypto_sports(
        spark, data_dir, excluded=("Weather",), output_dir=tmp_path / "kept"
    )

    crypto_trade, _, unmatched_trade = load(data_dir, "trades")
    expected = [
        crypto_trade | {"category": "crypto"},
        unmatched_trade | {"category": "unknown"},
    ]
    assert_same_rows(load(tmp_path / "kept", "trades"), expected)
    assert sorted(
        collect_values(jobs.wallet_directory(spark, tmp_path / "kept"), "proxy_wallet")
    ) == ["coins", "unheard of"]


def test_current_events_keep_all_columns_of_latest_snapshot(spark, tmp_path):
    snapshots = [
        make_event(created_at=time_at(0), subtitle="old", ticker="A"),
        make_event(created_at=time_at(60), ticker="B"),
    ]
    data_dir = write_tables(tmp_path, market_events=snapshots)

    jobs.latest_event_snapshots(spark, data_dir, output_dir=tmp_path)

    history_fields = {
        "first_seen": time_at(0),
        "last_seen": time_at(60),
        "snapshots": 2,
    }
    assert_same_rows(
        load(tmp_path, "current_events"),
        [load(data_dir, "market_events")[1] | history_fields],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("latest_event_snapshots", "current_events"),
        ("exclude_crypto_sports", "trades"),
        ("import_trades_csv", "imported_trades"),
        ("paged_feed_scan", "feed_records"),
    ],
)
def test_rerun_overwrites_previous_output(spark, awkward_dir, tmp_path, job, table):
    getattr(jobs, job)(spark, awkward_dir, output_dir=tmp_path)
    assert load(tmp_path, table)
    getattr(jobs, job)(spark, write_tables(tmp_path / "empty"), output_dir=tmp_path)
    assert not load(tmp_path, table)


def test_backtest_totals_aggregate_won_and_lost_copy_trades(spark, samples, tmp_path):
    copy_trades = collect_rows(
        jobs.whale_copy_backtest(spark, samples / "sf0.01", output_dir=tmp_path)
    )
    profits = [row["profit"] for row in copy_trades if row["status"] in ("won", "lost")]
    wins = sum(profit > 0 for profit in profits)
    expected = {
        "stake": len(profits),
        "profit": sum(profits),
        "win_share": wins / len(profits),
    }
    assert load(tmp_path, "copy_totals") == [pytest.approx(expected)]
