"""Table monitors match the reference SQL on the store's final tables, regardless of intermediate corrections."""

import random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from spyhop import jobs
from spyhop.entities import MARKETS, TRADES
from spyhop.sources.tables import Store
from spyhop.streaming import table_monitors
from spyhop.streaming.runtime import run_repeatedly
from tests.support.rows import (
    assert_same_rows,
    time_at,
    write_landing_file,
    make_market,
    page,
    collect_rows,
    run_reference_sql,
    make_trade,
    make_trade_record,
    collect_values,
    write_tables,
)

MONITORS = {
    "position": (
        "stream_whale_positions",
        {"slug": "market_slug", "amount": "user_position_volume"},
    ),
    "burst": ("stream_order_bursts", {"amount": "burst_value"}),
    "gap": ("stream_arbitrage_windows", {"amount": "gap"}),
}


def assert_findings_match_store(spark, findings_df, store_dir, snapshot_dir):
    store = Store(spark, store_dir, store_dir)
    data_dir = write_tables(
        snapshot_dir,
        trades=collect_rows(store.read(TRADES)),
        markets=collect_rows(store.read(MARKETS)),
    )
    expected = [
        {name: row.get(column_mapping.get(name, name)) for name in findings_df.columns}
        | {"monitor": monitor}
        for monitor, (job, column_mapping) in MONITORS.items()
        for row in run_reference_sql(job, data_dir)
    ]
    assert {row["monitor"] for row in expected} == MONITORS.keys()
    assert_same_rows(findings_df, expected)


def test_sample_feed_findings_match_store(spark, samples, tmp_path):
    findings_df = jobs.stream_load_and_monitor(
        spark, samples / "sf0.01", store_dir=tmp_path / "store"
    )
    assert_findings_match_store(
        spark, findings_df, tmp_path / "store", tmp_path / "final"
    )


def test_findings_match_store_after_corrections_late_data_and_crash(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)

    def make_record(step, wallet):
        """Build a random trade record. Steps are 20 minutes apart so that an unpriced trade splits a burst."""
        market_fields = {
            "slug": rng.choice("mmmmmmmmmn" if wallet == "w" else "m"),
            "outcomeIndex": int(wallet == "w"),
        }
        value_fields = {
            "size": rng.choice([None, 3, 9] if wallet == "w" else [2]),
            "price": rng.choice([0.3, 0.6]),
        }
        return make_trade_record(
            proxyWallet=wallet,
            timestamp=int(time_at(1200 * step).timestamp()),
            **market_fields,
            **value_fields
        )

    def ingest_pages(*pages):
        pages_dir = write_landing_file(tmp_path / "landing", "feed_pages", list(pages))
        return jobs.stream_load_and_monitor(
            spark, data_dir, pages_dir=pages_dir, store_dir=tmp_path / "store"
        )

    def crash(*_):
        raise ConnectionError("stopped for the test")

    existing_trades = [make_trade(proxy_wallet="early", slug="n", size=500)]
    data_dir = write_tables(
        tmp_path / "data",
        trades=existing_trades,
        markets=[make_market(volume_num=1000)],
    )
    ingest_pages(
        page(
            [make_record(step, wallet) for step in range(300) for wallet in "vw"],
            fetched_at=time_at(20),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table_monitors, "refresh_bursts", crash)
        ingest_pages(
            page(
                [make_record(step, "w") for step in rng.sample(range(300), 30)],
                fetched_at=time_at(10),
            )
        )
    corrections = [make_record(step, "w") for step in rng.sample(range(300), 30)] + [
        make_record(40, "v") | {"price": None}
    ]
    late_market = {
        "id": "late",
        "createdAt": "2025-01-01",
        "slug": "n",
        "volumeNum": 100,
    }
    findings_df = ingest_pages(
        page(corrections, fetched_at=time_at(30)), page([late_market], entity="markets")
    )

    assert_findings_match_store(
        spark, findings_df, tmp_path / "store", tmp_path / "final"
    )


def test_monitors_reflect_batch_loads(spark, tmp_path):
    data_dir = write_tables(tmp_path, markets=[make_market(volume_num=1000)])

    def ingest_and_run_monitors(size, fetched_at):
        records = [
            make_trade_record(
                transactionHash=n, outcomeIndex=n, size=(10, size)[n], price=0.4
            )
            for n in (0, 1)
        ]
        pages_dir = write_landing_file(
            tmp_path / "landing", "feed_pages", [page(records, fetched_at=fetched_at)]
        )
        jobs.ingest_trades(spark, data_dir, pages_dir=pages_dir, store_dir=data_dir)
        return [
            collect_values(
                getattr(jobs, job)(spark, data_dir, store_dir=data_dir),
                column_mapping["amount"],
            )
            for job, column_mapping in MONITORS.values()
        ]

    assert ingest_and_run_monitors(40, time_at(1)) == [[20], [20], [pytest.approx(0.2)]]
    assert ingest_and_run_monitors(None, time_at(2)) == [[], [], []]


def test_follow_mode_refreshes_until_stopped(spark):
    refresh = Mock(side_effect=[None, ConnectionError("stopped for the test")])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_repeatedly(spark, refresh, follow=True)
    assert refresh.call_count == 2
