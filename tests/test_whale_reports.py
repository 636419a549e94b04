"""Hand-computed test cases for the whale trades and whale positions reports."""

from datetime import datetime

import pytest

from spyhop import jobs
from tests.support.rows import (
    time_at,
    make_market,
    make_trade,
    collect_values,
    write_tables,
)

REPORT_PERIOD = {"start": time_at(-100), "end": time_at(100)}


def make_trades_with_values(slug, *values, **columns):
    return [
        make_trade(slug=slug, size=2 * value, price=0.5, **columns) for value in values
    ]


def test_whale_trades(spark, tmp_path):
    trades = [
        *make_trades_with_values("interpolated", *range(10, 101, 10)),
        *make_trades_with_values("on a rank", *range(0, 101, 10)),
        *make_trades_with_values("alone", 50),
        *make_trades_with_values("all equal", 50, 50, 50),
        *make_trades_with_values("whale too early", *range(10, 91, 10)),
        *make_trades_with_values("whale too early", 100, trade_time=time_at(-101)),
        *make_trades_with_values("at the start", 10),
        *make_trades_with_values("at the start", 20, trade_time=time_at(-100)),
        make_trade(slug="at the start", price=None),
        *make_trades_with_values("at the end", 10),
        *make_trades_with_values("at the end", 20, trade_time=time_at(100)),
        *make_trades_with_values("listed twice", 10, 20),
    ]
    markets = [
        make_market(market_slug=slug)
        for slug in [*{row["slug"] for row in trades}, "listed twice"]
    ]
    data_dir = write_tables(
        tmp_path,
        trades=trades + make_trades_with_values("unlisted", 10, 20),
        markets=markets,
    )

    report_df = jobs.whale_trades(spark, data_dir, **REPORT_PERIOD)
    actual = collect_values(
        report_df, "market_slug", "trade_value", "market_whale_threshold"
    )

    assert actual[0] == ("at the end", 20, 19)
    assert actual[-1] == ("at the start", 20, 19)
    assert sorted(actual[1:-1]) == [
        ("interpolated", 100, 91),
        ("listed twice", 20, 19),
        ("listed twice", 20, 19),
        ("on a rank", 100, 90),
    ]


def test_quantile_is_configurable_and_naive_datetimes_are_utc(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trades=make_trades_with_values("m", 10, 20, 30, 40),
        markets=[make_market()],
    )
    noon = datetime(2025, 3, 1, 12)
    report_df = jobs.whale_trades(spark, data_dir, start=noon, end=noon, quantile=0.5)
    assert sorted(
        collect_values(report_df, "trade_value", "market_whale_threshold")
    ) == [(30, 25), (40, 25)]


@pytest.mark.parametrize(("percent", "whales"), [(10, 2), (1, 4)])
def test_whale_positions_are_sorted_by_share_descending(
    spark, tmp_path, percent, whales
):
    trades = [
        *make_trades_with_values(
            "coin", 12_500, 12_500, proxy_wallet="w1", side="SELL"
        ),
        *make_trades_with_values("coin", 25_000, 25_000, proxy_wallet="w2"),
        *make_trades_with_values("coin", 75_000, 75_000, proxy_wallet="w1"),
        *make_trades_with_values("rain", 600, 600, proxy_wallet="w1"),
    ]
    markets = [
        make_market(market_slug="rain", volume_num=2000),
        make_market(market_slug="coin", volume_num=500_000),
    ]
    data_dir = write_tables(tmp_path, trades=trades, markets=markets)

    report_df = jobs.whale_positions(
        spark, data_dir, min_share_percent=percent, **REPORT_PERIOD
    )

    expected_ranking = [
        ("w1", "rain", "BUY", 60),
        ("w1", "coin", "BUY", 30),
        ("w2", "coin", "BUY", 10),
        ("w1", "coin", "SELL", 5),
    ]
    assert (
        collect_values(
            report_df,
            "proxy_wallet",
            "market_slug",
            "side",
            "position_market_share_percent",
        )
        == expected_ranking[:whales]
    )


def test_share_comparison_is_exact_and_requires_positive_volume(spark, tmp_path):
    volumes = {
        "exactly": 100,
        "a hair above": 100,
        "triple": 100,
        "zero": 0,
        "negative": -1,
        "unknown": None,
    }
    trades = [
        *(row for slug in volumes for row in make_trades_with_values(slug, 7)),
        *make_trades_with_values("triple", 293),
    ]
    trades.append(make_trade(slug="a hair above", size=0.000001, price=0.000001))
    markets = [
        make_market(market_slug=slug, volume_num=volume)
        for slug, volume in volumes.items()
    ]
    data_dir = write_tables(tmp_path, trades=trades, markets=markets)

    report_df = jobs.whale_positions(
        spark, data_dir, min_share_percent=7, **REPORT_PERIOD
    )

    assert collect_values(report_df, "market_slug") == ["triple", "a hair above"]
    assert collect_values(report_df, "position_market_share_percent")[0] == 300


def test_profile_uses_latest_trade_regardless_of_report_period(spark, tmp_path):
    later_fields = {"trade_time": time_at(5000), "price": None}
    trades = [
        *(
            make_trade(proxy_wallet=wallet, name="old")
            for wallet in ("renamed", "blanked", "tied")
        ),
        make_trade(proxy_wallet="renamed", name="new", **later_fields),
        make_trade(proxy_wallet="blanked", name=None, **later_fields),
        make_trade(
            proxy_wallet="tied",
            name="greater hash",
            transaction_hash="b",
            **later_fields,
        ),
        make_trade(
            proxy_wallet="tied",
            name="smaller hash",
            transaction_hash="a",
            **later_fields,
        ),
    ]
    data_dir = write_tables(
        tmp_path, trades=trades, markets=[make_market(volume_num=1)]
    )
    names_by_wallet = dict(
        collect_values(
            jobs.whale_positions(spark, data_dir, **REPORT_PERIOD),
            "proxy_wallet",
            "name",
        )
    )
    assert names_by_wallet == {
        "renamed": "new",
        "blanked": None,
        "tied": "greater hash",
    }
