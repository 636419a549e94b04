"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from spyhop import jobs
from spyhop.plans.estimates import estimate_active_wallets, estimate_value_percentiles
from tests.support.naive_feed import compute_trade_value
from tests.support.rows import load, collect_rows, collect_values


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_slug = defaultdict(list)
    for row in load(data_dir, "trades"):
        if row["slug"] is not None and compute_trade_value(row) is not None:
            values_by_slug[row["slug"]].append(float(compute_trade_value(row)))

    estimates = collect_rows(jobs.approx_market_thresholds(spark, data_dir))

    assert sorted((row["slug"], row["trades"]) for row in estimates) == sorted(
        (s, len(v)) for s, v in values_by_slug.items()
    )
    for row in estimates:
        sorted_values = sorted(values_by_slug[row["slug"]])
        last_index = row["trades"] - 1
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low = math.floor((quantile - 0.005) * last_index)
            high = math.ceil((quantile + 0.005) * last_index)
            assert sorted_values[low] <= row[column] <= sorted_values[high]


def test_active_wallet_estimates(spark, data_dir):
    wallets_by_event_day = defaultdict(list)
    for row in load(data_dir, "trades"):
        if row["event_slug"] is not None and row["timestamp"] is not None:
            wallets_by_event_day[row["event_slug"], row["trade_time"].date()].append(
                row["proxy_wallet"]
            )

    estimates = collect_rows(jobs.approx_active_wallets(spark, data_dir))

    assert len(estimates) == len(wallets_by_event_day)
    for row in estimates:
        daily_wallets = [
            wallets_by_event_day.get(
                (row["event_slug"], row["trade_date"] - timedelta(days)), []
            )
            for days in range(7)
        ]
        assert row["trades"] == len(daily_wallets[0])
        assert row["day_wallets"] == pytest.approx(len(set(daily_wallets[0])), rel=0.05)
        assert row["week_wallets"] == pytest.approx(
            len(set().union(*daily_wallets)), rel=0.05
        )


def test_estimates_stay_within_bounds_beyond_exact_sketch_capacity(spark):
    trades_df = spark.range(300_000).selectExpr(
        "'m' AS slug",
        "'e' AS event_slug",
        "string(id % 150000) AS proxy_wallet",
        "id * 7919 % 300000 AS size",
        "1 AS price",
        "id AS timestamp",
        "timestamp_seconds(id DIV 100000 * 86400) AS trade_time",
    )
    (percentiles,) = collect_values(
        estimate_value_percentiles(trades_df), "p50", "p90", "p99"
    )
    assert percentiles == pytest.approx((150_000, 270_000, 297_000), abs=1500)
    weekly_wallet_counts = collect_values(
        estimate_active_wallets(trades_df).orderBy("trade_date"), "week_wallets"
    )
    assert weekly_wallet_counts == pytest.approx([100_000, 150_000, 150_000], rel=0.05)
