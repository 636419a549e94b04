"""Tests for FIFO realized profit and insider case files."""

from collections import Counter, defaultdict, deque

import pytest

from spyhop import jobs
from tests.support.rows import (
    assert_same_rows,
    time_at,
    make_event,
    load,
    make_market,
    collect_rows,
    run_reference_sql,
    make_trade,
    write_tables,
)


def test_realized_profit_matches_fifo_reference(spark, data_dir):
    fills = [
        row
        for row in load(data_dir, "trades")
        if None not in (row["asset"], row["price"], row["timestamp"], row["size"])
        and row["size"] > 0
    ]
    lots = defaultdict(deque)
    sales = defaultdict(Counter)
    for row in sorted(
        fills,
        key=lambda row: (
            row["trade_time"],
            row["transaction_hash"],
            row["condition_id"],
        ),
    ):
        position_key, remaining_shares = (row["proxy_wallet"], row["asset"]), row[
            "size"
        ]
        if row["side"] == "BUY":
            lots[position_key].append((remaining_shares, row["price"]))
        elif row["side"] == "SELL":
            while remaining_shares and lots[position_key]:
                size, cost = lots[position_key].popleft()
                matched_shares = min(size, remaining_shares)
                sales[position_key].update(
                    matched_shares=matched_shares,
                    realized_profit=matched_shares * (row["price"] - cost),
                )
                remaining_shares -= matched_shares
                if size > matched_shares:
                    lots[position_key].appendleft((size - matched_shares, cost))
            sales[position_key].update(unmatched_shares=remaining_shares)

    expected = [
        {"proxy_wallet": position_key[0], "asset": position_key[1]}
        | {
            name: float(totals[name])
            for name in ("matched_shares", "unmatched_shares", "realized_profit")
        }
        | {"open_shares": float(sum(size for size, _ in lots[position_key]))}
        | {"open_cost": float(sum(size * cost for size, cost in lots[position_key]))}
        for position_key, totals in sales.items()
    ]
    assert_same_rows(jobs.realized_profit_fifo(spark, data_dir), expected)


def test_case_file_has_all_sections_for_wallet_buying_before_price_rises(
    spark, tmp_path
):
    trades = []
    for slug in ("vote", "cup"):
        token_fields = {
            "slug": slug,
            "asset": slug,
            "condition_id": slug,
            "event_slug": "finals",
        }
        trades += [
            make_trade(
                proxy_wallet="crowd",
                price=0.2,
                trade_time=time_at(-second),
                **token_fields
            )
            for second in range(1, 30)
        ]
        trades.append(
            make_trade(
                proxy_wallet="seer",
                name="Sam",
                size=1000,
                price=0.2,
                transaction_hash=slug,
                **token_fields
            )
        )
        trades.append(
            make_trade(
                proxy_wallet="helper",
                side="SELL",
                price=0.2,
                transaction_hash=slug,
                **token_fields
            )
        )
        trades.append(
            make_trade(
                proxy_wallet="crowd",
                price=0.9,
                trade_time=time_at(3600),
                **token_fields
            )
        )
    trades.append(
        make_trade(proxy_wallet="third party", slug=None, transaction_hash="cup")
    )
    data_dir = write_tables(
        tmp_path,
        trades=trades,
        markets=[
            make_market(market_slug="vote", question="Who wins?"),
            make_market(market_slug="vote", question="Who wins?"),
        ],
        market_events=[make_event(slug="finals", category="Politics")],
        wallet_reviews=[
            {
                "review_id": 1,
                "proxy_wallet": "seer",
                "reviewed_at": time_at(9000),
                "insider": False,
            }
        ],
    )

    entries = collect_rows(jobs.insider_case_files(spark, data_dir))

    assert {(row["proxy_wallet"], row["name"], row["grounds"]) for row in entries} == {
        ("seer", "Sam", "2 of 2 whale purchases preceded a sharp rise")
    }
    assert Counter(
        (row["section"], row["amount"], row["related_wallet"]) for row in entries
    ) == {
        ("evidence", 700, None): 2,
        ("review", None, None): 1,
        ("timeline", 200, None): 2,
        ("linked_wallet", 400, "helper"): 1,
        ("linked_wallet", 200, "third party"): 1,
        ("profit", 700, None): 2,
    }
    timeline = {
        (row["market_name"], row["category"], row["detail"])
        for row in entries
        if row["section"] == "timeline"
    }
    assert ("Who wins?", "politics", "BUY 1000.0 Yes at 0.2") in timeline


def test_case_files_include_all_suspect_trades_and_profit(spark, data_dir):
    entries = collect_rows(jobs.insider_case_files(spark, data_dir))
    suspect_wallets = {row["proxy_wallet"] for row in entries}
    expected_trade_counts = Counter(
        row["proxy_wallet"]
        for row in load(data_dir, "trades")
        if row["proxy_wallet"] in suspect_wallets
    )
    expected_profit = sum(
        row["profit"]
        for row in run_reference_sql("wallet_profit", data_dir)
        if row["proxy_wallet"] in suspect_wallets
    )

    assert suspect_wallets
    assert (
        Counter(row["proxy_wallet"] for row in entries if row["section"] == "timeline")
        == expected_trade_counts
    )
    assert sum(
        row["amount"] for row in entries if row["section"] == "profit"
    ) == pytest.approx(expected_profit)
