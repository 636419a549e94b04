"""Tests that the CLI exposes every job and its options."""

import pytest

from spyhop import jobs
from spyhop.cli import build_parser, main
from tests.support.rows import load, make_market, make_trade, write_tables


def test_job_runs_with_options_and_saves_its_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trades=[make_trade(size=size) for size in (2, 4, 6)],
        markets=[make_market()],
    )
    options = [
        "--start",
        "2025-03-01",
        "--end",
        "2025-03-01T14:00+02:00",
        "--quantile",
        "0.25",
    ]
    main(
        ["whale_trades", data_dir, *options, "--save", f"{tmp_path}/whales.parquet"],
        spark,
    )
    assert sorted(row["trade_value"] for row in load(tmp_path, "whales")) == [2, 3]


def test_parses_list_flag_and_key_value_options():
    parse = build_parser().parse_args
    assert parse(["whale_share_sweep", "data", "--percents", "3", "30"]).percents == [
        3,
        30,
    ]
    assert parse(["stream_ingest_trades", "data", "--follow"]).follow
    assert parse(["live_feed_poll", "data", "--urls", "tags=/t?at={offset}"]).urls == {
        "tags": "/t?at={offset}"
    }
    assert parse(["ingest_markets", "data"]).run_time is None


@pytest.mark.parametrize("arguments", [[], *([name] for name in jobs.__all__)], ids=str)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--help"])
    assert exc_info.value.code == 0
    assert "usage: spyhop" in capsys.readouterr().out
