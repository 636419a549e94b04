"""Tests that valid JSON with very long numbers or oversized values is preserved. All records are synthetic."""

import json
from decimal import Decimal
from functools import partial

from spyhop import jobs
from spyhop.ingest.loading import QUARANTINE
from spyhop.sources.tables import Store
from tests.support.rows import (
    page,
    collect_rows,
    make_trade_record,
    collect_values,
    write_tables,
)

LONG_DIGITS = "7" * 77
EXTREME_NUMBERS_JSON = f'[{LONG_DIGITS}, -{LONG_DIGITS}, "{LONG_DIGITS}", "a\\": {LONG_DIGITS},", 0.{LONG_DIGITS}, 1e999, 1.2345678901234567891e5, {"9" * 1100}]'

parse_json_exact = partial(json.loads, parse_float=Decimal)


def test_long_numbers_preserve_type_and_precision(spark, tmp_path):
    valid_record = f'{{"id": {LONG_DIGITS}, "subEvents": {EXTREME_NUMBERS_JSON}, "imageOptimized": {{"id":{LONG_DIGITS}}}, "volume": 0.{LONG_DIGITS}}}'
    raw_records = [
        valid_record,
        f'{{"id": 0.{LONG_DIGITS}, "subEvents": {EXTREME_NUMBERS_JSON}}}',
        LONG_DIGITS,
    ]
    invalid_bodies = [
        f"[0{LONG_DIGITS}]",
        f"[{{{LONG_DIGITS}: 1}}]",
        f"[1, {LONG_DIGITS}.]",
    ]
    pages = [
        page(body, entity="events")
        for body in (f"[{', '.join(raw_records)}]", *invalid_bodies)
    ]
    data_dir = write_tables(tmp_path, feed_pages=pages)

    for events_df in (
        jobs.ingest_events(spark, data_dir, store_dir=tmp_path),
        jobs.normalize_events(spark, data_dir),
    ):
        (row,) = collect_rows(events_df)
        assert (row["id"], row["volume"]) == (LONG_DIGITS, Decimal("0.777778"))
        assert (
            parse_json_exact(row["sub_events"]),
            parse_json_exact(row["image_optimized"]),
        ) == (parse_json_exact(EXTREME_NUMBERS_JSON), {"id": int(LONG_DIGITS)})
    unwrapped_records = collect_values(
        jobs.unwrap_pages(spark, data_dir).orderBy("record_pos"), "record"
    )
    assert list(map(parse_json_exact, unwrapped_records)) == list(
        map(parse_json_exact, raw_records)
    )
    quarantine_df = Store(spark, tmp_path, tmp_path).table(QUARANTINE).read()
    payloads = collect_values(quarantine_df.orderBy("page_id", "record_pos"), "payload")
    assert (
        list(map(parse_json_exact, payloads[:2]))
        == list(map(parse_json_exact, raw_records[1:]))
        and payloads[2:] == invalid_bodies
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_record_exceeding_parser_limits_is_quarantined_intact_without_affecting_others(
    spark, tmp_path
):
    oversized_records = [
        f'{{"extra": "{"x" * 21_000_000}"}}',
        f'{{"{"k" * 60_000}": 1}}',
        f'{{"extra": {"[" * 1500}{"]" * 1500}}}',
    ]
    valid_records = [
        json.dumps(make_trade_record(transactionHash=str(index), bio='a "]}, b'))
        for index in range(3)
    ]
    bodies = [
        f"[{oversized_records[0]}, {valid_records[0]}]",
        f'{{"data": 1, "data": [{valid_records[1]},{oversized_records[1]}]}}',
        f"[{valid_records[2]}, {oversized_records[2]}]",
    ]
    data_dir = write_tables(
        tmp_path, feed_pages=[page(body) for body in (*bodies, bodies[1][:-1])]
    )

    trades_df = jobs.ingest_trades(spark, data_dir, store_dir=tmp_path)

    assert sorted(collect_values(trades_df, "transaction_hash", "bio")) == [
        (str(index), 'a "]}, b') for index in range(3)
    ]
    quarantine_df = (
        Store(spark, tmp_path, tmp_path).table(QUARANTINE).read().orderBy("page_id")
    )
    assert collect_values(quarantine_df, "reason") == ["malformed_value"] * 3 + [
        "failed_page"
    ]
    assert [
        payload == raw_record
        for payload, raw_record in zip(
            collect_values(quarantine_df, "payload"), oversized_records
        )
    ] == [True] * 3
