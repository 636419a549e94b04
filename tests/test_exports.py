"""Tests that CSV imports and exports are compatible with Python's CSV reader in strict mode."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from spyhop import jobs
from spyhop.entities import TRADES
from spyhop.ingest.exports import EXPORT_QUARANTINE
from spyhop.sources.csv_files import MARKET_CSV_LAYOUT, TRADE_CSV_LAYOUT
from spyhop.sources.keyed_table import KeyedTable
from spyhop.sources.tables import Store
from tests.support.naive_feed import parse_csv_records, get_primary_key, upsert_records
from tests.support.rows import (
    assert_same_rows,
    load,
    make_trade,
    collect_values,
    write_tables,
)

parametrize_layouts = pytest.mark.parametrize(
    "layout",
    [TRADE_CSV_LAYOUT, MARKET_CSV_LAYOUT],
    ids=lambda layout: layout.entity.table,
)


def load_exported_records(data_dir, layout):
    exports = sorted(
        load(data_dir, layout.archive_table),
        key=lambda row: (row["exported_at"], row["export_id"]),
    )
    return [
        {"export_id": row["export_id"]} | record
        for row in exports
        for record in parse_csv_records(row["content"], layout)
    ]


@parametrize_layouts
def test_import_keeps_exactly_the_valid_records(spark, data_dir, layout):
    imported_df = getattr(jobs, f"import_{layout.entity.table}_csv")(spark, data_dir)
    assert_same_rows(imported_df, load_exported_records(data_dir, layout))


def test_malformed_records_are_quarantined_with_source_file(spark, tmp_path):
    # Synthetic corruption: an extra field, an invalid boolean, and a file truncated inside its last field.
    empty_fields = "," * 30
    valid_record = f',,,kept,"two\nlines"{empty_fields[4:]}'
    lines = [
        "header",
        valid_record,
        f"{empty_fields},extra",
        f",,,,,maybe{empty_fields[5:]}",
        f'{empty_fields}"[""1',
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "old.csv").write_text("\n".join(lines))

    imported_df = jobs.import_markets_csv(
        spark, tmp_path, csv_dir=tmp_path / "csv", output_dir=tmp_path / "out"
    )

    assert collect_values(imported_df, "market_slug", "description") == [
        ("kept", "two\nlines")
    ]
    quarantine_df = KeyedTable(spark, tmp_path / "out", EXPORT_QUARANTINE).read()
    assert dict(collect_values(quarantine_df, "raw", "reason")) == {
        lines[2]: "broken_record",
        lines[3]: "malformed_value",
        lines[4]: "broken_record",
    }
    assert all(
        file.endswith("/old.csv") for file in collect_values(quarantine_df, "file")
    )


def test_backfill_upserts_in_export_order_and_is_idempotent(spark, data_dir, tmp_path):
    existing_trades = load(data_dir, "trades")
    records = [
        record
        for record in load_exported_records(data_dir, TRADE_CSV_LAYOUT)
        if None not in (*get_primary_key(record, TRADES), record["created_at"])
    ]
    merged_trades = upsert_records(existing_trades, records, TRADES)
    existing_keys = {get_primary_key(row, TRADES) for row in existing_trades}
    counts = Counter(get_primary_key(record, TRADES) for record in records)
    expected = [
        row | {"was_stored": key in existing_keys, "records": counts[key]}
        for row in merged_trades
        if (key := get_primary_key(row, TRADES)) in counts
    ]

    assert_same_rows(
        jobs.backfill_from_exports(spark, data_dir, store_dir=tmp_path), expected
    )
    jobs.backfill_from_exports(spark, data_dir, store_dir=tmp_path)
    assert_same_rows(Store(spark, tmp_path, tmp_path).read(TRADES), merged_trades)


@parametrize_layouts
def test_export_round_trips_in_spark_and_python(spark, data_dir, tmp_path, layout):
    def to_exported_value(column, value):
        if isinstance(value, datetime):
            return value.replace(
                microsecond=(
                    value.microsecond // 1000 * 1000 if column == "updated_at" else 0
                )
            )
        return None if value == "" else value

    table = layout.entity.table
    expected = [
        {column: to_exported_value(column, value) for column, value in row.items()}
        for row in load(data_dir, table)
    ]

    assert_same_rows(
        getattr(jobs, f"export_{table}_csv")(spark, data_dir, output_dir=tmp_path),
        expected,
    )
    contents = [
        path.read_bytes().decode() for path in tmp_path.glob(f"{table}_csv/*.csv")
    ]
    assert_same_rows(
        [
            record
            for content in contents
            for record in parse_csv_records(content, layout)
        ],
        expected,
    )
    header = ",".join(layout.columns).replace(",neg_risk,", ",+,")
    assert {content.partition("\n")[0] for content in contents} == {header}


def test_export_round_trips_special_character_combinations(spark, tmp_path):
    special_chars = ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "﻿", "\x00", "é"]
    texts = [
        a + b + c
        for a in special_chars
        for b in ["", *special_chars]
        for c in ["", *special_chars]
    ]
    data_dir = write_tables(
        tmp_path, trades=[make_trade(proxy_wallet=text, bio=text) for text in texts]
    )
    actual = collect_values(
        jobs.export_trades_csv(spark, data_dir), "proxy_wallet", "bio"
    )
    assert Counter(actual) == Counter((text, text) for text in texts)


def test_export_does_not_overwrite_existing_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, trades=[make_trade()])
    jobs.export_trades_csv(spark, data_dir, output_dir=tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.export_trades_csv(spark, data_dir, output_dir=tmp_path)
