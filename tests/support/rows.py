"""Helpers for building small test tables and comparing results, with rows represented as dictionaries."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from importlib.resources import files
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spyhop.entities import ENTITIES, EVENTS, JSON
from spyhop.sources.outputs import get_current_output_path
from spyhop.sources.tables import (
    EXPORT_SCHEMA,
    PAGE_SCHEMA,
    POST_SCHEMA,
    RESULT_SCHEMA,
    REVIEW_SCHEMA,
    SENTIMENT_WORD_SCHEMA,
)

BASE_TIME = datetime(2025, 3, 1, 12, tzinfo=UTC)

SCHEMAS = {entity.table: entity.schema for entity in ENTITIES} | {
    "feed_pages": PAGE_SCHEMA,
    "wallet_reviews": REVIEW_SCHEMA,
    "trade_exports": EXPORT_SCHEMA,
    "market_exports": EXPORT_SCHEMA,
    "market_results": RESULT_SCHEMA,
    "posts": POST_SCHEMA,
    "sentiment_words": SENTIMENT_WORD_SCHEMA,
}
SQL_FILES = {
    path.stem: path
    for package in ("ingest", "models", "plans", "streaming")
    for path in sorted(Path(str(files("spyhop")), package).glob("sql/*.sql"))
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_JSON_COLUMNS = {field.name for field in EVENTS.fields if field.kind == JSON}
_id_counter = count(1)


def time_at(seconds: float = 0) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_trade(**columns) -> dict:
    trade_time = columns.get("trade_time", BASE_TIME)
    return {
        "proxy_wallet": "w",
        "transaction_hash": f"tx{next(_id_counter):07d}",
        "condition_id": "c",
        "side": "BUY",
        "asset": "a",
        "size": 1,
        "price": 0.5,
        "timestamp": math.floor(trade_time.timestamp()),
        "trade_time": trade_time,
        "slug": "m",
        "outcome": "Yes",
        "outcome_index": 0,
        "created_at": trade_time,
    } | columns


def make_market(**columns) -> dict:
    return {
        "market_id": str(next(_id_counter)),
        "created_at": BASE_TIME,
        "market_slug": "m",
        "condition_id": "c",
    } | columns


def make_event(**columns) -> dict:
    return {
        "id": "e",
        "title": "t",
        "created_at": BASE_TIME,
        "updated_at": BASE_TIME,
        "creation_date": BASE_TIME,
    } | columns


def page(body, **columns) -> dict:
    """Build a feed page, by default with a unique `poll_id`. `body` is JSON-encoded unless it is a string or None."""
    page_id = next(_id_counter)
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "page_id": page_id,
        "entity": "trades",
        "poll_id": page_id,
        "page_offset": 0,
        "fetched_at": BASE_TIME,
    }
    return defaults | {"body": body_text} | columns


def make_trade_record(**keys) -> dict:
    payload = {
        "proxyWallet": "w",
        "conditionId": "c",
        "transactionHash": "tx",
        "timestamp": int(BASE_TIME.timestamp()),
    }
    return payload | {"slug": "m", "side": "BUY", "size": 1, "price": 0.5} | keys


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = {}
    for column, sql_type, precision in re.findall(
        r"`?(\w+)`? (\w+)(?:\((\d+),6\))?", SCHEMAS[table_name]
    ):
        values = [row.get(column) for row in rows]
        if precision:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(
            values,
            pa.decimal128(int(precision), 6) if precision else _ARROW_TYPES[sql_type],
        )
    return pa.table(columns)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_landing_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Write the rows to a new Parquet file in a landing folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), folder / f"{next(_id_counter)}.parquet"
    )
    return str(folder)


def load(data_dir: str, table_name: str) -> list[dict]:
    """Read an unversioned Parquet table if it exists, otherwise the current version of the job output."""
    unversioned_path = Path(data_dir, f"{table_name}.parquet")
    path = (
        unversioned_path
        if unversioned_path.exists()
        else get_current_output_path(SparkSession.active(), data_dir, table_name)
    )
    return pq.read_table(path, partitioning=None).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    table = df.toArrow()
    utc_type = _ARROW_TYPES["timestamp"]
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect one column as a list of values, or several as a list of tuples, preserving row order."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run a job's reference SQL query in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(SQL_FILES[query_name].read_text(encoding="utf-8"))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, ignoring float rounding and JSON whitespace and key order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not differences, f"in {str(expected_row)[:400]}"
    assert len(actual) == len(expected)


def _normalize_row(row: dict) -> dict:
    def normalize_value(name: str, value):
        if name in _JSON_COLUMNS and value is not None:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return {name: normalize_value(name, row[name]) for name in sorted(row)}


def _sort_key(row: dict) -> list:
    exact_values = [
        (value is not None, value)
        for value in row.values()
        if not isinstance(value, float | None)
    ]
    rounded_floats = [
        float(f"{value:.6g}") for value in row.values() if isinstance(value, float)
    ]
    return [[value is None for value in row.values()], exact_values, rounded_floats]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
