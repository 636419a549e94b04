"""The rules for feeds and exports applied one record at a time in plain Python, for the jobs to be compared with."""

import csv
import io
import json
import math
import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from spyhop import entities
from spyhop.defaults import RUN_TIME
from spyhop.entities import ENTITIES, Entity, Field
from spyhop.sources.csv_files import CsvLayout
from tests.support.rows import load

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ENTITIES_BY_FEED = {entity.feed: entity for entity in ENTITIES}


@dataclass
class ParsedRecord:
    page: dict
    position: int
    sent: object
    row: dict | None
    reason: str | None


def parse_page_records(page: dict) -> list | None:
    def refuse(constant):
        raise ValueError(constant)

    try:
        body = json.loads(page["body"], parse_float=Decimal, parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    records = body.get("data", []) if isinstance(body, dict) else body
    return records if isinstance(records, list) else None


def parse_pages(pages: list[dict], stop_at_end: bool = True) -> list[dict]:
    """Each page once, in arrival order, with its `records` and `status`."""
    unique = [
        page | {"records": parse_page_records(page)}
        for page in {page["page_id"]: page for page in pages}.values()
    ]
    ends = {}
    for page in unique:
        if stop_at_end and page["records"] is not None and len(page["records"]) < 100:
            poll = page["entity"], page["poll_id"]
            ends[poll] = min(ends.get(poll, math.inf), page["page_offset"])
    for page in unique:
        is_past_end = page["page_offset"] > ends.get(
            (page["entity"], page["poll_id"]), math.inf
        )
        page["status"] = (
            "failed"
            if page["records"] is None
            else "past_end" if is_past_end else "read"
        )
    return sorted(unique, key=lambda page: (page["fetched_at"], page["page_id"]))


def parse_records(pages: list[dict], stop_at_end: bool = True) -> list[ParsedRecord]:
    return [
        ParsedRecord(page, position, sent, *_validate_record(page, sent))
        for page in parse_pages(pages, stop_at_end)
        if page["status"] == "read"
        for position, sent in enumerate(page["records"])
    ]


def get_valid_rows(
    pages: list[dict], entity: Entity, stop_at_end: bool = True
) -> list[dict]:
    return [
        item.row
        for item in parse_records(pages, stop_at_end)
        if item.row and item.page["entity"] == entity.feed
    ]


def get_primary_key(row: dict, entity: Entity) -> tuple:
    return tuple(row[name] for name in entity.keys)


def upsert_records(
    stored: list[dict], records: list[dict], entity: Entity
) -> list[dict]:
    table = {get_primary_key(row, entity): dict(row) for row in stored}
    for record in records:
        if row := table.get(get_primary_key(record, entity)):
            row.update({name: record[name] for name in entity.mutable})
            if entity.touched:
                row[entity.touched] = RUN_TIME
        else:
            table[get_primary_key(record, entity)] = {
                name: record[name] for name in entity.columns
            }
    return list(table.values())


def build_load_summary(data_dir: str, stop_at_end: bool = True) -> list[dict]:
    pages = load(data_dir, "feed_pages")
    summary = []
    for feed in {page["entity"] for page in pages}:
        own_pages = [page for page in pages if page["entity"] == feed]
        statuses = [page["status"] for page in parse_pages(own_pages, stop_at_end)]
        received = parse_records(own_pages, stop_at_end)
        records = [item.row for item in received if item.row]
        before = (
            load(data_dir, ENTITIES_BY_FEED[feed].table)
            if feed in ENTITIES_BY_FEED
            else []
        )
        after = (
            upsert_records(before, records, ENTITIES_BY_FEED[feed])
            if feed in ENTITIES_BY_FEED
            else []
        )
        summary.append(
            {
                "entity": feed,
                "pages": len(statuses),
                "failed_pages": statuses.count("failed"),
                "past_end_pages": statuses.count("past_end"),
                "received": len(received),
                "rejected": len(received) - len(records),
                "inserted": len(after) - len(before),
                "updated": len(records) - (len(after) - len(before)),
                "table_rows": len(after) if feed in ENTITIES_BY_FEED else None,
            }
        )
    return summary


def compute_trade_value(trade: dict | None) -> Decimal | None:
    is_priced = (
        trade is not None and trade["size"] is not None and trade["price"] is not None
    )
    return trade["size"] * trade["price"] if is_priced else None


def percentile(values: list, quantile: str) -> Fraction:
    ordered = sorted(map(Fraction, values))
    rank = Fraction(quantile) * (len(values) - 1)
    low = ordered[math.floor(rank)]
    high = ordered[math.ceil(rank)]
    return low + (high - low) * (rank % 1)


def compute_whale_thresholds(trades: list[dict]) -> dict[str, Fraction]:
    values = {}
    for trade in trades:
        if trade["slug"] is not None and compute_trade_value(trade) is not None:
            values.setdefault(trade["slug"], []).append(compute_trade_value(trade))
    return {slug: percentile(of_slug, "0.9") for slug, of_slug in values.items()}


def to_text_or_none(sent) -> str | None:
    return str(sent) if type(sent) in (str, int) else None


def parse_csv_records(content: str, layout: CsvLayout) -> list[dict]:
    """The unbroken records of one export, in order."""
    reader = csv.reader(io.StringIO(content, newline="\n"), strict=True)
    records = []
    next(reader, None)
    while True:
        try:
            texts = dict(zip(layout.columns, next(reader), strict=True))
            records.append(
                {
                    field.name: _parse_csv_field(texts[field.name], field)
                    for field in layout.entity.fields
                }
            )
        except StopIteration:
            return records
        except (csv.Error, ValueError, ArithmeticError):
            continue


def _parse_csv_field(text: str, field: Field):
    if text and field.kind == entities.TIMESTAMP:
        wall_clock = datetime.strptime(
            text, "%Y-%m-%d %H:%M:%S" + ".%f" * ("." in text)
        )
        return wall_clock.replace(tzinfo=timezone(timedelta(hours=2)))
    return _cast_value(text, field.sql_type) if text else None


def _validate_record(page: dict, sent) -> tuple[dict | None, str | None]:
    entity = ENTITIES_BY_FEED.get(page["entity"])
    if entity is None:
        return None, "unknown_entity"
    if not isinstance(sent, dict):
        return None, "not_object"
    try:
        row = _build_row(entity, sent, page["fetched_at"])
    except (ValueError, ArithmeticError):
        return None, "malformed_value"
    return (None, "null_key") if None in get_primary_key(row, entity) else (row, None)


def _build_row(entity: Entity, sent: dict, fetched_at: datetime) -> dict:
    row = {}
    for field in entity.fields:
        value = sent.get(field.feed_key, field.default)
        if field.name == "trade_time":
            row[field.name] = EPOCH + timedelta(seconds=row["timestamp"] or 0)
        elif field.derived or (field.if_blank and value in (None, "")):
            row[field.name] = (
                f"Event {row['id']}" if field.name == "title" else fetched_at
            )
        elif field.kind == entities.EPOCH and field.feed_key in sent:
            _require(type(value) in (int, Decimal))
            row[field.name] = _cast_value(value, "bigint")
        else:
            row[field.name] = None if value is None else _cast_value(value, field.kind)
    return row


def _cast_value(value, kind: str):
    if kind == entities.JSON:
        return json.dumps(value, default=float) if value else None
    if kind == entities.STRING:
        _require(to_text_or_none(value) is not None)
        return str(value)
    if kind == entities.BOOLEAN:
        _require(isinstance(value, bool) or value in ("true", "false"))
        return value in (True, "true")
    if kind == entities.TIMESTAMP:
        _require(isinstance(value, str) and re.match(r"\d{4}-\d\d-\d\d", value))
        moment = datetime.fromisoformat(value)
        return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)

    _require(
        type(value) in (int, Decimal)
        or (isinstance(value, str) and re.fullmatch(r"[-+.eE0-9]+", value))
    )
    number = Decimal(value)
    if kind == entities.DOUBLE:
        _require(math.isfinite(number))
        return float(number)
    if kind in ("int", "bigint"):
        limit = 2**31 if kind == "int" else 2**63
        _require(-limit <= number < limit and number == int(number))
        return int(number)
    rounded = number.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    _require(abs(rounded) < 10 ** (int(re.search(r"\d+", kind)[0]) - 6))
    return rounded


def _require(condition) -> None:
    if not condition:
        raise ValueError
