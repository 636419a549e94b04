"""Tests that reports on raw feed pages match a record-by-record reference implementation."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from spyhop import jobs
from spyhop.entities import ENTITIES, TRADES
from spyhop.ingest.loading import QUARANTINE
from spyhop.sources.keyed_table import KeyedTable
from tests.support import naive_feed
from tests.support.naive_feed import (
    ENTITIES_BY_FEED,
    get_primary_key,
    to_text_or_none,
    compute_trade_value,
)
from tests.support.rows import (
    assert_same_rows,
    load,
    page,
    collect_rows,
    make_trade_record,
    collect_values,
    write_tables,
)


@pytest.fixture
def pages(data_dir):
    return load(data_dir, "feed_pages")


def get_record_location(record):
    return {"page_id": record.page["page_id"], "record_pos": record.position}


def get_trade_key(row):
    return {column: row[column] for column in TRADES.keys}


def test_unwrap_pages_returns_records_from_read_pages(spark, data_dir, pages):
    unwrapped_df = jobs.unwrap_pages(spark, data_dir).select("page_id", "record_pos")
    assert_same_rows(
        unwrapped_df,
        [get_record_location(record) for record in naive_feed.parse_records(pages)],
    )


def test_poll_ends_at_first_partial_page(spark, tmp_path):
    bodies = [[1] * 100, "<html>", {"data": [2] * 100}, [3] * 37, [4] * 100]
    poll_pages = [
        page(body, poll_id=1, page_offset=100 * index)
        for index, body in enumerate(bodies)
    ]
    records = collect_values(
        jobs.unwrap_pages(
            spark, write_tables(tmp_path, feed_pages=poll_pages + poll_pages)
        ),
        "record",
    )
    assert Counter(records) == {"1": 100, "2": 100, "3": 37}


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.feed)
def test_every_valid_record_is_normalized(spark, data_dir, pages, entity):
    entity_records = [
        record
        for record in naive_feed.parse_records(pages)
        if record.row and record.page["entity"] == entity.feed
    ]
    normalized_df = getattr(jobs, f"normalize_{entity.feed}")(spark, data_dir)
    assert_same_rows(
        normalized_df,
        [get_record_location(record) | record.row for record in entity_records],
    )


def test_ingest_progress(spark, data_dir, pages):
    outcome_counts = Counter(
        (record.page["page_id"], record.reason is None)
        for record in naive_feed.parse_records(pages)
    )
    running_accepted, expected = Counter(), []
    for parsed_page in naive_feed.parse_pages(pages):
        accepted = outcome_counts[parsed_page["page_id"], True]
        rejected = outcome_counts[parsed_page["page_id"], False]
        running_accepted[parsed_page["entity"]] += accepted
        expected.append(
            {
                column: parsed_page[column]
                for column in ("page_id", "entity", "poll_id", "page_offset", "status")
            }
            | {
                "received": accepted + rejected,
                "accepted": accepted,
                "rejected": rejected,
            }
            | {"running_accepted": running_accepted[parsed_page["entity"]]}
        )
    assert_same_rows(jobs.ingest_progress(spark, data_dir), expected)


def test_quarantine_rejects(spark, data_dir, pages):
    context_keys = {
        "trades": "conditionId",
        "tags": "label",
        "markets": "question",
        "events": "title",
    }
    expected = []
    for record in naive_feed.parse_records(pages):
        if record.reason:
            feed = record.page["entity"]
            payload = (
                record.sent if record.reason in ("malformed_value", "null_key") else {}
            )
            record_id = to_text_or_none(
                payload.get("proxyWallet" if feed == "trades" else "id")
            )
            context = to_text_or_none(payload.get(context_keys.get(feed)))
            context = (
                context[:100] if context and feed in ("markets", "events") else context
            )
            details = {
                "entity": feed,
                "reason": record.reason,
                "record_id": record_id,
                "context": context,
            }
            expected.append(get_record_location(record) | details)
    assert_same_rows(jobs.quarantine_rejects(spark, data_dir), expected)


def test_quarantine_preserves_full_records_and_failed_pages(spark, tmp_path):
    # Synthetic corruption: an exponent of this magnitude makes an unguarded cast raise an error.
    record = make_trade_record(size="1e-2000000000", extra={"kept": [1, 2]})
    data_dir = write_tables(
        tmp_path, feed_pages=[page([record, make_trade_record()]), page("<html>")]
    )
    jobs.quarantine_rejects(spark, data_dir, store_dir=data_dir)

    payloads = dict(
        collect_values(
            KeyedTable(spark, data_dir, QUARANTINE).read(), "reason", "payload"
        )
    )
    assert payloads.keys() == {"malformed_value", "failed_page"}
    assert (json.loads(payloads["malformed_value"]), payloads["failed_page"]) == (
        record,
        "<html>",
    )


def test_write_receipts(spark, data_dir, pages):
    existing_keys = {
        (entity.feed, get_primary_key(row, entity))
        for entity in ENTITIES
        for row in load(data_dir, entity.table)
    }
    expected = []
    for record in naive_feed.parse_records(pages):
        feed = record.page["entity"]
        action = "rejected"
        written_id = None
        if record.row:
            key = feed, get_primary_key(record.row, ENTITIES_BY_FEED[feed])
            action = "updated" if key in existing_keys else "inserted"
            written_id = record.row[ENTITIES_BY_FEED[feed].id_column]
            existing_keys.add(key)
        expected.append(
            get_record_location(record)
            | {"entity": feed, "action": action, "written_id": written_id}
        )
    assert_same_rows(jobs.write_receipts(spark, data_dir), expected)


def test_classify_conflicts(spark, data_dir, pages):
    existing_by_key = {
        get_primary_key(row, TRADES): row for row in load(data_dir, "trades")
    }
    incoming_by_key = defaultdict(list)
    for record in naive_feed.get_valid_rows(pages, TRADES):
        incoming_by_key[get_primary_key(record, TRADES)].append(record)

    expected = []
    for key, records in incoming_by_key.items():
        old, new = existing_by_key.get(key, {}), records[-1]
        is_unchanged = (old.get("size"), old.get("price")) == (
            new["size"],
            new["price"],
        )
        fills = {
            (row["side"], row["asset"], row["outcome"])
            for row in [*records, old]
            if row
        }
        expected.append(
            get_trade_key(new)
            | {
                "status": (
                    "new" if not old else "unchanged" if is_unchanged else "corrected"
                ),
                "deliveries": len(records),
            }
            | {"old_size": old.get("size"), "old_price": old.get("price")}
            | {
                "new_size": new["size"],
                "new_price": new["price"],
                "mixed_fills": len(fills) > 1,
            }
        )
    assert_same_rows(jobs.classify_conflicts(spark, data_dir), expected)


def test_schema_drift(spark, data_dir, pages):
    type_names = {
        type(None): "null",
        str: "text",
        int: "number",
        Decimal: "number",
        bool: "boolean",
    }
    object_counts = Counter()
    occurrences_by_field = defaultdict(list)
    for record in naive_feed.parse_records(pages, stop_at_end=False):
        if record.reason not in ("unknown_entity", "not_object"):
            object_counts[record.page["entity"]] += 1
            for key, value in record.sent.items():
                occurrence = (
                    type_names.get(type(value), "nested"),
                    record.page["fetched_at"],
                )
                occurrences_by_field[record.page["entity"], key].append(occurrence)

    expected = []
    for (feed, key), occurrences in occurrences_by_field.items():
        types, times = zip(*occurrences, strict=True)
        expected.append(
            {
                "entity": feed,
                "feed_key": key,
                "mapped": key in ENTITIES_BY_FEED[feed].feed_keys,
            }
            | {
                "present": len(occurrences),
                "absent": object_counts[feed] - len(occurrences),
            }
            | {
                f"{name}_values": types.count(name)
                for name in ("null", "text", "number", "boolean", "nested")
            }
            | {"first_seen": min(times), "last_seen": max(times)}
        )
    assert_same_rows(jobs.feed_schema_drift(spark, data_dir), expected)


def test_whale_status_changes(spark, data_dir, pages):
    old_trades = load(data_dir, "trades")
    new_trades = naive_feed.upsert_records(
        old_trades, naive_feed.get_valid_rows(pages, TRADES), TRADES
    )
    old_by_key = {get_primary_key(row, TRADES): row for row in old_trades}
    old_thresholds = naive_feed.compute_whale_thresholds(old_trades)
    new_thresholds = naive_feed.compute_whale_thresholds(new_trades)

    expected = []
    for row in new_trades:
        old = compute_trade_value(
            old_by_key.get(get_primary_key(row, TRADES))
        ), old_thresholds.get(row["slug"])
        new = compute_trade_value(row), new_thresholds.get(row["slug"])
        was_whale, is_whale = (
            None not in pair and pair[0] > pair[1] for pair in (old, new)
        )
        if was_whale != is_whale:
            metrics = zip(
                ("old_value", "old_threshold", "new_value", "new_threshold"),
                old + new,
                strict=True,
            )
            expected.append(
                get_trade_key(row)
                | {
                    "slug": row["slug"],
                    "whale_change": "gained" if is_whale else "lost",
                }
                | {
                    column: None if value is None else float(value)
                    for column, value in metrics
                }
            )
    assert_same_rows(jobs.whale_status_changes(spark, data_dir), expected)


def test_tag_volume(spark, data_dir, pages):
    events = [
        record
        for record in naive_feed.parse_records(pages)
        if record.row and record.page["entity"] == "events"
    ]
    slugs_by_tag = defaultdict(set)
    for slug, tags in {
        event.row["slug"]: event.sent.get("tags") for event in events
    }.items():
        for tag in tags if isinstance(tags, list) and slug is not None else []:
            if isinstance(tag, dict) and to_text_or_none(tag.get("id")) is not None:
                slugs_by_tag[str(tag["id"])].add(slug)
    labels = {
        row["id"]: row["label"]
        for row in sorted(load(data_dir, "market_tags"), key=lambda t: t["created_at"])
    }
    priced_trades = [
        row for row in load(data_dir, "trades") if compute_trade_value(row) is not None
    ]

    expected = []
    for tag_id, slugs in slugs_by_tag.items():
        trades = [row for row in priced_trades if row["event_slug"] in slugs]
        expected.append(
            {
                "tag_id": tag_id,
                "label": labels.get(tag_id),
                "events": len(slugs),
                "trades": len(trades),
            }
            | {"wallets": len({row["proxy_wallet"] for row in trades})}
            | {"traded_value": float(sum(map(compute_trade_value, trades)))}
        )
    assert_same_rows(collect_rows(jobs.tag_volume(spark, data_dir)), expected)
