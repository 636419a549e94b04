"""Golden tests with one fully populated synthetic record per feed, independent of the library's field mappings."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from spyhop import jobs
from tests.support.rows import BASE_TIME, page, collect_rows, write_tables

RUN_TIME = datetime(2025, 6, 1, tzinfo=UTC)
KEY = "part of the key"
KEPT = "keeps its first value"
UPDATED = "takes the last value"


def january_day(day):
    return datetime(2025, 1, day, tzinfo=UTC)


# Each column maps to (source field, upsert rule, value in the first record, value in the second record).
FEED_FIELD_CASES = {
    "trades": {
        "proxy_wallet": ("proxyWallet", KEY, "0xw", "0xw"),
        "transaction_hash": ("transactionHash", KEY, "0xt", "0xt"),
        "condition_id": ("conditionId", KEY, "0xc", "0xc"),
        "timestamp": ("timestamp", KEY, 1735689600, 1735689600),
        "side": ("side", KEPT, "BUY", "SELL"),
        "asset": ("asset", KEPT, "123", "456"),
        "size": ("size", UPDATED, 92.5, 93.25),
        "price": ("price", UPDATED, 0.5, 0.125),
        "title": ("title", KEPT, "Rain?", None),
        "slug": ("slug", KEPT, "rain", None),
        "icon": ("icon", KEPT, "icon.png", None),
        "event_slug": ("eventSlug", KEPT, "weather", None),
        "outcome": ("outcome", KEPT, "No", None),
        "outcome_index": ("outcomeIndex", KEPT, 1, 0),
        "name": ("name", KEPT, "Sam", None),
        "pseudonym": ("pseudonym", KEPT, "Calm-Otter", None),
        "bio": ("bio", KEPT, "Hello", None),
        "profile_image": ("profileImage", KEPT, "face.png", None),
        "profile_image_optimized": ("profileImageOptimized", KEPT, "face.webp", None),
    },
    "markets": {
        "market_id": ("id", KEY, "7", "7"),
        "created_at": ("createdAt", KEY, january_day(1), january_day(1)),
        "condition_id": ("conditionId", KEPT, "0xc", None),
        "question_id": ("questionID", KEPT, "0xq", None),
        "question": ("question", KEPT, "Rain?", None),
        "description": ("description", KEPT, "By noon.", None),
        "market_slug": ("slug", KEPT, "rain", None),
        "active": ("active", UPDATED, False, True),
        "closed": ("closed", UPDATED, False, True),
        "archived": ("archived", UPDATED, False, True),
        "accepting_orders": ("acceptingOrders", UPDATED, False, True),
        "enable_order_book": ("enableOrderBook", KEPT, True, False),
        "end_date_iso": ("end_date_iso", KEPT, january_day(2), None),
        "game_start_time": ("game_start_time", KEPT, january_day(3), None),
        "minimum_order_size": ("orderMinSize", KEPT, 5.5, None),
        "minimum_tick_size": ("orderPriceMinTickSize", KEPT, 0.25, None),
        "maker_base_fee": ("makerBaseFee", KEPT, 1, None),
        "taker_base_fee": ("takerBaseFee", KEPT, 2, None),
        "seconds_delay": ("secondsDelay", KEPT, 3, None),
        "fpmm_live": ("fpmmLive", KEPT, True, False),
        "neg_risk": ("negRisk", KEPT, True, False),
        "neg_risk_market_id": ("negRiskMarketID", KEPT, "0xn", None),
        "clob_token_ids": ("clobTokenIds", KEPT, '["1", "2"]', None),
        "notifications_enabled": ("notificationsEnabled", KEPT, False, True),
        "icon": ("icon", KEPT, "icon.png", None),
        "image": ("image", KEPT, "image.png", None),
        "liquidity": ("liquidity", KEPT, 10.5, None),
        "outcomes": ("outcomes", KEPT, '["Yes", "No"]', None),
        "volume_num": ("volumeNum", KEPT, 20.5, None),
        "updated_at": ("updatedAt", KEPT, january_day(4), None),
    },
    "events": {
        "id": ("id", KEY, "8", "8"),
        "ticker": ("ticker", UPDATED, "ticker 1", "ticker 2"),
        "slug": ("slug", UPDATED, "slug 1", "slug 2"),
        "title": ("title", UPDATED, "title 1", "title 2"),
        "subtitle": ("subtitle", UPDATED, "subtitle 1", "subtitle 2"),
        "description": ("description", UPDATED, "text 1", "text 2"),
        "resolution_source": ("resolutionSource", KEPT, "the news", None),
        "start_date": ("startDate", KEPT, january_day(1), None),
        "creation_date": ("creationDate", KEPT, january_day(2), None),
        "end_date": ("endDate", KEPT, january_day(3), None),
        "published_at": ("published_at", KEPT, january_day(4), None),
        "image": ("image", KEPT, "image.png", None),
        "icon": ("icon", KEPT, "icon.png", None),
        "featured_image": ("featuredImage", KEPT, "featured.png", None),
        "active": ("active", UPDATED, False, True),
        "closed": ("closed", UPDATED, False, True),
        "archived": ("archived", UPDATED, False, True),
        "new": ("new", KEPT, True, False),
        "featured": ("featured", UPDATED, False, True),
        "restricted": ("restricted", KEPT, True, False),
        "is_template": ("isTemplate", KEPT, True, False),
        "comments_enabled": ("commentsEnabled", KEPT, False, True),
        "enable_order_book": ("enableOrderBook", KEPT, True, False),
        "neg_risk": ("negRisk", KEPT, True, False),
        "liquidity": ("liquidity", UPDATED, 1.5, 11.5),
        "volume": ("volume", UPDATED, 2.5, 12.5),
        "open_interest": ("openInterest", UPDATED, 3.5, 13.5),
        "competitive": ("competitive", KEPT, 0.75, None),
        "volume_24hr": ("volume24hr", UPDATED, 4.5, 14.5),
        "volume_1wk": ("volume1wk", UPDATED, 5.5, 15.5),
        "volume_1mo": ("volume1mo", UPDATED, 6.5, 16.5),
        "volume_1yr": ("volume1yr", UPDATED, 7.5, 17.5),
        "liquidity_amm": ("liquidityAmm", UPDATED, 8.5, 18.5),
        "liquidity_clob": ("liquidityClob", UPDATED, 9.5, 19.5),
        "neg_risk_fee_bips": ("negRiskFeeBips", KEPT, 30, None),
        "comment_count": ("commentCount", UPDATED, 4, 5),
        "sort_by": ("sortBy", KEPT, "price", None),
        "category": ("category", KEPT, "Weather", None),
        "subcategory": ("subcategory", KEPT, "Rain", None),
        "template_variables": ("templateVariables", KEPT, "city", None),
        "created_by": ("createdBy", KEPT, "editor 1", None),
        "updated_by": ("updatedBy", KEPT, "editor 2", None),
        "disqus_thread": ("disqusThread", KEPT, "thread", None),
        "parent_event": ("parentEvent", KEPT, "6", None),
        "neg_risk_market_id": ("negRiskMarketID", KEPT, "0xn", None),
        "image_optimized": ("imageOptimized", KEPT, {"id": 1}, None),
        "icon_optimized": ("iconOptimized", KEPT, {"id": 2}, None),
        "featured_image_optimized": ("featuredImageOptimized", KEPT, {"id": 3}, None),
        "sub_events": ("subEvents", KEPT, ["9"], None),
    },
    "tags": {
        "id": ("id", KEY, "9", "9"),
        "created_at": ("createdAt", KEY, january_day(1), january_day(1)),
        "label": ("label", UPDATED, "label 1", "label 2"),
        "slug": ("slug", UPDATED, "slug 1", "slug 2"),
        "force_show": ("forceShow", UPDATED, False, True),
        "published_at": ("publishedAt", UPDATED, january_day(2), january_day(3)),
        "created_by": ("createdBy", UPDATED, "editor 1", "editor 2"),
        "updated_by": ("updatedBy", UPDATED, "editor 3", "editor 4"),
        "updated_at": ("updatedAt", KEPT, january_day(4), None),
        "force_hide": ("forceHide", KEPT, True, False),
        "is_carousel": ("isCarousel", KEPT, False, True),
    },
}
DERIVED_COLUMNS = {
    "trades": {"trade_time": january_day(1), "created_at": BASE_TIME},
    "events": {"created_at": BASE_TIME, "updated_at": BASE_TIME},
}


def to_stored_value(value):
    if isinstance(value, dict | list):
        return json.dumps(value, separators=(",", ":"))
    return Decimal(value) if isinstance(value, float) else value


@pytest.mark.parametrize("deliveries", [1, 2])
@pytest.mark.parametrize("feed", FEED_FIELD_CASES)
def test_ingested_record_matches_expected_row(spark, tmp_path, feed, deliveries):
    field_cases = FEED_FIELD_CASES[feed]
    records = [
        {
            source_field: values[index]
            for source_field, _, *values in field_cases.values()
        }
        for index in range(deliveries)
    ]
    data_dir = write_tables(
        tmp_path,
        feed_pages=[page(json.dumps(records, default=datetime.isoformat), entity=feed)],
    )

    options = {} if feed == "trades" else {"run_time": RUN_TIME}
    (row,) = collect_rows(getattr(jobs, f"ingest_{feed}")(spark, data_dir, **options))

    expected = {
        column: to_stored_value(values[deliveries - 1 if rule is UPDATED else 0])
        for column, (_, rule, *values) in field_cases.items()
    }
    audit_columns = (
        {"updated_at": RUN_TIME} if deliveries == 2 and feed != "trades" else {}
    )
    assert row == expected | DERIVED_COLUMNS.get(feed, {}) | audit_columns
