"""Small edge-case tables with ties, nulls, boundary values and malformed text. All values are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from spyhop import entities
from spyhop.defaults import REPORT_END, REPORT_START
from spyhop.entities import ENTITIES, EVENTS, MARKETS, TAGS, TRADES, Entity
from spyhop.sources.csv_files import MARKET_CSV_LAYOUT, TRADE_CSV_LAYOUT, CsvLayout
from tests.support.naive_feed import EPOCH, get_primary_key
from tests.support.rows import (
    BASE_TIME,
    time_at,
    make_event,
    make_market,
    page,
    make_trade,
    write_tables,
)

# Timestamps cluster around the report period boundaries and a daylight saving transition, with offsets exactly at
# and just beyond the thresholds that the jobs check.
_ANCHOR_TIMES = (
    REPORT_START,
    datetime(2025, 3, 8, 5, 30, tzinfo=UTC),
    REPORT_END,
    datetime(2025, 3, 30, tzinfo=UTC),
)
_OFFSET_SECONDS = (
    -1,
    0,
    0,
    0.5,
    1,
    59,
    60,
    61,
    300,
    600,
    600.5,
    1800,
    1801,
    3600,
    7200,
    86_400,
    86_401,
    90_000,
    604_800,
)

# The last two sort differently by code point than in UTF-16.
_WALLETS = ("w0", "w0", "w0", "w1", "w2", "w3", "W3", "", "～", "\U0001f40b")
_SLUGS = ("rain", "rain", "Rain", "rain ", "coin", "vote", "cup", "unlisted", None)
_EVENT_SLUGS = ("weather", "money", "rain", "games", "unlisted", None)
_TEXTS = (
    None,
    "",
    "null",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "確率 🎲",
    "#x",
)
_MALFORMED_LISTS = ('["a0", 1]', '["a0", null]', '["a0"', '["a0"] x', "{}", None)
_LISTS = ('["a0", "a1"]', '["a0"]', '["x", "x", " Y"]', "[]", *_MALFORMED_LISTS)

# (valid, invalid) JSON literals for each field type.
_JSON_LITERALS = {
    entities.STRING: (
        ['"x"', '""', '" é\\n\\u00e9\\"q\\" "', "7", "-7", "9" * 25, "1" * 78]
        + [f'"k\\": {"8" * 40},"', '"' + "🐋" * 120 + '"'],
        ["1.5", "2.0", "1e3", "true", "[]", '{"a": 1}'],
    ),
    entities.BOOLEAN: (
        ["true", "false", '"true"', '"false"'],
        ['"yes"', '"True"', "1", '""', "[true]"],
    ),
    entities.INT: (
        ["3", '"-4"', "5.0", "1e2", "2147483647"],
        ["1.5", "2147483648", '"first"', '""', "true"],
    ),
    entities.DOUBLE: (
        ["0.25", '"1e-3"', "3"],
        ['"NaN"', '"Infinity"', "1e999", '"1f"', "false"],
    ),
    entities.EPOCH: (
        [
            "1740830400",
            "1740830400.0",
            "1.7408304e9",
            "-1",
            "0",
            "253402300799",
            "-62135596800",
        ],
        ['"1740830400"', "1740830400.5", "253402300800", "1740830400000", "true"],
    ),
    entities.TIMESTAMP: (
        [
            '"2025-03-01"',
            '"2025-03-01T12:00"',
            '"2025-03-01T12:00Z"',
            '"2025-03-01T14:00:00+02:00"',
        ]
        + [
            '"2025-03-09T02:30:00"',
            '"2025-03-01T12:00:00.1234567Z"',
            '"2025-03-01T06:30:00.5-0530"',
        ],
        [
            '"2025"',
            '"junk"',
            '"2025-02-30"',
            '"2025-03-01T25:00:00Z"',
            '"2025-03-01\\n"',
            "20250301",
            '"now"',
            '""',
        ],
    ),
    entities.JSON: (
        [
            '{"b": [1, 2.50], "a": null}',
            '["x"]',
            '"0"',
            "true",
            "7",
            "{}",
            "[]",
            '""',
            "0",
            "0.0",
            "false",
        ],
        [],
    ),
    "decimal": (
        [
            "12.5",
            '"12.5"',
            "0.0000005",
            "-0.0000005",
            "0.12345649999",
            "1.25e1",
            '"1E-2"',
            "0",
            "999.9999994",
        ],
        ['"abc"', '""', '" 1"', '"NaN"', "1e15", '"1e-2000000000x"', "true", "[1]"],
    ),
}
_FAILED_BODIES = (
    None,
    "",
    "7",
    '"busy"',
    "null",
    '{"data": null}',
    '{"data": {}}',
    "[{}",
    "[] []",
    "[1]]",
    "[NaN]",
)
_EMPTY_BODIES = (
    "[]",
    ' {"data": []} ',
    '{"error": "later"}',
    '{"Data": [1]}',
    '{"data": null, "data": []}',
)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    markets = _generate_markets(rng)
    tags = [
        {"id": str(n % 4), "created_at": time_at(n // 4), "label": rng.choice(_TEXTS)}
        for n in range(6)
    ]
    reviews = [
        {
            "review_id": n,
            "proxy_wallet": rng.choice(
                ["w1", "rare3", "rare8", "rare20", "stranger", None]
            ),
            "reviewed_at": datetime(2025, 4, rng.choice([10, 11, 12]), tzinfo=UTC),
            "insider": rng.choice([True, True, False, None]),
        }
        for n in range(14)
    ]
    return write_tables(
        folder,
        trades=trades,
        markets=markets,
        market_events=_generate_events(rng),
        market_tags=tags,
        wallet_reviews=reviews,
        feed_pages=_generate_pages(rng, trades),
        trade_exports=_generate_exports(rng, trades, TRADE_CSV_LAYOUT),
        market_exports=_generate_exports(rng, markets, MARKET_CSV_LAYOUT),
        market_results=_generate_results(rng, trades),
    )


def _generate_results(rng: random.Random, trades: list[dict]) -> list[dict]:
    return [
        {"result_id": n, "condition_id": row["condition_id"] if n else None}
        | {
            "winning_asset": rng.choice([row["asset"], row["asset"], None]),
            "resolved_at": rng.choice(_ANCHOR_TIMES[2:]),
        }
        for n, row in enumerate(rng.sample(trades, 8))
    ]


def _random_time(rng: random.Random) -> datetime:
    return rng.choice(_ANCHOR_TIMES) + timedelta(seconds=rng.choice(_OFFSET_SECONDS))


def _deduplicate_by_key(rows: list[dict], entity: Entity) -> list[dict]:
    return list({get_primary_key(row, entity): row for row in rows}.values())


def _generate_trades(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        trade_time = _random_time(rng)
        outcome_index = rng.choice([0, 0, 0, 1, 1, 999, None])
        slug = rng.choice(_SLUGS)
        is_rare = rng.random() < 0.15
        row = make_trade(
            proxy_wallet=(
                f"rare{rng.randrange(60)}"
                if rng.random() < 0.15
                else rng.choice(_WALLETS)
            ),
            transaction_hash=f"tx{rng.randrange(6000)}",
            condition_id=f"c{_SLUGS.index(slug) % 5}",
            side=rng.choice(["BUY"] * 5 + ["SELL"] * 3 + ["buy", None]),
            asset=rng.choice(
                [f"a{outcome_index}"] * 5 + [f"a{slug}", f"a{rng.randrange(30)}", None]
            ),
            size=rng.choice(
                [10, 10, 10, 20, 0, -30, None, 0.000001, rng.randrange(10**8) / 10**5]
            ),
            price=rng.choice(
                [
                    0,
                    0.05,
                    0.3,
                    0.49,
                    0.5,
                    0.52,
                    0.7,
                    0.95,
                    1,
                    None,
                    rng.randrange(10**6) / 10**6,
                ]
            ),
            trade_time=trade_time,
            slug=f"niche{rng.randrange(25)}" if is_rare else slug,
            event_slug=rng.choice(
                [None] * 9 + [f"side{rng.randrange(40)}"] if is_rare else _EVENT_SLUGS
            ),
            outcome=rng.choice(["Yes", "Yes", "Yes", "No", "YES", None]),
            outcome_index=outcome_index,
            name=rng.choice(["ann"] * 6 + ["Ann", "", None]),
            pseudonym=rng.choice(["Calm-Otter"] * 9 + [None]),
            bio=rng.choice(_TEXTS),
            created_at=trade_time
            + timedelta(seconds=rng.choice([-2, 0, 3.25, 10, 10.000001, 500_000])),
        )
        if rng.random() < 0.04:
            row |= {"timestamp": None, "trade_time": rng.choice([EPOCH, trade_time])}
        rows.append(row)
    return _deduplicate_by_key(rows, TRADES)


def _generate_markets(rng: random.Random) -> list[dict]:
    return [
        make_market(
            market_id=str(n % 13),
            created_at=time_at(n // 13 * 0.25),
            updated_at=rng.choice([None, time_at(0.123456), time_at(0.04)]),
            condition_id=(
                condition_id := rng.choice(
                    ["c0", "c0", "c1", "c2", "c3", "idle", "", None]
                )
            ),
            market_slug=rng.choice(
                ["rain", "rain", "Rain", "coin", "vote", "cup", "niche1", "idle", None]
            ),
            question=rng.choice(_TEXTS),
            description=rng.choice([*_TEXTS, 'long, "quoted"\n' * 3000]),
            closed=rng.choice([False, None, condition_id in ("c0", "c1")]),
            neg_risk=rng.choice([True, True, True, False, None]),
            neg_risk_market_id=rng.choice(["g0", "g1", "g2", "g3", "", None]),
            outcomes=rng.choice(_LISTS),
            clob_token_ids=rng.choice(_LISTS),
            volume_num=rng.choice([None, 0, -5, 500, 500, 1000, 30_000]),
        )
        for n in range(39)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    parent_ids = {0: "0", 1: "0", 2: "3", 3: "2", 4: None, 5: "stranger"}
    rows = [
        make_event(
            id=str(event_id := rng.randrange(16)),
            created_at=rng.choice([BASE_TIME, _random_time(rng), _random_time(rng)]),
            slug=rng.choice(
                ["weather", "money", "rain", "games", "Games", "side1", None]
            ),
            category=rng.choice(
                ["Crypto", " SPORTS ", "sports", "Weather", "\tSports", "", " ", None]
            ),
            active=rng.choice([True, True, True, None]),
            closed=rng.choice([False, False, False, None]),
            volume=rng.choice([None, 0, 10.5, 2000]),
            liquidity=rng.choice([None, 0, -1, 40, 900]),
            parent_event=parent_ids.get(
                event_id, str(rng.choice([event_id - 1, event_id - 1, 4]))
            ),
        )
        for _ in range(120)
    ]
    return _deduplicate_by_key(rows, EVENTS)


def _generate_record(
    rng: random.Random, entity: Entity, stored_trades: list[dict]
) -> str:
    if rng.random() < 0.03:
        return rng.choice(["null", "17", '"gone"', "[]", "{}", '"{}"'])
    if entity is TRADES:
        stored_trade = rng.choice(stored_trades[:150])
        payload = {
            "proxyWallet": stored_trade["proxy_wallet"],
            "conditionId": stored_trade["condition_id"],
            "transactionHash": rng.choice([stored_trade["transaction_hash"], "fresh"]),
            "timestamp": stored_trade["timestamp"],
            "slug": rng.choice(_SLUGS),
            "size": rng.choice([10, 20, 900, 1500.25]),
            "price": rng.choice([0.3, 0.5]),
        }
    else:
        payload = {
            "id": rng.choice([str, int])(rng.randrange(20)),
            "createdAt": "2025-03-01T12:00:00Z",
        }
        payload["slug"] = rng.choice(_EVENT_SLUGS)
        payload["tags"] = rng.choice(
            [
                [{"id": "1"}, {"id": 1}, {"id": 9}],
                [{"id": "2"}, "3", {"id": 1.5}, {}],
                "1",
                [],
            ]
        )
    members = [
        (key, json.dumps(value))
        for key, value in payload.items()
        if rng.random() < 0.97
    ]

    # These fields are appended last, so any duplicate keys override the values above.
    for field in rng.sample(entity.fields, 4):
        valid_literals, invalid_literals = _JSON_LITERALS.get(
            field.kind, _JSON_LITERALS["decimal"]
        )
        literal = rng.choice(
            invalid_literals
            if invalid_literals and rng.random() < 0.07
            else [*valid_literals, "null"]
        )
        members.append((field.feed_key or field.name.upper(), literal))
    return "{" + ", ".join(f'"{key}": {literal}' for key, literal in members) + "}"


def _generate_pages(rng: random.Random, stored_trades: list[dict]) -> list[dict]:
    feeds = [(entity.feed, entity) for entity in ENTITIES] * 3 + [
        ("Trades", TRADES),
        ("series", TAGS),
    ]
    pages = []
    for feed_index, (feed, entity) in enumerate(feeds):
        for offset in rng.choice(
            [(0, 100, 200), (0, 0, 100, 300), (100, 200), (0, 50, 100)]
        ):
            page_size = rng.choice([100, 100, 101, 99, 30])
            records_json = (
                "["
                + ",".join(
                    _generate_record(rng, entity, stored_trades)
                    for _ in range(page_size)
                )
                + "]"
            )
            body = rng.choice(
                [records_json, f'{{"count": {page_size}, "data": {records_json}}}']
            )
            fetched_at = time_at(rng.randrange(3))
            pages.append(
                page(
                    body,
                    entity=feed,
                    poll_id=feed_index // 2,
                    page_offset=offset,
                    fetched_at=fetched_at,
                )
            )
    for index, body in enumerate(_FAILED_BODIES):
        pages.append(
            page(
                body,
                entity=rng.choice([TRADES, MARKETS]).feed,
                poll_id=index,
                fetched_at=time_at(9),
            )
        )
    pages += [
        page(body, entity="tags", poll_id=100 + index)
        for index, body in enumerate(_EMPTY_BODIES)
    ]
    pages += [page("<html>", entity="only failures"), *rng.sample(pages, 8)]
    return rng.sample(pages, len(pages))


def _generate_exports(
    rng: random.Random, rows: list[dict], layout: CsvLayout
) -> list[dict]:
    def format_csv_field(value) -> str:
        if isinstance(value, datetime):
            return f"{value + timedelta(hours=2):%Y-%m-%d %H:%M:%S}"
        text = (
            ""
            if value is None
            else json.dumps(value) if isinstance(value, bool) else str(value)
        )
        must_quote = any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    def generate_csv_line() -> str:
        numeric_column = "size" if layout is TRADE_CSV_LAYOUT else "liquidity"
        overrides = [
            {},
            {},
            {numeric_column: rng.choice([7, None, "1e1"])},
            {"transaction_hash": "fresh", "bio": "new"},
        ]
        overrides += [
            {numeric_column: "n/a"},
            {"created_at": rng.choice([None, "2025-03-01"])},
        ]
        row = rng.choice(rows[:12]) | rng.choice(overrides)
        text = ",".join(format_csv_field(row.get(name)) for name in layout.columns)
        return rng.choice([text] * 12 + [text + ",", text + ",x,y", "", " ", "too,few"])

    header = ",".join(f'"{layout.headings.get(name, name)}"' for name in layout.columns)
    empty_fields = "," * (len(layout.columns) - 1)
    suffixes = [
        "",
        "\n",
        "\n\n",
        '\nx,"cut, here\n',
        f'\n{empty_fields}"2025-03-01 12:00:00',
        f'\n{empty_fields}"""',
    ]
    contents = [header, header + "\n"] + [
        "\n".join([header, *(generate_csv_line() for _ in range(14))]) + suffix
        for suffix in suffixes
    ]
    return [
        {
            "export_id": 10 - index,
            "exported_at": time_at(index // 2 * 0.5),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]
