"""Definitions of the four stored entities: schemas, feed-to-column mappings and upsert rules."""

from dataclasses import dataclass, replace

STRING = "string"
BOOLEAN = "boolean"
INT = "int"
DOUBLE = "double"
TIMESTAMP = "timestamp"
SHARES = "decimal(18,6)"
PRICE = "decimal(9,6)"
AMOUNT = "decimal(20,6)"
EPOCH = "epoch"
JSON = "json"

_STORED_AS = {EPOCH: "bigint", JSON: "string"}


@dataclass(frozen=True)
class Field:
    """A column of a stored table.

    `source` overrides the feed key, which defaults to the column name in camelCase. `default` applies when the
    key is missing, but not when it is null. `if_blank` replaces a missing, null or empty value, and `derived`
    computes a column that has no feed key. Both are SQL expressions, in which `{column}` refers to another
    column of the record and `fetched_at` to the fetch time of its page.
    """

    name: str
    kind: str = STRING
    source: str | None = None
    default: bool | int | None = None
    if_blank: str | None = None
    derived: str | None = None

    @property
    def sql_type(self) -> str:
        return _STORED_AS.get(self.kind, self.kind)

    @property
    def feed_key(self) -> str | None:
        if self.derived:
            return None
        head, *tail = self.name.split("_")
        return self.source or head + "".join(
            word[0].upper() + word[1:] for word in tail
        )


@dataclass(frozen=True)
class Entity:
    """A feed and its target table.

    On a conflict on `keys`, an upsert updates only the `mutable` columns and sets the `touched` column, if
    any, to the run time. `id_column` and `context_column` identify a record in receipts and rejects.
    The table is partitioned by `partition_name`: the key column `time_column` truncated to `partition_unit` in UTC.
    """

    feed: str
    table: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    mutable: tuple[str, ...]
    id_column: str
    context_column: str
    context_length: int | None = None
    touched: str | None = "updated_at"
    time_column: str = "created_at"
    partition_name: str = "created_date"
    partition_unit: str = "day"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.sql_type}" for field in self.fields)

    @property
    def feed_keys(self) -> list[str]:
        return [field.feed_key for field in self.fields if field.feed_key]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def also_overwriting(self, *columns: str) -> "Entity":
        """Return a copy of this entity that also updates `columns` on a key conflict."""
        invalid_columns = set(columns) - (
            set(self.columns) - {*self.keys, self.touched}
        )
        if invalid_columns:
            raise ValueError(
                f"a conflict cannot overwrite {sorted(invalid_columns)} in {self.table}"
            )
        return replace(self, mutable=tuple(dict.fromkeys(self.mutable + columns)))

    def narrowed(self, table: str, *columns: str) -> "Entity":
        """Return a copy of this entity that targets `table` and has only the key columns and `columns`."""
        return replace(
            self,
            table=table,
            fields=tuple(self.field(name) for name in (*self.keys, *columns)),
        )


# Table schemas in stored column order, with each column's feed key and default.
TRADES = Entity(
    feed="trades",
    table="trades",
    fields=(
        Field("proxy_wallet"),
        Field("transaction_hash"),
        Field("condition_id"),
        Field("side"),
        Field("asset"),
        Field("size", SHARES),
        Field("price", PRICE),
        Field("timestamp", EPOCH),
        Field(
            "trade_time",
            TIMESTAMP,
            derived="timestamp_seconds(coalesce({timestamp}, 0))",
        ),
        Field("title"),
        Field("slug"),
        Field("icon"),
        Field("event_slug"),
        Field("outcome"),
        Field("outcome_index", INT),
        Field("name"),
        Field("pseudonym"),
        Field("bio"),
        Field("profile_image"),
        Field("profile_image_optimized"),
        Field("created_at", TIMESTAMP, derived="fetched_at"),
    ),
    keys=("trade_time", "proxy_wallet", "condition_id", "transaction_hash"),
    mutable=("size", "price"),
    id_column="proxy_wallet",
    context_column="condition_id",
    touched=None,
    time_column="trade_time",
    partition_name="trade_date",
)

MARKETS = Entity(
    feed="markets",
    table="markets",
    fields=(
        Field("market_id", source="id"),
        Field("condition_id"),
        Field("question_id", source="questionID"),
        Field("question"),
        Field("description"),
        Field("market_slug", source="slug"),
        Field("active", BOOLEAN, default=False),
        Field("closed", BOOLEAN, default=False),
        Field("archived", BOOLEAN, default=False),
        Field("accepting_orders", BOOLEAN, default=False),
        Field("enable_order_book", BOOLEAN, default=False),
        Field("end_date_iso", TIMESTAMP, source="end_date_iso"),
        Field("game_start_time", TIMESTAMP, source="game_start_time"),
        Field("minimum_order_size", SHARES, source="orderMinSize"),
        Field("minimum_tick_size", PRICE, source="orderPriceMinTickSize"),
        Field("maker_base_fee", INT, default=0),
        Field("taker_base_fee", INT, default=0),
        Field("seconds_delay", INT, default=0),
        Field("fpmm_live", BOOLEAN),
        Field("neg_risk", BOOLEAN, default=False),
        Field("neg_risk_market_id", source="negRiskMarketID"),
        Field("clob_token_ids"),
        Field("notifications_enabled", BOOLEAN, default=True),
        Field("icon"),
        Field("image"),
        Field("liquidity", AMOUNT),
        Field("outcomes"),
        Field("volume_num", AMOUNT),
        Field("created_at", TIMESTAMP),
        Field("updated_at", TIMESTAMP),
    ),
    keys=("market_id", "created_at"),
    mutable=("active", "closed", "archived", "accepting_orders"),
    id_column="market_id",
    context_column="question",
    context_length=100,
    partition_name="created_month",
    partition_unit="month",
)

EVENTS = Entity(
    feed="events",
    table="market_events",
    fields=(
        Field("id"),
        Field("ticker"),
        Field("slug"),
        Field("title", if_blank="concat('Event ', {id})"),
        Field("subtitle"),
        Field("description"),
        Field("resolution_source"),
        Field("start_date", TIMESTAMP),
        Field("creation_date", TIMESTAMP, if_blank="fetched_at"),
        Field("end_date", TIMESTAMP),
        Field("published_at", TIMESTAMP, source="published_at"),
        Field("created_at", TIMESTAMP, derived="fetched_at"),
        Field("updated_at", TIMESTAMP, derived="fetched_at"),
        Field("image"),
        Field("icon"),
        Field("featured_image"),
        Field("active", BOOLEAN, default=False),
        Field("closed", BOOLEAN, default=False),
        Field("archived", BOOLEAN, default=False),
        Field("new", BOOLEAN, default=False),
        Field("featured", BOOLEAN, default=False),
        Field("restricted", BOOLEAN, default=False),
        Field("is_template", BOOLEAN, default=False),
        Field("comments_enabled", BOOLEAN, default=True),
        Field("enable_order_book", BOOLEAN, default=False),
        Field("neg_risk", BOOLEAN, default=False),
        Field("liquidity", AMOUNT),
        Field("volume", AMOUNT),
        Field("open_interest", AMOUNT),
        Field("competitive", DOUBLE),
        Field("volume_24hr", AMOUNT),
        Field("volume_1wk", AMOUNT),
        Field("volume_1mo", AMOUNT),
        Field("volume_1yr", AMOUNT),
        Field("liquidity_amm", AMOUNT),
        Field("liquidity_clob", AMOUNT),
        Field("neg_risk_fee_bips", INT),
        Field("comment_count", INT, default=0),
        Field("sort_by"),
        Field("category"),
        Field("subcategory"),
        Field("template_variables"),
        Field("created_by"),
        Field("updated_by"),
        Field("disqus_thread"),
        Field("parent_event"),
        Field("neg_risk_market_id", source="negRiskMarketID"),
        Field("image_optimized", JSON),
        Field("icon_optimized", JSON),
        Field("featured_image_optimized", JSON),
        Field("sub_events", JSON),
    ),
    keys=("id", "created_at"),
    mutable=(
        "ticker",
        "slug",
        "title",
        "subtitle",
        "description",
        "active",
        "closed",
        "archived",
        "featured",
        "liquidity",
        "volume",
        "open_interest",
        "volume_24hr",
        "volume_1wk",
        "volume_1mo",
        "volume_1yr",
        "liquidity_amm",
        "liquidity_clob",
        "comment_count",
    ),
    id_column="id",
    context_column="title",
    context_length=100,
)

TAGS = Entity(
    feed="tags",
    table="market_tags",
    fields=(
        Field("id"),
        Field("label"),
        Field("slug"),
        Field("force_show", BOOLEAN),
        Field("created_at", TIMESTAMP),
        Field("published_at", TIMESTAMP),
        Field("created_by"),
        Field("updated_by"),
        Field("updated_at", TIMESTAMP),
        Field("force_hide", BOOLEAN),
        Field("is_carousel", BOOLEAN),
    ),
    keys=("id", "created_at"),
    mutable=("label", "slug", "force_show", "published_at", "created_by", "updated_by"),
    id_column="id",
    context_column="label",
    partition_name="created_year",
    partition_unit="year",
)

ENTITIES = (TRADES, MARKETS, EVENTS, TAGS)
FEEDS = tuple(entity.feed for entity in ENTITIES)


def get_entities_for_feeds(feeds: tuple[str, ...]) -> tuple[Entity, ...]:
    """Return the entities for the given feed names."""
    unknown_feeds = set(feeds) - set(FEEDS)
    if unknown_feeds or not feeds:
        raise ValueError(f"feeds must be some of {FEEDS}, not {feeds}")
    return tuple(entity for entity in ENTITIES if entity.feed in feeds)
