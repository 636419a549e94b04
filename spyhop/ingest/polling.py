"""Offset-based feed pagination. A poll reads offsets 0, 100, 200 and so on, until the first page that is not full."""

import logging
from collections.abc import Mapping
from time import sleep

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.defaults import PAGE_SIZE, POLL_SECONDS
from spyhop.folders import Folder, resolve_output_location, scratch_scope
from spyhop.functions import variants
from spyhop.functions.trades import TRADE_KEY, TRADE_ORDER
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.ranking import with_row_number
from spyhop.sources.feed_services import (
    REQUEST_KEY,
    FeedService,
    select_best_pages,
    http_service,
)
from spyhop.sources.outputs import refresh_table
from spyhop.sources.pages import PAGE_COLUMNS, POLL_KEY, classify_pages, parse_pages
from spyhop.sources.tables import PAGE_SCHEMA, read_pages, read_trades

logger = logging.getLogger(__name__)


def paged_feed_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = PAGE_SIZE,
    pages_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay pagination for every recorded poll, and report whether it is complete or where it must resume.

    The records read are written to the table `feed_records` in `output_dir`.
    """
    pages = classify_pages(read_pages(spark, data_dir, pages_dir), stop_at_end=False)
    responses = materialize(select_best_pages(pages))
    stop_offsets = materialize(
        find_stop_offsets(responses, _build_initial_requests(responses), page_size)
    )
    scanned_pages = join_lookup(responses, stop_offsets, POLL_KEY).filter(
        f"record_count IS NOT NULL AND page_offset BETWEEN 0 AND stop_offset AND page_offset % {page_size} = 0"
    )

    records = (
        pages.join(scanned_pages, "page_id", "semi")
        .selectExpr(*PAGE_COLUMNS, "posexplode(records) AS (record_pos, record)")
        .withColumn("record", F.expr(variants.to_json_string("record")))
    )
    refresh_table(records, resolve_output_location(spark, output_dir), "feed_records")

    totals = scanned_pages.groupBy(*POLL_KEY).agg(
        F.count("*").alias("pages_read"), F.sum("record_count").alias("records")
    )
    return stop_offsets.join(totals, list(POLL_KEY), "left").selectExpr(
        *POLL_KEY,
        "coalesce(pages_read, 0) AS pages_read",
        "coalesce(records, 0) AS records",
        "IF(complete, 'complete', 'interrupted') AS state",
        "IF(complete, NULL, stop_offset) AS resume_offset",
    )


def find_stop_offsets(
    responses: DataFrame, start_requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the `stop_offset` of each poll in `start_requests`, and whether the poll is `complete`.

    Pagination requests the start offset and the offset after each full page, and stops at the first of those
    without a full page. This takes a single aggregation and no iteration, regardless of the poll's length.
    """
    if page_size < 1:
        raise ValueError(f"a page holds at least one record, not {page_size}")
    next_requests = responses.filter(
        f"record_count >= {page_size} AND page_offset >= 0 AND page_offset % {page_size} = 0"
    ).selectExpr(*POLL_KEY, f"page_offset + {page_size} AS page_offset")
    requested_pages = (
        start_requests.select(*REQUEST_KEY)
        .union(next_requests)
        .join(responses, list(REQUEST_KEY), "left")
    )
    stop_page = F.min(F.struct("page_offset", "record_count")).alias("stop")
    return (
        requested_pages.filter(f"record_count IS NULL OR record_count < {page_size}")
        .groupBy(*POLL_KEY)
        .agg(stop_page)
        .selectExpr(
            *POLL_KEY,
            "stop.page_offset AS stop_offset",
            "stop.record_count IS NOT NULL AS complete",
        )
    )


def live_feed_poll(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Mapping[str, str],
    pages_dir: str | None = None,
    pause_seconds: float = POLL_SECONDS,
    attempts: int = 3,
) -> DataFrame:
    """Fetch the feeds page by page into `pages_dir`, resuming after existing pages, and list all landed pages.

    `urls` maps each feed to a URL template (see `http_service`). Each run resumes a feed's interrupted poll,
    or starts a new poll if there is none.
    """
    service = http_service(urls)
    landing = Folder(spark, resolve_output_location(spark, pages_dir))
    landing.make()

    def read_landed_pages() -> DataFrame:
        return parse_pages(
            spark.read.schema(PAGE_SCHEMA).parquet(landing.location), keep_records=False
        )

    responses = select_best_pages(read_landed_pages())
    stop_offsets = find_stop_offsets(
        responses, _build_initial_requests(responses)
    ).filter(F.col("entity").isin(*urls))
    resume_requests = stop_offsets.filter("NOT complete").selectExpr(
        *POLL_KEY, "stop_offset AS page_offset"
    )
    poll_feeds(
        service,
        resume_requests.union(_build_next_poll_requests(stop_offsets, list(urls))),
        landing.location,
        pause_seconds,
        attempts,
    )
    return (
        read_landed_pages()
        .selectExpr(*PAGE_COLUMNS, "record_count", "record_count IS NULL AS failed")
        .distinct()
    )


def poll_feeds(
    service: FeedService,
    start_requests: DataFrame,
    landing_dir: str,
    pause_seconds: float,
    attempts: int,
) -> None:
    """Advance the oldest poll of each feed in `start_requests` page by page, appending the pages to `landing_dir`.

    The service's rate limit allows one request per feed at a time, so the driver tracks only one poll per feed.
    Failed pages are also written, and a poll is left interrupted after `attempts` consecutive failures.
    """
    spark = start_requests.sparkSession
    oldest_polls = start_requests.groupBy("entity").agg(
        F.min(F.struct("poll_id", "page_offset")).alias("start")
    )
    polls = {
        row.entity: row.asDict()
        for row in oldest_polls.selectExpr(
            "entity", "start.*", "0 AS failures"
        ).collect()
    }
    while polls:
        logger.info("fetching %s", list(polls.values()))
        with scratch_scope():
            # Materialize immediately so that later actions cannot refetch a page and see different content.
            fetched = materialize(
                service(
                    spark.createDataFrame(pa.Table.from_pylist(list(polls.values())))
                )
            )
            fetched.write.mode("append").parquet(landing_dir)
            responses = (
                parse_pages(fetched, keep_records=False)
                .select("entity", "record_count")
                .collect()
            )
        for feed, record_count in responses:
            poll = polls.pop(feed)
            if record_count is None and poll["failures"] + 1 < attempts:
                polls[feed] = poll | {"failures": poll["failures"] + 1}
            elif record_count is not None and record_count >= PAGE_SIZE:
                polls[feed] = poll | {
                    "failures": 0,
                    "page_offset": poll["page_offset"] + PAGE_SIZE,
                }
        if polls:
            sleep(pause_seconds)


def _build_initial_requests(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(*POLL_KEY, "0L AS page_offset").distinct()


def _build_next_poll_requests(stop_offsets: DataFrame, feeds: list[str]) -> DataFrame:
    """Build the first request of a new poll for each feed that has no interrupted poll."""
    history = stop_offsets.groupBy("entity").agg(
        F.max("poll_id").alias("last_poll"), F.bool_and("complete").alias("idle")
    )
    return (
        stop_offsets.sparkSession.range(1)
        .select(F.explode(F.lit(feeds)).alias("entity"))
        .join(history, "entity", "left")
        .filter("coalesce(idle, true)")
        .selectExpr(
            "entity", "coalesce(last_poll, 0) + 1 AS poll_id", "0L AS page_offset"
        )
    )


def ordered_trade_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign each stored trade its page offset and position in a feed ordered by creation time."""
    trades = read_trades(spark, data_dir).select(*TRADE_KEY, "created_at")
    return with_row_number(trades, ["created_at", *TRADE_ORDER], "number").selectExpr(
        f"(number - 1) DIV {page_size} * {page_size} AS page_offset",
        f"int((number - 1) % {page_size}) AS record_pos",
        *trades.columns,
    )
