"""Services that fetch feed pages.

A service maps a DataFrame of requests (`entity`, `poll_id`, `page_offset`) to at most one page per request.
"""

from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.defaults import PAGE_SIZE
from spyhop.entities import FEEDS, get_entities_for_feeds
from spyhop.sources.pages import POLL_KEY
from spyhop.sources.tables import PAGE_SCHEMA

REQUEST_KEY = (*POLL_KEY, "page_offset")

FeedService = Callable[[DataFrame], DataFrame]


def http_service(urls: Mapping[str, str], timeout_seconds: float = 30) -> FeedService:
    """Create a service that fetches pages over HTTP, given one URL template per feed.

    `{limit}` and `{offset}` are substituted and other query parameters are left unchanged, as in
    `https://feeds.example/trades?limit={limit}&offset={offset}&order=createdAt&ascending=true`.
    Any failed request yields a page with a null body, which marks the page as failed.
    """
    url_templates = {
        entity.feed: urls[entity.feed] for entity in get_entities_for_feeds(tuple(urls))
    }

    def fetch_page(entity: str, poll_id: int, page_offset: int) -> dict:
        url = url_templates[entity].format(limit=PAGE_SIZE, offset=page_offset)
        try:
            with urlopen(
                Request(url, headers={"User-Agent": "spyhop"}), timeout=timeout_seconds
            ) as response:
                body = response.read().decode()
        except (OSError, HTTPException, UnicodeDecodeError):
            body = None
        now = datetime.now(UTC)
        # Each feed is fetched sequentially, so the timestamp and feed uniquely identify a page.
        page_id = round(now.timestamp() * 1e6) * len(FEEDS) + FEEDS.index(entity)
        return dict(
            page_id=page_id,
            entity=entity,
            poll_id=poll_id,
            page_offset=page_offset,
            fetched_at=now,
            body=body,
        )

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                yield pd.DataFrame([fetch_page(*request)])

    def fetch_pages(requests: DataFrame) -> DataFrame:
        # Use one connection per feed: throughput is bound by the service's rate limit, not by cluster size.
        partitioned_requests = requests.select(*REQUEST_KEY).repartition(
            len(url_templates), "entity"
        )
        return partitioned_requests.sortWithinPartitions(*REQUEST_KEY).mapInPandas(
            fetch_partition, PAGE_SCHEMA
        )

    return fetch_pages


def select_best_pages(counted_pages: DataFrame) -> DataFrame:
    """Return `page_id` and `record_count` of each request's latest successful page, or else its latest failed one."""
    sort_key = F.struct(
        F.col("record_count").isNotNull(), "fetched_at", "page_id", "record_count"
    )
    best_pages = counted_pages.groupBy(*REQUEST_KEY).agg(F.max(sort_key).alias("best"))
    return best_pages.select(*REQUEST_KEY, "best.page_id", "best.record_count")
