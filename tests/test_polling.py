"""Test pagination of recorded and live feeds, using file URLs to stub the remote service."""

import json
from itertools import count

import pytest

from spyhop import jobs
from spyhop.ingest import polling
from tests.support import naive_feed
from tests.support.rows import (
    assert_same_rows,
    load,
    page,
    make_trade_record,
    collect_values,
    write_tables,
)


def simulate_polls(pages):
    """Simulate offset pagination, yielding each poll's key, pages read, and resume offset (None if complete)."""
    parsed_pages = naive_feed.parse_pages(pages)
    responses = {
        (p["entity"], p["poll_id"], p["page_offset"]): p
        for p in parsed_pages
        if p["status"] != "failed"
    }
    for poll_key in {(p["entity"], p["poll_id"]) for p in parsed_pages}:
        pages_read = []
        for offset in count(0, 100):
            response = responses.get((*poll_key, offset))
            pages_read += [response] if response else []
            if not response or len(response["records"]) < 100:
                yield poll_key, pages_read, None if response else offset
                break


def test_scan_matches_sequential_pagination(spark, data_dir, tmp_path):
    polls = list(simulate_polls(load(data_dir, "feed_pages")))
    expected = [
        {
            "entity": entity,
            "poll_id": poll_id,
            "pages_read": len(pages_read),
            "records": sum(len(p["records"]) for p in pages_read),
        }
        | {
            "state": "complete" if resume_offset is None else "interrupted",
            "resume_offset": resume_offset,
        }
        for (entity, poll_id), pages_read, resume_offset in polls
    ]
    assert_same_rows(
        jobs.paged_feed_scan(spark, data_dir, output_dir=tmp_path), expected
    )
    assert sorted(
        (row["page_id"], row["record_pos"]) for row in load(tmp_path, "feed_records")
    ) == sorted(
        (p["page_id"], position)
        for _, pages_read, _ in polls
        for p in pages_read
        for position in range(len(p["records"]))
    )


def test_page_size_is_configurable(spark, tmp_path):
    pages = [
        page(body, poll_id=1, page_offset=offset)
        for offset, body in ((0, [1, 2]), (2, [3]), (4, [5, 6]))
    ]
    result_df = jobs.paged_feed_scan(
        spark, write_tables(tmp_path, feed_pages=pages), page_size=2
    )
    assert collect_values(result_df, "pages_read", "records", "state") == [
        (2, 3, "complete")
    ]


def test_live_poll_throttles_retries_resumes_and_lands_pages_for_ingestion(
    spark, tmp_path, monkeypatch
):
    def stub_response(offset, size):
        records = [
            make_trade_record(transactionHash=offset + position)
            for position in range(size)
        ]
        (tmp_path / f"trades-100-{offset}.json").write_text(
            json.dumps({"data": records})
        )

    def run_poll():
        urls = {"trades": f"{tmp_path.as_uri()}/trades-{{limit}}-{{offset}}.json"}
        pages_df = jobs.live_feed_poll(
            spark, tmp_path, urls=urls, pages_dir=tmp_path / "pages", attempts=2
        )
        return collect_values(
            pages_df.orderBy("fetched_at"), "poll_id", "page_offset", "record_count"
        )

    sleep_calls = []
    monkeypatch.setattr(polling, "sleep", sleep_calls.append)
    stub_response(0, 100)
    assert run_poll() == [(1, 0, 100), (1, 100, None), (1, 100, None)]
    assert sleep_calls == [10, 10]

    stub_response(100, 37)
    assert run_poll()[3:] == [(1, 100, 37)]
    assert run_poll()[4:] == [(2, 0, 100), (2, 100, 37)]
    trades_df = jobs.ingest_trades(spark, tmp_path, pages_dir=tmp_path / "pages")
    assert sorted(map(int, collect_values(trades_df, "transaction_hash"))) == list(
        range(137)
    )


def test_live_poll_rejects_unknown_feed(spark, tmp_path):
    with pytest.raises(ValueError, match="series"):
        jobs.live_feed_poll(spark, tmp_path, urls={"series": tmp_path.as_uri()})
