"""Test post sentiment scoring and its comparison with price changes. All posts defined here are synthetic."""

from datetime import date
from statistics import mean

import pytest

from spyhop import jobs
from spyhop.plans.sentiment import score_posts
from tests.support.rows import (
    make_arrow_table,
    time_at,
    load,
    make_market,
    collect_rows,
    make_trade,
    collect_values,
    write_tables,
)

WORD_WEIGHTS = {
    "bullish": 2,
    "likely": 1,
    "cheap": 1,
    "надёжно": 2,
    "unlikely": -1,
    "lose": -2,
    "doomed": -3,
}
LEXICON_ROWS = [
    {"word": word, "weight": weight} for word, weight in WORD_WEIGHTS.items()
]

EXPECTED_SCORES = {
    "BULLISH, #cheap": 3,
    "unlikely and overpriced": -1,
    "not very likely": -1,
    "NOT  cheap, not-doomed": 2,
    "they won’t lose": 2,
    "No. Likely, I think": 1,
    "a knot cheap enough": 1,
    "НАДЁЖНО 🚀": 2,
    "closed, see https://posts.example/doomed by @cheap": None,
    "filler " * 50_000 + "doomed": -3,
    "": None,
    None: None,
}


def make_post(post_id, text, seconds=0, **overrides):
    defaults = {"author": "a", "slug": "m", "outcome": "Yes"}
    return (
        {"post_id": post_id, "posted_at": time_at(seconds), "text": text}
        | defaults
        | overrides
    )


def test_posts_are_deduplicated_and_scored_on_full_text(spark):
    posts_df = spark.createDataFrame(
        make_arrow_table(
            "posts",
            [make_post(*id_and_text) for id_and_text in enumerate(EXPECTED_SCORES)] * 2,
        )
    )
    scored_df = score_posts(
        posts_df,
        spark.createDataFrame(make_arrow_table("sentiment_words", LEXICON_ROWS)),
    )
    assert collect_values(scored_df.orderBy("post_id"), "score") == list(
        EXPECTED_SCORES.values()
    )


def test_sentiment_is_compared_with_next_day_price_change(spark, tmp_path):
    day_seconds = 86_400
    post_specs = [
        ("bullish", 0),
        ("bullish", 1),
        ("hello", 2),
        ("doomed", day_seconds),
        ("doomed", 2 * day_seconds),
        ("cheap", 9 * day_seconds),
    ]
    posts = [make_post(post_id, *spec) for post_id, spec in enumerate(post_specs)]
    posts += [make_post(10, "unlikely", author="b"), make_post(11, "doomed", slug=None)]
    trades = [
        make_trade(trade_time=time_at(day_offset * day_seconds), price=price)
        for day_offset, price in ((0, 0.25), (1, 0.5), (3, 0.75))
    ]
    data_dir = write_tables(
        tmp_path,
        trades=trades,
        posts=posts,
        sentiment_words=LEXICON_ROWS,
        markets=[make_market(question="Q")],
    )

    daily_df = jobs.market_sentiment(spark, data_dir).filter("market_name = 'Q'")

    assert collect_values(
        daily_df.orderBy("day"),
        "day",
        "posts",
        "sentiment",
        "next_change",
        "mood_foretold_move",
    ) == [
        (date(2025, 3, 1), 4, 0.5, pytest.approx(0.25), True),
        (date(2025, 3, 2), 1, -3, 0, None),
        (date(2025, 3, 3), 1, -3, pytest.approx(0.25), False),
        (date(2025, 3, 10), 1, 1, None, None),
    ]


def test_sample_posts_are_all_counted_and_sentiment_tracks_same_day_price_change(
    spark, samples
):
    posts = load(samples / "sf0.1", "posts")
    daily_rows = collect_rows(jobs.market_sentiment(spark, samples / "sf0.1"))
    valid_post_ids = {
        row["post_id"]
        for row in posts
        if None not in (row["posted_at"], row["slug"], row["outcome"])
    }
    assert sum(row["posts"] for row in daily_rows) == len(valid_post_ids)
    nonzero_rows = [
        row for row in daily_rows if row["sentiment"] and row["price_change"]
    ]
    assert (
        mean(row["sentiment"] * row["price_change"] > 0 for row in nonzero_rows) > 0.5
    )
