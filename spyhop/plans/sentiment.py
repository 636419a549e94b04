"""Lexicon-based sentiment of social media posts about each outcome, compared with its price changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spyhop.functions.times import utc_date
from spyhop.operators.joins import join_lookup
from spyhop.plans.prices import daily_closes
from spyhop.sources.tables import (
    POST_SCHEMA,
    SENTIMENT_WORD_SCHEMA,
    read_markets,
    read_table,
    read_trades,
)

# English negations that invert the next word's polarity, and intensifiers that may appear between the two.
NEGATIONS = ("cannot", "hardly", "never", "not", r"\p{L}+n['’]t")
INTENSIFIERS = ("quite", "really", "so", "that", "too", "very")

# Matches a URL or @mention, which is not scored, or a word with an optional preceding negation.
_PHRASE_PATTERN = rf"(?U)https?://\S+|@\w+|(\b(?:{'|'.join(NEGATIONS)})[\s-]+(?:(?:{'|'.join(INTENSIFIERS)})\s+)?)?(\w+)"

_OUTCOME_KEY = ("slug", "outcome")


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate posts and compute `score`: the sum of the `lexicon` weights of their words, or null if none match.

    Matching is case-insensitive and on whole words. A negation inverts the next word's weight, as in "not very likely".
    """
    capture_groups = (
        F.regexp_extract_all(F.lower("text"), F.lit(_PHRASE_PATTERN), group)
        for group in (1, 2)
    )
    post_cols = ["post_id", "posted_at", "author", *_OUTCOME_KEY]
    tokens = posts.dropDuplicates(["post_id"]).select(
        *post_cols,
        F.inline_outer(F.arrays_zip(*capture_groups)).alias("negation", "word"),
    )
    weights = lexicon.groupBy("word").agg(F.avg("weight").alias("weight"))
    weighted_tokens = join_lookup(tokens, weights, "word", "left")
    return weighted_tokens.groupBy(*post_cols).agg(
        F.expr("sum(IF(negation = '', weight, -weight)) AS score")
    )


def compare_sentiment_to_prices(
    posts: DataFrame, lexicon: DataFrame, trades: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute `sentiment` per slug, outcome and UTC day with posts, alongside same-day and next-day price changes.

    Sentiment is the average of each author's mean score, so frequent posters carry no extra weight.
    `mood_foretold_move` indicates whether the next day's change has the same sign as the sentiment; it is null if
    either is zero or null. Posts with a null timestamp, slug or outcome are dropped.
    """
    daily_sentiment = (
        score_posts(posts.dropna(subset=["posted_at", *_OUTCOME_KEY]), lexicon)
        .groupBy(*_OUTCOME_KEY, utc_date("posted_at").alias("day"), "author")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.expr("score > 0")).alias("backing_posts"),
            F.count_if(F.expr("score < 0")).alias("doubting_posts"),
            F.avg("score").alias("mood"),
        )
        .groupBy(*_OUTCOME_KEY, "day")
        .agg(
            F.count("author").alias("authors"),
            *(
                F.sum(name).alias(name)
                for name in ("posts", "backing_posts", "doubting_posts")
            ),
            F.round(F.avg("mood"), 9).alias("sentiment"),
        )
    )
    next_change = F.lead("price_change").over(
        Window.partitionBy(*_OUTCOME_KEY).orderBy("price_date")
    )
    prices = daily_closes(trades, _OUTCOME_KEY).select(
        *_OUTCOME_KEY,
        F.col("price_date").alias("day"),
        "close_price",
        "price_change",
        next_change.alias("next_change"),
    )
    market_names = markets.groupBy(F.col("market_slug").alias("slug")).agg(
        F.expr("max_by(question, (created_at, market_id)) AS market_name")
    )
    return join_lookup(
        daily_sentiment.join(prices, [*_OUTCOME_KEY, "day"], "left"),
        market_names,
        "slug",
        "left",
    ).withColumn("mood_foretold_move", F.expr("nullif(sentiment * next_change, 0) > 0"))


def market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score `posts` with the `sentiment_words` lexicon and compare with price changes per market, outcome and day."""
    posts = read_table(spark, data_dir, "posts", POST_SCHEMA)
    lexicon = read_table(spark, data_dir, "sentiment_words", SENTIMENT_WORD_SCHEMA)
    return compare_sentiment_to_prices(
        posts, lexicon, read_trades(spark, data_dir), read_markets(spark, data_dir)
    )
