"""Case files for investigating suspected insiders.

Each case file is a set of rows rather than one nested record, so it scales to suspects with millions of trades.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.functions.trades import HAS_TIMESTAMP, TRADE_KEY, trade_value
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.plans.categories import with_category
from spyhop.plans.connections import get_latest_verdicts
from spyhop.plans.surveillance import find_well_timed_buys
from spyhop.plans.wallets import get_latest_profiles, mark_to_market
from spyhop.plans.whale_trades import filter_whales, compute_whale_thresholds
from spyhop.sources.tables import read_events, read_markets, read_reviews, read_trades

MIN_WELL_TIMED_BUYS = 2

_CASE_TRADE_COLUMNS = (
    *TRADE_KEY,
    "timestamp",
    "slug",
    "event_slug",
    "asset",
    "outcome",
    "side",
    "size",
    "price",
)
_ENTRY_COLUMNS = (
    "section",
    "occurred_at",
    "slug",
    "market_name",
    "category",
    "related_wallet",
    "amount",
    "detail",
)


def identify_suspects(
    trades: DataFrame,
    thresholds: DataFrame,
    well_timed_buys: DataFrame,
    reviews: DataFrame,
    min_buys: int,
) -> DataFrame:
    """Return wallets flagged by an analyst's verdict or by well-timed whale purchases, with the reason in `grounds`.

    Requiring at least half of the purchases to be well timed excludes active wallets that are occasionally lucky.
    """
    whale_buys = filter_whales(
        trades.filter(f"side = 'BUY' AND {HAS_TIMESTAMP}"), thresholds
    )
    flagged_by_timing = (
        well_timed_buys.groupBy("proxy_wallet")
        .agg(F.count("*").alias("hits"))
        .join(
            whale_buys.groupBy("proxy_wallet").agg(F.count("*").alias("buys")),
            "proxy_wallet",
        )
        .filter(f"hits >= {min_buys} AND 2 * hits >= buys")
        .selectExpr(
            "proxy_wallet",
            "concat(hits, ' of ', buys, ' whale purchases preceded a sharp rise') AS timing",
        )
    )
    flagged_by_review = (
        get_latest_verdicts(reviews)
        .filter("insider")
        .selectExpr("proxy_wallet", "'judged an insider' AS verdict")
    )
    suspects = materialize(
        flagged_by_timing.join(flagged_by_review, "proxy_wallet", "full")
    )
    profiles = get_latest_profiles(
        join_lookup(trades, suspects, "proxy_wallet", "semi")
    )
    return suspects.join(profiles, "proxy_wallet").selectExpr(
        "proxy_wallet",
        "name",
        "pseudonym",
        "concat_ws('; ', verdict, timing) AS grounds",
    )


def assemble_case_files(
    trades: DataFrame,
    markets: DataFrame,
    events: DataFrame,
    reviews: DataFrame,
    min_well_timed_buys: int = MIN_WELL_TIMED_BUYS,
) -> DataFrame:
    """Return one row per suspect and case file entry. `section` gives the entry type and the meaning of `amount`.

    - `evidence`: a whale purchase before a sharp price rise, and the unrealized gain a day later;
    - `review`: an analyst's verdict, including those in the wallet's favour;
    - `timeline`: a trade and its value;
    - `linked_wallet`: a wallet that shares transactions with the suspect, and the suspect's traded value in them;
    - `profit`: the profit or loss on one outcome token, marked to its last price.
    """
    thresholds = compute_whale_thresholds(trades)
    well_timed_buys = materialize(find_well_timed_buys(trades, thresholds))
    suspects = materialize(
        identify_suspects(
            trades, thresholds, well_timed_buys, reviews, min_well_timed_buys
        )
    )
    suspect_trades = materialize(
        join_lookup(
            trades.select(*_CASE_TRADE_COLUMNS), suspects, "proxy_wallet", "semi"
        )
    )

    sections = {
        "evidence": well_timed_buys.selectExpr(
            "proxy_wallet",
            "trade_time AS occurred_at",
            "slug",
            "paper_gain AS amount",
            "concat('bought at ', double(price), ', traded at ', double(later_price), ' within a day') AS detail",
        ),
        "review": reviews.selectExpr(
            "proxy_wallet",
            "reviewed_at AS occurred_at",
            "CASE insider WHEN true THEN 'insider' WHEN false THEN 'not an insider' ELSE 'undecided' END AS detail",
        ),
        "timeline": with_category(suspect_trades, events).selectExpr(
            "proxy_wallet",
            f"IF({HAS_TIMESTAMP}, trade_time, NULL) AS occurred_at",
            "slug",
            "category",
            "double(size * price) AS amount",
            "concat_ws(' ', side, string(double(size)), outcome, concat('at ', double(price))) AS detail",
        ),
        "linked_wallet": _build_counterparty_entries(suspect_trades, trades),
        "profit": _build_profit_entries(suspect_trades, trades),
    }
    entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("section", F.lit(section)) for section, df in sections.items()),
    )
    market_names = markets.groupBy(F.col("market_slug").alias("slug")).agg(
        F.expr("max_by(question, (created_at, market_id)) AS market_name")
    )
    enriched_entries = join_lookup(
        join_lookup(entries, suspects, "proxy_wallet"), market_names, "slug", "left"
    )
    return enriched_entries.select(*suspects.columns, *_ENTRY_COLUMNS)


def _build_counterparty_entries(
    suspect_trades: DataFrame, trades: DataFrame
) -> DataFrame:
    """Build one entry per suspect and wallet sharing a transaction, regardless of its number of participants."""
    suspect_transactions = suspect_trades.groupBy(
        "proxy_wallet", "transaction_hash"
    ).agg(
        F.expr(f"min(trade_time) FILTER (WHERE {HAS_TIMESTAMP}) AS occurred_at"),
        F.sum(trade_value()).alias("amount"),
        F.count("*").alias("trades"),
    )
    participants = join_lookup(
        trades, suspect_trades.select("transaction_hash"), "transaction_hash", "semi"
    )
    participants = participants.selectExpr(
        "transaction_hash", "proxy_wallet AS related_wallet"
    ).distinct()
    return (
        join_lookup(participants, suspect_transactions, "transaction_hash")
        .filter("related_wallet != proxy_wallet")
        .groupBy("proxy_wallet", "related_wallet")
        .agg(
            F.min("occurred_at").alias("occurred_at"),
            F.sum("amount").cast("double").alias("amount"),
            F.expr("concat('trades in shared transactions: ', sum(trades)) AS detail"),
        )
    )


def _build_profit_entries(suspect_trades: DataFrame, trades: DataFrame) -> DataFrame:
    holdings = suspect_trades.groupBy("proxy_wallet", "asset").agg(
        F.max("slug").alias("slug"),
        F.expr(f"max(trade_time) FILTER (WHERE {HAS_TIMESTAMP}) AS occurred_at"),
    )
    return holdings.join(
        mark_to_market(suspect_trades, trades), ["proxy_wallet", "asset"]
    ).selectExpr(
        "proxy_wallet",
        "occurred_at",
        "slug",
        "profit AS amount",
        "concat(net_shares, ' shares left, last traded at ', double(last_price)) AS detail",
    )


def insider_case_files(
    spark: SparkSession,
    data_dir: str,
    *,
    min_well_timed_buys: int = MIN_WELL_TIMED_BUYS,
) -> DataFrame:
    """Assemble a case file for each suspected insider: evidence, verdicts, timeline, linked wallets and profits."""
    tables = (
        read(spark, data_dir)
        for read in (read_trades, read_markets, read_events, read_reviews)
    )
    return assemble_case_files(*tables, min_well_timed_buys)
