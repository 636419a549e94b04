"""Data quality checks for broken references, stale volumes and ingestion lag, all of which distort whale reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.defaults import POLL_SECONDS
from spyhop.entities import MARKETS
from spyhop.functions.money import cast_to_double, decimal_literal, safe_ratio, total
from spyhop.functions.times import seconds_between, utc_date
from spyhop.functions.trades import HAS_TIMESTAMP, HAS_SIZE_AND_PRICE, trade_value
from spyhop.functions.variants import parse_string_array
from spyhop.operators.joins import join_lookup
from spyhop.operators.percentiles import exact_percentiles
from spyhop.sources.tables import read_events, read_markets, read_trades


def decode_outcomes(markets: DataFrame) -> DataFrame:
    """Explode each market's outcome and token arrays into one row per index, padding the shorter with nulls."""
    zip_expr = f"arrays_zip({parse_string_array('outcomes')}, {parse_string_array('clob_token_ids')})"
    exploded = markets.selectExpr(
        *MARKETS.keys,
        "condition_id",
        f"posexplode({zip_expr}) AS (outcome_index, pair)",
    )
    return exploded.selectExpr(
        *MARKETS.keys,
        "outcome_index",
        "condition_id",
        "pair.`0` AS outcome",
        "pair.`1` AS token_id",
    )


def market_outcome_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each market's JSON-encoded outcome and token arrays into one row per outcome."""
    return decode_outcomes(read_markets(spark, data_dir))


def audit_links(trades: DataFrame, markets: DataFrame, events: DataFrame) -> DataFrame:
    """Count trades per condition that are unpriced, match multiple markets, or match no market, event or token."""
    trade_refs = trades.groupBy("condition_id", "slug", "event_slug", "asset").agg(
        F.count("*").alias("linked"), F.count(trade_value()).alias("priced")
    )
    slug_counts = markets.groupBy(F.col("market_slug").alias("slug")).agg(
        F.count("*").alias("slug_rows")
    )
    event_slugs = events.selectExpr(
        "slug AS event_slug", "true AS has_event"
    ).distinct()
    tokens = (
        decode_outcomes(markets)
        .selectExpr("condition_id", "token_id AS asset", "true AS has_token")
        .distinct()
    )
    conditions = markets.selectExpr(
        "condition_id", "true AS condition_known"
    ).distinct()

    trade_refs = join_lookup(trade_refs, slug_counts, "slug", "left")
    trade_refs = join_lookup(trade_refs, event_slugs, "event_slug", "left")
    trade_refs = join_lookup(trade_refs, tokens, ["condition_id", "asset"], "left")
    violations = {
        "slug_unknown": "slug_rows IS NULL",
        "slug_repeated": "slug_rows > 1",
        "event_unknown": "has_event IS NULL",
        "token_unknown": "has_token IS NULL",
    }
    return (
        trade_refs.groupBy("condition_id")
        .agg(
            F.sum("linked").alias("trades"),
            F.expr("sum(linked - priced) AS unpriced"),
            *(
                F.expr(f"sum(IF({predicate}, linked, 0)) AS {name}")
                for name, predicate in violations.items()
            ),
        )
        .join(conditions, "condition_id", "left")
        .fillna(False, ["condition_known"])
    )


def trade_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity per market, including trades that whale reports would silently drop or duplicate."""
    return audit_links(
        read_trades(spark, data_dir),
        read_markets(spark, data_dir),
        read_events(spark, data_dir),
    )


def reconcile_volumes(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Compare each market's stored volume with its total trade value, marking it `stale` if the total is higher."""
    trade_totals = (
        trades.filter(HAS_SIZE_AND_PRICE)
        .groupBy(F.col("slug").alias("market_slug"))
        .agg(F.count("*").alias("trades"), total(trade_value()).alias("traded_value"))
    )
    status_expr = """
        CASE WHEN (volume_num > 0) IS NOT TRUE THEN 'no_volume'
             WHEN traded_value > volume_num THEN 'stale'
             ELSE 'ok' END
    """
    reconciled = (
        join_lookup(
            markets.select(*MARKETS.keys, "market_slug", "volume_num"),
            trade_totals,
            "market_slug",
            "left",
        )
        .fillna(0, ["trades", "traded_value"])
        .withColumns(
            {
                "coverage": safe_ratio("traded_value", "volume_num"),
                "status": F.expr(status_expr),
            }
        )
    )
    return cast_to_double(reconciled, "traded_value")


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each market's stored volume with ingested trades to detect stale denominators and low coverage."""
    return reconcile_volumes(
        read_trades(spark, data_dir), read_markets(spark, data_dir)
    )


def compute_daily_ingestion_lag(
    trades: DataFrame, late_seconds: float = POLL_SECONDS
) -> DataFrame:
    """Compute the median, p99 and maximum seconds from trade to first ingestion for each UTC trade date."""
    lags = trades.filter(HAS_TIMESTAMP).select(
        utc_date("trade_time").alias("trade_date"),
        seconds_between("trade_time", "created_at").alias("lag"),
    )
    percentiles = exact_percentiles(
        lags, ["trade_date"], "lag", {"median_lag": 0.5, "p99_lag": 0.99}
    )
    tail_stats = lags.groupBy("trade_date").agg(
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > decimal_literal(late_seconds)).alias("late_trades"),
    )
    daily_stats = percentiles.withColumnRenamed("value_count", "trades").join(
        tail_stats, "trade_date"
    )
    return cast_to_double(daily_stats, "median_lag", "p99_lag", "max_lag")


def ingest_lag(
    spark: SparkSession, data_dir: str, *, late_seconds: float = POLL_SECONDS
) -> DataFrame:
    """Report daily ingestion lag for trades."""
    return compute_daily_ingestion_lag(read_trades(spark, data_dir), late_seconds)
