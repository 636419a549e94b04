"""Insider trading classifier trained on analysts' verdicts.

Features come only from a wallet's trades and subsequent price moves, never from its address or profile.
"""

import logging
from datetime import datetime
from functools import partial
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.concurrency import run_concurrently
from spyhop.defaults import REVIEW_CUTOFF
from spyhop.folders import resolve_output_location
from spyhop.functions.times import DAY, as_utc
from spyhop.functions.trades import HAS_TIMESTAMP, IS_VALID_QUOTE
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.plans.connections import get_latest_verdicts
from spyhop.plans.prices import last_prices
from spyhop.plans.surveillance import SHARP_RISE_THRESHOLD, with_later_price
from spyhop.plans.whale_trades import flag_whales, compute_whale_thresholds
from spyhop.sources.outputs import (
    get_current_output_path,
    refresh_output,
    refresh_table,
)
from spyhop.sources.tables import read_reviews, read_trades

logger = logging.getLogger(__name__)

# Aggregates over a wallet's trades. `shares` is the size of a buy; `rise` and `final_rise` are its price change
# after one day and as of the token's last trade. Sums use decimals, so the features are deterministic.
FEATURES = {
    "activity": "log1p(count(*))",
    "buy_share": "count(shares) / count(*)",
    "whale_share": "count_if(is_whale) / count(*)",
    "largest_bet": "log1p(max(shares * price))",
    "lifetime": f"log1p((max(seconds) - min(seconds)) / {DAY})",
    "mean_price": "double(sum(shares * price)) / double(sum(shares))",
    "mean_rise": "double(sum(shares * rise)) / double(sum(shares))",
    "mean_final_rise": "double(sum(shares * final_rise)) / double(sum(shares))",
    "well_timed_share": f"count_if(rise >= {SHARP_RISE_THRESHOLD}) / count(*)",
    "well_timed_whale_buys": f"log1p(count_if(is_whale AND rise >= {SHARP_RISE_THRESHOLD}))",
    "whale_hit_rate": f"count_if(is_whale AND rise >= {SHARP_RISE_THRESHOLD}) / (1 + count_if(is_whale AND shares > 0))",
    "best_whale_rise": "max(IF(is_whale, rise, NULL))",
}

_RIDGE_PENALTY = 0.02
_EXAMPLES_PER_TASK = 1_000_000


def build_wallet_features(trades_df: DataFrame) -> DataFrame:
    """Return one row per wallet with a column for each of the `FEATURES`. Missing values are filled with 0."""
    flagged_df = flag_whales(trades_df, compute_whale_thresholds(trades_df)).selectExpr(
        "proxy_wallet",
        "asset",
        "trade_time",
        "price",
        "is_whale",
        f"IF({HAS_TIMESTAMP}, unix_seconds(trade_time), NULL) AS seconds",
        f"IF(side = 'BUY' AND size > 0 AND price >= 0 AND {HAS_TIMESTAMP}, size, NULL) AS shares",
    )
    last_prices_df = last_prices(
        trades_df.filter(f"{IS_VALID_QUOTE} AND {HAS_TIMESTAMP}"), ["asset"]
    )
    price_changes_df = join_lookup(
        with_later_price(flagged_df, trades_df), last_prices_df, "asset", "left"
    ).selectExpr(
        "*",
        "IF(shares > 0, later_price - price, NULL) AS rise",
        "IF(shares > 0, last_price - price, NULL) AS final_rise",
    )
    return price_changes_df.groupBy("proxy_wallet").agg(
        *(
            F.expr(f"coalesce(double({feature}), 0) AS {name}")
            for name, feature in FEATURES.items()
        )
    )


def with_labels(
    wallets_df: DataFrame, reviews_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add each wallet's latest verdict as `label`, and its `split`: `train`, `test` or `unlabelled`."""
    is_before_cutoff = F.col("reviewed_at") < as_utc(cutoff)
    split = (
        F.when(is_before_cutoff, "train")
        .when(~is_before_cutoff, "test")
        .otherwise("unlabelled")
    )
    return wallets_df.join(
        get_latest_verdicts(reviews_df), "proxy_wallet", "left"
    ).select(*wallets_df.columns, F.col("insider").alias("label"), split.alias("split"))


def fit_classifier(examples_df: DataFrame) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression of `label` on the `FEATURES`."""
    # One all-zero example per class acts as a weak prior, and lets the fit succeed when a class is missing.
    prior_df = examples_df.sparkSession.range(2).selectExpr(
        "'' AS proxy_wallet",
        "boolean(id) AS label",
        *(f"0D AS {name}" for name in FEATURES),
    )
    # A deterministic row order keeps the fit independent of how the input was partitioned.
    train_df = (
        examples_df.select(*prior_df.columns)
        .union(prior_df)
        .repartition(
            ceil((examples_df.count() + 1) / _EXAMPLES_PER_TASK), "proxy_wallet"
        )
        .sortWithinPartitions("proxy_wallet", "label")
        .select(
            F.col("label").cast("double"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
    )
    return LogisticRegression(regParam=_RIDGE_PENALTY, family="binomial").fit(train_df)


def with_scores(wallets_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace the `FEATURES` with `score`, the predicted probability that the wallet is an insider."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    )
    return wallets_df.withColumn(
        "score", 1 / (1 + F.exp(-sum(terms, model.intercept)))
    ).drop(*FEATURES)


def evaluate_on_test_set(scored_df: DataFrame) -> DataFrame:
    """Return one row with the test set's wallet count, insider count and ROC AUC (null unless both classes occur)."""
    test_df = scored_df.filter("split = 'test'").withColumn(
        "target", F.col("label").cast("double")
    )
    num_wallets, num_insiders = test_df.agg(F.count("*"), F.count_if("label")).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", numBins=0
    )
    roc_auc = evaluator.evaluate(test_df) if 0 < num_insiders < num_wallets else None
    logger.info("area under the ROC curve on %d test wallets: %s", num_wallets, roc_auc)
    return scored_df.sparkSession.range(1).select(
        F.lit(num_wallets).cast("long").alias("test_wallets"),
        F.lit(num_insiders).cast("long").alias("test_insiders"),
        F.lit(roc_auc).cast("double").alias("roc_auc"),
    )


def insider_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = REVIEW_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on the verdicts given before `cutoff`, and score every wallet from 0 to 1.

    The model is saved as `insider_model` in `output_dir`, and its evaluation metrics on the later verdicts as the
    table `insider_model_quality`.
    """
    features_df = build_wallet_features(read_trades(spark, data_dir))
    wallets_df = materialize(
        with_labels(features_df, read_reviews(spark, data_dir), cutoff)
    )
    model = fit_classifier(wallets_df.filter("split = 'train'"))
    scored_df = with_scores(wallets_df, model)

    location = resolve_output_location(spark, output_dir)
    save_model = partial(refresh_output, spark, location, "insider_model", model.save)
    save_metrics = partial(
        refresh_table,
        evaluate_on_test_set(scored_df),
        location,
        "insider_model_quality",
    )
    run_concurrently(spark, [save_model, save_metrics])
    return scored_df


def score_wallets(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Score every wallet, new ones included, with the model that `insider_classifier` last saved in `model_dir`."""
    model_path = get_current_output_path(spark, model_dir, "insider_model") or str(
        model_dir
    )
    return with_scores(
        build_wallet_features(read_trades(spark, data_dir)),
        LogisticRegressionModel.load(model_path),
    )
