"""Wallet segmentation with k-means clustering."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.concurrency import run_concurrently
from spyhop.functions.money import total
from spyhop.functions.trades import trade_value
from spyhop.operators.lineage import materialize, collect_aggregates
from spyhop.sources.tables import read_trades

logger = logging.getLogger(__name__)

_FEATURES = {
    "activity": "log1p(trades)",
    "stake": "log1p(traded_value)",
    "breadth": "log1p(markets)",
    "habit": "buy_share",
}

# A single run can converge to a poor local optimum, so the best of several is kept.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 300
_CENTER_TOLERANCE = 0.01


def segment_wallets(trades_df: DataFrame, segments: int = 5) -> DataFrame:
    """Return each wallet's trade count, traded value, market count and buy share, with its k-means `segment`."""
    wallets_df = materialize(
        trades_df.filter("size > 0 AND price > 0")
        .groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("trades"),
            total(trade_value()).cast("double").alias("traded_value"),
            F.count_distinct("condition_id").alias("markets"),
            F.expr("count_if(side = 'BUY') / count(*) AS buy_share"),
        )
    )
    stats = collect_aggregates(
        wallets_df,
        **{name: _feature_stats(F.expr(feature)) for name, feature in _FEATURES.items()}
    )
    # Skip constant features: they would be 0 for every wallet and contribute nothing to any distance.
    standardized_features = [
        (F.expr(feature) - stats[name]["mean"]) / stats[name]["spread"]
        for name, feature in _FEATURES.items()
        if stats[name]["varies"]
    ]
    if not standardized_features:
        return wallets_df.withColumn("segment", F.lit(0))

    features_df = wallets_df.withColumn(
        "features", array_to_vector(F.array(*standardized_features))
    )
    params = {
        "k": segments,
        "maxIter": _MAX_ITERATIONS,
        "tol": _CENTER_TOLERANCE,
        "predictionCol": "segment",
    }
    models = run_concurrently(
        trades_df.sparkSession,
        [partial(KMeans(seed=seed, **params).fit, features_df) for seed in _SEEDS],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "the segments were still moving after %d iterations", _MAX_ITERATIONS
        )
    return best_model.transform(features_df).drop("features")


def _feature_stats(feature: Column) -> Column:
    has_variance = F.min(feature) < F.max(feature)
    return F.struct(
        F.avg(feature).alias("mean"),
        F.stddev_pop(feature).alias("spread"),
        has_variance.alias("varies"),
    )


def wallet_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster wallets into segments (five by default) by trade count, traded value, market count and buy share."""
    return segment_wallets(read_trades(spark, data_dir), segments)
