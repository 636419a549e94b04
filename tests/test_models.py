"""Test models against held-out labels, NumPy reference implementations, and synthetic cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from spyhop import jobs
from spyhop.defaults import REVIEW_CUTOFF
from spyhop.functions.trades import TRADE_ORDER
from tests.support.rows import (
    assert_same_rows,
    load,
    collect_rows,
    make_trade,
    collect_values,
    write_tables,
)


def test_classifier_meets_holdout_auc_threshold_and_can_be_reloaded(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.1")
    jobs.insider_classifier(spark, samples / "sf0.001", output_dir=tmp_path)
    predictions = collect_rows(
        jobs.insider_classifier(spark, data_dir, output_dir=tmp_path)
    )

    positive_scores, negative_scores = (
        np.array(
            [
                row["score"]
                for row in predictions
                if row["split"] == "test" and row["label"] is label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.85
    assert load(tmp_path, "insider_model_quality") == [
        {
            "test_wallets": len(positive_scores) + len(negative_scores),
            "test_insiders": len(positive_scores),
            "roc_auc": pytest.approx(roc_auc, abs=1e-9),
        }
    ]
    rescored_df = jobs.score_wallets(spark, data_dir, model_dir=tmp_path)
    assert_same_rows(
        rescored_df,
        [
            {"proxy_wallet": row["proxy_wallet"], "score": row["score"]}
            for row in predictions
        ],
    )


def test_classifier_scores_every_wallet_without_test_label_leakage(
    spark, data_dir, tmp_path
):
    trades = load(data_dir, "trades")
    reviews = load(data_dir, "wallet_reviews")
    reviews.sort(key=lambda row: (row["reviewed_at"], row["review_id"]))
    label_and_split_by_wallet = {
        row["proxy_wallet"]: (
            row["insider"],
            "train" if row["reviewed_at"] < REVIEW_CUTOFF else "test",
        )
        for row in reviews
        if row["insider"] is not None
    }
    predictions = collect_rows(jobs.insider_classifier(spark, data_dir))
    assert sorted(
        (row["proxy_wallet"], row["label"], row["split"]) for row in predictions
    ) == sorted(
        (wallet, *label_and_split_by_wallet.get(wallet, (None, "unlabelled")))
        for wallet in {row["proxy_wallet"] for row in trades}
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)

    for row in reviews:
        if row["insider"] is not None and row["reviewed_at"] >= REVIEW_CUTOFF:
            row["insider"] = not row["insider"]
    rescored_df = jobs.insider_classifier(
        spark, write_tables(tmp_path, trades=trades, wallet_reviews=reviews)
    )
    assert dict(collect_values(rescored_df, "proxy_wallet", "score")) == {
        row["proxy_wallet"]: row["score"] for row in predictions
    }


def squared_distances(points, centers):
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def compute_kmeans_cost(points, rng):
    centers = points[rng.choice(len(points), 1)]
    while len(centers) < 5:
        min_sq_distances = squared_distances(points, centers).min(axis=1)
        centers = np.vstack(
            [
                centers,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(200):
        assignments = squared_distances(points, centers).argmin(axis=1)
        centers = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centers).min(axis=1).sum()


def test_segment_quality_is_close_to_reference_kmeans(spark, data_dir):
    trades_by_wallet = defaultdict(list)
    for row in load(data_dir, "trades"):
        if (row["size"] or 0) > 0 and (row["price"] or 0) > 0:
            trades_by_wallet[row["proxy_wallet"]].append(row)
    expected = [
        {
            "proxy_wallet": wallet,
            "trades": len(rows),
            "traded_value": float(sum(row["size"] * row["price"] for row in rows)),
            "markets": len({row["condition_id"] for row in rows}),
            "buy_share": sum(row["side"] == "BUY" for row in rows) / len(rows),
        }
        for wallet, rows in trades_by_wallet.items()
    ]

    wallets = collect_rows(jobs.wallet_segments(spark, data_dir))
    segments = np.array([row.pop("segment") for row in wallets])

    assert_same_rows(wallets, expected)
    points = np.array(
        [
            [*np.log1p([w["trades"], w["traded_value"], w["markets"]]), w["buy_share"]]
            for w in wallets
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    distances = squared_distances(
        points, np.array([points[segments == s].mean(axis=0) for s in range(5)])
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    best_cost = min(
        compute_kmeans_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert distances[np.arange(len(points)), segments].sum() <= 1.25 * best_cost


@pytest.mark.parametrize("sizes", [(1, 1, 1), (1, 1, 9)])
def test_identical_wallets_share_a_segment_with_fewer_points_than_clusters(
    spark, tmp_path, sizes
):
    trades = [
        make_trade(proxy_wallet=str(i), size=size) for i, size in enumerate(sizes)
    ]
    actual = collect_values(
        jobs.wallet_segments(spark, write_tables(tmp_path, trades=trades)),
        "traded_value",
        "segment",
    )
    assert len(actual) == len(sizes)
    assert (
        len(set(actual)) == len({segment for _, segment in actual}) == len(set(sizes))
    )


def compute_reference_calibration(data_dir):
    closed_condition_ids = {
        row["condition_id"] for row in load(data_dir, "markets") if row["closed"]
    }
    prices = defaultdict(list)
    for row in sorted(
        load(data_dir, "trades"), key=lambda row: [row[name] for name in TRADE_ORDER]
    ):
        if row["condition_id"] in closed_condition_ids and None not in (
            row["asset"],
            row["price"],
        ):
            prices[row["condition_id"], row["asset"]].append(row["price"])
    examples = [
        (math.floor(price * 10), float(price), history[-1] * 100 >= 95)
        for history in prices.values()
        if not 5 < history[-1] * 100 < 95
        for price in history
        if 5 < price * 100 < 95
    ]
    bands, price, won = map(np.array, zip(*examples, strict=True))

    design_matrix = np.column_stack([np.ones_like(price), np.log(price / (1 - price))])
    weights = np.zeros(2)
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        weights += np.linalg.solve(
            design_matrix.T * (probability * (1 - probability)) @ design_matrix,
            design_matrix.T @ (won - probability),
        )
    metrics = {"mean_price": price, "win_rate": won, "fitted_chance": probability}
    return [
        {"price_band": int(band), "examples": int((bands == band).sum())}
        | {
            name: float(values[bands == band].mean())
            for name, values in metrics.items()
        }
        for band in set(bands)
    ]
