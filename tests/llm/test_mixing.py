"""Tests that raked sampling probabilities match all target marginal distributions simultaneously."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spyhop.llm.mixing import (
    calibrate_mixture,
    add_token_counts_and_topics,
    sample_mixture,
)
from tests.llm.support import make_documents
from tests.support.rows import collect_rows, collect_values

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 0.5, 1: 0.5},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Generate documents with correlated source, language and topic."""
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.4) else "de"
        topic = int(rng.random() < (0.3 if lang == "en" else 0.6))
        rows.append((doc_id, source, lang, topic, rng.randint(1, 99)))
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(("weight", "probability"), F.lit("extra"))
    )


def compute_token_shares(rows, dimension, weight_column):
    token_counts = Counter()
    for row in rows:
        token_counts[row[dimension]] += row["n_tokens"] * row[weight_column]
    return {
        value: count / token_counts.total()
        for value, count in token_counts.items()
        if count
    }


def test_sample_matches_target_marginals_and_is_independent_of_partitioning(corpus):
    calibration = calibrate_mixture(corpus, TARGETS, token_share=0.4)
    rows = collect_rows(sample_mixture(corpus, calibration))

    for dimension, target in TARGETS.items():
        assert compute_token_shares(rows, dimension, "probability") == pytest.approx(
            target, abs=0.002
        )
        assert compute_token_shares(rows, dimension, "sampled") == pytest.approx(
            target, abs=0.02
        )
    expected_sample_tokens = sum(row["n_tokens"] * row["probability"] for row in rows)
    assert expected_sample_tokens == pytest.approx(
        0.4 * sum(row["n_tokens"] for row in rows), rel=0.002
    )
    repartitioned_ids = collect_values(
        sample_mixture(corpus.repartition(3), calibration).filter("sampled"), "doc_id"
    )
    assert sorted(repartitioned_ids) == sorted(
        row["doc_id"] for row in rows if row["sampled"]
    )


def test_temperature_smooths_shares_and_caps_probability_of_small_source(spark):
    df = spark.createDataFrame([(1, "a", "en", 0, 900), (2, "b", "en", 0, 100)], SCHEMA)

    def get_probabilities(**options):
        return dict(
            collect_values(
                calibrate_mixture(df, dimensions=["source"], **options),
                "source",
                "probability",
            )
        )

    assert get_probabilities(token_share=0.12) == pytest.approx({"a": 0.1, "b": 0.3})
    assert get_probabilities(token_share=0.6) == pytest.approx({"a": 0.5, "b": 1})


def test_edge_case_rows_are_annotated_and_retained(spark):
    texts = [
        None,
        "",
        "a b\nc",
        "Weather report",
        "report WEATHER",
        "lengthy " * 100_000,
    ]
    df = make_documents(spark, texts, clashing=("topic", "n_tokens", "source"))
    annotated_df = add_token_counts_and_topics(
        df.union(df).withColumn("lang", F.lit(None).cast("string"))
    )
    rows = collect_rows(
        sample_mixture(
            annotated_df, calibrate_mixture(annotated_df, max_sweeps=2)
        ).orderBy("doc_id")
    )

    assert rows[::2] == rows[1::2]
    assert [row["n_tokens"] for row in rows[::2]] == [0, 0, 3, 2, 2, 100_000]
    assert [row["topic"] is None for row in rows[::2]] == [True] * 3 + [False] * 3
    assert rows[6]["topic"] == rows[8]["topic"]
    assert all(0 <= row["probability"] <= 1 for row in rows)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None), (1, "a", "en", 0, -5)]]
)
def test_samples_no_rows_without_tokens(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert collect_values(sample_mixture(df, calibrate_mixture(df)), "sampled") == [
        False
    ] * len(rows)


def test_rejects_unknown_target_dimension(corpus):
    with pytest.raises(ValueError, match="colour"):
        calibrate_mixture(corpus, {"colour": {"red": 1}})
