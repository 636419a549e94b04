"""Stratified corpus sampling that meets target token shares for source, language and topic simultaneously.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, collect_aggregates

DIMENSIONS = ("source", "lang", "topic")

# Cap a cell's weight at this multiple of its token count, so it stays bounded when a target is infeasible.
_MAX_RATE = 1e9


def add_token_counts_and_topics(documents: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add `n_tokens` and `topic` to a corpus that lacks them. Existing columns with these names are overwritten.

    Tokens are whitespace-separated words, and a null text has none. The topic is the MinHash of the words with six
    or more letters, modulo `num_topics`, so documents with more vocabulary in common are more likely to share a
    topic. The topic is null if there are no such words.
    """
    text = F.coalesce("text", F.lit(""))
    content_words = F.regexp_extract_all(text, F.lit(r"\p{L}{6,}"), 0)
    min_hash = F.array_min(
        F.transform(content_words, lambda word: F.xxhash64(F.lower(word)))
    )
    n_tokens = F.regexp_count(text, F.lit(r"\S+")).cast("long")
    return documents.withColumns(
        {"n_tokens": n_tokens, "topic": F.pmod(min_hash, F.lit(num_topics)).cast("int")}
    )


def calibrate_mixture(
    documents: DataFrame,
    targets: Mapping[str, Mapping[object, float]] | None = None,
    *,
    dimensions: Sequence[str] = DIMENSIONS,
    token_share: float = 0.5,
    temperature: float = 2.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Compute the sampling `probability` for each cell, or combination of values of `dimensions`.

    Token weights are raked to each dimension's targets in turn (iterative proportional fitting), until a sweep
    reallocates at most `tolerance` of the token budget or `max_sweeps` is reached. Raking runs only on the
    aggregated cell table. The token budget is `token_share` of the sum of `n_tokens`.

    `targets` maps a dimension to the relative weights of its values. Unlisted values have weight 0, and values absent
    from the data are ignored. A dimension without targets uses its current shares to the power 1 / `temperature`.
    Sampling is without replacement: a value with too few tokens is included in full, and other values cover the
    shortfall as far as the remaining dimensions require. Null is treated as a regular value. Null or negative token
    counts are treated as 0, and a cell without tokens has probability 0. Duplicate rows are all counted, and empty
    input gives an empty result.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    if unknown_dimensions := set(targets or ()) - set(dimensions):
        raise ValueError(
            f"targets name no dimension: {', '.join(sorted(unknown_dimensions))}"
        )
    keys = {f"key_{i}": dimension for i, dimension in enumerate(dimensions)}
    grouped = documents.groupBy(
        *(F.col(dimension).alias(key) for key, dimension in keys.items())
    )
    token_counts = materialize(
        grouped.agg(
            F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
        )
    )
    budget = token_share * (
        collect_aggregates(token_counts, tokens=F.sum("tokens")).tokens or 0.0
    )

    cells = token_counts.withColumn("weight", F.col("tokens") * token_share)
    for key, dimension in keys.items():
        marginals = _compute_target_marginals(
            token_counts, key, (targets or {}).get(dimension), temperature, budget
        )
        cells = join_lookup(cells, marginals, key, match_nulls=True)
    cells = materialize(cells)

    sampled_tokens = F.least("weight", "tokens")
    for _ in range(max_sweeps):
        cells = cells.withColumn("drawn_before", sampled_tokens)
        for key in keys:
            cells = _rake_weights(cells, key)
        cells = materialize(cells)
        if (
            collect_aggregates(
                cells, moved=F.sum(F.abs(sampled_tokens - F.col("drawn_before")))
            ).moved
            or 0
        ) <= tolerance * budget:
            break
    # Round so that Spark's nondeterministic floating-point summation order does not affect the result.
    probability = F.round(
        F.coalesce(F.try_divide(sampled_tokens, "tokens"), F.lit(0.0)), 9
    )
    return cells.select(
        *(F.col(key).alias(name) for key, name in keys.items()),
        probability.alias("probability"),
    )


def sample_mixture(
    documents: DataFrame, calibration: DataFrame, seed: int = 0
) -> DataFrame:
    """Add the `probability` from `calibrate_mixture` and a boolean `sampled` flag to `documents`.

    Sampling uses a hash of `seed` and `doc_id`, so it is deterministic across reruns and task retries. Rows with the
    same id, including null, get the same random value. Cells missing from `calibration` are never sampled.
    Existing columns with these names are overwritten.
    """
    dimensions = [name for name in calibration.columns if name != "probability"]
    joined = join_lookup(
        documents.drop("probability"), calibration, dimensions, "left", match_nulls=True
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    return joined.fillna(0.0, ["probability"]).withColumn(
        "sampled", uniform_hash < F.col("probability")
    )


def _rake_weights(cells: DataFrame, key: str) -> DataFrame:
    """Scale the weights to one dimension's targets, redistributing the shortfall of saturated cells to the others."""
    sums = cells.groupBy(key).agg(
        F.expr("sum(IF(weight < tokens, weight, 0)) AS open"),
        F.expr("sum(IF(weight < tokens, 0, tokens)) AS spent"),
    )
    target_col = f"{key}_target"
    factor = f"IF(open > 0 AND {target_col} > spent, ({target_col} - spent) / open, try_divide({target_col}, open + spent))"
    weight = F.least(
        F.expr(f"weight * coalesce({factor}, 0)"), F.col("tokens") * _MAX_RATE
    )
    return (
        join_lookup(cells, sums, key, match_nulls=True)
        .withColumn("weight", weight)
        .drop("open", "spent")
    )


def _compute_target_marginals(
    cells: DataFrame,
    key: str,
    weights: Mapping[object, float] | None,
    temperature: float,
    budget: float,
) -> DataFrame:
    """Compute the target token count for each value of one dimension."""
    marginals = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
    weight = (
        F.pow("tokens", 1 / temperature)
        if weights is None
        else _lookup_weight(F.col(key), weights)
    )
    marginals = marginals.withColumn(
        "weight", F.when(F.col("tokens") > 0, weight).otherwise(0.0)
    )
    total = collect_aggregates(marginals, weight=F.sum("weight")).weight
    return marginals.select(
        key,
        (F.col("weight") * (budget / total if total else 0.0)).alias(f"{key}_target"),
    )


def _lookup_weight(column: Column, weights: Mapping[object, float]) -> Column:
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("target weights must not be negative")
    cases = (
        F.when(column.eqNullSafe(F.lit(value)), float(weight))
        for value, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))
