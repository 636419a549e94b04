"""Test skew-resistant operators against equivalent window functions and brute-force implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from spyhop.entities import TRADES
from spyhop.operators.encounters import find_repeated_cooccurrences
from spyhop.operators.joins import join_lookup
from spyhop.operators.lockstep import find_lockstep_groups
from spyhop.operators.percentiles import exact_percentiles
from spyhop.operators.ranking import (
    with_descending_rank,
    with_group_row_number,
    with_row_number,
)
from spyhop.operators.sets import find_similar_sets
from spyhop.operators.skew import HOT_KEY_SETTING, find_hot_keys
from spyhop.operators.timelines import (
    join_as_of,
    with_previous,
    with_running_aggregates,
)
from spyhop.operators.upsert import arrival, to_changes, fold_arrivals
from tests.support import naive_feed, naive_graphs
from tests.support.rows import (
    make_arrow_table,
    assert_same_rows,
    time_at,
    collect_rows,
    make_trade,
    collect_values,
)

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def history(spark):
    """Return a skewed DataFrame with half its rows on one key, some null keys, and many tied timestamps."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(20)}"]),
            time_at(rng.randrange(-40, 40) ** 3),
            serial,
            value,
        )
        for serial, value in enumerate(rng.choices([None, *range(-9, 10)], k=600))
    ]
    return spark.createDataFrame(
        rows, "key string, time timestamp, serial bigint, value bigint"
    ).cache()


@pytest.fixture(
    scope="module",
    params=[1, 20, 1_000_000],
    ids=["most keys hot", "some keys hot", "no key hot"],
)
def any_heat(spark, request):
    spark.conf.set(HOT_KEY_SETTING, request.param)
    yield
    spark.conf.unset(HOT_KEY_SETTING)


def test_only_keys_above_threshold_are_hot(history, sql_settings):
    sql_settings({HOT_KEY_SETTING: "100"})
    assert set(
        collect_values(history.filter(find_hot_keys(history, ["key"])), "key")
    ) == {"hot", None}
    assert find_hot_keys(history, ["serial"]) is None


@fast_hypothesis_settings
@given(
    groups=st.lists(
        st.lists(
            st.decimals(-(10**14), 10**14, places=12)
            | st.sampled_from([Decimal(0), Decimal(5)]),
            min_size=1,
        ),
        min_size=10,
    ),
    quantile=st.sampled_from(["0", "0.333333", "0.9", "1"]),
)
def test_percentiles_are_exact(spark, any_heat, groups, quantile):
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    input_df = spark.createDataFrame(rows, "key int, value decimal(28,12)")
    result_df = exact_percentiles(
        input_df, ["key"], "value", {"chosen": float(quantile), "median": 0.5}
    ).orderBy("key")
    assert collect_values(result_df, "value_count", "chosen", "median") == [
        (
            len(values),
            naive_feed.percentile(values, quantile),
            naive_feed.percentile(values, "0.5"),
        )
        for values in groups
    ]


def test_percentile_of_many_values_in_one_histogram_bucket(spark, any_heat):
    input_df = spark.range(10_000).selectExpr(
        "1 AS key", "cast(100 + id * 0.000000000001 AS decimal(28,12)) AS value"
    )
    assert collect_values(
        exact_percentiles(input_df, ["key"], "value", {"p": 0.9}), "p"
    ) == [Decimal("100.0000000089991")]


@pytest.mark.parametrize("quantile", [-0.1, 90, 0.1234567])
def test_percentile_rejects_invalid_quantile(history, quantile):
    with pytest.raises(ValueError, match="quantile"):
        exact_percentiles(history, ["key"], "value", {"p": quantile})


def test_running_aggregates(history, any_heat):
    aggregates = {
        name: (agg_fn, F.col("value"))
        for name, agg_fn in {"total": F.sum, "low": F.min, "high": F.max}.items()
    }
    window = Window.partitionBy("key").orderBy("time", "serial")
    expected_df = history.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert_same_rows(
        with_running_aggregates(history, ["key"], ["time", "serial"], **aggregates),
        collect_rows(expected_df),
    )


def test_with_previous_matches_lag(history, any_heat):
    lag_expr = F.lag(F.struct("serial", "value")).over(
        Window.partitionBy("key").orderBy("time", "serial")
    )
    result_df = with_previous(history, ["key"], ["time", "serial"], ["serial", "value"])
    columns = (
        "serial",
        "previous.serial AS previous_serial",
        "previous.value AS previous_value",
    )
    assert_same_rows(
        result_df.selectExpr(*columns),
        collect_rows(history.withColumn("previous", lag_expr).selectExpr(*columns)),
    )


def test_as_of_join(history, any_heat):
    left_df = history.filter("serial % 2 = 0")
    right_df = history.filter("serial % 2 = 1")
    result_df = join_as_of(
        left_df, right_df, ["key"], F.col("time"), ["time", "serial"], "match"
    )
    right_rows = collect_rows(
        right_df.filter("key IS NOT NULL").orderBy("time", "serial")
    )

    def find_latest_match(left_row):
        candidates = [
            row["serial"]
            for row in right_rows
            if row["key"] == left_row["key"] and row["time"] <= left_row["time"]
        ]
        return {
            "serial": left_row["serial"],
            "matched": candidates[-1] if candidates else None,
        }

    assert_same_rows(
        result_df.selectExpr("serial", "match.serial AS matched"),
        list(map(find_latest_match, collect_rows(left_df))),
    )


def test_ranking_across_many_range_partitions(history, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [F.desc("value"), "serial"]
    result_df = with_row_number(history, order_by, "overall")
    result_df = with_group_row_number(result_df, ["key"], order_by, "in_group")
    result_df = with_descending_rank(result_df, "value", "serial", "shared")
    expected_df = history.withColumns(
        {
            "overall": F.row_number().over(Window.orderBy(*order_by)),
            "in_group": F.row_number().over(
                Window.partitionBy("key").orderBy(*order_by)
            ),
            "shared": F.rank().over(Window.orderBy(F.desc("value"))),
        }
    )
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize(("match_nulls", "found"), [(False, None), (True, "for null")])
def test_lookup_join_is_null_safe_only_when_enabled(spark, match_nulls, found):
    facts_df = spark.sql("VALUES (1), (NULL) AS facts(key)")
    lookup_df = spark.sql(
        "VALUES (1, 'for one'), (NULL, 'for null') AS lookup(key, label)"
    )
    joined_df = join_lookup(facts_df, lookup_df, "key", "left", match_nulls=match_nulls)
    assert dict(collect_values(joined_df, "key", "label")) == {
        1: "for one",
        None: found,
    }


hashes = st.sampled_from("abc")
sides = st.sampled_from(["BUY", "SELL", None])
sizes = st.none() | st.integers(1, 9)


@fast_hypothesis_settings
@given(st.lists(st.tuples(hashes, sides, sizes, st.booleans()), min_size=6))
def test_merging_partial_and_replayed_batches_matches_sequential_upserts(
    spark, updates
):
    records = make_arrow_table(
        "trades",
        [
            make_trade(
                transaction_hash=key,
                side=side,
                size=size,
                outcome_index=position,
                bio=str(batch),
            )
            for position, (key, side, size, batch) in enumerate(updates)
        ],
    )
    input_df = spark.createDataFrame(records).withColumn(
        "arrival", arrival("trade_time", "timestamp", "outcome_index")
    )
    first_batch_df, second_batch_df = (
        to_changes(input_df.filter(F.col("bio") == batch))
        for batch in ("True", "False")
    )
    merged_df = fold_arrivals(
        fold_arrivals(first_batch_df, TRADES)
        .union(second_batch_df)
        .union(first_batch_df),
        TRADES,
    )
    assert_same_rows(
        merged_df.select(*TRADES.columns),
        naive_feed.upsert_records([], records.to_pylist(), TRADES),
    )


@pytest.mark.parametrize("crowd_size", [0, 2, 1000])
def test_cooccurrences_do_not_depend_on_hot_key_threshold(spark, crowd_size):
    rng = random.Random(2)
    left_rows, right_rows = (
        [
            (
                int(rng.expovariate(0.1)),
                int(rng.expovariate(0.4)),
                int(rng.expovariate(0.6)),
            )
            for _ in range(size)
        ]
        for size in (200, 350)
    )
    keys_by_pair = defaultdict(set)
    for left_party, *left_key in left_rows:
        for right_party, *right_key in right_rows:
            if left_key == right_key and left_party != right_party:
                keys_by_pair[left_party, right_party].add(tuple(left_key))
    expected = [
        pair + key
        for pair, keys in keys_by_pair.items()
        if len(dict(keys)) >= 3
        for key in keys
    ]

    input_dfs = (
        spark.createDataFrame(rows, "party int, venue int, hour int")
        for rows in (left_rows, right_rows)
    )
    result_df = find_repeated_cooccurrences(
        *input_dfs, "venue", ["hour"], 3, crowd_size
    )
    assert expected
    assert sorted(
        collect_values(result_df, "left", "right", "venue", "hour")
    ) == sorted(expected)


def test_cooccurrences_avoid_join_explosion_on_two_hot_keys(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "id AS party", "explode(array(1, 2)) AS venue"
    )
    occurrences_df = skewed_df.union(spark.range(2).selectExpr("id", "3"))
    result_df = find_repeated_cooccurrences(
        occurrences_df, occurrences_df, "venue", [], 3
    )
    expected = [(party, 1 - party, venue) for party in (0, 1) for venue in (1, 2, 3)]
    assert sorted(collect_values(result_df, "left", "right", "venue")) == expected


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.75, 1])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    base_sets = [rng.sample(range(150), rng.choice([2, 6, 12, 60])) for _ in range(10)]
    sets = [
        {member for member in rng.choice(base_sets) if rng.random() < sample_rate}
        | {-1}
        for sample_rate in rng.choices([0.5, 0.8, 1], k=120)
    ]
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(str(threshold))
    ]
    memberships = [
        (owner, member)
        for owner, members in enumerate(sets)
        for member in [*members, -1, None]
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(memberships, "owner int, member int"), threshold
    )
    assert sorted(collect_values(result_df, *result_df.columns)) == expected


def test_similar_sets_avoid_join_explosion_when_overlap_is_below_threshold(spark):
    memberships_df = spark.range(500_000).selectExpr(
        "id DIV 10 AS owner", "IF(id % 10 < 6, id % 10, id + 10) AS member"
    )
    assert find_similar_sets(memberships_df, 0.5).isEmpty()


def test_cooccurrences_avoid_join_explosion_on_hot_keys_with_disjoint_intervals(spark):
    skewed_df = spark.range(50_000).selectExpr(
        "id AS party", "explode(array(1, 2, 3)) AS venue"
    )
    left_df = skewed_df.selectExpr("*", "IF(party = 0, 5, 11) AS since", "70 AS until")
    right_df = skewed_df.selectExpr(
        "*", "IF(party = 1, 5, 4) AS since", "IF(party = 1, 10, 4) AS until"
    )
    assert (
        collect_values(
            find_repeated_cooccurrences(left_df, right_df, "venue", [], 3),
            "left",
            "right",
        )
        == [(0, 1)] * 3
    )


@pytest.mark.parametrize("crowd_size", [1, 4, 1000])
def test_lockstep_groups_do_not_depend_on_hot_key_threshold(spark, crowd_size):
    rng = random.Random(4)
    patterns = [
        {(rng.randrange(6), rng.randrange(2)) for _ in range(rng.randint(1, 4))}
        for _ in range(8)
    ]
    keys_by_party = [
        rng.choice(patterns)
        | {(rng.randrange(8), rng.randrange(2, 9)) for _ in range(2)}
        for _ in range(60)
    ]
    edges = [
        (a, b, 1)
        for a, b in combinations(range(60), 2)
        if len(dict(keys_by_party[a] & keys_by_party[b])) >= 3
    ]
    graph = naive_graphs.build_undirected_graph(edges)
    groups = {
        party: naive_graphs.find_reachable_nodes(graph, party, set(graph))
        for party in graph
    }

    rows = [(party, *key) for party, keys in enumerate(keys_by_party) for key in keys]
    occurrences_df = spark.createDataFrame(rows, "party int, venue int, hour int")
    result_df = find_lockstep_groups(occurrences_df, "venue", ["hour"], 3, crowd_size)
    expected = [
        (party, min(group), len(group), len(graph[party]))
        for party, group in groups.items()
    ]
    assert sorted(collect_values(result_df, *result_df.columns)) == sorted(expected)


def test_lockstep_groups_avoid_join_explosion_with_mixed_hot_and_cold_keys(spark):
    occurrences_df = spark.range(40_000).selectExpr(
        "id AS party", "explode(array(-1, -2, -3, id DIV 2)) AS venue"
    )
    result_df = (
        find_lockstep_groups(occurrences_df, "venue", [], 3)
        .groupBy("group", "size", "links")
        .count()
    )
    assert collect_values(result_df, *result_df.columns) == [
        (0, 40_000, 39_999, 40_000)
    ]
