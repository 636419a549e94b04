"""Find pairs of parties that repeatedly co-occur in the same groups, without an all-pairs join on hot groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize

# A group is hot when both sides have more than this many parties in it. Affects performance only, never results.
HOT_GROUP_SIZE = 32

_PAIRS_PER_TASK = 1_000_000

_PAIR_COLUMNS = ("left", "right")
_OVERLAP_CONDITION = "left_since <= right_until AND right_since <= left_until"


def find_repeated_cooccurrences(
    left_df: DataFrame,
    right_df: DataFrame,
    venue: str,
    detail: Sequence[str],
    min_venues: int,
    hot_group_size: int = HOT_GROUP_SIZE,
    once: bool = False,
) -> DataFrame:
    """Return every co-occurrence of two distinct parties that co-occur in at least `min_venues` venues.

    Both inputs list which `party` appears in which group, where a group is keyed by the `venue` and `detail` columns.
    If they have numeric `since` and `until` columns, two parties co-occur only where those closed intervals overlap.
    The result is exact, with one row per `left` party, `right` party and shared group.
    With `once`, intended for self-joins, only pairs with `left` < `right` are generated.

    Cold groups are joined directly, which yields at most `hot_group_size` pairs per membership. Hot groups use
    prefix filtering, with all venues ranked by how many pairs they would yield. A pair that shares `min_venues` hot
    venues shares one that is not among the `min_venues - 1` costliest of either party, so each party's costliest
    venues are excluded from candidate generation. All candidate pairs are then looked up in the hot groups.
    """
    group_keys = [venue, *detail]
    combined_df = left_df.withColumn("is_left", F.lit(True)).unionByName(
        right_df.withColumn("is_left", F.lit(False))
    )
    if "since" not in combined_df.columns:
        combined_df = combined_df.withColumns({"since": F.lit(0), "until": F.lit(0)})
    interval_aggs = (F.min("since").alias("since"), F.max("until").alias("until"))
    members_df = (
        combined_df.dropna(subset=["party", *group_keys])
        .groupBy("party", *group_keys, "is_left")
        .agg(*interval_aggs)
    )
    group_stats_df = (
        members_df.groupBy(*group_keys)
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
            F.expr("min(party) != max(party) AS is_shared"),
            F.expr(
                "greatest(min(IF(is_left, since, NULL)), min(IF(is_left, NULL, since))) AS both_since"
            ),
            F.expr(
                "least(max(IF(is_left, until, NULL)), max(IF(is_left, NULL, until))) AS both_until"
            ),
        )
        .filter("lefts > 0 AND rights > 0 AND is_shared AND both_since <= both_until")
        .selectExpr(
            *group_keys,
            "rights",
            "both_since",
            "both_until",
            f"least(lefts, rights) > {hot_group_size} AS is_crowded",
        )
    )
    members_df = materialize(
        join_lookup(members_df, group_stats_df, group_keys).filter(
            "since <= both_until AND both_since <= until"
        )
    )
    hot_members_df = members_df.filter("is_crowded")

    cooccurrences_df = _join_pairs(
        members_df.filter("NOT is_crowded"), group_keys, once
    )
    if not hot_members_df.isEmpty():
        cooccurrences_df = materialize(cooccurrences_df)
        hot_pairs_df = _join_pairs(
            _salt_visits(
                _drop_costliest_venues(hot_members_df, venue, min_venues), group_keys
            ),
            [*group_keys, "block"],
            once,
        )
        candidates_df = (
            cooccurrences_df.select(*_PAIR_COLUMNS)
            .union(hot_pairs_df.select(*_PAIR_COLUMNS))
            .distinct()
        )
        cooccurrences_df = materialize(
            cooccurrences_df.unionByName(
                _find_shared_hot_groups(candidates_df, hot_members_df, group_keys)
            )
        )

    venue_counts_df = cooccurrences_df.groupBy(*_PAIR_COLUMNS).agg(
        F.count_distinct(venue).alias("venues")
    )
    return join_lookup(
        cooccurrences_df,
        venue_counts_df.filter(F.col("venues") >= min_venues),
        _PAIR_COLUMNS,
        "semi",
    )


def _select_side(
    members_df: DataFrame, side: str, group_keys: Sequence[str]
) -> DataFrame:
    side_df = members_df.filter(F.col("is_left") == (side == "left"))
    return side_df.selectExpr(
        f"party AS `{side}`",
        *group_keys,
        f"since AS {side}_since",
        f"until AS {side}_until",
    )


def _join_pairs(
    members_df: DataFrame, group_keys: Sequence[str], once: bool
) -> DataFrame:
    pairs_df = join_lookup(
        _select_side(members_df, "right", group_keys),
        _select_side(members_df, "left", group_keys),
        group_keys,
    )
    return (
        pairs_df.filter(f"`left` {'<' if once else '!='} `right`")
        .filter(_OVERLAP_CONDITION)
        .select(*_PAIR_COLUMNS, *group_keys)
    )


def _drop_costliest_venues(
    hot_members_df: DataFrame, venue: str, min_venues: int
) -> DataFrame:
    """Return each party's hot group memberships, excluding those in its `min_venues - 1` costliest venues."""
    costs_df = (
        hot_members_df.filter("is_left")
        .groupBy(venue)
        .agg(F.sum(F.col("rights").cast("decimal(28,0)")).alias("pairs"))
    )
    party_venues_df = join_lookup(
        hot_members_df.select("is_left", "party", venue).distinct(), costs_df, venue
    ).withColumn("cost", F.struct("pairs", venue))
    # Spark applies this window limit in every task before the shuffle, so a party in many venues causes no skew.
    cost_window = Window.partitionBy("is_left", "party").orderBy(F.desc("cost"))
    cost_limits_df = (
        party_venues_df.withColumn("place", F.row_number().over(cost_window))
        .filter(F.col("place") == min_venues)
        .selectExpr("is_left", "party", "cost AS highest_cost")
    )
    prefix_venues_df = join_lookup(
        party_venues_df, cost_limits_df, ["is_left", "party"]
    ).filter("cost <= highest_cost")
    return join_lookup(
        hot_members_df, prefix_venues_df, ["is_left", "party", venue], "semi"
    )


def _salt_visits(members_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Salt groups by expected pair count: hash each right party to one block and replicate left parties to all."""
    members_df = materialize(members_df)
    block_counts_df = members_df.groupBy(*group_keys).agg(
        F.expr(
            f"ceil(double(count_if(is_left)) * count_if(NOT is_left) / {_PAIRS_PER_TASK}) AS blocks"
        )
    )
    salt = F.expr(
        "explode(IF(is_left, sequence(0, blocks - 1), array(pmod(xxhash64(party), blocks))))"
    )
    salted_df = join_lookup(
        members_df, block_counts_df.filter("blocks > 0"), group_keys
    ).withColumn("block", salt)
    # Fix the partition count, since Spark would size partitions by the input rows rather than the output pairs.
    return salted_df.repartition(
        int(members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *group_keys,
        "block",
    )


def _find_shared_hot_groups(
    candidates_df: DataFrame, hot_members_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the hot groups that each candidate pair shares, joining from the party with fewer memberships."""
    for side in _PAIR_COLUMNS:
        group_counts_df = (
            _select_side(hot_members_df, side, group_keys)
            .groupBy(side)
            .agg(F.count("*").alias(f"{side}_visits"))
        )
        candidates_df = join_lookup(candidates_df, group_counts_df, side)
    candidates_df = materialize(candidates_df)

    def join_from_side(side: str, other_side: str, pairs_df: DataFrame) -> DataFrame:
        expanded_df = join_lookup(
            pairs_df, _select_side(hot_members_df, side, group_keys), side
        )
        return (
            expanded_df.join(
                _select_side(hot_members_df, other_side, group_keys),
                [other_side, *group_keys],
            )
            .filter(_OVERLAP_CONDITION)
            .select(*_PAIR_COLUMNS, *group_keys)
        )

    from_left_df = join_from_side(
        "left", "right", candidates_df.filter("left_visits <= right_visits")
    )
    return from_left_df.union(
        join_from_side(
            "right", "left", candidates_df.filter("left_visits > right_visits")
        )
    )
