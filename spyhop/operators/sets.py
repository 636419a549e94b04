"""Compare sets stored as one row per member, without collecting any set or comparing all pairs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize
from spyhop.operators.ranking import with_group_row_number

# Target number of owners per salt bucket in the self-join on `member`.
_OWNERS_PER_SLICE = 1_000


def group_identical_sets(
    memberships: DataFrame, owner_col: str, member_cols: Sequence[str]
) -> DataFrame:
    """Return each owner's set `size`, the number of owners with that set (`copies`) and their `representative`.

    `memberships` must be distinct. Sets are compared by size and an order-independent 128-bit fingerprint. The
    representative is the smallest owner with that set, which lets downstream steps process each distinct set once.
    """
    hash_aggs = (
        F.bit_xor(F.xxhash64(F.lit(seed), *member_cols)).alias(f"_print_{seed}")
        for seed in (0, 1)
    )
    fingerprint_cols = ["size", "_print_0", "_print_1"]
    sets = memberships.groupBy(owner_col).agg(F.count("*").alias("size"), *hash_aggs)
    groups = sets.groupBy(*fingerprint_cols).agg(
        F.min(owner_col).alias("representative"), F.count("*").alias("copies")
    )
    return join_lookup(sets, groups, fingerprint_cols).select(
        owner_col, "size", "representative", "copies"
    )


def find_similar_sets(
    memberships: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of owners whose sets have an exact Jaccard similarity of at least `min_jaccard`.

    Takes rows of (`owner`, `member`) and returns `owner_a` < `owner_b`, `size_a`, `size_b` and `shared`.

    Uses prefix filtering (Xiao et al., WWW 2008; Wang, Li and Feng, SIGMOD 2012): with members ordered by
    ascending frequency, two similar sets must share several members of their prefixes. Only the prefixes are
    joined, so a member of nearly every set generates no pairs. The few candidate pairs are then verified by
    counting their full overlap.
    """
    threshold = Fraction(str(min_jaccard))
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, unlike {min_jaccard}"
        )
    deduplicated = materialize(
        memberships.select("owner", "member").dropna().distinct()
    )
    owners = materialize(
        group_identical_sets(deduplicated, "owner", ["member"]).filter(
            F.col("size") >= min_size
        )
    )

    members = join_lookup(
        deduplicated,
        owners.filter("owner = representative").select("owner", "size"),
        "owner",
    )
    frequencies = members.groupBy("member").agg(F.count("*").alias("popularity"))
    ranked_members = with_group_row_number(
        join_lookup(members, frequencies, "member"),
        ["owner"],
        ["popularity", "member"],
        "place",
    ).filter("popularity > 1")

    similar_pairs = _count_shared_members(
        _find_candidate_pairs(ranked_members, threshold), deduplicated
    ).filter(f"shared >= {_min_overlap_sql(threshold)}")
    identical_pairs = owners.filter("owner = representative AND copies > 1").selectExpr(
        "owner AS small",
        "owner AS large",
        "size AS small_size",
        "size AS large_size",
        "size AS shared",
    )
    return _expand_identical_sets(similar_pairs.unionByName(identical_pairs), owners)


def _ceil_multiply_sql(factor: Fraction, operand: str) -> str:
    return f"(({operand}) * {factor.numerator} + {factor.denominator - 1}) DIV {factor.denominator}"


def _min_overlap_sql(threshold: Fraction) -> str:
    """Build SQL for the minimum overlap that two sets need to reach the threshold."""
    return _ceil_multiply_sql(threshold / (1 + threshold), "small_size + large_size")


def _min_prefix_overlap_sql(size_col: str, threshold: Fraction) -> str:
    """Build SQL for the required prefix overlap, which scales with set size to keep chance matches rare."""
    return _ceil_multiply_sql(threshold / 4, size_col)


def _find_candidate_pairs(ranked_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of a `small` and a `large` set that share enough of their least frequent members.

    If two sets share k members, the first w of those are within the first (size - k + w) positions of each. A set
    is joined on a member only if enough of its members occur in other sets to match the smallest set that has the
    same member in its prefix.
    """
    shareable_counts = ranked_members.groupBy("owner").agg(
        F.count("*").alias("shareable")
    )
    in_prefix = f"place <= size - {_ceil_multiply_sql(threshold, 'size')} + {_min_prefix_overlap_sql('size', threshold)}"
    prefix_entries = join_lookup(
        ranked_members.filter(in_prefix), shareable_counts, "owner"
    )
    member_stats = prefix_entries.groupBy("member").agg(
        F.min("size").alias("least_size"),
        F.ceil(F.count("*") / _OWNERS_PER_SLICE).alias("slices"),
    )
    overlap_lower_bound = _ceil_multiply_sql(
        threshold / (1 + threshold), "size + least_size"
    )
    prefix_entries = materialize(
        join_lookup(prefix_entries, member_stats, "member").filter(
            f"shareable >= {overlap_lower_bound}"
        )
    )

    def select_prefixes(
        side: str, min_overlap_ratio: Fraction, salt_sql: str
    ) -> DataFrame:
        min_overlap = _ceil_multiply_sql(min_overlap_ratio, "size")
        prefix_filter = f"shareable >= {min_overlap} AND place <= size - {min_overlap} + {_min_prefix_overlap_sql('size', threshold)}"
        return prefix_entries.filter(prefix_filter).selectExpr(
            "member",
            f"{salt_sql} AS salt",
            f"owner AS {side}",
            f"size AS {side}_size",
            f"place AS {side}_place",
        )

    large_prefixes = select_prefixes(
        "large", threshold, "pmod(xxhash64(owner), slices)"
    )
    small_prefixes = select_prefixes(
        "small", 2 * threshold / (1 + threshold), "explode(sequence(0, slices - 1))"
    )
    min_prefix_overlap = _min_prefix_overlap_sql("small_size", threshold)
    prefix_offset = f"{min_prefix_overlap} - {_min_overlap_sql(threshold)}"
    return (
        join_lookup(large_prefixes, small_prefixes, ["member", "salt"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(f"small_size >= {_min_overlap_sql(threshold)}")
        .filter(
            f"small_place <= small_size + {prefix_offset} AND large_place <= large_size + {prefix_offset}"
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(F.count("*").alias("seen"))
        .filter(f"seen >= {min_prefix_overlap}")
        .drop("seen")
    )


def _count_shared_members(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    small_members = join_lookup(
        memberships.withColumnRenamed("owner", "small"), candidates, "small"
    )
    shared_members = small_members.join(
        memberships.withColumnRenamed("owner", "large"), ["large", "member"], "semi"
    )
    return shared_members.groupBy(*candidates.columns).agg(F.count("*").alias("shared"))


def _expand_identical_sets(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    for side in ("small", "large"):
        pairs = join_lookup(
            pairs,
            owners.selectExpr(f"representative AS {side}", f"owner AS {side}_owner"),
            side,
        )
    return pairs.filter("small != large OR small_owner < large_owner").selectExpr(
        "least(small_owner, large_owner) AS owner_a",
        "greatest(small_owner, large_owner) AS owner_b",
        "IF(small_owner < large_owner, small_size, large_size) AS size_a",
        "IF(small_owner < large_owner, large_size, small_size) AS size_b",
        "shared",
    )
