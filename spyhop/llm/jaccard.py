"""An exact Jaccard self-join on word shingles, with adaptive multi-match prefixes (after Wang, Li and Feng, 2012).

Each document's prefix is extended as long as that lowers its estimated cost. Two documents are compared only if
their prefix overlap is at least the smaller of their two required match counts.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.folders import Folder, scratch_scope
from spyhop.llm.runtime import eager_shuffle_cleanup
from spyhop.llm.shingles import build_ordered_shingle_sets
from spyhop.operators.graphs.components import connected_components
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize, collect_aggregates, write_and_read

_PAIR_COLUMNS = ("id", "other_id", "component", "other_component")

# Approximate number of index entries per salt bucket when joining on a shingle.
_ENTRIES_PER_SLICE = 1_000

# Above this mean number of candidates per entry, another hub pass is cheaper than the full self-join.
_CROWDED = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose `words`-word shingle sets have Jaccard similarity of at least `percent`.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than `words` is a single shingle.
    A null or blank text has no shingles and never matches. `max_matches` affects performance only.
    """

    words: int = 5
    percent: int = 75
    max_matches: int = 8

    def __post_init__(self):
        if min(self.words, self.percent, self.max_matches) < 1 or self.percent > 100:
            raise ValueError(
                "words and max_matches must be positive, and percent between 1 and 100"
            )


class SimilarPairs(NamedTuple):
    """Equivalence `classes` (`doc_id`, `class_id`) of identical sets and similar `pairs` (`left_id`, `right_id`,
    `similarity`).
    """

    classes: DataFrame
    pairs: DataFrame


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster `documents` (`doc_id`, `text`) into connected components of near-duplicates.

    Returns `doc_id`, `n_shingles` and `component_id`, the minimum id in the document's component.

    Documents are first compared with one hub per prefix shingle, which connects a group of duplicates in linear
    time. The full join then pairs only documents in different components, which does not change the result.

    Texts are never truncated. Rows with a null id are dropped. Rows with a duplicate id each get an output row,
    in the same component. Other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    output_dir = Folder.scratch(spark, "groups") / "rows"
    with scratch_scope(), eager_shuffle_cleanup(spark):
        sets = _materialize_shingle_sets(documents, similarity)
        components = _compute_components(
            sets.filter("shared IS NOT NULL"), similarity.percent
        )
        clusters = sets.select("id", "size").join(components, "id", "left")
        clusters = clusters.selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component, id) AS component_id",
        )
        return write_and_read(clusters, output_dir.location)


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, identifying each set by its minimum document id.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer `cluster_near_duplicates`
    if you only need the clusters. Nulls and duplicate ids are handled as in that function.
    """
    with eager_shuffle_cleanup(documents.sparkSession):
        sets = _materialize_shingle_sets(documents, similarity)
        canonical_ids, unique_sets = _deduplicate_sets(
            sets.filter("shared IS NOT NULL")
        )
        entries = materialize(
            _filter_cross_component_entries(
                _build_prefix_index(unique_sets, similarity.percent)
            )
        )
    edges = _verified(
        _generate_all_candidates(entries, unique_sets), unique_sets, similarity.percent
    )
    pairs = edges.groupBy(
        F.least("src", "dst").alias("left_id"),
        F.greatest("src", "dst").alias("right_id"),
    )
    singletons = sets.filter("shared IS NULL").selectExpr(
        "id AS doc_id", "id AS class_id"
    )
    classes = canonical_ids.selectExpr("id AS doc_id", "first AS class_id").unionByName(
        singletons
    )
    return SimilarPairs(classes, pairs.agg(F.max("similarity").alias("similarity")))


def _materialize_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return materialize(
        build_ordered_shingle_sets(
            documents, similarity.words, similarity.percent, similarity.max_matches
        )
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from each `id` to the minimum id with the same set (`first`), and the deduplicated sets."""
    min_ids = materialize(sets.groupBy("digest").agg(F.min("id").alias("first")))
    unique_sets = sets.join(
        min_ids.withColumnRenamed("first", "id"), ["id", "digest"], "semi"
    )
    canonical_ids = join_lookup(sets.select("id", "digest"), min_ids, "digest").drop(
        "digest"
    )
    return canonical_ids, materialize(unique_sets.dropDuplicates(["id", "digest"]))


def _compute_components(all_sets: DataFrame, percent: int) -> DataFrame:
    canonical_ids, sets = _deduplicate_sets(all_sets)
    labels = all_sets.selectExpr("id", "id AS component").distinct()
    entries = _build_prefix_index(sets, percent)
    edges = (
        _verified(_generate_hub_candidates(entries), sets, percent)
        .select("src", "dst")
        .union(canonical_ids)
    )
    while True:
        labels = materialize(_merge_components(labels, edges))
        entries = materialize(
            _filter_cross_component_entries(
                join_lookup(entries.drop("component"), labels, "id")
            )
        )
        avg_candidates = collect_aggregates(
            entries, mean=F.expr("avg(IF(opens AND NOT leads, crowd, 0))")
        ).mean
        if not avg_candidates:
            return labels
        if avg_candidates > _CROWDED:
            edges = materialize(
                _verified(_generate_hub_candidates(entries), sets, percent)
            )
        if avg_candidates <= _CROWDED or edges.isEmpty():
            return _merge_components(
                labels,
                _verified(_generate_all_candidates(entries, sets), sets, percent),
            )


def _prefix_tokens() -> Column:
    return F.slice("shared", 1, F.col("prefix_length"))


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one row per document and prefix shingle (`token`).

    Each document starts in its own component. If a shingle is a pair's first match, their overlap is bounded by the
    number of shingles from that position on. `first_reach` is the largest candidate set size that can still meet
    the threshold under this bound, and `reach` is the same limit for any of the required matches.
    """
    tokens = F.posexplode(_prefix_tokens()).alias("place", "token")
    entries = sets.withColumn("n_shared", F.size("shared")).select(
        "id", "size", "matches", "n_shared", tokens
    )
    return entries.selectExpr(
        "token",
        "id",
        "id AS component",
        "size",
        "matches",
        f"(n_shared - place) * {100 + percent}L DIV {percent} - size AS first_reach",
        f"least(n_shared, n_shared - place + matches - 1) * {100 + percent} DIV {percent} - size AS reach",
        "size - n_shared + place AS rarer",
        "false AS leads",
    )


def _filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """Keep the index entries that could still connect two components.

    Adds `crowd`, the number of entries for the shingle. `leads` flags the component with the most entries for the
    shingle; these entries are never joined with each other. `opens` flags entries that could be a pair's first match.
    """
    component_stats = entries.groupBy("token", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.count("*").alias("parties"),
        F.sum("n").alias("crowd"),
        F.max(F.struct("n", "component"))["component"].alias("leader"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    return (
        join_lookup(entries.drop("crowd"), token_stats.filter("parties > 1"), "token")
        .filter("reach >= least_size AND size <= most_reach")
        .withColumns(
            {
                "leads": F.expr("component = leader"),
                "opens": F.expr("first_reach >= least_size"),
            }
        )
        .drop("parties", "leader", "least_size", "most_reach")
    )


def _generate_hub_candidates(entries: DataFrame) -> DataFrame:
    """Generate candidate pairs of a document and a hub with sufficient prefix overlap.

    A shingle's hub is the document with the fewest rarer shingles, excluding entries flagged `leads`.
    """
    priority = F.shiftleft("rarer", 32) + F.pmod(F.xxhash64("id"), F.lit(2**32))
    hub_aggs = (
        F.min_by(name, priority).alias(f"other_{name}")
        for name in ("id", "component", "size", "matches", "reach")
    )
    return (
        join_lookup(
            entries,
            entries.filter("NOT leads").groupBy("token").agg(*hub_aggs),
            "token",
        )
        .filter(
            "component != other_component AND size <= other_reach AND other_size <= reach"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            (F.count("*") >= F.min(F.least("matches", "other_matches"))).alias("enough")
        )
        .filter("enough")
        .select(*_PAIR_COLUMNS)
    )


def _generate_all_candidates(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Generate all cross-component candidate pairs with sufficient prefix overlap.

    A positional filter prunes pairs whose first match comes too late. The join is salted to spread skewed shingles
    across tasks.
    """
    entries = entries.filter("opens")
    num_salts = F.ceil(F.col("crowd") / _ENTRIES_PER_SLICE)
    probes = entries.filter("NOT leads").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_entries = entries.select(
        "token",
        F.pmod(F.xxhash64("id"), num_salts).alias("slice"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("id", "component", "size", "first_reach", "leads")
        ),
    )
    pairs = (
        probes.join(salted_entries, ["token", "slice"])
        .filter("component != other_component AND (other_leads OR id < other_id)")
        .filter("size <= other_first_reach AND other_size <= first_reach")
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    joined = _join_pair_details(
        pairs, sets.select("id", "matches", _prefix_tokens().alias("prefix"))
    )
    return joined.filter(
        "size(array_intersect(prefix, other_prefix)) >= least(matches, other_matches)"
    ).select(*_PAIR_COLUMNS)


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    other_details = details.toDF(*(f"other_{name}" for name in details.columns))
    return join_lookup(join_lookup(pairs, details, "id"), other_details, "other_id")


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return component edges (`src`, `dst`, `similarity`) for the candidates that meet the Jaccard threshold."""
    joined = _join_pair_details(candidates, sets.select("id", "size", "shared"))
    # Explode a one-element array so that the filter below does not recompute the intersection.
    overlaps = joined.withColumn(
        "common",
        F.explode(F.array(F.size(F.array_intersect("shared", "other_shared")))),
    )
    overlaps = overlaps.withColumn("total", F.expr("size + other_size - common"))
    similar_pairs = overlaps.filter(f"100L * common >= {percent} * total")
    return similar_pairs.selectExpr(
        "component AS src", "other_component AS dst", "common / total AS similarity"
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(
        labels.withColumnRenamed("component", "node"), edges
    ).drop("node")
