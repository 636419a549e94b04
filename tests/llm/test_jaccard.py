"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from spyhop.llm import jaccard, queries, relays, shingles
from spyhop.llm.jaccard import (
    SimilarityConfig,
    cluster_near_duplicates,
    find_similar_pairs,
)
from spyhop.llm.shingles import choose_required_matches
from tests.llm.support import (
    make_documents,
    random_words,
    run_reference_sql,
    split_words,
)
from tests.support.rows import assert_same_rows, collect_values


def build_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_links(shingle_sets, threshold_percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def expected_groups(texts, similarity=SimilarityConfig()):
    shingle_sets = [build_shingles(text, similarity.words) for text in texts]
    labels = list(range(len(texts)))
    for edge in brute_force_links(shingle_sets, similarity.percent):
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def collect_groups(docs, similarity=SimilarityConfig()):
    return sorted(
        collect_values(
            cluster_near_duplicates(docs, similarity),
            "doc_id",
            "n_shingles",
            "component_id",
        )
    )


def make_near_duplicate_texts(seed, num_base_texts, vocabulary_size):
    """Generate base texts and chains of small edits to them, so that many pairs lie near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, rng.randint(3, 70), vocabulary_size)
        for _ in range(num_base_texts)
    ]
    for _ in range(12 * num_base_texts):
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 3), vocabulary_size
        )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.near_duplicates(spark, corpus_dir),
        run_reference_sql("near_duplicates", corpus_dir),
    )


def test_clusters_near_duplicate_and_edge_case_texts(spark):
    long_doc_words = random_words(random.Random(0), 60_000)
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "ONE\ttwo ",
        "É a",
        "é a",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    threshold_cases = [
        "a b c d e f g",
        "a b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
    ]
    texts = [
        *make_near_duplicate_texts(1, 25, 500),
        *edge_cases,
        *threshold_cases,
        " ".join(long_doc_words),
        " ".join(long_doc_words[9_000:]),
    ]
    assert collect_groups(
        make_documents(spark, texts, clashing=("id", "size", "block", "component_id"))
    ) == expected_groups(texts)


def test_repeated_hub_passes_and_sliced_joins_preserve_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_CROWDED", 0)
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_SLICE", 2)
    texts = make_near_duplicate_texts(2, 6, 40)
    similarity = SimilarityConfig(words=2, percent=85)
    assert collect_groups(make_documents(spark, texts), similarity) == expected_groups(
        texts, similarity
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(words=1, percent=60, max_matches=4)],
    ids=str,
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    texts = make_near_duplicate_texts(3, 15, 60)
    shingle_sets = [build_shingles(text, similarity.words) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    result = find_similar_pairs(make_documents(spark, texts), similarity)
    assert sorted(collect_values(result.classes, "doc_id", "class_id")) == list(
        enumerate(class_ids)
    )
    assert sorted(
        collect_values(result.pairs, "left_id", "right_id", "similarity")
    ) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in brute_force_links(shingle_sets, similarity.percent)
        if (class_ids[i], class_ids[j]) == (i, j)
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard._verified
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    base_words = random_words(random.Random(4), 120)
    texts = [
        " ".join([*base_words[: i % 120], f"own{i}", *base_words[i % 120 + 1 :]])
        for i in range(2000)
    ]
    assert {label for _, _, label in collect_groups(make_documents(spark, texts))} == {
        0
    }
    assert sum(candidate_counts) < 20 * len(texts)


def test_multi_hop_counting_preserves_order_and_prefixes(spark, monkeypatch):
    docs = make_documents(spark, make_near_duplicate_texts(5, 10, 100))
    expected = (
        shingles.build_ordered_shingle_sets(docs, 5, 75, 8).orderBy("id").collect()
    )
    monkeypatch.setattr(shingles, "block_count", lambda *_: 11)
    monkeypatch.setattr(relays, "FAN_OUT", 3)
    assert relays.compute_hop_spans(11) == [9, 3, 1]
    assert (
        shingles.build_ordered_shingle_sets(docs, 5, 75, 8).orderBy("id").collect()
        == expected
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [(5, "a"), (5, "a"), (5, "b"), (7, "b"), (None, "a"), (-2, "a"), (9, "c")]
    result = collect_groups(spark.createDataFrame(rows, "doc_id int, text string"))
    assert result == [(-2, 1, -2), *[(5, 1, -2)] * 3, (7, 1, -2), (9, 1, 9)]


def test_handles_empty_input(spark):
    assert collect_groups(make_documents(spark, [])) == []


def test_prefix_extends_over_rare_tokens_but_not_frequent_ones():
    assert choose_required_matches(np.full(100, 2), 75, 8) == 8
    assert choose_required_matches(np.array([2] * 28 + [10_000] * 72), 75, 8) == 3
    assert choose_required_matches(np.array([2]), 1, 8) == 1
