"""Test the Kneser-Ney model against a dictionary-based reference implementation."""

import random
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import pytest
from pyspark import SparkFiles

from spyhop.folders import Folder
from spyhop.llm import kneser_ney, queries, relays
from spyhop.llm.kneser_ney import (
    LanguageModel,
    compute_discounts,
    score_documents,
    train_language_model,
)
from tests.llm.support import make_documents, random_words, split_words
from tests.support.rows import collect_rows, collect_values

START, END = object(), object()


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_scorer(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounted_counts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for ngram_counts in counts.values():
        n = Counter(ngram_counts.values())
        for ngram, count in ngram_counts.items():
            k = min(count, 3)
            discount = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            discounted_counts[ngram] = count - discount
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discount

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        backoff_prob = probability(ngram[1:])
        context = ngram[:-1]
        return (
            (discounted_counts.get(ngram, 0) + backoff_mass[context] * backoff_prob)
            / context_totals[context]
            if context_totals[context]
            else backoff_prob
        )

    return lambda text: sum(
        log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 3), (3, 5), (4, 1024)])
def test_scores_match_reference_model(spark, monkeypatch, tmp_path, order, fan_out):
    monkeypatch.setattr(relays, "FAN_OUT", fan_out)
    monkeypatch.setattr(kneser_ney, "_SHARD_SIZES", (1000, 20_000))
    rng = random.Random(order)
    texts = [" ".join(random_words(rng, rng.randint(0, 60))) for _ in range(600)]
    train_texts = [
        *texts[:500],
        *texts[:20],
        None,
        "",
        "W1 É\x0bw2",
        " ".join(random_words(rng, 40_000)),
    ]
    eval_texts = [
        *texts[450:],
        None,
        "",
        "never seen w1 é",
        train_texts[-1],
        train_texts[-1],
    ]
    train_language_model(
        make_documents(spark, train_texts, clashing=("hash", "shard")),
        order,
        model_dir=tmp_path,
    )

    model = LanguageModel.load(spark, tmp_path)
    rows = collect_rows(
        score_documents(
            make_documents(spark, eval_texts, clashing=("score", "n_tokens")), model
        )
    )

    reference_scorer = build_reference_scorer(train_texts, order)
    unigram_counts = Counter(
        token for text in train_texts for token in extract_ngrams(text, 1)
    )
    assert (model.train_tokens, model.vocabulary_size) == (
        unigram_counts.total(),
        len(unigram_counts),
    )
    smoothed_total = model.train_tokens + 0.5 * (len(unigram_counts) + 1)
    for row, text in zip(rows, eval_texts, strict=True):
        tokens = extract_ngrams(text, 1)
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in unigram_counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(
                log10((unigram_counts[token] + 0.5) / smoothed_total)
                for token in tokens
            )
        )
        assert row["score"] == pytest.approx(reference_scorer(text), rel=1e-9)
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(tokens)))


def test_word_order_affects_score_with_fallback_discounts(spark):
    model = train_language_model(make_documents(spark, ["the cat sat on the mat"] * 3))
    ordered_score, shuffled_score = collect_values(
        score_documents(make_documents(spark, ["the cat sat", "sat cat the"]), model),
        "score",
    )
    assert shuffled_score < ordered_score < 0
    assert (
        compute_discounts([5, 0, 1, 1])
        == compute_discounts([1, 1, 100, 1])
        == (0.5, 1, 1.5)
    )


def test_model_outside_a_shared_mount_is_copied_to_the_workers(spark, monkeypatch):
    corpus = make_documents(spark, ["the cat sat on the mat", "the dog sat", None])
    expected_scores = collect_values(
        score_documents(corpus, train_language_model(corpus)), "score"
    )

    # A location without the file scheme is treated as an object store path.
    monkeypatch.setattr(
        Folder, "uri", lambda folder: folder.location.removeprefix("file:")
    )
    model = train_language_model(corpus)

    assert collect_values(score_documents(corpus, model), "score") == expected_scores
    assert all(
        Path(SparkFiles.get(Path(table.uri).name), "0.arrow").exists()
        for table in model.ngrams
    )


def test_handles_empty_corpus(spark):
    model = train_language_model(make_documents(spark, []))
    assert collect_values(
        score_documents(make_documents(spark, ["a b"]), model),
        "n_known",
        "score",
        "base_score",
    ) == [(0, 0, 0)]
    assert score_documents(make_documents(spark, []), model).collect() == []


def test_held_out_documents_are_excluded_from_training(spark, corpus_dir):
    rows = collect_rows(queries.document_likelihoods(spark, corpus_dir))
    train_rows = [row for row in rows if not row["held_out"]]
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in train_rows)
    }
    assert all(row["n_known"] == row["n_tokens"] for row in train_rows)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
