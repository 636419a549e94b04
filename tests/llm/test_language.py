"""Test language identification: held-out accuracy, and n-gram backoff against a dictionary-based reference."""

import re
from collections import Counter
from math import log10
from statistics import mean

import pytest

from spyhop.llm import language, queries
from spyhop.llm.language import identify_languages, train_language_profiles
from tests.llm.support import make_documents
from tests.support.rows import load, collect_rows, collect_values

LABELLED_TEXTS = {
    "de": "Die Katze sitzt in der Wohnung, die Zeitung liegt über der Heizung.",
    "en": "The cat is sitting in the kitchen and the dog is walking, thinking nothing.",
    "ru": "Кошка сидит на кухне, а собака гуляет.",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        *LABELLED_TEXTS.items(),
        *LABELLED_TEXTS.items(),
        (None, "unlabelled"),
        ("fr", None),
    ]
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", "'x' AS word", "'x' AS texts"
    )


def extract_features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_prediction(text):
    def tokenize(raw_text):
        return re.findall(r"[^\W\d_]+", raw_text.lower())

    counts = [
        {
            lang: Counter(
                feature
                for word in tokenize(LABELLED_TEXTS[lang])
                for feature in extract_features(word, order)
            )
            for lang in LABELLED_TEXTS
        }
        for order in range(6)
    ]
    scores = dict.fromkeys(LABELLED_TEXTS, 0.0)
    for word in tokenize(text):
        for order in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if any(feature in profile for profile in counts[order].values())
            ]:
                for lang, profile in counts[order].items():
                    scores[lang] += mean(
                        (
                            log10(profile[feature] / profile.total())
                            if feature in profile
                            else -7
                        )
                        for feature in known_features
                    )
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(
        1 / sum(10 ** (score - scores[best_lang]) for score in scores.values()),
        rel=1e-4,
    )


def test_known_words_and_backoff_match_reference(spark, labelled):
    texts = [
        "the",
        "in",
        "DIE cat",
        "Leitung",
        "talking",
        "собакам",
        "e",
        "zq",
        "字",
        "in-the 42 Kätzchen",
        "the",
    ]
    predictions = identify_languages(
        make_documents(spark, texts, clashing=("score", "lang_pred")),
        train_language_profiles(labelled),
    )
    assert collect_values(predictions, "lang_pred", "score") == list(
        map(reference_prediction, texts)
    )


def test_handles_non_alphabetic_and_very_long_texts(spark, labelled):
    docs = make_documents(
        spark, [None, "", "12 + 3 😀", "́", "the " * 100_000 + "der " * 300_000]
    )
    profiles = train_language_profiles(labelled)
    assert collect_values(identify_languages(docs, profiles), "lang_pred", "score") == [
        ("und", 0)
    ] * 4 + [("de", 1)]
    assert identify_languages(docs.limit(0), profiles).collect() == []
    assert (
        collect_values(
            identify_languages(docs, train_language_profiles(labelled.limit(0))),
            "lang_pred",
        )
        == ["und"] * 5
    )


def test_model_size_is_capped_at_max_entries(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_ENTRIES", 100)
    assert 0 < len(train_language_profiles(labelled).gains) <= 100


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in load(corpus_dir, "documents")}
    rows = collect_rows(queries.document_languages(spark, corpus_dir))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        mean(
            row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
        )
        >= 0.98
    )
