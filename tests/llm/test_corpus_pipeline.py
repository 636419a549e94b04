"""Test that each pipeline stage is applied to the previous stage's output. All documents are synthetic."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spyhop.llm.mixing import calibrate_mixture
from spyhop.operators.lineage import materialize
from tests.support.rows import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and river stone walks under light",
    "de": "der die und fluss stein geht unter licht",
}


def test_each_stage_applies_to_previous_stage_output(spark):
    rng = random.Random(1)
    labels = ["en", "en", "en", "de"] * 60
    texts = [" ".join(rng.choices(WORDS[label].split(), k=60)) for label in labels]
    texts[1:3] = texts[0], texts[0] + " stone"
    texts[4:7] = "12 34", None, texts[6] + " sam@example.org"
    labels[7] = None
    rows = [
        (i, texts[i], labels[i], "web" if i % 5 else "books", len(texts[i] or ""))
        for i in range(len(texts))
    ]
    docs, outputs = spark.createDataFrame(rows, SCHEMA), {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = {row["doc_id"]: row for row in collect_rows(docs)}

    assert (
        set(range(len(rows))) - outputs["language_id"].keys() == {4, 5}
        and outputs["language_id"][7]["lang"] == "de"
    )
    assert outputs["language_id"].keys() - outputs["near_duplicates"].keys() == {1, 2}
    (redacted,) = [
        row
        for doc_id, row in outputs["personal_data"].items()
        if row != outputs["near_duplicates"][doc_id]
    ]
    assert (redacted["doc_id"], redacted["text"][-8:], redacted["n_chars"]) == (
        6,
        " [EMAIL]",
        len(redacted["text"]),
    )
    assert (
        outputs["mixture"].keys() < outputs["personal_data"].keys()
        and 90 < len(outputs["mixture"]) < 150
    )
    assert outputs["packing"].keys() == outputs["mixture"].keys()


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, 1, 1, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("personal_data", [None, 1, 1, 2, 3, 4]),
        ("mixture", [None, 1, 1, 4]),
        ("packing", [None, 1, 1, 2, 3, *[4] * 10]),
    ],
)
def test_stage_handles_edge_case_rows(spark, monkeypatch, name, ids):
    monkeypatch.setattr(
        corpus_pipeline,
        "calibrate_mixture",
        partial(calibrate_mixture, token_share=1, temperature=1),
    )
    rows = [
        *[(1, "the river", "en", "web", 9)] * 2,
        (2, None, None, None, None),
        (3, "", "en", "blank", 0),
        (4, "stone " * 20_000, "en", None, None),
        (None, "the light", None, "web", 9),
    ]
    clashing_columns = dict.fromkeys(
        ("score", "place", "spans", "topic", "sampled", "length", "component_id"),
        F.lit("extra"),
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.createDataFrame(rows, SCHEMA).withColumns(clashing_columns), ""
    )
    assert [row["doc_id"] for row in collect_rows(result.orderBy("doc_id"))] == ids


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
