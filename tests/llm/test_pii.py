"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import random
import re

from pyspark.sql import functions as F

from spyhop.llm import queries
from spyhop.llm.pii import (
    BootstrapConfig,
    discover_identifiers,
    find_personal_data,
    redact,
)
from spyhop.llm.pii_rules import find_rule_spans
from tests.llm.support import make_documents
from tests.support.rows import load, collect_rows, collect_values


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span["start"])


def collect_redacted_texts(documents_df):
    redacted_df = find_personal_data(documents_df).withColumn(
        "text", redact(F.col("text"), F.col("spans"))
    )
    return collect_values(redacted_df.orderBy("doc_id"), "text")


def test_rule_spans_match_reference_regexes(spark):
    fragments = [*"@. -+_(é😀\n07", "a@b.c", "1.2.3.4", "0255.", "256.", "000000"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0000"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [None, "a@b.c_d@e.f", "😀 x@example.com 10.0.0.1 " * 700]
    assert collect_values(
        make_documents(spark, texts).select(
            find_rule_spans(F.col("text")).alias("spans")
        ),
        "spans",
    ) == [reference_spans(text) for text in texts]


def test_sample_corpus_yields_only_rule_based_spans(spark, corpus_dir):
    expected = {
        row["doc_id"]: ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in reference_spans(row["text"])
        )
        for row in load(corpus_dir, "documents")
    }
    assert (
        dict(
            collect_values(queries.personal_data(spark, corpus_dir), "doc_id", "spans")
        )
        == expected
    )


def test_bootstrapping_discovers_new_identifiers_and_patterns_from_seeds(spark):
    cases = {
        **{f"Reach me: user{n}@example.com": "Reach me: [EMAIL]" for n in range(5)},
        **{
            f"Please reach me: ada_{n}.": "Please reach me: [IDENTIFIER]."
            for n in range(4)
        },
        **{f"😀 chat handle ada_{n}": "😀 chat handle [IDENTIFIER]" for n in range(4)},
        "chat handle 555 0100 123, thanks": "chat handle [IDENTIFIER], thanks",
        "ask ada_1 about it": "ask [IDENTIFIER] about it",
        **{
            f"the 10.0.0.{n} of the host of the hall": "the [IP] of the host of the hall"
            for n in range(5)
        },
    }
    non_pii_texts = [
        "the model X2000 of the year",
        *(f"version 1.{n}.0" for n in range(9)),
        "seen near B7777",
    ]
    duplicates = ["seen near copy@example.com"] * 9
    documents_df = make_documents(
        spark,
        [*cases, *non_pii_texts, *duplicates],
        clashing=("spans", "value", "text_key"),
    )

    assert collect_redacted_texts(documents_df) == [
        *cases.values(),
        *non_pii_texts,
        *["seen near [EMAIL]"] * 9,
    ]
    first_pass = discover_identifiers(
        documents_df, settings=BootstrapConfig(iterations=1)
    )
    assert set(collect_values(first_pass.patterns, "phrase")) == {"me", "reach me"}


def test_redaction_handles_edge_case_texts_and_overlapping_spans(spark):
    unchanged = [None, "", "a" * 300_000 + " @", "1 " * 100_000, "9" * 200_000 + ".1.1"]
    cases = {
        "x 1.2.3.4@example.com y": "x [EMAIL] y",
        "+1 555 010.1.2.3 and a@b.c": "[PHONE] and [EMAIL]",
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
        "é 1.1.1.1, " * 3000: "é [IP], " * 3000,
    }
    assert collect_redacted_texts(make_documents(spark, [*unchanged, *cases])) == [
        *unchanged,
        *cases.values(),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_personal_data(make_documents(spark, []))) == []
