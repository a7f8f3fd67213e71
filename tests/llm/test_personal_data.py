"""Tests that PII seed matches are exact and bootstrapping expands them only via reliable patterns.

All addresses, numbers and handles in this module are fake test data.
"""

import random
from collections import Counter

from starforge.llm.personal_data import (
    REDACTION_MARKER,
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.brute_force import documents, personal_spans, generate_prose


def learned(
    spark, texts: list[str], config: BootstrapConfig = BootstrapConfig()
) -> list[str]:
    rows = find_personal_data(documents(spark, enumerate(texts)), config).collect()
    return sorted(
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "learned"
    )


def test_seed_spans_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        *"..@+- ()_\n😀a",
        "1",
        "255",
        "0256",
        "x.org",
        "4111 1111 1111 1111",
        "1.2.",
        "00000",
    ]
    rows = [(i, "".join(rng.choices(parts, k=50))) for i in range(600)]
    rows += [
        (600, None),
        (601, ""),
        (None, "a@b.c"),
        *[(602, "a@b.c_d@e.f +1 234 567 890")] * 2,
    ]
    rows.append((603, f"{generate_prose(1, 50_000)} 10.0.0.1 {'9' * 30}.1.1.1"))
    actual = find_personal_data(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    seeds = {
        row.doc_id: [s[:3] for s in row.spans if s.kind != "learned"] for row in actual
    }
    assert seeds == {doc_id: personal_spans(text or "") for doc_id, text in rows}
    assert len({span[0] for spans in seeds.values() for span in spans}) == 4


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "7" * 500_000,
        "1 " * 250_000,
        "x" * 500_000 + " 1",
        "a@b" + ".c" * 250_000,
    ]
    texts.append("a@b.c " * 30_000)
    actual = find_personal_data(documents(spark, enumerate(texts)))
    span_counts = actual.orderBy("doc_id").selectExpr("size(spans)").collect()
    assert [row[0] for row in span_counts] == [0, 0, 0, 1, 30_000]


def test_bootstrapping_expands_each_pass_and_ignores_common_word_patterns(spark):
    texts = [
        f"{generate_prose(i, 5)} please contact user{i}@mail.example" for i in range(12)
    ]
    texts += [f"please contact handle_{i}" for i in range(4)]
    texts += [f"signed off handle_{i}" for i in range(4)] * 5
    texts += ["signed off AB-99812", "and AB-99812 again", "the part ZX-10045 of"]
    texts += [
        f"the user{i}@mail.example of the {generate_prose(i, 3)} of the end of it"
        for i in range(9)
    ]
    texts += ["the QQ-55555 of"]
    handles = sorted(f"handle_{i}" for i in range(4) for _ in range(6))
    assert learned(spark, texts, BootstrapConfig(passes=1)) == handles
    assert learned(spark, texts) == ["AB-99812", "AB-99812", *handles]


def test_redaction_replaces_only_detected_spans(spark, no_broadcasts):
    cases = [
        (1, "😀 a@b.c\ufeff and 10.0.0.1", "😀 #\ufeff and #"),
        (2, "\ufeffx10.0.0.1y@10.0.0.2.example!", "\ufeff#!"),
        (3, "é a@b.c " * 30_000, "é # " * 30_000),
        *[(None, "+1 234 567 890", "#")] * 2,
        *((4, text, text) for text in (None, "", "nothing in 2020")),
        *(
            (5, f"please contact user{i}@mail.example", "please contact #")
            for i in range(8)
        ),
        (6, "please contact handle_7", "please contact #"),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    assert Counter(row[:2] for row in redacted.collect()) == Counter(
        (doc_id, expected and expected.replace("#", REDACTION_MARKER))
        for doc_id, _, expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
    assert redact_personal_data(documents(spark, [])).isEmpty()
