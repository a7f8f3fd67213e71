"""Tests that rule matches are exact and the network detects other keys without false positives.

All credentials in this module are fake test data.
"""

import random
import string
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from starforge.llm.secret_findings import FINDINGS_SCHEMA, bootstrap_findings
from starforge.llm.secret_network import SecretNetwork
from starforge.llm.secrets import find_secrets, redact_secrets, train_secret_network
from tests.llm.brute_force import documents, generate_prose, secret_spans
from tests.llm.gradients import assert_gradients

FAKE_GITHUB_TOKEN = "ghp_" + "".join(
    random.Random(1).choices(string.ascii_letters + string.digits, k=36)
)


@pytest.fixture(scope="module")
def network(spark):
    corpus = documents(
        spark, [(i, generate_prose(i, 80)) for i in range(100)] + [(None, None)]
    )
    return train_secret_network(bootstrap_findings(corpus))


def test_rule_based_spans_match_brute_force(spark, network):
    rng = random.Random(0)
    parts = ["PassWord", "api_key", "toKen", "token", "=", ": ", '"', " ", "😀", "AKIA"]
    parts += ["0123456789", "abcdef", "ABCDEFG", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=40))) for i in range(300)]
    rows += [(300, None), (301, ""), (None, "a" * 16), *[(302, "f" * 300_000)] * 2]
    rows.append((303, generate_prose(3, 100_000) + " secret='abcdefghijkl"))
    actual = find_secrets(documents(spark, rows), network).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(actual, rows):
        assert [s[:3] for s in row.spans if s.kind != "learned"] == secret_spans(
            text or ""
        )


def test_network_detects_additional_secrets_without_false_positives(spark, network):
    benign_text = "see getUserAccountName in report_final_2021 or 192.168.100.200, id: 123456789012"
    rows = [
        (1, f"é use {FAKE_GITHUB_TOKEN} here"),
        (2, "login pwd = 'x9!Tq2#Lm8Zr'"),
        (3, benign_text),
    ]
    spans_by_id = dict(find_secrets(documents(spark, rows), network).collect())
    assert [span[:3] for span in spans_by_id[1]] == [
        ("learned", 6, 6 + len(FAKE_GITHUB_TOKEN))
    ]
    assert [span[:3] for span in spans_by_id[2]] == [("learned", 13, 25)]
    assert spans_by_id[3] == []


def test_scores_large_candidate_in_bounded_memory(network):
    candidate = SimpleNamespace(
        kind="token", before="", value=FAKE_GITHUB_TOKEN * 25_000, after=""
    )
    tracemalloc.start()
    (probability,) = network.probabilities([candidate])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert probability > 0.5 and peak_bytes < 60e6


def test_recall_and_calibration_on_held_out_findings(spark, network):
    corpus = documents(spark, [(i, generate_prose(i, 80)) for i in range(500, 600)])
    held_out = bootstrap_findings(corpus, drawn=3000).collect()
    is_secret = np.array([f.is_secret for f in held_out])
    probabilities = network.probabilities(held_out)
    predicted = np.array(
        [network.accepts(f.kind, p) for f, p in zip(held_out, probabilities)]
    )
    assert predicted[is_secret].mean() > 0.97
    assert predicted[~is_secret].mean() < 0.02
    assert abs(probabilities.mean() - is_secret.mean()) < 0.01


def test_lowers_thresholds_to_meet_min_recall():
    findings = [
        SimpleNamespace(kind="token", before="", value="a1b2c3d4", after="")
    ] * 400
    network = SecretNetwork()
    network.fit(findings, np.float32(np.arange(400) % 10 == 0), min_recall=0.9)
    probability = network.probabilities(findings[:1])[0]
    assert probability == pytest.approx(0.1, abs=0.06)
    assert network.thresholds["token"] == pytest.approx(probability, abs=1e-4)


def test_gradients_match_finite_differences():
    findings = [
        SimpleNamespace(kind="token", before=before, value=value, after="xy")
        for before, value in [("pwd=", "a9Zq"), ("", "getName")]
    ]
    network = SecretNetwork()
    labels = np.array([1.0, 0.0])
    assert_gradients(
        network.weights,
        lambda: network.probabilities(findings),
        lambda: network.gradients(findings, labels),
        labels,
    )


def test_redaction_replaces_all_spans_and_preserves_other_text(spark, network):
    rows = [
        (1, f"a token={'0f' * 12} b {FAKE_GITHUB_TOKEN} c"),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows)
    redacted = redact_secrets(docs, network)
    assert redacted.columns == docs.columns
    texts = [row.text for row in redacted.collect()]
    assert texts == ["a [REDACTED] b [REDACTED] c", "clean", None, ""]


def test_falls_back_to_rules_without_training_findings(spark):
    assert bootstrap_findings(documents(spark, [])).isEmpty()
    untrained = train_secret_network(
        spark.createDataFrame([(None,) * 5], FINDINGS_SCHEMA)
    )
    assert find_secrets(documents(spark, []), untrained).isEmpty()
    (row,) = find_secrets(
        documents(spark, [(1, f"{FAKE_GITHUB_TOKEN} {'ab' * 8}")]), untrained
    ).collect()
    assert [span.kind for span in row.spans] == ["hex"]
