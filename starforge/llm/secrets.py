"""Credential detection and redaction using regex rules and a character-level CNN."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from starforge.llm.corpus import DOC_ID, bounded_sample
from starforge.llm.secret_network import MAX_CHUNK_LENGTH, SecretNetwork
from starforge.llm.secret_rules import (
    CONTEXT_CHARACTERS,
    RULES,
    candidates,
    find_rule_matches,
)
from starforge.llm.tasks import apply_text_udf
from starforge.sources.scratch import materialize

RULE_KINDS = tuple(RULES)
LEARNED_KIND = "learned"
REDACTION_MARKER = "[REDACTED]"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, confidence: double>>"
)


def train_secret_network(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_samples: int = 20_000,
    max_value_length: int = MAX_CHUNK_LENGTH,
) -> SecretNetwork:
    """Train a network on labelled ``findings (kind, before, value, after, is_secret)``.

    Uses up to ``max_samples`` distinct findings, sampled by hash from those whose value has at most
    ``max_value_length`` characters. The threshold for each candidate kind, ``token`` or ``value``,
    achieves at least ``min_recall`` on the holdout set. Findings without a value or label are
    ignored. With fewer than four findings, the network rejects all candidates.
    """
    valid_df = (
        findings.filter(
            f"length(value) BETWEEN 1 AND {max_value_length} AND is_secret IS NOT NULL"
        )
        .selectExpr(
            "coalesce(kind, 'token') AS kind",
            f"right(coalesce(before, ''), {CONTEXT_CHARACTERS}) AS before",
            "value",
            f"left(coalesce(after, ''), {CONTEXT_CHARACTERS}) AS after",
            "is_secret",
        )
        .distinct()
    )
    sample_df = bounded_sample(
        materialize(valid_df), "kind, before, value, after", max_samples
    )
    sample = sorted(sample_df.collect())
    network = SecretNetwork()
    network.fit(
        sample, np.array([row.is_secret for row in sample], np.float32), min_recall
    )
    return network


def find_secrets(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans (kind, start, end, confidence)`` for each row.

    Rule matches are always reported, regardless of their score. Candidates that the network
    accepts are added as ``learned``, unless another span covers them. Offsets are code points with
    the end exclusive; spans are sorted by start, then by kind in the order of ``RULE_KINDS``.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids are scanned as usual. Empty input produces empty output.
    """
    spans = apply_text_udf(
        docs.sparkSession, partial(_find_spans, network=network), _SPANS_SCHEMA
    )
    return docs.select(expr(f"{DOC_ID} AS doc_id"), spans.alias("spans"))


def redact_secrets(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """Replace secrets in ``text`` with the redaction marker, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    redacted = apply_text_udf(
        docs.sparkSession, partial(_redact_texts, network=network), "string"
    )
    return docs.withColumn("text", coalesce(redacted, "text"))


def _find_spans(texts: pa.Array, network: SecretNetwork) -> list[list[tuple]]:
    matches = [*find_rule_matches(texts), *candidates(texts)]
    priority = {kind: index for index, kind in enumerate(RULE_KINDS)}
    scored_matches = sorted(
        zip(matches, network.probabilities(matches).round(4).tolist()),
        key=lambda pair: (
            pair[0].start,
            priority.get(pair[0].kind, len(priority)),
            -pair[0].end,
        ),
    )
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    max_end = [0] * len(texts)
    for (row, kind, start, end, *_), probability in scored_matches:
        if kind in RULES or (end > max_end[row] and network.accepts(kind, probability)):
            spans[row].append(
                (kind if kind in RULES else LEARNED_KIND, start, end, probability)
            )
            max_end[row] = max(max_end[row], end)
    return spans


def _redact_texts(texts: pa.Array, network: SecretNetwork) -> list[str | None]:
    """Redact texts, returning None for those without secrets to avoid serializing them again."""

    def redact(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for _, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], REDACTION_MARKER]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    all_spans = _find_spans(texts, network)
    return [
        redact(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, all_spans)
    ]
