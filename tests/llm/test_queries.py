"""Tests for the queries and the corpus pipeline on sample and empty tables."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starforge.llm import queries
from starforge.llm.quality import drop_low_quality, train_quality_model
from starforge.sources.scratch import materialize
from tests.llm.brute_force import (
    find_similar_pairs,
    min_reachable_ids,
    personal_spans,
    secret_spans,
    shingle_set,
)

TABLES = ("documents", "labels", "benchmark", "embeddings")


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize(
    "query, plain",
    [(queries.secret_scan, secret_spans), (queries.personal_data_scan, personal_spans)],
)
def test_span_reports_count_and_hash_rule_based_matches(spark, folder, query, plain):
    texts = read_column_by_id(folder, "documents", "text")
    rows = query(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain(texts[row.doc_id])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        counts = {
            name[2:]: n
            for name, n in row.asDict().items()
            if name.startswith("n_") and n
        }
        assert counts == Counter(kind for kind, _, _ in spans)


def test_held_out_language_predictions_are_accurate(spark, folder):
    expected = read_column_by_id(folder, "documents", "lang")
    rows = queries.language_identification(spark, folder).filter("held_out").collect()
    assert sum(row.lang_pred == expected[row.doc_id] for row in rows) > 0.98 * len(rows)


def test_held_out_quality_predictions_are_accurate_without_label_leakage(
    spark, folder, tmp_path
):
    expected = read_column_by_id(folder, "labels", "quality")
    scored = queries.quality_scores(spark, folder).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in expected
    }
    assert sum(
        expected[doc_id] == label for doc_id, label in held_out.items()
    ) > 0.95 * len(held_out)

    flipped = [label ^ (doc_id in held_out) for doc_id, label in expected.items()]
    labels = pa.table({"doc_id": list(expected), "quality": flipped})
    pq.write_table(labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).collect() == scored


def test_model_trained_on_few_labels_retains_high_quality_documents(spark, folder):
    docs, labels = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id < 250"))
    high_quality = docs.join(
        labels.filter("doc_id >= 250 AND quality = 1"), "doc_id", "semi"
    )
    assert (
        drop_low_quality(high_quality, model, queries.QUALITY_THRESHOLD).count()
        > 0.99 * high_quality.count()
    )


def test_license_report_separates_mentions_from_notices(spark, tmp_path):
    texts = ["x CC BY-NC, under the MIT license. All rights reserved. cc by nc", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    assert queries.license_scan(spark, str(tmp_path)).collect() == [
        (1, 14, 3, 1, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_each_pipeline_stage_produces_expected_output(spark, folder, plain_ids):
    results = [queries.read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    *tables, chunks = results
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    _, high_quality, deduplicated, decontaminated, redacted = (
        dict(t.select("doc_id", "text").collect()) for t in tables
    )

    labels = read_column_by_id(folder, "labels", "quality")
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)

    pairs = find_similar_pairs(
        {doc_id: shingle_set(text, 5) for doc_id, text in high_quality.items()}, 80
    )
    assert pairs and set(deduplicated) == set(
        min_reachable_ids(high_quality, pairs).values()
    )

    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item)
        for item in read_column_by_id(folder, "benchmark", "text").values()
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(map(normalize(text).__contains__, items))
    }
    assert (
        contaminated_ids and set(decontaminated) == set(deduplicated) - contaminated_ids
    )

    ids_with_secrets = {
        doc_id for doc_id, text in decontaminated.items() if secret_spans(text)
    }
    assert (
        ids_with_secrets
        and {
            doc_id
            for doc_id in decontaminated
            if decontaminated[doc_id] != redacted[doc_id]
        }
        == ids_with_secrets
    )
    assert not any(map(secret_spans, redacted.values()))
    assert tables[-1].filter("n_chars != length(text)").isEmpty()

    token_counts = dict(chunks.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in redacted.items()
    }


@pytest.mark.parametrize("texts", [[], [None, "", "same", "same", "x " * 100_000]])
def test_pipeline_handles_empty_tables_and_edge_case_rows(
    spark, folder, tmp_path, texts
):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    schema = pq.read_schema(tmp_path / "documents.parquet").append(
        pa.field("row", pa.int8())
    )
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip([1, 2, 3, 3, None], texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet")
    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert dict(token_counts) == ({1: 1, 2: 1, 3: 2, None: 100_001} if texts else {})
