"""Tests for each query and pipeline stage in isolation, on edge-case rows and empty tables.

The access key and email address in this module are fake test data.
"""

from collections import Counter

import pytest

import corpus_pipeline
from starforge.llm import queries
from starforge.llm.secrets import REDACTION_MARKER
from starforge.sources.scratch import materialize
from tests.llm.brute_force import CONFLICTING_COLUMN_NAMES, generate_prose

ITEM = generate_prose(1, 30)
TWICE = generate_prose(2, 40)
KEY = "AKIA" + "Q7" * 8
DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, " \n", "bb", None, 2),
    *[(4, TWICE, "aa", "web", len(TWICE))] * 2,
    (None, TWICE, "bb", "web", None),
    (5, f"{generate_prose(3, 60_000)} {ITEM}", "aa", "web", None),
    (6, f"{KEY} a@b.example", None, "web", 32),
]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        DOCUMENTS,
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [
            (2, 0, None),
            (3, 0, 0),
            *[(4, 1, 0)] * 2,
            (5, 1, 0),
            (6, None, 0),
            (None, 1, 0),
        ],
    ),
    "benchmark": (
        "item_id long, text string",
        [(1, None), (2, ""), (None, ITEM), (3, ITEM)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (0, [1.0, 0.0]),
            *[(1, [0.0, 1.0])] * 2,
            (2, [0.0, 1.0]),
            (100, None),
            (None, [1.0, 1.0]),
        ],
    ),
}
ALL_IDS = Counter(row[0] for row in DOCUMENTS)
PER_DOCUMENT_QUERIES = [
    queries.secret_scan,
    queries.personal_data_scan,
    queries.language_identification,
    queries.token_records,
    queries.license_scan,
    queries.jaccard_groups,
    queries.quality_scores,
]


@pytest.fixture(scope="module", params=[True, False], ids=["odd", "empty"])
def filled(request) -> bool:
    return request.param


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, filled) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    extra_columns = [
        f"'extra' AS {name}"
        for name in (*CONFLICTING_COLUMN_NAMES, "held_out", "text_hash", "vector")
    ]
    for name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(rows if filled else [], schema).selectExpr(
            "*", *extra_columns
        )
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_filter_stage(spark, folder: str, stage) -> list[tuple]:
    """Run a filter stage on the documents, assert the schema is unchanged and return the rows."""
    docs = queries.read_table(spark, folder, "documents")
    filtered = materialize(stage(spark, docs, folder))
    assert filtered.dtypes == docs.dtypes
    return [row[:5] for row in filtered.collect()]


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_every_document_without_unexpected_nulls(
    spark, folder, filled, query
):
    rows = [row.asDict() for row in query(spark, folder).collect()]
    assert Counter(row["doc_id"] for row in rows) == (ALL_IDS if filled else {})
    null_columns = {
        name for row in rows for name, value in row.items() if value is None
    }
    assert null_columns <= {"doc_id", "first_word", "last_word"}


def test_contamination_at_end_of_long_text_is_reported_per_item(spark, folder, filled):
    actual = {
        row[:2] for row in queries.benchmark_contamination(spark, folder).collect()
    }
    assert actual == ({(5, None), (5, 3)} if filled else set())


def test_tied_neighbours_are_deduplicated_and_ordered_by_id(spark, folder, filled):
    actual = sorted(
        row[:3] for row in queries.embedding_neighbours(spark, folder).collect()
    )
    assert actual == ([(0, 1, 1), (0, 2, 2)] if filled else [])


def test_quality_stage_agrees_with_valid_labels(spark, folder, filled):
    counts = Counter(
        row[0]
        for row in run_filter_stage(spark, folder, corpus_pipeline.keep_good_documents)
    )
    assert [counts[doc_id] for doc_id in (1, 2, 4, None, 5)] == (
        [0, 0, 2, 1, 1] if filled else [0] * 5
    )


def test_deduplication_stage_keeps_blank_texts_and_one_row_per_group(
    spark, folder, filled
):
    actual = run_filter_stage(spark, folder, corpus_pipeline.keep_one_per_group)
    assert sorted(row[0] for row in actual) == ([1, 2, 3, 4, 5, 6] if filled else [])


def test_decontamination_stage_drops_only_contaminated_document(spark, folder, filled):
    actual = run_filter_stage(spark, folder, corpus_pipeline.remove_benchmark_copies)
    assert Counter(actual) == Counter(
        row for row in DOCUMENTS if filled and row[0] != 5
    )


def test_redaction_stage_changes_only_text_containing_secret(spark, folder, filled):
    text = f"{REDACTION_MARKER} a@b.example"
    expected = [*DOCUMENTS[:-1], (6, text, None, "web", len(text))] if filled else []
    assert Counter(
        run_filter_stage(spark, folder, corpus_pipeline.remove_secrets)
    ) == Counter(expected)


def test_packing_stage_preserves_token_counts(spark, folder, filled, plain_ids):
    docs = queries.read_table(spark, folder, "documents")
    expected = Counter()
    for doc_id, text, *_ in DOCUMENTS if filled else []:
        expected[doc_id] += len(plain_ids(text)) + 1
    chunks = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert dict(chunks.groupBy("doc_id").sum("length").collect()) == expected
