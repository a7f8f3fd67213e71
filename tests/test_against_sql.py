"""Check that every query with a standalone SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from starforge.plain_sql import build_standalone_sql, list_statement_files
from tests.helpers import assert_same_rows, get_documented_columns, collect_tuples

QUERIES = {
    name: query
    for name, path in sorted(list_statement_files().items())
    if (
        query := getattr(
            import_module(f"starforge.{path.parts[-3]}.queries"), name, None
        )
    )
}

# The two engines hash differently.
HASHED_KEYS = {
    "fact_pk",
    "exchange_rate_key",
    *(
        f"{dimension}_key"
        for dimension in ("currency", "customer", "location", "product", "store")
    ),
}
FILE_STATISTICS = {"file_count", "size_bytes"}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Run the selected queries concurrently, since one query on small tables leaves cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name: str) -> pa.Table:
        df = QUERIES[name](spark, odd_dir)
        assert df.dtypes == get_documented_columns(name)
        return df.toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_standalone_sql(name, results, odd_sql):
    actual = results[name].result()
    expected = odd_sql.sql(build_standalone_sql(name)).to_arrow_table()

    for column in FILE_STATISTICS.intersection(actual.column_names):
        assert all(value > 0 for value in actual[column].to_pylist())
        actual = actual.drop_columns(column)
    assert actual.column_names == expected.column_names
    assert_same_rows(normalize_hashed_keys(actual), normalize_hashed_keys(expected))


def normalize_hashed_keys(table: pa.Table) -> list[tuple]:
    """Replace each hashed key with a digest of the rows that share it, preserving null and -1.

    Two normalized tables match only if their keys group the rows in the same way.
    """
    key_columns = [column for column in table.column_names if column in HASHED_KEYS]
    rows_without_keys = collect_tuples(table.drop_columns(key_columns))
    normalized_keys = []
    for column in key_columns:
        values = table[column].to_pylist()
        digests = dict.fromkeys(values, 0)
        for value, row in zip(values, rows_without_keys):
            digests[value] += hash(repr(row))
        normalized_keys.append(
            [value if value in (None, -1) else digests[value] for value in values]
        )
    return [
        (*row, *digests) for row, *digests in zip(rows_without_keys, *normalized_keys)
    ]
