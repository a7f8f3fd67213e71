"""Tests for table layout, merges and crash recovery."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from starforge.operators.merge import merge_into
from starforge.sources import files, tables
from starforge.sources.runs import RunTable
from starforge.sources.schemas import INTEGER, TEXT, SchemaMismatch, columns
from starforge.sources.tables import IncompleteTable, Layout, Table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    make_df,
    stop_while_publishing,
    collect_tuples,
)

SCHEMA = "id string, day int, value string, since int"
INITIAL_ROWS = [
    ("a", 1, "old", 1),
    ("b", 2, "old", 1),
    ("c", 3, "old", 1),
    (None, None, "old", 1),
]
BATCH_ROWS = [("a", 2, "new", 2), (None, 4, "new", 2), ("d", 4, "new", 2)]
MERGED_ROWS = [
    ("a", 2, "new", 1),
    *INITIAL_ROWS[1:3],
    (None, 4, "new", 1),
    ("d", 4, "new", 2),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path), "facts", Layout("part", "day", ("since", "id")))
    table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def merge(table: Table, rows=BATCH_ROWS, schema=SCHEMA) -> None:
    merge_into(table, make_df(table.spark, schema, rows), ["id"], keep=["since"])


def test_merge_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    merge(table)
    assert_same_rows(table.read().drop("part"), MERGED_ROWS)
    assert_same_rows(spark.read.parquet(table.path).drop("part"), MERGED_ROWS)
    assert {
        name.split("/")[0] for name in files_before & list_data_files(table.path)
    } == {"part=3"}


def test_merge_cleans_up_staging_files(table, tmp_path):
    merge(table)
    assert not list_data_files(tmp_path / "_staging")


def test_merging_empty_batch_is_noop(table):
    files_before = list_data_files(table.path)
    merge(table, [])
    assert list_data_files(table.path) == files_before


def test_next_merge_recovers_from_crash_during_publish(table):
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        merge(table)
    with pytest.raises(IncompleteTable):
        table.read()
    merge(table)
    assert_same_rows(table.read().drop("part"), MERGED_ROWS)


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    failing_df = table.read().selectExpr(
        "id", "day", "string(raise_error('lost')) AS value", "since"
    )
    with pytest.raises(Exception, match="lost"):
        table.rewrite(failing_df)
    assert_same_rows(table.read().drop("part"), INITIAL_ROWS)


def test_failed_overwrite_preserves_previous_table_state(spark, tmp_path):
    table = Table(spark, str(tmp_path), "numbers")
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    with pytest.raises(IncompleteTable):
        table.read()

    table.overwrite(spark.range(3), {"load_no": 1})
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df, {"load_no": 2})
    assert (table.read().count(), table.progress()) == (3, {"load_no": 1})


def test_read_returns_new_rows_after_interrupted_overwrite(spark, table):
    with patch.object(tables, "_overwrite", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.overwrite(make_df(spark, SCHEMA, BATCH_ROWS))
    assert_same_rows(table.read().drop("part"), BATCH_ROWS)


def test_partial_metadata_write_preserves_previous_version(spark, tmp_path):
    def crash_mid_write(_spark, path, content):
        Path(path).write_bytes(content[:3])
        raise SimulatedCrash

    metadata_path = str(tmp_path / "note.json")
    files.write_metadata(spark, metadata_path, {"build": 7})
    with patch.object(files, "write_bytes", crash_mid_write), pytest.raises(
        SimulatedCrash
    ):
        files.write_metadata(spark, metadata_path, {"build": 8})
    assert files.read_metadata(spark, metadata_path) == {"build": 7}


def test_metadata_is_overwritten_on_non_local_file_systems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.notes.link./in", tmp_path.as_uri()
    )
    for version in (1, 2):
        files.write_metadata(spark, "viewfs://notes/in/note.json", version)
    assert files.read_metadata(spark, "viewfs://notes/in/note.json") == 2


def test_run_table_compacts_runs_and_returns_latest_row_per_key(spark, tmp_path):
    def get_latest_records(runs_df):
        return runs_df.groupBy("id").agg(expr("max_by(value, run) AS value"))

    table = RunTable(spark, str(tmp_path), "values", ["id"], get_latest_records)
    expected = {}
    for value, num_keys in enumerate([0, 100, 20, 4, 0, 3, 9, 1]):
        table.add(spark.range(num_keys).selectExpr("id", f"{value} AS value"))
        expected |= dict.fromkeys(range(num_keys), value)
        assert dict(collect_tuples(table.current())) == expected
    assert sorted(collect_tuples(table.read().groupBy("run").count())) == [
        (0, 100),
        (1, 20),
        (2, 1),
    ]
    table.consolidate()
    assert_same_rows(table.read().drop("run"), list(expected.items()))


def test_overwrite_discards_incomplete_merge(spark, table):
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        merge(table)
    table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS[:1]))
    table.recover()
    assert_same_rows(table.read().drop("part"), INITIAL_ROWS[:1])


def test_merge_evolves_schema_across_all_partitions(table):
    merge(table, [("a", 1, 2, True)], "id string, day int, since long, added boolean")
    expected = [
        ("a", 1, 1, True),
        ("b", 2, 1, None),
        ("c", 3, 1, None),
        (None, None, 1, None),
    ]
    assert_same_rows(table.read().drop("part"), expected)
    schemas = [
        pq.read_schema(Path(table.path, name)) for name in list_data_files(table.path)
    ]
    assert {tuple(map(str, schema.types)) for schema in schemas} == {
        ("string", "int32", "int64", "bool")
    }


def test_rewrite_rejects_missing_clustering_column_before_staging(table):
    with pytest.raises(SchemaMismatch, match="missing_column since"):
        table.rewrite(table.read().drop("since"))
    assert_same_rows(table.read().drop("part"), INITIAL_ROWS)


def test_empty_table_preserves_schema(spark, table):
    table.overwrite(make_df(spark, SCHEMA, []))
    assert table.read().columns == ["id", "day", "value", "since", "part"]
    merge(table)
    assert_same_rows(table.read().drop("part"), BATCH_ROWS)


@pytest.mark.parametrize(
    ("offered", "difference"),
    [
        ("key long", ("missing_column", "name")),
        ("key long, name string, note string", ("extra_column", "note")),
        ("key int, name string", ("wrong_type", "key")),
    ],
)
def test_contract_rejects_schema_mismatch_before_writing(
    spark, tmp_path, offered, difference
):
    table = Table(
        spark, str(tmp_path), "places", contract=columns(key=INTEGER, name=TEXT)
    )
    table.overwrite(make_df(spark, "name string, key long", [("a", 1)]))
    files_before = list_data_files(table.path)
    with pytest.raises(SchemaMismatch) as exc_info:
        table.overwrite(make_df(spark, offered, []))
    assert exc_info.value.differences == [difference]
    assert list_data_files(table.path) == files_before
