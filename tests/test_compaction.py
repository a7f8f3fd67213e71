"""Check that compaction preserves rows and rewrites only partitions with too many files."""

import math
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from starforge import Models
from starforge.sources.tables import Layout, Table
from starforge.warehouse.compaction import compact, compact_lines
from tests.helpers import (
    APRIL_FIRST,
    SimulatedCrash,
    assert_same_rows,
    checkout,
    list_data_files,
    item,
    stop_while_publishing,
    collect_tuples,
    write_sources,
)

TARGET_FILE_BYTES = 40_000


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Create a table with a large and a tiny partition (20 files each) and a single-file one."""
    table = Table(spark, str(tmp_path), "lines", Layout("part", "day", ("value",)))
    df = spark.range(20_000, numPartitions=20)
    table.append(
        df.selectExpr("if(id % 500 < 2, NULL, 1) AS day", "xxhash64(id div 2) AS value")
    )
    table.append(spark.range(1).selectExpr("2 AS day", "id AS value"))
    return table


def test_compaction_approaches_target_file_size_and_is_idempotent(table):
    rows = collect_tuples(table.read())
    files_before = list_data_files(table.path)
    large_partition_bytes = sum(
        file.stat().st_size for file in Path(table.path).glob("part=1/*.parquet")
    )
    compact(table, TARGET_FILE_BYTES)

    files_after = list_data_files(table.path)
    assert_same_rows(table.read(), rows)
    assert sorted(Counter(name.split("/")[0] for name in files_after).values()) == [
        1,
        1,
        math.ceil(large_partition_bytes / TARGET_FILE_BYTES),
    ]
    assert (
        max(Path(table.path, name).stat().st_size for name in files_after)
        <= 2 * TARGET_FILE_BYTES
    )
    assert [name.split("/")[0] for name in files_before & files_after] == ["part=2"]
    compact(table, TARGET_FILE_BYTES)
    assert list_data_files(table.path) == files_after


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table):
    rows = collect_tuples(table.read())
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        compact(table)
    compact(table)
    assert_same_rows(table.read(), rows)
    assert len(list_data_files(table.path)) == 3


def test_report_counts_lines_events_and_files(spark, tmp_path, warehouse):
    events = [
        checkout("1", APRIL_FIRST, item(amount=2), item(amount=None)),
        checkout("2", None),
    ]
    lines = Models(
        write_sources(spark, tmp_path / "sources", raw_events=events)
    ).checkout_lines
    log = warehouse.table("delivery_log")
    for _ in range(3):
        log.append(lines)
    assert_same_rows(
        compact_lines(log), [(date(2020, 4, 1), 6, 1, 6, 3, 1), (None, 3, 1, 3, 3, 1)]
    )
