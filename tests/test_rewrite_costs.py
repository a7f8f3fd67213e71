"""Tests that rewriting a daily partition preserves clustering without shuffling unchanged rows."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from starforge import Models
from starforge.operators.audit import LoadMetadata
from starforge.sources import tables
from starforge.sources.tables import Layout, Table
from starforge.warehouse.erasure import erase_accounts
from starforge.warehouse.maintenance import repair_stale_keys
from tests.costs import NUM_ORDERS, WIDE_BYTES, measured, make_wide_sales
from tests.helpers import (
    make_arrow_table,
    list_data_files,
    make_df,
    with_settings,
    write_sources,
)


def test_repair_shuffles_full_rows_only_for_stale_keys(
    spark, tmp_path, warehouse, no_broadcasts
):
    sources = write_sources(spark, tmp_path, raw_events=make_wide_sales())
    warehouse.publish("fact_sales", Models(sources).fact_sales)
    locations_df = spark.createDataFrame(
        make_arrow_table("raw_ip_locations", [{"ip": "7", "city_name": "A"}])
    )
    models = Models(sources.replace(raw_ip_locations=locations_df))
    with measured(spark) as metrics:
        assert repair_stale_keys(warehouse, models, LoadMetadata()).count() == 1
    assert metrics.shuffled < WIDE_BYTES / 2
    fact_df = warehouse.read("fact_sales")
    assert (fact_df.count(), fact_df.filter("location_key != -1").count()) == (
        NUM_ORDERS,
        1,
    )


def test_rewrite_writes_one_file_per_small_partition_and_splits_large_by_range(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "numbers", Layout("part", "day", ("id",)))
    table.overwrite(
        spark.range(900).selectExpr("id", "if(id < 400, id % 8, NULL) AS day")
    )
    small_partitions = [str(day) for day in range(8)]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for partitions in (small_partitions, [*small_partitions, tables.NULL_PARTITION]):
        with patch.object(tables, "_MOST_TASK_ROWS", 101), with_settings(
            spark, no_coalesce_conf
        ):
            repartitioned_df = table.layout.within(
                table.read(), partitions
            ).repartition(3)
            table.rewrite(repartitioned_df, partitions, grouped=True)
        files = sorted(Path(table.path, name) for name in list_data_files(table.path))
        ids_per_file = [pq.ParquetFile(file).read()["id"].to_pylist() for file in files]
        assert ids_per_file[:8] == [list(range(day, 400, 8)) for day in range(8)]
        assert len({file.name.split("-")[1] for file in files[:8]}) >= 4
        assert sum(ids_per_file[8:], []) == list(range(400, 900))
        assert (len(ids_per_file) > 9) == (tables.NULL_PARTITION in partitions)


def test_erasure_does_not_shuffle_full_rows(spark, tmp_path, warehouse):
    models = Models(write_sources(spark, tmp_path, raw_events=make_wide_sales()))
    warehouse.publish("fact_sales", models.fact_sales)
    warehouse.publish("delivery_log", models.checkout_lines)
    with measured(spark) as metrics:
        erase_accounts(
            warehouse,
            make_df(spark, "user_id_db string", [("u0",), ("u1",)]),
            LoadMetadata(),
        )
    assert metrics.shuffled < WIDE_BYTES / 10
    for table_name in ("fact_sales", "delivery_log"):
        counts_df = warehouse.read(table_name).selectExpr(
            "count(*)", "count(current_url)"
        )
        assert counts_df.first() == (NUM_ORDERS, NUM_ORDERS - 2)
