"""Small-file compaction for partitioned tables that are written by appends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.money import total_quantity
from starforge.operators.joins import join_lookup
from starforge.sources.files import list_files
from starforge.sources.scratch import materialize, scratch_scope
from starforge.sources.tables import FILE_NUMBER_COLUMN, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the file count and total bytes per partition, without opening any files."""
    return (
        list_files(table.spark, table.path)
        .groupBy(expr("regexp_extract(path, '=([^/]*)/[^/]*$') AS partition_name"))
        .agg(expr("count(*) AS files"), expr("sum(length) AS bytes"))
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact partitions with over twice the files they need into files of about ``target_bytes``.

    Other partitions are not read. Compaction improves compression, which can leave a partition
    over the threshold again, so it repeats until none qualifies and a second run is a no-op. Rows
    are staged before any old file is deleted, so an interrupted run is safe to retry.
    """
    table.recover()
    layout = table.layout
    with scratch_scope(table.spark):
        while not (
            plan := materialize(_plan_compaction(table, target_bytes))
        ).isEmpty():
            partitions = [name for (name,) in plan.select("partition_name").collect()]
            df = layout.within(table.read(), partitions)
            with_partition_name = df.withColumn(
                "partition_name", expr(layout.partition_name)
            )
            file_number_expr = (
                f"int(first_file + pmod(xxhash64({', '.join(df.columns)}), new_files))"
            )
            with_plan = join_lookup(
                with_partition_name, plan, ["partition_name"], "inner"
            )
            table.rewrite(
                with_plan.selectExpr(
                    *df.columns, f"{file_number_expr} AS {FILE_NUMBER_COLUMN}"
                ),
                partitions,
            )


def compact_lines(
    lines_table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact day-partitioned checkout lines and return each day's totals and file counts."""
    stats_before = materialize(
        get_partition_file_stats(lines_table).selectExpr(
            "partition_name", "files AS before"
        )
    )
    compact(lines_table, target_bytes)
    with_partition_name = lines_table.read().withColumn(
        "partition_name", expr(lines_table.layout.partition_name)
    )
    totals = with_partition_name.groupBy("order_day", "partition_name").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT event_id) AS event_count"),
        expr(f"{total_quantity('order_qty')} AS order_qty"),
    )
    file_stats = stats_before.join(
        get_partition_file_stats(lines_table), "partition_name"
    )
    return totals.join(file_stats, "partition_name").selectExpr(
        "order_day AS partition_day",
        "row_count",
        "event_count",
        "order_qty",
        "before AS files_before",
        "files AS files_after",
    )


def _plan_compaction(table: Table, target_bytes: int) -> DataFrame:
    """Return the partitions to compact, with each one's output file count and first file number."""
    return (
        get_partition_file_stats(table)
        .filter(f"files > ceil(2 * bytes / {target_bytes})")
        .selectExpr("partition_name", f"ceil(bytes / {target_bytes}) AS new_files")
        .selectExpr(
            "*",
            "sum(new_files) OVER (ORDER BY partition_name) - new_files AS first_file",
        )
    )
