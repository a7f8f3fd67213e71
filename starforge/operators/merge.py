"""Upserts and change detection. Keys must be unique on both sides, and matching is null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from starforge.operators.audit import INSERT_AUDIT_COLUMNS, UPDATE_AUDIT_COLUMNS
from starforge.operators.joins import (
    bloom_anti_join,
    broadcast_if_small,
    is_small,
    join_null_safe,
    narrowed_to,
)
from starforge.sources.schemas import diff_schemas
from starforge.sources.scratch import materialize
from starforge.sources.tables import Table


def upsert(target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows that match a batch key and insert the new rows. Nothing is deleted."""
    unmatched_df = join_null_safe(
        target_df, batch_df.selectExpr(*keys), keys, "left_anti"
    )
    return batch_df.unionByName(unmatched_df)


def sync_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` with ``schema``: add missing columns as null, drop extras and cast the rest."""
    aligned_columns = [
        (col(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return df.select(aligned_columns)


def classify_changes(
    batch_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = INSERT_AUDIT_COLUMNS,
) -> DataFrame:
    """Add ``action`` (inserted, updated or unchanged) to a batch that has audit columns.

    Comparisons are null-safe. Existing rows retain their ``keep`` columns, and unchanged rows also
    retain their update audit columns, so merging a batch is idempotent.
    """
    compare_columns = [
        name
        for name in target_df.columns
        if name not in (*keys, *keep, *UPDATE_AUDIT_COLUMNS)
    ]
    is_unchanged = " AND ".join(
        f"{name} <=> _stored.{name}" for name in compare_columns
    )
    action = (
        f"if(_stored IS NULL, 'inserted', if({is_unchanged}, 'unchanged', 'updated'))"
    )
    joined_df = join_null_safe(
        batch_df, _pack_stored_columns(target_df, keys), keys, "left"
    )
    classified_df = _retain_stored_values(
        joined_df.withColumn("action", expr(action)), keep, "action != 'inserted'"
    )
    return _retain_stored_values(
        classified_df, UPDATE_AUDIT_COLUMNS, "action = 'unchanged'"
    ).drop("_stored")


def matching_rows(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return target rows that match a batch key, using a Bloom filter to minimize the shuffle."""
    batch_keys = batch_df.selectExpr(*keys)
    return join_null_safe(
        narrowed_to(target_df, batch_keys, *keys), batch_keys, keys, "semi"
    )


def merge_into(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    progress: dict | None = None,
    matched_df: DataFrame | None = None,
    batch_projection: DataFrame | None = None,
) -> None:
    """Upsert a batch into a partitioned table, rewriting only the affected partitions.

    When a row changes partition, its old partition is also rewritten. Matched rows retain their
    ``keep`` columns. If the schemas differ, the whole table is rewritten with the batch's schema.
    Pass the matching target rows as ``matched_df`` to skip looking them up. ``batch_projection``
    is a cheap-to-read DataFrame with the batch's keys and partition source columns. When it is
    provided, the batch is read only once and does not need to be materialized.
    """
    table.recover()
    if not table.is_complete():
        table.overwrite(batch_df, progress)
        return

    layout = table.layout
    if batch_projection is None:
        batch_df = batch_projection = materialize(layout.assign(batch_df))
    else:
        batch_df = layout.assign(batch_df)
        batch_projection = layout.assign(batch_projection)
    target_df = table.read()
    schema_changed = bool(diff_schemas(target_df.schema, batch_df.schema))
    if schema_changed:
        target_df = sync_columns(target_df, batch_df.schema)

    lookup_columns = (*keys, layout.partition, *keep)
    if matched_df is None:
        matched_df = materialize(
            matching_rows(target_df.selectExpr(*lookup_columns), batch_projection, keys)
        )
    matched_df = broadcast_if_small(matched_df.selectExpr(*lookup_columns))

    partitions = None
    if not schema_changed:
        affected_df = batch_projection.selectExpr(layout.partition).union(
            matched_df.selectExpr(layout.partition)
        )
        partitions = layout.partitions_of(affected_df)
        target_df = layout.within(target_df, partitions)

    joined_df = join_null_safe(
        batch_df, _pack_stored_columns(matched_df, keys), keys, "left"
    )
    output_df = _retain_stored_values(joined_df, keep, "_stored IS NOT NULL").drop(
        "_stored"
    )
    matched_keys = matched_df.selectExpr(*keys)
    if is_small(matched_df):
        unmatched_df = join_null_safe(target_df, matched_keys, keys, "left_anti")
    else:
        # Shuffle only the target rows that the Bloom filter flags as possible matches.
        false_positives = join_null_safe(
            narrowed_to(target_df, matched_keys, *keys), matched_keys, keys, "left_anti"
        )
        output_df = output_df.unionByName(false_positives)
        unmatched_df = bloom_anti_join(target_df, matched_keys, *keys)
    table.rewrite(
        layout.group(output_df).unionByName(unmatched_df),
        partitions,
        progress,
        grouped=True,
    )


def _pack_stored_columns(target_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys and pack all other columns into a ``_stored`` struct."""
    non_key_columns = ", ".join(name for name in target_df.columns if name not in keys)
    return target_df.selectExpr(*keys, f"struct({non_key_columns}) AS _stored")


def _retain_stored_values(
    joined_df: DataFrame, columns: Sequence[str], condition: str
) -> DataFrame:
    """Replace ``columns`` with their ``_stored`` values where ``condition`` is true."""
    return joined_df.withColumns(
        {name: expr(f"if({condition}, _stored.{name}, {name})") for name in columns}
    )
