"""Audit columns that record who inserted or updated a row, and when."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starforge.functions.dates import timestamp_literal
from starforge.functions.text import quoted

INSERT_AUDIT_COLUMNS = ("inserted_date", "inserted_by")
UPDATE_AUDIT_COLUMNS = ("updated_date", "updated_by")
AUDIT_COLUMNS = (*INSERT_AUDIT_COLUMNS, *UPDATE_AUDIT_COLUMNS)
LOAD_COLUMNS = ("first_load", "last_load")


@dataclass(frozen=True)
class LoadMetadata:
    """The load number, timestamp and actor shared by all rows written in one load.

    Load numbers restart after a full build, so only ``load_id`` uniquely identifies a load.
    """

    load_no: int = 1
    at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    by: str = "starforge"
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def values(self, columns: tuple[str, str]) -> dict[str, str]:
        """Map ``INSERT_AUDIT_COLUMNS`` or ``UPDATE_AUDIT_COLUMNS`` to their SQL literals."""
        return dict(zip(columns, (timestamp_literal(self.at), quoted(self.by))))


def with_audit_columns(df: DataFrame, load_metadata: LoadMetadata) -> DataFrame:
    """Add audit columns to rows that are being inserted."""
    values = load_metadata.values(INSERT_AUDIT_COLUMNS) | load_metadata.values(
        UPDATE_AUDIT_COLUMNS
    )
    return df.selectExpr("*", *(f"{value} AS {name}" for name, value in values.items()))


def with_load_numbers(df: DataFrame, load_metadata: LoadMetadata) -> DataFrame:
    """Add ``first_load`` (insert) and ``last_load`` (latest write), set to this load's number."""
    return df.selectExpr(
        "*", *(f"{load_metadata.load_no} AS {name}" for name in LOAD_COLUMNS)
    )


def update_where(
    df: DataFrame,
    condition: str,
    values: dict[str, str],
    load_metadata: LoadMetadata | None,
) -> DataFrame:
    """Update columns in rows matching ``condition``, preserving column metadata.

    If ``load_metadata`` is given, any update audit columns present are set as well.
    """
    updates = values | (
        load_metadata.values(UPDATE_AUDIT_COLUMNS) if load_metadata else {}
    )
    return df.select(
        [
            (
                expr(f"if({condition}, {updates[name]}, {name})").alias(
                    name, metadata=column.metadata
                )
                if name in updates
                else col(name)
            )
            for name, column in zip(df.columns, df.schema)
        ]
    )
