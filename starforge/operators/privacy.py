"""Tagging and masking personal data.

Tags are column metadata, so they propagate through selects and joins and into stored tables.
Masking is only a transformation: the platform's access control decides who can read each view.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starforge.functions.text import quoted
from starforge.operators.rows import union_all

PERSONAL_DATA_TAG = "personal_data"
EMAIL = "email"
IP = "ip"


def tag_column(df: DataFrame, column: str, category: str) -> DataFrame:
    """Tag a column with a personal data category."""
    return df.withMetadata(column, {PERSONAL_DATA_TAG: category})


def get_tagged_columns(df: DataFrame) -> dict[str, str]:
    """Return the personal data category of each tagged column."""
    return {
        field.name: field.metadata[PERSONAL_DATA_TAG]
        for field in df.schema
        if PERSONAL_DATA_TAG in field.metadata
    }


def mask_columns(df: DataFrame, allowed_categories: Collection[str]) -> DataFrame:
    """Null out tagged columns outside ``allowed_categories``, preserving names, types and tags."""
    for column, category in get_tagged_columns(df).items():
        if category not in allowed_categories:
            typed_null = lit(None).cast(df.schema[column].dataType)
            df = tag_column(df.withColumn(column, typed_null), column, category)
    return df


def drop_personal_data(df: DataFrame) -> DataFrame:
    """Drop all columns tagged as personal data."""
    return df.drop(*get_tagged_columns(df))


def profile_exposure(df: DataFrame) -> DataFrame:
    """Count total rows, non-null rows and distinct values for each tagged column."""
    return union_all(
        df.selectExpr(
            f"{quoted(column)} AS column_name",
            "count(*) AS row_count",
            f"count({column}) AS visible_rows",
            f"count(DISTINCT {column}) AS visible_values",
        )
        for column in get_tagged_columns(df)
    )
