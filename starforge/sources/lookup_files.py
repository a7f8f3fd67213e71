"""Load manually maintained lookup tables from CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.schemas import SCHEMAS
from starforge.sources.scratch import materialize, scratch_scope
from starforge.sources.tables import Table

# Standard CSV as exported by spreadsheets: a header row, and quotes doubled inside quoted fields.
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "encoding": "UTF-8",
}


def read_lookup_file(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a CSV file using the declared schema of the named lookup table.

    Whitespace is preserved, empty fields become null and a byte-order mark is ignored. A mismatched
    header or malformed row fails the job when the DataFrame is evaluated.
    """
    return (
        spark.read.schema(SCHEMAS[name]).options(**_STRICT_CSV_OPTIONS).csv(str(path))
    )


def load_lookup_files(
    spark: SparkSession, csv_paths: Mapping[str, str], source_dir: str
) -> None:
    """Overwrite raw lookup tables from a mapping of table name to CSV path.

    All files are fully read before any table is written, so an invalid file changes nothing.
    """
    with scratch_scope(spark):
        validated_lookups = {
            name: materialize(read_lookup_file(spark, name, path))
            for name, path in csv_paths.items()
        }
        for name, df in validated_lookups.items():
            Table(spark, str(source_dir), f"{name}.parquet").overwrite(df)
