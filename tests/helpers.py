"""Helpers for building small test inputs and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge import Sources
from starforge.operators.joins import BROADCAST_LIMIT_SETTING
from starforge.sources import tables as stored_tables
from starforge.sources.schemas import SCHEMAS

APRIL_FIRST = 1_585_699_200
HOUR = 3600
DAY = 86_400

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EURO_LOOKUPS = {
    "currency_rules": [{"rule_no": 1, "symbol": "€", "currency_code": "EUR"}],
    "exchange_rates": [
        {"currency_code": "EUR", "rate_to_usd": Decimal(2), "rate_date": "4/1/2020"}
    ],
}

_event_numbers = count()


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def item(product_id="p1", amount=1, price="10.00", currency="€") -> dict:
    return {
        "product_id": product_id,
        "amount": amount,
        "price": price,
        "currency": currency,
    }


def checkout(order_id="1", time_stamp=APRIL_FIRST, *items, **overrides) -> dict:
    """Build a successful checkout event with a unique ID. The cart defaults to a single item."""
    return {
        "_id": f"event-{next(_event_numbers)}",
        "collection": "checkout_success",
        "order_id": order_id,
        "time_stamp": time_stamp,
        "store_id": "s1",
        "cart_products": list(items) or [item()],
        "received_at": to_utc_datetime(APRIL_FIRST),
        **overrides,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_sources(spark, folder: Path, **tables: list[dict]) -> Sources:
    """Write the given raw tables. Others are empty, except for a default EUR rule and rate."""
    tables = EURO_LOOKUPS | tables
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return Sources(spark, folder)


def add_event_file(sources: Sources, name: str, events: list[dict]) -> None:
    """Add a Parquet file to the event log, replacing a single-file log with a directory."""
    log_path = Path(sources.path("raw_events"))
    if log_path.is_file():
        log_path.unlink()
        log_path.mkdir()
    pq.write_table(make_arrow_table("raw_events", events), log_path / f"{name}.parquet")


def get_documented_columns(query_name: str) -> list[tuple[str, str]]:
    """Return the documented column names and types of a query's result."""
    markdown = (Path(__file__).parents[1] / "docs/results.md").read_text()
    (columns,) = re.findall(rf"^\| `{query_name}` \| (.*) \|$", markdown, re.MULTILINE)
    return [tuple(column.split()) for column in columns.split(", ")]


def make_df(spark, schema_ddl: str, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps as naive UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, comparing floats to ten significant digits."""

    def to_multiset(rows) -> Counter:
        rows = rows if isinstance(rows, list) else collect_tuples(rows)
        return Counter(tuple(map(_normalize_value, row)) for row in rows)

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def _normalize_value(value):
    if isinstance(value, list | dict):
        return repr(value)
    # Multiply by pi to move short decimals away from ties that could round either way.
    return f"{value * math.pi + 0.0:.9e}" if isinstance(value, float) else value


def create_sql_connection(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def explain_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def list_data_files(folder) -> set[str]:
    """List the Parquet files under a directory. Spark generates new file names on every write."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def with_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stop_while_publishing():
    """Simulate a crash during a partition overwrite, after replacing only the last partition."""
    original_overwrite = stored_tables._overwrite

    def overwrite_then_crash(path, df, layout, mode):
        if mode == "static":
            return original_overwrite(path, df, layout, mode)
        original_overwrite(
            path, layout.within(df, [max(layout.partitions_of(df))]), layout, mode
        )
        raise SimulatedCrash

    with patch.object(stored_tables, "_overwrite", overwrite_then_crash):
        yield
