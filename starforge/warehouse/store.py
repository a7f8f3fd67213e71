"""Storage locations, layouts and schema contracts for warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import utc_day
from starforge.operators.audit import (
    LoadMetadata,
    with_audit_columns,
    with_load_numbers,
)
from starforge.plans import dimensions
from starforge.plans.models import CORE_TABLES
from starforge.sources.runs import RUN_COLUMN, RunTable
from starforge.sources.schemas import INTEGER, TEXT, TIMESTAMP, columns
from starforge.sources.scratch import new_scratch_path
from starforge.sources.tables import IncompleteTable, Layout, Table
from starforge.warehouse.ownership import OWNER_EXPR_BY_TABLE, anonymise_rows

# Accounts listed in this table never have their PII written to any warehouse table.
SUPPRESSION_LIST = "suppressed_accounts"

# Cluster by order_id last so that sales for a single product and currency can span multiple files.
FACT_LAYOUT = Layout(
    partition="order_day",
    partition_value=utc_day("order_timestamp"),
    cluster_by=("currency_key", "product_key", "order_id"),
)
LINES_LAYOUT = Layout(
    "order_day", utc_day("order_timestamp"), ("order_id", "product_id")
)

LOCATION_CONTRACT = columns(
    location_key=INTEGER,
    country_code=TEXT,
    country_name=TEXT,
    region_name=TEXT,
    city_name=TEXT,
    inserted_date=TIMESTAMP,
    inserted_by=TEXT,
    updated_date=TIMESTAMP,
    updated_by=TEXT,
)

LAYOUTS = {
    "fact_sales": FACT_LAYOUT,
    "delivery_log": LINES_LAYOUT,
    "live_fact_sales": FACT_LAYOUT,
    "live_checkout_lines": Layout("load_no", "load_no", ("event_id",)),
    "live_events": Layout(
        "received_day", utc_day("received_at"), ("received_at", "_id")
    ),
}
_CONTRACTS = {"dim_location": LOCATION_CONTRACT}

# Tables stored as sorted runs: table name -> (sort columns, function that merges the runs).
_RUN_TABLES = {
    "customer_observations": (
        ("customer_id", "order_timestamp"),
        lambda runs_df: runs_df.drop(RUN_COLUMN).distinct(),
    ),
    "customer_history": (
        ("customer_id", "start_date"),
        lambda runs_df: dimensions.get_latest_histories(runs_df, RUN_COLUMN),
    ),
    "live_customers": (("customer_id",), dimensions.current_customers),
}


class Warehouse:
    """A directory of tables. Defaults to a new scratch directory scoped to the Spark session."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return the named table with its layout, schema contract and PII suppression, if any."""
        suppress_pii = (
            partial(self._screened, name) if name in OWNER_EXPR_BY_TABLE else None
        )
        if name in _RUN_TABLES:
            return RunTable(
                self.spark, self.folder, name, *_RUN_TABLES[name], suppress_pii
            )
        layout = LAYOUTS.get(name)
        contract = _CONTRACTS.get(name)
        return Table(self.spark, self.folder, name, layout, contract, suppress_pii)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a fully written table."""
        table = self.table(name)
        return table.current() if isinstance(table, RunTable) else table.read()

    def publish(
        self, name: str, df: DataFrame, load_metadata: LoadMetadata | None = None
    ) -> None:
        """Overwrite an entire table."""
        load_metadata = load_metadata or LoadMetadata()
        self.table(name).overwrite(
            with_load_metadata(name, df, load_metadata),
            {"load_no": load_metadata.load_no},
        )

    def suppressed_accounts(self) -> DataFrame | None:
        """Return each ``account`` on the suppression list, or None if there is no list.

        The list remains readable while it is being rewritten.
        """
        try:
            return self.read(SUPPRESSION_LIST)
        except IncompleteTable:
            return None

    def _screened(self, name: str, df: DataFrame) -> DataFrame:
        accounts_df = self.suppressed_accounts()
        return df if accounts_df is None else anonymise_rows(name, df, accounts_df)


def with_load_metadata(
    name: str, df: DataFrame, load_metadata: LoadMetadata
) -> DataFrame:
    """Add audit columns to core tables, and both audit columns and load numbers to sales facts."""
    if LAYOUTS.get(name) is FACT_LAYOUT:
        return with_load_numbers(with_audit_columns(df, load_metadata), load_metadata)
    return with_audit_columns(df, load_metadata) if name in CORE_TABLES else df
