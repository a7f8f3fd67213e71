"""Erasure of accounts' personal data (PII) from all tables maintained by warehouse jobs.

Raw tables are not modified. ``erase_accounts`` clears stored PII, and ``suppress_accounts``
prevents later builds, loads and streams from reintroducing it.
"""

from pyspark.sql import DataFrame

from starforge.concurrency import run_concurrently
from starforge.functions.text import has_text, quoted
from starforge.operators.audit import LoadMetadata
from starforge.operators.joins import is_small
from starforge.operators.rows import union_all
from starforge.sources.files import list_subfolders
from starforge.sources.scratch import materialize, scratch_scope
from starforge.sources.tables import Table
from starforge.warehouse.ownership import (
    OWNER_EXPR_BY_TABLE,
    anonymise_rows,
    has_personal_value,
    build_account_lookup,
    filter_by_accounts,
)
from starforge.warehouse.store import SUPPRESSION_LIST, Warehouse


def suppress_accounts(warehouse: Warehouse, requests: DataFrame) -> None:
    """Permanently add each requested ``user_id_db`` to the warehouse's suppression list.

    All subsequent writes null out the emails, IPs and URLs of these accounts, including in future
    purchases. Nothing is written if every account is already suppressed.
    """
    accounts = _get_requested_accounts(requests)
    suppressed = warehouse.suppressed_accounts()
    if suppressed is None:
        warehouse.publish(SUPPRESSION_LIST, accounts)
    elif not (new_accounts := accounts.subtract(suppressed)).isEmpty():
        warehouse.publish(SUPPRESSION_LIST, suppressed.union(new_accounts))


def erase_accounts(
    warehouse: Warehouse, requests: DataFrame, stamp: LoadMetadata
) -> list[str]:
    """Null out the stored emails, IPs and URLs of each requested ``user_id_db``.

    Only partitions with PII to erase are rewritten, so a second run is a no-op and an interrupted
    run is safe to retry. Returns the staging folders left by interrupted runs. These need manual
    cleanup, because the library never deletes files created by another run.
    """
    with scratch_scope(warehouse.spark):
        accounts = materialize(_get_requested_accounts(requests))
        tables = [warehouse.table(name) for name in OWNER_EXPR_BY_TABLE]
        run_concurrently(
            warehouse.spark,
            lambda table: _erase_from_table(table, accounts, stamp),
            tables,
        )
    return [
        folder
        for table in tables
        for folder in list_subfolders(warehouse.spark, table.staging)
    ]


def audit_erasure(
    warehouse: Warehouse, requests: DataFrame, *table_names: str
) -> DataFrame:
    """Count the requested accounts' rows in each table, and how many still contain PII."""

    def audit_table(table_name: str) -> DataFrame:
        account_rows = filter_by_accounts(
            table_name,
            warehouse.table(table_name).read(),
            _get_requested_accounts(requests),
        )
        return account_rows.selectExpr(
            f"{quoted(table_name)} AS table_name",
            "count(*) AS owned_rows",
            f"count_if({has_personal_value(account_rows)}) AS exposed_rows",
        )

    return union_all(map(audit_table, table_names))


def _get_requested_accounts(requests: DataFrame) -> DataFrame:
    return (
        requests.filter(has_text("user_id_db"))
        .selectExpr("user_id_db AS account")
        .distinct()
    )


def _erase_from_table(table: Table, accounts: DataFrame, stamp: LoadMetadata) -> None:
    table.recover()
    if not table.is_complete():
        return
    df, partitions = table.read(), None
    pii_rows = filter_by_accounts(
        table.name, df.filter(has_personal_value(df)), accounts
    )
    if table.layout:
        partitions = table.layout.partitions_of(pii_rows)
        df = table.layout.within(df, partitions)
    elif pii_rows.isEmpty():
        return
    anonymised = anonymise_rows(table.name, df, accounts, stamp)
    table.rewrite(
        anonymised, partitions, grouped=is_small(build_account_lookup(accounts))
    )
