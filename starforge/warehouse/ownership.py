"""Personal data (PII) columns, and the mapping from rows to the accounts that own them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.keys import UNKNOWN_KEY
from starforge.operators.audit import LoadMetadata, update_where
from starforge.operators.joins import join_lookup, narrowed_to

# URLs count as PII because they can contain an email address.
PERSONAL_COLUMNS = ("email_address", "ip_address", "ip", "current_url")

_CUSTOMER_OWNER_EXPR = f"if(customer_key = {UNKNOWN_KEY}, NULL, customer_id)"
# Maps each table containing PII to the SQL expression for a row's owning account.
OWNER_EXPR_BY_TABLE = {
    "dim_customer": _CUSTOMER_OWNER_EXPR,
    "fact_sales": "user_id_db",
    "delivery_log": "user_id_db",
    "customer_history": _CUSTOMER_OWNER_EXPR,
    "customer_observations": "customer_id",
    "accepted_lines": "user_id_db",
    "quarantined_lines": "user_id_db",
    "live_checkout_lines": "user_id_db",
    "live_customers": "customer_id",
    "live_events": "user_id_db",
    "live_fact_sales": "user_id_db",
}


def has_personal_value(df: DataFrame) -> str:
    """Return a SQL predicate matching rows of ``df`` with a non-null email, IP or URL."""
    pii_columns = [column for column in PERSONAL_COLUMNS if column in df.columns]
    return f"coalesce({', '.join(pii_columns)}) IS NOT NULL"


def filter_by_accounts(
    table_name: str, df: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the rows owned by the given accounts, shuffling very few other rows."""
    candidates = narrowed_to(
        df.withColumn("account", expr(OWNER_EXPR_BY_TABLE[table_name])),
        accounts,
        "account",
    )
    return join_lookup(candidates, accounts, ["account"], "left_semi")


def build_account_lookup(accounts: DataFrame) -> DataFrame:
    """Build the lookup for ``anonymise_rows``. If it can be broadcast, no rows are shuffled."""
    return accounts.selectExpr("account", "true AS _listed")


def anonymise_rows(
    table_name: str,
    df: DataFrame,
    accounts: DataFrame,
    stamp: LoadMetadata | None = None,
) -> DataFrame:
    """Return ``df`` with the PII columns set to null in rows owned by the given accounts."""
    with_account = df.withColumn("account", expr(OWNER_EXPR_BY_TABLE[table_name]))
    flagged = join_lookup(with_account, build_account_lookup(accounts), ["account"])
    null_assignments = dict.fromkeys(PERSONAL_COLUMNS, "NULL")
    anonymised = update_where(
        flagged, f"_listed AND {has_personal_value(df)}", null_assignments, stamp
    )
    return anonymised.select(df.columns)
