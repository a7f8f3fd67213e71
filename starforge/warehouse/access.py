"""Read access to a stored warehouse: SQL views of its models, and a data dictionary."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.text import quoted
from starforge.operators import privacy
from starforge.operators.audit import AUDIT_COLUMNS, LOAD_COLUMNS
from starforge.operators.rows import union_all
from starforge.plans.facts import MERGE_COLUMNS
from starforge.plans.models import STAGING_VIEWS, TABLES
from starforge.warehouse.journal import BuildJournal
from starforge.warehouse.store import FACT_LAYOUT, Warehouse

DICTIONARY_TABLE = "data_dictionary"

# Omitted from the data dictionary: columns used only by loads or duplicated from another table.
_INTERNAL_COLUMNS = {
    "fact_sales": (*MERGE_COLUMNS, *LOAD_COLUMNS, FACT_LAYOUT.partition),
    "bridge_store_domain": ("store_id",),
}
# Log2 of the HyperLogLog register count. Gives a typical distinct count error of 0.4%.
_SKETCH_BITS = 16


def attach(
    spark: SparkSession, warehouse_dir: str, allowed_pii_tags: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Register the four staging views and the ten tables as temporary views, and return them.

    PII is masked as null unless its tag is in ``allowed_pii_tags``. The views are session-scoped,
    so give each user a separate session. Nothing is computed or written. The staging views read
    the raw tables from the paths used by the latest build; attach again after a refresh.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    models = BuildJournal(warehouse).models()
    lines_df = privacy.tag_column(
        models.stg_checkout_lines, "email_address", privacy.EMAIL
    )
    models["stg_checkout_lines"] = privacy.tag_column(
        lines_df, "ip_address", privacy.IP
    )
    views = {name: models[name] for name in STAGING_VIEWS}
    tables = {name: warehouse.read(name) for name in TABLES}
    return publish_masked_views(views | tables, allowed_pii_tags)


def publish_masked_views(
    tables: Mapping[str, DataFrame], allowed_pii_tags: Collection[str], suffix: str = ""
) -> dict[str, DataFrame]:
    """Register each table as the view ``<table><suffix>``, masking PII whose tag is not allowed."""
    views = {}
    for name, df in tables.items():
        privacy.mask_columns(df, allowed_pii_tags).createOrReplaceTempView(
            name + suffix
        )
        views[name] = df.sparkSession.table(name + suffix)
    return views


def publish_dictionary(warehouse: Warehouse) -> DataFrame:
    """Profile the columns of the ten tables, scanning each once, and publish ``data_dictionary``."""
    profiles = (
        _profile_columns(
            name,
            warehouse.read(name).drop(*AUDIT_COLUMNS, *_INTERNAL_COLUMNS.get(name, ())),
        )
        for name in TABLES
    )
    warehouse.publish(DICTIONARY_TABLE, union_all(profiles))
    return warehouse.read(DICTIONARY_TABLE)


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    tags = privacy.get_tagged_columns(df)

    def build_profile_expr(column: str, data_type: str) -> str:
        # Normalize before casting to string: local times can be ambiguous, and -0.0 must equal 0.0.
        normalized_exprs = {
            "timestamp": f"unix_micros({column})",
            "double": f"{column} + 0D",
        }
        value_expr = f"string({normalized_exprs.get(data_type, column)})"
        # The HLL sketch ignores empty strings, so prefix every value.
        sketch_expr = f"hll_sketch_agg(concat('=', {value_expr}), {_SKETCH_BITS})"
        return f"""struct(
            {quoted(column)} AS column_name,
            {quoted(data_type)} AS data_type,
            string({quoted(tags[column]) if column in tags else "NULL"}) AS personal_data,
            count(*) AS row_count,
            count(*) - count({column}) AS null_rows,
            hll_sketch_estimate({sketch_expr}) AS distinct_estimate)"""

    profile_exprs = ", ".join(build_profile_expr(*column) for column in df.dtypes)
    return df.selectExpr(f"array({profile_exprs}) AS described").selectExpr(
        f"{quoted(table_name)} AS table_name", "inline(described)"
    )
