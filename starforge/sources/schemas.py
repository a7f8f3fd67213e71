"""Schema definitions for the raw tables, and schema validation helpers."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
FLOAT = DoubleType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CART_ITEM = columns(product_id=TEXT, amount=INTEGER, price=TEXT, currency=TEXT)

_EVENTS = columns(
    _id=TEXT,
    collection=TEXT,
    order_id=TEXT,
    time_stamp=INTEGER,
    user_id_db=TEXT,
    email_address=TEXT,
    store_id=TEXT,
    currency=TEXT,
    ip=TEXT,
    current_url=TEXT,
    device_id=TEXT,
    user_agent=TEXT,
    resolution=TEXT,
    price=TEXT,
    cart_products=ArrayType(_CART_ITEM),
    received_at=TIMESTAMP,
)

_PRODUCTS = columns(
    candidate_product_id=TEXT,
    name=TEXT,
    sku=TEXT,
    category_name=TEXT,
    category=TEXT,
    product_type_value=INTEGER,
    product_type=TEXT,
    type_id=TEXT,
    collection_id=INTEGER,
    collection=TEXT,
    gender=TEXT,
    price=FLOAT,
    min_price=FLOAT,
    max_price=FLOAT,
    attribute_set=TEXT,
    attribute_set_id=INTEGER,
    store_code=TEXT,
)

_RATES = columns(
    currency_code=TEXT, rate_to_usd=DecimalType(12, 6), rate_date=TEXT, source=TEXT
)
_PLACES = columns(
    ip=TEXT, country_code=TEXT, country_name=TEXT, region_name=TEXT, city_name=TEXT
)

SCHEMAS = {
    "raw_events": _EVENTS,
    "raw_products": _PRODUCTS,
    "product_recrawls": StructType([*_PRODUCTS, StructField("crawled_at", TIMESTAMP)]),
    "raw_ip_locations": _PLACES,
    "ip_location_updates": StructType(
        [*_PLACES, StructField("looked_up_at", TIMESTAMP)]
    ),
    "erasure_requests": columns(
        request_id=INTEGER, user_id_db=TEXT, requested_at=TIMESTAMP
    ),
    "url_currency": columns(current_url=TEXT, product_currency=TEXT),
    "exchange_rates": _RATES,
    "exchange_rate_history": _RATES,
    "currency_rules": columns(
        rule_no=INTEGER, symbol=TEXT, url_text=TEXT, currency_code=TEXT
    ),
    "currency_names": columns(currency_code=TEXT, currency_name=TEXT),
}


class SchemaDifference(NamedTuple):
    """A single difference between the actual and expected schemas."""

    problem: str
    column: str


class SchemaMismatch(ValueError):
    """Raised when a table does not match its expected schema."""

    def __init__(self, table: str, differences: list[SchemaDifference]):
        details = ", ".join(f"{problem} {column}" for problem, column in differences)
        super().__init__(f"{table} does not match its declared columns: {details}")
        self.differences = differences


def diff_schemas(actual: StructType, expected: StructType) -> list[SchemaDifference]:
    """Return missing, extra and wrongly typed fields at any depth, ignoring order and nullability."""
    actual_types = dict(_iter_leaf_fields(actual))
    expected_types = dict(_iter_leaf_fields(expected))
    return [
        *(
            SchemaDifference("missing_column", name)
            for name in expected_types
            if name not in actual_types
        ),
        *(
            SchemaDifference("extra_column", name)
            for name in actual_types
            if name not in expected_types
        ),
        *(
            SchemaDifference("wrong_type", n)
            for n in expected_types
            if n in actual_types and actual_types[n] != expected_types[n]
        ),
    ]


def validate_schema(
    table: str, actual: StructType, expected: StructType, *, allow_extra: bool = False
) -> None:
    """Raise ``SchemaMismatch`` if column names or types differ from the expected schema."""
    differences = [
        difference
        for difference in diff_schemas(actual, expected)
        if not (allow_extra and difference.problem == "extra_column")
    ]
    if differences:
        raise SchemaMismatch(table, differences)


def _iter_leaf_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Yield the path and type of each leaf field, such as ``cart_products[].amount``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString()
