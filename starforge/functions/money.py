"""Locale-specific price parsing and exact decimal arithmetic.

Decimal precisions are chosen so that every multiplication result fits in 38 digits. Beyond that,
Spark would silently reduce the scale.
"""

PRICE_TYPE = "DECIMAL(18, 2)"
AMOUNT_TYPE = "DECIMAL(24, 2)"
REVENUE_TYPE = "DECIMAL(38, 8)"

FULLWIDTH_YEN = "\uffe5"
ARABIC_DECIMAL_SEPARATOR = "\u066b"

# The five price formats, in match order. \x27 is the apostrophe.
_YEN_PATTERN = r"^[0-9]{1,3}(?:,[0-9]{3})++(?:\.00)?\z"
_ARABIC_PATTERN = ARABIC_DECIMAL_SEPARATOR + r"[0-9]{2}\z"
_SWISS_PATTERN = r"^[0-9]{1,3}(?:\x27[0-9]{3})++\.[0-9]{2}\z"
_DECIMAL_COMMA_PATTERN = r",[0-9]{2}\z"
_DECIMAL_POINT_PATTERN = r"\.[0-9]{2}\z"

_PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]*+\.?[0-9]*+\z"


def price_format(text: str, currency_symbol: str) -> str:
    """Return the format name of a trimmed price string, or null if no format matches.

    ``48,300`` is accepted only for yen, because the comma could otherwise be a decimal separator.
    """
    return f"""CASE
        WHEN {currency_symbol} = '{FULLWIDTH_YEN}' AND {text} RLIKE r'{_YEN_PATTERN}' THEN 'yen'
        WHEN {text} RLIKE r'{_ARABIC_PATTERN}' THEN 'arabic'
        WHEN {text} RLIKE r'{_SWISS_PATTERN}' THEN 'swiss'
        WHEN {text} RLIKE r'{_DECIMAL_COMMA_PATTERN}' THEN 'comma'
        WHEN {text} RLIKE r'{_DECIMAL_POINT_PATTERN}' THEN 'point'
    END"""


def parse_price(text: str, format_name: str) -> str:
    """Parse a trimmed price string in the given format. Invalid input yields null, never zero."""
    normalized = rf"""CASE
        WHEN {format_name} = 'comma' THEN replace(replace({text}, '.'), ',', '.')
        WHEN {format_name} IN ('point', 'yen') THEN replace({text}, ',')
        WHEN {format_name} = 'swiss' THEN replace({text}, '\'')
        WHEN {format_name} = 'arabic' THEN replace({text}, '{ARABIC_DECIMAL_SEPARATOR}', '.')
    END"""
    return f"try_cast(regexp_extract({normalized}, r'{_PLAIN_NUMBER_PATTERN}', 0) AS {PRICE_TYPE})"


def total_quantity(quantity: str) -> str:
    """Aggregate integer quantities into an exact sum, or null on BIGINT overflow."""
    return f"try_cast(sum(CAST({quantity} AS DECIMAL(19, 0))) AS BIGINT)"


def mean_price(total: str, count: str) -> str:
    """Compute the mean price, rounded once (half away from zero) to nine decimal places.

    The total is scaled to integer billionths first, because decimal division would round twice.
    This is slow, so it is skipped when the count is 1.
    """
    rounding_offset = f"if({total} < 0, -1, 1) * ({count} div 2)"
    scaled_total = f"(CAST({total} * 1000000000 AS DECIMAL(36, 0)) + {rounding_offset})"
    quotient = (
        f"({scaled_total} - try_mod({scaled_total}, {count})) / nullif({count}, 0)"
    )
    mean = f"CAST(CAST({quotient} AS DECIMAL(26, 0)) * 0.000000001 AS DECIMAL(25, 9))"
    return f"if({count} = 1, CAST({total} AS DECIMAL(25, 9)), {mean})"


def line_amount(quantity: str, price: str) -> str:
    """Multiply quantity by price. The result is exact for any 64-bit quantity."""
    return f"(CAST({quantity} AS DECIMAL(19, 0)) * {price})"


def total_amount(quantity: str, price: str, result_type: str = AMOUNT_TYPE) -> str:
    """Aggregate quantity times price into an exact sum, or null on overflow."""
    return f"try_cast(try_sum({line_amount(quantity, price)}) AS {result_type})"


def revenue_or_zero(revenue: str) -> str:
    """Replace null revenue with zero, preserving all eight decimal places."""
    return f"coalesce({revenue}, CAST(0 AS {REVENUE_TYPE}))"
