"""Decimal arithmetic for monetary amounts.

Floating-point sums depend on summation order, which can break a tie between two stores and move
one of them to another tier. Amounts are therefore summed as decimals and cast to double only for
reporting.
"""

import sys

from pyspark.sql import Column
from pyspark.sql.types import DecimalType

from storelake.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = DecimalType(28, 6)
_AMOUNT_OVERFLOW_LIMIT = 10.0 ** (AMOUNT_TYPE.precision - AMOUNT_TYPE.scale)


def to_decimal_amount(amount: ColumnOrName) -> Column:
    """Cast to a decimal rounded to six places; NaN, infinity and magnitudes >= 1e22 become null."""
    return as_column(amount).try_cast(AMOUNT_TYPE)


def is_oversized(value: ColumnOrName) -> Column:
    """Check whether a double is finite but would overflow ``to_decimal_amount``."""
    value = as_column(value)
    max_double = sys.float_info.max
    return value.between(_AMOUNT_OVERFLOW_LIMIT, max_double) | value.between(
        -max_double, -_AMOUNT_OVERFLOW_LIMIT
    )
