"""Column expressions for prices and other numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Numeric string formats, such as 120 and 12.50, with an optional minus sign.
INTEGER_PATTERN = r"\A-?\d+\z"
DECIMAL_PATTERN = r"\A-?\d+\.\d+\z"


def with_tax(price: Column, rate: Column) -> Column:
    """Compute the gross price in double precision.

    The order of operations matters: ``price + price * rate`` can differ in the last digit.
    """
    return price * (1 + rate)


def exact_sum(amount: Column) -> Column:
    """Sum 64-bit integers without overflow or rounding."""
    return F.sum(amount.cast("decimal(38,0)"))


def parse_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, or return null if it is malformed or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
