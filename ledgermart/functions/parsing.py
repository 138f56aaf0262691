"""Parsing of money and rate text written with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermart.schemas import AMOUNT_TYPE, RATE_TYPE

# A plain decimal number once blanks are trimmed and ',' is read as '.':
# an optional minus sign, digits and at most one point. Exponents, thousands
# separators and inner blanks are rejected rather than guessed at.
PLAIN_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """The text with blanks trimmed at both ends and every ',' turned into '.'."""
    return F.translate(F.trim(_as_column(c)), ",", ".")


def parse_decimal_comma(c: Column | str,
                        dtype: T.DecimalType = AMOUNT_TYPE) -> Column:
    """Parse decimal-comma text into an exact decimal, rounded half-up to the
    type's scale; NULL for empty, NULL, malformed or too-large values."""
    text = decimal_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype))


EXACT = "decimal"
FLOAT = "float"


def parse_float_comma(c: Column | str) -> Column:
    """Decimal-comma text as a 32-bit float, for the float money mode;
    NULL for text that is not a plain decimal number."""
    text = decimal_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(T.FloatType()))


def parse_amount(c: Column | str, money: str = EXACT) -> Column:
    """Posting amount: 2 decimal places, at most 16 digits before the point
    (money="float": a 32-bit float, unrounded)."""
    return parse_float_comma(c) if money == FLOAT else parse_decimal_comma(c, AMOUNT_TYPE)


def parse_rate(c: Column | str, money: str = EXACT) -> Column:
    """Currency rate: up to 6 decimal places (money="float": a 32-bit float)."""
    return parse_float_comma(c) if money == FLOAT else parse_decimal_comma(c, RATE_TYPE)


def round_money(c: Column | str) -> Column:
    """Half-up rounding to kopecks (2 places); exact on decimals."""
    return F.round(_as_column(c), 2)


def to_double(c: Column | str) -> Column:
    return _as_column(c).cast(T.DoubleType())
