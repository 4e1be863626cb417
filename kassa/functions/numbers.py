"""Number parsing, currency conversion and the report's two rounding rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.util import as_column

# One thousandth, used to express amounts in thousands without a division,
# whose result type would lose scale.
def _thousandth() -> Column:
    return F.lit(Decimal("0.001"))


def parse_key(col: Column | str) -> Column:
    """Whole-number text to bigint; ``'17.0'`` is allowed, ``'17.5'`` fails.

    The text is read as a decimal first, because an ANSI cast straight to
    bigint rejects a decimal point.
    """
    text = as_column(col)
    number = text.cast("decimal(38,10)")
    return F.when(
        number != F.floor(number),
        F.raise_error(F.concat(F.lit("key is not a whole number: "), text)),
    ).otherwise(number.cast("bigint"))


def fx_convert(amount: Column | str, rate: Column | str) -> Column:
    """``amount * rate`` in roubles, a missing rate counting as 1; unrounded.

    The amount is narrowed to decimal(21,4) so that the product keeps all
    twelve decimal places as decimal(38,12).
    """
    rate_or_one = F.coalesce(as_column(rate), F.lit(Decimal("1")).cast("decimal(16,8)"))
    return as_column(amount).cast("decimal(21,4)") * rate_or_one


def thousands(col: Column | str) -> Column:
    """An amount of scale 12 in thousands, exactly, as decimal(38,15)."""
    return as_column(col).cast("decimal(34,12)") * _thousandth()


def round_thousands(col: Column | str) -> Column:
    """Whole thousands, ties to even, as decimal(16,0)."""
    return (F.bround(as_column(col), -3) * _thousandth()).cast("decimal(16,0)")


def round_four_places(col: Column | str) -> Column:
    """Thousands rounded half away from zero to four places, as decimal(33,4)."""
    return F.round(thousands(col), 4).cast("decimal(33,4)")
