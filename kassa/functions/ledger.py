"""Ledger classification rules used by Form 101 and the account snapshot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.util import as_column

# Currency codes of the rouble: the current ISO code and the pre-1998 code.
LOCAL_CURRENCY_CODES = ("643", "810")

# Form 101 constants: the bank's registration number and the disclosure flag
# (1 = full disclosure).
REPORT_REGN = 1481
REPORT_PRIZ = 1


def is_local(code: Column | str) -> Column:
    """True for a rouble code; NULL for a NULL code."""
    return as_column(code).isin(*LOCAL_CURRENCY_CODES)


def is_foreign(code: Column | str) -> Column:
    """True for any other code, blanks included; NULL for a NULL code."""
    return ~as_column(code).isin(*LOCAL_CURRENCY_CODES)


def currency_class(code: Column | str) -> Column:
    """``'local'``, ``'foreign'`` or NULL for a NULL code."""
    return F.when(is_local(code), "local").when(is_foreign(code), "foreign")


def account_side(char_type: Column | str) -> Column:
    """Form 101 side: ``'1'`` for an asset (``'A'``), ``'2'`` for anything else."""
    return F.when(as_column(char_type) == "A", "1").otherwise("2")


def account_prefix(account_number: Column | str) -> Column:
    """Second-order ledger account: the first five characters of the number's text.

    The number is numeric, so leading zeros are gone before the cut.
    """
    return F.substring(as_column(account_number).cast("string"), 1, 5)
