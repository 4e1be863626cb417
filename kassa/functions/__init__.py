"""Scalar column functions shared by the loads, the marts and the report."""

from kassa.functions.dates import (
    month_end,
    month_start,
    parse_date_dmy,
    parse_date_iso,
    previous_month_end,
    valid_on,
)
from kassa.functions.ledger import (
    LOCAL_CURRENCY_CODES,
    REPORT_PRIZ,
    REPORT_REGN,
    account_prefix,
    account_side,
    currency_class,
    is_foreign,
    is_local,
)
from kassa.functions.numbers import (
    fx_convert,
    parse_key,
    round_four_places,
    round_thousands,
    thousands,
)
from kassa.functions.text import char_fixed, varchar_truncate

__all__ = [
    "LOCAL_CURRENCY_CODES", "REPORT_PRIZ", "REPORT_REGN", "account_prefix",
    "account_side", "char_fixed", "currency_class", "fx_convert", "is_foreign",
    "is_local", "month_end", "month_start", "parse_date_dmy", "parse_date_iso",
    "parse_key", "previous_month_end", "round_four_places", "round_thousands",
    "thousands", "valid_on", "varchar_truncate",
]
