"""Fixed-width text rules of the detail tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.util import as_column


def varchar_truncate(col: Column | str, n: int) -> Column:
    """Keep the first ``n`` characters, silently; no trimming or case change."""
    return F.substring(as_column(col), 1, n)


def char_fixed(col: Column | str, n: int) -> Column:
    """Cut or right-pad with spaces to exactly ``n`` characters."""
    return F.rpad(as_column(col), n, " ")
