"""Null-safe row-wise (horizontal) arithmetic as Column expressions.

All helpers compile to plain Catalyst expressions, so they stay inside
whole-stage code generation and need no Python at run time.

Conventions:
    row_sum   - sum of the non-null values, 0 when all are null
    row_mean  - mean of the non-null values, NULL when all are null
    row_std   - sample standard deviation of the non-null values, NULL below two
    is_zero   - `x = 0` that is false (not NULL) for a NULL x
    safe_div  - a / b, `default` when b is 0 or NULL
    zero_guard_div - a / b, `default` when b is 0, NULL when b is NULL
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _dbl(c: Column) -> Column:
    return c.cast("double")


def present_count(cols) -> Column:
    cs = _cols(cols)
    if not cs:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [F.when(c.isNotNull(), 1).otherwise(0) for c in cs])


def row_sum(cols) -> Column:
    cs = _cols(cols)
    if not cs:
        return F.lit(0.0)
    return reduce(lambda a, b: a + b, [F.coalesce(_dbl(c), F.lit(0.0)) for c in cs])


def row_mean(cols) -> Column:
    cs = _cols(cols)
    if not cs:
        return F.lit(None).cast("double")
    n = present_count(cs)
    return F.when(n > 0, row_sum(cs) / n)


def row_std(cols) -> Column:
    """Sample (n - 1) standard deviation over the non-null values."""
    cs = _cols(cols)
    if len(cs) < 2:
        return F.lit(None).cast("double")
    n = present_count(cs)
    mean = row_sum(cs) / n
    sq = reduce(lambda a, b: a + b,
                [F.when(c.isNotNull(), F.pow(_dbl(c) - mean, 2)).otherwise(0.0) for c in cs])
    return F.when(n >= 2, F.sqrt(sq / (n - 1)))


def is_zero(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == 0, F.lit(False))


def all_zero(cols) -> Column:
    return reduce(lambda a, b: a & b, [is_zero(c) for c in _cols(cols)])


def flag(cond: Column) -> Column:
    """Boolean condition as int 0/1, NULL counting as false."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def safe_div(a, b, default=0.0) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(b.isNull() | (b == 0), F.lit(default)).otherwise(_dbl(a) / _dbl(b))


def zero_guard_div(a, b, default=0.0) -> Column:
    """a / b, `default` when b = 0 (whatever a is); otherwise NULL when
    either side is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(b == 0, F.lit(default)).otherwise(_dbl(a) / _dbl(b))
