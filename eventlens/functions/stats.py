"""Statistics and number formatting shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_percentile(c: str | Column, q: float) -> Column:
    """Exact percentile with linear interpolation between closest ranks."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile(col, F.lit(q))


def exact_percentiles(c: str | Column, qs: list[float]) -> Column:
    """Several exact percentiles of one value as an array, from a single value-count buffer."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile(col, F.array(*[F.lit(float(q)) for q in qs]))


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den as DOUBLE; ``zero`` when the denominator is 0 or NULL."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(r, F.lit(zero).cast("double")) if zero is not None else r


def change_ratio(now: Column, before: Column) -> Column:
    """now / before - 1, NULL when ``before`` is 0."""
    return F.try_divide(now.cast("double"), before.cast("double")) - F.lit(1.0)


def short_number(x: Column) -> Column:
    """Shortest decimal text: whole values without a fraction, others as Java prints them."""
    return F.when(x == F.floor(x), F.floor(x).cast("bigint").cast("string")) \
        .otherwise(x.cast("string"))


def nice_width(span: Column) -> Column:
    """Smallest 1, 2 or 5 times a power of ten that is at least a tenth of ``span``."""
    target = span / F.lit(10.0)
    p = F.pow(F.lit(10.0), F.floor(F.log10(target)))
    m = target / p
    w = F.when(m <= 1.0 + 1e-12, p).when(m <= 2.0 + 1e-12, 2 * p) \
        .when(m <= 5.0 + 1e-12, 5 * p).otherwise(10 * p)
    return F.when(span > 0, w).otherwise(F.lit(1.0))
