"""Column expressions used across the pipeline.

Everything here builds a ``Column`` from built-in functions, so the
expressions compile into whole-stage code and push down into scans where
Spark can push them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest integer a double holds exactly (2**53).
_EXACT_DOUBLE_LIMIT = 9007199254740992


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; a date, or date text, means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value if len(value) > 10 else value + " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def ts_between(col: str | Column, start, end) -> Column:
    """``start <= col <= end``: both ends inclusive, as the training window is."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_literal(start)) & (c <= ts_literal(end))


def ts_in_range(col: str | Column, start=None, end=None) -> Column:
    """``start <= col < end`` with either bound optional; NULL ``col`` is never in range."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ts_literal(start))
    if end is not None:
        cond = cond & (c < ts_literal(end))
    return cond


def key_not_null(*cols: str) -> Column:
    """True when every key column is non-NULL: only such keys can ever match."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def decimal_mean_double(total: Column, n: Column, scale: int) -> Column:
    """The exact mean ``total / n`` of decimals of scale ``scale``, as a double.

    ``total`` is the exact decimal sum and ``n`` the count of non-NULL values.
    While the unscaled sum fits a double exactly, the quotient of the two exact
    doubles is the correctly rounded mean (IEEE division rounds once). Larger sums
    are divided with remainder, and the remainder's share keeps 18 more decimals,
    before the one conversion. A group with no values gives NULL.
    """
    factor = 10**scale
    unscaled = (total * F.lit(Decimal(factor))).cast("decimal(38,0)")
    exact = unscaled.cast("double") / (n * F.lit(factor)).cast("double")
    divisor = (n * F.lit(factor)).cast("decimal(20,0)")
    rest = unscaled % divisor
    whole = ((unscaled - rest) / divisor).cast("decimal(20,0)")
    wide = (whole + (rest.cast("decimal(20,0)") / divisor).cast("decimal(19,18)")).cast("double")
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(F.abs(unscaled) <= F.lit(_EXACT_DOUBLE_LIMIT), exact)
        .otherwise(wide)
    )


def threshold_label(
    spread: str | Column,
    retention: str | Column,
    multiplier: float,
    min_cost: float,
    max_retention: float,
) -> Column:
    """True exactly when ``spread * multiplier > min_cost`` and ``retention < max_retention``.

    Either feature being NULL gives false, never NULL.
    """
    s = F.col(spread) if isinstance(spread, str) else spread
    r = F.col(retention) if isinstance(retention, str) else retention
    passed = (s * F.lit(float(multiplier)) > F.lit(float(min_cost))) & (
        r < F.lit(float(max_retention))
    )
    return F.coalesce(passed, F.lit(False))


def narrow_to_int(col: str | Column) -> Column:
    """Casts a 64-bit entity to INT, raising on a value outside INT range.

    ``try_cast`` would give NULL and a non-ANSI cast would wrap; both hide the
    overflow, so the check is explicit and independent of the session's ANSI
    setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    in_range = c.isNull() | c.between(F.lit(-2147483648), F.lit(2147483647))
    return F.when(
        in_range, c.cast("int")
    ).otherwise(
        F.raise_error(F.concat(F.lit("CAST_OVERFLOW: part value out of INT range: "), c.cast("string"))).cast("int")
    )


def landing_rank(landed_col: str = "landed_at", drop_col: str = "drop_id") -> Column:
    """One DECIMAL(38,0) that orders rows exactly like ``(landed_col, drop_col)``.

    ``micros(landed_at) * 2**64 + (drop_id + 2**63)`` is strictly monotone in
    the pair for any 64-bit ``drop_id``. Taking the ``max`` of a single
    decimal runs as a hash aggregate (a ``max`` of a struct would fall back to
    sort-based aggregation). The microseconds are built from zone-less date
    and clock fields, so no session time zone or daylight-saving gap can
    reorder two landings.
    """
    ts = F.col(landed_col)
    # Microseconds since 1970-01-01 fit a 64-bit integer for every year 1-9999,
    # so they are summed as longs; only the final pairing with the drop id
    # needs the 128-bit decimal.
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    fraction = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    micros = (days * F.lit(86400) + clock) * F.lit(1_000_000) + fraction
    shifted_drop = F.col(drop_col).cast("decimal(38,0)") + F.lit(Decimal(2**63))
    return (micros.cast("decimal(38,0)") * F.lit(Decimal(2**64)) + shifted_drop).cast("decimal(38,0)")
