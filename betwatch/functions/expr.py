"""Column expressions shared by the operators.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from betwatch.config import UTC


# --------------------------------------------------------------------------
# time
# --------------------------------------------------------------------------


def as_utc(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def floor_time(ts: datetime | str, step: timedelta) -> datetime:
    """``ts`` floored to a multiple of ``step`` since the epoch."""
    ts = as_utc(ts)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    steps = (ts - epoch) // step
    return epoch + steps * step


def ts_lit(ts: datetime | str) -> Column:
    """A timestamp literal; comparisons with it push down to Parquet."""
    return F.lit(as_utc(ts))


def ts_sql(ts: datetime | str) -> str:
    """A UTC timestamp literal in SQL text."""
    return "TIMESTAMP '" + as_utc(ts).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00'"


def in_period(col: str, start: datetime | str | None, end: datetime | str | None) -> Column:
    """``start <= col < end``, where a missing bound leaves that side open."""
    given = ((">=", start), ("<", end))
    bounds = [f"{col} {sign} {ts_sql(bound)}" for sign, bound in given if bound is not None]
    return F.expr(" AND ".join(bounds) or "true")


def in_range(col: str | Column, lo: datetime, hi: datetime) -> Column:
    """Half-open ``lo <= col < hi`` on literal bounds (pushed down to Parquet)."""
    if isinstance(col, str):
        return F.expr(f"{col} >= {ts_sql(lo)} AND {col} < {ts_sql(hi)}")
    return (col >= ts_lit(lo)) & (col < ts_lit(hi))


def floor_to(col: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(F.unix_micros(c) / (seconds * 1_000_000)) * seconds)


def minute_of(col: str | Column) -> Column:
    return floor_to(col, 60)


def quarter_of(col: str | Column) -> Column:
    return floor_to(col, 900)


def hour_of(col: str | Column) -> Column:
    return floor_to(col, 3600)


def utc_date(col: str | Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / 1_000_000.0


# --------------------------------------------------------------------------
# exact arithmetic
# --------------------------------------------------------------------------


def half_even_sql(num: str, den: str, digits: int) -> str:
    """SQL text of :func:`half_even_ratio` over SQL expressions ``num`` and
    ``den``; one parsed expression instead of many column calls."""
    scale = 10**digits
    n = f"(CAST(({num}) AS DECIMAL(30,4)) * {scale})"
    d = f"CAST(NULLIF(({den}), 0) AS DECIMAL(30,4))"
    r = f"({n} % {d})"
    k = f"CAST(({n} - {r}) / {d} AS BIGINT)"
    up = f"(({r} * 2 > {d}) OR ({r} * 2 = {d} AND {k} % 2 = 1))"
    return f"CAST(({k} + IF({up}, 1, 0)) / {float(scale)} AS DOUBLE)"


def half_even_ratio(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half to even to ``digits`` decimals, exactly.

    ``num`` and ``den`` are non-negative integers or decimals (columns, or
    SQL text). The quotient is computed with integral division and its
    remainder, so ties such as 6.25 round to 6.2 and no floating-point error
    moves a value across a tie. NULL when ``den`` is 0 or NULL.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(half_even_sql(num, den, digits))
    scale = 10**digits
    n = num.cast("decimal(30,4)") * F.lit(scale)
    d = F.when(den != 0, den).cast("decimal(30,4)")
    r = n % d
    k = ((n - r) / d).cast("long")
    up = (r * 2 > d) | ((r * 2 == d) & (k % 2 == 1))
    return ((k + F.when(up, 1).otherwise(0)) / F.lit(float(scale))).cast("double")


def truncated_units_sql(num: str, den: str, scale: int) -> str:
    """SQL text of :func:`truncated_ratio_units`."""
    n = f"(CAST(({num}) AS DECIMAL(30,4)) * {scale})"
    d = f"CAST(NULLIF(({den}), 0) AS DECIMAL(30,4))"
    return f"CAST(({n} - ({n} % {d})) / {d} AS BIGINT)"


def truncated_ratio_units(num: Column | str, den: Column | str, scale: int) -> Column:
    """``floor(num * scale / den)`` as a long, NULL when ``den`` is 0.

    Used for RTP: with ``scale`` = 1,000,000 the result is 100 * num / den in
    units of 0.0001, truncated like a scale-4 decimal cast.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(truncated_units_sql(num, den, scale))
    n = num.cast("decimal(30,4)") * F.lit(scale)
    d = F.when(den != 0, den).cast("decimal(30,4)")
    return ((n - (n % d)) / d).cast("long")


def round_even(x: Column, digits: int) -> Column:
    """Round a double half to even, as ``rint(x * 10^d) / 10^d``."""
    scale = 10.0**digits
    return F.rint(x * scale) / scale


# --------------------------------------------------------------------------
# labels and text
# --------------------------------------------------------------------------


def labels_key(labels: str | Column) -> Column:
    """A string that identifies a label map, usable as a join or window key."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.to_json(F.array_sort(F.map_entries(c)))


def number_label(x: Column) -> Column:
    """A threshold as label text: ``25`` not ``25.0``, ``107.5`` kept."""
    return F.regexp_replace(F.regexp_replace(F.format_string("%.6f", x), "0+$", ""), "\\.$", "")


def humanize(x: Column) -> Column:
    """Four significant digits with an SI prefix: 18.3, 7.4m, 2.5k, 133.3.

    0 stays ``0``; other values are scaled by a power of 1000 into [1, 1000)
    (prefixes k, M, G, T upwards and m, µ, n, p downwards), printed with four
    significant digits and stripped of trailing zeros and point.
    """
    a = F.abs(x)
    e = F.floor(F.log10(a) / 3)
    e = F.greatest(F.least(e, F.lit(4)), F.lit(-4))
    scaled = x / F.pow(F.lit(1000.0), e)
    digits = F.format_string("%.4g", scaled)
    digits = F.when(
        F.instr(digits, ".") > 0,
        F.regexp_replace(F.regexp_replace(digits, "0+$", ""), "\\.$", ""),
    ).otherwise(digits)
    prefix = (
        F.when(e == 1, "k")
        .when(e == 2, "M")
        .when(e == 3, "G")
        .when(e == 4, "T")
        .when(e == -1, "m")
        .when(e == -2, "µ")
        .when(e == -3, "n")
        .when(e == -4, "p")
        .otherwise("")
    )
    return F.when(x == 0, F.lit("0")).otherwise(F.concat(digits, prefix))
