"""Column helpers shared by every operator.

All of them build plain Catalyst expressions, so they stay inside whole-stage
code generation: no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Far-future expiration date of an open dimension version.
OPEN_END_DATE = _dt.date(2099, 12, 31)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_timestamp(value) -> _dt.datetime:
    """Accept a datetime, a date or an ISO string and return a naive datetime."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, 23, 59, 59)
    text = str(value).strip().replace("T", " ")
    if len(text) == 10:
        text += " 23:59:59"
    return _dt.datetime.fromisoformat(text)


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip()[:10])


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    ts = as_timestamp(value)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, with no time-zone shift."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def small_side_key(column: str) -> Column:
    """The join key of an aggregated side, written so that Spark shuffles that side anew.

    Adaptive execution splits a hot key only where both sides of a join come
    straight from a shuffle. An aggregate keeps its own partitioning, and the hot
    key's rows of the other side would meet in one task.
    """
    return F.concat(F.col(column), F.lit(""))


def ladder(steps: Sequence[tuple[Column, object]], default: object) -> Column:
    """First-match CASE ladder: ``steps`` are (condition, value) pairs."""
    expr = None
    for cond, value in steps:
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if expr is None else expr.otherwise(dflt)


def flag_list(flags: Iterable[tuple[Column, str]]) -> Column:
    """Ordered array of the names whose condition holds, with no gaps.

    A null condition counts as false, so the array never holds nulls and
    ``array_contains`` on it is never null.
    """
    items = [F.when(cond, F.lit(name)) for cond, name in flags]
    return F.array_compact(F.array(*items))


#: Hashed keys start here, above every key that an id's own digits give.
HASHED_KEYS_FROM = 1 << 62
#: Room for the day number of a version, up to the year 2243.
DAYS_PER_KEY = 100_000


def surrogate_key(id_col: Column | str, prefix: str, digits: int, day: str | None = None) -> Column:
    """Unique, stable key of an id such as ``TXN_`` and 12 digits, or of an id and a date.

    Ids of that form are keyed by their own digits (and the day's number), so two
    of them never share a key. Any other id gets a 60-bit hash in a range of its own.
    """
    natural = F.col(id_col) if isinstance(id_col, str) else id_col
    number = F.substring(natural, len(prefix) + 1, digits).cast("long")
    parts = [F.coalesce(natural, F.lit("\u0000"))]
    if day is not None:
        number = number * DAYS_PER_KEY + F.unix_date(day)
        parts.append(F.col(day).cast("string"))
    hashed = F.conv(F.substring(F.md5(F.concat_ws("\u0001", *parts)), 1, 15), 16, 10).cast("long")
    return F.when(natural.rlike(rf"\A{prefix}[0-9]{{{digits}}}\z"), number).otherwise(hashed + HASHED_KEYS_FROM)


def customer_version_key() -> Column:
    """Key of a customer's version, from ``customer_id`` and ``effective_date``."""
    return surrogate_key("customer_id", "CUST_", 9, "effective_date")


def date_key(col: Column | str) -> Column:
    """yyyyMMdd integer key of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd").cast("int")


def time_key(ts: Column | str) -> Column:
    """Quarter-hour key, hour * 4 + floor(minute / 15), 0 to 95."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(c) * 4 + F.floor(F.minute(c) / 15)).cast("int")


def day_of_week_sunday0(col: Column | str) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.dayofweek(c) - 1).cast("int")


def mean_of(col: Column) -> Column:
    """Mean as a double: the exact decimal sum divided once, so no decimal
    rounding of the average itself. Null when no non-null values."""
    return F.sum(col).cast("double") / F.count(col)


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero through decimal arithmetic, as a double."""
    return F.round(col.cast("decimal(38,12)"), scale).cast("double")


def add_months(day: _dt.date, months: int) -> _dt.date:
    """Calendar month arithmetic as Spark's add_months: the day is clamped to
    the end of the target month."""
    import calendar

    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return _dt.date(year, month + 1, min(day.day, last))
