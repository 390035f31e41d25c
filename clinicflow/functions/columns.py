"""Column expressions used across the clinic operators.

All are compositions of built-in functions, so they stay inside whole-stage
code generation. Money stays decimal; rates are computed in decimal and
rounded half up, never through floating point.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(c(first), F.lit(" "), c(last))


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), c(col))


def seconds_of_day(col: str | Column) -> Column:
    x = c(col)
    return F.hour(x) * 3600 + F.minute(x) * 60 + F.second(x)


def weekday0(col: str | Column) -> Column:
    """Day of week with 0 = Sunday .. 6 = Saturday."""
    return F.dayofweek(c(col)) - 1


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (not calendar midnights)."""
    return F.timestamp_diff("DAY", c(start), c(end))


def month_start(col: str | Column) -> Column:
    """First instant of the month of a timestamp, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(c(col)), "MM").cast("timestamp_ntz")


def months_back_bound(now: dt.datetime, months_back: int) -> tuple[dt.datetime, dt.datetime]:
    """Bounds for "month >= midnight(now) - n months".

    Returns the bound itself and the first month start at or after it; a row's
    month passes exactly when its raw timestamp is at or after the latter, so
    that filter can be pushed to the scan.
    """
    y, m = now.year, now.month - months_back
    while m <= 0:
        y, m = y - 1, m + 12
    day = min(now.day, calendar.monthrange(y, m)[1])
    bound = dt.datetime(y, m, day)
    if bound.day == 1:
        first = bound
    else:
        first = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return bound, first


def pad4(col: str | Column) -> Column:
    """Decimal text of an integer, zero padded to at least four digits (never cut)."""
    return F.format_string("%04d", c(col))


def number_with_date(prefix: str, when: Column, id_col: str | Column) -> Column:
    """``PREFIX-yyyyMMdd-<id, at least 4 digits>``; null when the date is null."""
    return F.concat(F.lit(prefix + "-"), F.date_format(when, "yyyyMMdd"), F.lit("-"), pad4(id_col))


def pct(numerator: Column, denominator: Column, places: int, zero_when_empty: bool = True) -> Column:
    """``100 * n / d``, rounded half up once; 0 when ``d`` is 0 or null.

    Both are taken in whole hundredths. The remainder is taken off before the division, which is
    then exact, and decides alone whether to round up.
    """
    def hundredths(x: Column) -> Column:
        return (F.abs(x.cast("decimal(24,2)")) * 100).cast("decimal(24,0)")

    whole, unit = "decimal(38,0)", 10 ** places
    top = (hundredths(numerator) * F.lit(100 * unit)).cast(whole)
    bottom = F.nullif(hundredths(denominator), F.lit(0).cast("decimal(24,0)")).cast(whole)
    rest = (top % bottom).cast(whole)
    steps = ((top - rest) / bottom).cast(whole) + F.when(rest * 2 >= bottom, 1).otherwise(0)
    value = F.signum(numerator).cast("int") * F.signum(denominator).cast("int") * steps.cast("decimal(20,0)") / F.lit(unit)
    out = F.when(bottom.isNotNull(), value)
    if zero_when_empty:
        out = out.otherwise(F.lit(0))
    return out.cast(T.DecimalType(10, places) if places else T.IntegerType())


def money(col: Column, precision: int = 20) -> Column:
    return col.cast(T.DecimalType(precision, 2))


def zero_money(precision: int = 20) -> Column:
    return F.lit(0).cast(T.DecimalType(precision, 2))


def empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def sorted_structs(values: Column, keys: Sequence[tuple[str, bool, bool]]) -> Column:
    """Sort an array of structs by fields: ``(field, descending, nulls_last)``.

    Ties are broken by the later keys; every key list should end with a
    unique field (an id) so the order is total.
    """

    def cmp(left: Column, right: Column) -> Column:
        expr = F.lit(0)
        for field, desc, nulls_last in reversed(keys):
            a, b = left[field], right[field]
            null_first = -1 if not nulls_last else 1
            by_value = F.when(a < b, F.lit(1 if desc else -1)).when(a > b, F.lit(-1 if desc else 1))
            this = (F.when(a.isNull() & b.isNull(), F.lit(0))
                    .when(a.isNull(), F.lit(null_first))
                    .when(b.isNull(), F.lit(-null_first))
                    .otherwise(F.coalesce(by_value, F.lit(0))))
            expr = F.when(this != 0, this).otherwise(expr)
        return expr

    return F.array_sort(values, cmp)


def nested_list(df: DataFrame, key: str, fields: Sequence[str], order: Sequence[tuple[str, bool, bool]],
                alias: str) -> DataFrame:
    """Group ``df`` by ``key`` into one sorted ``array<struct<fields>>`` per key."""
    order_fields = [f for f, _, _ in order if f not in fields]
    packed = F.struct(*[F.col(f) for f in list(fields) + order_fields])
    out = df.groupBy(key).agg(F.collect_list(packed).alias(alias))
    out = out.withColumn(alias, sorted_structs(F.col(alias), order))
    if order_fields:
        out = out.withColumn(alias, F.transform(alias, lambda x: F.struct(*[x[f].alias(f) for f in fields])))
    return out


def json_text(col: str | Column, name: str) -> Column:
    return F.get_json_object(c(col), f"$.{name}")


def to_json_all(cols: Sequence[str]) -> Column:
    """JSON object of the given columns, null fields written as null."""
    return F.to_json(F.struct(*[F.col(x) for x in cols]), {"ignoreNullFields": "false"})


def enum_rank(col: str | Column, values: Sequence[str]) -> Column:
    """Position of a value in a declared enum (1-based); unknown text sorts after."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c(col))
    return F.when(pos > 0, pos).otherwise(F.lit(len(values) + 1))
