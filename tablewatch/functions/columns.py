"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def field_type(df: DataFrame, name: str) -> T.DataType:
    """Type of column ``name``, resolved with Spark's own case rules."""
    return df.select(F.col(quote(name))).schema.fields[0].dataType


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces stay part of it."""
    return "`" + name.replace("`", "``") + "`"


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def clean(c: Column, dtype: T.DataType) -> Column:
    """The value with NaN turned into NULL, for float columns; others unchanged."""
    if is_float(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def missing(c: Column, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN in a float column."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def infinite(c: Column) -> Column:
    """True for positive or negative infinity; NULL and NaN give false."""
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def finite(c: Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))


def month_start(c: Column) -> Column:
    """First day of the value's calendar month, as a date; NULL stays NULL."""
    return F.trunc(c, "month")


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO string and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def time_literal(value, dtype: T.DataType = T.TimestampNTZType()) -> Column:
    """A literal of the time column's own type, so comparisons push down unchanged."""
    text = _as_datetime(value).isoformat(sep=" ")
    if isinstance(dtype, T.DateType):
        return F.lit(text[:10]).cast("date")
    return F.lit(text).cast(dtype)


def midnight_before(as_of, days: int) -> _dt.datetime:
    """Midnight of ``as_of`` minus ``days`` days."""
    return _as_datetime(as_date(as_of)) - _dt.timedelta(days=days)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def reasons(*pairs: tuple[Column, str]) -> Column:
    """Array of the names whose condition holds, in the given order; never NULL."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in pairs])
    )


def normalised_id(c: Column) -> Column:
    """Identifier with outer white space removed and lower-cased, for registry matching."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def chat_payload(text: Column) -> Column:
    """Compact JSON chat message ``{"text": ...}``."""
    return F.to_json(F.struct(text.alias("text")))


def ticket_payload(project_key: str, summary: Column) -> Column:
    """Compact JSON issue-tracker record whose description repeats the summary."""
    return F.to_json(
        F.struct(
            F.struct(
                F.struct(F.lit(project_key).alias("key")).alias("project"),
                summary.alias("summary"),
                summary.alias("description"),
                F.struct(F.lit("Issue").alias("name")).alias("issuetype"),
            ).alias("fields")
        )
    )
