"""Scalar column expressions shared by the operators.

Each helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation.  Several exist because Spark's
obvious choice computes something different from what the pipeline needs:

* ``round_half_even`` rounds the scaled double with ``rint``; ``round`` rounds
  half up and ``bround`` works on the decimal expansion of the double.
* ``safe_divide`` gives NULL on a zero divisor; ``/`` raises under ANSI mode.
* ``iso_weekday`` numbers Monday 1 to Sunday 7; ``dayofweek`` starts on Sunday.
* ``clamp_at_zero`` keeps NULL; a bare ``greatest`` would turn NULL into 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to sum money exactly before returning doubles.
EXACT_MONEY = "decimal(28,9)"
EPOCH_START = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even on the scaled value."""
    scale = float(10**places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL."""
    den = col_of(den)
    return F.when(den != 0, col_of(num) / den)


def exact_sum(c: str | Column) -> Column:
    """Sum a double column as a decimal, so the result does not depend on order."""
    return F.sum(col_of(c).cast(EXACT_MONEY))


def exact_sum_double(c: str | Column, empty_as_zero: bool = False) -> Column:
    total = exact_sum(c).cast("double")
    return F.coalesce(total, F.lit(0.0)) if empty_as_zero else total


def log10_plus_one(c: str | Column) -> Column:
    """``log10(x + 1)``, NULL where the argument is not positive."""
    x = col_of(c) + F.lit(1.0)
    return F.when(x > 0, F.log10(x))


def micros_to_second(c: str | Column) -> Column:
    """Epoch microseconds to a timestamp truncated to the whole second."""
    return F.date_trunc("second", F.timestamp_micros(col_of(c)))


def epoch_start() -> Column:
    """The placeholder timestamp 1970-01-01 00:00:00 UTC."""
    return F.lit(EPOCH_START).cast("timestamp")


def or_epoch(c: str | Column) -> Column:
    return F.coalesce(col_of(c), epoch_start())


def iso_weekday(c: str | Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(col_of(c)) + F.lit(1)


def yyyymm(c: str | Column) -> Column:
    """Year * 100 + month, the posting-month partition key."""
    c = col_of(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def epoch_seconds_double(c: str | Column) -> Column:
    return F.unix_micros(col_of(c)).cast("double") / F.lit(1e6)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))).cast("double") / F.lit(1e6)


def clamp_at_zero(c: str | Column) -> Column:
    """``max(0, x)`` that keeps NULL."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(0.0), c))


def ts_literal(value: str | _dt.datetime) -> Column:
    """A UTC timestamp literal from ISO text or a datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def to_epoch_seconds(value: str | _dt.datetime) -> int:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp())


def is_json_object(text: str | Column) -> Column:
    """True when the text is one JSON object and nothing else, NULL input gives false.

    JSON functions stop reading at the object's end.  As the only element of an array and as a field of
    another object, it must fill the whole text.
    """
    text = col_of(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    as_field = F.json_object_keys(F.concat(F.lit('{"o":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & as_field, F.lit(False))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half to even at 2 places, decided on whole hundredths; NULL for no rows."""
    hundredths = (total * 100).cast("decimal(38,0)")
    count = F.when(count > 0, count.cast("decimal(20,0)"))
    rest = F.pmod(hundredths, count)
    whole = ((hundredths - rest) / count).cast("decimal(38,0)")
    up = (2 * rest > count) | ((2 * rest == count) & (F.pmod(whole, F.lit(2)) == 1))
    return (whole + up.cast("int")).cast("double") / 100


def has_json_field(text: str | Column, field: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(col_of(text)), F.lit(field)), F.lit(False))


# Matches one `name="value"` pair of a metric label set.
_LABEL_PAIR = r'([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"'


def series_key(labels: str | Column) -> Column:
    """Canonical text of a label set: pairs sorted by name, written name=value, joined by ','."""
    labels = col_of(labels)
    names = F.regexp_extract_all(labels, F.lit(_LABEL_PAIR), 1)
    values = F.regexp_extract_all(labels, F.lit(_LABEL_PAIR), 2)
    pairs = F.array_sort(F.arrays_zip(names.alias("n"), values.alias("v")))
    return F.array_join(F.transform(pairs, lambda p: F.concat(p["n"], F.lit("="), p["v"])), ",")


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)
