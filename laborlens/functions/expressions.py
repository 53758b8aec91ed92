"""Scalar Column expressions used throughout the library.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Guards use ``try_divide``/``try_cast`` so that ANSI mode never
raises on a zero denominator or a dirty value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored money and hour amounts are exact to the cent.
AMOUNT = "decimal(18,2)"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Cast to double; decimals are summed exactly first and converted last."""
    return _col(c).cast("double")


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` when ``b > 0``, else 0 (a null ``b`` also gives 0)."""
    a, b = to_double(a), to_double(b)
    return F.when(b > 0, F.try_divide(a, b)).otherwise(F.lit(0.0))


def growth(new: Column | str, old: Column | str) -> Column:
    """Percent change ``(new - old) / old * 100``.

    A zero ``old`` gives 0 when ``new`` is 0 too, and +Infinity otherwise.
    Nulls propagate.
    """
    new, old = to_double(new), to_double(old)
    return (
        F.when(old.isNull() | new.isNull(), F.lit(None).cast("double"))
        .when(old == 0, F.when(new == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
        .otherwise(F.try_divide(new - old, old) * 100)
    )


def relative_change(new: Column | str, old: Column | str) -> Column:
    """``new / old - 1``; null when ``old`` is 0 or null."""
    new, old = to_double(new), to_double(old)
    return F.when(old != 0, F.try_divide(new, old) - 1)


def pct_change(new: Column | str, old: Column | str) -> Column:
    """``100 * (new - old) / old``; null when ``old`` is 0 or null."""
    new, old = to_double(new), to_double(old)
    return F.when(old != 0, F.try_divide(new - old, old) * 100)


def parse_iso_date(c: Column | str) -> Column:
    """A date when the whole text is a valid ISO ``YYYY-MM-DD`` date, else null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_plain_decimal(c: Column | str, default: float | None = 0) -> Column:
    """Exact amount of a plain decimal text (``-12``, ``1234.50``), else ``default``.

    Thousands separators, currency signs, blanks and words do not parse.
    """
    c = _col(c)
    value = F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(AMOUNT))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(AMOUNT))


def clean_measure(c: Column | str) -> Column:
    """Exact amount of a double measure, with null or NaN read as 0."""
    c = _col(c)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")).try_cast(AMOUNT),
                      F.lit(0).cast(AMOUNT))


def keep_measure(c: Column | str) -> Column:
    """Exact amount of a double measure kept as given: null (and NaN) stay null."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double")).try_cast(AMOUNT)


def zero_if_null(c: Column | str) -> Column:
    """Empty or all-null sums read as 0."""
    return F.coalesce(_col(c), F.lit(0))
