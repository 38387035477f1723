"""Text forms of values, as the order messages and log lines write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(x: Column) -> Column:
    """Shortest decimal that reads back as the same double, never in E form.

    ``250.0``, ``12.5``, ``-3.0``, ``10000000.0``, ``0.00001``. Starts from
    Spark's own double-to-text cast (shortest round-trip digits) and moves
    the decimal point when that cast chose scientific notation. NaN and the
    infinities come out as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(F.startswith(mant, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mant, r"[-.]", "")
    n = F.length(digits)
    whole = F.rpad(digits, F.greatest(n, exp + 1), "0")
    int_part = F.substring(whole, F.lit(1), exp + 1)
    frac_pos = F.regexp_replace(F.substring(whole, exp + 2, F.lit(1 << 20)), "0+$", "")
    big = F.concat(sign, int_part, F.lit("."),
                   F.when(frac_pos == "", F.lit("0")).otherwise(frac_pos))
    small_frac = F.regexp_replace(
        F.concat(F.repeat(F.lit("0"), -exp - 1), digits), "0+$", "")
    small = F.concat(sign, F.lit("0."), small_frac)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .when(~F.contains(s, F.lit("E")), s)
            .when(exp >= 0, big)
            .otherwise(small))


def text_or_null(c: Column) -> Column:
    """The value as text, and ``null`` for a missing value."""
    return F.coalesce(c.cast("string"), F.lit("null"))
