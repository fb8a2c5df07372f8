"""Reusable column expressions.

Everything here builds a ``Column`` from Spark built-ins, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a finite number in plain decimal notation: optional sign, digits,
# optional fraction.  No exponent, no NaN or Infinity, no thousands marks.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: str | Column) -> Column:
    """Parse text in plain decimal notation to double; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.cast("double"))


def share_percent(part: str | Column, whole: str | Column, scale: int) -> Column:
    """``100 * part / whole`` rounded half-up to ``scale`` decimals, as double.

    The division runs in exact decimal arithmetic so that halves are
    rounded by their true value, not by a binary approximation.
    """
    p = (_col(part).cast("decimal(20,0)") * F.lit(100))
    w = _col(whole).cast("decimal(20,0)")
    return F.round(F.try_divide(p, w), scale).cast("double")


def percent_change(new: str | Column, old: str | Column) -> Column:
    """Unrounded percent change as double; NULL when the base is 0 or NULL."""
    n, o = _col(new).cast("double"), _col(old).cast("double")
    return F.try_divide(n - o, o) * F.lit(100.0)


def listing_id_hash(prefix: str, key: str | Column, day: str | Column) -> Column:
    """First 16 hex digits of MD5 of ``<prefix>_<key>_<yyyy-MM-dd 00:00:00>``.

    This is the listing id scheme of both price feeds: the feed name, the
    feed's own area key and the period date printed as a midnight timestamp.
    """
    stamp = F.date_format(_col(day), "yyyy-MM-dd")
    text = F.concat(F.lit(prefix + "_"), _col(key).cast("string"), F.lit("_"),
                    stamp, F.lit(" 00:00:00"))
    return F.substring(F.md5(text), 1, 16)


# Raw tracker property-type text (after lower-casing) that maps to a stored
# value with another name; all other text is kept as it is.
PROPERTY_TYPE_RENAMES = {
    "single family residential": "independent",
    "condo/co-op": "condo",
}


def normalized_property_type(raw: str | Column) -> Column:
    """Lower-case the raw property type and apply the renames above."""
    low = F.lower(_col(raw))
    expr = low
    for src, dst in PROPERTY_TYPE_RENAMES.items():
        expr = F.when(low == F.lit(src), F.lit(dst)).otherwise(expr)
    return expr


def pearson(x: str | Column, y: str | Column, same: bool = False) -> Column:
    """Pearson correlation over rows where both inputs are non-null.

    NULL when fewer than two such rows exist or either side is constant.
    ``same`` marks a diagonal cell, which is exactly 1 whenever defined.
    Built on ``regr_*`` aggregates, which skip incomplete pairs and never
    raise on a zero variance.
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    if same:
        return F.when(sxx > 0, F.lit(1.0))
    r = F.try_divide(F.regr_sxy(yd, xd), F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), r)
