"""Numeric column expressions: strict text-to-number parsing, rounding and safe statistics.

Everything here is a built-in Catalyst expression, so it stays inside whole-stage code
generation and behaves the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatlens.functions.text import strip_ws

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_decimal(c) -> Column:
    """Trimmed plain decimal text as a double; anything else (commas, nan, inf, tokens) NULL."""
    t = strip_ws(_col(c))
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & is_finite(d), d)


def parse_whole_long(c) -> Column:
    """Trimmed decimal text that is a whole number fitting a 64-bit integer, else NULL.

    The text is read as a decimal, so all nineteen digits of a long survive.
    """
    t = strip_ws(_col(c))
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), F.floor(d).try_cast("long"))


def parse_whole_int(c) -> Column:
    """Trimmed decimal text that is a whole number fitting a 32-bit integer, else NULL."""
    v = parse_whole_long(c)
    return F.when(v.between(_INT_MIN, _INT_MAX), v.cast("int"))


def digits_to_long(c) -> Column:
    """All ASCII digits of the text concatenated and read as an integer; NULL if none or too big."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def round_half_even(x: Column, places: int = 0) -> Column:
    """Half-to-even rounding on the binary value: rint(x * 10^d) / 10^d."""
    if places == 0:
        return F.rint(x)
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_corr(x, y) -> Column:
    """Pearson r over complete pairs; NULL for < 2 pairs or a zero variance (never throws)."""
    x, y = _col(x), _col(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when(
        (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, denom)
    )
