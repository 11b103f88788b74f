"""Numeric parsing and KPI scalars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
# Suppression markers ("-", "*"), thousands separators, percent signs and words fail it.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes spaces only)."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def parse_number(col: Column | str) -> Column:
    """Numeric text to double; anything that is not a plain decimal number gives NULL.

    Numeric columns pass through as double, so the function can be applied to a report
    column whatever type an extract gave it.
    """
    text = strip_ws(_col(col).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def parse_suppressed(col: Column | str, fill: float | None = None) -> Column:
    """``parse_number`` with an optional fill for unparseable values (``fill=0`` is the
    zero-filled reporting form; sums agree with the NULL form, averages do not)."""
    parsed = parse_number(col)
    return parsed if fill is None else F.coalesce(parsed, F.lit(float(fill)))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as double, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


# Performance bands on the 4-hour standard: Green at or above GREEN_AT,
# Amber from AMBER_AT up to GREEN_AT, Red below AMBER_AT.
GREEN_AT = 95.0
AMBER_AT = 70.0


def rag_status(score: Column | str, green: float = GREEN_AT, amber: float = AMBER_AT) -> Column:
    """Red / Amber / Green band of a percentage; NULL stays NULL."""
    s = _col(score)
    return (
        F.when(s >= F.lit(green), F.lit("Green"))
        .when(s >= F.lit(amber), F.lit("Amber"))
        .when(s.isNotNull(), F.lit("Red"))
    )


def trend_label(change: Column | str) -> Column:
    """improving above 0, flat at 0, declining below 0."""
    c = _col(change)
    return (
        F.when(c > 0, F.lit("improving"))
        .when(c == 0, F.lit("flat"))
        .when(c < 0, F.lit("declining"))
    )
