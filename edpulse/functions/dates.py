"""Report-date and event-time parsing.

All rules gate the text with a regular expression first and only then cast, so
that Spark's lenient casts (which accept single-digit months or any suffix after
a date) cannot admit texts the rules reject.  Everything stays a JVM column
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from edpulse.functions.values import strip_ws

# Lenient report date: yyyy-mm-dd, yyyy-mm (the 1st) or yyyy (1 January); a full
# date may be followed by a space or T and a time of day.
LENIENT_DATE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)?)?$"

# Event time: ISO-8601 date, T or space, hh:mm:ss, an optional fraction of 1 to 6
# digits, then Z or a +hh:mm / -hh:mm offset.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# English month names, January first, for dates written like "April 2023".
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(col: Column | str) -> Column:
    """Report-date text to a date by the lenient rule; unreadable text gives NULL."""
    text = strip_ws(_col(col).cast("string"))
    return F.when(text.rlike(LENIENT_DATE), text.try_cast(DateType()))


def coerce_date_column(df, name: str):
    """``df`` with ``name`` cast by ``lenient_date``; a date column or a missing column is left alone."""
    if name not in df.columns or isinstance(df.schema[name].dataType, DateType):
        return df
    return df.withColumn(name, lenient_date(name))


def repair_date(col: Column | str) -> Column:
    """Recover a report date by trying ordered formats on the trimmed text.

    1. ``yyyy-mm-dd``, alone or followed by `` 00:00:00``;
    2. an English month name and a 4-digit year, case ignored (``April 2023``);
    3. ``mm-dd-yy`` in the 2000s (``04-01-23`` is 1 April 2023);
    4. ``yyyy-mm`` (the 1st).

    The first format that yields a real date wins; otherwise NULL.
    """
    text = strip_ws(_col(col).cast("string"))
    iso = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"),
        F.substring(text, 1, 10).try_cast(DateType()),
    )
    month_year = F.regexp_extract(F.lower(text), r"^([a-z]+) ([0-9]{4})$", 1)
    year_of_month = F.regexp_extract(text, r"^[A-Za-z]+ ([0-9]{4})$", 1)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_year)
    named = F.when(
        month_no > 0,
        F.concat_ws("-", year_of_month, F.lpad(month_no.cast("string"), 2, "0"), F.lit("01")).try_cast(DateType()),
    )
    us_short = F.when(
        text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
        F.concat(F.lit("20"), F.substring(text, 7, 2), F.lit("-"), F.substring(text, 1, 2), F.lit("-"),
                 F.substring(text, 4, 2)).try_cast(DateType()),
    )
    year_month = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.concat(text, F.lit("-01")).try_cast(DateType())
    )
    return F.coalesce(iso, named, us_short, year_month)


def parse_event_time(col: Column | str) -> Column:
    """ISO-8601 event-time text with an offset to a UTC instant; invalid or unreal times give NULL."""
    text = _col(col)
    return F.when(text.rlike(EVENT_TIME), text.try_cast("timestamp"))
