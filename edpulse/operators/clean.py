"""Cleaning operators for raw report extracts.

Each function is ``DataFrame -> DataFrame`` and takes column names as
arguments, so the same steps serve every report.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.dates import coerce_date_column
from edpulse.functions.names import standardize_names
from edpulse.functions.values import parse_suppressed as _parse_suppressed_col

TOTAL_MARKER = "TOTAL"

# Lineage columns after cleaning: the file a row was read from, and when.
LINEAGE = ("source_file", "ingested_at")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its unique snake_case name (see ``standardize_names``).

    Apply once: a second pass can alter shortened or suffixed names.
    """
    return df.toDF(*standardize_names(df.columns))


def coerce_date(df: DataFrame, col: str = "report_date") -> DataFrame:
    """Lenient date cast; unreadable text becomes NULL and the row stays."""
    return coerce_date_column(df, col)


def dedup_exact(df: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Drop rows equal in every column but those named in ``apart`` (NULL equals NULL), whose least value stays.

    Spark plans this as a hash aggregate on all columns with a map-side partial
    step, so repeated rows collapse before the shuffle.
    """
    others = [c for c in apart if c in df.columns]
    if not others:
        return df.dropDuplicates()
    compared = [c for c in df.columns if c not in others]
    return df.groupBy(*compared).agg(*[F.min(c).alias(c) for c in others]).select(*df.columns)


def drop_total_rows(df: DataFrame, col: str = "org_code", marker: str = TOTAL_MARKER) -> DataFrame:
    """Drop footer rows whose code, trimmed and ignoring case, is the marker, and rows with a NULL code."""
    if col not in df.columns:
        return df
    code = F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return df.filter(F.col(col).isNotNull() & (code != F.lit(marker.upper())))


def drop_repeated_headers(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop data rows in which every column holds its own name, left by concatenated extracts.

    Compare on raw names, before any cast.  NULL never equals a name.
    """
    names = list(cols) if cols is not None else df.columns
    is_header = None
    for c in names:
        eq = F.coalesce(F.col(c).cast("string") == F.lit(c), F.lit(False))
        is_header = eq if is_header is None else (is_header & eq)
    return df.filter(~is_header)


def parse_suppressed(df: DataFrame, cols: Iterable[str], fill: float | None = None) -> DataFrame:
    """Replace numeric-text columns by doubles; suppression markers become NULL (or ``fill``)."""
    return df.withColumns({c: _parse_suppressed_col(c, fill) for c in cols})


def clean_table(df: DataFrame, date_col: str = "report_date", total_col: str | None = None) -> DataFrame:
    """The cleaning step: snake_case names, lenient date, exact duplicates removed, then
    (for summaries with footers) total rows dropped.

    The date cast precedes deduplication, so rows differing only in two unreadable dates
    merge.  Lineage columns do not take part in the comparison, so the result does not depend on
    how a table is split into files; a merged row keeps the first file name and stamp.
    """
    out = dedup_exact(coerce_date(standardize_columns(df), date_col), apart=LINEAGE)
    if total_col is not None:
        out = drop_total_rows(out, total_col)
    return out


def split_by_period(df: DataFrame, values: Sequence[str] = ("Monthly", "Quarterly"),
                    col: str = "period_type") -> dict[str, DataFrame]:
    """One DataFrame per period type; the match is exact, so other spellings and NULL go nowhere."""
    return {v: df.filter(F.col(col) == F.lit(v)) for v in values}


def slice_rows(df: DataFrame, date_range: tuple | None = None, date_col: str = "report_date",
               **equals: object) -> DataFrame:
    """Narrow rows by an inclusive date range and exact column values, as dashboard filters do.

    Conditions are on bare columns, so Catalyst pushes them into the Parquet scan.
    A list value means "any of".
    """
    cond = F.lit(True)
    if date_range is not None:
        lo, hi = date_range
        cond = cond & F.col(date_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    for c, v in equals.items():
        if isinstance(v, (list, tuple, set)):
            cond = cond & F.col(c).isin(*v)
        else:
            cond = cond & (F.col(c) == F.lit(v))
    return df.filter(cond)
