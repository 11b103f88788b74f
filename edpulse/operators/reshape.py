"""Reshaping long breakdown reports: conforming two report eras, merging their
sheets into one long table, and pivoting / melting between long and wide form.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.names import classify_basis, normalize_label
from edpulse.functions.values import parse_number

SUPPLEMENTARY = "ECDS_Supplementary"
ACTIVITY = "ECDS_Activity"

# Breakdown dimension of every mapped sheet, per report era.  The organisation
# summary has its own sheets; each of the five breakdowns X has X and "X T1" in
# the newer (activity) era and "X - T1" and "X - UTC" in the older
# (supplementary) era.
ACTIVITY_SHEETS: dict[str, str] = {
    "Summary": "org_summary",
    "Age": "age",
    "Age T1": "age",
    "Gender": "gender",
    "Gender T1": "gender",
    "Ethnicity": "ethnicity",
    "Ethnicity T1": "ethnicity",
    "Chief Complaint": "chief_complaint",
    "Chief Complaint T1": "chief_complaint",
    "Frailty": "frailty",
    "Frailty T1": "frailty",
}
SUPPLEMENTARY_SHEETS: dict[str, str] = {
    "System & Provider Summary - T1": "org_summary",
    "System & Provider Summary - UTC": "org_summary",
    "Age - T1": "age",
    "Age - UTC": "age",
    "Gender - T1": "gender",
    "Gender - UTC": "gender",
    "Ethnicity - T1": "ethnicity",
    "Ethnicity - UTC": "ethnicity",
    "Chief Complaint - T1": "chief_complaint",
    "Chief Complaint - UTC": "chief_complaint",
    "Frailty - T1": "frailty",
    "Frailty - UTC": "frailty",
}
ERA_SHEETS = {ACTIVITY: ACTIVITY_SHEETS, SUPPLEMENTARY: SUPPLEMENTARY_SHEETS}

DIMENSIONS = ("org_summary", "age", "gender", "ethnicity", "chief_complaint", "frailty")
BREAKDOWN_DIMENSIONS = DIMENSIONS[1:]

# Era column -> common column.  The presence of parent_organisation marks the newer era.
ACTIVITY_COLUMNS = {
    "parent_organisation": "org_region",
    "organisation": "org_name",
    "organisation_code": "org_code",
    "period_label": "period_label",
    "report_date": "report_date",
    "metric": "metric",
    "value": "value",
}
SUPPLEMENTARY_COLUMNS = {
    "region": "org_region",
    "org_name": "org_name",
    "org_code": "org_code",
    "period_label": "period_label",
    "report_date": "report_date",
    "metric": "metric",
    "value": "value",
}

# Key of one wide breakdown row.
PIVOT_KEY = ("source_report", "basis", "period_label", "report_date", "org_region", "org_name", "org_code")

# Column of the cells that have no label.
UNLABELLED = "unlabelled"


def era_of(df: DataFrame) -> str:
    """The report era of a long breakdown table, told by its columns."""
    return ACTIVITY if "parent_organisation" in df.columns else SUPPLEMENTARY


def conform_schema(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Project either era onto the seven common columns (plus ``sheet`` when present)."""
    if mapping is None:
        mapping = ACTIVITY_COLUMNS if era_of(df) == ACTIVITY else SUPPLEMENTARY_COLUMNS
    cols = [F.col("sheet")] if "sheet" in df.columns else []
    cols += [F.col(src).alias(dst) for src, dst in mapping.items()]
    return df.select(*cols)


def sheet_dimension(sheet: Column, source_report: str) -> Column:
    """Dimension of a sheet in one era, NULL for unmapped sheets (an in-memory map lookup)."""
    pairs = [F.lit(x) for kv in ERA_SHEETS[source_report].items() for x in kv]
    return F.element_at(F.create_map(*pairs), sheet)


def load_breakdown(df: DataFrame, source_report: str | None = None) -> DataFrame:
    """One era's mapped sheets as merged long rows: dimension, era, basis, common columns,
    normalised metric and the value text.

    The table is scanned once for all its sheets; the sheet filter is an ``IN`` list
    that reaches the Parquet scan.
    """
    era = source_report or era_of(df)
    sheets = ERA_SHEETS[era]
    kept = df.filter(F.col("sheet").isin(*sheets))
    conformed = conform_schema(kept, ACTIVITY_COLUMNS if era == ACTIVITY else SUPPLEMENTARY_COLUMNS)
    return conformed.select(
        sheet_dimension(F.col("sheet"), era).alias("dimension"),
        F.lit(era).alias("source_report"),
        classify_basis("sheet").alias("basis"),
        "period_label",
        "report_date",
        "org_region",
        "org_name",
        "org_code",
        normalize_label("metric").alias("metric"),
        "value",
    )


def union_eras(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def breakdown_cells(supplementary: DataFrame, activity: DataFrame) -> DataFrame:
    """All mapped breakdown sheets of both eras as one long table."""
    return union_eras([load_breakdown(supplementary, SUPPLEMENTARY), load_breakdown(activity, ACTIVITY)])


def labelled(metric: str = "metric") -> Column:
    """The metric label, with one name for cells that have none."""
    return F.when(F.col(metric).isNull() | (F.col(metric) == ""), F.lit(UNLABELLED)).otherwise(F.col(metric))


def pivot_labels(long_df: DataFrame, metric: str = "metric", ids: Sequence[str] = ()) -> list[str]:
    """The distinct labels to pivot on, sorted: the label domain of a report, never the data itself."""
    labels = sorted(r[0] for r in long_df.select(labelled(metric)).distinct().collect())
    clash = set(labels) & set(ids)
    if clash:
        raise ValueError(f"labels clash with key columns: {sorted(clash)}")
    return labels


def pivot_metrics(long_df: DataFrame, ids: Sequence[str] = PIVOT_KEY, metrics: Sequence[str] | None = None,
                  metric: str = "metric", value: str = "value") -> DataFrame:
    """Long to wide: one row per key, one double column per metric label.

    Values are parsed first (suppressed cells become NULL) so that the pivot aggregates
    numbers; a cell reported twice takes the larger value, which is the same as any
    other choice when cells are unique.  Missing cells are NULL; cells without a label have a
    column of their own.
    """
    labels = list(metrics) if metrics is not None else pivot_labels(long_df, metric, ids)
    parsed = long_df.select(*ids, labelled(metric).alias(metric), parse_number(value).alias("_v"))
    return parsed.groupBy(*ids).pivot(metric, labels).agg(F.max("_v"))


def melt_metrics(df: DataFrame, ids: Sequence[str], measures: Sequence[str], metric: str = "metric",
                 value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and measure, value as double (NULLs kept)."""
    types = dict(df.dtypes)
    typed = df.select(*ids, *[(parse_number(m) if types[m] == "string" else F.col(m).cast("double")).alias(m)
                              for m in measures])
    return typed.unpivot(list(ids), list(measures), metric, value)
