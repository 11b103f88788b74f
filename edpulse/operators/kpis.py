"""Aggregations behind the reporting tables and dashboard figures.

All of them are hash aggregations with a map-side partial step, so a hot key
(one large provider, one busy month) is pre-aggregated in every task before
the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType)

from edpulse.functions.values import parse_number, percent_of, rag_status
from edpulse.operators.reshape import BREAKDOWN_DIMENSIONS

# The three attendance columns of the monthly summary and its 4-hour breach column.
ATTENDANCE_COLUMNS = ("a_e_attendances_type_1", "a_e_attendances_type_2", "a_e_attendances_other_departments")
BREACH_COLUMN = "attendances_over_4_hrs_all_types"
WAITS_COLUMNS = ("waits_4_12_hrs_from_decision_to_admit", "waits_12_hrs_from_decision_to_admit")
WAITS_12H_COLUMN = "waits_12_hrs_from_decision_to_admit"

# National 4-hour standard, in percent.
TARGET_PCT = 95.0

_SUMMABLE = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns, in table order (decimals and text are left out)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _SUMMABLE)]


def monthly_trend(df: DataFrame, by: str = "report_date", measures: Sequence[str] | None = None,
                  parse: Sequence[str] = ()) -> DataFrame:
    """Sum every numeric column per date under its own name, ordered by date.

    ``parse`` names text columns summed after ``parse_number`` (suppressed values add
    nothing).  Columns keep their table order; NULL dates form one group.
    """
    wanted = set(measures) if measures is not None else set(numeric_columns(df))
    wanted |= set(parse)
    aggs = []
    for c in df.columns:
        if c == by or c not in wanted:
            continue
        value = parse_number(c) if c in parse else F.col(c)
        aggs.append(F.sum(value).alias(c))
    return df.groupBy(by).agg(*aggs).orderBy(by)


def attendances_total(cols: Sequence[str] = ATTENDANCE_COLUMNS) -> Column:
    """Per-row attendances over several columns, NULL counted as 0."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def yearly_trend(df: DataFrame, date: str = "report_date", attendance_cols: Sequence[str] = ATTENDANCE_COLUMNS,
                 breaches: str = BREACH_COLUMN, year_start_month: int = 1, year_col: str = "year") -> DataFrame:
    """Attendances, breaches and breach share per year; the share is a ratio of the yearly sums.

    ``year_start_month=4`` gives April-to-March years labelled by the calendar year they
    start in.  Rows without a date are left out.
    """
    d = F.col(date)
    shifted = d if year_start_month == 1 else F.add_months(d, -(year_start_month - 1))
    rows = df.where(d.isNotNull()).select(
        F.year(shifted).alias(year_col),
        attendances_total(attendance_cols).alias("_att"),
        F.coalesce(F.col(breaches), F.lit(0)).alias("_br"),
    )
    out = rows.groupBy(year_col).agg(
        F.sum("_att").cast("bigint").alias("total_attendances"),
        F.sum("_br").cast("bigint").alias("over_4h"),
    )
    return out.withColumn("pct_over4hrs", percent_of("over_4h", "total_attendances")).orderBy(year_col)


def performance_trend(df: DataFrame, date: str = "report_date", target: float = TARGET_PCT) -> DataFrame:
    """Per month: attendances, share seen within 4 hours, 12-hour waits and the target line."""
    rows = df.where(F.col(date).isNotNull()).select(
        date,
        attendances_total().alias("_att"),
        F.coalesce(F.col(BREACH_COLUMN), F.lit(0)).alias("_br"),
        parse_number(WAITS_12H_COLUMN).alias("_w12"),
    )
    out = rows.groupBy(date).agg(
        F.sum("_att").cast("bigint").alias("attendances"),
        F.sum("_br").alias("_breaches"),
        F.sum("_w12").alias("waits_12h"),
    )
    return out.select(
        date,
        "attendances",
        percent_of(F.col("attendances") - F.col("_breaches"), F.col("attendances")).alias("pct_within_4h"),
        "waits_12h",
        F.lit(float(target)).alias("target"),
    ).orderBy(date)


def monthly_rows(df: DataFrame, col: str = "period_type", value: str = "Monthly") -> DataFrame:
    """Rows of one period type, matched exactly (summaries use monthly rows only, so no
    period is counted twice)."""
    return df.where(F.col(col) == F.lit(value))


def regional_summary(df: DataFrame, region: str = "region", org: str = "org_code",
                     volume: str = "attendances", pct: str = "pct_within_4h") -> DataFrame:
    """Per region: total attendances, unweighted mean 4-hour share and number of providers."""
    return df.groupBy(region).agg(
        F.sum(volume).alias("total_attendances"),
        F.avg(pct).alias("avg_pct_within_4h"),
        F.count_distinct(org).cast("bigint").alias("provider_count"),
    )


def provider_volume_performance(df: DataFrame, org: str = "org_code") -> DataFrame:
    """Per provider (NULL a group): total attendances, mean 4-hour share and number of returns."""
    return df.groupBy(org).agg(
        F.sum("attendances").alias("total_attendances"),
        F.avg("pct_within_4h").alias("avg_pct_within_4h"),
        F.count(F.lit(1)).alias("month_count"),
    )


def provider_scorecard(df: DataFrame, min_volume: int, org: str = "org_code") -> DataFrame:
    """Whole-period score (mean of period shares) and RAG status per provider with at least
    ``min_volume`` attendances; small units that trivially score 100% are left out."""
    per = df.where(F.col(org).isNotNull()).groupBy(org).agg(
        F.sum("attendances").alias("total_attendances"),
        F.avg("pct_within_4h").alias("score"),
        F.count(F.lit(1)).alias("month_count"),
    )
    return per.where(F.col("total_attendances") >= F.lit(min_volume)).select(
        org, "total_attendances", "score", rag_status("score").alias("rag_status"), "month_count"
    )


def rag_counts(df: DataFrame, date: str = "report_date", pct: str = "pct_within_4h") -> DataFrame:
    """Per date and RAG status (NULL a status), the number of rows."""
    return (df.where(F.col(date).isNotNull())
            .groupBy(date, rag_status(pct).alias("rag_status"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def value_stats(v: Column) -> list[Column]:
    """Sum, mean and count of the non-NULL parsed values."""
    return [F.sum(v).alias("total_value"), F.avg(v).alias("avg_value"), F.count(v).alias("cell_count")]


def demographic_summary(merged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum, mean and count of parsed values per breakdown type and category (plus ``by``),
    over both eras and all bases.  'All Types' sheets include 'Type 1 & 2' attendances,
    so totals can count a visit twice."""
    rows = merged.where(F.col("dimension").isin(*BREAKDOWN_DIMENSIONS)).select(
        F.col("dimension").alias("breakdown_type"), F.col("metric").alias("category"), *by,
        parse_number("value").alias("_v"),
    )
    v = F.col("_v")
    return rows.groupBy("breakdown_type", "category", *by).agg(*value_stats(v))


def org_lifetime_summary(merged: DataFrame) -> DataFrame:
    """Per organisation and summary metric over all periods: sum, mean and the number of
    distinct periods with a parsed value."""
    rows = merged.where(F.col("dimension") == "org_summary").select(
        "org_code", "metric", "report_date", parse_number("value").alias("_v"))
    v = F.col("_v")
    return rows.groupBy("org_code", "metric").agg(
        F.sum(v).alias("total_value"),
        F.avg(v).alias("avg_value"),
        F.count_distinct(F.when(v.isNotNull(), F.col("report_date"))).cast("bigint").alias("period_count"),
    )


def metric_spread(cells: DataFrame, by: Sequence[str] = ("metric", "report_date")) -> DataFrame:
    """Mean, minimum and maximum of parsed values across organisations per ``by`` group,
    and how many distinct organisations reported a parsed value."""
    rows = cells.select(*by, "org_code", parse_number("value").alias("_v"))
    v = F.col("_v")
    return rows.groupBy(*by).agg(
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count_distinct(F.when(v.isNotNull(), F.col("org_code"))).cast("bigint").alias("org_count"),
    )


def demographic_mix(summary: DataFrame, breakdown_type: str = "age") -> DataFrame:
    """Categories of one breakdown numbered from the largest total (NULL totals last,
    ties by category).  The window runs over the aggregated categories of one breakdown,
    a label domain, not over raw rows."""
    rows = summary.where(F.col("breakdown_type") == F.lit(breakdown_type)).select("category", "total_value")
    order = Window.orderBy(F.desc_nulls_last("total_value"), F.asc_nulls_first("category"))
    return rows.select(F.row_number().over(order).alias("position"), "category", "total_value")


def headline_kpis(monthly: DataFrame, providers: DataFrame, ranking: DataFrame) -> DataFrame:
    """One row of headline figures.

    Each source is reduced to one row by a global aggregate; the three rows are stacked
    and folded into one, so no join is needed.
    """
    m = monthly.agg(
        F.sum(attendances_total()).cast("bigint").alias("total_attendances"),
        F.sum(F.coalesce(F.col(BREACH_COLUMN), F.lit(0))).cast("bigint").alias("_breaches"),
        F.sum(parse_number(WAITS_12H_COLUMN)).alias("total_12h_waits"),
    )
    p = monthly_rows(providers).agg(F.count_distinct("org_code").cast("bigint").alias("providers_tracked"))
    r = monthly_rows(ranking).agg(F.avg("period_change").alias("avg_period_change"))
    stacked = m.unionByName(p, allowMissingColumns=True).unionByName(r, allowMissingColumns=True)
    one = stacked.agg(*[F.max(c).alias(c) for c in
                        ("total_attendances", "_breaches", "total_12h_waits", "providers_tracked", "avg_period_change")])
    return one.select(
        "total_attendances",
        "providers_tracked",
        percent_of("_breaches", "total_attendances").alias("pct_over_4h"),
        "avg_period_change",
        "total_12h_waits",
    )
