"""What organisations were called and where they belonged at any time, and reports joined with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edpulse.functions.dates import repair_date
from edpulse.functions.values import strip_ws
from edpulse.plans import reports
from edpulse.plans.comparisons import ORGANISATION_COLUMNS
from edpulse.sources.layout import REPORTING_V2, Layout
from edpulse.sources.tables import read_source, write_table

HISTORY = "organisation_history"
# Reports that give names and regions, with a date.
DATED_REPORTS = ("ae_monthly_returns", "ae_provider_returns", "nel_growth_returns", "supplementary_cells", "activity_cells")


def monthly_labels(rows: DataFrame) -> DataFrame:
    """Name and region per ``org_code`` and ``month``: each the one that most rows give, ties going to the first in order.

    ``rows`` has ``org_code, name, region, month``; blank and NULL labels don't count.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("label")) for c in ("name", "region")]))
    votes = rows.select("org_code", "month", pairs.alias("p")).groupBy("org_code", "month", "p.kind", "p.label").count()

    def most_common(kind: str) -> Column:
        return F.min(F.when((F.col("kind") == kind) & (F.col("label") != ""), F.struct(-F.col("count"), "label")))["label"]

    return votes.groupBy("org_code", "month").agg(most_common("name").alias("org_name"), most_common("region").alias("region"))


def validity_intervals(monthly: DataFrame) -> DataFrame:
    """One row per ``org_code`` and longest run of reported months with equal name and region.

    A month without a name takes that of the nearest earlier month with one, else of the nearest later one; the same
    for the region.  ``valid_to`` is exclusive and NULL for the last run.
    """
    # Rows are one per organisation and month here, so an organisation's window stays small.
    months = Window.partitionBy("org_code").orderBy("month")
    before, after = months.rowsBetween(Window.unboundedPreceding, 0), months.rowsBetween(0, Window.unboundedFollowing)
    filled = monthly.select("org_code", "month", *[
        F.coalesce(F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(after)).alias(c) for c in ("org_name", "region")])
    labels = F.struct("org_name", "region")
    starts = (filled.withColumn("same", F.lag(labels).over(months).eqNullSafe(labels)).where(~F.col("same"))
              .withColumnRenamed("month", "valid_from"))
    ends = F.lead("valid_from").over(Window.partitionBy("org_code").orderBy("valid_from"))
    return starts.select("org_code", "valid_from", ends.alias("valid_to"), "org_name", "region")


def organisation_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every organisation's name and region with the time they were valid, over all reports, written as a reporting table."""
    rows = None
    for table in DATED_REPORTS:
        code, name, region = ORGANISATION_COLUMNS[table]
        report = read_source(spark, source_dir, table)
        if table == reports.GROWTH:
            report = report.where(~F.col("org_type").eqNullSafe("Region"))
        part = report.select(F.upper(strip_ws(code)).alias("org_code"), strip_ws(name).alias("name"), F.upper(strip_ws(region)).alias("region"),
                             F.trunc(repair_date("report_date"), "month").alias("month"))
        part = part.where(~F.col("org_code").isin("", "TOTAL", code.upper()) & F.col("month").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    history = validity_intervals(monthly_labels(rows))
    return write_table(history, Layout.for_source(spark, source_dir, root), REPORTING_V2, HISTORY)


def with_organisations(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` with the name and region valid on their ``report_date``, NULL where the history has none.

    Case and outer spaces of ``org_code`` don't matter.  An organisation has one interval at most for a date, so no row is repeated.
    """
    valid = history.select(F.col("org_code").alias("_code"), "valid_from", "valid_to", "org_name", "region")
    on_date = ((F.upper(strip_ws("org_code")) == F.col("_code")) & (F.col("report_date") >= F.col("valid_from"))
               & (F.col("valid_to").isNull() | (F.col("report_date") < F.col("valid_to"))))
    return rows.join(valid, on_date, "left").drop("_code", "valid_from", "valid_to")


def performance_with_organisations(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The long performance report with each organisation's name and region at the time."""
    cells = reports.cleaned(spark, source_dir, reports.PERFORMANCE_CELLS).select("sheet", "org_code", "report_date", "metric", "value")
    return with_organisations(cells, organisation_history(spark, source_dir, root))
