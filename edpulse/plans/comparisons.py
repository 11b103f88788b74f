"""Named queries that compare reports with each other, with their own past and across providers.

Like the other report queries they take ``(spark, source_dir)``; those that write tables also take ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.names import BASIS_TYPE_1_2
from edpulse.functions.values import parse_number, strip_ws
from edpulse.operators import returns as T
from edpulse.operators.reshape import BREAKDOWN_DIMENSIONS
from edpulse.plans import reports
from edpulse.plans.events import decode_event_payloads
from edpulse.sources.layout import REPORTING_V2, Layout
from edpulse.sources.tables import FEED_TABLE, REPORT_DATASETS, read_source, write_table

ORGANISATIONS = "organisation_reference"
# Columns that hold the code, name and region of an organisation in each table.
ORGANISATION_COLUMNS = {
    "ae_monthly_returns": ("org_code", "org_name", "parent_org"),
    "ae_provider_returns": ("org_code", "org_name", "region"),
    "nel_growth_returns": ("org_code", "org_name", "region"),
    "supplementary_cells": ("org_code", "org_name", "region"),
    "activity_cells": ("organisation_code", "organisation", "parent_organisation"),
    "performance_cells": ("org_code", None, None),
    FEED_TABLE: ("org_code", "org_name", None),
}


def _returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cleaned(spark, source_dir, reports.PROVIDERS)


def provider_period_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months and quarters that a provider did not report, or reported with different figures."""
    return T.period_coverage(_returns(spark, source_dir))


def quarterly_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each quarterly return against the sum of its monthly returns."""
    return T.quarterly_consistency(_returns(spark, source_dir))


def attendance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendances and breaches per provider and month in the two reports that should agree."""
    return T.attendance_reconciliation(reports.cleaned(spark, source_dir, reports.MONTHLY), _returns(spark, source_dir))


def long_waits_year_on_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """12-hour waits per provider and month against the same month a year before."""
    return T.year_on_year_waits(_returns(spark, source_dir))


def peer_learning_matches(spark: SparkSession, source_dir: str, min_volume: int = reports.MIN_VOLUME) -> DataFrame:
    """Every struggling provider with an improving one of similar size."""
    monthly = reports.performance_ranking(spark, source_dir).where("period_type = 'Monthly' AND org_code IS NOT NULL")
    changes = monthly.groupBy("org_code").agg(F.avg("period_change").alias("avg_change"))
    return T.peer_matches(reports.scorecard(spark, source_dir, min_volume), changes)


def provider_case_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's patient mix against the national mix, from the one basis that both report eras have."""
    cells = reports.merged_cells(spark, source_dir).where(
        F.col("dimension").isin(*BREAKDOWN_DIMENSIONS) & (F.col("basis") == BASIS_TYPE_1_2)
        & F.col("org_code").isNotNull() & F.col("metric").isNotNull())
    return T.case_mix(cells.select("org_code", F.col("dimension").alias("breakdown_type"), F.col("metric").alias("category"),
                                   parse_number("value").alias("attendances")))


def organisation_reference(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One row per organisation code over all reports and live events, written as a reporting table.

    Name and region are the ones that most rows give.  Rows are counted per distinct
    spelling in each table before anything else, so a hot organisation is a few rows after the first shuffle.
    """
    labels = None
    for table, (code, name, region) in ORGANISATION_COLUMNS.items():
        if table in REPORT_DATASETS:
            rows = read_source(spark, source_dir, table)
        else:
            rows = decode_event_payloads(spark, source_dir)
        if table == reports.GROWTH:
            rows = rows.where(~F.col("org_type").eqNullSafe("Region"))
        text = [strip_ws(c) if c else F.lit(None).cast("string") for c in (code, name, region)]
        part = rows.select(F.upper(text[0]).alias("org_code"), text[1].alias("name"), F.upper(text[2]).alias("region"))
        part = part.where(~F.col("org_code").isin("", "TOTAL", code.upper())).groupBy("org_code", "name", "region").count()
        part = part.withColumn("source", F.lit(table))
        labels = part if labels is None else labels.unionByName(part)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("label")) for c in ("name", "region", "source")]))
    votes = (labels.select("org_code", "count", pairs.alias("p")).groupBy("org_code", "p.kind", "p.label")
             .agg(F.sum("count").alias("votes")))

    def most_common(kind: str):
        counts = (F.col("kind") == kind) & (F.col("label") != "")
        return F.min(F.when(counts, F.struct(-F.col("votes"), "label")))["label"]

    reference = votes.groupBy("org_code").agg(
        most_common("name").alias("org_name"), most_common("region").alias("region"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "source", F.col("label")))).alias("sources"))
    return write_table(reference, Layout.for_source(spark, source_dir, root), REPORTING_V2, ORGANISATIONS)
