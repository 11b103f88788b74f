"""The batch refresh: raw landing, cleaning and the two reporting generations.

Each stage reads the layer the previous stage wrote, so stages are separated by
written tables (which also cuts the plan lineage), and a failed stage raises
before any later stage starts, leaving later tables as they were.  Every table
is external Parquet in its own folder, registered in its layer's catalog
schema; Spark's overwrite replaces the files of that folder only, never a
layer root or another table's folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.operators import clean as C
from edpulse.operators import kpis as K
from edpulse.operators import ranking as R
from edpulse.operators import reshape as S
from edpulse.operators.quality import failed_checks
from edpulse.plans.reports import breakdown_wide, clean_report
from edpulse.sources.layout import ACCEPTED, CLEANED, QUARANTINE, RAW, REPORTING_V1, REPORTING_V2, Layout
from edpulse.sources.tables import REPORT_DATASETS, read_landed, read_layer, table_counts, write_table

# Reporting tables of each generation, in build order.
REPORTING_V1_TABLES = (
    "national_monthly_trend", "trust_kpis_monthly", "trust_kpis_quarterly", "nel_ytd_growth_rates",
    "ecds_performance", "ecds_org_summary", "ecds_age_breakdown", "ecds_gender_breakdown",
    "ecds_ethnicity_breakdown", "ecds_chief_complaint_breakdown", "ecds_frailty_breakdown",
)
REPORTING_V2_TABLES = (
    "national_monthly_trend", "national_yearly_trend", "trust_performance_ranking", "regional_summary",
    "nel_ytd_growth_rates", "ecds_demographic_summary", "ecds_org_summary", "ecds_performance",
)
# Wide v1 table of each merged-cell dimension.
WIDE_TABLES = {
    "org_summary": "ecds_org_summary",
    "age": "ecds_age_breakdown",
    "gender": "ecds_gender_breakdown",
    "ethnicity": "ecds_ethnicity_breakdown",
    "chief_complaint": "ecds_chief_complaint_breakdown",
    "frailty": "ecds_frailty_breakdown",
}
# Intermediate long table of merged breakdown cells, partitioned by dimension so that
# each wide table reads only its own partition.
MERGED_CELLS_TABLE = "ecds_breakdown_cells"


def bronze_batch_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                        at: dt.datetime | None = None) -> DataFrame:
    """Land the six raw report tables unchanged with ``_source_file`` and ``_ingested_at``,
    replacing any earlier load; one row per landed table with its row and column counts."""
    layout = Layout.for_source(spark, source_dir, root)
    written = {}
    for source, name in REPORT_DATASETS.items():
        written[name] = write_table(read_landed(spark, source_dir, source, at=at), layout, RAW, name)
    return table_counts(written)


def report_quality_gate(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the six reports, then part each into accepted rows, which cleaning can read, and
    quarantined rows with the names of the checks they fail (``failed_checks``).

    Returns one row per table and check with the rows checked and failed.  The landed tables stay as they are.
    """
    layout = Layout.for_source(spark, source_dir, root)
    bronze_batch_ingest(spark, source_dir, root)
    report = None
    for name in REPORT_DATASETS.values():
        landed = read_layer(spark, layout, RAW, name)
        judged = landed.withColumn("failed_checks", failed_checks(landed))
        passed = F.size("failed_checks") == 0
        write_table(judged.where(passed).drop("failed_checks"), layout, ACCEPTED, name)
        write_table(judged.where(~passed), layout, QUARANTINE, name)
        checks = ["date", "code"] + (["value"] if "value" in landed.columns else [])
        counts = judged.agg(F.count(F.lit(1)).alias("checked_rows"), F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.count_if(F.array_contains("failed_checks", c)).alias("failed_rows"))
            for c in checks]).alias("checks"))
        rows = counts.select(F.lit(name).alias("table_name"), "checked_rows", F.inline("checks")).select(
            "table_name", "check_name", "checked_rows", "failed_rows")
        report = rows if report is None else report.unionByName(rows)
    return report


def silver_batch_clean(spark: SparkSession, source_dir: str, root: str | None = None, land: bool = True,
                       layer: str = RAW) -> DataFrame:
    """Clean the six landed tables into the cleaned layer; counts per table.

    With ``land=True`` the raw layer is refreshed first, so the job runs on its own.  After
    ``report_quality_gate``, pass ``land=False, layer="accepted"`` to clean accepted rows only.
    """
    layout = Layout.for_source(spark, source_dir, root)
    if land:
        bronze_batch_ingest(spark, source_dir, root)
    written = {}
    for source, name in REPORT_DATASETS.items():
        raw = read_layer(spark, layout, layer, name)
        written[name] = write_table(clean_report(raw, source), layout, CLEANED, name)
    return table_counts(written)


def _cleaned(spark: SparkSession, layout: Layout, source: str) -> DataFrame:
    return read_layer(spark, layout, CLEANED, REPORT_DATASETS[source])


def _merged(spark: SparkSession, layout: Layout) -> DataFrame:
    """Merged breakdown cells of the cleaned layer, written once and read back per dimension."""
    merged = S.breakdown_cells(_cleaned(spark, layout, "supplementary_cells"), _cleaned(spark, layout, "activity_cells"))
    return write_table(merged, layout, CLEANED, MERGED_CELLS_TABLE, partition_by=("dimension",))


def gold_v1_build(spark: SparkSession, source_dir: str, root: str | None = None, refresh_inputs: bool = True) -> DataFrame:
    """Build the eleven first-generation reporting tables from the cleaned layer, each fully
    replaced; one row per table with its row count."""
    layout = Layout.for_source(spark, source_dir, root)
    if refresh_inputs:
        silver_batch_clean(spark, source_dir, root)
    monthly = _cleaned(spark, layout, "ae_monthly_returns")
    providers = _cleaned(spark, layout, "ae_provider_returns")
    periods = C.split_by_period(providers)
    tables = {
        "national_monthly_trend": K.monthly_trend(monthly),
        "trust_kpis_monthly": periods["Monthly"],
        "trust_kpis_quarterly": periods["Quarterly"],
        "nel_ytd_growth_rates": _cleaned(spark, layout, "nel_growth_returns"),
        "ecds_performance": _cleaned(spark, layout, "performance_cells"),
    }
    merged = _merged(spark, layout)
    for dimension, name in WIDE_TABLES.items():
        tables[name] = breakdown_wide(merged, dimension)
    written = {name: write_table(tables[name], layout, REPORTING_V1, name) for name in REPORTING_V1_TABLES}
    return table_counts(written, with_columns=False)


def gold_v2_build(spark: SparkSession, source_dir: str, root: str | None = None, refresh_inputs: bool = True) -> DataFrame:
    """Rebuild the eight current reporting tables as external Parquet from the cleaned layer.

    Each table's own folder is replaced by Spark's overwrite; folders of other tables and
    the layer root are never touched.  One row per table with its row count.
    """
    layout = Layout.for_source(spark, source_dir, root)
    if refresh_inputs:
        silver_batch_clean(spark, source_dir, root)
    monthly = _cleaned(spark, layout, "ae_monthly_returns")
    providers = _cleaned(spark, layout, "ae_provider_returns")
    growth = _cleaned(spark, layout, "nel_growth_returns")
    merged = _merged(spark, layout)
    tables = {
        "national_monthly_trend": K.monthly_trend(monthly, parse=K.WAITS_COLUMNS),
        "national_yearly_trend": K.yearly_trend(monthly),
        "trust_performance_ranking": R.performance_ranking(providers),
        "regional_summary": K.regional_summary(K.monthly_rows(providers)),
        "nel_ytd_growth_rates": R.regional_benchmark(growth.where(F.col("org_type") == F.lit("Provider"))),
        "ecds_demographic_summary": K.demographic_summary(merged),
        "ecds_org_summary": K.org_lifetime_summary(merged),
        "ecds_performance": K.metric_spread(_cleaned(spark, layout, "performance_cells")),
    }
    written = {name: write_table(tables[name], layout, REPORTING_V2, name) for name in REPORTING_V2_TABLES}
    return table_counts(written, with_columns=False)


def _with_layer(counts: DataFrame, layer: str) -> DataFrame:
    return counts.select(F.lit(layer).alias("layer"), "table_name", "row_count")


def full_batch_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Raw landing, cleaning, then the current and the first reporting generation, in that
    order; the first failing stage stops the run.  One row per table written."""
    raw = bronze_batch_ingest(spark, source_dir, root)
    cleaned = silver_batch_clean(spark, source_dir, root, land=False)
    v2 = gold_v2_build(spark, source_dir, root, refresh_inputs=False)
    v1 = gold_v1_build(spark, source_dir, root, refresh_inputs=False)
    return (_with_layer(raw, RAW).unionByName(_with_layer(cleaned, CLEANED))
            .unionByName(_with_layer(v1, REPORTING_V1)).unionByName(_with_layer(v2, REPORTING_V2)))
