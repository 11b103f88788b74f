"""Named report queries over a folder of raw tables.

Each public function takes ``(spark, source_dir)`` (plus optional keyword
arguments) and returns a DataFrame.  Queries that define a layer table write it
(external Parquet, registered in the catalog, fully replaced on each run) and
return it read back; the others return a lazy plan.  The layer root defaults to
a per-source folder under the session's shared root (see ``Layout``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.dates import repair_date
from edpulse.functions.values import parse_number
from edpulse.operators import clean as C
from edpulse.operators import kpis as K
from edpulse.operators import quality as Q
from edpulse.operators import ranking as R
from edpulse.operators import reshape as S
from edpulse.sources.layout import CLEANED, REPORTING_V1, REPORTING_V2, Layout
from edpulse.sources.tables import (FEED_TABLE, INGESTED_AT, REPORT_DATASETS, SOURCE_FILE, read_landed,
                                    read_source, table_counts, write_table)

MONTHLY = "ae_monthly_returns"
PROVIDERS = "ae_provider_returns"
GROWTH = "nel_growth_returns"
SUPPLEMENTARY_CELLS = "supplementary_cells"
ACTIVITY_CELLS = "activity_cells"
PERFORMANCE_CELLS = "performance_cells"

# Dashboard parameters.
MIN_VOLUME = 50000
TOP_N = 10
SLICE_DATES = ("2024-01-01", "2024-12-31")
SLICE_REGION = "Midshire"
MIX_BREAKDOWN = "age"

# Measures of the monthly summary, in table order, for the long form.
MONTHLY_MEASURES = (
    "a_e_attendances_type_1", "a_e_attendances_type_2", "a_e_attendances_other_departments",
    "attendances_over_4_hrs_all_types", "within_4_hrs_all_types", "within_4_hrs_all_types_1",
    "waits_4_12_hrs_from_decision_to_admit", "waits_12_hrs_from_decision_to_admit",
    "emergency_admissions_via_a_e", "patients_over_12_hrs_in_department",
)


def _layout(spark: SparkSession, source_dir: str, root: str | None) -> Layout:
    return Layout.for_source(spark, source_dir, root)


def clean_report(landed: DataFrame, table: str) -> DataFrame:
    """The cleaning step of one landed report; the monthly summary also loses its footers."""
    return C.clean_table(landed, total_col="org_code" if table == MONTHLY else None)


def cleaned(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A report as the cleaned layer holds it, computed lazily from the raw table."""
    return clean_report(read_landed(spark, source_dir, table), table)


def merged_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both eras' mapped breakdown sheets as one long table (see ``reshape.breakdown_cells``)."""
    return S.breakdown_cells(cleaned(spark, source_dir, SUPPLEMENTARY_CELLS), cleaned(spark, source_dir, ACTIVITY_CELLS))


def _clean_and_write(spark, source_dir, table, root):
    return write_table(cleaned(spark, source_dir, table), _layout(spark, source_dir, root), CLEANED,
                       REPORT_DATASETS[table])


# --- cleaned layer ---------------------------------------------------------------------------

def silver_monthly_returns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned monthly summary: snake_case headers, lenient dates, exact duplicates removed,
    footers and rows without an organisation code dropped."""
    return _clean_and_write(spark, source_dir, MONTHLY, root)


def silver_provider_returns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned provider returns: names kept, lineage renamed, exact duplicates removed."""
    return _clean_and_write(spark, source_dir, PROVIDERS, root)


def silver_growth_returns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned growth returns: names kept, lineage renamed, exact duplicates removed."""
    return _clean_and_write(spark, source_dir, GROWTH, root)


def silver_supplementary_cells(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned older-era long report: lenient dates, exact duplicates removed, values as text."""
    return _clean_and_write(spark, source_dir, SUPPLEMENTARY_CELLS, root)


def silver_activity_cells(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned newer-era long report: lenient dates, exact duplicates removed, values as text."""
    return _clean_and_write(spark, source_dir, ACTIVITY_CELLS, root)


def silver_performance_cells(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned long performance report: lenient dates, exact duplicates removed, values as text."""
    return _clean_and_write(spark, source_dir, PERFORMANCE_CELLS, root)


# --- first reporting generation --------------------------------------------------------------

def promoted_growth_rates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The cleaned growth returns copied unchanged to the first-generation reporting layer."""
    return write_table(cleaned(spark, source_dir, GROWTH), _layout(spark, source_dir, root), REPORTING_V1,
                       "nel_ytd_growth_rates")


def promoted_performance_cells(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The cleaned long performance report copied unchanged (not pivoted) to the first generation."""
    return write_table(cleaned(spark, source_dir, PERFORMANCE_CELLS), _layout(spark, source_dir, root),
                       REPORTING_V1, "ecds_performance")


def national_monthly_trend(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every numeric column of the cleaned monthly summary summed per report date."""
    trend = K.monthly_trend(cleaned(spark, source_dir, MONTHLY))
    return write_table(trend, _layout(spark, source_dir, root), REPORTING_V1, "national_monthly_trend")


def trust_kpis_monthly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Provider returns of monthly periods (exact match on the period type)."""
    part = C.split_by_period(cleaned(spark, source_dir, PROVIDERS))["Monthly"]
    return write_table(part, _layout(spark, source_dir, root), REPORTING_V1, "trust_kpis_monthly")


def trust_kpis_quarterly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Provider returns of quarterly periods (exact match on the period type)."""
    part = C.split_by_period(cleaned(spark, source_dir, PROVIDERS))["Quarterly"]
    return write_table(part, _layout(spark, source_dir, root), REPORTING_V1, "trust_kpis_quarterly")


def breakdown_cells_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 23 breakdown sources of both eras as one long table tagged with dimension,
    source report and basis, metric labels normalised."""
    return merged_cells(spark, source_dir)


def breakdown_wide(merged: DataFrame, dimension: str) -> DataFrame:
    """One dimension of the merged cells as a wide table: one row per pivot key, one
    column per normalised label."""
    return S.pivot_metrics(merged.where(F.col("dimension") == F.lit(dimension)))


def _wide(spark, source_dir, dimension, table, root):
    wide = breakdown_wide(merged_cells(spark, source_dir), dimension)
    return write_table(wide, _layout(spark, source_dir, root), REPORTING_V1, table)


def ecds_org_summary_wide(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Organisation summary of both eras as one wide table."""
    return _wide(spark, source_dir, "org_summary", "ecds_org_summary", root)


def ecds_age_breakdown(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Age breakdown of both eras and all bases as one wide table."""
    return _wide(spark, source_dir, "age", "ecds_age_breakdown", root)


def ecds_gender_breakdown(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Gender breakdown of both eras and all bases as one wide table."""
    return _wide(spark, source_dir, "gender", "ecds_gender_breakdown", root)


def ecds_ethnicity_breakdown(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Ethnicity breakdown of both eras and all bases as one wide table."""
    return _wide(spark, source_dir, "ethnicity", "ecds_ethnicity_breakdown", root)


def ecds_chief_complaint_breakdown(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Chief-complaint breakdown of both eras and all bases as one wide table."""
    return _wide(spark, source_dir, "chief_complaint", "ecds_chief_complaint_breakdown", root)


def ecds_frailty_breakdown(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Frailty-score breakdown of both eras and all bases as one wide table."""
    return _wide(spark, source_dir, "frailty", "ecds_frailty_breakdown", root)


# --- current reporting generation ------------------------------------------------------------

def national_monthly_trend_v2(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """National monthly totals including the two suppressed waits columns, parsed before summing."""
    trend = K.monthly_trend(cleaned(spark, source_dir, MONTHLY), parse=K.WAITS_COLUMNS)
    return write_table(trend, _layout(spark, source_dir, root), REPORTING_V2, "national_monthly_trend")


def national_yearly_trend(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Attendances, 4-hour breaches and breach share per calendar year (a ratio of sums)."""
    trend = K.yearly_trend(cleaned(spark, source_dir, MONTHLY))
    return write_table(trend, _layout(spark, source_dir, root), REPORTING_V2, "national_yearly_trend")


def national_fiscal_year_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the yearly trend, with April-to-March years labelled by their starting year."""
    return K.yearly_trend(cleaned(spark, source_dir, MONTHLY), year_start_month=4, year_col="fiscal_year")


def performance_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider returns ranked per period with the change since the previous period (lazy)."""
    return R.performance_ranking(cleaned(spark, source_dir, PROVIDERS))


def trust_performance_ranking(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Providers ranked within each period by 4-hour share, with each provider's change
    since its previous period of the same type."""
    return write_table(performance_ranking(spark, source_dir), _layout(spark, source_dir, root), REPORTING_V2,
                       "trust_performance_ranking")


def regional_summary(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per region over monthly returns: attendances, unweighted mean 4-hour share, providers."""
    summary = K.regional_summary(K.monthly_rows(cleaned(spark, source_dir, PROVIDERS)))
    return write_table(summary, _layout(spark, source_dir, root), REPORTING_V2, "regional_summary")


def provider_growth_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider growth rows with their region's mean growth (lazy)."""
    growth = cleaned(spark, source_dir, GROWTH)
    return R.regional_benchmark(growth.where(F.col("org_type") == F.lit("Provider")))


def growth_regional_benchmark(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every provider growth row with its region's mean year-to-date growth as a benchmark."""
    return write_table(provider_growth_benchmark(spark, source_dir), _layout(spark, source_dir, root),
                       REPORTING_V2, "nel_ytd_growth_rates")


def ecds_demographic_summary(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Sum, mean and count per breakdown type and category over both eras and all bases."""
    return write_table(K.demographic_summary(merged_cells(spark, source_dir)), _layout(spark, source_dir, root),
                       REPORTING_V2, "ecds_demographic_summary")


def ecds_demographic_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breakdown totals per type, category and report date, to follow the mix over time."""
    return K.demographic_summary(merged_cells(spark, source_dir), by=("report_date",))


def ecds_org_lifetime_summary(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per organisation and summary metric over all periods: sum, mean, periods reported."""
    return write_table(K.org_lifetime_summary(merged_cells(spark, source_dir)), _layout(spark, source_dir, root),
                       REPORTING_V2, "ecds_org_summary")


def ecds_metric_spread(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per performance metric and period: mean, minimum, maximum and organisations reporting."""
    spread = K.metric_spread(cleaned(spark, source_dir, PERFORMANCE_CELLS))
    return write_table(spread, _layout(spark, source_dir, root), REPORTING_V2, "ecds_performance")


def ecds_metric_spread_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per performance metric over all periods: mean, minimum, maximum, organisations reporting."""
    return K.metric_spread(cleaned(spark, source_dir, PERFORMANCE_CELLS), by=("metric",))


# --- dashboard figures -----------------------------------------------------------------------

def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: total attendances, providers tracked, share over 4 hours, mean
    period-over-period change and total 12-hour waits."""
    providers = cleaned(spark, source_dir, PROVIDERS)
    return K.headline_kpis(cleaned(spark, source_dir, MONTHLY), providers, R.performance_ranking(providers))


def performance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: national share seen within 4 hours, 12-hour waits and the 95% target."""
    return K.performance_trend(cleaned(spark, source_dir, MONTHLY))


def scorecard(spark: SparkSession, source_dir: str, min_volume: int = MIN_VOLUME) -> DataFrame:
    return K.provider_scorecard(K.monthly_rows(cleaned(spark, source_dir, PROVIDERS)), min_volume)


def provider_scorecard(spark: SparkSession, source_dir: str, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Whole-period 4-hour score and RAG status per provider above an attendance threshold."""
    return scorecard(spark, source_dir, min_volume)


def bottom_performers(spark: SparkSession, source_dir: str, min_volume: int = MIN_VOLUME, n: int = TOP_N) -> DataFrame:
    """The worst-scoring providers above the attendance threshold, with their status."""
    return R.bottom_performers(scorecard(spark, source_dir, min_volume), n)


def top_improvers(spark: SparkSession, source_dir: str, n: int = TOP_N) -> DataFrame:
    """Providers with the largest mean month-over-month gain, labelled improving, flat or declining."""
    return R.top_improvers(performance_ranking(spark, source_dir), n)


def above_benchmark_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider growth rows growing faster than their region's mean."""
    return R.above_benchmark(provider_growth_benchmark(spark, source_dir))


def provider_volume_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider: total attendances against mean 4-hour share (no threshold)."""
    return K.provider_volume_performance(K.monthly_rows(cleaned(spark, source_dir, PROVIDERS)))


def provider_rag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, how many monthly provider returns are red, amber or green."""
    return K.rag_counts(K.monthly_rows(cleaned(spark, source_dir, PROVIDERS)))


def demographic_mix(spark: SparkSession, source_dir: str, breakdown_type: str = MIX_BREAKDOWN) -> DataFrame:
    """Attendances per category of one breakdown, largest first."""
    return K.demographic_mix(K.demographic_summary(merged_cells(spark, source_dir)), breakdown_type)


def slice_provider_rows(spark: SparkSession, source_dir: str, date_range: tuple[str, str] = SLICE_DATES,
                        region: str = SLICE_REGION, period_type: str = "Monthly") -> DataFrame:
    """Provider returns narrowed by date range, region and period type, as dashboard filters do.

    The filter is applied to the landed rows before cleaning, which gives the same rows
    (exact deduplication commutes with a row filter, and cleaning leaves these columns
    unchanged) and lets the conditions reach the Parquet scan.
    """
    landed = C.slice_rows(read_landed(spark, source_dir, PROVIDERS), date_range, region=region,
                          period_type=period_type)
    return clean_report(landed, PROVIDERS)


# --- source reshaping and data quality -------------------------------------------------------

def drop_repeated_headers(spark: SparkSession, source_dir: str, table: str = SUPPLEMENTARY_CELLS) -> DataFrame:
    """A raw long report without the data rows that repeat its header."""
    return C.drop_repeated_headers(read_source(spark, source_dir, table))


def parse_suppressed_values(spark: SparkSession, source_dir: str, table: str = PERFORMANCE_CELLS) -> DataFrame:
    """Raw cells with the value parsed: NULL for suppressed text, and a zero-filled form."""
    raw = read_source(spark, source_dir, table)
    return raw.withColumns({"value_num": parse_number("value"),
                            "value_zero": F.coalesce(parse_number("value"), F.lit(0.0))})


def repair_report_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct report-date text of the text-dated reports, repaired by ordered formats,
    and whether it stays unparsed."""
    texts = None
    for table in (MONTHLY, SUPPLEMENTARY_CELLS, ACTIVITY_CELLS, PERFORMANCE_CELLS):
        part = read_source(spark, source_dir, table).select(F.col("report_date").cast("string").alias("raw_text"))
        texts = part if texts is None else texts.unionByName(part)
    distinct = texts.distinct()
    repaired = repair_date("raw_text")
    return distinct.select("raw_text", repaired.alias("repaired_date"),
                           (F.col("raw_text").isNotNull() & repaired.isNull()).alias("unparsed"))


def melt_monthly_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned monthly summary in long form: one row per provider, month and measure."""
    return S.melt_metrics(cleaned(spark, source_dir, MONTHLY), ("report_date", "org_code"), MONTHLY_MEASURES)


def _eras(spark, source_dir):
    return {S.SUPPLEMENTARY: read_source(spark, source_dir, SUPPLEMENTARY_CELLS),
            S.ACTIVITY: read_source(spark, source_dir, ACTIVITY_CELLS)}


def metric_label_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """How raw metric labels of both eras normalise."""
    return Q.metric_label_map(_eras(spark, source_dir))


def sheet_basis_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sheet of both eras with its basis and mapped dimension."""
    return Q.sheet_basis_map(_eras(spark, source_dir))


def duplicate_pivot_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breakdown cells mapping to more than one row under the wide-table key."""
    return Q.duplicate_pivot_cells(merged_cells(spark, source_dir))


def suppression_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value classes (numeric, star, dash, empty, NULL, other) per long report."""
    tables = {t: read_source(spark, source_dir, t) for t in (SUPPLEMENTARY_CELLS, ACTIVITY_CELLS, PERFORMANCE_CELLS)}
    return Q.suppression_profile(tables)


def report_date_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, readable and unreadable report dates per raw report table."""
    return Q.report_date_quality({t: read_source(spark, source_dir, t) for t in REPORT_DATASETS})


def era_overlap_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells reported under both report eras (empty when the eras do not overlap)."""
    return Q.era_overlap_cells(merged_cells(spark, source_dir))


def standardize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column name of the report tables (with lineage columns) and of the feed,
    mapped to its unique snake_case name."""
    columns = {t: read_source(spark, source_dir, t).columns + [SOURCE_FILE, INGESTED_AT] for t in REPORT_DATASETS}
    columns[FEED_TABLE] = read_source(spark, source_dir, FEED_TABLE).columns
    return Q.header_map(spark, columns)


def table_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of each raw table."""
    return table_counts({t: read_source(spark, source_dir, t) for t in (*REPORT_DATASETS, FEED_TABLE)})
