"""Totals of the provider returns at every level, corrected month by month, and each provider's trend behind the seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.operators import totals as T
from edpulse.plans import reports
from edpulse.sources.layout import REPORTING_V2, Layout

LEDGER = "regional_month_totals"


def months_with_regions(returns: DataFrame) -> DataFrame:
    """Provider months with the region of their provider."""
    return T.provider_months(returns).join(T.provider_regions(returns), "org_code")


def attendance_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendances and 4-hour breaches for the nation, each region and each provider, in total and per month."""
    return T.subtotals(months_with_regions(reports.cleaned(spark, source_dir, reports.PROVIDERS)))


def provider_seasonal_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's yearly trend in 4-hour performance once seasonal swings are taken out."""
    return T.seasonal_trend(T.provider_months(reports.cleaned(spark, source_dir, reports.PROVIDERS)))


def take_in_figures(delivered: DataFrame, layout: Layout) -> None:
    """Store new or corrected provider figures and adjust the regional totals of their months.

    ``delivered`` has ``org_code, month, region, attendances, over_4h``.  Folders of other months are neither read nor
    written.  Provider figures and totals of a month lie in one folder and are replaced together, so a run
    that stopped can be repeated.
    """
    spark, path = delivered.sparkSession, layout.path(REPORTING_V2, LEDGER)
    # An empty append makes the folder on the first run.
    spark.createDataFrame([], T.LEDGER_SCHEMA).write.mode("append").partitionBy("month").parquet(path)
    # One value per calendar month.
    months = [r.month for r in delivered.select("month").distinct().collect()]
    stored = spark.read.schema(T.LEDGER_SCHEMA).parquet(path).where(F.col("month").isin(months))
    (T.revised_ledger(stored, delivered).repartition("month").sortWithinPartitions("month", "level")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def regional_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored totals per region and month, and what corrections changed in them."""
    ledger = spark.read.schema(T.LEDGER_SCHEMA).parquet(layout.path(REPORTING_V2, LEDGER))
    return ledger.where(F.col("level") == T.REGION).select("region", "month", *T.TOTALS)
