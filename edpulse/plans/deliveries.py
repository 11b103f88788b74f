"""Taking in reports as publishers deliver them: as CSV files, and month by month."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.values import parse_number
from edpulse.operators.clean import clean_table
from edpulse.operators.quality import column_profile
from edpulse.operators.reshape import breakdown_cells, union_eras
from edpulse.sources.layout import CLEANED, RAW, Layout
from edpulse.sources.tables import INGESTED_AT, REPORT_DATASETS, SOURCE_FILE, add_lineage, infer_types, read_csv, write_table

# Merged breakdown cells, one folder per period.
PERIOD_CELLS_TABLE = "ecds_cells_by_period"


def csv_batch_ingest(spark: SparkSession, csv_dir: str, root: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Land the six reports from ``<csv_dir>/<report>``, each a CSV file or a folder of them, replacing any earlier load.

    Returns one row per table and source column: the kind of its values, how many there are and how many differ.
    """
    layout = Layout.for_source(spark, csv_dir, root)
    profiles = []
    for source, name in REPORT_DATASETS.items():
        landed = write_table(add_lineage(infer_types(read_csv(spark, f"{csv_dir.rstrip('/')}/{source}")), at=at), layout, RAW, name)
        profile = column_profile(landed.drop(SOURCE_FILE, INGESTED_AT))
        profiles.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return union_eras(profiles)


def period_folder(layout: Layout, period_label: str | None) -> str:
    """Where the cells of one period lie.  A digest of the label names the folder, as labels may hold any character."""
    key = "none" if period_label is None else "p" + hashlib.sha256(period_label.encode("utf-8")).hexdigest()[:32]
    return f"{layout.path(CLEANED, PERIOD_CELLS_TABLE)}/period={key}"


def refresh_period(supplementary: DataFrame, activity: DataFrame, period_label: str | None, layout: Layout) -> None:
    """Clean and merge one period's breakdown reports and store them in place of what the period had.

    Both tables hold rows of that period only.  Files of other periods are not touched, and a period
    without any mapped sheet is stored as an empty table, so that a corrected delivery can also empty it.
    """
    cells = breakdown_cells(clean_table(supplementary), clean_table(activity))
    cells.write.mode("overwrite").parquet(period_folder(layout, period_label))


def stored_cells(spark: SparkSession, layout: Layout) -> DataFrame:
    """The merged breakdown cells of all periods stored so far."""
    return spark.read.parquet(layout.path(CLEANED, PERIOD_CELLS_TABLE)).drop("period")


def period_report(supplementary: DataFrame, activity: DataFrame, stored: DataFrame) -> DataFrame:
    """Per period: rows delivered, rows stored, and the sum of the stored values that are numbers."""
    delivered = (supplementary.select("period_label").unionByName(activity.select("period_label"))
                 .groupBy("period_label").agg(F.count(F.lit(1)).alias("delivered_rows")))
    kept = stored.groupBy(F.col("period_label").alias("stored_label")).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.sum(parse_number("value")).alias("total_value"))
    return (delivered.join(kept, F.col("period_label").eqNullSafe(F.col("stored_label")), "left")
            .select("period_label", "delivered_rows", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "total_value"))
