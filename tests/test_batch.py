"""The batch refresh: stage outputs, counts and reruns."""

import os

from pyspark.sql import functions as F

from edpulse.plans import batch, reports
from edpulse.operators.quality import failed_checks
from edpulse.operators.reshape import PIVOT_KEY


def test_full_refresh_counts_and_rerun(spark, data_dir, root):
    folder = os.path.join(data_dir, "odd")
    first = sorted(tuple(r) for r in batch.full_batch_refresh(spark, folder, root=root).collect())
    assert len(first) == 31
    layers = {}
    for layer, _, _ in first:
        layers[layer] = layers.get(layer, 0) + 1
    assert layers == {"raw": 6, "cleaned": 6, "reporting_v1": 11, "reporting_v2": 8}
    raw = {name: n for layer, name, n in first if layer == "raw"}
    assert raw["monthly_ae_summary"] == spark.read.parquet(f"{folder}/ae_monthly_returns.parquet").count()
    second = sorted(tuple(r) for r in batch.full_batch_refresh(spark, folder, root=root).collect())
    assert second == first


def test_wide_tables_have_one_row_per_pivot_key(spark, data_dir, root):
    folder = os.path.join(data_dir, "sf0.01")
    counts = {r.table_name: r.row_count for r in batch.gold_v1_build(spark, folder, root=root).collect()}
    merged = reports.breakdown_cells_merged(spark, folder)
    for dimension, table in batch.WIDE_TABLES.items():
        keys = merged.where(F.col("dimension") == dimension).select(*PIVOT_KEY).distinct().count()
        assert counts[table] == keys


def test_cleaned_tables_match_the_silver_queries(spark, data_dir, root):
    folder = os.path.join(data_dir, "odd")
    counts = {r.table_name: r.row_count for r in batch.silver_batch_clean(spark, folder, root=root).collect()}
    assert counts["monthly_ae_summary"] == reports.silver_monthly_returns(spark, folder, root=root).count()
    assert counts["ecds_supplementary"] == reports.silver_supplementary_cells(spark, folder, root=root).count()


def test_melt_then_pivot_restores_numeric_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    melted = reports.melt_monthly_returns(spark, folder).where(F.col("value").isNotNull())
    back = (melted.groupBy("report_date", "org_code").pivot("metric", ["a_e_attendances_type_1"])
            .agg(F.first("value")).withColumnRenamed("a_e_attendances_type_1", "restored"))
    silver = reports.cleaned(spark, folder, "ae_monthly_returns").where(F.col("a_e_attendances_type_1").isNotNull())
    joined = back.join(silver, ["report_date", "org_code"])
    assert joined.count() > 0
    assert joined.where(F.col("a_e_attendances_type_1").cast("double") != F.col("restored")).count() == 0


def test_quality_gate_parts_the_landed_rows(spark, data_dir, root):
    folder = os.path.join(data_dir, "odd")
    counts = {(r.table_name, r.check_name): (r.checked_rows, r.failed_rows)
              for r in batch.report_quality_gate(spark, folder, root=root).collect()}
    assert len(counts) == 15
    quality = {r.table_name: r for r in reports.report_date_quality(spark, folder).collect()}
    for source, name in batch.REPORT_DATASETS.items():
        accepted, bad = (spark.read.parquet(f"{root}/{layer}/{name}").count() for layer in ("accepted", "quarantine"))
        rows, failed = counts[name, "date"]
        assert accepted + bad == rows == quality[source].row_count
        assert failed == quality[source].null_dates + quality[source].invalid_dates


def test_failed_checks_by_row(spark):
    rows = [("2024-05-01", "A", "1.5"), ("2024-05", "A", " * "), ("soon", " ", "1,234"), (None, None, None), ("2024-02-30", "A", "-")]
    df = spark.createDataFrame(rows, "report_date string, org_code string, value string")
    assert [r[0] for r in df.select(failed_checks(df)).collect()] == [
        [], [], ["date", "code", "value"], ["date", "code", "value"], ["date"]]
