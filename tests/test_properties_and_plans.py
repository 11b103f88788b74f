"""Properties of the name rules, and checks on the physical plans."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edpulse.functions.names import clean_header, normalize_label, standardize_names
from edpulse.plans import events, reports

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=140)


@given(st.lists(TEXT, max_size=12))
def test_standardized_names_are_unique(names):
    out = standardize_names(names)
    assert len(out) == len(set(out)) == len(names)


@given(TEXT)
def test_clean_header_is_short_and_snake_case(name):
    out = clean_header(name)
    assert len(out) <= 100
    assert out == out.lower() and not out.startswith("_") and not out.endswith("_")


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_normalize_label_is_idempotent(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "x string")
    once = df.select(normalize_label("x").alias("y"))
    twice = once.select(normalize_label("y").alias("z"), "y")
    assert all(r.y == r.z for r in twice.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filters_reach_the_scan(spark, data_dir):
    plan = _plan(reports.slice_provider_rows(spark, os.path.join(data_dir, "sf0.01")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(report_date), IsNotNull(region), IsNotNull(period_type)" in scan


def test_report_and_event_plans_stay_on_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for df in (reports.headline_kpis(spark, folder), reports.demographic_mix(spark, folder),
               events.walkout_rate(spark, folder), events.decode_event_payloads(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_breakdown_merge_scans_each_era_once(spark, data_dir):
    plan = _plan(reports.breakdown_cells_merged(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("supplementary_cells.parquet") == 1 and plan.count("activity_cells.parquet") == 1


def test_decode_parses_each_body_once(spark, data_dir):
    plan = _plan(events.decode_event_payloads(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("parseJson") == 1
