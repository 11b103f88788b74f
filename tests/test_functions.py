"""Golden cases for the column functions and small operators, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from edpulse.functions.dates import lenient_date, parse_event_time, repair_date
from edpulse.functions.events import payload_columns
from edpulse.functions.names import classify_basis, normalize_label, standardize_names
from edpulse.functions.values import parse_number, rag_status
from edpulse.operators import clean as C
from edpulse.operators import kpis as K
from edpulse.operators import ranking as R


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_standardize_names_examples():
    assert standardize_names(["A&E attendances Type 1", "% in 4 hours", "_source_file"]) == [
        "a_e_attendances_type_1", "in_4_hours", "source_file"]
    assert standardize_names(["Org Code", "org-code", "ORG_CODE"]) == ["org_code", "org_code_1", "org_code_2"]
    assert standardize_names(["% within 4 hrs (all types)", "Within 4 hrs, all types"]) == [
        "within_4_hrs_all_types", "within_4_hrs_all_types_1"]
    assert standardize_names(["a" * 100]) == ["a" * 100]
    assert standardize_names(["a" * 101]) == ["a" * 90 + "_681d73"]


def test_standardize_names_takes_first_free_suffix():
    assert standardize_names(["x", "x_1", "x"]) == ["x", "x_1", "x_2"]


def test_drop_total_rows(spark):
    df = one_col(spark, ["R1", "TOTAL", " total ", "SUBTOTAL", None]).withColumnRenamed("x", "org_code")
    assert sorted(r[0] for r in C.drop_total_rows(df).collect()) == ["R1", "SUBTOTAL"]


def test_parse_suppressed_sum_and_mean(spark):
    df = one_col(spark, ["10", "-", "*", "20"])
    nulls = df.select(parse_number("x").alias("v")).agg(F.sum("v"), F.avg("v")).first()
    zeros = df.select(F.coalesce(parse_number("x"), F.lit(0.0)).alias("v")).agg(F.sum("v"), F.avg("v")).first()
    assert tuple(nulls) == (30.0, 15.0)
    assert tuple(zeros) == (30.0, 7.5)


def test_parse_number_rejects_non_plain_text(spark):
    vals = ["1,234", "73.5%", "n/a", "", None, " 12 ", "-3.5e2", "12d", "NaN", "1_000"]
    got = [r[0] for r in one_col(spark, vals).select(parse_number("x")).collect()]
    assert got == [None, None, None, None, None, 12.0, -350.0, None, None, None]


def test_lenient_date(spark):
    vals = ["2024-05-01", " 2024-05-01 ", "2024-05-01 10:00:00", "2024-05-01T10:00", "2024-05", "2024",
            "May 2024", "05-01-24", "unknown", None, "2024-5-1", "2024-05-01 garbage", "2024-02-30"]
    got = [r[0] for r in one_col(spark, vals).select(lenient_date("x")).collect()]
    d = dt.date(2024, 5, 1)
    assert got == [d, d, d, d, d, dt.date(2024, 1, 1), None, None, None, None, None, None, None]


def test_clean_table_merges_rows_differing_only_in_bad_dates(spark):
    df = spark.createDataFrame([("bad1", "R1"), ("bad2", "R1")], "report_date string, org_code string")
    rows = C.clean_table(df).collect()
    assert len(rows) == 1 and rows[0].report_date is None


def test_repair_date(spark):
    vals = ["October 2025", "10-01-25", "2023-04-01 00:00:00", "2023-04", "april 2023", "not a date", None,
            "2023-04-01 10:00:00"]
    got = [tuple(r) for r in one_col(spark, vals).select(repair_date("x")).collect()]
    assert [g[0] for g in got] == [dt.date(2025, 10, 1), dt.date(2025, 10, 1), dt.date(2023, 4, 1),
                                   dt.date(2023, 4, 1), dt.date(2023, 4, 1), None, None, None]


def test_split_by_period_is_exact(spark):
    df = one_col(spark, ["Monthly", "Quarterly", "monthly", None]).withColumnRenamed("x", "period_type")
    parts = C.split_by_period(df)
    assert parts["Monthly"].count() == 1 and parts["Quarterly"].count() == 1


def test_normalize_label_and_basis(spark):
    df = one_col(spark, [" A&E Attendances ", "a&e  attendances", "Âge 0-4"])
    assert [r[0] for r in df.select(normalize_label("x")).collect()] == ["a_e_attendances", "a_e_attendances",
                                                                         "ge_0_4"]
    sheets = one_col(spark, ["Age T1", "Age - UTC", "Age", "UTC T1"])
    assert [r[0] for r in sheets.select(classify_basis("x")).collect()] == ["Type 1 & 2", "UTC", "All Types",
                                                                            "Type 1 & 2"]


def test_rag_status(spark):
    got = [r[0] for r in one_col(spark, [95.0, 94.99, 70.0, 69.99, None], "double").select(rag_status("x")).collect()]
    assert got == ["Green", "Amber", "Amber", "Red", None]


def test_yearly_trend_is_ratio_of_sums(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 100, 0, 0, 50), (dt.date(2024, 2, 1), 300, 0, 0, 30)],
        "report_date date, a_e_attendances_type_1 long, a_e_attendances_type_2 long, "
        "a_e_attendances_other_departments long, attendances_over_4_hrs_all_types long")
    assert K.yearly_trend(df).first().pct_over4hrs == 20.0


def test_rank_and_change(spark):
    rows = [("Monthly", dt.date(2024, 1, 1), "A", 90.0), ("Monthly", dt.date(2024, 1, 1), "B", 90.0),
            ("Monthly", dt.date(2024, 1, 1), "C", 80.0), ("Monthly", dt.date(2024, 1, 1), "D", None)]
    df = spark.createDataFrame(rows, "period_type string, report_date date, org_code string, pct_within_4h double")
    ranks = {r.org_code: r.performance_rank for r in R.rank_in_period(df).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3, "D": 4}
    hist = spark.createDataFrame(
        [("Monthly", dt.date(2024, m, 1), "A", 100, 1, p, 0) for m, p in ((1, 70.0), (2, 75.0), (4, 72.0))],
        "period_type string, report_date date, org_code string, attendances long, over_4h long, "
        "pct_within_4h double, over_12h long")
    changes = [r.period_change for r in R.period_change(hist).orderBy("report_date").collect()]
    assert changes == [None, 5.0, -3.0]


def test_regional_benchmark(spark):
    df = spark.createDataFrame([("R", 2.0), ("R", 4.0), ("R", None), (None, 1.0)], "region string, ytd_growth double")
    bench = R.regional_benchmark(df)
    assert sorted((r.region or "", r.region_avg_growth) for r in bench.collect()) == [
        ("", 1.0), ("R", 3.0), ("R", 3.0), ("R", 3.0)]
    assert [r.ytd_growth for r in R.above_benchmark(bench).collect()] == [4.0]


def test_event_time_rule(spark):
    vals = ["2026-01-05T02:11:49+00:00", "2026-01-05T02:11:49.123456+01:00", "2026-01-05 02:11:49Z",
            "2026-02-30T09:15:00+00:00", "2026-13-01T00:00:00+00:00", "not recorded", "",
            "2026-01-05T02:11:49.1234567+00:00", "2026-01-05T02:11:49"]
    got = [r[0] for r in one_col(spark, vals).select(parse_event_time("x")).collect()]
    assert got[0] == dt.datetime(2026, 1, 5, 2, 11, 49)
    assert got[1] == dt.datetime(2026, 1, 5, 1, 11, 49, 123456)
    assert got[2] == dt.datetime(2026, 1, 5, 2, 11, 49)
    assert got[3:] == [None] * 6


def test_payload_reasons(spark):
    # Bodies made up for the test: valid, typed wrongly, truncated, blank and missing.
    bodies = [
        '{"event_id": "a", "attendance_type": 2, "extra": [1]}',
        '{"event_id": "a", "attendance_type": "2"}',
        '{"event_id": "a", "attendance_type": 2.0}',
        '{"event_id": 7}',
        '{"event_id": "a", "arrival_time"',
        '[1, 2]',
        '{"event_id": "a"} trailing',
        '   ',
        '',
        None,
        '  {"org_code": null}  ',
    ]
    reason, fields = payload_columns("x")
    rows = one_col(spark, bodies).select(reason.alias("r"), *fields).collect()
    assert [r.r for r in rows] == [None, "wrong_type", "wrong_type", "wrong_type", "not_json", "not_json",
                                   "not_json", "empty_body", "empty_body", "null_body", None]
    assert rows[0].attendance_type == 2 and rows[0].event_id == "a"
    assert rows[10].org_code is None and rows[10].event_id is None
