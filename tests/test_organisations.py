"""The history of organisations on made-up rows and against plain Python."""

import datetime as dt

from edpulse.plans import organisations as O

MONTH = [dt.date(2024, m, 1) for m in range(1, 13)]


def test_intervals_follow_names_and_regions(spark):
    rows = [("A", "Old", "N", MONTH[0]), ("A", "Old", "N", MONTH[1]), ("A", "New", "N", MONTH[1]), ("A", "Old", "N", MONTH[1]),
            ("A", "New", "N", MONTH[4]), ("A", None, "N", MONTH[5]), ("A", "Old", "N", MONTH[7]),
            ("B", "", None, MONTH[2]), ("B", "Later", "S", MONTH[3]), ("C", None, None, MONTH[0]), ("T", "b", "x", MONTH[0]), ("T", "a", "x", MONTH[0])]
    history = O.validity_intervals(O.monthly_labels(spark.createDataFrame(rows, "org_code string, name string, region string, month date")))
    assert sorted(map(tuple, history.collect())) == [
        ("A", MONTH[0], MONTH[4], "Old", "N"), ("A", MONTH[4], MONTH[7], "New", "N"), ("A", MONTH[7], None, "Old", "N"),
        ("B", MONTH[2], None, "Later", "S"), ("C", MONTH[0], None, None, None), ("T", MONTH[0], None, "a", "x")]
    cells = [(" a ", MONTH[3]), ("A", MONTH[4]), ("B", MONTH[1]), ("B", MONTH[11]), (None, MONTH[4]), ("A", None), ("Z", MONTH[4])]
    joined = O.with_organisations(spark.createDataFrame(cells, "org_code string, report_date date"), history)
    assert {(r.org_code, r.report_date): r.org_name for r in joined.collect()} == dict(zip(cells, ["Old", "New", None, "Later", None, None, None]))


def test_every_performance_row_is_kept(spark, sf001, odd, root):
    for i, folder in enumerate((sf001, odd)):
        joined = O.performance_with_organisations(spark, folder, root=f"{root}/{i}")
        cells = O.reports.cleaned(spark, folder, O.reports.PERFORMANCE_CELLS).select("sheet", "org_code", "report_date", "metric", "value")
        assert joined.drop("org_name", "region").exceptAll(cells).count() == 0 and joined.count() == cells.count()
        assert joined.where("org_name IS NOT NULL").count() > 0.5 * joined.count()
