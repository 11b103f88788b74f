"""Reports taken in from CSV files and period by period."""

import os

from edpulse.plans import deliveries, reports
from edpulse.sources.layout import Layout
from edpulse.sources.tables import REPORT_DATASETS, infer_types, read_csv


def write_csv(folder, name, *files):
    os.makedirs(f"{folder}/{name}")
    for i, text in enumerate(files):
        with open(f"{folder}/{name}/{i}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(text)


def test_csv_values_are_exact_and_typed_by_all_rows(spark, root):
    head = "Org Code,n.o,share,day,note,none\n"
    write_csv(root, "report", head + 'A,1,1,2024-05-01," a, ""b""\r\nc ",\n', head + 'Org Code,2,1.5,2024-05-02,"",\n*,-3,1e3,,é\\,\n')
    rows = infer_types(read_csv(spark, f"{root}/report"))
    assert rows.dtypes == [("Org Code", "string"), ("n.o", "bigint"), ("share", "double"), ("day", "date"), ("note", "string"), ("none", "string")]
    assert sorted((r[0], r[1], r[2], str(r[3]), r[4], r[5]) for r in rows.collect()) == [
        ("*", -3, 1000.0, "None", "é\\", None), ("A", 1, 1.0, "2024-05-01", ' a, "b"\r\nc ', None),
        ("Org Code", 2, 1.5, "2024-05-02", None, None)]


def test_csv_landing_profiles_each_column(spark, root):
    for source in REPORT_DATASETS:
        write_csv(root, source, "code,value\nA,1\nA,1.0\n", "code,value\na,2\n,\n")
    got = {tuple(r) for r in deliveries.csv_batch_ingest(spark, root, root=f"{root}/layers").collect()}
    assert got == {(t, *c) for t in REPORT_DATASETS.values() for c in (("code", "text", 3, 2), ("value", "number", 3, 2))}
    landed = spark.read.parquet(f"{root}/layers/raw/ecds_activity")
    assert {r[0] for r in landed.select("_source_file").collect()} == {"0.csv", "1.csv"} and landed.count() == 4


def test_periods_are_replaced_one_by_one(spark, data_dir, root):
    folder, layout = os.path.join(data_dir, "odd"), Layout(root)
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("supplementary_cells", "activity_cells")]
    labels = ["April 2023", "October 2025", None]
    parts = {x: [t.where(t.period_label.eqNullSafe(x)) for t in tables] for x in labels}
    for label in [*labels, labels[0]]:
        deliveries.refresh_period(*parts[label], label, layout)
    stored = deliveries.stored_cells(spark, layout)
    merged = reports.breakdown_cells_merged(spark, folder)
    want = merged.where(merged.period_label.isNull() | merged.period_label.isin(labels[:2]))
    assert want.count() > 0 and stored.count() == want.count()
    assert stored.exceptAll(want.select(*stored.columns)).count() == 0
    files = set(os.listdir(deliveries.period_folder(layout, labels[1])))
    deliveries.refresh_period(*[t.limit(0) for t in tables], labels[0], layout)
    assert set(os.listdir(deliveries.period_folder(layout, labels[1]))) == files
    after = deliveries.stored_cells(spark, layout)
    assert after.where(after.period_label == labels[0]).count() == 0 and after.where(after.period_label == labels[1]).count() > 0
    report = {r.period_label: r for r in deliveries.period_report(*parts[labels[0]], after).collect()}
    assert report[labels[0]].stored_rows == 0 and report[labels[0]].total_value is None
