"""Tables stored as several files, feeds that grow between runs, and roots that share a session."""

import datetime as dt
import json

from pyspark.sql import functions as F

from edpulse.functions.dates import parse_event_time
from edpulse.functions.events import decode_payloads
from edpulse.operators.clean import clean_table
from edpulse.operators.reshape import pivot_metrics
from edpulse.plans import events as P
from edpulse.sources.layout import REPORTING_V2, Layout
from edpulse.sources.tables import read_layer
from edpulse.streaming.events import read_feed_stream

FEED = "seq_no bigint, partition_id int, enqueued_at timestamp, partition_key string, body string"
START = dt.datetime(2026, 1, 5, 8)


def feed_rows(first, count):
    """Made-up events, one a minute."""
    rows = []
    for i in range(first, first + count):
        at = START + dt.timedelta(minutes=i)
        body = {"event_id": f"e{i}", "arrival_time": at.isoformat() + "Z", "org_code": "T0YA", "org_name": "Unit",
                "attendance_type": 1, "age_band": "0-17", "gender": "Male", "disposition": "Discharged"}
        rows.append((i, 0, at, "T0YA", json.dumps(body)))
    return rows


def append(spark, folder, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{folder}/ae_event_feed.parquet")


def test_feed_of_several_files_that_grows(spark, root):
    source, store = f"{root}/in", f"{root}/out"
    append(spark, source, feed_rows(0, 30))
    append(spark, source, feed_rows(30, 30))
    assert [r.event_count for r in P.live_event_counts(spark, source, root=store, partitions=1).collect()] == [15] * 4
    early = read_layer(spark, Layout(store), REPORTING_V2, P.LIVE_COUNTS).collect()
    assert [r.events for r in early] == [15] * 3
    append(spark, source, feed_rows(60, 60))
    counts = {r.window_start: r.event_count for r in P.live_event_counts(spark, source, root=store, partitions=1).collect()}
    assert counts == {START + dt.timedelta(minutes=15 * k): 15 for k in range(8)}
    assert P.event_stream_bronze_ingest(spark, source, root=store).count() == 120


def test_monitors_of_a_feed_that_goes_on(spark, root):
    source, store = f"{root}/in", f"{root}/out"
    for first, count in ((0, 68), (68, 52)):
        append(spark, source, feed_rows(first, count))
        seen = first + count
        counts = sorted((r.window_start, r.event_count) for r in P.live_event_counts(spark, source, root=store).collect())
        assert counts == [(START + dt.timedelta(minutes=m), min(15, seen - m)) for m in range(0, seen, 15)]
        hours = sorted((r.org_code, r.window_start, r.events) for r in P.live_walkout_monitor(spark, source, root=store).collect())
        assert hours == [("T0YA", START + dt.timedelta(minutes=m), min(60, seen - m)) for m in range(0, seen, 60)]


def test_run_log_counts_each_delivery(spark, root):
    source, layout = f"{root}/in", Layout(f"{root}/out")
    week_later = [(i, p, at + dt.timedelta(days=7), k, body) for i, p, at, k, body in feed_rows(2, 4)]
    deliveries = [[*feed_rows(0, 4), (50, 0, START, None, "{broken")],
                  [*week_later, (51, 0, START + dt.timedelta(days=7), None, '{"event_id": "x", "arrival_time": "soon"}')]]
    for rows in deliveries:
        append(spark, source, rows)
        stream = read_feed_stream(spark, f"{source}/ae_event_feed.parquet", spark.createDataFrame([], FEED).schema)
        P.log_event_run(stream, layout)
    log = P.log_event_run(stream, layout).orderBy("week_start").collect()  # the last run finds nothing new
    monday = START.date()
    # Two events of the second delivery are copies of the first one's.
    assert [tuple(r)[:5] for r in log] == [(monday, 5, 4, 1, 0), (monday + dt.timedelta(days=7), 5, 5, 0, 1)]
    assert [r.cleaned_rows for r in log] == [4, 2]


def test_two_roots_do_not_mix(spark, root):
    for name, count in (("a", 3), ("b", 5)):
        append(spark, f"{root}/{name}", feed_rows(0, count))
    first = P.event_stream_bronze_ingest(spark, f"{root}/a", root=f"{root}/store_a")
    P.event_stream_bronze_ingest(spark, f"{root}/b", root=f"{root}/store_b")
    assert first.count() == 3
    assert P.event_stream_bronze_ingest(spark, f"{root}/a", root=f"{root}/store_a").count() == 3


def test_batch_quarantine_leaves_the_stream_alone(spark, root):
    source, store = f"{root}/in", f"{root}/out"
    append(spark, source, [*feed_rows(0, 2), (9, 0, START, None, "{broken")])
    P.event_stream_bronze_ingest(spark, source, root=store)
    assert [r.seq_no for r in P.malformed_payload_quarantine(spark, source, root=store).collect()] == [9]
    append(spark, source, [(10, 0, START, None, "")])
    assert P.event_stream_bronze_ingest(spark, source, root=store).count() == 2


def test_body_must_be_one_object(spark):
    bodies = ['{"event_id":"a"}', ' {"event_id":"a"} ', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"} junk }',
              '{"event_id":"a"},{"event_id":"b"}', '["a"]', "7"]
    rows = decode_payloads(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert [r.reason for r in rows] == [None, None] + ["not_json"] * 5
    assert [r.event_id for r in rows[:2]] == ["a", "a"]


def test_event_time_ends_with_its_offset(spark):
    times = spark.createDataFrame([("2026-01-05T08:00:00Z",), ("2026-01-05T08:00:00Z\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [False, True]


def test_cleaning_ignores_the_file_of_a_row(spark):
    rows = [("A", "2026-01-01", 1, "one"), ("A", "2026-01-01", 1, "two"), ("B", "2026-01-01", 2, "two")]
    cleaned = clean_table(spark.createDataFrame(rows, "org_code string, report_date string, n int, _source_file string"))
    assert sorted((r.org_code, r.n, r.source_file) for r in cleaned.collect()) == [("A", 1, "one"), ("B", 2, "two")]


def test_cells_without_label_keep_a_column(spark):
    rows = [("A", "age 0 4", "3"), ("A", None, "5"), ("A", "", "4")]
    wide = pivot_metrics(spark.createDataFrame(rows, "org_code string, metric string, value string"), ids=("org_code",))
    assert wide.select("org_code", F.col("age 0 4"), "unlabelled").collect() == [("A", 3.0, 5.0)]
