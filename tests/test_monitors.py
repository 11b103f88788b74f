"""Live windows of feeds whose partitions advance separately, and alert levels, against plain Python."""

import datetime as dt
import json
import math
import os
import random

from edpulse.operators.variation import decayed_sums_before, unusual_shares
from edpulse.plans import events as P
from edpulse.sources.layout import REPORTING_V2, Layout
from edpulse.sources.tables import read_layer

FEED = "seq_no bigint, partition_id int, enqueued_at timestamp, partition_key string, body string"
START = dt.datetime(2026, 1, 5, 8)


def deliver(spark, folder, minutes, partition):
    """Add a file with one made-up event for each minute, all of one partition."""
    rows = []
    for i in minutes:
        at = START + dt.timedelta(minutes=i)
        body = {"event_id": f"e{i}", "arrival_time": at.isoformat() + "Z", "org_code": "T0YA",
                "disposition": "Left before treatment" if i % 5 == 0 else "Admitted"}
        rows.append((i, partition, at, "T0YA", json.dumps(body)))
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{folder}/ae_event_feed.parquet")


def test_a_slow_partition_keeps_its_windows_open(spark, root):
    source, store = f"{root}/in", f"{root}/out"

    def run(**more):
        counts = P.live_event_counts(spark, source, root=store, partitions=2, **more).collect()
        hours = P.live_walkout_monitor(spark, source, root=store, partitions=2, **more).collect()
        stored = read_layer(spark, Layout(store), REPORTING_V2, P.LIVE_COUNTS).collect()
        return sorted(r.event_count for r in counts), sorted((r.events, r.walkouts) for r in hours), len(stored)

    deliver(spark, source, range(0, 120, 2), 0)
    assert run() == ([7] * 4 + [8] * 4, [(30, 6)] * 2, 0)  # nothing is known of the other partition yet
    deliver(spark, source, range(1, 60, 2), 1)
    assert run() == ([7] * 2 + [8] * 2 + [15] * 4, [(30, 6), (60, 12)], 3)
    deliver(spark, source, range(61, 120, 2), 1)
    done = ([15] * 8, [(60, 12)] * 2)
    assert run() == (*done, 7)
    assert run(feed_ended=True) == (*done, 8)
    assert run() == (*done, 8)
    deliver(spark, source, [5000], 1)
    assert run()[0] == [1] + [15] * 8


def test_completeness_follows_the_slowest_partition(spark, root):
    for name, order in (("a", (0, 1)), ("b", (1, 0))):
        source = f"{root}/{name}"
        parts = {0: range(0, 240, 2), 1: range(61, 100, 2)}
        for partition in order:
            deliver(spark, source, parts[partition], partition)
            got = P.live_feed_completeness(spark, source, root=f"{root}/out_{name}")
        want = []
        for hour in range(4):
            end = 60 * (hour + 1)
            latest = [max((m for m in parts[p] if m < end), default=None) for p in (0, 1)]
            at = lambda m: START + dt.timedelta(minutes=m)
            known = latest[1] is not None
            want.append((at(60 * hour), at(max(m for m in latest if m is not None)), 1 if known and latest[1] < latest[0] else 0 if known else None,
                         60.0 * (max(latest) - min(latest)) if known else None, at(min(latest) - 10) if known else None))
        assert sorted(map(tuple, got.collect())) == want


def test_windows_hold_all_events_of_the_feed(spark, odd, root):
    total = P.clean(spark, odd).count()
    late = P.late_event_audit(spark, odd).count()
    counts = P.live_event_counts(spark, odd, root=root, feed_ended=True).collect()
    assert total - late <= sum(r.event_count for r in counts) <= total
    assert len({r.window_start for r in counts}) == len(counts)


def test_decayed_sums_equal_a_loop_for_any_step(spark):
    r = random.Random(2)
    rows = [(org, day, r.randint(0, 9)) for org, days in (("A", 40), ("B", 1), (None, 7), ("long", 900)) for day in r.sample(range(2000), days)]
    want, state = {}, {}
    for org, day, value in sorted(rows, key=lambda x: x[1]):
        want[org, day] = state.get(org)
        state[org] = 0.9 * state.get(org, 0) + value
    table = spark.createDataFrame(rows, "org string, day int, value int").repartition(3)
    for step in (1, 7, 256):
        got = {(x.org, x.day): x.value_before for x in decayed_sums_before(table, "org", "day", ("value",), 0.9, step).collect()}
        assert got.keys() == want.keys()
        assert all(got[k] is None if v is None else math.isclose(got[k], v, rel_tol=1e-9) for k, v in want.items())


def test_alert_level_fits_the_provider(spark):
    rows = [("A", 1, 50, 2), ("A", 2, 100, 6), ("A", 4, 10, 9), (None, 1, 5, 1)]
    rates = spark.createDataFrame([(o, d, e, w, 100.0 * w / e) for o, d, e, w in rows],
                                  "org_code string, window_start int, events int, walkouts int, walkout_pct double")
    first, second, third = sorted(unusual_shares(rates).collect(), key=lambda r: r.window_start)
    assert (first.expected_pct, first.alert_level, first.unusual) == (None, None, None)
    assert second.expected_pct == 4.0 and not second.unusual
    expected = 100 * (6 + 1.8) / (100 + 45)
    assert math.isclose(third.expected_pct, expected) and third.unusual
    assert math.isclose(third.alert_level, expected + 3 * math.sqrt(expected * (100 - expected) / 10))
