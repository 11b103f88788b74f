"""Event queries against brute-force Python over the same feed rows."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from edpulse.operators import events as E
from edpulse.plans import events as P
from edpulse.streaming import events as ST

FIELDS = ("event_id", "arrival_time", "org_code", "org_name", "attendance_type", "age_band", "gender", "disposition")
TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")


def load_feed(folder):
    return pq.read_table(os.path.join(folder, "ae_event_feed.parquet")).to_pylist()


def py_decode(body):
    """(reason, fields) by the decoding rule, with Python's json module."""
    if body is None:
        return "null_body", None
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", body):
        return "empty_body", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    for name in FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        if name == "attendance_type":
            if type(v) is not int or not -2**31 <= v < 2**31:
                return "wrong_type", None
        elif not isinstance(v, str):
            return "wrong_type", None
    return None, {n: obj.get(n) for n in FIELDS}


def py_time(text):
    if text is None or not TIME_RE.fullmatch(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00").replace(" ", "T", 1))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def reference(folder):
    feed = load_feed(folder)
    decoded, rejected, valid = {}, {}, []
    for r in feed:
        reason, fields = py_decode(r["body"])
        if reason:
            rejected[r["seq_no"]] = reason
            continue
        decoded[r["seq_no"]] = fields
        t = py_time(fields["arrival_time"])
        if t is not None:
            valid.append((r["enqueued_at"].replace(tzinfo=None), r["seq_no"], t, fields))
    valid.sort(key=lambda x: (x[0], x[1]))
    first, late, high = {}, {}, None
    for enq, seq, t, fields in valid:
        first.setdefault(fields["event_id"], (seq, t, fields))
        if high is not None and (high - t).total_seconds() > 600:
            late[seq] = (high - t).total_seconds()
        high = t if high is None or t > high else high
    return feed, decoded, rejected, valid, first, late


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, reference(folder)


def test_decode_and_quarantine_partition_the_feed(spark, case, root):
    folder, (feed, decoded, rejected, *_rest) = case
    got = {r.seq_no: r.asDict() for r in P.decode_event_payloads(spark, folder).collect()}
    assert set(got) == set(decoded)
    for seq, fields in decoded.items():
        assert {n: got[seq][n] for n in FIELDS} == fields
    quarantined = {r.seq_no: r.reason for r in P.malformed_payload_quarantine(spark, folder, root=root).collect()}
    assert quarantined == rejected
    assert len(got) + len(quarantined) == len(feed)


def test_time_rejects(spark, case):
    folder, (_, decoded, _, valid, _, _) = case
    want = {s for s, f in decoded.items() if py_time(f["arrival_time"]) is None}
    assert {r.seq_no for r in P.event_time_rejects(spark, folder).collect()} == want
    assert len(want) + len(valid) == len(decoded)


def test_clean_events_are_first_copies(spark, case):
    folder, (*_, first, _) = case
    clean = {r.event_id: r for r in P.clean(spark, folder).collect()}
    assert set(clean) == set(first)
    for eid, (seq, t, fields) in first.items():
        assert clean[eid].seq_no == seq and clean[eid].arrival_time == t
        assert clean[eid].disposition == fields["disposition"]


def test_late_event_audit(spark, case):
    folder, (*_, late) = case
    got = {r.seq_no: r.lateness_seconds for r in P.late_event_audit(spark, folder).collect()}
    assert set(got) == set(late)
    assert all(abs(got[s] - late[s]) < 1e-6 for s in late)


def test_late_events_do_not_depend_on_slicing(spark, case):
    folder, _ = case
    valid = P._valid(spark, folder)
    a = {r.seq_no for r in E.late_events(valid, chunks=1).collect()}
    b = {r.seq_no for r in E.late_events(valid, chunks=13).collect()}
    assert a == b


def test_running_maximum_splits_a_hot_first_key(spark):
    values = [(0 if i < 1900 else i, i, i * 7919 % 2003) for i in range(2000)]
    df = spark.createDataFrame(values, "at bigint, seq bigint, v bigint").repartition(5)
    sizes = [r["count"] for r in E.ordered_slices(df, ("at", "seq"), 8).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 600
    got = {r.seq: r.best for r in E.running_max_before(df, ("at", "seq"), "v", "best", chunks=8).collect()}
    assert got == {i: max((v for _, _, v in values[:i]), default=None) for i in range(2000)}


def test_feed_quality_laws(spark, case):
    folder, (feed, decoded, rejected, valid, first, late) = case
    q = P.event_feed_quality(spark, folder).first()
    assert q.feed_rows == len(feed) == q.decoded_rows + q.malformed_rows
    assert q.decoded_rows == len(decoded) and q.malformed_rows == len(rejected)
    assert q.clean_events == len(first) and q.late_rows == len(late)
    assert q.decoded_rows - q.time_rejects == q.clean_events + q.redelivered_rows


def test_redeliveries(spark, case):
    folder, (*_, valid, _, _) = case
    by_id = {}
    for enq, seq, t, fields in valid:
        by_id.setdefault(fields["event_id"], []).append(tuple(t if n == "arrival_time" else fields[n] for n in FIELDS))
    want = {k: (len(v), len(set(v)) > 1) for k, v in by_id.items() if len(v) > 1}
    got = {r.event_id: (r.copies, r.differing) for r in P.event_redeliveries(spark, folder).collect()}
    assert got == want


def test_views_shuffle_only_what_they_need(spark, case):
    folder, _ = case
    plan = P.latest_event_time(spark, folder)._jdf.queryExecution().executedPlan().toString()
    packed = re.findall(r"partial_min\((?:named_)?struct\((.*?)\)", plan)
    assert packed and all("arrival_time" in p and "disposition" not in p and "partition_id" not in p for p in packed)
    assert P.latest_event_time(spark, folder, partitions=3).collect() == P.latest_event_time(spark, folder).collect()


def test_mixes_and_views(spark, case):
    folder, (*_, first, _) = case
    n = len(first)
    mix = P.event_mix_by_disposition(spark, folder).collect()
    assert sum(r.event_count for r in mix) == n and abs(sum(r.share_pct for r in mix) - 100.0) < 1e-9
    latest = P.latest_event_time(spark, folder).first()
    assert latest.event_count == n and latest.latest_arrival == max(t for _, t, _ in first.values())
    recent = P.recent_events(spark, folder).collect()
    order = sorted(first.values(), key=lambda x: (-x[1].timestamp(), x[2]["event_id"] or ""))[:20]
    assert [r.event_id for r in recent] == [f["event_id"] for _, _, f in order]
    assert [r.position for r in recent] == list(range(1, 21))
    hours = P.events_over_time(spark, folder).collect()
    assert sum(r.event_count for r in hours) == n
    rates = P.walkout_rate(spark, folder).collect()
    assert sum(r.events for r in rates) == n
    alerts = P.walkout_alerts(spark, folder).collect()
    assert all(r.walkout_pct > 6.0 and r.events >= 10 for r in alerts)


def test_streams_match_batch_within_lateness(spark, case, root):
    folder, (feed, decoded, _, _, first, late) = case
    late_firsts = {eid for eid, (seq, _, _) in first.items() if seq in late}
    counts = {r.layer: r.row_count for r in P.event_refresh_run(spark, folder, root=root).collect()}
    assert counts["raw"] == len(decoded)
    assert len(first) - len(late_firsts) <= counts["cleaned"] == counts["reporting"] <= len(first)
    cleaned = {r.event_id: r for r in P.event_stream_silver_dedup(spark, folder, root=root).collect()}
    assert len(cleaned) == counts["cleaned"]
    assert set(first) - late_firsts <= set(cleaned) <= set(first)
    bounded = P.dedup_events_within_watermark(spark, folder, root=root).collect()
    for rows in (cleaned.values(), bounded):
        got = {r.event_id: tuple(r[n] for n in FIELDS) for r in rows}
        for eid in set(first) - late_firsts:
            _, t, fields = first[eid]
            assert got[eid] == tuple(t if n == "arrival_time" else fields[n] for n in FIELDS)
    # Rerunning over an unchanged feed appends nothing.
    again = {r.layer: r.row_count for r in P.event_refresh_run(spark, folder, root=root).collect()}
    assert again == counts


def test_live_counts_within_bounds(spark, case, root):
    folder, (feed, *_, first, late) = case
    def bucket(t):
        return t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)
    full, lower = {}, {}
    for eid, (seq, t, _) in first.items():
        b = bucket(t)
        full[b] = full.get(b, 0) + 1
        lower[b] = lower.get(b, 0) + (0 if seq in late else 1)
    got = {r.window_start: r.event_count for r in P.live_event_counts(spark, folder, root=root).collect()}
    assert sum(got.values()) <= len(first)
    assert sum(got.values()) >= len(first) - len(late)
    assert set(got) <= set(full)
    assert {b for b, n in lower.items() if n > 0} <= set(got)
    assert all(lower[b] <= n <= full[b] for b, n in got.items())


def test_cleaning_compares_only_events_whose_id_comes_again(spark, root, monkeypatch):
    compared, first_copies = [], ST.first_copies

    def noted(events):
        compared.append(events.count())
        return first_copies(events)

    monkeypatch.setattr(ST, "first_copies", noted)
    ids = [*(f"once{i}" for i in range(50)), "twice", "twice", None, None, None]
    start = dt.datetime(2026, 1, 5, tzinfo=dt.UTC)
    # Each row was enqueued before the one above it.
    rows = [(i, start - dt.timedelta(seconds=i), key, "2026-01-05T00:00:00Z") for i, key in enumerate(ids)]
    raw = spark.createDataFrame(rows, "seq_no bigint, enqueued_at timestamp, event_id string, arrival_time string")
    ST.clean_batch(raw, 0, f"{root}/cleaned", f"{root}/rejected")
    kept = {(r.event_id, r.seq_no) for r in spark.read.parquet(f"{root}/cleaned").collect()}
    assert kept == {*((f"once{i}", i) for i in range(50)), ("twice", 51), (None, 54)}
    assert compared == [5]
