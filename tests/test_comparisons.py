"""Comparisons of reports, providers and periods on small made-up tables, and against plain Python."""

import datetime as dt

from edpulse.operators import returns as T
from edpulse.plans import comparisons, reports


def test_reconciliation_statuses(spark):
    day = dt.date(2025, 5, 1)
    summary = spark.createDataFrame(
        [("A", day, 5, None, 5, 2), ("A", day, 5, None, 5, 2), ("B", day, 1, 1, 1, 1), ("C", day, 1, 1, 1, None), (None, day, 1, 1, 1, 1)],
        "org_code string, report_date date, a_e_attendances_type_1 bigint, a_e_attendances_type_2 bigint, "
        "a_e_attendances_other_departments bigint, attendances_over_4_hrs_all_types bigint")
    returns = spark.createDataFrame(
        [("Monthly", "A", dt.date(2025, 5, 9), 10, 2), ("Monthly", "B", day, 4, 1), ("Monthly", "C", day, 3, 1),
         ("Monthly", "D", day, 3, 1), ("monthly", "E", day, 3, 1)],
        "period_type string, org_code string, report_date date, attendances bigint, over_4h bigint")
    got = {r.org_code: r.status for r in T.attendance_reconciliation(summary, returns).collect()}
    assert got == {"A": "match", "B": "differs", "C": "missing", "D": "missing"}


def test_peers_are_the_nearest_improving_providers(spark):
    cards = [(f"P{i:03d}", 50.0 + i % 3 * 20, 1000 * (i * 37 % 50), ("Red", "Amber", "Green")[i % 3]) for i in range(90)]
    changes = [(org, 0.5 if i % 4 else -0.5) for i, (org, *_) in enumerate(cards)]
    scorecard = spark.createDataFrame(cards, "org_code string, score double, total_attendances bigint, rag_status string")
    change = spark.createDataFrame(changes, "org_code string, avg_change double")
    up = {org for org, c in changes if c > 0}
    offers = [(org, size) for org, _, size, status in cards if status != "Red" and org in up]
    want = {org: min(offers, key=lambda o: (abs(o[1] - size), o[0]))[0] for org, _, size, status in cards if status == "Red"}
    assert {r.org_code: r.peer_org_code for r in T.peer_matches(scorecard, change).collect()} == want
    alone = T.peer_matches(scorecard, change.where("avg_change < 0")).collect()
    assert len(alone) == len(want) and all(r.peer_org_code is None for r in alone)


def test_case_mix_shares(spark):
    rows = [("A", "age", "0-17", 30.0), ("A", "age", "18+", 10.0), ("B", "age", "18+", 40.0), ("B", "age", "0-17", None), ("C", "age", "18+", 0.0)]
    cells = spark.createDataFrame(rows, "org_code string, breakdown_type string, category string, attendances double")
    got = {(r.org_code, r.category): (r.share, r.national_share, r.ratio) for r in T.case_mix(cells).collect()}
    assert got == {("A", "0-17"): (75.0, 37.5, 2.0), ("A", "18+"): (25.0, 62.5, 0.4), ("B", "18+"): (100.0, 62.5, 1.6),
                   ("C", "18+"): (None, 62.5, None)}


def test_provider_shares_sum_to_100(spark, sf001):
    sums = comparisons.provider_case_mix(spark, sf001).groupBy("org_code", "breakdown_type").sum("share").collect()
    assert sums and all(r[2] is None or abs(r[2] - 100) < 1e-6 for r in sums)


def test_organisation_reference(spark, odd, root):
    rows = comparisons.organisation_reference(spark, odd, root=root).collect()
    codes = {r.org_code for r in rows}
    assert len(codes) == len(rows) and not codes & {None, "", "TOTAL", "ORG_CODE", "ORGANISATION_CODE"}
    assert all(r.sources == sorted(set(r.sources)) and r.sources for r in rows)
    # The most frequent name per code.
    votes = {}
    for table, (code, name, _) in comparisons.ORGANISATION_COLUMNS.items():
        data = (reports.read_source(spark, odd, table) if table != "ae_event_feed" else comparisons.decode_event_payloads(spark, odd))
        for r in data.collect():
            if r[code] is None or name is None or (r[name] or "").strip() == "":
                continue
            if table == "nel_growth_returns" and r.org_type == "Region":
                continue
            seen = votes.setdefault(r[code].strip().upper(), {})
            seen[r[name].strip()] = seen.get(r[name].strip(), 0) + 1
    for r in rows:
        names = votes.get(r.org_code, {})
        assert r.org_name == (min(names, key=lambda n: (-names[n], n.encode())) if names else None)
