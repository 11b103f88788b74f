"""Ranks and changes against plain Python, with most rows under one missing provider code."""

import datetime as dt
import random

from edpulse.operators import ranking as R


def test_ranks_and_changes_with_a_hot_missing_code(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        code = None if i % 3 else f"P{i % 5}"
        rows.append((code, "Monthly" if i % 4 else "Quarterly", dt.date(2025, rng.randint(1, 6), 1), rng.choice([None, i]), i,
                     rng.choice([None, 90.0, 80.5, 71.0, 99.9]), i))
    returns = spark.createDataFrame(rows, "org_code string, period_type string, report_date date, attendances bigint, "
                                          "over_4h bigint, pct_within_4h double, over_12h bigint")
    got = {r.over_12h: (r.performance_rank, r.period_change) for r in R.performance_ranking(returns).collect()}

    def order(r):
        return tuple((v is not None, v or 0) for v in (r[2], r[3], r[4], r[5], r[6]))

    want = {}
    for r in rows:
        better = sum(o[1:3] == r[1:3] and o[5] is not None and (r[5] is None or o[5] > r[5]) for o in rows)
        earlier = [o for o in rows if o[:2] == r[:2] and order(o) < order(r)]
        previous = max(earlier, key=order)[5] if earlier else None
        want[r[6]] = (better + 1, None if previous is None or r[5] is None else r[5] - previous)
    assert got == want
