"""Totals at every level, their corrections, and trends behind the seasons, against plain sums and fits."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from edpulse.operators import totals as T
from edpulse.plans import totals
from edpulse.sources.layout import REPORTING_V2, Layout

FIGURES = "org_code string, month date, region string, attendances bigint, over_4h bigint"


def month(i):
    return dt.date(2023 + i // 12, i % 12 + 1, 1)


def test_levels_tell_totals_from_providers_without_a_region(spark):
    rows = [("N", "A", month(0), 10, 1), ("N", "A", month(1), 20, None), (None, "B", month(1), None, 3), (None, "C", month(1), 5, 5)]
    table = spark.createDataFrame(rows, "region string, org_code string, month date, attendances bigint, over_4h bigint")
    got = {tuple(r[:4]): tuple(r[4:]) for r in T.subtotals(table).collect()}
    assert got[("national", None, None, None)] == (35, 9, pytest.approx(900 / 35), 3)
    assert got[("region", None, None, None)] == (5, 8, 160.0, 2)
    assert got[("provider", None, "B", None)] == (0, 3, None, 1)
    assert got[("national_month", None, None, month(1))] == (25, 8, 32.0, 3)
    assert got[("region_month", "N", None, month(1))] == (20, 0, 0.0, 1)
    assert len(got) == 1 + 2 + 3 + 2 + 3 + 4
    assert T.subtotals(table.limit(0)).count() == 0


def summed(figures):
    """Totals per region and month from the latest figures of all providers."""
    out = {}
    for (_, when), (region, *values) in figures.items():
        old = out.get((region, when), (0, 0))
        out[region, when] = tuple(a + (b or 0) for a, b in zip(old, values))
    return out


def files_of(layout, when):
    return sorted(os.listdir(f"{layout.path(REPORTING_V2, totals.LEDGER)}/month={when}"))


def test_corrected_totals_equal_a_rebuild(spark, root):
    r, layout, figures = random.Random(4), Layout(root), {}

    def deliver(keys, regions):
        rows = {k: (r.choice(regions), r.choice([None, 5, 70]), r.choice([None, 1, 2])) for k in keys}
        figures.update(rows)
        table = spark.createDataFrame([(*k, *v) for k, v in rows.items()] * 2, FIGURES)
        totals.take_in_figures(table, layout)
        return table

    def stored():
        return {(t.region, t.month): tuple(t)[2:] for t in totals.regional_totals(spark, layout).collect()}

    deliver([(org, month(i)) for org in "ABCDEF" for i in range(3)], ["N", None])
    assert {k: v[:2] for k, v in stored().items()} == summed(figures) and all(v[2:] == (0, 0, 0) for v in stored().values())
    untouched = files_of(layout, month(0)), files_of(layout, month(2))
    again = deliver([("A", month(1)), ("B", month(1)), ("new", month(1))], ["N", "S"])  # some providers change their region
    after = stored()
    assert {k: v[:2] for k, v in after.items()} == summed(figures)
    totals.take_in_figures(again, layout)
    assert stored() == after and (files_of(layout, month(0)), files_of(layout, month(2))) == untouched


def test_corrections_are_counted_once_per_provider(spark, root):
    layout = Layout(root)
    for attendances in (10, 12, 15):
        totals.take_in_figures(spark.createDataFrame([("A", month(0), "N", attendances, 1), ("B", month(0), "N", 7, None)], FIGURES), layout)
    assert [tuple(t) for t in totals.regional_totals(spark, layout).collect()] == [("N", month(0), 22, 1, 5, 0, 1)]


def plain_fit(points):
    """Trend, its error and the seasonal range by a full least-squares fit of one provider."""
    seasons = sorted({w.month for w, _ in points})
    x = np.array([[w.month == s for s in seasons] + [w.year + w.month / 12 - 2023] for w, _ in points], float)
    y = np.array([v for _, v in points])
    if len({w.month for w, _ in points}) == len(points):
        return None, None, None
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    spare = len(points) - len(seasons) - 1
    error = np.sqrt(((y - x @ fit) ** 2).sum() / spare * np.linalg.inv(x.T @ x)[-1, -1]) if spare > 0 else None
    return fit[-1], error, np.ptp(fit[:-1]) if len(seasons) == 12 else None


def test_trends_equal_a_full_fit(spark):
    r, points = random.Random(6), {}
    for org, share in (("all", 1), ("most", 0.8), ("few", 0.4), ("rare", 0.1)):
        points[org] = [(month(i), 70 + 5 * math.cos(i / 2) + i / 7 + r.random()) for i in range(36) if r.random() < share]
    points |= {"one": [(month(3), 50.0)], "pair": [(month(3), 50.0), (month(27), 51.0)], "level": [(month(i), 80.0) for i in range(36)]}
    table = spark.createDataFrame([(o, w, v) for o, rows in points.items() for w, v in [*rows, (month(40), None)]],
                                  "org_code string, month date, pct_within_4h double")
    got = {t.org_code: tuple(t)[1:] for t in T.seasonal_trend(table).collect()}
    assert set(got) == set(points)
    for org, rows in points.items():
        assert got[org][0] == len(rows)
        for have, want in zip(got[org][1:], plain_fit(rows)):
            assert have == (None if want is None else pytest.approx(want, abs=1e-4)), org
