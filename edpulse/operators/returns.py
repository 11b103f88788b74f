"""Checks and comparisons of provider returns: gaps, revisions, agreement between reports, peers.

All of them first reduce a report to one row per provider and period; where a period was
reported more than once, the greatest value of each figure counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.values import percent_of
from edpulse.operators.events import running_max_before

FIGURES = ("attendances", "over_4h", "over_12h", "pct_within_4h")
# The months that every provider should have reported: April 2023 to March 2026.
SPAN = ("2023-04-01", "2026-03-01")
# Least mean change that counts as an improvement, in decimals of a percentage point.
CHANGE_DECIMALS = 6


def dated(returns: DataFrame, *kinds: str) -> DataFrame:
    """Returns of exactly these period types that name a provider and a date."""
    return returns.where(F.col("period_type").isin(*kinds) & F.col("org_code").isNotNull() & F.col("report_date").isNotNull())


def month_of(date: str = "report_date") -> Column:
    return F.trunc(date, "month")


def reported_periods(returns: DataFrame) -> DataFrame:
    """One row per provider, period type and period: its figures and how many versions of them were filed."""
    start = F.when(F.col("period_type") == "Monthly", F.trunc("report_date", "month")).otherwise(F.trunc("report_date", "quarter"))
    rows = dated(returns, "Monthly", "Quarterly").withColumn("period_start", start)
    return rows.groupBy("org_code", "period_type", "period_start").agg(
        *[F.max(c).alias(c) for c in FIGURES[:3]],
        F.count_distinct(F.struct(*FIGURES)).alias("version_count"))


def period_coverage(returns: DataFrame, span: tuple[str, str] = SPAN) -> DataFrame:
    """Periods that a provider did not report (``missing``) or reported with different figures (``conflicting``)."""
    found = reported_periods(returns).select("org_code", "period_type", "period_start", "version_count")
    first, last = (F.lit(d).cast("date") for d in span)

    def calendar(kind: str, months: int) -> Column:
        starts = F.sequence(first, last, F.expr(f"INTERVAL {months} MONTHS"))
        return F.transform(starts, lambda start: F.struct(F.lit(kind).alias("period_type"), start.alias("period_start")))

    periods = F.explode(F.concat(calendar("Monthly", 1), calendar("Quarterly", 3)))
    expected = found.select("org_code").distinct().select("org_code", periods.alias("p")).select("org_code", "p.*")
    missing = expected.join(found, ["org_code", "period_type", "period_start"], "left_anti")
    return (missing.select("*", F.lit("missing").alias("status"), F.lit(0).cast("bigint").alias("version_count"))
            .unionByName(found.where(F.col("version_count") > 1).withColumn("status", F.lit("conflicting")))
            .select("org_code", "period_type", "period_start", "status", "version_count"))


def quarterly_consistency(returns: DataFrame) -> DataFrame:
    """Each quarterly return minus the sum of its monthly returns; a figure that is missing in
    the quarter or in a reported month gives no difference."""
    periods = reported_periods(returns)
    measures = FIGURES[:3]
    months = (periods.where(F.col("period_type") == "Monthly")
              .groupBy("org_code", F.trunc("period_start", "quarter").alias("quarter_start"))
              .agg(F.count(F.lit(1)).cast("int").alias("months"), F.max("version_count").alias("month_versions"),
                   *[F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(f"{c}_months") for c in measures]))
    quarters = periods.where(F.col("period_type") == "Quarterly").withColumnRenamed("period_start", "quarter_start")
    both = quarters.join(months, ["org_code", "quarter_start"], "left").select(
        "org_code", "quarter_start", F.coalesce("months", F.lit(0)).alias("months_reported"),
        *[(F.col(c) - F.col(f"{c}_months")).alias(f"{c}_diff") for c in measures],
        (F.greatest("version_count", "month_versions") > 1).alias("revised"))
    largest = F.greatest(*[F.abs(f"{c}_diff") for c in measures])
    return both.withColumn("consistent", largest == 0).select(
        "org_code", "quarter_start", "months_reported", *[f"{c}_diff" for c in measures], "consistent", "revised")


def attendance_reconciliation(summary: DataFrame, returns: DataFrame) -> DataFrame:
    """Attendances and 4-hour breaches per provider and month in the monthly summary and in the provider returns."""
    parts = ("a_e_attendances_type_1", "a_e_attendances_type_2", "a_e_attendances_other_departments")
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0)))
    by_month = ("org_code", month_of().alias("month"))
    left = (summary.where(F.col("org_code").isNotNull() & F.col("report_date").isNotNull()).groupBy(*by_month)
            .agg(F.max(total).alias("summary_attendances"), F.max("attendances_over_4_hrs_all_types").alias("summary_over_4h")))
    right = (dated(returns, "Monthly").groupBy(*by_month)
             .agg(F.max("attendances").alias("provider_attendances"), F.max("over_4h").alias("provider_over_4h")))
    equal = ((F.col("summary_attendances") == F.col("provider_attendances"))
             & (F.col("summary_over_4h") == F.col("provider_over_4h")))
    figures = ("summary_attendances", "provider_attendances", "summary_over_4h", "provider_over_4h")
    complete = F.forall(F.array(*figures), lambda x: x.isNotNull())
    status = F.when(~complete, "missing").when(equal, "match").otherwise("differs")
    return left.join(right, ["org_code", "month"], "full").select("org_code", "month", *figures, status.alias("status"))


def year_on_year_waits(returns: DataFrame) -> DataFrame:
    """12-hour waits of each provider's month beside the same month a year before, also as a
    share of the 4-hour breaches (``severity``)."""
    months = (dated(returns, "Monthly").groupBy("org_code", month_of().alias("month"))
              .agg(F.max("over_12h").alias("over_12h"), F.max("over_4h").alias("over_4h"))
              .select("org_code", "month", "over_12h", percent_of("over_12h", "over_4h").alias("severity")))
    before = months.select("org_code", F.add_months("month", 12).alias("month"),
                           F.col("over_12h").alias("over_12h_before"), F.col("severity").alias("severity_before"))
    return months.join(before, ["org_code", "month"]).select(
        "org_code", "month", "over_12h", "over_12h_before", (F.col("over_12h") - F.col("over_12h_before")).alias("over_12h_change"),
        "severity", "severity_before", (F.col("severity") - F.col("severity_before")).alias("severity_change"))


def nearest_at_or_below(rows: DataFrame, key: Column, out: str) -> DataFrame:
    """For each row without ``peer``, the ``peer`` with the greatest ``key`` up to its own, as a column ``out``."""
    keyed = rows.withColumns({"_key_order": key.cast("double"), "_asks": F.col("peer").isNull().cast("int")})
    keyed = keyed.withColumn("_offer", F.when(F.col("peer").isNotNull(), F.struct("_key_order", "peer")))
    found = running_max_before(keyed, ("_key_order", "_asks"), "_offer", "_best")
    return found.withColumn(out, F.col("_best.peer")).drop("_key_order", "_asks", "_offer", "_best")


def peer_matches(scorecard: DataFrame, changes: DataFrame) -> DataFrame:
    """Every Red provider with the improving Amber or Green provider nearest in attendances.

    ``changes`` holds ``avg_change`` per provider.  Both neighbours in size are found by running
    maxima over slices of the size order, so providers are never paired with each other to compare them.
    """
    size = F.col("total_attendances")
    improving = (scorecard.where(F.col("rag_status").isin("Amber", "Green")).join(changes, "org_code")
                 .where(F.round("avg_change", CHANGE_DECIMALS) > 0))
    offers = improving.groupBy("total_attendances").agg(
        F.min(F.struct("org_code", "total_attendances", "avg_change")).alias("peer"))
    asking = scorecard.where(F.col("rag_status") == "Red").select("org_code", "score", "total_attendances")
    rows = asking.unionByName(offers, allowMissingColumns=True)
    rows = nearest_at_or_below(nearest_at_or_below(rows, size, "smaller"), -size, "larger").where(F.col("peer").isNull())

    def rank(peer: str) -> Column:
        return F.when(F.col(peer).isNotNull(), F.struct(
            F.abs(F.col(f"{peer}.total_attendances") - size).alias("distance"), F.col(f"{peer}.org_code"), F.col(peer).alias("peer")))

    return rows.withColumn("best", F.least(rank("smaller"), rank("larger"))["peer"]).select(
        "org_code", "score", "total_attendances", F.col("best.org_code").alias("peer_org_code"),
        F.col("best.total_attendances").alias("peer_total_attendances"), F.col("best.avg_change").alias("peer_avg_change"))


def case_mix(cells: DataFrame, by: Sequence[str] = ("breakdown_type", "category")) -> DataFrame:
    """Share of each category in a provider's ``attendances`` beside its national share.

    ``cells`` has ``org_code``, the two ``by`` columns and the number ``attendances``.
    """
    kind, _ = by
    per = cells.groupBy("org_code", *by).agg(F.sum("attendances").alias("attendances")).where(F.col("attendances").isNotNull())
    provider = per.groupBy("org_code", kind).agg(F.sum("attendances").alias("_provider"))
    category = per.groupBy(*by).agg(F.sum("attendances").alias("_category"))
    nation = per.groupBy(kind).agg(F.sum("attendances").alias("_nation"))
    shares = (per.join(provider, ["org_code", kind]).join(category, list(by)).join(nation, kind)
              .withColumns({"share": percent_of("attendances", "_provider"), "national_share": percent_of("_category", "_nation")}))
    return shares.select("org_code", *by, "attendances", "share", "national_share",
                         F.try_divide("share", "national_share").alias("ratio"))
