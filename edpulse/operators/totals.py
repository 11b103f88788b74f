"""Regional and national totals of provider returns, kept up to date by what changed, and trends behind the seasons.

All of them work on provider months: one row per ``org_code`` and calendar month (see ``provider_months``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.values import percent_of
from edpulse.operators.returns import FIGURES, dated, month_of

# What is added up for each region and month; the last three tell what corrections changed.
TOTALS = ("attendances", "over_4h", "attendances_change", "over_4h_change", "corrected_providers")
PROVIDER, REGION = "provider", "region"
LEDGER_SCHEMA = ("level string, region string, org_code string, attendances bigint, over_4h bigint, attendances_change bigint, "
                 "over_4h_change bigint, corrected_providers bigint, month date")


def provider_months(returns: DataFrame) -> DataFrame:
    """One row per provider and calendar month of the monthly returns, with the greatest value of each figure."""
    return (dated(returns, "Monthly").groupBy("org_code", month_of().alias("month"))
            .agg(*[F.max(c).alias(c) for c in FIGURES]))


def provider_regions(returns: DataFrame) -> DataFrame:
    """``org_code, region``: the region that most monthly returns of a provider give, ties going to the first in order."""
    votes = dated(returns, "Monthly").groupBy("org_code", "region").count()
    most = F.min(F.when(F.col("region").isNotNull(), F.struct(-F.col("count"), "region")))
    return votes.groupBy("org_code").agg(most["region"].alias("region"))


def subtotals(months: DataFrame) -> DataFrame:
    """Attendances and 4-hour breaches for the nation, regions and providers, each in total and per month, in one pass.

    ``months`` has ``region, org_code, month`` and the two figures; a NULL figure counts as 0.  A key that a level
    doesn't have is NULL; so is the region of providers without one, a group that only ``level`` tells from a total.
    """
    levels = {"national": (), "region": ("region",), "provider": ("region", "org_code")}
    sets = {name + suffix: keys + month for suffix, month in (("", ()), ("_month", ("month",))) for name, keys in levels.items()}
    keys = ("region", "org_code", "month")
    # grouping_id has a bit for each key that a set lacks.
    names = F.create_map(*[F.lit(x) for name, own in sets.items()
                           for x in (sum(1 << 2 - i for i, k in enumerate(keys) if k not in own), name)])
    # The count keeps its own copy of the code, as grouping sets blank out their keys.
    rows = months.withColumn("_provider", F.col("org_code"))
    grouped = rows.groupingSets([[F.col(k) for k in own] for own in sets.values()], *keys).agg(
        F.grouping_id().cast("int").alias("_set"), F.count(F.lit(1)).alias("_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("attendances", "over_4h")],
        F.count_distinct("_provider").alias("provider_count"))
    # Without any input the national set still has a row.
    return grouped.where(F.col("_rows") > 0).select(
        names[F.col("_set")].alias("level"), *keys, "attendances", "over_4h",
        percent_of("over_4h", "attendances").alias("pct_over_4h"), "provider_count")


def revised_ledger(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """A ledger of provider figures and regional totals after ``delivered`` figures have replaced stored ones.

    ``stored`` holds the ledger rows of the delivered months (``LEDGER_SCHEMA``), and ``delivered`` has ``org_code, month,
    region, attendances, over_4h``.  Totals are not summed again: each provider's old figures are taken off its region
    and the new ones added.  Figures delivered twice change nothing, and NULL figures count as 0.
    """
    figures = ("attendances", "over_4h")
    new = delivered.groupBy("org_code", "month").agg(
        F.max("region").alias("region"), *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in figures])
    new = new.select("org_code", "month", F.struct("region", *figures).alias("new"))
    old = (stored.where(F.col("level") == PROVIDER)
           .select("org_code", "month", F.struct("region", *TOTALS).alias("old")))

    def grown(c: str) -> Column:
        return F.coalesce(F.col(f"new.{c}") - F.col(f"old.{c}"), F.lit(0))

    changed = (grown("attendances") != 0) | (grown("over_4h") != 0)
    after = F.struct(
        F.col("new.region").alias("region"), *[F.col(f"new.{c}").alias(c) for c in figures],
        *[(F.coalesce(f"old.{c}_change", F.lit(0)) + grown(c)).alias(f"{c}_change") for c in figures],
        F.when(changed, 1).otherwise(F.coalesce("old.corrected_providers", F.lit(0))).cast("bigint").alias("corrected_providers"))
    both = old.join(new, ["org_code", "month"], "full").withColumn("after", F.when(F.col("new").isNull(), F.col("old")).otherwise(after))
    providers = both.select(F.lit(PROVIDER).alias("level"), "org_code", "month", "after.*")

    taken_off = F.struct(F.col("old.region").alias("region"), *[(-F.col(f"old.{c}")).alias(c) for c in TOTALS])
    moves = F.filter(F.array(F.when(F.col("old").isNotNull(), taken_off), F.col("after")), lambda x: x.isNotNull())
    deltas = both.where(F.col("new").isNotNull()).select("month", F.inline(moves))
    known = stored.where(F.col("level") == REGION).select("month", "region", *TOTALS)
    # A region without providers left has no total.
    staffed = providers.select("month", "region").distinct().withColumn("_staffed", F.lit(True))
    regions = (known.unionByName(deltas).groupBy("month", "region").agg(*[F.sum(c).alias(c) for c in TOTALS]).alias("t")
               .join(staffed.alias("s"), (F.col("t.month") == F.col("s.month")) & F.col("t.region").eqNullSafe(F.col("s.region")), "left_semi"))
    return providers.unionByName(regions.select(F.lit(REGION).alias("level"), F.lit(None).cast("string").alias("org_code"), "month", "region", *TOTALS))


def seasonal_trend(months: DataFrame, value: str = "pct_within_4h") -> DataFrame:
    """Per provider the yearly trend of ``value`` beside a level for each calendar month, fitted by least squares.

    The levels drop out of the normal equations if both time and value are taken relative to their mean in each calendar
    month, so sums per provider and calendar month are all that the fit needs.  ``trend_per_year`` is NULL unless some
    calendar month occurs in two years; its standard error needs a spare month, and ``seasonal_range``, the distance
    between the highest and the lowest level, all twelve.
    """
    time = (F.year("month") * 12 + F.month("month")) / F.lit(12.0)
    rows = months.where(F.col(value).isNotNull()).select("org_code", F.month("month").alias("season"), time.alias("t"), F.col(value).alias("y"))
    seasons = rows.groupBy("org_code", "season").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("t"), F.avg("y").alias("y"),
        *[(F.count(F.lit(1)) * moment).alias(name) for name, moment in (
            ("tt", F.var_pop("t")), ("ty", F.covar_pop("t", "y")), ("yy", F.var_pop("y")))])
    # At most twelve calendar months per provider.
    fits = seasons.groupBy("org_code").agg(
        F.sum("n").cast("int").alias("months_used"), F.count(F.lit(1)).alias("k"), F.max("n").alias("years"),
        *[F.sum(c).alias(c) for c in ("tt", "ty", "yy")], F.collect_list(F.struct("t", "y")).alias("means"))
    trend = F.when(F.col("years") > 1, F.col("ty") / F.col("tt"))
    spare = F.col("months_used") - F.col("k") - 1
    left = F.greatest(F.col("yy") - F.col("trend") * F.col("ty"), F.lit(0.0))
    levels = F.transform("means", lambda m: m["y"] - F.col("trend") * m["t"])
    return fits.withColumn("trend", trend).select(
        "org_code", "months_used", F.round("trend", 4).alias("trend_per_year"),
        F.round(F.when((spare > 0) & F.col("trend").isNotNull(), F.sqrt(left / spare / F.col("tt"))), 4).alias("trend_error"),
        F.round(F.when((F.col("k") == 12) & F.col("trend").isNotNull(), F.array_max(levels) - F.array_min(levels)), 4).alias("seasonal_range"))
