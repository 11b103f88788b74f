"""Rankings, period-over-period change, regional benchmarks and top-k lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.values import trend_label

PERIOD_TYPES = ("Monthly", "Quarterly")


def attach(df: DataFrame, groups: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``df`` plus the column ``value`` of the row of ``groups`` with the same keys (NULL equals NULL)."""
    side = groups.select(*[F.col(k).alias(f"_group_{k}") for k in keys], value)
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return df.join(side, same, "left").select(*df.columns, value)


def rank_in_period(df: DataFrame, period: Sequence[str] = ("period_type", "report_date"),
                   score: str = "pct_within_4h", out: str = "performance_rank") -> DataFrame:
    """Rank within each period by score, best first, NULL scores last; ties share a rank
    and the next rank skips (90, 90, 80, NULL give 1, 1, 3, 4).

    A rank is one more than the number of rows with a better score.  Rows are first counted per
    period and score, so the window sees each published percentage once, however many rows a period has.
    """
    better = (Window.partitionBy(*period).orderBy(F.desc_nulls_last(score))
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = df.groupBy(*period, score).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = counts.withColumn(out, F.coalesce(F.sum("_rows").over(better), F.lit(0)) + 1)
    return attach(df, ranks, [*period, score], out)


def period_change(df: DataFrame, entity: Sequence[str] = ("org_code", "period_type"), date: str = "report_date",
                  ties: Sequence[str] = ("attendances", "over_4h", "pct_within_4h", "over_12h"),
                  score: str = "pct_within_4h", out: str = "period_change") -> DataFrame:
    """Score minus the same entity's previous score, rows ordered by ``date`` and ``ties`` (NULLs
    first); NULL for the first row or when either score is NULL.

    The previous row is in the same date, or is the last one of the date before.  Those last rows
    come from an aggregate, so no task sorts the whole history of an entity, such as all rows without a code.
    """
    last = df.groupBy(*entity, date).agg(F.max(F.struct(*ties, F.col(score).alias("_score"))).alias("_last"))
    before = last.withColumn("_before", F.lag("_last._score").over(Window.partitionBy(*entity).orderBy(date)))
    within = Window.partitionBy(*entity, date).orderBy(*[F.asc_nulls_first(c) for c in ties])
    placed = df.withColumns({"_place": F.row_number().over(within), "_previous": F.lag(score).over(within)})
    previous = F.when(F.col("_place") == 1, F.col("_before")).otherwise(F.col("_previous"))
    return (attach(placed, before, [*entity, date], "_before").withColumn(out, F.col(score) - previous)
            .drop("_place", "_previous", "_before"))


def performance_ranking(providers: DataFrame) -> DataFrame:
    """Monthly and quarterly provider returns with dates, ranked per period and with the
    change since each provider's previous period of the same type."""
    rows = providers.where(F.col("period_type").isin(*PERIOD_TYPES) & F.col("report_date").isNotNull())
    ranked = rank_in_period(rows)
    return period_change(ranked).withColumn("performance_rank", F.col("performance_rank").cast("int"))


def regional_benchmark(df: DataFrame, region: str = "region", growth: str = "ytd_growth",
                       out: str = "region_avg_growth") -> DataFrame:
    """Every row plus the mean of its region's non-NULL growth values (NULL region a group).

    Computed as an aggregate joined back on the region rather than a window, so a region
    holding most rows is pre-aggregated map-side instead of sorted in one task; the
    aggregate has one row per region and adaptive execution broadcasts it once its
    measured size is small.
    """
    bench = df.groupBy(F.col(region).alias("_region")).agg(F.avg(growth).alias(out))
    joined = df.join(bench, df[region].eqNullSafe(bench["_region"]), "left")
    return joined.select(*[df[c] for c in df.columns], bench[out])


def above_benchmark(df: DataFrame, growth: str = "ytd_growth", bench: str = "region_avg_growth") -> DataFrame:
    """Rows growing faster than their region's mean (both values non-NULL)."""
    return df.where(F.col(growth) > F.col(bench))


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows by a total order, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best ``n``);
    the numbering window then runs over those ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)


def bottom_performers(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest scores (ties by org_code), with all scorecard columns."""
    rows = scorecard.where(F.col("score").isNotNull())
    return top_n(rows, [F.asc("score"), F.asc("org_code")], n)


def top_improvers(ranking: DataFrame, n: int = 10) -> DataFrame:
    """Providers with the largest mean month-over-month change, labelled improving, flat or declining."""
    monthly = ranking.where((F.col("period_type") == "Monthly") & F.col("org_code").isNotNull())
    per = (monthly.groupBy("org_code").agg(F.avg("period_change").alias("avg_change"))
           .where(F.col("avg_change").isNotNull()))
    top = top_n(per, [F.desc("avg_change"), F.asc("org_code")], n)
    return top.select("position", "org_code", "avg_change", trend_label("avg_change").alias("trend"))
