"""Telling unusual days from normal daily variation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one step of the scan covers.  Powers of the factor stay in range within a step.
STEP_ROWS = 256


def decayed_sums_before(df: DataFrame, key: str, order: str, values: tuple[str, ...], factor: float, step: int = STEP_ROWS) -> DataFrame:
    """``df`` with ``<value>_before``: the sum over the key's earlier rows, the last weighing 1 and each one before it ``factor`` times the next.

    The running sum is a linear step, ``sum * factor + value``, and steps compose.  Rows are cut into
    steps of ``step`` rows, each is summed by itself, and composing whole steps gives what reaches the next one.
    The result is NULL on a key's first row.
    """
    rows = df.withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1)
    rows = rows.withColumns({"_step": F.floor(F.col("_n") / step), "_at": F.col("_n") % step})
    power, base = lambda exponent: F.pow(F.lit(factor), exponent), F.col("_at")
    inside = Window.partitionBy(key, "_step").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_{v}": F.coalesce(F.sum(F.col(v) * power(-base)).over(inside) * power(base - 1), F.lit(0.0)) for v in values})
    size = F.count("*")
    steps = rows.groupBy(F.col(key).alias("_key"), F.col("_step").alias("_of")).agg(
        power(size).alias("keeps"), *[(F.sum(F.col(v) * power(-base)) * power(size - 1)).alias(f"{v}_adds") for v in values])
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("_key", "_of", *[
        F.aggregate(F.collect_list(F.struct("keeps", F.col(f"{v}_adds").alias("adds"))).over(earlier), F.lit(0.0),
                    lambda total, s: total * s["keeps"] + s["adds"]).alias(f"{v}_in") for v in values])
    joined = rows.join(steps, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_step") == F.col("_of")))
    sums = [F.when(F.col("_n") > 0, F.col(f"_{v}") + F.col(f"{v}_in") * power(base)).alias(f"{v}_before") for v in values]
    return joined.select(*df.columns, *sums)


def unusual_shares(rates: DataFrame, factor: float = 0.9, width: float = 3.0) -> DataFrame:
    """Walk-out shares beside what the provider's earlier days let expect.

    The expected share weighs recent days more, and the alert level lies ``width`` standard errors of a share of that
    size above it, so small units need a larger rise.  All three are NULL on a provider's first day.
    """
    known = decayed_sums_before(rates.where("org_code IS NOT NULL"), "org_code", "window_start", ("walkouts", "events"), factor)
    expected = F.lit(100.0) * F.col("walkouts_before") / F.col("events_before")
    rows = known.withColumn("expected_pct", expected)
    level = F.col("expected_pct") + width * F.sqrt(F.greatest(F.col("expected_pct") * (100 - F.col("expected_pct")), F.lit(0.0)) / F.col("events"))
    return (rows.withColumn("alert_level", level).withColumn("unusual", F.col("walkout_pct") > F.col("alert_level"))
            .select("org_code", "window_start", "events", "walkouts", "walkout_pct", "expected_pct", "alert_level", "unusual"))
