"""Windowed counts of a feed whose partitions advance separately.

A broker's partitions are read at different speeds, so the latest event says little about what is still
to come.  A window closes once the slowest partition is past it: the low-water mark is the least of all
partitions' latest arrival times, less the allowed delay.

Each micro-batch adds to the counts of open windows and stores those that have closed.  Both outputs lie
in a folder of the batch, next to the progress of each partition, so a repeated batch replaces what it
stored and no run reads events again that an earlier one has counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.dates import parse_event_time
from edpulse.functions.values import percent_of
from edpulse.operators.events import WALKOUT, WATERMARK_SECONDS
from edpulse.streaming.events import BATCH_ID, write_batch

MICROS = 1_000_000


def low_water_mark(progress: DataFrame, partitions: int, delay_seconds: int = WATERMARK_SECONDS) -> int | None:
    """The time up to which all partitions have delivered, in microseconds; None while fewer than ``partitions`` have.

    ``progress`` has one row per partition with its ``latest`` arrival time in microseconds.
    """
    known, least = progress.agg(F.count("*"), F.min("latest")).first()
    return None if least is None or known < partitions else least - delay_seconds * MICROS


def _ended(column: str, mark: int | None) -> Column:
    return F.lit(False) if mark is None else F.unix_micros(column) <= mark


def count_windows(events: DataFrame, batch_id: int, closed: str, state: str, bucket: str, by: tuple[str, ...], partitions: int) -> None:
    """Add one micro-batch of events and end markers to the open windows and store the windows that it closes.

    Events have a ``partition_id``; a row without ``is_event`` ends the feed at its arrival time.  An event whose
    window has closed is late and not counted.
    """
    spark = events.sparkSession
    progress = (events.where("is_event").groupBy("partition_id").agg(F.max(F.unix_micros("arrival_time")).alias("latest")))
    new = (events.where("is_event").groupBy(F.window("arrival_time", bucket).alias("w"), *by)
           .agg(F.count("*").alias("events"), F.count_if(F.col("disposition") == WALKOUT).alias("walkouts"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by, "events", "walkouts"))
    if batch_id:
        earlier = spark.read.schema(progress.schema).parquet(f"{state}/progress/{BATCH_ID}={batch_id - 1}")
        still_open = spark.read.schema(new.schema).parquet(f"{state}/open/{BATCH_ID}={batch_id - 1}")
        new = new.where(~_ended("window_end", low_water_mark(earlier, partitions))).unionByName(still_open)
        progress = progress.unionByName(earlier)
    progress = progress.groupBy("partition_id").agg(F.max("latest").alias("latest"))
    end = events.where("NOT is_event").agg(F.max(F.unix_micros("arrival_time"))).first()[0]
    if end is not None:
        # After the end every partition, known or not, counts as complete.
        ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"), F.lit(end).alias("latest"))
        progress = progress.select("partition_id", F.greatest("latest", F.lit(end)).alias("latest")).unionByName(ids)
        progress = progress.groupBy("partition_id").agg(F.max("latest").alias("latest"))
    write_batch(progress, f"{state}/progress", batch_id)
    mark = low_water_mark(spark.read.parquet(f"{state}/progress/{BATCH_ID}={batch_id}"), partitions)
    counts = (new.groupBy("window_start", "window_end", *by)
              .agg(F.sum("events").alias("events"), F.sum("walkouts").alias("walkouts"))).persist()
    write_batch(counts.where(_ended("window_end", mark)), closed, batch_id)
    write_batch(counts.where(~_ended("window_end", mark)), f"{state}/open", batch_id)
    counts.unpersist()


def window_table(closed: DataFrame, still_open: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Closed and open windows with the share of walk-outs."""
    rows = closed.select(still_open.columns).unionByName(still_open)
    return rows.select(*by, "window_start", "window_end", "events", "walkouts", percent_of("walkouts", "events").alias("walkout_pct"))


def store_progress(raw: DataFrame, batch_id: int, path: str) -> None:
    """Store the latest arrival time per partition and hour of delivery of one micro-batch of landed events."""
    hours = raw.select("partition_id", F.date_trunc("hour", "enqueued_at").alias("hour_start"), parse_event_time("arrival_time").alias("at"))
    write_batch(hours.where("at IS NOT NULL").groupBy("hour_start", "partition_id").agg(F.max("at").alias("latest")), path, batch_id)


def completeness(progress: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Per hour of delivery: the latest arrival time, the slowest partition, how far it is behind, and up to when all have delivered.

    ``progress`` holds ``latest`` per ``hour_start`` and ``partition_id``, once or several times.  The last three
    columns are NULL while any partition has delivered nothing.
    """
    # One row per hour and partition from here on.  Each hour keeps what its partitions have reached, as a small map,
    # and a partition without news in an hour keeps the progress it had.
    own = progress.groupBy("hour_start", "partition_id").agg(F.max("latest").alias("latest"))
    every = own.agg(F.sort_array(F.collect_set("partition_id")).alias("ids"))
    # ``every`` is one row.
    grid = own.select("hour_start").distinct().crossJoin(F.broadcast(every)).select("hour_start", F.explode("ids").alias("partition_id"))
    reached = F.expr("max(latest) OVER (PARTITION BY partition_id ORDER BY hour_start)")
    states = grid.join(own, ["hour_start", "partition_id"], "left").withColumn("reached", reached)
    slowest = F.min(F.struct("reached", "partition_id"))
    hours = states.groupBy("hour_start").agg(F.max("reached").alias("latest_arrival"), slowest.alias("slow"), F.count_if(F.col("reached").isNull()).alias("silent"))
    known = F.col("silent") == 0
    behind = (F.unix_micros("latest_arrival") - F.unix_micros("slow.reached")) / F.lit(float(MICROS))
    return hours.select("hour_start", "latest_arrival", F.when(known, F.col("slow.partition_id")).alias("slowest_partition"),
                        F.when(known, behind).alias("behind_seconds"),
                        F.when(known, F.col("slow.reached") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("complete_until"))
