"""Batch analytics over the raw attendance event feed.

The feed holds JSON bodies with broker metadata (``seq_no``, ``partition_id``,
``enqueued_at``).  Bodies are decoded strictly, event times validated, and
redeliveries resolved to the earliest-enqueued copy of each event id.

Every step is a partitioned DataFrame job.  Per-id resolution is a
``min(struct)`` aggregate, which Spark pre-aggregates in each task, so one id
(or the NULL id) holding a large share of the feed is reduced before the
shuffle.  The enqueue-order running maximum behind the lateness audit is a
two-level prefix scan over stored range partitions, never a single global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.dates import parse_event_time
from edpulse.functions.events import EVENT_FIELD_NAMES, decode_payloads
from edpulse.functions.values import percent_of
from edpulse.operators.ranking import top_n

FEED_KEYS = ("seq_no", "partition_id", "enqueued_at")
ENQUEUE_ORDER = ("enqueued_at", "seq_no")
WALKOUT = "Left before treatment"
# Delay of the event-time watermark used by the stream and by the lateness audit.
WATERMARK_DELAY = "10 minutes"
WATERMARK_SECONDS = 600
# Rows that one slice of an ordered scan holds at most, about.
SLICE_ROWS = 1_000_000


def classify_feed(feed: DataFrame, body: str = "body") -> DataFrame:
    """Feed rows with ``reason`` (NULL when the body decodes) and the eight event fields;
    each body is parsed once (see ``decode_payloads``)."""
    return decode_payloads(feed, body, keep=tuple(c for c in FEED_KEYS if c in feed.columns))


def decode_events(feed: DataFrame) -> DataFrame:
    """Decodable feed rows as typed events, redeliveries included; arrival_time stays text."""
    return (classify_feed(feed).where(F.col("reason").isNull())
            .select(*FEED_KEYS, *EVENT_FIELD_NAMES))


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows whose body cannot be decoded, unchanged, with the reason."""
    return (classify_feed(feed).where(F.col("reason").isNotNull())
            .select(*FEED_KEYS, "body", "reason"))


def time_rejects(decoded: DataFrame) -> DataFrame:
    """Decoded rows whose arrival time is missing or not a valid ISO-8601 instant."""
    return decoded.where(parse_event_time("arrival_time").isNull()).select("seq_no", "event_id", "arrival_time")


def valid_events(decoded: DataFrame) -> DataFrame:
    """Decoded rows with a valid arrival time, ``arrival_time`` as a UTC timestamp."""
    ts = parse_event_time("arrival_time")
    return decoded.withColumn("arrival_time", ts).where(F.col("arrival_time").isNotNull())


def first_copies(valid: DataFrame, key: str = "event_id") -> DataFrame:
    """The earliest-enqueued copy per id (NULL ids count as one), by ``enqueued_at`` then ``seq_no``.

    ``min`` over a struct led by the enqueue order picks that copy; as an ordinary
    aggregate it is combined map-side, so hot ids never gather in one task.
    """
    payload = [c for c in valid.columns if c != key]
    packed = F.struct(*[F.col(c) for c in ENQUEUE_ORDER], *[F.col(c) for c in payload if c not in ENQUEUE_ORDER])
    first = valid.groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in payload])


def clean_events(feed: DataFrame, columns: Sequence[str] = (*FEED_KEYS, *EVENT_FIELD_NAMES)) -> DataFrame:
    """Clean events: valid decoded rows, one per id, the earliest-enqueued copy.

    Only ``columns`` are returned and, beside the id and the enqueue order, shuffled.
    """
    needed = dict.fromkeys(("event_id", *ENQUEUE_ORDER, *columns))
    return first_copies(valid_events(decode_events(feed)).select(*needed)).select(*columns)


def ordered_slices(df: DataFrame, order: tuple[str, ...], chunks: int | None = None) -> DataFrame:
    """``df`` cut into consecutive slices of ``order``, numbered in ``_slice``.

    Slices are ranges of the whole order, so rows that share its first column, such as one enqueue
    time, can lie in several.  Their number grows with the rows unless ``chunks`` sets it.  The
    result is stored, as every reader has to see the same slices.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = chunks or max(least, -(-df.count() // SLICE_ROWS))
    return cut_lineage(df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()))


def running_max_before(df: DataFrame, order: tuple[str, ...], value: str, out: str,
                       chunks: int | None = None) -> DataFrame:
    """For each row, the greatest ``value`` among rows strictly earlier in ``order``, a total order.

    A window inside each slice (see ``ordered_slices``) gives the running maximum there, a table
    of per-slice maxima (one row per slice) gives the maximum over all earlier slices, and the
    two combine.
    """
    sliced = ordered_slices(df, order, chunks)
    earlier_rows = (Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.max(value).over(Window.partitionBy("_slice").orderBy(*order).rowsBetween(*earlier_rows)))
    # One row per slice: the prefix maximum over slices and its broadcast stay that small.
    earlier = (sliced.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
               .select("_slice", F.max("_slice_max").over(Window.orderBy("_slice").rowsBetween(*earlier_rows)).alias("_before")))
    joined = local.join(F.broadcast(earlier), "_slice", "left")
    return joined.withColumn(out, F.greatest("_local", "_before")).drop("_slice", "_local", "_before")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back.

    Used where several branches of one plan consume an expensive input (decoded JSON):
    the narrow result is stored once in the shared folder the cluster names in
    ``spark.checkpoint.dir`` instead of being recomputed per branch, and a lost executor
    does not lose it.  The folder is set from the session only when none is configured.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        from edpulse.sources.layout import shared_root

        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/edpulse-checkpoints")
    return df.checkpoint(eager=True)


def late_events(valid: DataFrame, delay_seconds: int = WATERMARK_SECONDS, chunks: int | None = None,
                stored: bool = False) -> DataFrame:
    """Rows arriving more than ``delay_seconds`` behind the greatest arrival time enqueued
    before them: the rows an event-time watermark of that delay may drop.

    The scan reads its input three times (row count, range bounds, slices), so the
    narrow input is checkpointed first unless ``stored`` says it already is.
    """
    narrow = valid.select("seq_no", "event_id", "arrival_time", "enqueued_at")
    scanned = running_max_before(narrow if stored else cut_lineage(narrow),
                                 ENQUEUE_ORDER, "arrival_time", "max_seen_before", chunks)
    lateness = (F.unix_micros("max_seen_before") - F.unix_micros("arrival_time")) / F.lit(1_000_000.0)
    return (scanned.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > F.lit(float(delay_seconds)))
            .select("seq_no", "event_id", "arrival_time", "enqueued_at", "max_seen_before", "lateness_seconds"))


def redeliveries(valid: DataFrame, key: str = "event_id") -> DataFrame:
    """Ids delivered more than once: copies, first and last enqueue time, and whether the
    copies differ in any event field (NULL equal to NULL).

    Copies differ exactly when the smallest and largest field structs differ, so the test
    is two partial-aggregable ``min`` / ``max`` aggregates.
    """
    fields = F.struct(*[F.col(c) for c in EVENT_FIELD_NAMES if c != key])
    grouped = valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.max("enqueued_at").alias("last_enqueued_at"),
        (~F.min(fields).eqNullSafe(F.max(fields))).alias("differing"),
    )
    return grouped.where(F.col("copies") > 1)


def event_mix(events: DataFrame, by: str) -> DataFrame:
    """Count and share of events per value of ``by`` (NULL a value); shares sum to 100.

    The total comes from a window over the aggregated values, a small label domain.
    """
    counts = events.groupBy(by).agg(F.count(F.lit(1)).alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy())
    return counts.select(by, "event_count", percent_of(F.col("event_count"), total).alias("share_pct"))


def _window_cols() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def events_over_time(events: DataFrame, bucket: str = "1 hour", time_col: str = "arrival_time") -> DataFrame:
    """Event counts per tumbling window aligned to whole UTC units; empty windows have no row."""
    counted = events.groupBy(F.window(time_col, bucket).alias("window")).agg(F.count(F.lit(1)).alias("event_count"))
    return counted.select(*_window_cols(), "event_count")


def walkout_counts(events: DataFrame, bucket: str, time_col: str = "arrival_time") -> DataFrame:
    """Per provider (NULL a group) and tumbling window: events, walk-outs and walk-out share."""
    counted = events.groupBy("org_code", F.window(time_col, bucket).alias("window")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("disposition") == F.lit(WALKOUT)).alias("walkouts"),
    )
    return counted.select("org_code", *_window_cols(), "events", "walkouts",
                          percent_of("walkouts", "events").alias("walkout_pct"))


def walkout_alerts(rates: DataFrame, threshold: float, min_events: int) -> DataFrame:
    """Provider windows whose walk-out share is above ``threshold`` with at least ``min_events`` events."""
    return rates.where((F.col("walkout_pct") > F.lit(float(threshold))) & (F.col("events") >= F.lit(min_events)))


def recent_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest events (ties by event_id), numbered from 1."""
    rows = events.select(*EVENT_FIELD_NAMES)
    return top_n(rows, [F.desc("arrival_time"), F.asc("event_id")], n)


def latest_event_time(events: DataFrame) -> DataFrame:
    """The latest arrival time and the number of events."""
    return events.agg(F.max("arrival_time").alias("latest_arrival"), F.count(F.lit(1)).alias("event_count"))


def feed_quality(feed: DataFrame, chunks: int | None = None) -> DataFrame:
    """One-row health summary of the feed.

    Three global aggregates (a classification pass, the number of distinct ids among
    valid rows, the number of late rows) are stacked and folded into one row.
    """
    classified = cut_lineage(classify_feed(feed).select(
        "seq_no", "enqueued_at", "reason", "event_id", parse_event_time("arrival_time").alias("_ts")))
    decoded_ok = F.col("reason").isNull()
    counts = classified.agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(decoded_ok).alias("decoded_rows"),
        F.count_if(~decoded_ok).alias("malformed_rows"),
        F.count_if(decoded_ok & F.col("_ts").isNull()).alias("time_rejects"),
        F.count_if(decoded_ok & F.col("_ts").isNotNull()).alias("_valid_rows"),
    )
    valid = classified.where(decoded_ok & F.col("_ts").isNotNull()).withColumnRenamed("_ts", "arrival_time")
    ids = valid.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).agg(F.count(F.lit(1)).alias("clean_events"))
    late = late_events(valid, chunks=chunks, stored=True).agg(F.count(F.lit(1)).alias("late_rows"))
    stacked = counts.unionByName(ids, allowMissingColumns=True).unionByName(late, allowMissingColumns=True)
    names = ("feed_rows", "decoded_rows", "malformed_rows", "time_rejects", "_valid_rows", "clean_events", "late_rows")
    one = stacked.agg(*[F.max(c).alias(c) for c in names])
    return one.select(
        "feed_rows", "decoded_rows", "malformed_rows", "time_rejects", "clean_events",
        (F.col("_valid_rows") - F.col("clean_events")).alias("redelivered_rows"), "late_rows",
    )
