"""Named event-feed queries and the live-event refresh over a folder of raw tables.

Batch views are computed from the feed table directly; ``partitions`` deals a feed of few files out to
that many tasks first.  The streaming jobs land,
clean and monitor the feed through checkpointed ``availableNow`` queries.  All
event views share one definition of a clean event: a decodable body with a valid
arrival time, one per event id, the earliest-enqueued copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.events import EVENT_FIELD_NAMES
from edpulse.operators import events as E
from edpulse.operators.variation import unusual_shares
from edpulse.sources.layout import CLEANED, CONTROL, QUARANTINE, RAW, REPORTING_V2, Layout
from edpulse.sources.tables import FEED_TABLE, read_layer, read_source, source_path, table_counts, write_table
from edpulse.streaming import events as ST
from edpulse.streaming import monitors as M

# Live-view parameters.
RECENT_N = 20
HOURLY = "1 hour"
DAILY = "1 day"
QUARTER_HOUR = "15 minutes"
WALKOUT_ALERT_PCT = 6.0
WALKOUT_MIN_EVENTS = 10
# Partitions that the broker spreads the feed over.
FEED_PARTITIONS = 8

RAW_EVENTS = "ae_events_stream"
CLEAN_EVENTS = "ae_events_stream"
BOUNDED_EVENTS = "ae_events_dedup_bounded"
REJECTED_BODIES = "ae_event_feed_rejects"
BATCH_REJECTS = "ae_event_feed_batch_rejects"
REJECTED_TIMES = "ae_event_time_rejects"
BOUNDED_REJECTED_TIMES = "ae_event_time_rejects_bounded"
RUN_LOG = "ae_event_runs"
RUN_LOG_SCHEMA = ("week_start date, feed_rows bigint, landed_rows bigint, malformed_rows bigint, time_rejects bigint, "
                  "cleaned_rows bigint, last_landed int, last_cleaned int")
LIVE_SNAPSHOT = "live_ae_events"
FEED_PROGRESS = "ae_feed_progress"
LIVE_COUNTS = "live_event_counts"
LIVE_WALKOUTS = "live_walkout_monitor"


def feed(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw feed, dealt out to ``partitions`` tasks if given (for a feed stored as a few large row groups)."""
    rows = read_source(spark, source_dir, FEED_TABLE)
    return rows.repartition(partitions) if partitions else rows


def clean(spark: SparkSession, source_dir: str, *columns: str, partitions: int | None = None) -> DataFrame:
    """These columns of the clean events, or all of them."""
    return E.clean_events(feed(spark, source_dir, partitions), columns or (*E.FEED_KEYS, *EVENT_FIELD_NAMES))


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.valid_events(E.decode_events(feed(spark, source_dir)))


# --- batch views ---------------------------------------------------------------------------

def decode_event_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every decodable feed body as a typed event row, redeliveries included."""
    return E.decode_events(feed(spark, source_dir))


def malformed_payload_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every feed row whose body cannot be decoded, with the reason, written to the quarantine table."""
    layout = Layout.for_source(spark, source_dir, root)
    return write_table(E.quarantine(feed(spark, source_dir)), layout, QUARANTINE, BATCH_REJECTS)


def event_time_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded events whose arrival time is missing or unreadable."""
    return E.time_rejects(E.decode_events(feed(spark, source_dir)))


def late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events arriving more than 10 minutes behind the event-time high-water mark in enqueue order."""
    return E.late_events(_valid(spark, source_dir))


def event_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids delivered more than once: copies, span and whether the copies differ."""
    return E.redeliveries(_valid(spark, source_dir))


def event_feed_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row health summary of the feed."""
    return E.feed_quality(feed(spark, source_dir))


def recent_events(spark: SparkSession, source_dir: str, n: int = RECENT_N, partitions: int | None = None) -> DataFrame:
    """The most recent clean events, newest first."""
    return E.recent_events(clean(spark, source_dir, *EVENT_FIELD_NAMES, partitions=partitions), n)


def latest_event_time(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Latest arrival time among clean events and how many there are."""
    return E.latest_event_time(clean(spark, source_dir, "arrival_time", partitions=partitions))


def event_mix_by_disposition(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Count and share of clean events by disposition."""
    return E.event_mix(clean(spark, source_dir, "disposition", partitions=partitions), "disposition")


def event_mix_by_attendance_type(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Count and share of clean events by attendance type."""
    return E.event_mix(clean(spark, source_dir, "attendance_type", partitions=partitions), "attendance_type")


def events_over_time(spark: SparkSession, source_dir: str, bucket: str = HOURLY, partitions: int | None = None) -> DataFrame:
    """Clean event counts per hour of arrival."""
    return E.events_over_time(clean(spark, source_dir, "arrival_time", partitions=partitions), bucket)


def walkout_rate(spark: SparkSession, source_dir: str, bucket: str = DAILY, partitions: int | None = None) -> DataFrame:
    """Share of patients leaving before treatment per provider and day."""
    return E.walkout_counts(clean(spark, source_dir, "org_code", "arrival_time", "disposition", partitions=partitions), bucket)


def walkout_alerts(spark: SparkSession, source_dir: str, threshold: float = WALKOUT_ALERT_PCT,
                   min_events: int = WALKOUT_MIN_EVENTS) -> DataFrame:
    """Provider-days whose walk-out share exceeds the alert level with enough volume."""
    return E.walkout_alerts(walkout_rate(spark, source_dir), threshold, min_events)


def walkout_unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's daily walk-out share against an alert level that fits its own past."""
    return unusual_shares(walkout_rate(spark, source_dir))


# --- streaming chain ------------------------------------------------------------------------

def _feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = feed(spark, source_dir).schema
    return ST.read_feed_stream(spark, source_path(source_dir, FEED_TABLE), schema)


def land_event_stream(stream: DataFrame, layout: Layout) -> None:
    """Land new rows of a feed, given as any streaming DataFrame with the feed's columns, in the
    raw event table, and rejected bodies in the quarantine table."""
    landed, rejected = layout.path(RAW, RAW_EVENTS), layout.path(QUARANTINE, REJECTED_BODIES)
    ST.run_batches(stream, layout, "raw_events", lambda batch, n: ST.land_batch(batch, n, landed, rejected))
    ST.register(stream.sparkSession, layout, RAW, RAW_EVENTS)
    ST.register(stream.sparkSession, layout, QUARANTINE, REJECTED_BODIES)


def clean_event_stream(spark: SparkSession, layout: Layout, table: str = CLEAN_EVENTS, rejects: str = REJECTED_TIMES,
                       within: str | None = None) -> None:
    """Append the first copies of newly landed events to a cleaned table (see ``streaming.events.clean_batch``)."""
    path = layout.path(RAW, RAW_EVENTS)
    raw = spark.readStream.schema(read_layer(spark, layout, RAW, RAW_EVENTS).schema).parquet(path)
    cleaned, rejected = layout.path(CLEANED, table), layout.path(QUARANTINE, rejects)
    ST.run_batches(raw, layout, table, lambda batch, n: ST.clean_batch(batch, n, cleaned, rejected, within))
    ST.register(spark, layout, CLEANED, table)
    ST.register(spark, layout, QUARANTINE, rejects)


def stored_events(spark: SparkSession, layout: Layout, layer: str, table: str) -> DataFrame:
    """The event columns of a streamed table."""
    return read_layer(spark, layout, layer, table).select(*ST.EVENT_COLUMNS)


def log_event_run(stream: DataFrame, layout: Layout) -> DataFrame:
    """Land and clean what is new in a feed and add a row to the run log if there was anything.

    The counts come from the stored batches that no earlier log row covers, so a run that
    stopped before it could write its row is counted in the next one.  ``week_start`` is the
    Monday of the earliest feed row.  Returns the whole log.
    """
    spark = stream.sparkSession
    land_event_stream(stream, layout)
    clean_event_stream(spark, layout)
    path = layout.path(CONTROL, RUN_LOG)
    spark.createDataFrame([], RUN_LOG_SCHEMA).write.mode("append").parquet(path)
    done = spark.read.parquet(path).agg(F.coalesce(F.max("last_landed"), F.lit(-1)).alias("landed"),
                                        F.coalesce(F.max("last_cleaned"), F.lit(-1)).alias("cleaned")).first()
    rows = None
    for kind, layer, table, last in (
        ("landed_rows", RAW, RAW_EVENTS, done.landed),
        ("malformed_rows", QUARANTINE, REJECTED_BODIES, done.landed),
        ("time_rejects", QUARANTINE, REJECTED_TIMES, done.cleaned),
        ("cleaned_rows", CLEANED, CLEAN_EVENTS, done.cleaned),
    ):
        new = read_layer(spark, layout, layer, table).where(F.col(ST.BATCH_ID) > last)
        new = new.select(F.lit(kind).alias("kind"), ST.BATCH_ID, "enqueued_at")
        rows = new if rows is None else rows.unionByName(new)

    def count(*kinds: str) -> Column:
        return F.count_if(F.col("kind").isin(*kinds))

    def last_batch(*kinds: str) -> Column:
        return F.max(F.when(F.col("kind").isin(*kinds), F.col(ST.BATCH_ID)))

    run = rows.agg(
        F.to_date(F.date_trunc("week", F.min("enqueued_at"))).alias("week_start"),
        count("landed_rows", "malformed_rows").alias("feed_rows"),
        *[count(kind).alias(kind) for kind in ("landed_rows", "malformed_rows", "time_rejects", "cleaned_rows")],
        last_batch("landed_rows", "malformed_rows").alias("last_landed"),
        last_batch("time_rejects", "cleaned_rows").alias("last_cleaned"),
    )
    run.where(F.col("feed_rows") > 0).write.mode("append").parquet(path)
    ST.register(spark, layout, CONTROL, RUN_LOG)
    return read_layer(spark, layout, CONTROL, RUN_LOG).drop("last_landed", "last_cleaned")


def event_stream_bronze_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the feed as a stream: decoded, stamped, redeliveries kept, malformed bodies skipped
    and counted.  Returns the raw event table."""
    layout = Layout.for_source(spark, source_dir, root)
    land_event_stream(_feed_stream(spark, source_dir), layout)
    return stored_events(spark, layout, RAW, RAW_EVENTS)


def event_stream_silver_dedup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean landed events as a stream: valid arrival time, 10-minute watermark, one row per
    event id across batches and restarts.  Returns the cleaned event table."""
    layout = Layout.for_source(spark, source_dir, root)
    land_event_stream(_feed_stream(spark, source_dir), layout)
    clean_event_stream(spark, layout)
    return stored_events(spark, layout, CLEANED, CLEAN_EVENTS)


def dedup_events_within_watermark(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Drop redeliveries, remembering ids for 10 minutes of event time only (an id reused much
    later may appear again).  Returns the appended table."""
    layout = Layout.for_source(spark, source_dir, root)
    land_event_stream(_feed_stream(spark, source_dir), layout)
    clean_event_stream(spark, layout, BOUNDED_EVENTS, BOUNDED_REJECTED_TIMES, within=E.WATERMARK_DELAY)
    return stored_events(spark, layout, CLEANED, BOUNDED_EVENTS)


def _monitor(spark: SparkSession, source_dir: str, root: str | None, bucket: str, by: tuple[str, ...],
             table: str, feed_ended: bool, partitions: int) -> DataFrame:
    layout = Layout.for_source(spark, source_dir, root)
    land_event_stream(_feed_stream(spark, source_dir), layout)
    clean_event_stream(spark, layout)
    cleaned = read_layer(spark, layout, CLEANED, CLEAN_EVENTS)
    columns = ("partition_id", "arrival_time", *by, "disposition")
    events = (spark.readStream.schema(cleaned.schema).parquet(layout.path(CLEANED, CLEAN_EVENTS))
              .select(*columns, F.lit(True).alias("is_event")))
    ends = spark.readStream.schema(ST.END_SCHEMA).parquet(ST.write_end_marker(cleaned, layout, table, feed_ended))
    marks = ends.select(F.col("ended_at").alias("arrival_time"), F.lit(False).alias("is_event"))
    closed, state = layout.path(REPORTING_V2, table), layout.path(CONTROL, f"{table}_state")
    ST.run_batches(events.unionByName(marks, allowMissingColumns=True), layout, f"{table}_windows",
                   lambda batch, n: M.count_windows(batch, n, closed, state, bucket, by, partitions))
    ST.register(spark, layout, REPORTING_V2, table)
    last = spark.read.parquet(f"{state}/progress").agg(F.max(ST.BATCH_ID)).first()[0]
    still_open = spark.read.parquet(f"{state}/open").where(F.col(ST.BATCH_ID) == F.lit(last)).drop(ST.BATCH_ID)
    return M.window_table(read_layer(spark, layout, REPORTING_V2, table), still_open, by)


def live_event_counts(spark: SparkSession, source_dir: str, root: str | None = None, feed_ended: bool = False,
                      partitions: int = FEED_PARTITIONS) -> DataFrame:
    """Streaming event counts per 15-minute window, each stored once when all feed partitions are past it.

    ``partitions`` is how many the feed has; before that many have delivered, no window closes.  Windows that are
    still open are returned beside the stored ones, with their events so far.
    Pass ``feed_ended=True`` only if no more events are to come; it closes and stores the last windows.
    """
    return (_monitor(spark, source_dir, root, QUARTER_HOUR, (), LIVE_COUNTS, feed_ended, partitions)
            .select("window_start", "window_end", F.col("events").alias("event_count")))


def live_walkout_monitor(spark: SparkSession, source_dir: str, root: str | None = None, feed_ended: bool = False,
                         partitions: int = FEED_PARTITIONS) -> DataFrame:
    """Streaming walk-out counts per provider and hour, closed and open windows alike (see ``live_event_counts``)."""
    return _monitor(spark, source_dir, root, HOURLY, ("org_code",), LIVE_WALKOUTS, feed_ended, partitions)


def live_feed_completeness(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Up to which time the live figures are complete, hour by hour, and which partition holds them back.

    Each partition's progress is kept per hour of delivery, so a run reads only newly landed events.
    """
    layout = Layout.for_source(spark, source_dir, root)
    land_event_stream(_feed_stream(spark, source_dir), layout)
    path = layout.path(CONTROL, FEED_PROGRESS)
    raw = spark.readStream.schema(read_layer(spark, layout, RAW, RAW_EVENTS).schema).parquet(layout.path(RAW, RAW_EVENTS))
    ST.run_batches(raw, layout, FEED_PROGRESS, lambda batch, n: M.store_progress(batch, n, path))
    return M.completeness(read_layer(spark, layout, CONTROL, FEED_PROGRESS))


def snapshot_live_events(spark: SparkSession, layout: Layout) -> DataFrame:
    """Freeze the cleaned event table as ``live_ae_events``, replacing the previous snapshot."""
    return write_table(stored_events(spark, layout, CLEANED, CLEAN_EVENTS), layout, REPORTING_V2, LIVE_SNAPSHOT)


def live_events_snapshot(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The cleaned event table frozen as the reporting table ``live_ae_events``."""
    layout = Layout.for_source(spark, source_dir, root)
    land_event_stream(_feed_stream(spark, source_dir), layout)
    clean_event_stream(spark, layout)
    return snapshot_live_events(spark, layout)


def event_refresh_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land new feed rows, clean and deduplicate them, then rebuild the snapshot; each stage
    resumes from its checkpoint, so the run is safe to repeat after any stop."""
    layout = Layout.for_source(spark, source_dir, root)
    land_event_stream(_feed_stream(spark, source_dir), layout)
    clean_event_stream(spark, layout)
    snapshot_live_events(spark, layout)
    parts = [
        ("raw", RAW_EVENTS, read_layer(spark, layout, RAW, RAW_EVENTS)),
        ("cleaned", CLEAN_EVENTS, read_layer(spark, layout, CLEANED, CLEAN_EVENTS)),
        ("reporting", LIVE_SNAPSHOT, read_layer(spark, layout, REPORTING_V2, LIVE_SNAPSHOT)),
    ]
    out = None
    for layer, name, df in parts:
        counts = table_counts({name: df}, with_columns=False)
        counts = counts.select(F.lit(layer).alias("layer"), "table_name", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out
