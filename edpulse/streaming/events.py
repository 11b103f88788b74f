"""Structured Streaming jobs for the attendance event feed.

Chain: feed -> raw event table (decoded, stamped, redeliveries kept) ->
cleaned event table (valid arrival time, 10-minute watermark, one row per
event id) -> live monitors (windowed counts emitted once per closed window).

Landing and cleaning write each micro-batch to a folder of its own,
``<table>/batch_id=<n>``.  A batch that is repeated after a stop replaces its own
folder, so nothing is lost or stored twice, and the tables tell what each batch
did.  Queries run with ``availableNow``: they process what is there and stop,
which suits a scheduled refresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from edpulse.functions.dates import parse_event_time
from edpulse.functions.events import EVENT_FIELD_NAMES
from edpulse.operators.events import FEED_KEYS, WATERMARK_DELAY, classify_feed, first_copies
from edpulse.sources.layout import CONTROL, Layout
from edpulse.sources.tables import INGESTED_AT, ensure_schema, register_external

END_SCHEMA = StructType([StructField("ended_at", TimestampType(), True)])
BATCH_ID = "batch_id"
EVENT_COLUMNS = (*EVENT_FIELD_NAMES, INGESTED_AT)


def read_feed_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a feed stored as one file or as a folder of files, to which more may be added."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a glob the path may name a file; a plain streaming path must be a folder.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def run_batches(df: DataFrame, layout: Layout, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Pass whatever is new to ``process`` in micro-batches and stop; resume from ``checkpoint`` next time."""
    (df.writeStream.foreachBatch(process)
     .option("checkpointLocation", layout.checkpoint(checkpoint))
     .trigger(availableNow=True).start().awaitTermination())


def register(spark: SparkSession, layout: Layout, layer: str, name: str) -> None:
    """Name a streamed table in the catalog."""
    ensure_schema(spark, layout.schema(layer))
    path = layout.path(layer, name)
    register_external(spark, layout.table(layer, name), path, spark.read.parquet(path).schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch of a table; a repeated batch replaces what it stored before."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")


def land_batch(feed: DataFrame, batch_id: int, landed: str, rejected: str) -> None:
    """Decode one micro-batch of the feed: events go to the folder ``landed``, stamped and with
    their place in the feed, malformed bodies to ``rejected`` with the reason.

    Both outputs come from one parse of the bodies, kept for the length of the batch.
    """
    bad = F.col("reason").isNotNull()
    decoded = classify_feed(feed).withColumn("body", F.when(bad, F.col("body"))).persist(StorageLevel.MEMORY_AND_DISK)
    events = decoded.where(~bad).select(*FEED_KEYS, *EVENT_FIELD_NAMES, F.current_timestamp().alias(INGESTED_AT))
    write_batch(events, landed, batch_id)
    write_batch(decoded.where(bad).select(*FEED_KEYS, "body", "reason"), rejected, batch_id)
    decoded.unpersist()


def on_time(events: DataFrame, earlier: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Events not behind the watermark, which trails the latest event of earlier batches by ``delay``.

    An event enqueued before that latest one isn't late, even if its file came later.
    """
    latest = earlier.agg(F.max(F.struct("arrival_time", "enqueued_at")).alias("latest")).first().latest
    if latest is None:
        return events
    late = ((F.col("arrival_time") < F.lit(latest.arrival_time) - F.expr(f"INTERVAL {delay}"))
            & (F.col("enqueued_at") > F.lit(latest.enqueued_at)))
    return events.where(~late)


def unseen(firsts: DataFrame, earlier: DataFrame, within: str | None = None) -> DataFrame:
    """Rows of ``firsts`` whose id no earlier batch has stored.

    With ``within``, stored events that are older than a new one by more than that no longer
    count, so only the recent part of the stored table is read.
    """
    stored = earlier.select(F.col("event_id").alias("_id"), F.col("arrival_time").alias("_at"))
    same = F.col("event_id").eqNullSafe(F.col("_id"))
    if within:
        reach = F.expr(f"INTERVAL {within}")
        oldest = firsts.agg(F.min("arrival_time").alias("oldest")).first().oldest
        stored = stored.where(F.col("_at") >= F.lit(oldest) - reach)
        same = same & (F.col("_at") >= F.col("arrival_time") - reach)
    return firsts.join(stored, same, "left_anti")


def firsts_of_stored(events: DataFrame, stored: DataFrame) -> DataFrame:
    """``first_copies`` of events that come from a stored table, so that reading its ids before costs little.

    Comparing copies sorts whole events, which spills once a task's share outgrows its memory.  Most ids
    come once, so a count of hashed ids tells first which events can have copies, and only those are
    compared.  Ids that share a hash are compared too, which changes nothing.
    """
    id_hash = F.xxhash64("event_id").alias("_hash")
    hashed = events.select("*", id_hash)
    # Looked up in a hash table of numbers: a merge join would sort all events again.
    several = stored.select(id_hash).groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash").hint("shuffle_hash")
    copies = first_copies(hashed.join(several, "_hash", "left_semi").drop("_hash"))
    return copies.unionByName(hashed.join(several, "_hash", "left_anti").drop("_hash"))


def clean_batch(raw: DataFrame, batch_id: int, cleaned: str, rejected: str, within: str | None = None) -> None:
    """Clean one micro-batch of raw events: the earliest-enqueued copy of each new id goes to the
    folder ``cleaned``, events with an unreadable arrival time to ``rejected``.

    NULL ids count as one id.
    ``within`` bounds how long an id is remembered (see ``unseen``).
    """
    time = parse_event_time("arrival_time")
    write_batch(raw.where(time.isNull()).select("seq_no", "enqueued_at", "event_id", "arrival_time"), rejected, batch_id)
    events = raw.drop(BATCH_ID).withColumn("arrival_time", time).where(F.col("arrival_time").isNotNull())
    if batch_id == 0:
        write_batch(firsts_of_stored(events, raw), cleaned, batch_id)
        return
    earlier = raw.sparkSession.read.parquet(cleaned).where(F.col(BATCH_ID) < batch_id)
    firsts = firsts_of_stored(on_time(events, earlier), raw).persist(StorageLevel.MEMORY_AND_DISK)
    write_batch(unseen(firsts, earlier, within), cleaned, batch_id)
    firsts.unpersist()


def write_end_marker(events: DataFrame, layout: Layout, name: str, ended: bool) -> str:
    """The folder of end markers of one monitor, with a new marker if the feed has ended.

    A window closes only when all partitions are past it.  While the feed goes on, its own events show that.  After its end, a marker two hours behind the last event closes the
    windows that are still open; events that come after it would be late.
    """
    path = layout.path(CONTROL, f"{name}_ends")
    last = events.agg((F.max("arrival_time") + F.expr("INTERVAL 2 HOURS")).alias("ended_at")).filter("ended_at IS NOT NULL")
    last.filter(F.lit(ended)).write.mode("append").parquet(path)
    return path
