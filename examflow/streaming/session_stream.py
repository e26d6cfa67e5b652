"""Working sessions of students, followed live from their item events.

A session ends when a student does nothing for half an hour. Events of one half-hour slot are
always in one session, so each micro-batch only adds up its events by slot. Sessions are then read off
the sums: a late event lands in its slot and may extend a session or join two. A student has at most
48 slots a day, however many events there are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.session import output_root
from examflow.sources.schemas import ITEM_EVENTS
from examflow.sources.tables import Tables, table_path
from examflow.streaming.files import read_batches, read_file_stream, write_batch

GAP_SECONDS = 30 * 60
VISITS = "visits"


def _microseconds(timestamp: str) -> Column:
    """Time since 1970 without a time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(timestamp))


def slot_visits(events: DataFrame, sittings: DataFrame) -> DataFrame:
    """Events summed by student, half-hour slot, sitting and item instance; those without a sitting are left out."""
    students = sittings.select("activity_id", "student_id").distinct()
    slot = F.floor(_microseconds("event_timestamp") / (GAP_SECONDS * 1_000_000)).alias("slot")
    return events.join(students, "activity_id").groupBy("student_id", slot, "activity_id", "parent_instance_id", "item_id").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.count("*").alias("events")
    )


def sessions(visits: DataFrame) -> DataFrame:
    """One row per session: first and last event, events, distinct sittings and distinct item instances."""
    slots = visits.groupBy("student_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    student = Window.partitionBy("student_id").orderBy("slot")
    idle = _microseconds("first") - F.lag(_microseconds("last")).over(student)
    begun = slots.withColumn("_start", F.when(F.coalesce(idle >= GAP_SECONDS * 1_000_000, F.lit(True)), F.col("first")))
    numbered = begun.select("student_id", "slot", F.last("_start", ignorenulls=True).over(student).alias("session_start"))
    parts = visits.join(numbered, ["student_id", "slot"])
    return parts.groupBy("student_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.count_distinct("activity_id").alias("sittings"), F.count_distinct("parent_instance_id", "item_id").alias("items"),
    )


def run_session_stream(
    spark: SparkSession, base_dir: str, output: str, checkpoint: str, source: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Add all item events delivered until now to ``output``, keeping progress in ``checkpoint``.

    Copies of an event count once: the stream remembers the ids it has seen, without a time limit, as no
    event is too late. Running again with the same folders continues where the last run stopped.
    """
    sittings = Tables(spark, base_dir).sittings

    def add(events: DataFrame, batch_id: int) -> None:
        write_batch(slot_visits(events, sittings), output, VISITS, batch_id)

    events = read_file_stream(spark, source or table_path(base_dir, "item_events"), ITEM_EVENTS, max_files_per_trigger)
    new = events.select("event_id", "activity_id", "parent_instance_id", "item_id", "event_timestamp").dropDuplicates(["event_id"])
    query = new.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_working_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the dataset's item events into a fresh output and return the sessions."""
    run = os.path.join(output_root(spark), "stream_working_sessions", uuid.uuid4().hex)
    output = os.path.join(run, "output")
    run_session_stream(spark, base_dir, output, os.path.join(run, "checkpoint"))
    return sessions(read_batches(spark, output, VISITS))
