"""Written result tables, ranks and submit times. Event rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from examflow.operators.extract import instance_state, whole_second
from examflow.operators.scoring import sitting_order
from examflow.plans import preparation
from examflow.sources.tables import Tables
from examflow.streaming.extract_stream import ExtractUpsert, current_extract


@pytest.mark.parametrize(
    ("job", "table", "fmt", "order"),
    [
        (preparation.write_reports, "responses", "csv", ["student_id", "activity_id", "item_position"]),
    ],
)
def test_job_writes_its_table_once(spark, sf0001, tmp_path, job, table, fmt, order):
    first = job(spark, sf0001, out_dir=str(tmp_path))
    again = job(spark, sf0001, out_dir=str(tmp_path))
    written = spark.read.schema(again.schema).option("header", True).format(fmt).load(str(tmp_path / table))
    assert written.count() == first.count() == again.count() > 0
    assert written.exceptAll(again).isEmpty() and first.exceptAll(again).isEmpty()
    keys = [tuple((v is not None, v) for v in r) for r in again.select(*order).collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sitting_order_numbers_every_sitting(spark, sf001, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        sittings = Tables(spark, sf001).sittings
        found = {(r.student_id, r.activity_id): r.sitting_order for r in sitting_order(sittings).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    by_student = {}
    for r in sittings.select("student_id", "timestamp_created", "activity_id").distinct().collect():
        by_student.setdefault(r.student_id, []).append((r.timestamp_created, r.activity_id))
    assert found == {(s, a): i for s, rows in by_student.items() for i, (_, a) in enumerate(sorted(rows), 1)}


def test_submit_time_ignores_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # an hour that clocks there skip
        t = F.lit("2025-03-09 02:30:00.5").cast("timestamp_ntz")
        assert spark.range(1).select(whole_second(t)).first()[0] == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_instances_with_one_position_stay_apart_in_the_stream(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    submitted = t.item_events.where("event_type = 'interact' AND is_submitted = 1").select("parent_instance_id", "item_id").limit(1)
    events = t.item_events.join(F.broadcast(submitted), ["parent_instance_id", "item_id"], "left_semi").select(*t.item_events.columns)
    twin = events.withColumn("parent_instance_id", F.lit(-1).cast("long"))
    unsent = events.unionByName(twin).where("event_type = 'add_content'")
    upsert = ExtractUpsert(t, str(tmp_path))
    upsert(instance_state(unsent), 0)
    upsert(instance_state(events), 1)
    status = [r.item_status for r in current_extract(spark, str(tmp_path)).collect()]
    assert sorted(status) == ["not-reached", "responded"]
