"""Incremental response extract while item events arrive as a stream.

Item events are read as a file stream with the declared schema. A stateful streaming
aggregate keeps, per item instance, the newest submission, the newest event and the set
of places the item was delivered (its ``add_content`` events). There is no watermark:
events days late still count, and a later submission or event replaces the earlier pick.

Each micro-batch receives the instances whose state changed, turns them into response rows
with the static tables (sections, sitting starts, sittings, catalogue, tags), and upserts
them: the rows and the list of changed instances are written under the batch id, and the
current table keeps, for each instance, the rows of the latest batch that touched it.
Writing a batch replaces that batch's folder, so a batch replayed after a restart
overwrites itself; progress lives in the checkpoint, so nothing is lost or duplicated.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators import extract as X
from examflow.session import output_root
from examflow.sources.schemas import ITEM_EVENTS
from examflow.sources.tables import Tables, table_path
from examflow.streaming.files import read_batches, read_file_stream, write_batch

ROWS_DIR = "rows"
KEYS_DIR = "changed"


class ExtractUpsert:
    """The ``foreachBatch`` writer: response rows of the changed instances, written under the batch id."""

    def __init__(self, tables: Tables, output: str):
        self.tables = tables
        self.output = output

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        t = self.tables
        changed = changed.persist()  # read several times; else each read repeats the stateful aggregate
        sections = X.open_sections(t.section_starts, t.sitting_events, t.sittings)
        rows = X.assemble_responses(changed, sections, t.item_versions, t.item_tag_links, keep=("parent_instance_id",))
        write_batch(rows, self.output, ROWS_DIR, batch_id)
        write_batch(changed.select(*X.INSTANCE_KEY), self.output, KEYS_DIR, batch_id)
        changed.unpersist()


def current_extract(spark: SparkSession, output: str) -> DataFrame:
    """The upserted extract: per item instance, the rows of the latest batch that changed it."""
    keys = read_batches(spark, output, KEYS_DIR)
    latest = keys.groupBy(*X.INSTANCE_KEY).agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, output, ROWS_DIR).withColumnRenamed("content_item_id", "item_id")
    current = rows.join(latest, [*X.INSTANCE_KEY, "batch_id"], "inner").withColumnRenamed("item_id", "content_item_id")
    return current.select(*X.EXTRACT_COLUMNS).distinct()


def run_extract_stream(
    spark: SparkSession,
    base_dir: str,
    output: str,
    checkpoint: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume all item events available now into ``output``, keeping progress in ``checkpoint``.

    Running again with the same folders continues where the last run stopped.
    """
    tables = Tables(spark, base_dir)
    events = read_file_stream(spark, source or table_path(base_dir, "item_events"), ITEM_EVENTS, max_files_per_trigger)
    query = (
        X.instance_state(events)
        .writeStream.outputMode("update")
        .foreachBatch(ExtractUpsert(tables, output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_extract_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the dataset's item events into a fresh output and return the resulting extract."""
    run = os.path.join(output_root(spark), "stream_extract_responses", uuid.uuid4().hex)
    output = os.path.join(run, "output")
    run_extract_stream(spark, base_dir, output, os.path.join(run, "checkpoint"))
    return current_extract(spark, output)
