"""Current revision and status of each appointment set, kept as streaming
state while schedule revisions arrive.

A streaming aggregation per ``sch_set_id`` keeps, in the state store, the
latest revision (largest ``sch_id``), the revision count and the first
revision's time. Each micro-batch emits the sets it changed (update mode);
they are written to ``updates/batch_id=N``. Every so many batches, the updates
are merged into a table of all sets, so a reader needs that table and the
updates after it only. Arrival order and batch sizes do not change the result
because every state field is an order-independent aggregate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.visits import APPOINTMENT_SET_CURRENT_REVISION_SQL, current_revision
from martforge.schemas import SOURCE_SCHEMAS
from martforge.session import new_work_dir
from martforge.sources.versions import CurrentTables

STATE_COLUMNS = ["sch_set_id", "sch_id", "pat_id", "appt_ts", "activity", "status", "revisions",
                 "first_appt_ts"]


def start_schedule_state_stream(spark: SparkSession, schedule_path: str, state_root: str,
                                max_files_per_trigger: int = 64, available_now: bool = True,
                                merge_every: int = 50):
    """Start the stream over the files of ``schedule_path``; returns the
    ``StreamingQuery``. Updates are merged after every ``merge_every`` batches."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["schedule"]).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(schedule_path)
    state = current_revision(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*STATE_COLUMNS).write.mode("overwrite").parquet(
            f"{state_root}/updates/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            merge_updates(spark, state_root, batch_id)

    writer = (state.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{state_root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(spark: SparkSession, state_root: str) -> DataFrame:
    """Each set's latest row with its batch, from the merged table and later updates."""
    rows = spark.read.parquet(f"{state_root}/updates")
    for upto, folder in CurrentTables(spark, state_root).read().get("merged", {}).items():
        rows = rows.where(F.col("batch_id") > int(upto)).unionByName(spark.read.parquet(f"{state_root}/{folder}"))
    latest = rows.groupBy("sch_set_id").agg(
        F.max(F.struct("batch_id", *[c for c in STATE_COLUMNS if c != "sch_set_id"])).alias("_u"))
    return latest.select("sch_set_id", "_u.*")


def merge_updates(spark: SparkSession, state_root: str, batch_id: int) -> None:
    """Write the state after ``batch_id``, the last batch so far, as one table."""
    folder = f"merged/{uuid.uuid4().hex}"
    _latest(spark, state_root).write.parquet(f"{state_root}/{folder}")
    CurrentTables(spark, state_root).replace({"merged": {str(batch_id): folder}})


def current_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest row of each set."""
    return _latest(spark, state_root).select(*STATE_COLUMNS)


def schedule_current_state_stream(spark: SparkSession, source_dir: str, state_root: str | None = None,
                                  schedule_path: str | None = None,
                                  max_files_per_trigger: int = 64, merge_every: int = 50) -> DataFrame:
    """Consume every schedule file available now and return the current state."""
    root = state_root or new_work_dir(spark, "schedule-state")
    # A pattern, so that the table may be one file or a folder of files.
    path = schedule_path or f"{source_dir}/schedule.parque[t]"
    query = start_schedule_state_stream(spark, path, root, max_files_per_trigger, merge_every=merge_every)
    query.awaitTermination()
    return current_state(spark, root)


# Reference SQL: after every revision has arrived, the state equals the batch
# current-revision report over the whole table.
SCHEDULE_CURRENT_STATE_STREAM_SQL = APPOINTMENT_SET_CURRENT_REVISION_SQL
