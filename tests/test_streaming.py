"""Streaming jobs: the final state does not depend on how input files
are split or ordered, and a restart resumes from the checkpoint."""

from __future__ import annotations

import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, rows_of_duck, rows_of_spark
from conftest import duck_for, sf_dir
from martforge.plans.charges import CHARGES_LOAD_SQL
from martforge.plans.visits import APPOINTMENT_SET_CURRENT_REVISION_SQL
from martforge.sources.marts import MartStore
from martforge.streaming.charges_stream import charges_stream_load
from martforge.streaming.schedule_state import schedule_current_state_stream


def _split(table_path, key, parts, out_dir, order):
    """Write the table as ``parts`` files split on ``key`` modulo, in ``order``."""
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(table_path)
    for i in order:
        piece = table.filter(pc.equal(pc.bit_wise_and(table[key], parts - 1), i))
        pq.write_table(piece, os.path.join(out_dir, f"part-{i}.parquet"))


def test_charges_stream_matches_the_batch_load_and_resumes(spark, scratch):
    src = sf_dir("sf0.01")
    feed = os.path.join(scratch, "charge_feed")
    root = os.path.join(scratch, "charge_stream")
    _split(os.path.join(src, "charge.parquet"), "chg_id", 4, feed, [3, 1])
    charges_stream_load(spark, src, mart_root=root, charge_path=feed, max_files_per_trigger=1).count()
    _split(os.path.join(src, "charge.parquet"), "chg_id", 4, feed, [0, 2])
    mart = charges_stream_load(spark, src, mart_root=root, charge_path=feed, max_files_per_trigger=1)

    want = rows_of_duck(duck_for(src), CHARGES_LOAD_SQL)
    assert_same_bag(rows_of_spark(mart), want, "streamed charges")
    runs = MartStore(spark, root).read_runs("charges")
    assert runs.select("run_id").distinct().count() == 4
    assert runs.groupBy("chg_id").agg(F.count_distinct("run_id").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("merge_every", [1, 3, 50])
def test_schedule_state_stream_is_order_independent(spark, scratch, merge_every):
    src, scratch = sf_dir("sf0.01"), os.path.join(scratch, f"merged-{merge_every}")
    feed = os.path.join(scratch, "schedule_feed")
    root = os.path.join(scratch, "schedule_state")
    _split(os.path.join(src, "schedule.parquet"), "sch_id", 4, feed, [2, 0])
    schedule_current_state_stream(spark, src, state_root=root, schedule_path=feed, max_files_per_trigger=1, merge_every=merge_every).count()
    _split(os.path.join(src, "schedule.parquet"), "sch_id", 4, feed, [3, 1])
    state = schedule_current_state_stream(spark, src, state_root=root, schedule_path=feed, max_files_per_trigger=1, merge_every=merge_every)
    want = rows_of_duck(duck_for(src), APPOINTMENT_SET_CURRENT_REVISION_SQL)
    assert_same_bag(rows_of_spark(state), want, "schedule state")
    assert os.path.exists(os.path.join(root, "merged")) == (merge_every < 50)
    if merge_every == 3:  # the fourth batch alone is read besides the merged ones
        assert re.search(r"PartitionFilters: \[[^\n]*batch_id#\d+ > 2\)", state._jdf.queryExecution().toString())


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    src, folder = sf_dir("sf0.001"), os.path.join(scratch, "as_folders")
    want = {r.sch_set_id for r in spark.read.parquet(f"{src}/schedule.parquet").select("sch_set_id").distinct().collect()}
    spark.read.parquet(f"{src}/schedule.parquet").repartition(3).write.parquet(f"{folder}/schedule.parquet")
    for place in (src, folder):
        assert {r.sch_set_id for r in schedule_current_state_stream(spark, place).collect()} == want
