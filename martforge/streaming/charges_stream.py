"""The charges load driven by a stream of charge files.

Each micro-batch is one run of the charges load: the batch's charges are
anti-joined against the mart as it stood before the batch, enriched, and
written to the mart partition ``run_id = batch_id + 1``, which is also that
batch's delta feed. The streaming checkpoint records which files were
consumed; a batch replayed after a failure has the same id and the same
files, so it rewrites the same partition and never adds a row twice.

Every batch joins the schedule, so a batch takes many files where many wait.
The other inputs (patients and codes marts, visits mart) are built once when
the stream starts and read back from storage for every batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.charges import CHARGES_LOAD_SQL, build_charges
from martforge.plans.codes import CodeClasses, build_codes
from martforge.plans.patients import build_patients
from martforge.plans.visits import build_visits
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.schemas import SOURCE_SCHEMAS
from martforge.session import new_work_dir
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources


def prepare_static_inputs(src: Sources, store: MartStore, rules: MartRules, run_ts: dt.datetime) -> None:
    """Write the patients, codes and visits marts the batches join against."""
    store.replace("patients", build_patients(src.patient, src.ident, rules, run_ts))
    store.replace("codes", build_codes(
        CodeClasses(src.cpt, src.proc_dim, src.schedule, src.obs_req, src.clinical_orders, rules), run_ts))
    visits = build_visits(src.schedule, src.cpt, store.read_full("patients"), store.read_full("codes"),
                          None, rules, run_ts)
    store.write_run("visits", visits, 1)


def start_charges_stream(spark: SparkSession, source_dir: str, charge_path: str, mart_root: str,
                         checkpoint: str, rules: MartRules = DEFAULT_RULES,
                         run_ts: dt.datetime | Callable[[int], dt.datetime] = DEFAULT_RUN_TS,
                         max_files_per_trigger: int = 64, available_now: bool = True):
    """Start the stream over the files of ``charge_path``; returns the ``StreamingQuery``."""
    src = Sources(spark, source_dir)
    store = MartStore(spark, mart_root)
    prepare_static_inputs(src, store, rules, run_ts if isinstance(run_ts, dt.datetime) else run_ts(0))
    patients, codes = store.read_full("patients"), store.read_full("codes")
    visits = store.read("visits")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_id + 1
        ts = run_ts(batch_id) if callable(run_ts) else run_ts
        delta = build_charges(batch, src.schedule, src.topog, patients, codes, visits,
                              store.read("charges", before=run_id), rules, ts)
        store.write_run("charges", delta, run_id)

    reader = spark.readStream.schema(SOURCE_SCHEMAS["charge"]).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(charge_path)
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def charges_stream_load(spark: SparkSession, source_dir: str, mart_root: str | None = None,
                        charge_path: str | None = None, rules: MartRules = DEFAULT_RULES,
                        run_ts: dt.datetime | Callable[[int], dt.datetime] = DEFAULT_RUN_TS,
                        max_files_per_trigger: int = 64) -> DataFrame:
    """Consume every charge file available now, one run per micro-batch, and
    return the charges mart."""
    root = mart_root or new_work_dir(spark, "charges-stream")
    # A pattern, so that the table may be one file or a folder of files.
    path = charge_path or f"{source_dir}/charge.parque[t]"
    query = start_charges_stream(spark, source_dir, path, root, f"{root}/_checkpoint", rules, run_ts,
                                 max_files_per_trigger)
    query.awaitTermination()
    return MartStore(spark, root).read("charges")


# Reference SQL: with every batch stamped with the same run timestamp, the
# streamed mart equals the batch charges load on empty marts.
CHARGES_STREAM_LOAD_SQL = CHARGES_LOAD_SQL
