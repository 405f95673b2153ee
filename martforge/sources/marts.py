"""Mart storage: Parquet folders, one for each mart and run.

* Full-refresh marts (patients, codes, orders) are written whole by every run; the last
  one written counts.
* Insert-only marts (visits, charges, diagnoses, drugs) consist of the rows of
  all runs. A job compares with every run but its own, so it never overwrites
  what it reads and repeating an old run loads nothing twice; the delta feed of
  a run is what it wrote; retrying a run replaces only its own rows.
* A correction run also writes the rows that it takes back. Readers leave these
  out of the runs before it, so no loaded file is ever rewritten.

Folders are never written twice. ``versions`` keeps the list of those that count.
``run_id`` is storage metadata and not a mart column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.schemas import MART_SCHEMAS
from martforge.sources.tables import check_schema
from martforge.sources.versions import CurrentTables, Tables

RUN_COLUMN = "run_id"

# Columns each mart's files are sorted by within a task, so Parquet min/max
# statistics let readers skip row groups on patient and date filters.
SORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("pat_id",),
    "codes": ("prs_id",),
    "orders": ("pat_id", "order_date"),
    "visits": ("pat_id", "appt_date"),
    "charges": ("pat_id", "appt_date"),
    "diagnoses": ("pat_id", "appt_date"),
    "drugs": ("pat_id", "adm_date"),
}

# What identifies the rows that a load adds together.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "visits": ("sch_set_id",),
    "charges": ("chg_id",),
    "diagnoses": ("pat_id", "appt_date", "tpg_id"),
    "drugs": ("rxa_set_id",),
}


def conform(df: DataFrame, mart: str) -> DataFrame:
    """Select the mart's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMAS[mart].fields])


def for_writing(df: DataFrame, mart: str) -> DataFrame:
    """Conformed and sorted within each task (no shuffle) for the mart's files."""
    return conform(df, mart).sortWithinPartitions(*SORT_COLUMNS[mart])


def _removed(mart: str) -> str:
    return f"{mart}_removed"


class MartStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current = CurrentTables(spark, self.root)
        self._draft: Tables | None = None
        self._checked: set[str] = set()

    def path(self, mart: str) -> str:
        return f"{self.root}/{mart}"

    def _tables(self) -> Tables:
        return self._current.read() if self._draft is None else self._draft

    @contextmanager
    def at_once(self) -> Iterator[None]:
        """Let all that is written inside come into force together at the end, or
        nothing of it if the block fails. Reads inside see it already."""
        if self._draft is not None:
            yield
            return
        self._draft = self._current.read()
        try:
            yield
            self._current.replace(self._draft)
        finally:
            self._draft = None

    def _write(self, table: str, mart: str, df: DataFrame, run_id: int) -> None:
        folder = f"{table}/{RUN_COLUMN}={run_id}/{uuid.uuid4().hex}"
        for_writing(df, mart).write.parquet(f"{self.root}/{folder}")
        self._checked.add(folder)
        with self.at_once():
            runs = self._draft.setdefault(table, {})
            runs.pop(str(run_id), None)
            runs[str(run_id)] = folder

    def _check(self, mart: str, folder: str) -> None:
        """Fail on files that no longer have the mart's columns and types, instead
        of reading them as NULLs. Each folder is looked at once."""
        if folder not in self._checked:
            check_schema(f"{self.root}/{folder}", self.spark.read.parquet(f"{self.root}/{folder}").schema, MART_SCHEMAS[mart])
            self._checked.add(folder)

    def _read(self, table: str, mart: str, folders: list[str]) -> DataFrame:
        schema = T.StructType(MART_SCHEMAS[mart].fields + [T.StructField(RUN_COLUMN, T.IntegerType())])
        for folder in folders:
            self._check(mart, folder)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*[f"{self.root}/{f}" for f in folders])

    # full refresh -------------------------------------------------------
    def replace(self, mart: str, df: DataFrame, run_id: int = 1) -> None:
        self._write(mart, mart, df, run_id)

    def read_full(self, mart: str, before: int | None = None) -> DataFrame:
        """The mart as last written, or as last written by a run below ``before``."""
        folders = [folder for run, folder in self._tables().get(mart, {}).items() if before is None or int(run) < before]
        return self._read(mart, mart, folders[-1:]).drop(RUN_COLUMN)

    # insert-only ---------------------------------------------------------
    def write_run(self, mart: str, df: DataFrame, run_id: int) -> None:
        """Write (or rewrite) the rows that run ``run_id`` adds: this run's delta feed."""
        self._write(mart, mart, df, run_id)

    def remove_rows(self, mart: str, df: DataFrame, run_id: int) -> None:
        """Take whole rows of earlier runs back in run ``run_id``."""
        self._write(_removed(mart), mart, df, run_id)

    def read_runs(self, mart: str, before: int | None = None, upto: int | None = None,
                  after: int | None = None, other_than: int | None = None) -> DataFrame:
        """The mart's rows with ``run_id``, of the runs that meet every bound given."""
        def chosen(table: str) -> dict[int, str]:
            runs = {int(run): folder for run, folder in tables.get(table, {}).items()}
            return {run: folder for run, folder in runs.items()
                    if (before is None or run < before) and (upto is None or run <= upto)
                    and (after is None or run > after) and (other_than is None or run != other_than)}

        tables = self._tables()
        parts = chosen(mart)
        removed = {run: folder for run, folder in chosen(_removed(mart)).items() if run > min(parts, default=run)}
        df = self._read(mart, mart, list(parts.values()))
        if not removed:
            return df
        gone = self._read(_removed(mart), mart, list(removed.values()))
        names = MART_SCHEMAS[mart].names
        gone = gone.select(*[F.col(k).alias(f"_{k}") for k in KEY_COLUMNS[mart]], F.struct(*names).alias("_row"), F.col(RUN_COLUMN).alias("_removed_in"))
        same = (F.struct(*[df[n] for n in names]).eqNullSafe(F.col("_row"))) & (F.col("_removed_in") > df[RUN_COLUMN])
        for key in KEY_COLUMNS[mart]:
            same = same & df[key].eqNullSafe(F.col(f"_{key}"))
        return df.join(gone, same, "left_anti")

    def read(self, mart: str, **runs: int | None) -> DataFrame:
        """``read_runs`` with the mart's own columns."""
        return self.read_runs(mart, **runs).drop(RUN_COLUMN)

    def _of_run(self, table: str, mart: str, run_id: int) -> DataFrame:
        folder = self._tables().get(table, {}).get(str(run_id))
        return self._read(table, mart, [folder] if folder else []).drop(RUN_COLUMN)

    def delta(self, mart: str, run_id: int) -> DataFrame:
        """The delta feed of one run: the rows that it added."""
        return self._of_run(mart, mart, run_id)

    def removed(self, mart: str, run_id: int) -> DataFrame:
        """The rows that a correction run took back."""
        return self._of_run(_removed(mart), mart, run_id)

    def undo(self, run_id: int) -> None:
        """Make all marts and feeds what they would be without run ``run_id``. Its
        files stay, and undoing a run that isn't there changes nothing."""
        with self.at_once():
            for runs in self._draft.values():
                runs.pop(str(run_id), None)
