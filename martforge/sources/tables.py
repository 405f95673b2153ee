"""Schema-checked reads of the EHR and warehouse extracts.

Each source is a Parquet dataset ``<source_dir>/<name>.parquet`` (a file or a
folder of files). The declared schema is checked against the file footer on
read, so a changed extract fails the job before any mart is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martforge.schemas import SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source's columns or types differ from its declared schema."""


def _strip_nullability(dtype: T.DataType) -> str:
    return dtype.simpleString()


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SourceSchemaError`` unless ``actual`` has exactly the declared
    column names (any order, case-insensitive) and types."""
    have = {f.name.lower(): _strip_nullability(f.dataType) for f in actual.fields}
    want = {f.name.lower(): _strip_nullability(f.dataType) for f in declared.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(c for c in set(want) & set(have) if want[c] != have[c])
    if missing or extra or wrong:
        details = []
        if missing:
            details.append(f"missing {missing}")
        if extra:
            details.append(f"unexpected {extra}")
        if wrong:
            details.append("type " + ", ".join(f"{c}: {have[c]} != {want[c]}" for c in wrong))
        raise SourceSchemaError(f"source {name!r} does not match its schema: " + "; ".join(details))


def read_source(spark: SparkSession, source_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one source table, check it and return its columns in declared order."""
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class Sources:
    """Lazy, memoised access to the source tables of one extract folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def replaced(self, **tables: DataFrame) -> Sources:
        """The same sources with some tables in another state."""
        other = Sources(self.spark, self.source_dir)
        other._frames = {**self._frames, **tables}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]
