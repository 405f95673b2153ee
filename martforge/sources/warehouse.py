"""The billing warehouse's dimensions, read from another server.

In production a dimension is read with ``format="jdbc"`` and connection
options; any Spark data source works. The result is checked against the
declared schema like every other source, and can be written as a local
snapshot so the nightly run does not depend on the remote server.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.schemas import SOURCE_SCHEMAS
from martforge.sources.tables import check_schema
from martforge.sources.versions import CurrentTables


def read_external_dimension(spark: SparkSession, name: str, fmt: str,
                            path: str | None = None, **options: str) -> DataFrame:
    """Read a remote dimension through any Spark data source and check it."""
    reader = spark.read.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(path) if path is not None else reader.load()
    declared = SOURCE_SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


def write_snapshot(df: DataFrame, name: str, root: str) -> None:
    """Replace the snapshot ``name`` in the folder ``root``. Readers see the former
    one until the new one is complete."""
    folder = f"{name}/{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    current = CurrentTables(df.sparkSession, root)
    current.replace({**current.read(), name: {"snapshot": folder}})


def read_snapshot(spark: SparkSession, name: str, root: str) -> DataFrame:
    """The snapshot ``name`` as last written."""
    return spark.read.parquet(f"{root}/{CurrentTables(spark, root).read()[name]['snapshot']}")
