"""Which folders make up the tables of a store.

Every table is written into a new folder. One small file lists the folders that
count; it is replaced last, by one rename. So a write that fails leaves the
tables as they were, and tables written together come into force together.
There may be one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

#: Folders by run, for each table, in the order in which they were written.
Tables = dict[str, dict[str, str]]


class CurrentTables:
    """The file that lists the folders, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._root = root
        self._path = self._jvm.org.apache.hadoop.fs.Path(f"{root}/_current.json")

    def read(self) -> Tables:
        """No tables where the file doesn't exist; any other error stands."""
        files = self._path.getFileSystem(self._conf)
        if not files.exists(self._path):
            return {}
        stream = files.open(self._path)
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def replace(self, tables: Tables) -> None:
        draft = self._jvm.org.apache.hadoop.fs.Path(f"{self._root}/_current-{uuid.uuid4().hex}.json")
        stream = draft.getFileSystem(self._conf).create(draft)
        try:
            stream.write(bytearray(json.dumps(tables).encode()))
        finally:
            stream.close()
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        how = self._jvm.java.lang.reflect.Array.newInstance(rename.OVERWRITE.getClass(), 1)
        how[0] = rename.OVERWRITE
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self._conf).rename(draft, self._path, how)
