"""Named pieces of a table, each written whole and once.

A writer that repeats a piece after a stop finds it there and leaves it alone, so
jobs that name their pieces after their input can be repeated at any point.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

PIECE = "piece"


class Pieces:
    """The pieces under ``root``; all have the columns of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        folder = self._path(self.root)
        if not self._files.exists(folder):
            return []
        found = (str(status.getPath().getName()) for status in self._files.listStatus(folder))
        return sorted(name.split("=", 1)[1] for name in found if name.startswith(f"{PIECE}="))

    def add(self, name: str, rows: DataFrame) -> bool:
        """Write a piece; False, writing nothing, if it is there already. It appears by a rename."""
        target = self._path(f"{self.root}/{PIECE}={name}")
        if self._files.exists(target):
            return False
        attempt = f"{self.root}/.{uuid.uuid4().hex}"
        rows.write.parquet(attempt)
        if not self._files.rename(self._path(attempt), target):
            raise OSError(f"could not commit {target}")
        return True

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """The rows of some pieces (default: all), with the name of each as ``piece``."""
        folders = [f"{self.root}/{PIECE}={name}" for name in (self.names() if names is None else names)]
        schema = f"{self.schema}, {PIECE} string"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)
