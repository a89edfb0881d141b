"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from copurchase.session import work_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back.

    The written table ends the lineage, so a lost executor costs only a reread,
    and its real size lets Spark decide by itself whether a join may broadcast it.
    """
    spark = frame.sparkSession
    folder = work_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
