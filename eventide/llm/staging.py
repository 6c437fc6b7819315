"""Cutting long plans at tables that all executors share."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from eventide.session import run_folder


#: Parquet settings for tables whose rows take megabytes: few of them are then in memory at once, in writing and in reading.
LARGE_ROWS = {"parquet.block.size": 8 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 4}


def settled(df: DataFrame, options: dict | None = None) -> DataFrame:
    """``df`` written once to the shared folder, with Parquet ``options``, and read from there, so lost executors cost no rerun.

    The tables stay in the shared folder, like checkpoints, and can be cleared once results are stored.  Spark
    deletes the shuffle files of a plan when nothing refers to it and the driver's memory is collected, which may
    be long after a large step has ended; so that is asked for here."""
    spark = df.sparkSession
    folder = run_folder(spark, "corpus")
    df.write.options(**(options or {})).parquet(folder)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(folder)
