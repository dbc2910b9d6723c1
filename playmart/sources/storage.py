"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the checkpoint folder.

    The session's checkpoint folder is used; where none is set, one under the
    warehouse folder is set first.
    """
    context = spark.sparkContext._jsc.sc()
    if context.getCheckpointDir().isEmpty():
        base = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(
            base or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        )
    return f"{context.getCheckpointDir().get()}/{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """``table`` written once to shared storage and read back.

    Later plans start from the files, so a lost executor costs a reread and not
    a recomputation, and nothing upstream runs twice.
    """
    spark = table.sparkSession
    folder = shared_folder(spark)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
