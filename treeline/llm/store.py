"""Intermediate tables in the cluster's shared folder.

A table written here cuts the lineage of what follows and survives the loss
of any executor. Each call writes a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from treeline.sources.tables import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that no other run uses; nothing is created yet."""
    return f"{shared_root(spark)}/treeline/{purpose}-{uuid.uuid4().hex[:12]}"


# Lets Spark delete a query's shuffle files as soon as the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back with the same schema.

    The shuffle files behind it are deleted after the write, as nothing reads
    them again, so the steps of a long job do not add up on the executors' disks.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
