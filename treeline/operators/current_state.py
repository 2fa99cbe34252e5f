"""A current-state table kept up to date by merging delivery batches by key.

The table is Parquet partitioned by a hash bucket of the key. A merge
touches only the buckets that occur in the batch: it reads those buckets,
keeps the newest row per key of table and batch together (``max_by``, which
combines map-side), stages the result, and replaces just those buckets with
dynamic partition overwrite. Replaying a batch, or merging batches in any
order, gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.quality import latest_per_key

BUCKET = "_bucket"


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        # Any other failure must not pass for a table that is not there yet.
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, key: str = "obs_id",
                 order: str = "loaded_at", buckets: int = 64, staging_root: str | None = None) -> None:
    """Merges ``batch`` into the table at ``path``; newer rows win per key.

    A stored row is replaced only by a row with a greater ``order``; unseen
    keys are inserted. ``staging_root`` holds the merged buckets before they
    replace the table's (default: next to the table). The staged copy is removed
    once the table has its rows; a merge that fails leaves it for recovery.
    """
    cols = batch.columns
    incoming = _bucketed(batch, key, buckets)
    if _exists(spark, path):
        touched = incoming.select(BUCKET).distinct()
        stored = spark.read.parquet(path).join(F.broadcast(touched), BUCKET, "left_semi")
        combined = stored.select(*cols, BUCKET).unionByName(incoming.select(*cols, BUCKET))
    else:
        combined = incoming.select(*cols, BUCKET)
    merged = latest_per_key(combined, key, order)
    staging = f"{(staging_root or path.rstrip('/') + '__merge')}/{uuid.uuid4().hex}"
    merged.write.partitionBy(BUCKET).parquet(staging)
    (
        spark.read.parquet(staging).select(*cols, BUCKET)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET).parquet(path)
    )
    staged = spark._jvm.org.apache.hadoop.fs.Path(staging)
    staged.getFileSystem(spark._jsc.hadoopConfiguration()).delete(staged, True)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)
