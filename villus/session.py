"""Session settings the jobs rely on.

Jobs never create their own session; they take the caller's.  The only
setting they need is a checkpoint directory (a folder shared by the cluster)
for the few steps that keep an intermediate result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PAGE_CHECK_CONF = "parquet.page.size.row.check.min"

# Settings recommended for the dataset builds; applied by ``configure`` only
# where the session leaves them unset.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint directory the session names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure intermediate results can be written where the whole cluster reads them.

    The folder comes from the session; where that names none, it lies in the
    warehouse directory, which is shared too.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = checkpoint_dir(spark) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(named)
    return spark.sparkContext.getCheckpointDir()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session leaves unset."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def check_pages_early(spark: SparkSession) -> None:
    """Have Parquet writers look at the size of a page from its first row on, unless the session says otherwise.

    By default they look after a hundred rows.  Of rows with a cell for each of
    tens of thousands of samples, those are hundreds of megabytes, kept outside
    the heap as well.  Pages of narrow rows are as large as before.
    """
    if spark.conf.get(PAGE_CHECK_CONF, None) is None:
        spark.conf.set(PAGE_CHECK_CONF, "1")


def staged(frame: DataFrame, name: str, *split_by: str) -> DataFrame:
    """Write a frame once into the shared checkpoint folder and read it back.

    Rows go to one folder per value of the columns `split_by`, so that a filter
    on them reads only its own rows.

    The copy cuts lineage like a checkpoint, survives lost executors and is
    columnar, so later steps read only the columns they need.  The folder is
    made by this call and goes when the application ends.
    """
    spark = frame.sparkSession
    folder = f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.partitionBy(*split_by).parquet(folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(folder).select(frame.columns)
