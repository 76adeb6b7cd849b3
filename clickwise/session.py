"""Session settings the jobs rely on, and the shared folder for checkpoints.

Jobs work on epoch numbers, so results never depend on the session time zone;
``prepare`` only switches on adaptive execution, which coalesces small shuffle
partitions and splits skewed ones at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Bytes of rows that a Python worker gets at once. Spark's own limit of 10,000 rows can be gigabytes of long texts.
PYTHON_BATCH_BYTES = 4 << 20

#: Shuffled bytes that a task gets, if there are enough partitions. Columns of numbers take some 50 times as much memory
#: in aggregates and windows, which is too much with Spark's own 64 MB.
TASK_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Enable adaptive query execution with skew-join handling on ``spark``, writing to a few partitions without a sort, and small batches for Python."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "10")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PYTHON_BATCH_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).

    Streaming checkpoints and intermediate tables go under it so that any
    executor can reach them after a failure. Where neither is set, as on a
    single machine, a folder in the SQL warehouse is made the checkpoint folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The written files cut the lineage: work above them starts from the files,
    whichever executor is lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing a table at ``path``, as the marker that Spark leaves there shows."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
