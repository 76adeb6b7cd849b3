"""Message-topic source and sink.

Records travel as unkeyed UTF-8 strings: the value is the raw log line. The
reader subscribes to one topic and starts from the latest offset when the
checkpoint holds none; the writer publishes one record per row.

The Kafka connector is not bundled with PySpark. These functions only build
the reader and writer; running them needs the ``spark-sql-kafka`` package on
the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The records that publishing ``lines`` produces: a null key and the line text as value."""
    return lines.select(
        F.lit(None).cast("string").alias("record_key"),
        F.col(value_col).cast("string").alias("record_value"),
    )


def publish_lines(lines: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    """Write every line as one unkeyed string record to ``topic`` (order holds within a partition only)."""
    records = topic_records(lines, value_col).select(F.col("record_value").alias("value"))
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of ``(value, offset, partition)`` from one topic; ``value`` is the line text.

    ``startingOffsets`` applies only when the checkpoint has no stored offsets,
    so a restarted query resumes where it stopped.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("value").cast("string").alias("value"),
        F.col("offset"),
        F.col("partition"),
    )
