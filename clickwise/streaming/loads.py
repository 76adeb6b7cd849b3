"""Loading raw log lines into typed tables, with a quarantine for those that don't parse.

A load is a streaming query, so it remembers in its checkpoint which files or
offsets it has read: the next run loads only what is new. Each micro-batch writes
its typed rows and its malformed lines under its batch id. A batch that runs again
after a failure replaces its own files, so no line is lost or loaded twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.time import day_number
from clickwise.sources.access_log import tag_access_log
from clickwise.sources.csv_lines import LAYOUTS, tag_lines

#: Parser and event time of each kind of log; the kinds are also the names of their folders.
LOGS = {kind: (partial(tag_lines, layout=layout), "epoch_s") for kind, layout in LAYOUTS.items()} | {
    "access": (tag_access_log, "event_time")
}


def start_load(
    lines: DataFrame,
    tag: Callable[[DataFrame], DataFrame],
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that loads the stream ``lines`` (``value`` and any other columns).

    ``tag`` adds the typed columns and ``well_formed``. Typed rows go to ``table``,
    malformed lines, unchanged, to ``quarantine``. Both exist from the start, empty.
    """

    def split(tagged: DataFrame) -> dict[str, DataFrame]:
        return {
            table: tagged.where("well_formed").drop("value", "well_formed"),
            quarantine: tagged.where("not well_formed").select(lines.columns),
        }

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = tag(batch).persist()
        for path, rows in split(tagged).items():
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        tagged.unpersist()

    for path, rows in split(tag(lines)).items():
        lines.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{path}/batch_id=-1")
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """A table or quarantine written by ``start_load``."""
    return spark.read.parquet(path).drop("batch_id")


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of UTF-8 text files as a stream of lines (``value``), which end at line feeds only.

    A byte-order mark at the very start of a file marks its encoding and is no part of the first line.
    """
    return spark.readStream.option("lineSep", "\n").text(folder)


def load_log_files(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Load the new files in ``logs``/<kind> into typed tables in ``output``; return the lines per source and day.

    Columns ``source, event_day, line_count`` cover everything loaded so far. ``event_day``
    counts days from 1970-01-01 in UTC and is null for malformed lines.
    """
    queries = [
        start_load(
            read_log_files(spark, f"{logs}/{kind}"), tag, f"{output}/{kind}", f"{output}/malformed/source={kind}", f"{output}/checkpoints/{kind}"
        )
        for kind, (tag, _) in LOGS.items()
    ]
    for query in queries:
        query.awaitTermination()

    days = [
        read_loaded(spark, f"{output}/{kind}").select(F.lit(kind).alias("source"), day_number(time).alias("event_day"))
        for kind, (_, time) in LOGS.items()
    ]
    malformed = spark.read.parquet(f"{output}/malformed").select("source", F.lit(None).cast("long").alias("event_day"))
    lines = reduce(DataFrame.unionByName, [*days, malformed])
    return lines.groupBy("source", "event_day").agg(F.count("*").alias("line_count"))
