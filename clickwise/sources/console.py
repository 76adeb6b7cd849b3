"""Console sink: print result rows or report blocks, optionally with a label.

A console is a debugging sink: it brings all rows to the Spark driver, one
partition after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def console_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """One printable line per row: ``label> (v1,v2,...)`` or just the tuple without a label.

    A single string column (such as a report block) is printed as it is.
    """
    if len(df.columns) == 1 and dict(df.dtypes)[df.columns[0]] == "string":
        body = F.coalesce(F.col(df.columns[0]), F.lit("null"))
    else:
        parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
        body = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    line = F.concat(F.lit(f"{label}> "), body) if label else body
    return df.select(line.alias("line"))


def print_console(df: DataFrame, label: str | None = None) -> None:
    """Print every line of ``df`` on the driver's standard output, one partition at a time."""
    for row in console_lines(df, label).toLocalIterator():
        print(row["line"])


def stream_to_console(df: DataFrame, label: str | None = None, output_mode: str = "append", checkpoint: str | None = None) -> StreamingQuery:
    """Start a streaming query that prints every row of each micro-batch, named after ``label``."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(lambda batch, _: print_console(batch, label))
    if label:
        writer = writer.queryName(label)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
