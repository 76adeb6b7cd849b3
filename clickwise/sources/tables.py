"""Declared schemas of the clickstream tables and a typed reader.

Every job reads its input with an explicit schema, so Parquet scans prune to the
columns a job uses and no schema is inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Behaviour events: one row per user action (page view, cart, favourite, buy).
USER_BEHAVIOR = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

# Raw web-server access log lines.
ACCESS_LOG = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# App marketing events; times in milliseconds.
MARKETING_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("epoch_ms", T.LongType()),
    ]
)

# Ad clicks with the clicking user's region.
AD_CLICK_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

# Login attempts.
LOGIN_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

# Raw comma-separated lines of the behaviour, ad click and login files.
CSV_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "csv_lines": CSV_LINES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one clickstream table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)
