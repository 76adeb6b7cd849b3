"""The tables that jobs write beside the one they return."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickwise import jobs
from clickwise.sources.csv_lines import BEHAVIOR_LAYOUT, tag_lines
from clickwise.streaming.loads import read_loaded, start_load

PARSERS = [
    (jobs.parse_behavior_lines, "behavior"),
    (jobs.parse_ad_click_lines, "ad_click"),
    (jobs.parse_login_lines, "login"),
    (jobs.parse_access_log, "access"),
]


@pytest.mark.parametrize("job, kind", PARSERS, ids=[kind for _, kind in PARSERS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_line_is_typed_or_set_aside(spark, data_dir, tmp_path, job, kind, tables):
    base = f"{data_dir}/{tables}"
    job(spark, base, str(tmp_path))
    typed, malformed = (spark.read.parquet(f"{tmp_path}/{name}") for name in (kind, "malformed"))
    if kind == "access":
        lines = spark.read.parquet(f"{base}/access_log.parquet")
    else:
        lines = spark.read.parquet(f"{base}/csv_lines.parquet").where(F.col("kind") == kind)
    assert malformed.count() > 0
    found = typed.select("line_no").unionAll(malformed.select("line_no"))
    assert sorted(found.collect()) == sorted(lines.select("line_no").collect())


def test_clicks_under_the_cap_and_warnings_are_written(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    counts = jobs.ad_clicks_by_province(spark, base, str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/kept_clicks")
    assert counts.agg(F.sum("click_count")).first()[0] == 720 * kept.count()
    assert kept.groupBy("user_id", "ad_id", "click_day").count().agg(F.max("count")).first()[0] == 100
    warnings = spark.read.parquet(f"{tmp_path}/warnings")
    assert sorted(warnings.collect()) == sorted(jobs.ad_click_warnings(spark, base).collect())


def test_hot_urls_count_all_lines_and_replace_no_table(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    ranked = jobs.hot_urls(spark, base, str(tmp_path)).count()
    lines = {r.well_formed: r.lines for r in spark.read.parquet(f"{tmp_path}/line_counts").collect()}
    assert lines[False] > 0
    assert sum(lines.values()) == spark.read.parquet(f"{base}/access_log.parquet").count()
    with pytest.raises(AnalysisException):
        jobs.hot_urls(spark, base, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/hot_urls").count() == ranked


def test_published_lines_are_ingested(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    jobs.publish_lines_to_topic(spark, base, str(tmp_path))
    topic = spark.readStream.schema("record_key string, record_value string").parquet(f"{tmp_path}/behavior_topic")
    lines = topic.select(F.col("record_value").alias("value"))
    folders = (f"{tmp_path}/{name}" for name in ("behavior", "malformed", "checkpoint"))
    start_load(lines, lambda batch: tag_lines(batch, BEHAVIOR_LAYOUT), *folders).awaitTermination()
    want = jobs.parse_behavior_lines(spark, base).drop("line_no")
    assert sorted(read_loaded(spark, f"{tmp_path}/behavior").collect()) == sorted(want.collect())
