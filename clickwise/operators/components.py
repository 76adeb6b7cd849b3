"""Connected components of a table of links, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import stored


def _towards(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links whose first end's smallest neighbour is known. The struct lets Spark split the links of one busy end."""
    least = least.select(F.col("end.a").alias("a"), "least")
    return links.join(least, "a")


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.struct("a").alias("end")).agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(member, component) for every end of ``links`` (a, b), a component's id being its smallest member.

    Every round first ties the larger neighbours of each end, then the smaller
    ones, to the smallest neighbour. Links stay as many as they were or fewer,
    and a component becomes a star around its smallest member after a few rounds.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("member"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("member"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards(both, _smallest(both)).where("b > a")
        larger = larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = _towards(larger, _smallest(larger))
        ends = F.explode(F.array("a", "b")).alias("a")
        links = stored(smaller.select(ends, F.col("least").alias("b")).where("a <> b").distinct(), "links")
