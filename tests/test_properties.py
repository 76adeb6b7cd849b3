"""Laws the jobs must keep, checked on real tables and against brute-force references."""

import random
from collections import Counter

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwise import jobs
from clickwise.operators import topn
from clickwise.operators.components import components
from clickwise.operators.sequences import previous_rows
from clickwise.operators.windows import count_intervals
from clickwise.plans import ads, estimates, logins
from clickwise.sources.access_log import parse_access_log
from clickwise.sources.tables import read_table


def test_sliding_counts_sum_to_fanout(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    pv = read_table(spark, base, "user_behavior").where("behavior = 'pv'").count()
    total = jobs.item_view_counts(spark, base).agg(F.sum("view_count")).first()[0]
    assert total == 720 * pv


def test_channel_counts_sum_to_total(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    by_channel = jobs.marketing_by_channel(spark, base).groupBy("window_end").agg(F.sum("event_count").alias("s"))
    total = jobs.marketing_total(spark, base).select("window_end", "event_count")
    diff = by_channel.join(total, "window_end", "full").where(~F.col("s").eqNullSafe(F.col("event_count")))
    assert diff.count() == 0


def test_status_laws(spark, data_dir):
    base = f"{data_dir}/odd"
    clicks = read_table(spark, base, "ad_click_log")
    status = ads.ad_click_status(clicks)
    assert status.count() == clicks.count()
    per_group = status.groupBy("user_id", "ad_id", "click_day").agg(
        F.count_if(F.col("status") == "kept").alias("k"), F.count_if(F.col("status") == "warned").alias("w")
    )
    assert per_group.where("k > 100 OR w > 1").count() == 0


def test_previous_rows_equals_lag_on_skewed_keys(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(3000):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        rows.append((seq, user, rng.randint(0, 20000)))
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, epoch_s bigint")
    got = previous_rows(df, ["user_id"], ["epoch_s", "seq"], F.floor(F.col("epoch_s") / 500), ["seq"], 2)
    w = Window.partitionBy("user_id").orderBy("epoch_s", "seq")
    want = df.select("seq", F.lag("seq", 1).over(w).alias("p1"), F.lag("seq", 2).over(w).alias("p2"))
    a = {r["seq"]: (r["prev1"]["seq"] if r["prev1"] else None, r["prev2"]["seq"] if r["prev2"] else None) for r in got.collect()}
    b = {r["seq"]: (r["p1"], r["p2"]) for r in want.collect()}
    assert a == b


def _bursts_reference(rows, span=2, min_fails=2):
    """Plain per-user state machine over (epoch_s, seq) order."""
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r["epoch_s"], r["seq"]))
        state = None
        for r in rs:
            fail = r["event_type"] == "fail"
            if state and r["epoch_s"] >= state[0] + span:
                if state[3] >= min_fails:
                    out.append((user, state[1], state[0], state[2], state[3]))
                state = None
            if state:
                state = (state[0], state[1], r["epoch_s"], state[3] + 1) if fail else None
            elif fail:
                state = (r["epoch_s"], r["seq"], r["epoch_s"], 1)
        if state and state[3] >= min_fails:
            out.append((user, state[1], state[0], state[2], state[3]))
    return sorted(out)


def test_bursts_match_reference(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    table = read_table(spark, base, "login_log")
    want = _bursts_reference([r.asDict() for r in table.collect()])
    got = sorted(tuple(r) for r in logins.login_failure_bursts(table).collect())
    assert got == want


def test_estimates_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    behavior = read_table(spark, base, "user_behavior")
    exact = jobs.hourly_unique_visitors(spark, base).toPandas().set_index("window_start")["unique_visitors"]
    est = estimates.approx_hourly_unique_visitors(behavior).toPandas().set_index("window_start")["unique_visitors_est"]
    assert set(est.index) == set(exact.index)
    est = est.reindex(exact.index)
    assert ((est - exact).abs() <= 0.05 * exact).all()
    reach = estimates.approx_daily_item_reach(behavior).toPandas()
    pv = behavior.where("behavior = 'pv'").withColumn("view_day", F.to_date(F.timestamp_seconds("epoch_s")))
    truth = pv.groupBy("view_day", "item_id").agg(F.count_distinct("user_id").alias("u")).toPandas()
    merged = reach.merge(truth, on=["view_day", "item_id"])
    assert len(merged) == len(reach) == len(truth)
    assert ((merged["viewers_est"] - merged["u"]).abs() <= 0.05 * merged["u"]).all()
    assert (merged["viewers_est"] <= merged["page_views"]).all()


def test_heavy_items_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    behavior = read_table(spark, base, "user_behavior")
    got = estimates.approx_heavy_items_daily(behavior).toPandas()
    pv = behavior.where("behavior = 'pv'").withColumn("view_day", F.to_date(F.timestamp_seconds("epoch_s")))
    counts = pv.groupBy("view_day", "item_id").count().toPandas()
    totals = counts.groupby("view_day")["count"].sum().rename("n").reset_index()
    counts = counts.merge(totals, on="view_day")
    must = counts[counts["count"] >= 0.01 * counts["n"]]
    merged = got.merge(counts, on=["view_day", "item_id"], how="left")
    assert set(zip(must["view_day"], must["item_id"])) <= set(zip(got["view_day"], got["item_id"]))
    assert (merged["count"] >= 0.009 * merged["n"]).all()
    assert (merged["count_est"] >= merged["count"]).all()
    assert (merged["count_est"] <= merged["count"] + 0.001 * merged["n"]).all()
    assert (merged["day_total"] == merged["n"]).all()
    assert isinstance(got, pd.DataFrame)


def test_components_of_a_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (200, 300)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {i: 0 for i in range(41)} | {200: 200, 300: 200}


def test_rare_items_are_left_out_of_rankings_early(spark):
    # Made-up views: three items all the time, many once, and a quiet end with rare items only.
    rng = random.Random(3)
    rows = [(item, t) for t in range(0, 4000, 10) for item in (1, 2, 3)] + [(100 + i, rng.randrange(4000)) for i in range(500)]
    rows += [(1000 + i % 40, 4000 + rng.randrange(3000)) for i in range(150)]
    views = spark.createDataFrame(rows, "item long, t long")
    able = {r.item for r in topn.contenders(views, "t", "item", 600, 3).collect()}
    assert {1, 2, 3} <= able and len(able) < 250
    counts = Counter((end, item) for item, t in rows for end in range(t // 60 * 60 + 60, t // 60 * 60 + 660, 60))
    want = []
    for end in {end for end, _ in counts}:
        best = sorted((-n, item) for (e, item), n in counts.items() if e == end)[:3]
        want += [(end, rank, item, -n) for rank, (n, item) in enumerate(best, 1)]
    found = topn.sliding_top_n(views, "t", "item", 600, 60, 3).collect()
    assert sorted((r.window_end, r.rank, r.item, r["count"]) for r in found) == sorted(want)


def test_rare_items_are_kept_only_near_windows_that_can_rank_them(spark):
    # Made-up views: three items all the time, and rare ones that are seen at the very start and once more later.
    rows = [(item, t) for t in range(0, 6000, 10) for item in (1, 2, 3)]
    rows += [(100 + i, t) for i in range(50) for t in (i, 3000 + i)]
    able = topn.contenders(spark.createDataFrame(rows, "item long, t long"), "t", "item", 600, 3).collect()
    assert {r.slot for r in able if r.item >= 100} == {0}
    assert {(r.item, r.slot) for r in able} >= {(item, slot) for item in (1, 2, 3) for slot in range(0, 6000, 300)}


def test_blocks_of_a_run_cover_it_once(spark):
    runs = [(a, b) for a in range(-9, 9) for b in range(a + 1, a + 40)]
    found = topn._canonical_blocks(spark.createDataFrame([(i, 1, *run) for i, run in enumerate(runs)], "run long, count long, a long, b long"), "run")
    covered, blocks = [[] for _ in runs], Counter()
    for r in found.collect():
        covered[r.run] += range(r.node << r.lvl, (r.node + 1) << r.lvl)
        blocks[r.run, r.lvl] += 1
    assert [sorted(c) for c in covered] == [list(range(a, b)) for a, b in runs]
    assert max(blocks.values()) <= 2


def test_a_log_line_is_split_once(spark):
    lines = spark.createDataFrame([(1, "10.0.0.1 - - 04/03/2024:00:00:21 +0000 GET /")], "line_no long, value string")
    plan = parse_access_log(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_change_points_are_not_shuffled(spark):
    views = spark.createDataFrame([(1, 5)], "item long, t long")
    plan = count_intervals(views, "t", "item", 600, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
