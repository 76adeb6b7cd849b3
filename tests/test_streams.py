"""Continuous jobs on small made-up inputs that arrive in several runs, with a restart before each."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators.windows import sliding_counts
from clickwise.sources.tables import SCHEMAS, read_table_stream
from clickwise.plans import marketing
from clickwise.streaming import jobs as streams
from clickwise.streaming import ledger, stateful
from clickwise.streaming.capped import start_click_cap
from clickwise.streaming.loads import load_log_files
from clickwise.streaming.ranked import line_report
from clickwise.streaming.revised import partition_counts, start_revised_counts, start_revised_top_n

DAY = 86400


def run_in_parts(spark, folder, table, build, parts):
    """Feed ``parts`` one after another, restarting the job from its checkpoint each time."""
    for rows in parts:
        spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(f"{folder}/in")
        query = streams.start(build(read_table_stream(spark, f"{folder}/in", table)), f"{folder}/out", f"{folder}/ckpt")
        query.awaitTermination()
    return spark.read.parquet(f"{folder}/out")


def run_job(spark, folder, schema, start, parts):
    """Feed ``parts`` one after another to the job that ``start`` makes of a stream, restarting it each time."""
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        start(spark.readStream.schema(schema).parquet(f"{folder}/in")).awaitTermination()


def click_cap(folder, **options):
    return lambda s: start_click_cap(s, *(f"{folder}/{name}" for name in ("tagged", "warnings", "counts", "ckpt")), **options)


def test_late_clicks_are_tagged_across_restarts(spark, tmp_path):
    def click(seq, t):
        return (seq, 1, 7, "north", "town", t)

    parts = [
        [click(1, 5 * DAY), click(2, 5 * DAY + 1)],
        [click(3, DAY), click(4, 5 * DAY + 2)],  # four days behind
        [click(5, DAY + 1)],
    ]
    run_job(spark, tmp_path, SCHEMAS["ad_click_log"], click_cap(tmp_path, cap=1), parts)
    found = streams.read_ranked(spark, f"{tmp_path}/tagged")
    assert sorted((r.seq, r.click_number, r.status) for r in found.collect()) == [
        (1, 1, "kept"), (2, 2, "warned"), (3, 1, "kept"), (4, 3, "dropped"), (5, 2, "warned")
    ]
    warnings = streams.read_ranked(spark, f"{tmp_path}/warnings").collect()
    assert {(r.user_id, r.ad_id, str(r.click_day), r.warned_at) for r in warnings} == {
        (1, 7, "1970-01-06", 5 * DAY + 1), (1, 7, "1970-01-02", DAY + 1)
    }
    assert len(warnings) == 2


def test_click_numbers_go_on_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "FOLD", 3)
    parts = [[(10 * b + i, i % 2, 7, "north", None, b % 2 * DAY) for i in range(3)] for b in range(11)]
    parts[4] += parts[4][:1]  # a click delivered again
    run_job(spark, tmp_path, SCHEMAS["ad_click_log"], click_cap(tmp_path, cap=4), parts)
    seen, want = Counter(), []
    for seq, user, _, _, _, t in (row for part in parts for row in sorted(part, key=lambda r: r[0])):
        seen[user, t] += 1
        want.append((seq, seen[user, t]))
    found = streams.read_ranked(spark, f"{tmp_path}/tagged")
    assert sorted((r.seq, r.click_number) for r in found.collect()) == sorted(want)


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    parts = [[(i, 1, 7, "north", None, i) for i in range(4 * b, 4 * b + 4)] for b in range(3)]
    run_job(spark, tmp_path, SCHEMAS["ad_click_log"], click_cap(tmp_path, cap=5), parts)
    files = {name: set((tmp_path / name).rglob("part-*")) for name in ("tagged", "warnings")}
    for name in ("2", ".2.crc"):  # as if the job had stopped just before it noted its last batch
        (tmp_path / "ckpt" / "commits" / name).unlink()
    run_job(spark, tmp_path, SCHEMAS["ad_click_log"], click_cap(tmp_path, cap=5), [[(99, 1, 7, "north", None, 99)]])
    found = streams.read_ranked(spark, f"{tmp_path}/tagged").collect()
    assert sorted((r.seq, r.click_number) for r in found) == [*((i, i + 1) for i in range(12)), (99, 13)]
    assert all(old <= set((tmp_path / name).rglob("part-*")) for name, old in files.items())


def test_few_tables_cover_many_batches():
    for batch_id in (0, 1, 15, 16, 17, 255, 256, 1000, 100_000):
        blocks = ledger.blocks_before(batch_id)
        assert [start for start, _ in blocks] == [0, *(start + size for start, size in blocks)][: len(blocks)]
        assert sum(size for _, size in blocks) == batch_id
        assert len(blocks) <= 15 * 5
    assert max(len(ledger.blocks_before(i)) for i in range(1000)) <= 33


def test_every_log_line_is_accounted_for(spark, tmp_path):
    def line(number, t, url="/a"):
        return (number, f"ip - - 01/01/1970:{t // 3600:02}:{t // 60 % 60:02}:{t % 60:02} +0000 GET {url}")

    parts = [
        [line(1, 1000), line(2, 1001, "/b"), (3, "made-up junk")],
        [line(4, 5000), (5, "")],
        [line(6, 4938), line(7, 4942), line(8, 1002), line(9, 5001)],  # 4935 is the watermark: 8 finds no open window
        [line(10, 4400), line(11, 9000)],
        [line(12, 99_00)],
    ]

    def start(s):
        return streams.start_hot_urls(s, *(f"{tmp_path}/{name}" for name in ("out", "malformed", "state", "ckpt")))

    run_job(spark, tmp_path, SCHEMAS["access_log"], start, parts)
    report = {r.batch_id: tuple(r)[1:] for r in line_report(spark, f"{tmp_path}/state").collect()}
    assert report == {0: (3, 1, 2, 0, 0), 1: (2, 1, 1, 0, 0), 2: (4, 0, 3, 1, 1), 3: (2, 0, 1, 1, 0), 4: (1, 0, 1, 0, 0)}
    assert {r.line_no for r in streams.read_ranked(spark, f"{tmp_path}/malformed").collect()} == {3, 5}
    found = {(r.window_end, r.rank): (r.url, r.view_count) for r in streams.read_ranked(spark, f"{tmp_path}/out").collect()}
    assert found[1005, 1] == ("/a", 1) and found[1005, 2] == ("/b", 1)
    assert found[5000, 1] == ("/a", 3)  # the late line at 4400 still counts in this open window
    assert (1610, 1) not in found and min(found) == (1005, 1)


@pytest.mark.parametrize(
    "start, batch, fold",
    [
        (streams.start_marketing_by_channel, marketing.marketing_by_channel, 2),
        (streams.start_marketing_total, marketing.marketing_total, 16),
    ],
)
def test_closed_windows_equal_batch_where_nothing_is_late(spark, tmp_path, monkeypatch, start, batch, fold):
    monkeypatch.setattr(ledger, "FOLD", fold)
    channels = ["web", None, "appstore"]
    events = [("u", "UNINSTALL" if i % 7 == 0 else "CLICK", channels[i % 3], i * 170_500) for i in range(120)]
    parts = [events[i : i + 24] for i in range(0, 120, 24)] + [[("end", "CLICK", "web", 10**10)]]
    folders = [f"{tmp_path}/{name}" for name in ("out", "state", "ckpt")]
    run_job(spark, tmp_path, SCHEMAS["marketing_events"], lambda s: start(s, *folders), parts)
    want = batch(spark.createDataFrame(events, SCHEMAS["marketing_events"]))
    found = streams.read_ranked(spark, f"{tmp_path}/out").select(want.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("first, warnings", [(95, 1), (94, 0)])
def test_failures_up_to_five_seconds_late_count(spark, tmp_path, first, warnings):
    parts = [
        [(1, 9, "ip", "success", 100)],
        [(2, 1, "ip", "fail", first), (3, 1, "ip", "fail", 96)],
        [(4, 9, "ip", "success", 500)],
        [(5, 9, "ip", "success", 501)],
    ]
    found = run_in_parts(spark, tmp_path, "login_log", streams.login_fail_event_order_stream, parts)
    assert found.where(F.col("user_id") == 1).count() == warnings


def test_bursts_across_restarts(spark, tmp_path):
    def login(seq, user, t, event="fail"):
        return (seq, user, "ip", event, t)

    parts = [
        [login(1, 1, 100), login(2, 2, 101), login(3, 3, 100)],
        [login(4, 1, 101), login(5, 2, 102, "success"), login(6, 2, 102), login(7, 1, 102)],
        [login(8, 3, 101), login(9, 9, 106, "success")],  # five seconds late, then time moves on
        [login(10, 9, 500, "success")],
        [login(11, 9, 900, "success")],
    ]
    found = run_in_parts(spark, tmp_path, "login_log", streams.login_failure_bursts_stream, parts)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 100, 101, 2), (3, 3, 100, 101, 2)]


def test_revised_counts_include_late_rows(spark, tmp_path):
    parts = [[("/a", 3595), ("/b", 3601)], [("/a", 9000), ("/a", 9000)], [("/a", 3598), ("/b", 20)]]
    for rows in parts:
        spark.createDataFrame(rows, "url string, t long").write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("url string, t long").parquet(f"{tmp_path}/in")
        folders = (f"{tmp_path}/{name}" for name in ("out", "panes", "ckpt"))
        start_revised_counts(stream, "t", "url", 600, 5, "views", *folders).awaitTermination()
    rows = spark.createDataFrame([r for part in parts for r in part], "url string, t long")
    want = sliding_counts(rows, "t", "url", 600, 5, "views")
    found = spark.read.parquet(f"{tmp_path}/out").select(want.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_rankings_are_revised_until_late_rows_are_too_late(spark, tmp_path):
    parts = [[("/a", 1000)], [("/b", 1001), ("/b", 1001), ("/a", 1700)], [("/c", 1002), ("/c", 1002), ("/c", 1002)]]
    for rows in parts:
        spark.createDataFrame(rows, "url string, t long").write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("url string, t long").parquet(f"{tmp_path}/in")
        folders = (f"{tmp_path}/{name}" for name in ("out", "state", "ckpt"))
        start_revised_top_n(stream, "t", "url", 600, 5, 1, "views", *folders, lateness=110).awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/out")

    def revisions(end):
        return [(r.batch_id, r.url, r.views) for r in found.where(F.col("window_end") == end).orderBy("batch_id").collect()]

    assert revisions(1590) == [(0, "/a", 1), (1, "/b", 2)]  # final: 1700 is 110 past its end
    assert revisions(1595) == [(0, "/a", 1), (1, "/b", 2), (2, "/c", 3)]
    assert revisions(2300) == [(1, "/a", 1)]


def test_log_files_are_loaded_once(spark, tmp_path):
    def add(kind, name, text):
        (tmp_path / "logs" / kind).mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / kind / name).write_bytes(text.encode())

    def load():
        return {tuple(r) for r in load_log_files(spark, f"{tmp_path}/logs", f"{tmp_path}/tables").collect()}

    # Made-up lines; a carriage return or U+2028 ends no line.
    add("behavior", "a.txt", "1,2,3,pv,86400\r\n1,2,3,p\u2028v,86399\n\n1,2,3,pv,-1\n1,2,3,pv,-9223372036854775808\n")
    add("ad_click", "a.txt", "1,2,north,town,5\n1,2,north,town,5")
    add("login", "a.txt", "")
    add("access", "a.txt", "ip - - 02/01/1970:00:00:00 +0800 GET /a\nip - - 32/01/1970:00:00:00 +0800 GET /a\n")
    first = {
        ("behavior", 1, 1), ("behavior", 0, 1), ("behavior", None, 1), ("behavior", -1, 1), ("behavior", -106751991167301, 1),
        ("ad_click", 0, 2), ("access", 1, 1), ("access", None, 1),
    }
    assert load() == first
    assert load() == first
    add("login", "b.txt", "1,ip,fail,7\nx,ip,fail,7\n")
    assert load() == first | {("login", 0, 1), ("login", None, 1)}
    malformed = spark.read.parquet(f"{tmp_path}/tables/malformed")
    assert {(r.source, r.value) for r in malformed.collect()} == {
        ("behavior", ""), ("login", "x,ip,fail,7"), ("access", "ip - - 32/01/1970:00:00:00 +0800 GET /a")
    }


def test_no_window_is_shuffled_for_revised_counts(spark):
    known = spark.createDataFrame([("/a", 0, 2), ("/b", 1200, 1)], "url string, pane long, count long")
    touched = spark.createDataFrame([(0,), (1200,)], "first_end long")
    found = partition_counts(known, touched, "url", 600, 5, "views")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
    want = {(end, "/a", 2) for end in range(5, 600, 5)} | {(end, "/b", 1) for end in range(1205, 1800, 5)}
    assert {(r.window_end, r.url, r.views) for r in found.collect()} == want


def test_carts_share_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stateful, "REMINDER_GROUPS", 8)
    rows = [(i, i % 50, i, None, "cart", 5 + i % 3) for i in range(200)]
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).write.parquet(f"{tmp_path}/in")
    carts = stateful.cart_reminders_stream(read_table_stream(spark, f"{tmp_path}/in", "user_behavior"))
    query = streams.start(carts, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    query.awaitTermination()
    assert 0 < query.recentProgress[0].stateOperators[0].numRowsTotal <= 8


def test_carts_without_purchase_or_another_cart():
    # Made-up rows of two users: (user, item, time, whether it is a purchase).
    rows = [(1, 7, 0, False), (1, 7, 10, False), (1, 7, 10, False), (1, 7, 20, True), (1, 8, 5, False), (1, 8, 5, True), (2, 7, 0, True), (2, 7, 1, False)]
    found, is_open = stateful.undecided_carts(*map(np.array, zip(*rows)), wait=10)
    assert [tuple(column[i] for column in found) for i in np.flatnonzero(is_open)] == [(1, 7, 0, False), (1, 7, 10, False), (2, 7, 1, False)]
    found, is_open = stateful.undecided_carts(*map(np.array, zip(*rows)), wait=11)
    assert [tuple(column[i] for column in found) for i in np.flatnonzero(is_open)] == [(2, 7, 1, False)]
