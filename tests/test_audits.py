"""Gaps, trees, visits and rolled-up traffic on made-up rows, checked against plain loops."""

import random
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from emporia.operators import dimensions
from emporia.plans import audits, clicks
from emporia.plans.common import Warehouse
from emporia.schemas import DIMENSION_STORE_COLUMNS
from emporia.streaming import visits
from tests.helpers import spark_rows


def test_gaps_do_not_depend_on_blocks(spark):
    r = random.Random(1)
    messages = [(t, o, r.random() < .6) for t in ("a", "b") for o in range(-30, 400) if r.random() < (.2 if 100 < o < 200 else .8)]
    want = []
    for topic in ("a", "b"):
        held = {o: d for t, o, d in messages if t == topic}
        good = sorted(o for o, d in held.items() if d)
        want += [(topic, a + 1, b - 1, n := sum(a < o < b for o in held), b - a - 1 - n) for a, b in zip(good, good[1:]) if b > a + 1]
    table = spark.createDataFrame(messages, "topic string, topic_offset bigint, delivered boolean")
    for block in (7, 1_000_000):
        assert sorted(tuple(g) for g in audits.offset_gaps(table, block).collect()) == sorted(want)


def test_paths_of_deep_broken_and_circular_trees(spark):
    parents = {i: i - 1 for i in range(1, 40)} | {50: 51, 51: 52, 52: 50, 53: 51, 60: 60, 70: 999, 71: None, 72: 70}
    want = {}
    for c in parents:
        way = [c]
        while parents[way[-1]] in parents and parents[way[-1]] not in way:
            way.append(parents[way[-1]])
        top = parents[way[-1]]
        want[c] = (len(way), "_".join(map(str, way[::-1])), "cycle" if top in way else "root" if top == 0 else "missing")
    table = spark.createDataFrame([(c, p, f"n{c}") for c, p in parents.items()], "catId bigint, parentId bigint, catName string")
    got = audits.tree_paths(table).collect()
    assert {g["catId"]: (g["depth"], g["idPath"], g["ending"]) for g in got} == want
    assert all(g["names"] == [f"n{c}" for c in g["idPath"].split("_")] for g in got)


def test_applying_snapshot_changes_gives_the_snapshot(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/odd")
    store = dimensions.bootstrap_then_sync(wh.snapshots(), wh.table("change_rows"))
    snapshot, changes = dimensions.bootstrap(wh.snapshots()), audits.dimension_snapshot_changes(spark, f"{data_root}/odd").cache()
    applied = store.join(changes, ["dimension", "id"], "left_anti").unionByName(changes.filter("action != 'delete'").drop("action"))
    assert changes.count() > 0 and spark_rows(applied.select(*DIMENSION_STORE_COLUMNS)) == spark_rows(snapshot)


def test_visits_across_midnight_and_pauses(spark):
    r = random.Random(2)
    hits = [(ip, 1_772_000_000 + r.randint(0, 400_000), n, r.choice([None, f"/p{n}"])) for n, ip in enumerate(r.choices(["a", "a", "a", "b", "c "], k=900))]
    hits += [("crawler", 1_772_000_000 + 600 * n, 1000 + n, "/") for n in range(900)]
    by_client = defaultdict(list)
    for ip, second, offset, page in hits:
        by_client[ip].append((second, offset, page))
    want = []
    for ip, views in by_client.items():
        runs = []
        for view in sorted(views, key=lambda v: v[:2]):
            if not runs or view[0] - runs[-1][-1][0] > 1800:
                runs.append([])
            runs[-1].append(view)
        want += [(ip, run[-1][0] - run[0][0], len(run), run[0][2], run[-1][2]) for run in runs]
    table = spark.createDataFrame(hits, "ip string, second bigint, topic_offset bigint, page string").withColumn(
        "time", F.date_format(F.timestamp_seconds("second"), "yyyy-MM-dd HH:mm:ss"))
    got = visits.sessions(table).select("ip", "durationSeconds", "pageViews", "entryPage", "exitPage").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_rolled_up_visitors_are_close_to_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for name in ("access_log", "ip_ranges"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    exact = {r[:3]: r[3:] for r in con.execute(visits.EXACT_TRAFFIC_SQL.format(clicks=clicks.CLICK_LOG_WIDE_SQL)).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in visits.traffic_rollup(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for place, (views, visitors) in exact.items():
        assert got[place][0] == views and abs(got[place][1] - visitors) <= 0.05 * visitors
