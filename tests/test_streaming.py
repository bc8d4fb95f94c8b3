"""Streams equal batches: several files, replays, restarts and out-of-order batches."""

import random

from pyspark.sql import functions as F

from emporia.functions.positions import log_position
from emporia.plans import order_detail
from emporia.plans.common import Warehouse
from emporia.schemas import CHANGE_ROWS, ORDER_DETAIL_COLUMNS
from emporia.sources.tables import stream_folder
from emporia.streaming import jobs, sinks
from tests.helpers import spark_rows


def _split(df, folder, parts):
    for part in range(parts):
        df.filter(F.pmod(F.xxhash64("logfileName", "logfileOffset", "rowIndex"), F.lit(parts)) == part) \
          .write.parquet(f"{folder}/part={part}")


def test_stream_equals_batch_and_survives_restart(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    wh = Warehouse(spark, base)
    incoming, work = str(tmp_path / "incoming"), str(tmp_path / "work")
    changes = wh.table("change_rows")
    _split(changes, incoming, 4)
    stream = lambda: stream_folder(spark, incoming, CHANGE_ROWS + ", part INT", max_files_per_trigger=1).drop("part")
    dims = wh.dimensions()
    jobs.run_order_detail(stream(), dims, work)
    # A second run on the same checkpoint finds nothing new and writes nothing twice.
    jobs.run_order_detail(stream(), dims, work)
    streamed = sinks.read_appended_json(spark, f"{work}/json", jobs.ORDER_DETAIL_SCHEMA)
    assert spark_rows(streamed) == spark_rows(order_detail.order_detail_wide(spark, base))
    keyed = jobs.read_keyed_detail(spark, f"{work}/keyed")
    assert spark_rows(keyed) == spark_rows(order_detail.order_detail_keyed_table(spark, base))


def test_keyed_table_ignores_batch_order_and_replays(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    lines = order_detail.order_lines(Warehouse(spark, base).table("change_rows"), positions=True)
    rows = lines.withColumn("position", log_position()).drop("eventType", "logfileName", "logfileOffset", "rowIndex")
    parts = [rows.filter(F.pmod(F.col("ogId") + F.col("goodsNum"), F.lit(3)) == p) for p in range(3)]
    order = [2, 0, 1, 0]  # out of order, with the first-applied batch replayed later
    random.Random(1).shuffle(order)
    table = sinks.KeyedTable(str(tmp_path / "keyed"), ["ogId"], "position", range_width=1000)
    for p in order + [2]:
        table.upsert(parts[p])
    got = table.read(spark).select(*order_detail.LINE_COLUMNS)
    expected = order_detail.sink_keyed_upsert(spark, base).select(*order_detail.LINE_COLUMNS)
    assert spark_rows(got) == spark_rows(expected)


def test_live_dimensions_apply_before_facts(spark, tmp_path):
    # Made-up changes: one batch renames goods 1 and then sells it.
    schema = CHANGE_ROWS
    def change(offset, table, event, image):
        return ("mysql-bin.000001", offset, 0, "shop", table, event, image, 0)
    batch = [
        change(1, "goods", "update", {"goodsId": "1", "goodsName": "new", "shopId": "7", "goodsCatId": "0",
                                       "shopPrice": "1.0"}),
        change(2, "order_goods", "insert", {"ogId": "10", "orderId": "5", "goodsId": "1", "goodsNum": "1",
                                             "goodsPrice": "2.0", "goodsName": "line"}),
    ]
    folder = str(tmp_path / "changes")
    spark.createDataFrame(batch, schema).write.parquet(f"{folder}/part=0")
    store = jobs.dimension_store(str(tmp_path / "store"))
    goods = spark.createDataFrame([(1, "old", 0, 0, 1.0)],
                                  "goodsId bigint, goodsName string, shopId bigint, goodsCatId int, shopPrice double")
    shops = spark.createDataFrame([(7, 0, "shop seven", None)],
                                  "shopId bigint, areaId bigint, shopName string, shopCompany string")
    jobs.bootstrap_store(store, {"goods": goods, "shops": shops})
    work = str(tmp_path / "work")
    process = jobs.live_order_detail_batches(store, f"{work}/json", jobs.keyed_detail_table(f"{work}/keyed"),
                                             f"{work}/rejects")
    jobs.run(stream_folder(spark, folder, schema + ", part INT").drop("part"), process, f"{work}/checkpoint")
    rows = jobs.read_keyed_detail(spark, f"{work}/keyed").collect()
    assert [(r.ogId, r.goodsName, r.shopId, r.shopName) for r in rows] == [(10, "line", 7, "shop seven")]
    dims = jobs.store_dimensions(spark, store)
    assert dims.goods.filter("goodsId = 1").first().goodsName == "new"
    assert set(ORDER_DETAIL_COLUMNS) <= set(jobs.read_keyed_detail(spark, f"{work}/keyed").columns)


def test_orders_stream_splits_rows_and_rejects(spark, data_root, tmp_path):
    from emporia.plans import changes
    base = f"{data_root}/odd"
    folder = str(tmp_path / "changes")
    Warehouse(spark, base).table("change_rows").write.parquet(f"{folder}/part=0")
    work = str(tmp_path / "orders")
    jobs.run_orders(stream_folder(spark, folder, CHANGE_ROWS + ", part INT").drop("part"), work)
    assert spark.read.text(f"{work}/json").count() == changes.project_orders(spark, base).count()
    rejected = spark.read.parquet(f"{work}/rejects").count()
    orders_rows = Warehouse(spark, base).table("change_rows").filter("tableName = 'orders'").count()
    assert rejected + changes.project_orders(spark, base).count() == orders_rows


def test_store_rewritten_by_another_session_reads_fresh(spark, tmp_path):
    other = spark.newSession()
    table = sinks.KeyedTable(str(tmp_path / "store"), ["id"], "pos")
    table.upsert(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "id bigint, pos int, v string"))
    assert {r.v for r in table.read(other).collect()} == {"a", "b"}
    table.upsert(spark.createDataFrame([(1, 2, "c")], "id bigint, pos int, v string"))
    assert {(r.id, r.v) for r in table.read(other).collect()} == {(1, "c"), (2, "b")}


def _upserted(spark, table):
    return {(r.id, r.v) for r in table.read(spark).collect()}


def test_keyed_table_survives_a_write_that_dies(spark, tmp_path):
    table = sinks.KeyedTable(str(tmp_path / "t"), ["id"], "pos", range_width=100)
    rows = lambda *r: spark.createDataFrame(list(r), "id bigint, pos int, v string")
    table.upsert(rows(*[(i, 1, "a") for i in range(300)]))
    before = _upserted(spark, table)
    batch = rows((5, 2, "b"), (7, 0, "late"), (450, 1, "new"))
    table.write_version(batch)  # dies before publishing
    (tmp_path / "t" / "manifests" / "000000000002.json.draft").write_text("{")  # and within it
    assert _upserted(spark, table) == before
    table.upsert(batch)
    want = before - {(5, "a")} | {(5, "b"), (450, "new")}
    assert _upserted(spark, table) == want
    table.upsert(batch)
    assert _upserted(spark, table) == want
    folders = {f.parent for f in (tmp_path / "t" / "data").rglob("*.parquet")}
    assert all(len(list(f.glob("*.parquet"))) == 1 for f in folders)


def test_keyed_table_opens_current_folders_only_and_deletes_old_ones(spark, tmp_path):
    path = str(tmp_path / "t")
    patient, hasty = (sinks.KeyedTable(path, ["id"], "pos", range_width=10, keep_seconds=s) for s in (3600, 0))
    rows = lambda *r: spark.createDataFrame(list(r), "id bigint, pos int, v string")
    patient.upsert(rows(*[(i, 0, "a") for i in range(30)]))
    for n in range(1, 26):
        patient.upsert(rows((5, n, f"b{n}")))
    reader = patient.read(spark)
    assert len(reader.inputFiles()) == 3 and len(list((tmp_path / "t" / "data").iterdir())) == 26
    for n in range(26, 51):
        hasty.upsert(rows((15, n, f"c{n}")))
    want = {(i, "a") for i in range(30)} - {(5, "a")} | {(5, "b25")}
    assert {(r.id, r.v) for r in reader.collect()} == want  # a reader that began before still has its files
    assert _upserted(spark, hasty) == want - {(15, "a")} | {(15, "c50")}
    assert len(hasty.read(spark).inputFiles()) == 3 and len(list((tmp_path / "t" / "data").iterdir())) == 27


def test_snapshot_reload_overwrites_by_id(spark, tmp_path):
    # Made-up goods: 1 is changed, 2 deleted, 3 missing in the second snapshot.
    store = jobs.dimension_store(str(tmp_path / "store"))
    snapshot = lambda *r: {"goods": spark.createDataFrame(
        [(i, n, 0, 0, 1.0) for i, n in r], "goodsId bigint, goodsName string, shopId bigint, goodsCatId int, shopPrice double")}
    change = lambda offset, event, i, name: spark.createDataFrame(
        [("mysql-bin.000001", offset, 0, "shop", "goods", event,
          {"goodsId": i, "goodsName": name, "shopId": "0", "goodsCatId": "0", "shopPrice": "1.0"}, 0)], CHANGE_ROWS)
    names = lambda: {(r.id, r.name) for r in jobs.store_rows(spark, store).collect()}
    jobs.bootstrap_store(store, snapshot((1, "one"), (2, "two"), (3, "three")))
    old = change(10, "update", "1", "changed")
    jobs.apply_dimension_changes(store, old)
    jobs.apply_dimension_changes(store, change(11, "delete", "2", "two"))
    assert names() == {(1, "changed"), (3, "three")}
    jobs.bootstrap_store(store, snapshot((1, "reloaded"), (2, "back")))
    assert names() == {(1, "reloaded"), (2, "back"), (3, "three")}
    jobs.apply_dimension_changes(store, old)  # a replay does not return
    assert names() == {(1, "reloaded"), (2, "back"), (3, "three")}
    jobs.apply_dimension_changes(store, change(12, "update", "1", "newer"))
    assert names() == {(1, "newer"), (2, "back"), (3, "three")}


def test_order_findings_are_told_once(spark, tmp_path):
    from emporia.operators.project import ORDER_FIELDS_TYPED
    from emporia.streaming import lifecycle

    # Made-up orders: 1 jumps from unpaid to received, 2 is paid and waits, 3 is deleted and comes back.
    def change(offset, order, status, event="update", day=0):
        image = {n: "0" for n, _ in ORDER_FIELDS_TYPED} | {"orderId": str(order), "orderStatus": str(status)}
        return ("mysql-bin.000001", offset, day * 86_400_000, "shop", "orders", event, image, 0)

    folder, work = str(tmp_path / "changes"), str(tmp_path / "work")
    days = [[change(1, 1, -2, "insert"), change(3, 1, 2, day=1), change(4, 2, 0, "insert", 1), change(5, 3, 2, "insert", 1)],
            [change(6, 3, 2, "delete", 2), change(7, 3, -2, "insert", 8), change(4, 2, 0, "insert", 1), change(8, 9, -2, "insert", 8)],
            [change(9, 2, 0, day=9), change(2, 9, 2, day=9)]]
    told = []
    for number, rows in enumerate(days):
        spark.createDataFrame(rows, CHANGE_ROWS).write.parquet(f"{folder}/part={number}")
        for _ in range(2):  # the second run has nothing new to say
            lifecycle.run_status_changes(stream_folder(spark, folder, CHANGE_ROWS + ", part INT").drop("part"), work)
            lifecycle.report(spark, work)
        rows = sinks.read_appended_parquet(spark, f"{work}/findings", lifecycle.FINDINGS).collect()
        told.append(sorted((r.kind, r.orderId, r.fromStatus, r.toStatus, r.foundAt // 86_400_000) for r in rows))
    first = [("illegal", 1, -2, 2, 1)]
    assert told[:2] == [first, first]  # eight days are not yet over for order 2
    assert told[2] == [("illegal", 1, -2, 2, 1), ("illegal", 9, 2, -2, 8), ("stalled", 2, 0, None, 8)]


def test_corrected_detail_equals_a_recomputation_after_every_batch(spark, data_root, tmp_path):
    from emporia.operators import dimensions, lookups
    from emporia.streaming import corrections

    base, work = f"{data_root}/odd", str(tmp_path / "work")
    snapshots = {k: v for k, v in Warehouse(spark, base).snapshots().items() if k in corrections.SHOWN}
    real = Warehouse(spark, base).table("change_rows").filter(F.col("tableName").isin("order_goods", *corrections.SHOWN))
    half = lambda i: real.filter(F.pmod(F.xxhash64("logfileName", "logfileOffset"), F.lit(2)) == i)
    region, shop, cat = (snapshots[d].filter(f"{k} > 0").agg(F.max(k)).first()[0] for d, k in (
        ("org", "parentId"), ("shops", "shopId"), ("goods_cats", "parentId")))

    # Made-up late changes: a region and a category get new names, a shop is deleted, and an organisation 0 appears.
    def change(offset, table, event, **image):
        return ("mysql-bin.900000", offset, 0, "shop", table, event, {k: str(v) for k, v in image.items()}, 0)

    late = [[change(1, "org", "update", orgId=region, parentId=0, orgName="renamed region", orgLevel=1),
             change(2, "goods_cats", "update", catId=cat, parentId=0, catName="renamed", cat_level=1)],
            [change(3, "shops", "delete", shopId=shop)], [change(4, "org", "insert", orgId=0, parentId=region, orgName="nowhere", orgLevel=2)]]
    seen = None
    store, keyed = jobs.dimension_store(f"{work}/dimensions"), jobs.keyed_detail_table(f"{work}/keyed")
    keyed.range_width = 50
    jobs.bootstrap_store(store, snapshots)
    process = corrections.corrected_detail_batches(store, keyed, work)
    for number, batch in enumerate([half(1), half(0), *(spark.createDataFrame(rows, CHANGE_ROWS) for rows in late)]):
        if number == 2:  # this batch dies after the store has changed, and is repeated below
            sinks.append_parquet(corrections.altered_rows(batch, store.read(spark)), f"{work}/altered", number)
            jobs.apply_dimension_changes(store, batch)
        ranges = keyed.manifest(spark)[2]
        process(batch, number)
        seen = batch if seen is None else seen.unionByName(batch)
        final = dimensions.bootstrap_then_sync(snapshots, seen)
        dims = lookups.Dimensions(spark, *[dimensions.as_records(final, d) for d in ("goods", "shops", "goods_cats", "org")])
        latest = order_detail.latest_per_line(order_detail.order_lines(seen, positions=True))
        want = order_detail.enrich_order_lines(latest, dims).select(*ORDER_DETAIL_COLUMNS)
        assert spark_rows(keyed.read(spark).select(*ORDER_DETAIL_COLUMNS)) == spark_rows(want), number
        if number == 3:  # one shop's lines are in some ranges only
            now = keyed.manifest(spark)[2]
            assert 0 < sum(now[r] != ranges[r] for r in now) < len(now)
