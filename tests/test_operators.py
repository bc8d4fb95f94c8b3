"""Operators on small hand-built tables with odd rows, checked against brute force."""

import random

from pyspark.sql import functions as F

from emporia.operators import cdc, dimensions, ingest, iprange, lookups
from tests.helpers import rows, spark_rows

ENTRY = ("entryType string, logfileName string, logfileOffset bigint, executeTime bigint, schemaName string, "
         "tableName string, eventType string, rows array<struct<before: array<struct<name: string, value: string>>, "
         "after: array<struct<name: string, value: string>>>>")


def test_flatten_row_images(spark):
    two_rows = [([("id", "1")], [("id", "1"), ("n", "a"), ("n", "b")]), ([("id", "2")], [("id", "2")])]
    entries = spark.createDataFrame([
        ("TRANSACTIONBEGIN", "", 1, 0, "", "", "INSERT", None),
        ("ROWDATA", "mysql-bin.000001", 10, 5, "shop", "goods", "UPDATE", two_rows),
        ("ROWDATA", "mysql-bin.000001", 20, 5, "shop", "goods", "DELETE", [([("id", "3")], [])]),
        ("ROWDATA", "mysql-bin.000001", 30, 5, "shop", "goods", "ALTER", None),
        ("TRANSACTIONEND", "", 2, 0, "", "", "INSERT", None),
    ], ENTRY)
    got = {(r.logfileOffset, r.rowIndex): (r.eventType, r.columns)
           for r in cdc.flatten_row_images(entries).collect()}
    assert got == {
        (10, 0): ("update", {"id": "1", "n": "b"}),
        (10, 1): ("update", {"id": "2"}),
        (20, 0): ("delete", {"id": "3"}),
        (30, 0): ("alter", {}),
    }


def test_subscription_is_anchored(spark):
    df = spark.createDataFrame([("shop", "goods"), ("shop_test", "goods"), ("shopx", "a")],
                               "schemaName string, tableName string")
    kept = [(r.schemaName, r.tableName) for r in cdc.subscribe_filter(df).collect()]
    assert kept == [("shop", "goods")]


def test_lookup_defaults_chain_through_key_zero(spark):
    # A missed goods row looks up shop 0, which exists here.
    goods = spark.createDataFrame([(1, "g1", 7, 11, 2.5), (2, None, 99, 11, 3.0)],
                                  "goodsId bigint, goodsName string, shopId bigint, goodsCatId int, shopPrice double")
    shops = spark.createDataFrame([(7, 100, "s7", "c7"), (0, 100, "zero shop", None)],
                                  "shopId bigint, areaId bigint, shopName string, shopCompany string")
    cats = spark.createDataFrame([(11, 10, "leaf"), (10, 0, "group")], "catId bigint, parentId bigint, catName string")
    org = spark.createDataFrame([(100, 1, "city"), (1, 0, "province")], "orgId bigint, parentId bigint, orgName string")
    dims = lookups.Dimensions(spark, goods, shops, cats, org)
    facts = spark.createDataFrame([(1,), (2,), (5,)], "goodsId bigint")
    got = {r.goodsId: r for r in dims.lookup_goods_profile(facts, F.col("goodsId")).collect()}
    assert (got[1].pShopId, got[1].shopName, got[1].l3Name, got[1].l2Name, got[1].l1Id) == (7, "s7", "leaf", "group", 0)
    assert (got[2].pGoodsName, got[2].pShopId, got[2].shopName) == (None, 0, "")
    assert (got[5].pGoodsId, got[5].pShopId, got[5].shopName, got[5].shopCompany) == (0, 0, "zero shop", None)
    assert (got[5].cityName, got[5].regionName, got[5].l3Id, got[5].l2Id) == ("city", "province", 0, 0)


def test_ip_tiles_equal_brute_force(spark):
    rng = random.Random(7)
    ranges = []
    for i in range(60):
        begin = rng.randrange(0, 2**32 - 1)
        ranges.append((begin, min(2**32 - 1, begin + rng.choice([0, 5, 70000, 2**20])), f"p{i}", None if i % 5 else " CZ88.NET"))
    ranges.append((0, 10, "first", "x"))
    ranges.append((2**32 - 20, 2**32 - 1, "last", "y"))
    table = spark.createDataFrame(ranges, "beginIp bigint, endIp bigint, country string, area string")
    probes = [r[0] for r in ranges] + [r[1] for r in ranges] + [rng.randrange(0, 2**32) for _ in range(300)]
    ips = [f"{p >> 24}.{(p >> 16) & 255}.{(p >> 8) & 255}.{p & 255}" for p in probes] + ["300.1.1.1", None]
    facts = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id int, ip string")
    got = {r.id: r.country for r in iprange.lookup_ip_location(
        facts, F.col("ip"), iprange.location_tiles(table, disjoint=False)).collect()}
    for i, ip in enumerate(ips):
        key = probes[i] if i < len(probes) else None
        hits = [r for r in ranges if key is not None and r[0] <= key <= r[1]]
        expected = max(hits)[2] if hits else iprange.UNKNOWN_COUNTRY
        assert got[i] == expected, ip


def test_dimension_sync_is_order_and_batch_invariant(spark):
    # Made-up changes to one goods id: insert, update, delete, re-insert, plus a replay and a late row.
    def change(file, offset, event, gid, name):
        return (f"mysql-bin.{file:06d}", offset, 0, "shop", "goods", event, {"goodsId": gid, "goodsName": name}, 0)
    changes = [change(1, 10, "insert", "5", "a"), change(1, 20, "update", "5", "b"), change(2, 5, "delete", "5", "b"),
               change(1, 30, "update", "6", "x"), change(1, 20, "update", "5", "b"), change(2, 9, "insert", "6", "y"),
               change(3, 1, "delete", "7", "z"), change(1, 40, "update", "abc", "bad")]
    schema = ("logfileName string, logfileOffset bigint, executeTime bigint, schemaName string, tableName string, "
              "eventType string, columns map<string,string>, rowIndex int")
    expected = None
    for seed in range(3):
        shuffled = changes[:]
        random.Random(seed).shuffle(shuffled)
        state = None
        for half in (shuffled[:4], shuffled[4:]):
            state = dimensions.sync(spark.createDataFrame(half, schema), state)
        got = [(r.id, r.name) for r in dimensions.live_rows(state).orderBy("id").collect()]
        expected = expected or got
        assert got == expected == [(6, "y")]


def test_cart_json_rules(spark):
    # Made-up cart messages.
    messages = [
        (1, '{"goodsId":"0123","userId":"u","count":"2","guid":"g","addTime":1598979497672,"ip":"1.2.3.4"}'),
        (2, ' {"goodsId":" 123","addTime":"1598979497672"} '),
        (3, '{"goodsId":"1","count":"x","addTime":1}'),
        (4, '{"goodsId":"1","addTime":"Tue Mar 03 10:01:41 CST 2026"}'),
        (5, '{"goodsId":"1"'), (6, ""), (7, None), (8, "[]"), (9, "null"),
    ]
    df = spark.createDataFrame(messages, "topic_offset bigint, value string")
    out = ingest.ingest_cart_events(df)
    good = {r.topic_offset: r for r in ingest.accepted(out, ingest.CART_COLUMNS).collect()}
    bad = {r.topic_offset for r in ingest.rejected(out).collect()}
    assert set(good) == {1, 2} and bad == {3, 4, 5, 6, 7, 8, 9}
    assert (good[1].goodsId, good[1]["count"], good[1].addTime) == ("0123", 2, 1598979497672)
    assert (good[2].goodsId, good[2]["count"]) == (" 123", None)


def test_access_log_lines(spark):
    # Made-up access-log lines.
    lines = [
        (1, 'u1 1.2.3.4 - [14/Mar/2026:12:07:41 +0800] "GET /a HTTP/1.1" 200 2345 "https://m.shop.example/p/3?from=x" "Mozilla \\"x\\""'),
        (2, '- 1.2.3.4 - [14/Mar/2026:12:07:41 +0800] "-" 404 - "-" "agent"'),
        (3, 'u1 1.2.3.4 - [14/Mar/2026:12:07:41 +0800] "GET /a HTTP/1.1" 200 1 "-" "a" "cookie=1" "广州"'),
        (4, "garbage"), (5, ""),
    ]
    df = spark.createDataFrame(lines, "topic_offset bigint, value string")
    plain = ingest.ingest_access_log(df)
    acc = {r.topic_offset: r for r in ingest.accepted(plain, ingest.CLICK_COLUMNS).collect()}
    assert set(acc) == {1, 2}
    assert (acc[1].method, acc[1].requestStatus, acc[1].refererDomain, acc[1].userAgent) == (
        "GET", "200", "m.shop.example", 'Mozilla \\"x\\"')
    assert (acc[2].connectionClientUser, acc[2].method, acc[2].responseBodyBytes, acc[2].referer) == (None, None, None, None)
    headers = ingest.ingest_access_log_headers(df)
    got = {r.topic_offset: r.extra_headers
           for r in ingest.accepted(headers, ["topic_offset", "extra_headers"]).collect()}
    assert got == {1: [], 2: [], 3: ["cookie=1", "广州"]}


def test_salted_lookup_equals_broadcast_lookup(spark, data_root):
    from emporia.plans import order_detail
    from emporia.plans.common import Warehouse
    base = f"{data_root}/odd"
    wh = Warehouse(spark, base)
    lines = order_detail.order_lines(wh.table("change_rows"))
    broadcast = order_detail.enrich_order_lines(lines, wh.dimensions())
    dims = lookups.Dimensions(spark, wh.table("goods_snapshot"), wh.table("shop_snapshot"),
                              wh.table("goods_cat_snapshot"), wh.table("org_snapshot"),
                              broadcast_rows=None, hot_key_rows=20)
    assert lookups.hot_keys(lines, F.col("goodsId"), 20)
    salted = order_detail.enrich_order_lines(lines, dims)
    assert spark_rows(salted) == spark_rows(broadcast)


def test_salted_range_lookup_equals_broadcast(spark, data_root):
    from emporia.plans.common import Warehouse
    wh = Warehouse(spark, f"{data_root}/odd")
    clicks = ingest.accepted(ingest.ingest_access_log(wh.table("access_log")), ingest.CLICK_COLUMNS)
    tiles = iprange.location_tiles(wh.table("ip_ranges"))
    plain = iprange.lookup_ip_location(clicks, F.col("connectionClientHost"), tiles)
    salted = iprange.lookup_ip_location(clicks, F.col("connectionClientHost"), tiles, broadcast=False, hot_rows=50)
    assert spark_rows(salted) == spark_rows(plain)


def test_overlap_check_matches_pair_listing(spark):
    rng = random.Random(3)
    for trial in range(6):
        rows = []
        start = 0
        for i in range(40):
            start += rng.randrange(1, 200000)
            rows.append((start, start + rng.randrange(0, 150000 if trial % 2 else 1000), f"p{i}", None))
        table = spark.createDataFrame(rows, "beginIp bigint, endIp bigint, country string, area string")
        pairs = iprange.ip_range_overlaps(table).filter(F.col("otherBeginIp").isNotNull()).count()
        brute = sum(1 for i, a in enumerate(rows) for b in rows[i + 1:] if a[0] <= b[1] and b[0] <= a[1])
        assert pairs == brute
        assert iprange.has_overlaps(table) == (brute > 0)


def test_flatten_matches_brute_force(spark, data_root):
    from emporia.plans.common import Warehouse
    entries = Warehouse(spark, f"{data_root}/odd").table("binlog_entries")
    expected = []
    for r in entries.collect():
        if r.entryType in ("TRANSACTIONBEGIN", "TRANSACTIONEND"):
            continue
        event = r.eventType.lower()
        if not r.rows:
            expected.append((r.logfileName, r.logfileOffset, event, 0, ()))
            continue
        for place, element in enumerate(r.rows):
            image = element.after if event in ("insert", "update") else element.before if event == "delete" else []
            last = {}
            for pair in image or []:
                if pair.name is not None:
                    last[pair.name] = pair.value
            expected.append((r.logfileName, r.logfileOffset, event, place, tuple(sorted(last.items()))))
    got = [(r.logfileName, r.logfileOffset, r.eventType, r.rowIndex, tuple(sorted(r.columns.items())))
           for r in cdc.flatten_row_images(entries).collect()]
    assert sorted(got) == sorted(expected)


def test_access_log_line_holding_the_separator_character(spark):
    # Made-up line whose agent holds a control character.
    line = 'u 1.2.3.4 - [14/Mar/2026:12:07:41 +0800] "GET /a HTTP/1.1" 200 1 "-" "a\u0001b"'
    df = spark.createDataFrame([(1, line)], "topic_offset bigint, value string")
    row = ingest.accepted(ingest.ingest_access_log(df), ingest.CLICK_COLUMNS).first()
    assert (row.userAgent, row.requestStatus, row.resolution) == ("a\u0001b", "200", "/a")


def test_salted_goods_enrichment_equals_broadcast(spark, data_root):
    from emporia.plans import goods
    from emporia.plans.common import Warehouse
    wh = Warehouse(spark, f"{data_root}/odd")
    rows = goods.goods_rows(wh.table("change_rows"))
    shop_cats = wh.table("shop_cat_snapshot")
    plain = goods.enrich_goods(rows, wh.dimensions(), shop_cats)
    dims = lookups.Dimensions(spark, wh.table("goods_snapshot"), wh.table("shop_snapshot"),
                              wh.table("goods_cat_snapshot"), wh.table("org_snapshot"),
                              broadcast_rows=None, hot_key_rows=20)
    step = rows.withColumnRenamed("shopId", "rawShopId")
    assert lookups.hot_keys(step, F.col("rawShopId"), 20)
    salted = goods.enrich_goods(rows, dims, shop_cats)
    assert spark_rows(salted) == spark_rows(plain)


def test_inspect_ranges_in_one_pass(spark):
    disjoint = spark.createDataFrame([(0, 10, "a", None), (20, 70000, "b", None), (70001, 70001, "c", None)],
                                     "beginIp bigint, endIp bigint, country string, area string")
    overlapping = spark.createDataFrame([(0, 100000, "a", None), (70000, 70001, "b", None)],
                                        "beginIp bigint, endIp bigint, country string, area string")
    assert iprange.inspect_ranges(disjoint) == (True, True)
    assert iprange.inspect_ranges(overlapping, max_ranges=1) == (False, False)


def test_as_of_lookups_equal_a_search_over_all_versions(spark):
    from emporia.operators import asof

    r = random.Random(5)  # made-up versions and facts; id 1 has very many of both
    versions = [(i, None, (-1, 0), True, f"first{i}") for i in range(1, 6)]
    versions += [(r.choice([1] * 8 + [2, 3, 9]), at, (at // 7, n), r.random() > .2, r.choice([None, f"v{n}"]))
                 for n, at in enumerate(sorted(r.choices(range(1000), k=400)))]
    facts = [(n, r.choice([1] * 8 + [2, 3, 4, 9, 10, None]), r.randint(-5, 1005)) for n in range(500)]

    def held(key, at):
        fit = [v for v in versions if v[0] == key and (v[1] is None or v[1] <= at)]
        last = max(fit, key=lambda v: v[2], default=None)
        return last[4] if last and last[3] else "none"

    table = spark.createDataFrame(versions, "id bigint, at bigint, position struct<a: int, b: int>, present boolean, name string")
    rows = spark.createDataFrame(facts, "n int, key bigint, time bigint")
    want = {(n, key, time, held(key, time)) for n, key, time in facts}
    for broadcast, slice_ms in ((True, 1), (False, 7), (False, 10_000)):
        got = asof.attach_as_of(rows, table, F.col("key"), "time", {"held": "name"}, {"held": "none"}, broadcast, slice_ms)
        assert {tuple(g) for g in got.collect()} == want and got.count() == len(facts)
    many = asof.few_versions(table.withColumn("dimension", F.when(F.col("id") == 1, "hot").otherwise("cold")))
    assert many == {"hot": False, "cold": True}


def test_many_address_ranges_are_not_broadcast(spark):
    ranges = lambda n: spark.range(n).selectExpr("id * 256 AS beginIp", "id * 256 + 255 AS endIp", "'p' AS country", "'a' AS area")
    assert iprange.inspect_ranges(ranges(1_000)) == (True, True)
    assert iprange.inspect_ranges(ranges(100_000)) == (True, False)


def test_addresses_are_not_compared_with_every_range_of_their_block(spark):
    # Ranges of 16 addresses with gaps of 4 fill one /16 block; one is wide and reaches into the next blocks.
    ranges = spark.range(3_000).selectExpr("id * 20 AS beginIp", "id * 20 + 15 AS endIp", "concat('p', id) AS country", "'a' AS area")
    ranges = ranges.union(spark.createDataFrame([(65_000, 200_000, "wide", "a")], ranges.schema))
    tiles = iprange.location_tiles(ranges, disjoint=True)

    def place(key):
        if 65_000 <= key <= 200_000:
            return "wide"
        return f"p{key // 20}" if key < 60_000 and key % 20 < 16 else iprange.UNKNOWN_COUNTRY

    keys = [*range(0, 60_100, 7), 15, 16, 64_999, 65_000, 65_536, 131_072, 200_000, 200_001]
    want = sorted([(f"0.{k >> 16}.{k >> 8 & 255}.{k & 255}", place(k)) for k in keys] + [("1.2.3", iprange.UNKNOWN_COUNTRY)] * 2)
    facts = spark.createDataFrame([(ip,) for ip, _ in want], "ip string")
    for hot_rows in (100, 1_000_000):
        found = iprange.lookup_ip_location(facts, F.col("ip"), tiles, broadcast=False, hot_rows=hot_rows)
        assert sorted((r.ip, r.country) for r in found.collect()) == want
        assert "Join" not in found._jdf.queryExecution().toString()
