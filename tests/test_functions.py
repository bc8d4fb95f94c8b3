"""Column functions on small hand-built rows, odd values included."""


from emporia.functions.ip import dotted, ip_key
from emporia.functions.numbers import read_number
from emporia.functions.places import cart_region, click_region
from emporia.functions.times import epoch_text, log_time_text


def test_strict_numbers(spark):
    values = ["12", " 12", "+5", "-3", "", "abc", "1,5", "NaN", "１２", "99999999999", "0100", "1.5", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(read_number("v", "int").alias("i"), read_number("v", "bigint").alias("b"),
                    read_number("v", "double").alias("d")).collect()
    ints = [r.i for r in got]
    assert ints == [12, 12, 5, -3, None, None, None, None, None, None, 100, None, None]
    assert got[9].b == 99999999999
    assert [r.d for r in got][11] == 1.5 and got[7].d is None


def test_ip_keys(spark):
    cases = {"0.0.0.0": 0, "255.255.255.255": 4294967295, "1.2.3.4": 16909060, "300.1.1.1": None,
             "1.2.x.4": None, "1.2.3": None, " 10.0.0.1": None, "::1": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "ip string")
    got = {r.ip: r.k for r in df.select("ip", ip_key("ip").alias("k")).collect()}
    for ip, key in cases.items():
        assert got[ip] == key
    assert got[None] is None
    back = spark.createDataFrame([(16777216,), (4294967295,)], "k bigint").select(dotted("k").alias("t"))
    assert [r.t for r in back.collect()] == ["1.0.0.0", "255.255.255.255"]


PLACES = [
    ("浙江省杭州市", ("浙江省", "杭州"), ("浙江省", "杭州市")),
    ("浙江省杭州市西湖区", ("浙江省", "杭州市"), ("浙江省", "杭州市西湖区")),
    ("北京市海淀区", ("北京市", "海淀区"), ("北京市", "海淀区")),
    ("北京市", ("北京", "北京"), ("北京", "")),
    ("浙江省", ("浙江省", "浙江省"), ("浙江省", "")),
    ("广西南宁市", ("广西南宁", "广西南宁"), ("广西南宁", "")),
    ("美国", ("美国", "美国"), ("美国", "")),
    ("未知国家", ("未知国家", "未知国家"), ("未知国家", "")),
]


def test_place_rules(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PLACES], "country string")
    cp, cc = click_region("country")
    kp, kc = cart_region("country")
    got = {r.country: ((r.cp, r.cc), (r.kp, r.kc))
           for r in df.select("country", cp.alias("cp"), cc.alias("cc"), kp.alias("kp"), kc.alias("kc")).collect()}
    for place, click, cart in PLACES:
        assert got[place] == (click, cart)


def test_log_time(spark):
    cases = {
        "14/Mar/2026:12:07:41 +0800": "2026-03-14 12:07:41",
        "14/Mar/2026:00:07:41 +0000": "2026-03-14 00:07:41",
        "14/Mar/2026:13:07:41 +0800": "2026-03-14 13:07:41",
        "31/Feb/2026:10:00:00 +0800": "",
        "garbage": "",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.s for r in df.select("t", log_time_text("t").alias("s")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected
    assert got[None] == ""


def test_epoch_time_in_zones(spark):
    df = spark.createDataFrame([(1773490061375,), (1598979497672,)], "ms bigint")
    utc = [r.s for r in df.select(epoch_text("ms").alias("s")).collect()]
    sh = [r.s for r in df.select(epoch_text("ms", "Asia/Shanghai").alias("s")).collect()]
    assert utc == ["2026-03-14 12:07:41", "2020-09-01 16:58:17"]
    assert sh == ["2026-03-14 20:07:41", "2020-09-02 00:58:17"]


def test_epoch_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1773490061375,)], "ms bigint")
        assert df.select(epoch_text("ms").alias("s")).first().s == "2026-03-14 12:07:41"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_absurd_epoch_gives_null_not_failure(spark):
    df = spark.createDataFrame([(99999999999999999,), (-99999999999999999,)], "ms bigint")
    assert [r.s for r in df.select(epoch_text("ms").alias("s")).collect()] == [None, None]


def test_log_time_ignores_session_zone(spark):
    # 02:30 on 8 March 2026 does not exist in New York; as logged wall-clock text it stays.
    cases = {"08/Mar/2026:02:30:00 +0800": "2026-03-08 02:30:00", "14/mar/2026:12:07:41": "2026-03-14 12:07:41",
             "14/Mar/2026:23:59:60": "", "5/Mar/2026:12:07:41 +0": "", "14/Mar/2026:24:00:00": ""}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.t: r.s for r in df.select("t", log_time_text("t").alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == cases


def test_epoch_time_across_clock_changes(spark):
    # 2026-03-08 07:30 UTC is 02:30 nowhere in New York (the clock jumps); 2026-11-01 05:30 and
    # 06:30 UTC are both 01:30 there (the hour repeats).
    df = spark.createDataFrame([(1772955000000,), (1793511000000,), (1793514600000,)], "ms bigint")
    for session in ("UTC", "America/New_York", "Asia/Shanghai"):
        spark.conf.set("spark.sql.session.timeZone", session)
        try:
            utc = [r.s for r in df.select(epoch_text("ms").alias("s")).collect()]
            ny = [r.s for r in df.select(epoch_text("ms", "America/New_York").alias("s")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert utc == ["2026-03-08 07:30:00", "2026-11-01 05:30:00", "2026-11-01 06:30:00"]
        assert ny == ["2026-03-08 03:30:00", "2026-11-01 01:30:00", "2026-11-01 01:30:00"]
