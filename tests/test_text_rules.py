"""Strict reading of numbers, addresses, JSON messages and referrers, on hand-made values."""

import pytest
from pyspark.sql import functions as F

from emporia.functions.ip import ip_key
from emporia.functions.numbers import read_number
from emporia.operators import ingest, lookups


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,number", [("12", 12), (" 12 ", 12), ("12\n", None), ("+5", 5), ("1.5", None), ("", None), ("\uff11", None)])
def test_numbers(spark, text, number):
    assert _one(spark, text, lambda c: read_number(c, "int")) == number


@pytest.mark.parametrize("text,key", [("1.2.3.4", 16909060), ("1.2.3.4\n", None), (" 1.2.3.4", None), ("1.2.3.256", None)])
def test_addresses(spark, text, key):
    assert _one(spark, text, ip_key) == key


GOOD = '"addTime": 5, "goodsId": "x"'


@pytest.mark.parametrize("value,want", [
    ("{%s}" % GOOD, ("x", None, 5)), (" \n{%s} " % GOOD, ("x", None, 5)), ("{%s} x" % GOOD, None), ("{%s}{%s}" % (GOOD, GOOD), None),
    ("{%s},{%s}" % (GOOD, GOOD), None), ("{%s}],[{%s}" % (GOOD, GOOD), None), ('{%s},"m":{}' % GOOD, None),
    ("{'addTime': 5}", None), ("[{%s}]" % GOOD, None), ("null", None), ("", None), (None, None), ("{%s" % GOOD, None),
    ('{"addTime": "5", "goodsId": 1.10}', ("1.10", None, 5)), ('{"addTime": 5, "goodsId": 1e5, "count": -2}', ("1e5", -2, 5)),
    ('{"addTime": 5, "goodsId": 12345678901234567890123.10}', ("12345678901234567890123.10", None, 5)),
    ('{"addTime": "5\\n"}', None), ('{"addTime": 05}', None), ('{"addTime": 5.0}', None), ('{"addTime": 5, "count": "x"}', None),
    ('{"addTime": 5, "goodsId": "a \\" 7, 8: 9 \\\\"}', ('a " 7, 8: 9 \\', None, 5)),
])
def test_cart_messages(spark, value, want):
    row = ingest.ingest_cart_events(spark.createDataFrame([(1, value)], "topic_offset bigint, value string")).first()
    assert (row["reason"] is None) == (want is not None)
    if want:
        assert (row["goodsId"], row["count"], row["addTime"]) == want


@pytest.mark.parametrize("referer,host", [
    ("https://www.shop.example/p/1", "www.shop.example"), ("https://shop_a.example/x", "shop_a.example"),
    ("https://\u5546\u5e97.example/", "\u5546\u5e97.example"), ("http://a.example/?q=a|b%", "a.example"), ("http://u:p@a.example:80?x", "a.example"),
    ("HTTP://A.example", "A.example"), ("http://[::1]:80/", "[::1]"), ("/relative", None), ("mailto:a@b.example", None), ("//a.example/x", None),
    ("http:///x", None)])
def test_referrer_hosts(spark, referer, host):
    line = f'u 1.2.3.4 - [14/Mar/2026:12:07:41 +0800] "GET / HTTP/1.1" 200 1 "{referer}" "agent"'
    row = ingest.ingest_access_log(spark.createDataFrame([(1, line)], "topic_offset bigint, value string")).first()
    assert row["reason"] is None and row["refererDomain"] == host


def test_dominant_and_missing_keys_join_like_a_broadcast(spark):
    facts = spark.range(3000).select("id", F.expr("case when id % 3 = 0 then null when id % 3 = 1 then 7 else id end").alias("k"))
    table = spark.createDataFrame([(7, "seven"), (8, "eight"), (11, None)], "key bigint, name string")
    join = lambda **how: lookups.attach_by_size(facts, table, F.col("k"), "key", {"name": "name"}, {"name": "-"}, **how)
    salted = join(broadcast_rows=None, hot_key_rows=100)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, join().collect()), key=repr)
    assert lookups.hot_keys(facts, F.col("k"), 100) == [7]
