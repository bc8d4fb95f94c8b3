"""Laws for outputs that SQL cannot state exactly: JSON text and map values."""

import json

from pyspark.sql import functions as F

from emporia.plans import changes, dimension_jobs, order_detail
from emporia.plans.common import Warehouse
from tests.helpers import rows, spark_rows


def _changes_key(df):
    return df.select("logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType",
                     F.array_sort(F.map_entries("columns")).alias("c"), "rowIndex")


def test_replay_dedup_keeps_one_row_per_position(spark, data_root):
    base = f"{data_root}/odd"
    got = changes.change_replay_dedup(spark, base)
    assert got.count() == got.select("logfileName", "logfileOffset", "rowIndex").distinct().count()
    original = _changes_key(Warehouse(spark, base).table("change_rows")).distinct()
    assert spark_rows(_changes_key(got)) == spark_rows(original)


def test_json_export_parses_back(spark, data_root):
    base = f"{data_root}/odd"
    table = Warehouse(spark, base).table("shop_cat_snapshot")
    exported = dimension_jobs.export_json_rows(spark, base).collect()
    parsed = [tuple(json.loads(r.value).get(c) for c in table.columns) for r in exported]
    assert rows(parsed) == spark_rows(table)
    assert all(r.catId == json.loads(r.value)["catId"] for r in exported)
    assert all(None not in json.loads(r.value).values() for r in exported)


def test_documents_parse_back_to_store_rows(spark, data_root):
    base = f"{data_root}/odd"
    store = {(r.dimension, r.id): r for r in dimension_jobs.dimension_bootstrap_then_sync(spark, base).collect()}
    names = {"goods": ("goodsId", "goodsName"), "shops": ("shopId", "shopName"), "goods_cats": ("catId", "catName"),
             "org": ("orgId", "orgName"), "shop_cats": ("catId", "catName")}
    docs = dimension_jobs.dimension_documents(spark, base).collect()
    assert len(docs) == len(store)
    for d in docs:
        doc = json.loads(d.doc)
        id_name, name_name = names[d.dimension]
        assert doc[id_name] == d.id
        assert doc.get(name_name) == store[(d.dimension, d.id)].name


def test_json_sink_parses_back_to_the_flagship(spark, data_root):
    base = f"{data_root}/odd"
    wide = order_detail.order_detail_wide(spark, base)
    messages = order_detail.sink_json_stream(spark, base).collect()
    parsed = [tuple(json.loads(m.value).get(c) for c in wide.columns) for m in messages]
    assert rows(parsed) == spark_rows(wide)
