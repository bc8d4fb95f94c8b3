"""A keyed order-detail table that stays right when a dimension changes after the sale.

Each batch first notes which dimension rows it really alters, then updates the
dimension store, follows the altered rows down to the goods that depend on them
and enriches the lines of those goods again.  An index of the key ranges in which
each goods id was sold names the ranges to read; only ranges with a row that
comes out different are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.positions import log_position
from emporia.operators import dimensions
from emporia.plans import order_detail
from emporia.plans.common import Warehouse
from emporia.plans.rejects import change_rejects_by_source
from emporia.schemas import ORDER_DETAIL_COLUMNS, POSITION_COLUMNS
from emporia.sources.tables import stream_table
from emporia.streaming import jobs, sinks
from emporia.streaming.work import new_work_dir

# The fields of each dimension that the order detail shows or follows.
SHOWN = {"goods": ["shopId", "goodsCatId"], "shops": ["areaId", "name", "shopCompany"], "goods_cats": ["parentId", "name"],
         "org": ["parentId", "name"]}
_USES = "goodsId BIGINT, keyRange BIGINT"
_ALTERED = "dimension STRING, id BIGINT"


def altered_rows(changes: DataFrame, store: DataFrame | None) -> DataFrame:
    """The (dimension, id) pairs whose shown fields the changes alter in the store, if they are newer than what it holds."""
    shown = F.when(F.col("action") == "upsert", F.struct(*[
        F.when(F.col("dimension").isin([d for d, fields in SHOWN.items() if c in fields]), F.col(c)).alias(c)
        for c in sorted({c for fields in SHOWN.values() for c in fields})]))
    latest = dimensions.latest_state(dimensions.dimension_changes(changes).filter(F.col("dimension").isin(list(SHOWN))))
    latest = latest.select("dimension", "id", "position", shown.alias("new"))
    if store is None:
        return latest.select("dimension", "id")
    held = store.select("dimension", "id", F.col("position").dropFields("load").alias("held"), shown.alias("old"))
    joined = latest.join(held, ["dimension", "id"], "left")
    newer = F.col("held").isNull() | (F.col("position") >= F.col("held"))
    return joined.filter(newer & ~F.col("new").eqNullSafe(F.col("old"))).select("dimension", "id")


def goods_below(altered: DataFrame, store: DataFrame) -> DataFrame | None:
    """The goods whose shop, categories, city or region an altered row belongs to; None stands for all goods.

    ``store`` holds the rows after the changes.  A row with id 0 is what failed
    lookups lead to, so it may concern any line.
    """
    ids = lambda name: altered.filter(F.col("dimension") == name).select("id")
    rows = lambda name: store.filter(F.col("dimension") == name)
    within = lambda name, column, parents: rows(name).join(parents.withColumnRenamed("id", column), column, "left_semi").select("id")
    places = ids("org").union(within("org", "parentId", ids("org")))
    shops = ids("shops").union(within("shops", "areaId", places))
    cats = ids("goods_cats")
    for _ in range(2):
        cats = cats.union(within("goods_cats", "parentId", cats))
    if not places.union(shops).union(cats).filter("id = 0").isEmpty():
        return None
    return ids("goods").union(within("goods", "shopId", shops)).union(within("goods", "goodsCatId", cats)).distinct()


def corrected_detail_batches(store: sinks.KeyedTable, keyed: sinks.KeyedTable, work: str) -> jobs.BatchFn:
    """Per batch: dimension changes, new order lines, and the stored lines that the dimension changes alter."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        # Noted before the store changes, so a batch that is repeated after a failure still finds them.
        if not sinks.is_written(spark, f"{work}/altered", batch_id):
            sinks.append_parquet(altered_rows(batch, store.read(spark)), f"{work}/altered", batch_id)
        jobs.apply_dimension_changes(store, batch)
        altered = spark.read.schema(_ALTERED).parquet(sinks.batch_folder(f"{work}/altered", batch_id))
        dims = jobs.store_dimensions(spark, store)

        position = log_position().withField("revision", F.lit(batch_id))
        lines = order_detail.order_lines(batch, positions=True).withColumn("position", position).drop(*POSITION_COLUMNS)
        fresh = order_detail.enrich_order_lines(lines, dims)
        stored = None if altered.isEmpty() else _lines_of(spark, goods_below(altered, jobs.store_rows(spark, store)), keyed, work)
        if stored is not None:
            shown = F.struct(*ORDER_DETAIL_COLUMNS)
            again = order_detail.enrich_order_lines(stored.select(
                *order_detail.LINE_COLUMNS, F.col("position").withField("revision", F.lit(batch_id)).alias("position"), shown.alias("before")), dims)
            fresh = fresh.unionByName(again.filter(~shown.eqNullSafe(F.col("before"))).drop("before"))
        keyed.upsert(fresh)
        sinks.append_parquet(lines.select("goodsId", keyed.key_range().alias("keyRange")).distinct(), f"{work}/uses", batch_id)
        rejected = batch.filter(F.col("tableName").isin("order_goods", *SHOWN))
        sinks.append_parquet(change_rejects_by_source(rejected, ("order_goods", *SHOWN)), f"{work}/rejects", batch_id)
        batch.unpersist()
    return process


def _lines_of(spark: SparkSession, goods: DataFrame | None, keyed: sinks.KeyedTable, work: str) -> DataFrame | None:
    """The stored lines of some goods, read from the key ranges that hold them."""
    if goods is None:
        return keyed.read(spark)
    goods = goods.withColumnRenamed("id", "goodsId")
    try:
        uses = sinks.read_appended_parquet(spark, f"{work}/uses", _USES)
    except AnalysisException:  # no line was written before
        return None
    ranges = [(r["keyRange"],) for r in uses.join(goods, "goodsId", "left_semi").select("keyRange").distinct().collect()]
    found = keyed.read(spark, ranges)
    return None if found is None else found.join(goods, "goodsId", "left_semi")


def run_corrected_detail(changes: DataFrame, snapshots: dict[str, DataFrame], work: str, once: bool = True) -> sinks.KeyedTable:
    """Keeps the corrected table under ``work/keyed`` and the dimensions under ``work/dimensions``; rejects go to ``work/rejects``."""
    store, keyed = jobs.dimension_store(f"{work}/dimensions"), jobs.keyed_detail_table(f"{work}/keyed")
    if store.read(changes.sparkSession) is None:
        jobs.bootstrap_store(store, snapshots)
    jobs.run(changes, corrected_detail_batches(store, keyed, work), f"{work}/checkpoint", once)
    return keyed


def detail_corrections(spark: SparkSession, base: str) -> DataFrame:
    """The latest change of each order line with the dimension values of now, whatever changed after the sale."""
    snapshots = {name: table for name, table in Warehouse(spark, base).snapshots().items() if name in SHOWN}
    keyed = run_corrected_detail(stream_table(spark, base, "change_rows"), snapshots, new_work_dir(spark, "detail-corrections"))
    return keyed.read(spark).select(*ORDER_DETAIL_COLUMNS)
