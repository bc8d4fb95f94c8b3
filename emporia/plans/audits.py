"""Checks of the warehouse's inputs: lost messages, dimensions that drifted from their source, broken category trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators import dimensions, ingest
from emporia.plans import carts, clicks, reviews
from emporia.plans.common import Warehouse
from emporia.plans.dimension_jobs import DIMENSION_BOOTSTRAP_SQL, DIMENSION_BOOTSTRAP_THEN_SYNC_SQL
from emporia.schemas import DIMENSION_STORE_COLUMNS
from emporia.streaming.work import checkpoint_root

OFFSETS_IN_A_BLOCK = 1_000_000


def offset_gaps(messages: DataFrame, block: int = OFFSETS_IN_A_BLOCK) -> DataFrame:
    """Runs of offsets without a delivered message between two delivered ones.

    ``messages`` has topic, topic_offset and delivered.  Neighbours are compared
    within blocks of offsets; only the ends of the blocks are compared with each
    other, so no task sorts a whole topic.
    """
    placed = messages.withColumn("block", F.floor(F.col("topic_offset") / block))
    in_block = Window.partitionBy("topic", "block").orderBy("topic_offset")
    # Undelivered messages up to here, so that their number in a run is a difference.
    counted = placed.withColumn("missed", F.sum((~F.col("delivered")).cast("long")).over(in_block)).filter("delivered")
    here, following = F.struct("topic_offset", "missed"), Window.partitionBy("topic", "block").orderBy("topic_offset")
    pairs = counted.select("topic", "block", here.alias("a"), F.lead(here).over(following).alias("b"))
    inside = pairs.filter("b.topic_offset > a.topic_offset + 1").select(
        "topic", "a.topic_offset", F.col("b.topic_offset").alias("next"), (F.col("b.missed") - F.col("a.missed")).alias("rejected"))

    totals = placed.groupBy("topic", "block").agg(F.count_if(~F.col("delivered")).alias("all"))
    ends = counted.groupBy("topic", "block").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    blocks = Window.partitionBy("topic").orderBy("block")
    ends = totals.join(ends, ["topic", "block"], "left").withColumn("before", F.sum("all").over(blocks) - F.col("all")).filter("first IS NOT NULL")
    ends = ends.withColumns({"next": F.lead("first.topic_offset").over(blocks),
                             "upto": F.lead(F.col("before") + F.col("first.missed")).over(blocks)})
    across = ends.filter("next > last.topic_offset + 1").select(
        "topic", "last.topic_offset", "next", (F.col("upto") - F.col("before") - F.col("last.missed")).alias("rejected"))
    first, last = F.col("topic_offset") + 1, F.col("next") - 1
    return inside.unionByName(across).select("topic", first.alias("firstOffset"), last.alias("lastOffset"), "rejected",
                                             (last - first + 1 - F.col("rejected")).alias("lost"))


def message_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Which runs of messages of each topic never reached the typed rows, and whether they were rejected or lost."""
    wh = Warehouse(spark, base)
    topics = {"cart": ingest.ingest_cart_events(wh.table("cart_messages")), "comments": ingest.ingest_comment_events(wh.table("review_messages")),
              "click_log": ingest.ingest_access_log(wh.table("access_log"))}
    parts = [rows.select(F.lit(topic).alias("topic"), "topic_offset", F.col("reason").isNull().alias("delivered")) for topic, rows in topics.items()]
    return offset_gaps(parts[0].union(parts[1]).union(parts[2]))


def snapshot_changes(snapshot: DataFrame, store: DataFrame) -> DataFrame:
    """What must change in ``store`` to make it equal ``snapshot``: inserts, updates and deletes by (dimension, id)."""
    values = DIMENSION_STORE_COLUMNS[2:]
    side = lambda rows, name: rows.select("dimension", "id", F.struct(*values).alias(name))
    both = side(snapshot, "new").join(side(store, "old"), ["dimension", "id"], "full").filter(~F.col("new").eqNullSafe(F.col("old")))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select("dimension", "id", *[F.col(f"new.{c}").alias(c) for c in values], action.alias("action"))


def dimension_snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """How fresh snapshots differ from the dimension store that the change feed keeps."""
    wh = Warehouse(spark, base)
    store = dimensions.bootstrap_then_sync(wh.snapshots(), wh.table("change_rows"))
    return snapshot_changes(dimensions.bootstrap(wh.snapshots()), store)


def tree_paths(categories: DataFrame) -> DataFrame:
    """The way of each category (catId, parentId, catName) up to its root, at any depth.

    Each round doubles the length of all ways, so a tree of depth d takes log2(d)
    rounds.  A way that comes back to itself holds no more than its distinct members.
    """
    checkpoint_root(categories.sparkSession)
    own = F.array(F.struct(F.col("catId").alias("id"), F.col("catName").alias("name")))
    ways = categories.select("catId", own.alias("way"), F.col("parentId").alias("next"), F.lit(None).cast("string").alias("ending")).checkpoint()
    while not ways.filter("ending IS NULL").isEmpty():
        above = ways.select(F.col("catId").alias("aboveId"), F.col("way").alias("aboveWay"), F.col("next").alias("aboveNext"), F.col("ending").alias("aboveEnding"))
        joined = ways.join(above, F.col("ending").isNull() & (F.col("next") == F.col("aboveId")), "left")
        whole = F.array_distinct(F.concat("way", "aboveWay"))
        found = F.col("aboveId").isNotNull()
        circular = F.size(whole) < F.size("way") + F.size("aboveWay")
        top = F.when(F.col("next") == 0, "root").otherwise("missing")
        ways = joined.select(
            "catId", F.when(found, whole).otherwise(F.col("way")).alias("way"), F.when(found, F.col("aboveNext")).otherwise(F.col("next")).alias("next"),
            F.coalesce("ending", F.when(~found, top).when(circular, "cycle").otherwise(F.col("aboveEnding"))).alias("ending")).checkpoint()
    down = F.reverse("way")
    return ways.select("catId", F.size("way").alias("depth"), F.array_join(F.transform(down, lambda c: c["id"].cast("string")), "_").alias("idPath"),
                       F.transform(down, lambda c: c["name"]).alias("names"), "ending")


def category_tree_paths(spark: SparkSession, base: str) -> DataFrame:
    """The full path of every goods category, with broken and circular paths marked."""
    return tree_paths(Warehouse(spark, base).table("goods_cat_snapshot"))


def _gaps_sql() -> str:
    topics = (("cart", "cart_messages", carts.INGEST_CART_EVENTS_SQL), ("comments", "review_messages", reviews.INGEST_COMMENT_EVENTS_SQL),
              ("click_log", "access_log", clicks.INGEST_ACCESS_LOG_SQL))
    return "\nUNION ALL ".join(f"""
SELECT '{topic}' AS topic, o + 1 AS firstOffset, n - 1 AS lastOffset, held, n - o - 1 - held FROM (
  SELECT o, n, (SELECT count(*) FROM {table} m WHERE m.topic_offset > o AND m.topic_offset < n) AS held
  FROM (SELECT topic_offset AS o, lead(topic_offset) OVER (ORDER BY topic_offset) AS n FROM ({accepted}) a) p WHERE n > o + 1)"""
                               for topic, table, accepted in topics)


# Runs between neighbouring delivered offsets (DuckDB SQL).
MESSAGE_GAPS_SQL = _gaps_sql()

# A full join of snapshot and store (DuckDB SQL).
DIMENSION_SNAPSHOT_CHANGES_SQL = f"""
SELECT coalesce(n.dimension, o.dimension), coalesce(n.id, o.id), n.parentId, n.name, n.shopId, n.goodsCatId, n.shopPrice, n.areaId, n.shopCompany, n.level,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END
FROM ({DIMENSION_BOOTSTRAP_SQL}) n FULL JOIN ({DIMENSION_BOOTSTRAP_THEN_SYNC_SQL}) o ON n.dimension = o.dimension AND n.id = o.id
WHERE n.id IS NULL OR o.id IS NULL OR (n.parentId, n.name, n.shopId, n.goodsCatId, n.shopPrice, n.areaId, n.shopCompany, n.level)
      IS DISTINCT FROM (o.parentId, o.name, o.shopId, o.goodsCatId, o.shopPrice, o.areaId, o.shopCompany, o.level)
"""

# A recursive walk to the parents (DuckDB SQL).
CATEGORY_TREE_PATHS_SQL = """
WITH RECURSIVE c AS (SELECT catId, parentId, catName FROM goods_cat_snapshot),
w AS (SELECT catId, [catId] AS ids, [catName] AS names, parentId AS next FROM c
      UNION ALL SELECT w.catId, [c.catId] || w.ids, [c.catName] || w.names, c.parentId FROM w JOIN c ON c.catId = w.next WHERE NOT list_contains(w.ids, c.catId))
SELECT catId, len(ids), array_to_string(ids, '_'), names,
       CASE WHEN list_contains(ids, next) THEN 'cycle' WHEN next = 0 THEN 'root' ELSE 'missing' END
FROM (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY catId ORDER BY len(ids) DESC) = 1)
"""
