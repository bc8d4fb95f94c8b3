"""Dimension lookups with default records.

A lookup is a many-to-one left join: each fact keeps exactly one row.  When a
key finds no dimension row, the lookup yields the dimension's *default
record* (ids 0, text '', price 0.0), and the next lookup in a chain then uses
that record's ids -- so a missing goods row makes the shop lookup search for
shop 0.  Defaults are applied from the join's match flag, never by
``coalesce`` on each column, because a found row's null fields stay null.

Scale design: the chains (goods -> shop -> city -> region, leaf category ->
parent -> grandparent) depend only on the first dimension row, so they are
resolved once per *dimension* row into profile tables, and each fact row is
joined once, to its profile.  The fact table is then read and shuffled at
most once however long the chain is.  A table is broadcast only after a
bounded count proves it small; otherwise Spark's sort-merge join (with
adaptive skew splitting) takes over.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped to every executor.  A goods
# profile row is a few hundred bytes, so this keeps a broadcast near 100 MB.
DEFAULT_BROADCAST_ROWS = 500_000

# Default records of the dimensions: what a lookup miss yields.
GOODS_DEFAULT = {"goodsId": 0, "goodsName": "", "shopId": 0, "goodsCatId": 0, "shopPrice": 0.0}
SHOP_DEFAULT = {"shopId": 0, "areaId": 0, "shopName": "", "shopCompany": ""}
CATEGORY_DEFAULT = {"catId": 0, "parentId": 0, "catName": ""}
ORG_DEFAULT = {"orgId": 0, "parentId": 0, "orgName": ""}


def small_enough(table: DataFrame, max_rows: int | None) -> bool:
    """True when ``table`` provably holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check stays cheap on a
    large table.
    """
    if max_rows is None:
        return False
    return table.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(table: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(table)`` behind a size check; the table unchanged above it."""
    return F.broadcast(table) if small_enough(table, max_rows) else table


# A fact key with at least this many rows is spread over several tasks when its
# lookup table is too large to broadcast.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_SALTS = 32
# A key is only hot if it also holds this share of all rows, so at most 10,000 keys are.
HOT_KEY_SHARE = 1e-4


def hot_keys(facts: DataFrame, fact_key: Column, min_rows: int = HOT_KEY_ROWS) -> list[Any]:
    """Keys holding at least ``min_rows`` and a ``HOT_KEY_SHARE`` of the fact rows (a count combined map-side).

    The share bounds the list by arithmetic; a key below it is too small to
    hold up a task.  Null keys need no entry: :func:`attach` always spreads them.
    """
    counts = facts.select(fact_key.alias("_k")).filter(F.col("_k").isNotNull()).groupBy("_k").count()
    large = F.when(F.col("count") >= min_rows, F.struct("_k", "count"))
    found = counts.agg(F.sum("count").alias("total"), F.collect_list(large).alias("large")).first()
    return [r["_k"] for r in found["large"] if r["count"] >= HOT_KEY_SHARE * found["total"]]


def attach(
    facts: DataFrame,
    table: DataFrame,
    fact_key: Column,
    table_key: str,
    fields: dict[str, str],
    defaults: dict[str, Any],
    hit: str | None = None,
    hot: list[Any] | None = None,
    salts: int = HOT_KEY_SALTS,
) -> DataFrame:
    """Left-join ``table`` on ``fact_key == table[table_key]`` and add ``fields``.

    ``fields`` maps output names to table columns.  On a miss every output
    field takes ``defaults[output name]``; on a hit the table's value, nulls
    included.  ``hit`` optionally keeps the match flag under that name.
    ``table`` must be unique on its key (checked on load by the duplicate-id
    report), so the join keeps the fact count.
    """
    tag = "_t"
    right = table.select(
        F.col(table_key).alias(f"{tag}_key"),
        F.lit(True).alias(f"{tag}_hit"),
        *[F.col(src).alias(f"{tag}_{out}") for out, src in fields.items()],
    )
    condition = fact_key == F.col(f"{tag}_key")
    if hot is not None:
        # Salting: a hot key's facts pick one of several salts by a hash of the
        # row, and its table row is repeated once per salt, so the key is
        # joined by several tasks.  Facts without a key match nothing and are
        # spread in the same way.  Other keys keep salt 0.
        hot_key = fact_key.isNull() | fact_key.isin(hot)
        facts = facts.withColumn(
            f"{tag}_salt",
            F.when(hot_key, F.pmod(F.xxhash64(*[F.col(c) for c, t in facts.dtypes if not t.startswith("map")]),
                                   F.lit(salts)))
            .otherwise(F.lit(0)).cast("int"),
        )
        right = right.withColumn(f"{tag}_salt", F.explode(
            F.when(F.col(f"{tag}_key").isin(hot), F.sequence(F.lit(0), F.lit(salts - 1)))
            .otherwise(F.array(F.lit(0)))))
        condition = condition & (F.col(f"{tag}_salt") == F.col(f"{tag}_salt_r"))
        right = right.withColumnRenamed(f"{tag}_salt", f"{tag}_salt_r")
    joined = facts.join(right, condition, "left")
    matched = F.col(f"{tag}_hit").isNotNull()
    added = {
        out: F.when(matched, F.col(f"{tag}_{out}")).otherwise(F.lit(defaults[out]))
        for out in fields
    }
    if hit:
        added[hit] = matched
    kept = [c for c in facts.columns if c not in added and c != f"{tag}_salt"]
    return joined.select(*kept, *[v.alias(k) for k, v in added.items()])


def attach_by_size(facts: DataFrame, table: DataFrame, fact_key: Column, table_key: str, fields: dict[str, str],
                   defaults: dict[str, Any], broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """:func:`attach` with the table broadcast if it is small, and with hot keys spread if it is not."""
    if small_enough(table, broadcast_rows):
        return attach(facts, F.broadcast(table), fact_key, table_key, fields, defaults)
    return attach(facts, table, fact_key, table_key, fields, defaults, hot=hot_keys(facts, fact_key, hot_key_rows))


# ---------------------------------------------------------------- org path


ORG_PATH_FIELDS = ["cityId", "cityName", "regionId", "regionName"]


def org_path(facts: DataFrame, org: DataFrame, area_key: Column) -> DataFrame:
    """City = org row of ``area_key``, region = org row of the city's parentId."""
    step = attach(
        facts, org, area_key, "orgId",
        {"cityId": "orgId", "cityName": "orgName", "_cityParent": "parentId"},
        {"cityId": ORG_DEFAULT["orgId"], "cityName": ORG_DEFAULT["orgName"],
         "_cityParent": ORG_DEFAULT["parentId"]},
    )
    step = attach(
        step, org, F.col("_cityParent"), "orgId",
        {"regionId": "orgId", "regionName": "orgName"},
        {"regionId": ORG_DEFAULT["orgId"], "regionName": ORG_DEFAULT["orgName"]},
    )
    return step.drop("_cityParent")


# ---------------------------------------------------------------- category path

CATEGORY_PATH_FIELDS = ["l3Id", "l3Name", "l2Id", "l2Name", "l1Id", "l1Name"]


def category_path(facts: DataFrame, cats: DataFrame, leaf_key: Column) -> DataFrame:
    """Levels 3, 2 and 1: the leaf category, its parent and its grandparent."""
    step = facts
    key = leaf_key
    for level in (3, 2, 1):
        step = attach(
            step, cats, key, "catId",
            {f"l{level}Id": "catId", f"l{level}Name": "catName", f"_l{level}Parent": "parentId"},
            {f"l{level}Id": CATEGORY_DEFAULT["catId"], f"l{level}Name": CATEGORY_DEFAULT["catName"],
             f"_l{level}Parent": CATEGORY_DEFAULT["parentId"]},
        )
        key = F.col(f"_l{level}Parent")
    return step.drop("_l3Parent", "_l2Parent", "_l1Parent")


# ---------------------------------------------------------------- shop profile

SHOP_PROFILE_FIELDS = ["pShopId", "areaId", "shopName", "shopCompany"] + ORG_PATH_FIELDS


# ---------------------------------------------------------------- goods profile

GOODS_PROFILE_FIELDS = (
    ["pGoodsId", "pGoodsName", "pShopPrice"] + SHOP_PROFILE_FIELDS + CATEGORY_PATH_FIELDS
)


class Dimensions:
    """The four dimensions the goods chain reads, and the profiles built from them."""

    def __init__(self, spark: SparkSession, goods: DataFrame, shops: DataFrame, cats: DataFrame,
                 org: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                 hot_key_rows: int = HOT_KEY_ROWS):
        self.spark = spark
        self.goods = goods.select("goodsId", "goodsName", "shopId", "goodsCatId", "shopPrice")
        self.shops = shops.select("shopId", "areaId", "shopName", "shopCompany")
        self.cats = cats.select("catId", "parentId", "catName")
        self.org = org.select("orgId", "parentId", "orgName")
        self.broadcast_rows = broadcast_rows
        self.hot_key_rows = hot_key_rows
        self._cache: dict[str, Any] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # Default records are resolved by point lookups: a miss follows key 0 and
    # parent ids, so only a handful of single rows are read, each once.

    def _tables(self) -> dict[str, tuple[DataFrame, str]]:
        return {"goods": (self.goods, "goodsId"), "shops": (self.shops, "shopId"),
                "cats": (self.cats, "catId"), "org": (self.org, "orgId")}

    def _prefetch(self, keys: list[tuple[str, Any]]) -> None:
        """Fetch the rows of several (table, id) pairs in one job, as JSON documents."""
        wanted = [(t, k) for t, k in keys if f"row:{t}:{k}" not in self._cache]
        if not wanted:
            return
        parts = []
        for table, key in wanted:
            df, id_column = self._tables()[table]
            parts.append(df.filter(F.col(id_column) == F.lit(key)).limit(1).select(
                F.lit(table).alias("t"), F.lit(key).cast("string").alias("k"),
                F.to_json(F.struct(*df.columns)).alias("doc")))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        found = {(r["t"], r["k"]): json.loads(r["doc"]) for r in union.collect()}
        for table, key in wanted:
            df, _ = self._tables()[table]
            doc = found.get((table, str(key)))
            self._cache[f"row:{table}:{key}"] = None if doc is None else {c: doc.get(c) for c in df.columns}

    def _row(self, table: str, key: Any) -> dict[str, Any] | None:
        self._prefetch([(table, key)])
        return self._cache[f"row:{table}:{key}"]

    def _org_path_of(self, area_id: Any) -> dict[str, Any]:
        city = self._row("org", area_id) if area_id is not None else None
        city = city or ORG_DEFAULT
        parent = city["parentId"]
        region = (self._row("org", parent) if parent is not None else None) or ORG_DEFAULT
        return {"cityId": city["orgId"], "cityName": city["orgName"],
                "regionId": region["orgId"], "regionName": region["orgName"]}

    def _shop_profile_of(self, shop: dict[str, Any]) -> dict[str, Any]:
        return {"pShopId": shop["shopId"], "areaId": shop["areaId"], "shopName": shop["shopName"],
                "shopCompany": shop["shopCompany"], **self._org_path_of(shop["areaId"])}

    def _category_path_of(self, leaf: Any) -> dict[str, Any]:
        out, key = {}, leaf
        for level in (3, 2, 1):
            found = (self._row("cats", key) if key is not None else None) or CATEGORY_DEFAULT
            out[f"l{level}Id"], out[f"l{level}Name"] = found["catId"], found["catName"]
            key = found["parentId"]
        return out

    def shop_default(self) -> dict[str, Any]:
        """Profile of the default shop record: what a shop miss yields."""
        return self._shop_profile_of(SHOP_DEFAULT)

    def category_default(self) -> dict[str, Any]:
        """Path reached from a category miss: level 3 is the default record."""
        rest = self._category_path_of(CATEGORY_DEFAULT["parentId"])
        return {"l3Id": CATEGORY_DEFAULT["catId"], "l3Name": CATEGORY_DEFAULT["catName"],
                "l2Id": rest["l3Id"], "l2Name": rest["l3Name"], "l1Id": rest["l2Id"], "l1Name": rest["l2Name"]}

    def small(self, table: str) -> bool:
        """Bounded size check of one of the four dimensions (all four are counted in one job)."""
        if self.broadcast_rows is None:
            return False
        def count_all():
            limit = self.broadcast_rows + 1
            parts = [df.limit(limit).select(F.lit(name).alias("t")) for name, (df, _) in self._tables().items()]
            union = parts[0]
            for part in parts[1:]:
                union = union.unionByName(part)
            counts = {r["t"]: r["count"] for r in union.groupBy("t").count().collect()}
            return {name: counts.get(name, 0) <= self.broadcast_rows for name in self._tables()}
        return self._memo("small", count_all)[table]

    def shop_profiles(self) -> DataFrame:
        org = F.broadcast(self.org) if self.small("org") else self.org
        return self._memo("shop_profiles", lambda: org_path(
            self.shops.select(F.col("shopId").alias("shopKey"), F.col("shopId").alias("pShopId"),
                              "areaId", "shopName", "shopCompany"), org, F.col("areaId")))

    def category_paths(self) -> DataFrame:
        cats = F.broadcast(self.cats) if self.small("cats") else self.cats
        return self._memo("category_paths", lambda: category_path(
            cats.select(F.col("catId").alias("pathKey")), cats, F.col("pathKey")))

    def _goods_chain(self, goods_records: DataFrame) -> DataFrame:
        """Shop profile and category path of each goods record (columns pGoodsId.. pShopPrice, shopId, goodsCatId)."""
        shops, hot = self.shop_profiles(), None
        if self.small("shops"):
            shops = F.broadcast(shops)
        else:
            hot = hot_keys(goods_records, F.col("shopId"), self.hot_key_rows)
        step = attach(
            goods_records, shops, F.col("shopId"), "shopKey",
            {f: f for f in SHOP_PROFILE_FIELDS}, self.shop_default(), hot=hot,
        )
        return attach(
            step, F.broadcast(self.category_paths()) if self.small("cats") else self.category_paths(),
            F.col("goodsCatId").cast("bigint"), "pathKey",
            {f: f for f in CATEGORY_PATH_FIELDS}, self.category_default(),
        )

    def goods_profiles(self) -> DataFrame:
        """Every goods row with its shop profile and category path, keyed by ``goodsKey``."""
        def build():
            records = self.goods.select(
                F.col("goodsId").alias("goodsKey"), F.col("goodsId").alias("pGoodsId"),
                F.col("goodsName").alias("pGoodsName"), F.col("shopPrice").alias("pShopPrice"),
                "shopId", "goodsCatId",
            )
            return self._goods_chain(records).drop("shopId", "goodsCatId")
        return self._memo("goods_profiles", build)

    def goods_default(self) -> dict[str, Any]:
        """Profile of the default goods record: what a goods miss yields."""
        d = GOODS_DEFAULT
        self._prefetch([("shops", d["shopId"]), ("cats", d["goodsCatId"]), ("org", SHOP_DEFAULT["areaId"])])
        shop = self._row("shops", d["shopId"])
        shop_part = self._shop_profile_of(shop) if shop else self.shop_default()
        cat = self._row("cats", d["goodsCatId"])
        cat_part = self._category_path_of(d["goodsCatId"]) if cat else self.category_default()
        return {"pGoodsId": d["goodsId"], "pGoodsName": d["goodsName"], "pShopPrice": d["shopPrice"],
                **shop_part, **cat_part}

    def lookup_goods_profile(self, facts: DataFrame, key: Column, by_text: bool = False,
                             hit: str | None = None) -> DataFrame:
        """Attach the goods profile of ``key`` (numeric id, or its exact decimal text)."""
        profiles = self.goods_profiles()
        if by_text:
            profiles = profiles.withColumn("goodsKey", F.col("goodsKey").cast("string"))
        hot = None
        if self.small("goods"):
            profiles = F.broadcast(profiles)
        else:
            hot = hot_keys(facts, key, self.hot_key_rows)
        return attach(facts, profiles, key, "goodsKey",
                      {f: f for f in GOODS_PROFILE_FIELDS}, self.goods_default(), hit=hit, hot=hot)

    def lookup_shop_profile(self, facts: DataFrame, key: Column, by_text: bool = False) -> DataFrame:
        profiles = self.shop_profiles()
        if by_text:
            profiles = profiles.withColumn("shopKey", F.col("shopKey").cast("string"))
        hot = None
        if self.small("shops"):
            profiles = F.broadcast(profiles)
        else:
            hot = hot_keys(facts, key, self.hot_key_rows)
        return attach(facts, profiles, key, "shopKey", {f: f for f in SHOP_PROFILE_FIELDS},
                      self.shop_default(), hot=hot)

    def lookup_category_path(self, facts: DataFrame, key: Column, by_text: bool = False) -> DataFrame:
        paths = self.category_paths()
        if by_text:
            paths = paths.withColumn("pathKey", F.col("pathKey").cast("string"))
        hot = None
        if self.small("cats"):
            paths = F.broadcast(paths)
        else:
            hot = hot_keys(facts, key, self.hot_key_rows)
        return attach(facts, paths, key, "pathKey", {f: f for f in CATEGORY_PATH_FIELDS},
                      self.category_default(), hot=hot)


def lookup_shop_category(facts: DataFrame, shop_cats: DataFrame, text_key: Column, k: int,
                         broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                         hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """shopCatIdk / shopCatNamek of a shop category looked up by its exact decimal text.

    The parent is not followed.  A miss gives '0' and ''.
    """
    table = shop_cats.select(F.col("catId").cast("string").alias("catText"), "catName")
    hot = None
    if small_enough(table, broadcast_rows):
        table = F.broadcast(table)
    else:
        hot = hot_keys(facts, text_key, hot_key_rows)
    return attach(facts, table, text_key, "catText",
                  {f"shopCatId{k}": "catText", f"shopCatName{k}": "catName"},
                  {f"shopCatId{k}": "0", f"shopCatName{k}": ""}, hot=hot)
