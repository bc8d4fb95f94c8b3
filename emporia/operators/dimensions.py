"""The dimension store: five dimensions kept current by id.

All five dimensions share one layout (:data:`emporia.schemas.DIMENSION_STORE`)
so that loading, change application and documents are single jobs rather than
five.  The current state per ``(dimension, id)`` is decided by the change with
the greatest log position: an upsert leaves its record, a delete leaves
nothing.  Snapshot rows count as older than every change.

"Latest per key" is a ``max_by`` aggregate, not a window: Spark combines it
map-side, so a hot id (a flash-sale goods row updated millions of times)
reaches the shuffle as one row per task instead of one group on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.positions import log_position
from emporia.operators.cdc import action
from emporia.operators.project import typed_field
from emporia.schemas import DIMENSION_FIELDS, DIMENSION_STORE_COLUMNS, DIMENSIONS

_STORE_TYPES = {
    "id": "bigint", "parentId": "bigint", "name": "string", "shopId": "bigint", "goodsCatId": "int",
    "shopPrice": "double", "areaId": "bigint", "shopCompany": "string", "level": "string",
}

# Which record field fills each store column, per dimension.
STORE_MAPPING = {
    "goods": {"id": "goodsId", "name": "goodsName", "shopId": "shopId", "goodsCatId": "goodsCatId",
              "shopPrice": "shopPrice"},
    "shops": {"id": "shopId", "name": "shopName", "areaId": "areaId", "shopCompany": "shopCompany"},
    "goods_cats": {"id": "catId", "parentId": "parentId", "name": "catName", "level": "cat_level"},
    "org": {"id": "orgId", "parentId": "parentId", "name": "orgName", "level": "orgLevel"},
    "shop_cats": {"id": "catId", "parentId": "parentId", "name": "catName", "level": "catSort"},
}

# Snapshot table of each dimension.
SNAPSHOTS = {
    "goods": "goods_snapshot", "shops": "shop_snapshot", "goods_cats": "goods_cat_snapshot",
    "org": "org_snapshot", "shop_cats": "shop_cat_snapshot",
}

# Position given to snapshot rows: before every change.
def _snapshot_position() -> Column:
    return F.struct(
        F.lit(-1).cast("bigint").alias("file"), F.lit(-1).cast("bigint").alias("offset"),
        F.lit(-1).alias("row"),
    )


def _store_row(dimension: str, value_of) -> list[Column]:
    mapping = STORE_MAPPING[dimension]
    cols = [F.lit(dimension).alias("dimension")]
    for column in DIMENSION_STORE_COLUMNS[1:]:
        source = mapping.get(column)
        value = value_of(source) if source else F.lit(None)
        cols.append(value.cast(_STORE_TYPES[column]).alias(column))
    return cols


def snapshot_rows(dimension: str, snapshot: DataFrame) -> DataFrame:
    """A snapshot table in the store layout."""
    return snapshot.select(*_store_row(dimension, F.col))


def bootstrap(snapshots: dict[str, DataFrame], store: DataFrame | None = None) -> DataFrame:
    """Load full snapshots, overwriting by id and never truncating.

    ``snapshots`` maps dimension name to its snapshot table.  Ids of ``store``
    absent from the snapshots survive.
    """
    loaded = None
    for dimension in DIMENSIONS:
        if dimension in snapshots:
            rows = snapshot_rows(dimension, snapshots[dimension])
            loaded = rows if loaded is None else loaded.unionByName(rows)
    if store is None:
        return loaded
    kept = store.select(*DIMENSION_STORE_COLUMNS).join(loaded, ["dimension", "id"], "left_anti")
    return kept.unionByName(loaded)


def dimension_changes(changes: DataFrame, *extra: str) -> DataFrame:
    """Every applicable dimension change in the store layout, with action and position.

    One projection over the change feed picks each store column by table, so
    the feed is scanned once for all five dimensions.  Rows without a
    readable id are left out (they are the change rejects).  ``extra`` columns
    of the feed are kept.
    """
    table = F.col("tableName")
    columns = []
    for column in DIMENSION_STORE_COLUMNS[1:]:
        value = None
        for dimension in DIMENSIONS:
            source = STORE_MAPPING[dimension].get(column)
            if source is None:
                continue
            dtype = dict(DIMENSION_FIELDS[dimension])[source]
            typed = typed_field(source, dtype).cast(_STORE_TYPES[column])
            value = (F.when if value is None else value.when)(table == dimension, typed)
        columns.append(value.alias(column))
    return (
        changes.filter(table.isin(DIMENSIONS))
        .select(table.alias("dimension"), *columns, action().alias("action"),
                log_position().alias("position"), *extra)
        .filter(F.col("action").isNotNull() & F.col("id").isNotNull())
    )


def as_versions(rows: DataFrame, act: str = "upsert") -> DataFrame:
    """Store rows as versions older than every change."""
    return rows.select(*DIMENSION_STORE_COLUMNS, F.lit(act).alias("action"),
                       _snapshot_position().alias("position"))


def latest_state(versions: DataFrame) -> DataFrame:
    """Per (dimension, id), the version with the greatest position, tombstones included."""
    record = F.struct(*[F.col(c) for c in DIMENSION_STORE_COLUMNS[2:]], F.col("action"))
    return (
        versions.groupBy("dimension", "id")
        .agg(F.max_by(record, F.col("position")).alias("r"), F.max("position").alias("position"))
        .select("dimension", "id", *[F.col(f"r.{c}").alias(c) for c in DIMENSION_STORE_COLUMNS[2:]],
                F.col("r.action").alias("action"), "position")
    )


def live_rows(state: DataFrame) -> DataFrame:
    """Drop tombstones: the dimension rows lookups read."""
    return state.filter(F.col("action") == "upsert").select(*DIMENSION_STORE_COLUMNS)


def sync(changes: DataFrame, base_state: DataFrame | None = None) -> DataFrame:
    """State (with positions and tombstones) after applying ``changes`` to ``base_state``."""
    versions = dimension_changes(changes)
    if base_state is not None:
        versions = base_state.select(*versions.columns).unionByName(versions)
    return latest_state(versions)


def bootstrap_then_sync(snapshots: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Current rows: the snapshots, then every dimension change in log order."""
    return live_rows(sync(changes, as_versions(bootstrap(snapshots))))


def history(snapshots: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Every version of each dimension record with the period in which it held.

    A snapshot row is version 0 and has no beginning; upserts count from 1.  A
    version ends when the id's next change, upsert or delete, was executed.
    Versions are numbered within each log file first and files then added up,
    so an id that changes all the time is spread over as many tasks as files.
    """
    key = ["dimension", "id"]
    loaded = as_versions(bootstrap(snapshots)).withColumn("executeTime", F.lit(None).cast("bigint"))
    applied = dimension_changes(changes, "executeTime").dropDuplicates([*key, "position"])
    every = loaded.unionByName(applied).withColumn("file", F.coalesce("position.file", F.lit(-1)))

    opens = ((F.col("action") == "upsert") & F.col("executeTime").isNotNull()).cast("int")
    in_file = Window.partitionBy(*key, "file").orderBy("position")
    placed = every.withColumns({"number": F.sum(opens).over(in_file), "next": F.lead("executeTime").over(in_file)})
    by_file = Window.partitionBy(*key).orderBy("file")
    files = every.groupBy(*key, "file").agg(F.sum(opens).alias("opened"), F.min_by("executeTime", "position").alias("first"))
    files = files.select(
        *key, "file", F.lead("first").over(by_file).alias("later"),
        F.coalesce(F.sum("opened").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return placed.join(files, [*key, "file"]).filter(F.col("action") == "upsert").select(
        *DIMENSION_STORE_COLUMNS, (F.col("before") + F.col("number")).cast("int").alias("version"),
        F.col("executeTime").alias("validFrom"), F.coalesce("next", "later").alias("validTo"))


def apply_upserts(changes: DataFrame, dimension: str = "goods") -> DataFrame:
    """One dimension's records after its upserts alone, starting empty (last write wins)."""
    state = latest_state(dimension_changes(changes).filter(
        (F.col("dimension") == dimension) & (F.col("action") == "upsert")))
    return state


def apply_deletes(snapshot_store: DataFrame, changes: DataFrame, dimension: str = "goods") -> DataFrame:
    """Store rows of ``dimension`` whose id no delete names."""
    deletes = dimension_changes(changes).filter(
        (F.col("dimension") == dimension) & (F.col("action") == "delete")
    ).select("id")
    return snapshot_store.filter(F.col("dimension") == dimension).join(deletes, "id", "left_anti")


def as_records(store: DataFrame, dimension: str) -> DataFrame:
    """One dimension of the store with its own field names and types."""
    mapping = STORE_MAPPING[dimension]
    return store.filter(F.col("dimension") == dimension).select(
        *[F.col(column).cast(dtype).alias(field)
          for field, dtype in DIMENSION_FIELDS[dimension]
          for column in [next(c for c, f in mapping.items() if f == field)]]
    )


def documents(store: DataFrame) -> DataFrame:
    """One JSON document per (dimension, id), with each dimension's own member names.

    ``to_json`` omits null members; ids and prices stay JSON numbers, names
    and level fields are strings.
    """
    doc = None
    for dimension in DIMENSIONS:
        mapping = STORE_MAPPING[dimension]
        fields = [F.col(column).cast(dtype).alias(field)
                  for field, dtype in DIMENSION_FIELDS[dimension]
                  for column in [next(c for c, f in mapping.items() if f == field)]]
        value = F.to_json(F.struct(*fields))
        doc = (F.when if doc is None else doc.when)(F.col("dimension") == dimension, value)
    return store.select("dimension", "id", doc.alias("doc"))


def duplicate_ids(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more rows of a snapshot, with their number of copies."""
    out = None
    for dimension in DIMENSIONS:
        if dimension not in snapshots:
            continue
        id_column = STORE_MAPPING[dimension]["id"]
        dup = (
            snapshots[dimension].groupBy(F.col(id_column).alias("id")).count()
            .filter(F.col("count") >= 2)
            .select(F.lit(dimension).alias("dimension"), "id", F.col("count").alias("copies"))
        )
        out = dup if out is None else out.unionByName(dup)
    return out


GOODS_RECORD = "goodsId BIGINT, goodsName STRING, shopId BIGINT, goodsCatId INT, shopPrice DOUBLE"


def import_goods_documents(pairs: DataFrame) -> DataFrame:
    """(pairId, doc) pairs to typed goods records; a null document gives the default record."""
    record = F.from_json(F.col("doc"), GOODS_RECORD)
    defaults = {"goodsId": 0, "goodsName": "", "shopId": 0, "goodsCatId": 0, "shopPrice": 0.0}
    dtypes = dict(f.split(" ") for f in GOODS_RECORD.split(", "))
    missing = F.col("doc").isNull()
    return pairs.select(
        "pairId",
        *[F.when(missing, F.lit(v).cast(dtypes[k].lower())).otherwise(record[k]).alias(k)
          for k, v in defaults.items()],
    )
