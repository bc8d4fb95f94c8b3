"""Lookups of the values that held at a fact's own time.

``versions`` holds every change of a dimension: id, at (when it was made; null
for rows that were there from the beginning), position (its place in the log),
present (false for a deletion) and the record's fields.  Of the changes made by
a fact's time the latest in the log decides; a deletion, or no change at all, is
a miss and gives the default record, as in :mod:`emporia.operators.lookups`.

A dimension with few versions is broadcast with the period of each.  In any
other, facts and versions of an id meet in slices of time, and each slice starts
with the version that the slices before it left.  So a goods id with a tenth of
all sales and stock changes is spread over as many tasks as it has slices, and no
fact is compared with every version.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MS = 3_600_000
BROADCAST_VERSIONS = 500_000
# More versions of one id than this are not searched one by one.
VERSIONS_OF_AN_ID = 64
_BEFORE_ALL = -(1 << 62)


def few_versions(versions: DataFrame, by: str = "dimension") -> dict[str, bool]:
    """Whether each dimension's versions may be broadcast: few in all, and few of any id."""
    sizes = versions.groupBy(by, "id").count().groupBy(by).agg(F.sum("count").alias("all"), F.max("count").alias("most")).collect()
    return {r[by]: r["all"] <= BROADCAST_VERSIONS and r["most"] <= VERSIONS_OF_AN_ID for r in sizes}


def attach_as_of(facts: DataFrame, versions: DataFrame, key: Column, at: str, fields: dict[str, str],
                 defaults: dict[str, Any], broadcast: bool, slice_ms: int = SLICE_MS) -> DataFrame:
    """Adds ``fields`` (output name to version field) of the version of ``key`` that held at the fact's time ``at``.

    Each fact gives one row.  On a hit null fields stay null; on a miss each
    output takes its value of ``defaults``.
    """
    record = F.struct("present", *[F.col(source).alias(f"f{i}") for i, source in enumerate(fields.values())])
    versions = versions.select("id", "at", F.struct("position", record.alias("r")).alias("v"))
    facts = facts.select(F.struct(*facts.columns).alias("_fact"), key.cast("bigint").alias("_key"), F.col(at).alias("_at"))
    found = (_by_period if broadcast else _by_slice)(facts, versions, slice_ms)
    hit = F.coalesce(F.col("_v.r.present"), F.lit(False))
    return found.select("_fact.*", *[
        F.when(hit, F.col(f"_v.r.f{i}")).otherwise(F.lit(defaults[out])).alias(out) for i, out in enumerate(fields)])


def _by_period(facts: DataFrame, versions: DataFrame, slice_ms: int) -> DataFrame:
    later = Window.partitionBy("id").orderBy(F.desc("v.position")).rowsBetween(Window.unboundedPreceding, -1)
    periods = versions.dropDuplicates(["id", "v"]).withColumn("until", F.min("at").over(later))
    periods = periods.select("id", "at", "until", F.col("v").alias("_v")).filter("until IS NULL OR at IS NULL OR at < until")
    holds = (F.col("id") == F.col("_key")) & (F.col("at").isNull() | (F.col("at") <= F.col("_at"))) & (
        F.col("until").isNull() | (F.col("_at") < F.col("until")))
    return facts.join(F.broadcast(periods), holds, "left")


def _by_slice(facts: DataFrame, versions: DataFrame, slice_ms: int) -> DataFrame:
    in_slice = lambda time: F.coalesce(F.floor(time / slice_ms), F.lit(_BEFORE_ALL))
    facts = facts.withColumn("_slice", in_slice(F.col("_at")))
    versions = versions.select(F.col("id").alias("_key"), F.col("at").alias("_at"), F.col("v").alias("_v"), in_slice(F.col("at")).alias("_slice"))
    # What the slices before leave to each slice that holds facts.
    asked = facts.filter("_key IS NOT NULL").select("_key", "_slice").distinct().withColumns(
        {"_v": F.lit(None).cast(versions.schema["_v"].dataType), "facts": F.lit(True)})
    slices = versions.groupBy("_key", "_slice").agg(F.max("_v").alias("_v")).withColumn("facts", F.lit(False)).unionByName(asked)
    slices = slices.groupBy("_key", "_slice").agg(F.max("_v").alias("_v"), F.bool_or("facts").alias("facts"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    left = slices.withColumn("_v", F.max("_v").over(before)).filter("facts AND _v IS NOT NULL").select(
        "_key", F.lit(None).cast("bigint").alias("_at"), "_v", "_slice")

    events = versions.unionByName(left).withColumn("_fact", F.lit(None).cast(facts.schema["_fact"].dataType))
    every = events.unionByName(facts.withColumn("_v", F.lit(None).cast(versions.schema["_v"].dataType)))
    so_far = Window.partitionBy("_key", "_slice").orderBy(F.asc_nulls_first("_at"), F.col("_fact").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return every.withColumn("_v", F.max("_v").over(so_far)).filter("_fact IS NOT NULL")
