"""Shared loading for the jobs: tables by name, and the dimension profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators.lookups import DEFAULT_BROADCAST_ROWS, Dimensions
from emporia.sources.tables import read_table


class Warehouse:
    """The input tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS):
        self.spark = spark
        self.base = base
        self.broadcast_rows = broadcast_rows

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def snapshots(self) -> dict[str, DataFrame]:
        from emporia.operators.dimensions import SNAPSHOTS
        return {dimension: self.table(name) for dimension, name in SNAPSHOTS.items()}

    def dimensions(self) -> Dimensions:
        """Lookups against the snapshots."""
        return Dimensions(
            self.spark, self.table("goods_snapshot"), self.table("shop_snapshot"),
            self.table("goods_cat_snapshot"), self.table("org_snapshot"), self.broadcast_rows,
        )
