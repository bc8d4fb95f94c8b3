"""Each row together with the row that follows it in the order of a key.

A global window would sort all rows in one task.  Here the key's range is cut
into buckets of about equal row counts, each bucket is ordered on its own, and
the first row of every bucket is also sent to the bucket before it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, values: list[str], buckets: int | None = None) -> DataFrame:
    """Adds ``next_<value>`` for each of ``values``: those of the next row by descending ``key``.

    The last row is followed by the first, and a single row by itself.  Rows
    with the same key follow each other in the order of their values; rows
    without a key come last.  ``key`` is a whole number.  ``buckets`` defaults
    to four for each shuffle partition; the driver holds one number for each.
    """
    spark = rows.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / buckets for i in range(1, max(buckets, 2))]
    cuts = rows.agg(F.percentile_approx(F.col(key).cast("double"), shares, 4 * buckets)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    keyed = rows.withColumn("_k", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    keyed = Bucketizer(splits=splits, inputCol="_k", outputCol="_bucket").transform(keyed)
    keyed = keyed.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_k")

    heads = {r["_bucket"]: r["head"] for r in keyed.groupBy("_bucket").agg(F.max(key).alias("head")).collect()}
    order = sorted(heads, reverse=True)
    follows = [(heads[after], before) for before, after in zip(order, order[1:] + order[:1])]
    lookup = spark.createDataFrame(follows, f"_head {dict(rows.dtypes)[key]}, _before int")
    # One row for each bucket, so the broadcast side is bounded by ``buckets``.
    copies = (keyed.join(F.broadcast(lookup), F.col(key).eqNullSafe(F.col("_head")))
              .withColumn("_bucket", F.col("_before")).withColumn("_copy", F.lit(True)).drop("_head", "_before"))
    every = keyed.withColumn("_copy", F.lit(False)).unionByName(copies)
    window = Window.partitionBy("_bucket").orderBy("_copy", F.desc_nulls_last(key), *values)
    for value in values:
        every = every.withColumn(f"next_{value}", F.lead(value).over(window))
    return every.where(~F.col("_copy")).drop("_copy", "_bucket")
