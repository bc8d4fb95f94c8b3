"""Recommended Spark settings for the warehouse's jobs.

These are applied where a session is created (job entry points, tests, the
timing script); library functions never change the session they are given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Time text never depends on the session zone; UTC keeps logs and plans readable.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at run time: broadcast small join sides, split skewed partitions,
    # coalesce small shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Target shuffle partitions of about 256 MB after coalescing; deployments
    # set spark.sql.shuffle.partitions high (thousands) and let AQE shrink it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # The 51-column order projection reads many map keys per row; let Spark
    # split a fused method that the JIT would refuse to compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` (and optionally the shuffle width) to a builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
