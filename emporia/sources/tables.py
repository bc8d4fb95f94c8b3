"""Reading the warehouse's input tables, as batches or as streams.

Tables live under one base folder as ``<base>/<name>.parquet`` (a file or a
folder of files).  Every read uses the declared schema from
:mod:`emporia.schemas`; nothing is inferred.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.schemas import INPUTS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of input table ``name`` with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(base, name))


def _is_local_file(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)


# Files that one micro-batch reads at most, so that a backlog is worked off in batches of bounded size.
FILES_PER_TRIGGER = 64


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Streaming read of input table ``name``: new files become new micro-batches.

    A folder is watched as a whole.  A single file is watched through its
    parent folder with a file-name filter, since a file source needs a folder.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a folder of Parquet files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_text_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A message topic as (topic_offset, produced_at, value) text rows.

    Offsets are kept in the query's checkpoint; a first start with no
    checkpoint begins at ``starting_offsets``.  ``max_offsets_per_trigger``
    bounds a micro-batch, so a backlog is worked off in batches of known size.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        raw = raw.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = raw.load()
    return raw.select(F.col("offset").alias("topic_offset"), F.col("timestamp").alias("produced_at"),
                      F.col("value").cast("string").alias("value"))


def kafka_binary_stream(spark: SparkSession, servers: str, topic: str,
                        starting_offsets: str = "latest") -> DataFrame:
    """A topic of binary messages (for change envelopes) as ``value BINARY`` rows."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("value")
