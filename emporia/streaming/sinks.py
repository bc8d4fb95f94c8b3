"""Sinks that make ``foreachBatch`` writes exactly-once in effect.

Spark replays a micro-batch whose commit was not recorded, with the same
batch id and the same rows.  Every sink here is therefore idempotent per batch
id: append sinks overwrite the batch's own folder, and the keyed table merges
by log position, so applying a batch twice leaves the same state.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.streaming.work import checkpoint_root


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def append_parquet(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch as Parquet; a replayed batch replaces its own folder."""
    rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def _file(spark: SparkSession, name: str):
    """The file system that holds a path, and the path in its form."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def is_written(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a batch was appended to ``path`` as a whole."""
    files, mark = _file(spark, f"{batch_folder(path, batch_id)}/_SUCCESS")
    return files.exists(mark)


def append_json(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch as JSON messages (one per line, null members omitted)."""
    rows.select(F.to_json(F.struct(*rows.columns)).alias("value")).write.mode("overwrite").text(
        batch_folder(path, batch_id)
    )


def read_appended_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id BIGINT")
    return reader.parquet(path).drop("batch_id")


def read_appended_json(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """JSON messages written by :func:`append_json`, parsed back with ``schema``."""
    lines = spark.read.text(path)
    return lines.select(F.from_json("value", schema).alias("r")).select("r.*")


class KeyedTable:
    """A table holding the latest row per key, stored in key ranges.

    The last key column must be numeric; rows are filed under
    ``range = key div range_width`` (and under the other key columns, such as
    the dimension name).  Ids mostly grow over time, so a batch touches few
    ranges: work per batch follows the batch, not the table.  Rows carry an
    orderable ``position``; the greatest wins, so late rows lose to later
    positions and a replayed batch changes nothing.

    Nothing is ever overwritten.  An upsert writes the touched ranges to a new
    version folder under ``data`` and then publishes one small file under
    ``manifests`` that names the current version of every range.  Readers open
    the newest manifest and the folders it names, so they see a write as a whole
    or not at all, and a write that dies leaves the table as it was.  Versions
    that this object wrote and that no range has needed for ``keep_seconds`` are
    deleted, so a reader may take that long.  One writer at a time.
    """

    def __init__(self, path: str, key: list[str], position: str = "position", range_width: int = 1_000_000,
                 keep_seconds: float = 3600):
        self.path = path
        self.key = key
        self.position = position
        self.range_width = range_width
        self.partitions = key[:-1] + ["keyRange"]
        self.keep_seconds = keep_seconds
        self._unneeded: dict[str, float | None] = {}  # own folders and files, and since when nothing names them

    def key_range(self) -> Column:
        return F.floor(F.col(self.key[-1]) / F.lit(self.range_width)).cast("bigint")

    def manifest(self, spark: SparkSession) -> tuple[int, StructType | None, dict[tuple, str]]:
        """Number of the newest manifest, the table's schema, and the current version of each range."""
        files, folder = _file(spark, f"{self.path}/manifests")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return 0, None, {}
        stream = files.open(_file(spark, f"{self.path}/manifests/{newest}")[1])
        content = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
        ranges = {tuple(place): version for *place, version in content["ranges"]}
        return int(newest.removesuffix(".json")), StructType.fromJson(content["schema"]), ranges

    def read(self, spark: SparkSession, places: list[tuple] | None = None) -> DataFrame | None:
        """Current rows (with the partition columns), of all ranges or of ``places``; None if there are none."""
        _, schema, ranges = self.manifest(spark)
        if places is not None:
            ranges = {place: ranges[place] for place in places if place in ranges}
        return self._open(spark, schema, ranges) if ranges else None

    def _open(self, spark: SparkSession, schema: StructType, ranges: dict[tuple, str]) -> DataFrame:
        folders = ["/".join([f"{self.path}/data/version={version}", *(f"{c}={v}" for c, v in zip(self.partitions, place))])
                   for place, version in ranges.items()]
        return spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders).select(schema.names)

    def _latest(self, rows: DataFrame, others: list[str]) -> DataFrame:
        """Latest row per key: a max_by aggregate, combined map-side, so a hot key
        reaches the shuffle as one row per task."""
        return (
            rows.groupBy(*self.key)
            .agg(F.max_by(F.struct(*others), F.col(self.position)).alias("_r"))
            .select(*self.key, "_r.*")
            .withColumn("keyRange", self.key_range())
        )

    def write_version(self, updates: DataFrame) -> tuple[StructType, dict[tuple, str]]:
        """Writes the merged ranges that ``updates`` touch; returns the manifest that would publish them."""
        spark = updates.sparkSession
        checkpoint_root(spark)
        others = [c for c in updates.columns if c not in self.key]
        latest = self._latest(updates, others).checkpoint()
        touched = [tuple(r) for r in latest.select(*self.partitions).distinct().collect()]  # one for each range of the batch
        _, schema, ranges = self.manifest(spark)
        merged, held = latest, {place: ranges[place] for place in touched if place in ranges}
        if held:
            existing = self._open(spark, schema, held).select(*latest.columns)
            merged = self._latest(existing.unionByName(latest).drop("keyRange"), others)
        version = f"v{uuid.uuid4().hex}"
        if touched:
            # One task per range, so the number of files does not grow with the tasks.
            self._unneeded[f"data/version={version}"] = None
            (merged.select(*latest.columns).repartition(*self.partitions).write
             .partitionBy(*self.partitions).parquet(f"{self.path}/data/version={version}"))
        return latest.schema, ranges | dict.fromkeys(touched, version)

    def publish(self, spark: SparkSession, schema: StructType, ranges: dict[tuple, str]) -> None:
        """Makes a manifest current; a single file that is renamed, so it appears at once."""
        name = f"manifests/{self.manifest(spark)[0] + 1:012d}.json"
        files, draft = _file(spark, f"{self.path}/{name}.{uuid.uuid4().hex}")
        stream = files.create(draft)
        content = {"schema": schema.jsonValue(), "ranges": [[*place, version] for place, version in ranges.items()]}
        stream.write(json.dumps(content).encode())
        stream.close()
        if not files.rename(draft, _file(spark, f"{self.path}/{name}")[1]):
            raise RuntimeError(f"another writer published {name} of {self.path}")
        self._clean(spark, {name, *(f"data/version={v}" for v in ranges.values())})
        self._unneeded[name] = None

    def _clean(self, spark: SparkSession, needed: set[str]) -> None:
        """Deletes what this object wrote and nothing has named for long enough."""
        now = time.monotonic()
        for name in [n for n in self._unneeded if n not in needed]:
            since = self._unneeded[name] = self._unneeded[name] or now
            if now - since >= self.keep_seconds:
                files, path = _file(spark, f"{self.path}/{name}")
                files.delete(path, True)
                del self._unneeded[name]

    def upsert(self, updates: DataFrame) -> None:
        schema, ranges = self.write_version(updates)
        if ranges:
            self.publish(updates.sparkSession, schema, ranges)


def publish_kafka(rows: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch's ``value`` column (text or binary) as unkeyed messages.

    The producer is at-least-once: a replayed batch publishes again, so
    consumers de-duplicate by log position where they sum.
    """
    rows.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).save()
